"""Row-level rules as native column expressions, so that they run inside Spark's generated code.

Every column operation is a JVM call, so the larger rule sets are built once per process and cached. The returned
mappings are shared and must not be mutated.
"""
