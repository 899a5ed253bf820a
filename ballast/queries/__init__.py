"""Named queries: functions that take a SparkSession and a data directory and return a DataFrame.

Each query reads from the input tables and writes only to scratch storage, so it does not depend on a previous run.
"""
