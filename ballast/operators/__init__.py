"""General-purpose DataFrame operators that remain exact and distributed regardless of data skew.

Multi-pass operators expect input that is cheap to rescan: a stored table or the output of
`sources.scratch.materialize`.
"""
