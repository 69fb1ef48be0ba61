"""DataFrame transformations, each of which processes all stores at once.

Most are lazy. Those that need to check a size, iterate or materialize an intermediate result trigger Spark
jobs when called.
"""
