"""Analytics jobs, one package per domain.

In each package, ``queries`` runs the jobs on a folder of stored tables and ``sql`` defines the DuckDB reference
queries that tests compare against. The other modules implement the jobs for any DataFrames with the expected schema.
"""
