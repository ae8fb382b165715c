"""Analytical queries over the event table and the employee directory.

Each function takes DataFrames and returns a lazy DataFrame; the caller decides whether to
collect, show or write it. Modules also hold each query's reference SQL (DuckDB dialect, over a
CTE named ``events``) used by the tests as an independent statement of the result.
"""
