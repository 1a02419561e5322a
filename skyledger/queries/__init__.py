"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write data use a new workspace in the session's shared directory. Where a query can be expressed in
plain SQL, ``sql/<query>.sql`` holds the equivalent, and the tests verify that both return the same result.
"""
