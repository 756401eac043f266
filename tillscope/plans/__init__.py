"""Read-only queries. Each takes a SparkSession and a store (or its path) and returns a DataFrame.

Each query module has a matching ``*_sql`` module with reference implementations in plain DuckDB SQL; the tests
check that both produce the same results.
"""
