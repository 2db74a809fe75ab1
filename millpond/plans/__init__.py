"""Predefined jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write tables use a scratch directory, so they can be run at any time without affecting a live lake.
The matching ``*_sql`` module defines each job's expected result in DuckDB SQL, which the tests compare against.
"""
