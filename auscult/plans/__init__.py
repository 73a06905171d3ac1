"""Predefined queries over the clinic network's tables.

Each takes a SparkSession and the data directory, and returns a DataFrame. Queries that run a job
write its output to scratch space; call the job directly to persist it. Each ``<name>_sql`` module
holds the DuckDB SQL reference queries that tests compare with the results of module ``<name>``.
"""
