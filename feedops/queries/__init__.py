"""Built-in queries for every job and report. Each takes a SparkSession and an input folder.

Queries that maintain tables write to a new warehouse under the cluster's shared folder and return
the stored result. To persist tables across runs, call the underlying job directly. Date parameters
are optional, with defaults defined in `calendar`.

The `*_sql` modules provide DuckDB SQL reference implementations for independent verification.
"""
