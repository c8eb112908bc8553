"""Predefined queries and dry runs over a Parquet export of the registry.

Every public function takes ``(spark, folder)``, where ``folder`` holds one ``<table>.parquet`` per table, and
returns a DataFrame. The export is never modified: a query that runs a job writes to a scratch warehouse in the
session's checkpoint folder. The ``*_sql`` modules provide DuckDB SQL reference implementations for the tests.
"""
