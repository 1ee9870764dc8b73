"""The jobs, one package per subject.

In each package the topic modules take and return DataFrames, ``queries`` runs them on a folder of
Parquet tables, and ``sql`` states the same results in DuckDB SQL for the tests to compare with.
"""
