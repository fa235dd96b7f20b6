"""Predefined queries over a folder of tables, each a function of ``(spark, data_dir)``.

The folder contains one ``<table>.parquet`` per table and is never modified. Queries that write use
scratch space and return the data read back from it; the jobs in ``shelfmart.plans`` and
``shelfmart.streaming`` run the same logic on folders of your choice.

A module's companion ``<module>_sql`` defines the equivalent DuckDB SQL, used by the tests.
"""
