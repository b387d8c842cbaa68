"""Predefined queries over a data directory. Each takes ``(spark, sf_dir)`` and returns a DataFrame.

``sf_dir`` contains the tables for one scale factor as ``<table>.parquet``. Queries that run a whole
job use a new scratch directory; call ``starsift.jobs`` or ``starsift.streaming`` to keep the output.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, and the tests validate
every query against that reference.
"""
