"""Predefined queries over a folder of tables (see :mod:`jewelcase.sources.tables`).

Each takes ``(spark, data_dir)`` and returns a DataFrame. The input folder is never modified. A
query that writes reports or an updated catalogue accepts an ``output`` folder, which defaults to a
scratch folder that exists for the lifetime of the application.

If a query can be expressed in plain SQL, an adjacent ``NAME_SQL`` constant holds the DuckDB
equivalent, and the tests compare the two results.
"""
