"""Named jobs over the project's tables.

Each public function with the signature ``(spark, data_dir)`` reads the tables
it needs from ``data_dir`` and returns a lazy DataFrame.  The ``*_SQL``
constants state the same results in portable SQL over the raw tables (views
named after them); the test suite runs them in DuckDB and compares.
"""
