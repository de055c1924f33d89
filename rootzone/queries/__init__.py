"""Built-in jobs and reports over a directory of source tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also take
an ``output_dir``, which defaults to a temporary directory that lasts until the application exits.

A ``.sql`` file next to a query is its reference implementation in plain SQL. The library never runs
these files: they document the expected result, and the tests compare the query against them.
"""
