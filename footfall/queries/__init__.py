"""Prebuilt queries that run the library's jobs and analyses on a directory of input tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. It uses the business window
configured in ``spark.footfall.window``, or the default window if that is unset. Queries that write tables use
a new directory under ``spark.checkpoint.dir`` and never modify their input.

Where the result can be expressed in plain SQL, a ``*_SQL`` constant below the query holds a DuckDB reference query.
It assumes the default window and favours clarity over scalability. The tests check that both give the same result.
"""
