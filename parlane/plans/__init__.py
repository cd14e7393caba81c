"""Named queries over a directory of input tables: ``query(spark, data_dir) -> DataFrame``.

Queries that write output accept an ``output_dir``, which defaults to a new directory in the cluster's shared
storage. Each module has a companion ``*_sql.py`` with the equivalent DuckDB SQL, used by the tests.
"""
