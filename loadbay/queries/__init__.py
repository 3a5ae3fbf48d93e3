"""Entry points for every job and report, each a function of ``(spark, data_dir)``.

``data_dir`` is a directory of landing tables (see :mod:`loadbay.sources.tables`). Jobs that
write output use a new directory under ``spark.checkpoint.dir``, then read it back and return
it. Each ``*_sql`` module is a DuckDB SQL reference implementation of the corresponding module,
and the tests compare their results.
"""
