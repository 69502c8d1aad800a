"""Named queries: functions of ``(spark, data_dir)`` that run the library on a directory of tables.

Queries that write files also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain DuckDB SQL reference implementations that
the tests use to verify query results.
"""

QUERY_AREAS = (
    "ingest",
    "stored_tables",
    "profiles",
    "features",
    "models",
    "experiments",
    "metrics",
    "reports",
    "streams",
)
