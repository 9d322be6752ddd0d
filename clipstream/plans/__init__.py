"""The jobs: one function ``(spark, data_folder) -> DataFrame`` per query.

* ``video_stats``: per-category, per-region, per-channel and per-video reports.
* ``trailing``: trailing event-time windows over operations, readings and statistics.
* ``operations``: filters, record sinks, arrival stamps, seeded generators, per-task sums.
* ``landing``: landing CSV scan, ingest with quarantine and per-file reports.
* ``categories``: category-list scans, the per-region category table, history and feeds.
* ``stats_tables``: keyed statistics tables, clean/quarantine split and quality reports.
* ``micro_batches``: the streaming jobs' results computed from their micro-batch rules.

DuckDB SQL stating a query's result sits beside it as a ``*_SQL`` constant.
"""
