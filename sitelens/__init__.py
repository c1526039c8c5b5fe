"""sitelens: site-analytics operators and jobs on Spark DataFrames.

The library turns raw web-site telemetry (crawled pages, link clicks, viewport
measurements, touch gestures, slide-out panel events, form submissions, menus
and style assets) into tables a data team can query.  Every operator is a plain
DataFrame-to-DataFrame function built from Spark SQL expressions, windows,
aggregations and joins; Python runs inside tasks only to read HTML.

Layout:

* ``sources``    declared schemas and readers for the raw tables and streams
* ``functions``  Column-level helpers (UTC dates, URLs, width bands, text)
* ``operators``  reusable DataFrame operators (band tagging, swipes, panel
                 state, form cleaning, re-ranking, link extraction, graphs)
* ``plans``      the reports and batch jobs, each a function of
                 ``(spark, source_dir)`` returning a DataFrame
* ``streaming``  Structured Streaming jobs with checkpointed state
"""

__version__ = "0.1.0"
