"""Reports and batch jobs: functions of ``(spark, source_dir)`` returning a DataFrame.

``source_dir`` holds one Parquet dataset per raw table (see
``sitelens.sources``).  Jobs also write their tables under the session's
checkpoint folder (``sitelens.storage``) and return what they wrote.
"""
