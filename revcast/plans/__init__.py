"""Jobs: the pipeline stages and the analyses built on them.

Each job function takes ``(spark, tables_dir, ...)`` where ``tables_dir`` is a
folder of Parquet tables named ``<table>.parquet`` (``raw_forecasts``,
``hourly_store``, ``daily_store``, ``sites``, ``fetch_responses``,
``ingest_log``).  Jobs that write tables write them below a fresh run folder
in the shared folder (``spark.checkpoint.dir``) unless given ``out_dir``.
"""
