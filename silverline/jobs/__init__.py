"""Entry points ``job(spark, root)`` that read raw tables stored under ``root``.

``root`` is a folder holding one Parquet table per raw table name (see
``silverline.sources.tables.RAW_TABLES``).
"""
