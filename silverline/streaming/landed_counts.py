"""Records per source table and landing day, counted as landed files stream in.

Each micro-batch reduces its files to partial counts per (table, day) and
appends them through the file sink, whose commit log makes every batch count
exactly once; the current totals are the sum of the partials. Partial counts
are tiny next to the files they summarise, so no state store is needed and a
late file simply adds to its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.sources import landing
from silverline.streaming.ingest import landed_text_stream

def utc_date(instant) -> "F.Column":
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))


PARTIAL_SCHEMA = "source_table string, landed_date date, files bigint, records bigint"


def count_landed_records(spark: SparkSession, landing_root: str, state_root: str, max_files_per_trigger: int | None = None) -> None:
    """Count the unseen files under ``landing_root`` into the partials at ``state_root``."""
    texts = spark.readStream.option("wholetext", "true").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        texts = texts.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = texts.format("text").load(landing_root).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modification_time"),
        F.col("value").alias("body"),
    )
    valid = files.where(landing.is_well_formed(F.col("body")))
    partial = valid.select(
        landing.landed_file_table(F.col("path")).alias("source_table"),
        utc_date(F.col("modification_time")).alias("landed_date"),
        F.lit(1).cast("bigint").alias("files"),
        landing.record_count(F.col("body")).alias("records"),
    )
    query = (
        partial.writeStream.format("parquet")
        .option("path", f"{state_root}/partials")
        .option("checkpointLocation", f"{state_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """Current files and records per source table and landing day."""
    partials = spark.read.schema(PARTIAL_SCHEMA).parquet(f"{state_root}/partials")
    return partials.groupBy("source_table", "landed_date").agg(
        F.sum("files").cast("bigint").alias("files"), F.sum("records").cast("bigint").alias("records")
    )
