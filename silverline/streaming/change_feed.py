"""A feed of real changes, made from repeated exports of orders while they stream in.

A row of the feed is an order's first export, or one that differs from the export
before it. An order's last row in the feed thus holds its present state, so the
feed is all that a batch needs to know of earlier ones. A batch writes its rows
into a folder of its own; if it is done again after a failure, it reads the same
earlier batches and replaces what it had written.

Batches have to arrive in order of ``exported_at``. Exports of one order that
share it are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from silverline.operators.versions import latest_versions

KEY, TIME = "order_id", "exported_at"
CHANGE = ("change_type", "changed_columns")


def changes_after(exports: DataFrame, feed: DataFrame) -> DataFrame:
    """The feed's next rows: the new and changed states among ``exports``, given the feed so far."""
    columns = exports.columns
    compared = [c for c in columns if c not in (KEY, TIME)]
    touched = feed.select(*columns).join(exports.select(KEY).distinct(), [KEY], "left_semi")
    before = latest_versions(touched, [KEY], TIME).withColumn("_known", F.lit(True))
    rows = exports.dropDuplicates([KEY, TIME]).withColumn("_known", F.lit(False)).unionByName(before)
    in_time = Window.partitionBy(KEY).orderBy(TIME, F.desc("_known"))
    state = F.struct(*compared)
    paired = rows.withColumn("_before", F.lag(state).over(in_time)).where("NOT _known")
    differing = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in compared]
    first = F.col("_before").isNull()
    changed = F.when(first, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differing)))
    feed_rows = paired.withColumn("changed_columns", changed).where(first | (F.size("changed_columns") > 0))
    kind = F.when(first, "INSERT").otherwise("UPDATE").alias("change_type")
    return feed_rows.select(KEY, TIME, kind, "changed_columns", *compared)


def _feed_schema(exports: DataFrame) -> StructType:
    return changes_after(exports.limit(0), exports.limit(0)).schema


def stream_order_changes(exports: DataFrame, root: str) -> None:
    """Drain the stream ``exports`` and append its changes to the feed under ``root``."""

    def store(batch: DataFrame, number: int) -> None:
        feed = read_order_changes(batch.sparkSession, root, batch, number)
        # Most orders of a batch are new. Looked up by key alone, the others are few, so the feed's rows needn't be shuffled.
        known = batch.select(KEY).distinct().join(feed.select(KEY), [KEY], "left_semi").persist()
        try:
            known.count()
            changes_after(batch, feed.join(known, [KEY], "left_semi")).write.mode("overwrite").parquet(f"{root}/feed/batch={number}")
        finally:
            known.unpersist()

    exports.writeStream.foreachBatch(store).option("checkpointLocation", f"{root}/checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()


def read_order_changes(spark: SparkSession, root: str, exports: DataFrame, before: int | None = None) -> DataFrame:
    """The feed under ``root``, or only its batches before number ``before``; ``exports`` gives the columns."""
    schema = _feed_schema(spark.createDataFrame([], exports.schema))
    if before == 0:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema.add("batch", "long")).parquet(f"{root}/feed")
    return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")
