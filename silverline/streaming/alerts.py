"""Alerts for orders that stay undelivered, raised while exports stream in.

The stream's clock is the latest ``exported_at`` seen. What has to be remembered
between batches is one row for each order that is open: since when, at which
outlet, and whether its alert was raised. A batch reads that state as the batch
before left it, and writes its alerts, the new state and last a commit row into
folders of its own. So a batch that is done again after a failure, or a stream
that goes on after a restart, raises each alert once.

Batches have to arrive in order of ``exported_at``, and one instant's exports in
one batch; how the exports are cut into batches then makes no difference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.functions import labels

STATE_SCHEMA = "order_id long, open_since timestamp_ntz, outlet_id long, alerted boolean"
ALERT_SCHEMA = "order_id long, open_since timestamp_ntz, alert_at timestamp_ntz, outlet_id long"
COMMIT_SCHEMA = "batch long, clock timestamp_ntz"


@dataclass(frozen=True)
class AlertLayout:
    """Where one alert stream keeps its alerts, state, commits and checkpoint."""

    root: str

    def batch(self, kind: str, number: int) -> str:
        return f"{self.root.rstrip('/')}/{kind}/{number}"

    def commits(self, spark: SparkSession) -> list[tuple]:
        """(batch, clock) of every committed batch, in order."""
        try:
            rows = spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{self.root.rstrip('/')}/commits")
            return sorted(tuple(r) for r in rows.collect())
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return []
            raise


def open_stretches(exports: DataFrame, state: DataFrame) -> DataFrame:
    """Each order's stretches of open exports: since when, until when (NULL: still open), outlet and ``alerted``.

    An export is open if it has no delivery time and isn't cancelled. ``state``
    holds the stretches that were open before these exports.
    """
    cancelled = F.coalesce(labels.normalize_status(F.col("order_status")) == "cancelled", F.lit(False))
    rows = exports.select(
        "order_id", F.col("exported_at").alias("at"), "outlet_id",
        (F.col("order_delivered_at").isNull() & ~cancelled).alias("open"), F.lit(False).alias("alerted"),
    )
    before = state.select("order_id", F.col("open_since").alias("at"), "outlet_id", F.lit(True).alias("open"), "alerted")
    rows = rows.unionByName(before)
    # All steps below go by order, so one shuffle serves them. A stream's batches would always make the session's full
    # number of partitions; as many as the input has keep small batches quick and large ones spread.
    rows = rows.repartition(max(1, rows.rdd.getNumPartitions()), "order_id")
    # A copy of the export that opened a stretch ends up in the same row.
    rows = rows.groupBy("order_id", "at").agg(
        F.max("outlet_id").alias("outlet_id"), F.max("open").alias("open"), F.max("alerted").alias("alerted")
    )
    in_time = Window.partitionBy("order_id").orderBy("at")
    starts = F.col("open") & ~F.coalesce(F.lag("open").over(in_time), F.lit(False))
    numbered = rows.withColumn("starts", starts.cast("int")).withColumn("stretch", F.sum("starts").over(in_time))
    return numbered.where("stretch > 0").groupBy("order_id", "stretch").agg(
        F.min("at").alias("open_since"),
        F.min(F.when(~F.col("open"), F.col("at"))).alias("ended_at"),
        F.min_by("outlet_id", "at").alias("outlet_id"),
        F.max("alerted").alias("alerted"),
    )


def stream_undelivered_alerts(exports: DataFrame, layout: AlertLayout, hours: int = 168) -> None:
    """Drain the stream ``exports`` and append an alert for every order open for ``hours``."""

    def store(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        past = [c for c in layout.commits(spark) if c[0] < number]
        if past:
            state = spark.read.schema(STATE_SCHEMA).parquet(layout.batch("state", past[-1][0]))
        else:
            state = spark.createDataFrame([], STATE_SCHEMA)
        clock = max(t for t in (batch.agg(F.max("exported_at")).first()[0], *(c[1] for c in past[-1:])) if t is not None)
        alert_at = F.col("open_since") + F.make_interval(hours=F.lit(hours))
        due = (alert_at <= F.lit(clock).cast("timestamp_ntz")) & (F.col("ended_at").isNull() | (F.col("ended_at") > alert_at))
        found = open_stretches(batch, state).withColumn("due", due).withColumn("alert_at", alert_at).persist()
        try:
            alerts = found.where("due AND NOT alerted").select("order_id", "open_since", "alert_at", "outlet_id")
            alerts.write.mode("overwrite").parquet(layout.batch("alerts", number))
            still = found.where("ended_at IS NULL")
            kept = still.select("order_id", "open_since", "outlet_id", (F.col("alerted") | F.col("due")).alias("alerted"))
            kept.write.mode("overwrite").parquet(layout.batch("state", number))
            commit = spark.range(1).select(F.lit(number).cast("long").alias("batch"), F.lit(clock).cast("timestamp_ntz").alias("clock"))
            commit.coalesce(1).write.mode("overwrite").parquet(layout.batch("commits", number))
        finally:
            found.unpersist()

    exports.writeStream.foreachBatch(store).option("checkpointLocation", f"{layout.root.rstrip('/')}/checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()


def read_alerts(spark: SparkSession, layout: AlertLayout) -> DataFrame:
    """All alerts of committed batches."""
    folders = [layout.batch("alerts", number) for number, _ in layout.commits(spark)]
    return spark.read.schema(ALERT_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], ALERT_SCHEMA)
