"""Lead snapshot jobs over the raw tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.operators import snapshots as snap
from silverline.plans import leads as plan
from silverline.session import work_area
from silverline.sources.tables import scan_table


def _history(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "lead_snapshots")


def lead_row_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return plan.lead_row_fingerprints(_history(spark, root))


def diff_latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return plan.diff_latest_snapshots(_history(spark, root))


def diff_latest_snapshots_strict(spark: SparkSession, root: str) -> DataFrame:
    return plan.diff_latest_snapshots(_history(spark, root), strict=True)


def diff_latest_by_digests(spark: SparkSession, root: str) -> DataFrame:
    """Change set between the two newest snapshots by their digests, which are stored in a new folder."""
    return plan.diff_latest_by_digests(_history(spark, root), work_area(spark, "lead-digests"))


def diff_snapshot_pair(spark: SparkSession, root: str) -> DataFrame:
    """Change set between the oldest and the newest version of the history."""
    history = _history(spark, root)
    bounds = history.agg(F.unix_micros(F.min(plan.STAMP)), F.unix_micros(F.max(plan.STAMP))).first()
    return plan.diff_snapshot_pair(history, bounds[0], bounds[1])


def diff_snapshot_against_current(spark: SparkSession, root: str) -> DataFrame:
    return plan.diff_snapshot_against_current(_history(spark, root), scan_table(spark, root, "leads"))


def snapshot_timeline(spark: SparkSession, root: str) -> DataFrame:
    return snap.snapshot_timeline(_history(spark, root), plan.STAMP)


def latest_snapshot_versions(spark: SparkSession, root: str) -> DataFrame:
    return snap.newest_versions(_history(spark, root), 2, plan.STAMP)


def snapshot_at_version(spark: SparkSession, root: str) -> DataFrame:
    """The second-newest version of the history, exactly as captured."""
    history = _history(spark, root)
    stamps = snap.latest_stamps(history, 2, plan.STAMP)
    return snap.snapshot_at(history, stamps[-1], plan.STAMP)


def snapshot_change_summary(spark: SparkSession, root: str) -> DataFrame:
    return plan.snapshot_change_summary(plan.diff_latest_snapshots(_history(spark, root)))


def lead_change_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The latest diff rows of the smallest Id labelled UPDATE."""
    history = _history(spark, root)
    changes = plan.diff_latest_snapshots(history)
    first = changes.where(F.col("change_type") == F.lit(snap.UPDATE)).agg(F.min("Id")).first()[0]
    if first is None:
        return changes.limit(0)
    return plan.lookup_latest_change(history, first)


def lead_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return plan.lead_status_transitions(plan.diff_latest_snapshots(_history(spark, root)))


def lead_change_history(spark: SparkSession, root: str) -> DataFrame:
    return plan.lead_change_history(_history(spark, root))


def lead_change_counts_by_version(spark: SparkSession, root: str) -> DataFrame:
    return plan.lead_change_counts_by_version(_history(spark, root))


def lead_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    return plan.lead_scd2_history(_history(spark, root))


def lead_field_change_counts(spark: SparkSession, root: str) -> DataFrame:
    return plan.lead_field_change_counts(_history(spark, root))


def lead_reappearances(spark: SparkSession, root: str) -> DataFrame:
    return plan.lead_reappearances(_history(spark, root))


def duplicate_lead_keys(spark: SparkSession, root: str) -> DataFrame:
    return plan.duplicate_lead_keys(_history(spark, root))


def lead_source_conversion(spark: SparkSession, root: str) -> DataFrame:
    return plan.lead_source_conversion(_history(spark, root))
