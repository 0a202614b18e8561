"""Change capture for the CRM lead export.

The lead export is captured as stamped full copies in a snapshot history.
Change sets label each lead INSERT, DELETE, UPDATE or UNCHANGED by comparing a
fingerprint of six tracked columns (or, strictly, their values).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.functions.fingerprint import TRACKED_LEAD_COLUMNS, row_fingerprint
from silverline.operators import digest_tree as digests
from silverline.operators import snapshots as snap

LEAD_KEY = ("Id",)
STAMP = "snapshot_taken_at"
CHANGE_COLUMNS = ("Id", "old_status", "new_status", "change_type")
# Lead status that marks a converted lead, compared after stripping end spaces.
CONVERTED_STATUS = "Closed - Converted"


def lead_row_fingerprints(history: DataFrame) -> DataFrame:
    """Every history row with the fingerprint of its tracked columns."""
    return history.select("Id", STAMP, row_fingerprint(TRACKED_LEAD_COLUMNS).alias("row_hash"))


def diff_leads(old: DataFrame, new: DataFrame, strict: bool = False) -> DataFrame:
    """Change set between two lead versions (any two frames, either may be empty)."""
    return snap.diff_snapshots(old, new, LEAD_KEY, TRACKED_LEAD_COLUMNS, "Status", strict).select(*CHANGE_COLUMNS)


def latest_pair(history: DataFrame) -> tuple:
    """The second-newest and newest stamps; fewer than two versions is an error."""
    stamps = snap.latest_stamps(history, 2, STAMP)
    if len(stamps) < 2:
        raise ValueError(f"the lead history holds {len(stamps)} snapshot version(s); a diff needs two")
    return stamps[1], stamps[0]


def diff_latest_snapshots(history: DataFrame, strict: bool = False) -> DataFrame:
    """Change set between the two newest snapshots of the history."""
    older, newer = latest_pair(history)
    return diff_leads(snap.snapshot_at(history, older, STAMP), snap.snapshot_at(history, newer, STAMP), strict)


def store_digests(history: DataFrame, version, path: str) -> DataFrame:
    """Store the digest tree of one version at ``path`` and return it."""
    tree = digests.digest_tree(snap.snapshot_at(history, version, STAMP), LEAD_KEY, TRACKED_LEAD_COLUMNS)
    tree.write.mode("overwrite").parquet(path)
    return history.sparkSession.read.parquet(path)


def diff_latest_by_digests(history: DataFrame, store: str, strict: bool = False) -> DataFrame:
    """The change set of ``diff_latest_snapshots``, joining only key ranges whose digests differ.

    Digest trees are kept under ``store``, so each version is digested once.
    """
    spark = history.sparkSession
    pair = latest_pair(history)
    trees = []
    for version in pair:
        path = f"{store.rstrip('/')}/captured_us={version}"
        try:
            trees.append(spark.read.parquet(path))
        except Exception as err:
            # The second one tells of a write that stopped early.
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            trees.append(store_digests(history, version, path))
    old, new = (snap.snapshot_at(history, version, STAMP) for version in pair)
    ranges = digests.differing_ranges(*trees)
    return digests.diff_by_digests(old, new, LEAD_KEY, TRACKED_LEAD_COLUMNS, ranges, "Status", strict).select(*CHANGE_COLUMNS)


def diff_snapshot_pair(history: DataFrame, old_version, new_version, strict: bool = False) -> DataFrame:
    """Change set between any two chosen versions."""
    return diff_leads(
        snap.snapshot_at(history, old_version, STAMP), snap.snapshot_at(history, new_version, STAMP), strict
    )


def diff_snapshot_against_current(history: DataFrame, current: DataFrame) -> DataFrame:
    """Change set between the newest stored snapshot and the current export; nothing is written."""
    stamps = snap.latest_stamps(history, 1, STAMP)
    if not stamps:
        raise ValueError("the lead history holds no snapshot version")
    return diff_leads(snap.snapshot_at(history, stamps[0], STAMP), current)


def snapshot_change_summary(changes: DataFrame) -> DataFrame:
    """Rows per change label; a label with no rows is absent."""
    return changes.groupBy("change_type").agg(F.count(F.lit(1)).alias("row_count"))


def lead_change_lookup(changes: DataFrame, lead_id: str) -> DataFrame:
    """The change rows of one lead, matched exactly."""
    return changes.where(F.col("Id") == F.lit(lead_id))


def lookup_latest_change(history: DataFrame, lead_id: str, strict: bool = False) -> DataFrame:
    """The rows of one lead in the diff of the two newest snapshots.

    Equal to filtering ``diff_latest_snapshots`` by the Id, but each snapshot
    is filtered before the join: pairs only form between equal Ids and a NULL
    Id never equals ``lead_id``, so no other lead can contribute a row. The
    Id and version predicates both reach the Parquet scan.
    """
    older, newer = latest_pair(history)
    one = F.col("Id") == F.lit(lead_id)
    return diff_leads(
        snap.snapshot_at(history, older, STAMP).where(one), snap.snapshot_at(history, newer, STAMP).where(one), strict
    )


def lead_status_transitions(changes: DataFrame) -> DataFrame:
    """Counts of (old, new) status pairs among updated leads."""
    return (
        changes.where(F.col("change_type") == F.lit(snap.UPDATE))
        .groupBy("old_status", "new_status")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def lead_change_history(history: DataFrame, strict: bool = False) -> DataFrame:
    """Change labels for every consecutive pair of versions, stamped with the newer one."""
    diffs = snap.consecutive_diffs(history, LEAD_KEY, TRACKED_LEAD_COLUMNS, "Status", strict, STAMP)
    return diffs.select(STAMP, *CHANGE_COLUMNS)


def lead_change_counts_by_version(history: DataFrame) -> DataFrame:
    """Rows per change label for every version after the first."""
    return (
        lead_change_history(history)
        .groupBy(F.col(STAMP).alias("version"), "change_type")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def lead_scd2_history(history: DataFrame) -> DataFrame:
    """Validity intervals of each lead's tracked values across the history."""
    return snap.validity_intervals(history, LEAD_KEY, TRACKED_LEAD_COLUMNS, STAMP)


def lead_field_change_counts(history: DataFrame) -> DataFrame:
    """Per version after the first and per tracked column, leads whose value in it changed.

    Explains the UPDATE labels of ``lead_change_history`` column by column:
    leads present in a version and the one before are compared value by
    value (NULL equal only to NULL), so a value moving between neighbouring
    columns shows here even where the fingerprint reads it UNCHANGED.
    """
    counts = snap.column_change_counts(history, LEAD_KEY, TRACKED_LEAD_COLUMNS, STAMP)
    return counts.select(
        F.col(STAMP).alias("version"),
        "column_name",
        F.col("paired_keys").alias("paired_leads"),
        F.col("changed_keys").alias("changed_leads"),
    )


def lead_reappearances(history: DataFrame) -> DataFrame:
    """Leads missing from one or more snapshots that later came back.

    Such a lead is labelled DELETE in one diff and INSERT in a later one; a
    return usually points at a gap in the export rather than a real deletion.
    """
    return snap.key_reappearances(history, LEAD_KEY, STAMP).select(
        "Id", "last_seen_at", "returned_at", F.col("versions_absent").cast("int").alias("versions_absent")
    )


def duplicate_lead_keys(history: DataFrame) -> DataFrame:
    """Per version, Ids on more than one row, and NULL Ids."""
    return snap.key_violations(history, LEAD_KEY, STAMP)


def lead_source_conversion(history: DataFrame) -> DataFrame:
    """Leads and converted leads per source in the newest snapshot."""
    stamps = snap.latest_stamps(history, 1, STAMP)
    if not stamps:
        raise ValueError("the lead history holds no snapshot version")
    newest = snap.snapshot_at(history, stamps[0], STAMP)
    return (
        newest.groupBy("LeadSource")
        .agg(
            F.count(F.lit(1)).alias("leads"),
            F.count_if(F.trim(F.col("Status")) == F.lit(CONVERTED_STATUS)).alias("converted"),
        )
        .withColumn("conversion_rate", F.col("converted").cast("double") / F.col("leads").cast("double"))
    )


def capture_snapshot(current: DataFrame, history_path: str, at: datetime | None = None) -> None:
    """Append the current export, stamped with one instant, to the history at ``history_path``."""
    snap.append_snapshot(snap.stamp_snapshot(current, at, STAMP), history_path)
