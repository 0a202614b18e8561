"""Snapshot histories: full copies of a table told apart by a stamp column.

A history holds every captured version of a table; each version carries one
stamp on all of its rows. These operators list versions, read one exactly,
diff two of them, diff every consecutive pair in one job, and turn the history
into validity intervals. Keys are compared exactly; a NULL key never pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.functions.fingerprint import row_fingerprint

STORED_TIME = "spark.sql.parquet.outputTimestampType"
INSERT, DELETE, UPDATE, UNCHANGED = "INSERT", "DELETE", "UPDATE", "UNCHANGED"


def stamp_snapshot(df: DataFrame, at: datetime | None = None, stamp: str = "snapshot_taken_at") -> DataFrame:
    """Add ``stamp``: one instant on every row (the query's start time if ``at`` is None)."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(stamp, value)


def snapshot_versions(history: DataFrame, stamp: str = "snapshot_taken_at") -> DataFrame:
    """The distinct stamps of a history."""
    return history.select(stamp).distinct()


def numbered_versions(history: DataFrame, stamp: str = "snapshot_taken_at") -> DataFrame:
    """The distinct stamps numbered 1, 2, ... oldest first, as ``_vno``.

    The window runs over one row per capture, never over the history's rows,
    so the result is small enough to broadcast to every task.
    """
    return snapshot_versions(history, stamp).select(stamp, F.row_number().over(Window.orderBy(stamp)).alias("_vno"))


def snapshot_timeline(history: DataFrame, stamp: str = "snapshot_taken_at") -> DataFrame:
    """Versions oldest first with their row counts and a 1-based version number.

    The numbering window runs over the per-version counts, one row per
    capture, never over the history's rows.
    """
    per_version = history.groupBy(stamp).agg(F.count(F.lit(1)).alias("lead_rows"))
    return per_version.select(
        stamp, F.row_number().over(Window.orderBy(stamp)).alias("version_no"), "lead_rows"
    ).orderBy(stamp)


def newest_versions(history: DataFrame, n: int = 2, stamp: str = "snapshot_taken_at") -> DataFrame:
    """The ``n`` greatest stamps with their recency, 1 for the newest."""
    top = snapshot_versions(history, stamp).orderBy(F.col(stamp).desc()).limit(n)
    return top.select(stamp, F.row_number().over(Window.orderBy(F.col(stamp).desc())).alias("recency"))


def latest_stamps(history: DataFrame, n: int = 2, stamp: str = "snapshot_taken_at") -> list[int]:
    """The ``n`` greatest stamps, newest first, in microseconds since 1970 (at most ``n`` rows).

    A number names an instant exactly; a Python time without zone is ambiguous
    in the hour that clocks repeat.
    """
    newest = snapshot_versions(history, stamp).orderBy(F.col(stamp).desc()).limit(n)
    return [r[0] for r in newest.select(F.unix_micros(F.col(stamp).cast("timestamp"))).collect()]


def stamp_value(version: datetime | int) -> Column:
    """A version as a literal: microseconds since 1970, or a Python time."""
    return F.timestamp_micros(F.lit(version)) if isinstance(version, int) else F.lit(version).cast("timestamp")


def snapshot_at(history: DataFrame, version, stamp: str = "snapshot_taken_at") -> DataFrame:
    """Rows stamped exactly ``version``; not an as-of lookup.

    The literal comparison reaches the Parquet scan, so files and row groups
    of other versions are skipped by their statistics.
    """
    return history.where(F.col(stamp) == stamp_value(version).cast(history.schema[stamp].dataType))


def _side(df: DataFrame, keys: Sequence[str], tracked: Sequence[str], carry: str, prefix: str, strict: bool) -> DataFrame:
    cols: list[Column] = [F.col(k) for k in keys]
    cols.append(F.lit(True).alias(f"{prefix}_present"))
    cols.append(F.col(carry).alias(f"{prefix}_{carry.lower()}"))
    if strict:
        cols += [F.col(c).alias(f"{prefix}__{c}") for c in tracked]
    else:
        cols.append(row_fingerprint(tracked).alias(f"{prefix}_hash"))
    return df.select(*cols)


def classify_change(old_present: Column, new_present: Column, differs: Column) -> Column:
    """First match wins: no old row INSERT, no new row DELETE, a difference UPDATE, else UNCHANGED."""
    return (
        F.when(old_present.isNull(), F.lit(INSERT))
        .when(new_present.isNull(), F.lit(DELETE))
        .when(differs, F.lit(UPDATE))
        .otherwise(F.lit(UNCHANGED))
    )


def _differs(tracked: Sequence[str], strict: bool) -> Column:
    if not strict:
        return F.col("old_hash") != F.col("new_hash")
    out = F.lit(False)
    for c in tracked:
        out = out | ~F.col(f"old__{c}").eqNullSafe(F.col(f"new__{c}"))
    return out


def diff_snapshots(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    carry: str = "Status",
    strict: bool = False,
    pair_keys: Sequence[str] = (),
) -> DataFrame:
    """Change set between two versions of a table.

    Each side is reduced to its keys, a fingerprint (or, when ``strict``, the
    tracked values) and the carried column before any join, so the shuffle
    moves only what the comparison needs. By default the fingerprint skips
    NULLs, so a value moving into a neighbouring NULL column reads UNCHANGED;
    ``strict`` compares values with NULL equal only to NULL. ``pair_keys`` are
    extra join keys that both sides already carry.

    Rows of equal key pair every old row with every new one. A left outer join
    gives the pairs and the rows gone from the new version, a left anti join
    the new rows. Adaptive execution can split a hot key's partition on the
    left of both, which it cannot for one full outer join. NULL keys never
    pair and come out of both joins as DELETE and INSERT.
    """
    join_keys = [*pair_keys, *keys]
    old_side = _side(old, join_keys, tracked, carry, "old", strict)
    new_side = _side(new, join_keys, tracked, carry, "new", strict)
    statuses = [f"old_{carry.lower()}", f"new_{carry.lower()}"]
    change = classify_change(F.col("old_present"), F.col("new_present"), _differs(tracked, strict))
    kept = old_side.join(new_side, join_keys, "left").select(*join_keys, *statuses, change.alias("change_type"))
    added = new_side.join(old_side.select(*join_keys), join_keys, "left_anti").select(
        *join_keys, F.lit(None).cast("string").alias(statuses[0]), statuses[1], F.lit(INSERT).alias("change_type")
    )
    return kept.unionByName(added)


def consecutive_diffs(
    history: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    carry: str = "Status",
    strict: bool = False,
    stamp: str = "snapshot_taken_at",
) -> DataFrame:
    """Change sets of every consecutive pair of versions, by the two joins of ``diff_snapshots``.

    Each row of a version that has a successor joins as the old side of the
    pair stamped with that successor; each row of a version that has a
    predecessor joins as the new side of its own pair. The pair stamp is part
    of the join key, so all pairs are diffed at once.
    """
    w = Window.orderBy(stamp)
    versions = snapshot_versions(history, stamp).select(
        stamp,
        F.lead(stamp).over(w).alias("_next"),
        F.lag(stamp).over(w).alias("_prev"),
    )
    tagged = history.join(F.broadcast(versions), [stamp], "inner")
    old = tagged.where(F.col("_next").isNotNull()).withColumn("_pair", F.col("_next"))
    new = tagged.where(F.col("_prev").isNotNull()).withColumn("_pair", F.col(stamp))
    diff = diff_snapshots(old, new, keys, tracked, carry, strict, pair_keys=["_pair"])
    return diff.withColumnRenamed("_pair", stamp)


def key_violations(history: DataFrame, keys: Sequence[str], stamp: str = "snapshot_taken_at") -> DataFrame:
    """Per version, key values held by more than one row, and NULL keys."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (
        history.groupBy(stamp, *keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where((F.col("row_count") > 1) | any_null)
    )


def _key_states(history: DataFrame, keys: Sequence[str], tracked: Sequence[str], stamp: str) -> tuple[DataFrame, DataFrame]:
    """One state per key and version (the least tuple of tracked values) and the numbered versions."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    versions = numbered_versions(history, stamp)
    states = (
        history.where(present)
        .groupBy(*keys, stamp)
        .agg(F.min(F.struct(*[F.col(c) for c in tracked])).alias("_state"))
        .join(F.broadcast(versions), [stamp], "inner")
    )
    return states, versions


def validity_intervals(
    history: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    stamp: str = "snapshot_taken_at",
) -> DataFrame:
    """One row per run of consecutive versions in which a key kept one state.

    A key's state in a version is the least tuple of its tracked values over
    its rows there (NULL sorts first). A run breaks when the state changes or
    a version is skipped. ``valid_to`` is the version after the run, NULL if
    the run reaches the newest version. The window partitions by key over at
    most one row per version, so no key holds more rows than there are
    versions.
    """
    states, versions = _key_states(history, keys, tracked, stamp)
    w = Window.partitionBy(*keys).orderBy("_vno")
    starts = states.withColumn(
        "_new_run",
        F.when(
            F.lag("_vno").over(w).isNull()
            | (F.lag("_vno").over(w) != F.col("_vno") - 1)
            | ~F.lag("_state").over(w).eqNullSafe(F.col("_state")),
            F.lit(1),
        ).otherwise(F.lit(0)),
    ).withColumn("_run", F.sum("_new_run").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = starts.groupBy(*keys, "_run").agg(
        F.min("_vno").alias("_first"),
        F.max("_vno").alias("_last"),
        F.min_by("_state", "_vno").alias("_state"),
        F.min_by(F.col(stamp), F.col("_vno")).alias("valid_from"),
    )
    after = versions.select(F.col("_vno").alias("_after"), F.col(stamp).alias("valid_to"))
    out = runs.join(F.broadcast(after), runs["_last"] + 1 == after["_after"], "left")
    return out.select(
        *keys,
        *[F.col(f"_state.{c}").alias(c) for c in tracked],
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def column_change_counts(
    history: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    stamp: str = "snapshot_taken_at",
) -> DataFrame:
    """Per version after the first and per tracked column, keys whose value in it changed.

    A key is compared when it is present in a version and in the version just
    before it; its state in each is the least tuple of its tracked values, as
    in ``validity_intervals``. A value counts as changed unless both are equal
    or both NULL. Returns (stamp, column_name, paired_keys, changed_keys) with
    every tracked column of every later version, zeros included.

    The aggregate to one state per key and version runs map-side first, so
    the window by key then holds at most one row per version.
    """
    states, versions = _key_states(history, keys, tracked, stamp)
    w = Window.partitionBy(*keys).orderBy("_vno")
    paired = states.select(
        stamp,
        "_vno",
        "_state",
        F.lag("_vno").over(w).alias("_prev_vno"),
        F.lag("_state").over(w).alias("_prev"),
    ).where(F.col("_prev_vno") == F.col("_vno") - 1)
    counts = paired.groupBy(stamp).agg(
        F.count(F.lit(1)).alias("paired_keys"),
        *[
            F.count_if(~F.col(f"_state.{c}").eqNullSafe(F.col(f"_prev.{c}"))).alias(f"_changed_{i}")
            for i, c in enumerate(tracked)
        ],
    )
    later = versions.where(F.col("_vno") > 1).select(stamp)
    filled = later.join(counts, [stamp], "left").select(
        stamp,
        F.coalesce(F.col("paired_keys"), F.lit(0)).alias("paired_keys"),
        *[F.coalesce(F.col(f"_changed_{i}"), F.lit(0)).alias(f"_changed_{i}") for i in range(len(tracked))],
    )
    per_column = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_changed_{i}").alias("changed_keys"))
            for i, c in enumerate(tracked)
        ]
    )
    return filled.select(stamp, "paired_keys", F.inline(per_column)).select(
        stamp, "column_name", "paired_keys", "changed_keys"
    )


def key_reappearances(history: DataFrame, keys: Sequence[str], stamp: str = "snapshot_taken_at") -> DataFrame:
    """Keys that were absent from one or more versions and then present again.

    One row per return: the key, the version it was last seen in before the
    gap, the version it came back in and how many versions it missed. The
    history is first reduced to distinct (key, version) pairs, map-side, so
    the window by key holds at most one row per version.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    versions = numbered_versions(history, stamp)
    seen = history.where(present).select(*keys, stamp).distinct().join(F.broadcast(versions), [stamp], "inner")
    w = Window.partitionBy(*keys).orderBy("_vno")
    gaps = seen.select(
        *keys,
        F.lag(stamp).over(w).alias("last_seen_at"),
        F.col(stamp).alias("returned_at"),
        (F.col("_vno") - F.lag("_vno").over(w) - 1).alias("versions_absent"),
    )
    return gaps.where(F.col("versions_absent") > 0)


def append_snapshot(stamped: DataFrame, history_path: str, fmt: str = "parquet") -> None:
    """Append a stamped copy, every column, to the history stored at ``history_path``.

    Appending by path never replaces earlier versions, even from a new
    session whose catalog has forgotten the table. Each append writes new
    files that hold one stamp, so version filters skip other files by their
    statistics.
    """
    session = stamped.sparkSession
    before = session.conf.get(STORED_TIME, None)
    session.conf.set(STORED_TIME, "TIMESTAMP_MICROS")  # the default form has no statistics to skip files by
    try:
        stamped.write.mode("append").format(fmt).save(history_path)
    finally:
        session.conf.unset(STORED_TIME) if before is None else session.conf.set(STORED_TIME, before)
