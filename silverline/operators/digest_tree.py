"""Snapshot diffs that only join key ranges whose content differs.

Keys are dealt by a hash into 2 ** DEPTH ranges. Each version gets a tree of
digests: one for every range, and one for every group of ranges above it, up to
the root. Two versions are compared from the root down, following only nodes that
differ. Rows of ranges that are equal are UNCHANGED without a join; the rest goes
through the usual diff. A tree is computed once for a version and can be stored
beside it, so a later diff reads digests instead of comparing rows.

This pays where few ranges hold a change: where changes are rarer than one in the
rows of a range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.operators.snapshots import UNCHANGED, diff_snapshots

#: Bits of a range's number, and how many of them a step down the tree adds.
DEPTH, STEP = 16, 4


def key_range(keys: Sequence[str]) -> Column:
    """The number of the range that a key belongs to."""
    return F.shiftrightunsigned(F.xxhash64(*[F.col(k) for k in keys]), 64 - DEPTH)


def digest_tree(version: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Digests of a version as (level, node, rows, digest, digest2, odd); level 0 is the root.

    A digest covers keys and ``columns``, in whatever order the rows come. ``odd``
    marks nodes with a NULL or repeated key, which only a join can pair rightly.
    """
    covered = [c for name in dict.fromkeys((*keys, *columns)) for c in (F.col(name), F.col(name).isNull())]
    no_key = F.lit(False)
    for k in keys:
        no_key = no_key | F.col(k).isNull()
    rows = version.select(
        *keys, key_range(keys).alias("_range"), no_key.alias("_odd"),
        F.xxhash64(F.lit(1), *covered).alias("_one"), F.xxhash64(F.lit(2), *covered).alias("_two"),
    )
    per_key = rows.groupBy(*keys, "_range", "_odd").agg(
        F.count(F.lit(1)).alias("_rows"), F.bit_xor("_one").alias("_one"), F.bit_xor("_two").alias("_two")
    )

    def summed(nodes: DataFrame, *by: str | Column) -> DataFrame:
        return nodes.groupBy(*by).agg(
            F.sum("rows").alias("rows"), F.bit_xor("digest").alias("digest"), F.bit_xor("digest2").alias("digest2"), F.max("odd").alias("odd")
        )

    ranges = summed(
        per_key.select(
            F.col("_range").alias("node"), F.col("_rows").alias("rows"), F.col("_one").alias("digest"),
            F.col("_two").alias("digest2"), (F.col("_odd") | (F.col("_rows") > 1)).alias("odd"),
        ),
        "node",
    )
    levels = F.array(*[
        F.struct(F.lit(level).alias("level"), F.shiftright("node", DEPTH - level).alias("above")) for level in range(0, DEPTH + 1, STEP)
    ])
    return summed(ranges.select("*", F.inline(levels)).drop("node").withColumnRenamed("above", "node"), "level", "node")


def differing_ranges(old: DataFrame, new: DataFrame) -> list[int]:
    """The ranges whose digests differ between two trees, or that are odd in one; at most 2 ** DEPTH numbers."""
    same = F.lit(True)
    for name in ("rows", "digest", "digest2"):
        same = same & F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    odd = F.coalesce("old.odd", F.lit(False)) | F.coalesce("new.odd", F.lit(False))
    nodes = [0]
    for level in range(0, DEPTH + 1, STEP):
        sides = []
        for tree, name in ((old, "old"), (new, "new")):
            at_level = tree.where(F.col("level") == level)
            if level:
                parents = tree.sparkSession.createDataFrame([(n,) for n in nodes], "parent long")
                at_level = at_level.join(F.broadcast(parents), F.shiftright("node", STEP) == F.col("parent"), "left_semi")
            sides.append(at_level.alias(name))
        both = sides[0].join(sides[1], F.col("old.node") == F.col("new.node"), "full")
        nodes = [r[0] for r in both.where(~same | odd).select(F.coalesce("old.node", "new.node")).collect()]
        if not nodes:
            break
    return nodes


def diff_by_digests(
    old: DataFrame, new: DataFrame, keys: Sequence[str], tracked: Sequence[str], ranges: Sequence[int],
    carry: str = "Status", strict: bool = False,
) -> DataFrame:
    """The rows of ``diff_snapshots``, joining only keys of the given ``ranges``.

    ``ranges`` comes from trees that cover the ``tracked`` columns and ``carry``.
    """
    listed = F.broadcast(old.sparkSession.createDataFrame([(n,) for n in ranges], "_range long"))
    sides = [side.withColumn("_range", key_range(keys)) for side in (old, new)]
    changed = diff_snapshots(*[s.join(listed, ["_range"], "left_semi") for s in sides], keys, tracked, carry, strict)
    value = F.col(carry)
    equal = sides[1].join(listed, ["_range"], "left_anti").select(
        *keys, value.alias(f"old_{carry.lower()}"), value.alias(f"new_{carry.lower()}"), F.lit(UNCHANGED).alias("change_type")
    )
    return changed.unionByName(equal)
