"""Keyed merge of batches into a stored table, keeping each key's newest row.

The stored table is cut into hash buckets of the key. A merge writes its batch's
newest row per key to a new folder, which becomes the newest run of each bucket
it touches; a reader keeps the newest row per key over all runs. Once a bucket has
RUNS runs that are no larger than what came after them, they are folded into one,
so a row is rewritten a few times only, however many batches follow, and a bucket
never has many runs. One row in the commit log names each folder, so a merge that
stops early leaves the table as it was, and a restarted run resumes after the
last committed batch. Because "newest wins" is commutative and idempotent,
re-applying a batch, or applying batches in another order, gives the same
table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from silverline.operators.versions import latest_versions

BUCKET = "_bucket"
#: ``rows`` and ``replaces`` go with ``buckets``: the rows written and how many of the bucket's newest runs they replace (NULL: all).
#: A fold has no ``batch_id``.
COMMIT = (
    "number int, batch_id string, folder string, buckets array<int>, rows array<long>, replaces array<int>, "
    "keys array<string>, order_by string"
)
RUNS = 8


def _read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def committed_batches(spark: SparkSession, store: str) -> set[str]:
    """Ids of the batches already merged into ``store``."""
    return {r.batch_id for r in _commits(spark, store) if r.batch_id is not None}


def _commits(spark: SparkSession, store: str) -> list[Row]:
    """The commit log in order: one row per merge or fold, however many rows it wrote."""
    log = _read_or_none(spark, f"{store}/_commits", COMMIT)
    return [] if log is None else log.orderBy("number").collect()


def _bucket_runs(commits: Sequence[Row]) -> dict[int, list[tuple[str, int]]]:
    """Each bucket's runs, oldest first: the folder and its number of rows."""
    runs: dict[int, list[tuple[str, int]]] = {}
    for c in commits:
        for k, b in enumerate(c.buckets):
            earlier = runs.get(b, [])
            kept = [] if c.replaces is None else earlier[: len(earlier) - c.replaces[k]]
            runs[b] = [*kept, (f"{c.folder}/{BUCKET}={b}", c.rows[k] if c.rows else 0)]
    return runs


def _foldable(rows: Sequence[int]) -> int:
    """How many of the newest runs, given the rows of all, are due to be folded into one."""
    total = count = 0
    for n in reversed(rows):
        if count and n > total:
            break
        total, count = total + n, count + 1
    return count if count >= RUNS else 0


def _write_run(
    spark: SparkSession, rows: DataFrame, store: str, bucket: Column, keys: Sequence[str], order_by: str,
    batch_id: str | None = None, replaces: dict[int, int] | None = None,
) -> None:
    """Write the newest of ``rows`` as one run of each bucket they touch, and commit it."""
    folder = f"merge-{uuid.uuid4().hex}"
    newest = latest_versions(rows, keys, order_by).withColumn(BUCKET, bucket)
    newest.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{store}/{folder}")
    written = spark.read.schema(f"{BUCKET} int").parquet(f"{store}/{folder}").groupBy(BUCKET).count().orderBy(BUCKET).collect()
    buckets, counts = [r[0] for r in written], [r[1] for r in written]
    replaced = [(replaces or {}).get(b, 0) for b in buckets]
    commit = [(len(_commits(spark, store)), batch_id, folder, buckets, counts, replaced, list(keys), order_by)]
    spark.createDataFrame(commit, COMMIT).coalesce(1).write.mode("append").parquet(f"{store}/_commits")


def _check_layout(spark: SparkSession, store: str, buckets: int) -> None:
    """Record the bucket count of a new store, or check it against the recorded one."""
    layout = _read_or_none(spark, f"{store}/_layout", "buckets int")
    if layout is None:
        spark.createDataFrame([(buckets,)], "buckets int").write.mode("errorifexists").parquet(f"{store}/_layout")
        return
    recorded = layout.first()[0]
    if recorded != buckets:
        raise ValueError(f"the store at {store} uses {recorded} buckets; this merge asked for {buckets}")


def merge_newest(
    spark: SparkSession,
    batch: DataFrame,
    store: str,
    keys: Sequence[str],
    order_by: str,
    batch_id: str,
    buckets: int = 64,
) -> None:
    """Merge ``batch`` into the table at ``store`` as one commit.

    ``buckets`` is the unit of rewrite: runs are folded bucket by bucket. Choose
    it so one bucket is a modest share of the table (thousands for a very
    large one). The count is recorded with the store on its first merge, and
    a merge with another count is refused: it would file a key's rows under
    two buckets and keep both.
    """
    _check_layout(spark, store, buckets)
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")
    _write_run(spark, batch, store, bucket, keys, order_by, batch_id)
    runs = _bucket_runs(_commits(spark, store))
    due = {b: n for b, r in runs.items() if (n := _foldable([rows for _, rows in r]))}
    if due:
        stored = spark.read.parquet(*[f"{store}/{path}" for b, n in due.items() for path, _ in runs[b][-n:]])
        _write_run(spark, stored, store, bucket, keys, order_by, replaces=due)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The merged table as of the last commit."""
    commits = _commits(spark, store)
    runs = _bucket_runs(commits).values()
    stored = spark.read.parquet(*[f"{store}/{path}" for run in runs for path, _ in run])
    if all(len(run) == 1 for run in runs):
        return stored
    return latest_versions(stored, commits[-1]["keys"], commits[-1].order_by)
