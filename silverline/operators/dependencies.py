"""Which columns of a table decide others, but for a few rows.

A set of columns decides another column if few rows have to go until rows that
agree in the set also agree in the column. The search goes up the lattice of
column sets: pairs are only tried for a column that neither of the two decides.

What has to go from separate parts of the rows has to go from all of them. So a
first look at chunks of rows, each within its task, rules out most candidates
without a shuffle. The others have their groups counted over the whole table, one
set of deciding columns after another, and only groups of several rows are
compared. The shuffle files of a set are given up before the next one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from silverline.session import work_area

CHUNK = 100_000
#: So many of a set's largest groups are counted before they are shuffled; any others meet in one task each.
LARGE = 200

#: Positions of two deciding columns (twice the same if there is one) and of the decided one.
Candidate = tuple[int, int, int]


def _by_set(candidates: Sequence[Candidate]) -> dict[tuple[int, int], list[int]]:
    decided: dict[tuple[int, int], list[int]] = {}
    for a, b, c in candidates:
        decided.setdefault((a, b), []).append(c)
    return decided


def _numbered(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _removed(group: np.ndarray, value: np.ndarray) -> int:
    """Least number of rows to remove until each group has one value."""
    size = int(value.max()) + 1
    both, count = np.unique(group * size + value, return_counts=True)
    group = both // size
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    return int(count.sum() - np.maximum.reduceat(count, first).sum())


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of CHUNK rows or a few more at a time, values numbered from 0."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= CHUNK:
            yield [_numbered(c.to_numpy()) for c in pa.Table.from_batches(held).columns]
            held, rows = [], 0
    if rows:
        yield [_numbered(c.to_numpy()) for c in pa.Table.from_batches(held).columns]


def _least(values: DataFrame, candidates: Sequence[Candidate]) -> dict[Candidate, int]:
    """At least so many rows have to go for each candidate: those of each chunk by itself."""
    decided = _by_set(candidates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _chunks(batches):
            found = []
            for (a, b), dependents in decided.items():
                group = columns[a] if a == b else _numbered(columns[a] * (int(columns[b].max()) + 1) + columns[b])
                found += [(a, b, c, _removed(group, columns[c])) for c in dependents]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b", "c", "removed"])

    least = values.mapInArrow(run, "a long, b long, c long, removed long").groupBy("a", "b", "c").agg(F.sum("removed").alias("removed"))
    return {(r.a, r.b, r.c): r.removed for r in least.collect()}  # a row for each candidate


def _exceptions(rows: DataFrame, dependents: Sequence[int]) -> DataFrame:
    """For each decided column, the rows to remove from the groups of ``rows``."""
    each = rows.select("group", F.inline(F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"c{c}").alias("value")) for c in dependents])))
    counts = each.groupBy("group", "c", "value").count()
    removed = counts.groupBy("group", "c").agg((F.sum("count") - F.max("count")).alias("removed"))
    return removed.groupBy("c").agg(F.sum("removed").alias("removed"))


def _counted(values: DataFrame, a: int, b: int, dependents: Sequence[int]) -> dict[Candidate, int]:
    """Least number of rows to remove until the columns ``a`` and ``b`` decide each of ``dependents``."""
    rows = values.select(F.xxhash64(f"c{a}", f"c{b}").alias("group"), *[f"c{c}" for c in dependents])
    top = rows.agg(F.expr(f"approx_top_k(group, {LARGE})").alias("top")).first().top or []
    rest = ~F.col("group").isin([t["item"] for t in top])
    # Of most small groups there is one row, which needs no comparison.
    members = F.count("*").over(Window.partitionBy("group"))
    small = rows.where(rest).withColumn("members", members).where("members > 1")
    parts = [_exceptions(small, dependents), _exceptions(rows.where(~rest), dependents)]
    total = reduce(DataFrame.unionAll, parts).groupBy("c").agg(F.sum("removed").alias("removed")).collect()
    return dict.fromkeys([(a, b, c) for c in dependents], 0) | {(a, b, r.c): r.removed for r in total}


def _deciding(values: DataFrame, candidates: Sequence[Candidate], allowed: int) -> dict[Candidate, int]:
    """The candidates with no more than ``allowed`` exceptions, and these."""
    if not candidates:
        return {}
    least = _least(values, candidates)
    left = _by_set([c for c in candidates if least.get(c, 0) <= allowed])
    total: dict[Candidate, int] = {}
    for (a, b), dependents in left.items():
        total |= _counted(values, a, b, dependents)
    return {c: n for c, n in total.items() if n <= allowed}


def column_dependencies(rows: DataFrame, percent: int = 5) -> DataFrame:
    """Columns, alone or in pairs, that decide another column of ``rows`` but for ``percent`` of its rows.

    Returns determinant (two names are joined by '+'), dependent and exceptions,
    the least number of rows to remove. Rows count once each if they are equal
    after text is stripped of spaces and lower-cased; NULL equals only NULL. In an
    empty table every column decides every other. Values are told apart by a hash
    of 64 bits.
    """
    names = rows.columns
    plain = [
        F.lower(F.trim(F.col(f"`{f.name}`"))) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`") for f in rows.schema
    ]
    hashes = [F.xxhash64(v.isNull(), v).alias(f"c{k}") for k, v in enumerate(plain)]
    folder = f"{work_area(rows.sparkSession, 'column-values')}/values"
    rows.select(*hashes).distinct().write.parquet(folder)
    session = rows.sparkSession.newSession()
    session.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    values = session.read.schema(", ".join(f"c{k} long" for k in range(len(names)))).parquet(folder)
    allowed = values.count() * percent // 100
    places = range(len(names))
    found = _deciding(values, [(a, a, c) for a in places for c in places if a != c], allowed)
    pairs = [
        (a, b, c)
        for a, b in combinations(places, 2)
        for c in places
        if c not in (a, b) and (a, a, c) not in found and (b, b, c) not in found
    ]
    found |= _deciding(values, pairs, allowed)
    result = [(names[a] if a == b else f"{names[a]}+{names[b]}", names[c], n) for (a, b, c), n in found.items()]
    return rows.sparkSession.createDataFrame(result, "determinant string, dependent string, exceptions bigint")
