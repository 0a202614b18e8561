"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's 64-bit fingerprint is the bitwise majority of its word shingles'
hashes. Fingerprints that differ in at most a few bits link their documents.

Links are found among distinct fingerprints only, so exact copies cost one row
however many there are. Two fingerprints within ``radius`` bits agree in all
but ``radius`` of the blocks the 64 bits are cut into; every choice of agreeing
blocks is a shard key, so each link lies inside some shard. A task builds a
BK-tree per shard (children keyed by their integer Hamming distance to the
parent) and follows, for every fingerprint, only the edges within the radius.
A shard with very many fingerprints is dealt into several trees, each searched
with all fingerprints of the shard. Tasks return a spanning forest of the
links they find rather than all pairs; components of the forest are those of
the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.lookups import attach_by_key
from silverline.operators.components import linked_components
from silverline.session import checkpoint_root

SEED = 42
BITS = 64
#: Fingerprints a shard's tree holds at most before the shard gets another tree,
#: and how many a task gathers before it searches them.
TREE_SIZE = 50_000
#: Pairs of a fingerprint and a tree node that are compared at once.
FRONTIER = 1 << 20


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority of the XXH64 hashes of the text's word shingles; 0 without words.

    A-Z are lower-cased and words end at ASCII white space. Repeated shingles
    count each time; fewer words than ``shingle`` make one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1).tolist()
    ends = ends.tolist()[shingle - 1 :] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], dtype="<u8")
    few = 255  # as many bits as a byte can count
    padded = np.zeros(-(-len(hashes) // few) * few, dtype="<u8")
    padded[: len(hashes)] = hashes
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, few, BITS)
    counts = np.add.reduce(bits, axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint's 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"]
            )

    texts = documents.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
    return texts.mapInArrow(run, "doc_id long, fingerprint long")


class Forest:
    """BK-trees over the distinct values of many shards, built and searched together.

    ``shard`` numbers each value's shard. Node ``n``'s child at distance ``d``
    is found under the code ``n * (BITS + 1) + d`` in a sorted array.
    """

    def __init__(self, values: np.ndarray, shard: np.ndarray):
        self.values = values
        self.root = np.full(int(shard.max(initial=-1)) + 1, -1)
        codes, children = [], []
        rest = np.argsort(shard, kind="stable")
        place = shard[rest].astype(np.int64)
        top = True
        while len(rest):
            first = np.append(True, place[1:] != place[:-1])
            nodes = rest[first]
            if top:
                self.root[place[first]] = nodes
            else:
                codes.append(place[first])
                children.append(nodes)
            parent = nodes[np.cumsum(first) - 1][~first]
            rest = rest[~first]
            place = parent * (BITS + 1) + np.bitwise_count(values[rest] ^ values[parent])
            order = np.argsort(place, kind="stable")
            rest, place, top = rest[order], place[order], False
        self.codes = np.concatenate(codes) if codes else np.empty(0, np.int64)
        self.children = np.concatenate(children) if children else np.empty(0, np.int64)
        order = np.argsort(self.codes)
        self.codes, self.children = self.codes[order], self.children[order]

    def within(self, wanted: np.ndarray, shard: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (position in ``wanted``, node) that differ in at most ``radius`` bits."""
        root = self.root[shard]
        todo = [(np.flatnonzero(root >= 0), root[root >= 0])]
        while todo:
            query, node = todo.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                todo += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            apart = np.bitwise_count(wanted[query] ^ self.values[node]).astype(np.int64)
            near = apart <= radius
            yield query[near], node[near]
            base = node * (BITS + 1)
            low = np.searchsorted(self.codes, base + np.maximum(apart - radius, 0))
            count = np.searchsorted(self.codes, base + np.minimum(apart + radius, BITS), "right") - low
            if total := int(count.sum()):
                step = np.arange(total) - np.repeat(np.cumsum(count) - count, count)
                todo.append((np.repeat(query, count), self.children[np.repeat(low, count) + step]))


def merge_links(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give linked positions one label, the least position linked; ``label`` is changed in place."""
    while True:
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            return
        left, right = left[apart], right[apart]
        np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (label != (up := label[label])).any():
            label[:] = up


def _forest_links(values: np.ndarray, tree: np.ndarray, shard: np.ndarray, part: np.ndarray, radius: int):
    """A spanning forest of the links in each shard's part, as pairs of values."""
    group = np.cumsum(np.append(False, (shard[1:] != shard[:-1]) | (part[1:] != part[:-1])))
    in_tree = np.flatnonzero(tree)
    forest = Forest(values[in_tree], group[in_tree])
    if len(forest.root) <= group[-1]:
        forest.root = np.append(forest.root, np.full(group[-1] + 1 - len(forest.root), -1))
    label = np.arange(len(values))
    for query, node in forest.within(values, group, radius):
        merge_links(label, query, in_tree[node])
    moved = label != np.arange(len(values))
    return values[moved], values[label[moved]]


def fingerprint_links(values: DataFrame, radius: int = 3, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) whose components are those of all pairs within ``radius`` bits.

    ``values`` has distinct longs in ``fingerprint``. The number of blocks the
    bits are cut into grows with their count, so shards stay small.
    """
    blocks = radius + 1
    many = values.count()
    while blocks < BITS and many >> (BITS * (blocks - radius) // blocks) > 1000:
        blocks += 1
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [
        sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in chosen)
        for chosen in combinations(range(blocks), blocks - radius)
    ]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("mask", "bits")
    keyed = values.select("fingerprint", keys)
    large = keyed.groupBy("mask", "bits").count().where(F.col("count") > tree_size)
    trees = large.select("mask", "bits", F.ceil(F.col("count") / tree_size).cast("int").alias("trees"))
    dealt = (
        keyed.join(trees, ["mask", "bits"], "left")
        .withColumn("trees", F.coalesce("trees", F.lit(1)))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
        .withColumn("in_tree", F.pmod(F.xxhash64("fingerprint"), F.col("trees")) == F.col("part"))
        .select("fingerprint", "in_tree", F.xxhash64("mask", "bits").alias("shard"), "part")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def search(rows: list[np.ndarray]) -> pa.RecordBatch:
            a, b = _forest_links(rows[0].view(np.uint64), *rows[1:], radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            held.append(tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns))
            if sum(len(h[0]) for h in held) >= 4 * tree_size:
                rows = [np.concatenate(c) for c in zip(*held)]
                ends = np.flatnonzero((rows[2][1:] != rows[2][:-1]) | (rows[3][1:] != rows[3][:-1]))
                if len(ends):
                    cut = ends[-1] + 1
                    yield search([c[:cut] for c in rows])
                    rows = [c[cut:] for c in rows]
                held = [tuple(rows)]
        if held and len(held[0][0]) + len(held) > 1:
            yield search([np.concatenate(c) for c in zip(*held)])

    gathered = dealt.repartition("shard", "part").sortWithinPartitions("shard", "part")
    return gathered.mapInArrow(run, "a long, b long")


def near_duplicates(
    documents: DataFrame, shingle: int = 3, radius: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's fingerprint and the least id it is linked to, itself included.

    Documents whose fingerprints differ in at most ``radius`` bits are linked,
    transitively. One row (doc_id, fingerprint, component_id) per row given;
    the fingerprint is 16 hexadecimal digits. Texts without words, NULL and
    empty ones among them, have fingerprint zero and are linked like others.
    A NULL id gets a row but never names a component.
    """
    checkpoint_root(documents.sparkSession)
    marked = fingerprints(documents, shingle, doc_id, text).checkpoint()
    values = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("fingerprint").alias("copies"))
    labels = linked_components(fingerprint_links(values.select("fingerprint"), radius), "a", "b")
    named = values.join(labels.withColumnRenamed("node", "fingerprint"), ["fingerprint"], "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    found = named.join(ids, ["component"]).select("fingerprint", "component_id", "copies")
    spread = F.xxhash64("doc_id")
    return attach_by_key(marked, found, "fingerprint", "component_id", "copies", marked.count(), spread).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
