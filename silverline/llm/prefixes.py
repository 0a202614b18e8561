"""The trie of conversation prefixes: which conversations begin alike, and for how long.

Conversations are read in shards of neighbouring ids. A shard has one bitmap for
every turn at every position, with a bit for each conversation that has it there.
Its trie is walked depth first: intersecting a node's bitmap with the bitmaps of
the next position gives its children, their bit counts the conversations in
them. Only digests of turns are shuffled, never their texts.

A node is known by a digest of all turns down to it, so the same node found by
several shards is added up by a grouping. Since shards hold ranges of ids, the
shards' lists of ending conversations stand in order one after the other.

What a node's whole subtree adds up to is found by doubling: every node adds its
sum to the node 1, 2, 4, ... steps above it in turn. This is done for nodes with
several conversations only; below any other there is a single path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.lookups import CROWDED, attach_by_key
from silverline.session import checkpoint_root

#: A shard is full with so many turns, or as many conversations as the caller says.
SHARD_TURNS = 200_000
ROOT = b""
NODES = "node binary, above array<binary>, depth long, n_convs long, conv_id long, chars long, ends string"
_TYPES = [pa.binary(), pa.list_(pa.binary()), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
_NAMES = [f.split()[0] for f in NODES.split(", ")]


def shard_nodes(conversations: list[tuple[int, list[tuple[bytes, int]]]]) -> Iterator[tuple]:
    """The nodes, as in NODES, of conversations given in order of id as (id, [(digest of a turn, its characters)])."""
    ids = [c for c, _ in conversations]
    turns = [t for _, t in conversations]
    bitmaps: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for k, own in enumerate(turns):
        ending[len(own)] = ending.get(len(own), 0) | 1 << k
        for position, (turn, _) in enumerate(own):
            bitmaps[position, turn] = bitmaps.get((position, turn), 0) | 1 << k
    path: list[bytes] = []  # digests of the nodes from the root down to the one at hand
    waiting = [(0, (1 << len(ids)) - 1, ROOT, 0)]
    while waiting:
        depth, members, node, chars = waiting.pop()
        del path[depth:]
        above = [path[depth - (1 << k)] for k in range(depth.bit_length())]
        path.append(node)
        ends = members & ending.get(depth, 0)
        ended = ",".join(str(ids[k]) for k in set_bits(ends)) if ends else None
        yield node, above, depth, members.bit_count(), ids[first_bit(members)], chars, ended
        left = members & ~ends
        while left:
            turn, size = turns[first_bit(left)][depth]
            child = left & bitmaps[depth, turn]
            waiting.append((depth + 1, child, hashlib.blake2b(node + turn, digest_size=16).digest(), size))
            left &= ~child


def first_bit(bitmap: int) -> int:
    return (bitmap & -bitmap).bit_length() - 1


def set_bits(bitmap: int) -> Iterator[int]:
    """The places of the set bits, ascending."""
    for start, byte in enumerate(bitmap.to_bytes((bitmap.bit_length() + 7) // 8, "little")):
        while byte:
            yield start * 8 + first_bit(byte)
            byte &= byte - 1


def _read_shards(batches: Iterator[pa.RecordBatch], shard: int) -> Iterator[pa.RecordBatch]:
    """Nodes of the conversations in rows (conv_id, digest, chars), sorted by conversation and turn."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    held, size = [], 0
    for conv_id, own in groupby(rows, lambda r: r[0]):
        held.append((conv_id, [(turn, chars) for _, turn, chars in own if turn is not None]))
        size += len(held[-1][1])
        if len(held) >= shard or size >= SHARD_TURNS:
            yield from _node_batches(held)
            held, size = [], 0
    if held:
        yield from _node_batches(held)


def _node_batches(conversations: list) -> Iterator[pa.RecordBatch]:
    found = []
    for node in shard_nodes(conversations):
        found.append(node)
        if len(found) == 10_000:
            yield _batch(found)
            found = []
    yield _batch(found)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_TYPES)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], _NAMES)


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists of ids, joined in the order given; only one list is held at a time."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for node, lists in groupby(rows, lambda r: r[0]):
        digest = hashlib.sha256(next(lists)[2].encode())
        for _, _, more in lists:
            digest.update(b"," + more.encode())
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, shard: int = 4096, crowded: int = CROWDED,
    conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """One row per distinct sequence of first turns, from the root without turns.

    ``conversations`` may name further conversations that have no turns; ``shard``
    is how many are put into one set of bitmaps, ``crowded`` as in ``attach_by_key``. A node's
    members are the conversations that begin with its turns. Returns conv_id (the
    smallest member), depth, parent_conv_id (the parent's conv_id), n_convs,
    n_children, n_leaves (childless nodes in its subtree, itself included),
    saved_tokens (for the whole subtree, characters of a node's last text for
    every member but the first) and ends_sha256 (of the members that end there,
    ids ascending and joined by commas).

    Turns go by ``turn``, NULL first; where it ties, their order depends on role
    and text alone. Repeated rows are turns of their own. A NULL role or text is an empty one. Rows without a
    conversation id are left out, and no conversations give no rows. The digests
    of one conversation's turns have to fit a task.
    """
    checkpoint_root(turns.sparkSession)
    role_text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    spelled = F.concat(F.length(role_text[0]).cast("string"), F.lit(":"), *role_text)
    rows = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"),
        F.unhex(F.substring(F.sha2(spelled.cast("binary"), 256), 1, 32)).alias("digest"),
        F.length(role_text[1]).cast("long").alias("chars"),
        F.col(turn).alias("turn"),
    )
    if conversations is not None:
        ids = conversations.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).cast("long").alias("conv_id"))
        rows = rows.unionByName(ids, allowMissingColumns=True)
    sharded = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
    parts = sharded.select("conv_id", "digest", "chars").mapInArrow(
        lambda batches: _read_shards(batches, shard), NODES
    ).checkpoint()

    nodes = parts.groupBy("node").agg(
        F.first("above").alias("above"),
        F.first("depth").alias("depth"),
        F.first("chars").alias("chars"),
        F.sum("n_convs").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
    ).withColumn("parent", F.get("above", F.lit(0))).checkpoint()
    shared = F.col("n_convs") > 1
    many, deepest = nodes.agg(F.count("node"), F.max(F.when(shared, F.col("depth")))).first()

    below = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count("node").alias("n_children"), F.count_if(~shared).alias("single_children")
    )
    counted = nodes.join(below, ["node"], "left").fillna(0, ["n_children", "single_children"])
    sums = counted.where(shared).select(
        "node",
        "above",
        (F.col("single_children") + F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    for step in range((deepest or 0).bit_length()):
        up = F.get("above", F.lit(step))
        own = F.struct("node", "above", "n_leaves", "saved_tokens")
        sent = F.struct(up.alias("node"), F.lit(None).cast("array<binary>").alias("above"), "n_leaves", "saved_tokens")
        sums = sums.select(F.inline(F.when(up.isNull(), F.array(own)).otherwise(F.array(own, sent)))).groupBy("node").agg(
            F.first("above", ignorenulls=True).alias("above"),
            F.sum("n_leaves").alias("n_leaves"),
            F.sum("saved_tokens").alias("saved_tokens"),
        )

    ends = parts.where("ends IS NOT NULL").select("node", "conv_id", "ends")
    digests = ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(
        _digest_ends, "node binary, ends_sha256 string"
    )
    whole = counted.join(sums.drop("above"), ["node"], "left").join(digests, ["node"], "left")

    parents = counted.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    found = attach_by_key(whole, parents, "parent", "parent_conv_id", "n_children", many, F.col("node"), crowded)
    return found.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
