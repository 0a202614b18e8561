"""Pairs of texts that are nearly alike, found without comparing all pairs.

A text is the set of its pieces. Two sets can only be as similar as asked for if
they share one of their rarest pieces, so each text is joined on those alone
(prefix filtering), and only to texts of a fitting size. The shorter text of a pair
needs fewer rare pieces than the longer one. Of those that meet, most are told apart
by where in their order they do, and by a 64-bit summary of their pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_pieces(text: Column, size: int = 3) -> Column:
    """The distinct runs of ``size`` characters; a shorter text is its own only piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda k: F.substring(text, k, F.lit(size))))


def similar_texts(texts: DataFrame, least: float, text: str = "text") -> DataFrame:
    """Pairs (text_a, text_b, similarity) of different texts sharing at least ``least`` of their pieces.

    The similarity is the number of pieces in both over the number in either.
    ``texts`` has distinct, non-empty texts; text_a comes first in code point
    order. Every such pair is found once.
    """
    named = texts.select(F.col(text).alias("text"))
    # Pieces are compared by 64-bit hashes, several times as fast as by text.
    pieces = named.select("text", F.explode(text_pieces(F.col("text"))).alias("piece")).withColumn("piece", F.xxhash64("piece"))
    texts_with = pieces.groupBy("piece").agg(F.count("piece").alias("texts"))
    ranked = pieces.join(texts_with, ["piece"]).groupBy("text").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("texts", "piece"))), lambda x: x["piece"]).alias("pieces"),
        F.bit_or(F.expr("shiftleft(1L, cast(piece & 63 AS int))")).alias("bits"),
    ).withColumn("size", F.size("pieces"))
    # Few bytes make many pairs here, so the join keeps all its tasks whatever their size.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def keyed(side: str, share: float) -> DataFrame:
        """Texts by their rarest pieces; whoever shares none of these lacks ``share`` of the text's pieces."""
        rarest = F.col("size") - F.ceil(F.col("size") * share - 1e-9) + 1  # the small allowance is for rounding
        rare = F.posexplode(F.slice("pieces", F.lit(1), rarest.cast("int"))).alias("place", "piece")
        rows = ranked.select("text", "pieces", "bits", "size", rare).repartition(tasks, "piece")
        return rows.select("piece", *[F.col(c).alias(f"{c}_{side}") for c in ("text", "pieces", "bits", "size", "place")])

    # Two texts share at least this many pieces, which is most of the shorter one's.
    needed = (F.col("size_s") + F.col("size_l")) * (least / (1 + least)) - 1e-9
    ordered = (F.col("size_s") < F.col("size_l")) | ((F.col("size_s") == F.col("size_l")) & (F.col("text_s") < F.col("text_l")))
    possible = F.col("size_s") >= F.col("size_l") * least - 1e-9
    for one, other in ("sl", "ls"):
        lacking = F.bit_count(F.col(f"bits_{one}").bitwiseAND(F.bitwise_not(f"bits_{other}")))
        possible &= (F.col(f"size_{one}") - F.col(f"place_{one}") >= needed) & (F.col(f"size_{one}") - lacking >= needed)
    # A pair meets on every rare piece it shares and is kept on the first.
    common = F.array_intersect("pieces_s", "pieces_l")
    met = keyed("s", 2 * least / (1 + least)).join(keyed("l", least), ["piece"])
    met = met.where(possible & ordered & (F.get(common, F.lit(0)) == F.col("piece")))
    similarity = F.size(common) / (F.col("size_s") + F.col("size_l") - F.size(common))
    pairs = met.select(
        F.least("text_s", "text_l").alias("text_a"), F.greatest("text_s", "text_l").alias("text_b"), similarity.alias("similarity")
    )
    return pairs.where(F.col("similarity") >= least)
