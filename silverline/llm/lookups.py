"""Looking up values by keys that very many rows may share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key with more than this part of all rows is looked up by broadcast, so there are fewer such keys than this.
CROWDED = 20_000


def attach_by_key(
    rows: DataFrame, table: DataFrame, key: str, value: str, held: str, total: int, spread: Column, crowded: int = CROWDED
) -> DataFrame:
    """``rows`` with the ``value`` that ``table`` has for their ``key``, NULL where it has none.

    ``table`` has each key once, with the number of rows that hold it in ``held``;
    ``total`` is the number of rows. A join by shuffling would put all rows of a
    key into one task. Rows of a crowded key get their value by broadcast before,
    and go by ``spread``, of the key's type and different for each, in that join.
    """
    many = F.col(held) * crowded > total
    few = table.where(many).select(key, F.col(value).alias("_known"))
    looked = rows.join(F.broadcast(few), [key], "left").withColumn(
        "_sought", F.when(F.col("_known").isNull(), F.col(key)).otherwise(spread)
    )
    rest = table.where(~many).select(F.col(key).alias("_sought"), F.col(value).alias("_found"))
    return looked.join(rest, ["_sought"], "left").withColumn(value, F.coalesce("_known", "_found")).drop("_known", "_found", "_sought")
