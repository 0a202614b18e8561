"""Values looked up by key, whether a key is crowded or not."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from silverline.llm.lookups import attach_by_key


@pytest.mark.parametrize("crowded", [1, 4, 1000])
def test_every_row_gets_its_keys_value(spark, crowded):
    rows = [(k, 1) for k in range(60)] + [(k, k) for k in range(60, 90)] + [(99, None), (98, 500)]
    frame = spark.createDataFrame(rows, "id long, key long")
    table = frame.where("key <> 500").groupBy("key").agg(F.count("key").alias("held"), (F.max("key") * 10).alias("value"))
    got = attach_by_key(frame, table, "key", "value", "held", len(rows), F.col("id"), crowded)
    want = {(k, key, None if key in (None, 500) else key * 10) for k, key in rows}
    assert got.columns == ["key", "id", "value"] and {(r.id, r.key, r.value) for r in got.collect()} == want and got.count() == len(rows)
