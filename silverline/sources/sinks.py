"""Writing outputs whose reruns must replace only what they cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def publish_partitions(
    df: DataFrame, path: str, partition_by: str, fmt: str = "parquet", one_file_per_partition: bool = False
) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds.

    Dynamic partition overwrite leaves every partition the frame does not
    cover as it was, so a rerun for one day replaces that day only. NULL
    partition values land in Spark's default partition and read back as NULL.

    ``one_file_per_partition`` gathers each partition's rows into one task
    first; use it only for tables whose partitions are small, such as one day
    of rates. Otherwise rows are rebalanced by partition value: adaptive
    execution splits a hot partition across tasks and merges small ones, so
    each partition gets a few files of a sensible size rather than one file
    from every task that held one of its rows.
    """
    if one_file_per_partition:
        df = df.repartition(F.col(partition_by))
    else:
        df = df.hint("rebalance", partition_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .format(fmt)
        .save(path)
    )


def read_published(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a published table with its declared schema, so partition values keep their types."""
    return spark.read.schema(schema).format(fmt).load(path)
