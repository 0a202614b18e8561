"""The reporting layer: a fact table of sold lines and the dimension tables it joins to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.plans.orders import ORDER_KEY, newest_orders, order_label_columns, priced_line_amount
from silverline.plans.rates import orders_in_inr_asof

FACTS = "sales_facts"
#: Dimension tables and the id that facts join them by.
DIMENSIONS = {"outlets": "outlet_id", "menu_items": "item_id", "guests": "customer_id"}


def sales_facts(orders: DataFrame, items: DataFrame, rates: DataFrame) -> DataFrame:
    """Every order line once, with its order's newest state and its value in INR.

    Lines of orders that were never exported stay, without order columns. The
    rate is the latest one published on or before the order's day.
    """
    needed = ("outlet_id", "customer_id", "order_placed_at", "order_type", "order_status")
    labelled = newest_orders(orders, needed).withColumns(order_label_columns()).select(
        ORDER_KEY, F.to_date("order_placed_at").alias("order_date"), "outlet_id", "customer_id", "order_type_clean", "order_status_clean"
    )
    rated = orders_in_inr_asof(orders, rates).select(ORDER_KEY, "rate_to_inr")
    lines = items.select(ORDER_KEY, "line_no", "item_id", "quantity", "unit_price").dropDuplicates([ORDER_KEY, "line_no"])
    joined = lines.join(labelled, [ORDER_KEY], "left").join(rated, [ORDER_KEY], "left").withColumn("line_total", priced_line_amount())
    return joined.select(
        ORDER_KEY, "line_no", "order_date", "outlet_id", "customer_id", "item_id", "order_type_clean", "order_status_clean",
        "quantity", "line_total", (F.col("line_total").cast("double") * F.col("rate_to_inr")).alias("line_total_inr"),
    )


def dimension(source: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """One row for each id of ``source`` or ``facts``; ids that only facts have get no attributes.

    Of several rows of one id, the greatest is taken.
    """
    rest = [c for c in source.columns if c != key]
    known = source.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*rest)).alias("row")).select(key, "row.*")
    used = facts.select(key).where(F.col(key).isNotNull()).distinct()
    return known.unionByName(used.join(known, [key], "left_anti"), allowMissingColumns=True)


def check_dimension(facts: DataFrame, rows: DataFrame, key: str) -> None:
    """Fail unless every id that facts use finds exactly one row."""
    ids = rows.groupBy(key).agg(F.count(F.lit(1)).alias("found"))
    used = facts.select(key).where(F.col(key).isNotNull()).distinct()
    wrong = used.join(ids, [key], "left").where("found IS NULL OR found > 1").limit(1).collect()
    if wrong:
        raise ValueError(f"{key} {wrong[0][0]} finds {wrong[0].found or 0} rows of its dimension")


def publish_sales_facts(spark: SparkSession, facts: DataFrame, sources: dict[str, DataFrame], path: str) -> DataFrame:
    """Store ``facts`` and a dimension for each of ``sources`` (named as in DIMENSIONS) under ``path``; returns the stored facts."""
    facts.write.mode("overwrite").parquet(f"{path}/{FACTS}")
    stored = spark.read.parquet(f"{path}/{FACTS}")
    for name, source in sources.items():
        key = DIMENSIONS[name]
        dimension(source, stored, key).write.mode("overwrite").parquet(f"{path}/{name}")
        check_dimension(stored, spark.read.parquet(f"{path}/{name}"), key)
    return stored
