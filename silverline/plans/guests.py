"""Registered-guest identity: guests that are one person signed up several times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.operators.components import connected_components
from silverline.operators.similar import similar_texts
from silverline.plans.order_reports import guest_spend_by_currency
from silverline.plans.orders import newest_orders

# Digits of a phone number that identify it; country prefixes and trunk zeros drop off.
PHONE_KEY_DIGITS = 10


def email_key(email: Column) -> Column:
    """E-mail with white space stripped at both ends and lower-cased; NULL if empty."""
    stripped = F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""))
    return F.when(F.length(stripped) > 0, stripped)


def phone_key(phone: Column, digits: int = PHONE_KEY_DIGITS) -> Column:
    """The last ``digits`` digits 0-9 of the phone; NULL with fewer digits."""
    only = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(only) >= digits, F.substring(only, -digits, digits))


def guest_identity_clusters(guests: DataFrame) -> DataFrame:
    """Each guest with the least customer_id of its cluster and the cluster's size.

    Guests are linked through a shared e-mail key or phone key; clusters are
    the connected components of those links. A guest with no shared key is a
    cluster of one. A guest listed on several rows is one guest.
    """
    keyed = guests.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.concat(F.lit("e:"), email_key(F.col("email"))).alias("ek"),
        F.concat(F.lit("p:"), phone_key(F.col("phone"))).alias("pk"),
    )
    links = keyed.select("customer_id", F.explode(F.array("ek", "pk")).alias("link_key")).where(
        F.col("link_key").isNotNull()
    )
    shared = links.groupBy("link_key").agg(F.count(F.lit(1)).alias("_guests")).where(F.col("_guests") > 1)
    linked = links.join(shared.select("link_key"), ["link_key"], "left_semi")
    labels = connected_components(linked, "customer_id", "link_key")
    ids = guests.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    clustered = ids.join(labels, ["customer_id"], "left").select(
        "customer_id", F.coalesce(F.col("component"), F.col("customer_id")).alias("cluster_id")
    )
    sizes = clustered.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clustered.join(sizes, ["cluster_id"]).select("customer_id", "cluster_id", "cluster_size")


def guest_duplicate_spend(orders: DataFrame, guests: DataFrame, clusters: DataFrame) -> DataFrame:
    """Spend per identity cluster and billing currency, merging a person's repeat sign-ups.

    ``clusters`` is the output of ``guest_identity_clusters``. Orders are
    first reduced to one row per guest and currency (map-side), so the join
    to the clusters and the final aggregate move rows sized by the guests,
    never by the orders, and a guest with very many orders is no hot key.
    """
    per_guest = guest_spend_by_currency(orders, guests)
    return (
        per_guest.join(clusters.select("customer_id", "cluster_id", "cluster_size"), ["customer_id"], "inner")
        .groupBy("cluster_id", "currency_code")
        .agg(
            F.first("cluster_size").alias("cluster_size"),
            F.count(F.lit(1)).alias("ordering_guests"),
            F.sum("orders").alias("orders"),
            F.sum("stated_total").cast("decimal(24,2)").alias("stated_total"),
            F.min("first_order_at").alias("first_order_at"),
            F.max("last_order_at").alias("last_order_at"),
        )
    )


def misspelt_guest_names(guests: DataFrame, least: float = 0.6) -> DataFrame:
    """Pairs of guest names that share most of their three-letter pieces, with the guests of either name.

    Case and white space don't tell names apart; accents and scripts do.
    """
    name = F.trim(F.regexp_replace(F.lower("full_name"), r"[\s\p{Z}]+", " "))
    counts = guests.select(name.alias("text")).where("text <> ''").groupBy("text").agg(F.count("text").alias("guests"))
    pairs = similar_texts(counts, least)
    for side in "ab":
        named = counts.select(F.col("text").alias(f"text_{side}"), F.col("guests").alias(f"guests_{side}"))
        pairs = pairs.join(named, [f"text_{side}"])
    return pairs.select(
        F.col("text_a").alias("name_a"), F.col("text_b").alias("name_b"), "similarity", "guests_a", "guests_b"
    )


#: What a merged guest record keeps of its sign-ups, each value on its own.
GUEST_DETAILS = ("full_name", "phone", "email", "city", "marketing_opt_in", "address")


def merged_guests(guests: DataFrame, guest_ids: DataFrame, orders: DataFrame) -> DataFrame:
    """One record for each person, with the newest known value of each detail and the number of orders.

    ``guest_ids`` gives each customer_id its person's guest_id; ``orders`` has a
    guest_id on each order. Of sign-ups at one time, the greatest customer_id counts.
    """

    def newest(detail: str) -> Column:
        dated = F.struct("signup_at", "customer_id", F.col(detail).alias("value"))
        return F.max(F.when(F.col(detail).isNotNull(), dated)).alias(detail)

    people = guests.join(guest_ids, ["customer_id"]).groupBy("guest_id").agg(
        *map(newest, GUEST_DETAILS), F.min("signup_at").alias("first_signup_at"), F.count(F.lit(1)).alias("merged_ids")
    )
    counts = orders.where("guest_id IS NOT NULL").groupBy("guest_id").agg(F.count(F.lit(1)).alias("orders"))
    return people.join(counts, ["guest_id"], "left").select(
        "guest_id", *[F.col(f"{d}.value").alias(d) for d in GUEST_DETAILS], "first_signup_at", "merged_ids",
        F.coalesce("orders", F.lit(0)).alias("orders"),
    )


def merge_repeat_guests(spark: SparkSession, guests: DataFrame, orders: DataFrame, path: str) -> DataFrame:
    """Merge repeat sign-ups and point their orders to the merged records.

    Stores under ``path``: ``guest_ids`` (customer_id, guest_id), ``orders`` (each
    order's newest export with its guest_id, NULL for unknown customers) and
    ``guests``, which is returned.
    """
    clusters = guest_identity_clusters(guests).select("customer_id", F.col("cluster_id").alias("guest_id"))
    clusters.write.mode("overwrite").parquet(f"{path}/guest_ids")
    guest_ids = spark.read.parquet(f"{path}/guest_ids")
    newest_orders(orders).join(guest_ids, ["customer_id"], "left").select(*orders.columns, "guest_id").write.mode("overwrite").parquet(f"{path}/orders")
    merged_guests(guests, guest_ids, spark.read.parquet(f"{path}/orders")).write.mode("overwrite").parquet(f"{path}/guests")
    return spark.read.parquet(f"{path}/guests")
