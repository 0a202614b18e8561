"""Registered-guest jobs over the raw tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverline.plans import guest_reach
from silverline.plans import guests as plan
from silverline.session import checkpoint_root, work_area
from silverline.sources.tables import scan_table


def guest_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of guest ids that are one person; lineage is cut in the session's checkpoint folder."""
    checkpoint_root(spark)
    return plan.guest_identity_clusters(scan_table(spark, root, "guests"))


def guest_duplicate_spend(spark: SparkSession, root: str) -> DataFrame:
    """Spend per identity cluster and currency; clustering checkpoints in the session's folder."""
    checkpoint_root(spark)
    guests = scan_table(spark, root, "guests")
    clusters = plan.guest_identity_clusters(guests)
    return plan.guest_duplicate_spend(scan_table(spark, root, "pos_orders"), guests, clusters)


def misspelt_guest_names(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of nearly equal guest names, to find misspelt repeat sign-ups."""
    return plan.misspelt_guest_names(scan_table(spark, root, "guests"))


def rolling_guest_reach(spark: SparkSession, root: str) -> DataFrame:
    """Different guests of the last four weeks per outlet and date, from daily summaries stored in a new folder."""
    summaries = guest_reach.store_summaries(spark, scan_table(spark, root, "pos_orders"), work_area(spark, "guest-reach"))
    return guest_reach.rolling_guest_reach(summaries)


def merge_repeat_guests(spark: SparkSession, root: str) -> DataFrame:
    """One record per person, stored with its orders in a new folder."""
    checkpoint_root(spark)
    guests, orders = scan_table(spark, root, "guests"), scan_table(spark, root, "pos_orders")
    return plan.merge_repeat_guests(spark, guests, orders, work_area(spark, "merged-guests"))
