"""Curated marts and reports over the refined change feed (``refined_feed``).

The refined feed keeps every raw change as a refined insert, so each job first
takes distinct refined changes and weights or folds them by ``_raw_change_type``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.operators import marts
from tidelake.sources.files import read_table

REFINED_FEED = "refined_feed"
CURRENT_VALUES = ["clientId", "clientTransactionId", "transaction_date", "transaction_state",
                  "transaction_homeAmount", "transaction_homeCurrency", "paymentStore_Merchant_id"]


def refined_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REFINED_FEED)


def mart_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment count and exact amount per client per day, net of corrections and deletes."""
    return marts.mart_aggregate(refined_feed(spark, tables_dir))


def current_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of each payment (log position) after raw corrections and deletes."""
    return marts.current_by_position(refined_feed(spark, tables_dir), CURRENT_VALUES)


def daily_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current payments and amount per client, day and payment state."""
    return marts.state_counts(current_transactions(spark, tables_dir))


def client_daily_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct paying customers per client per day (exact)."""
    return marts.daily_customers(refined_feed(spark, tables_dir))


def client_daily_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct paying customers per client per day, estimated with HLL sketches."""
    return marts.daily_customers(refined_feed(spark, tables_dir), approximate=True)


def category_amount_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 95th percentile payment amount per merchant category and currency."""
    return marts.amount_percentiles(refined_feed(spark, tables_dir),
                                    ["paymentStore_mcgCode", "transaction_homeCurrency"])


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments that landed in an older date partition, per payment day and arrival day."""
    return marts.late_arrivals(refined_feed(spark, tables_dir))


def refined_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from log time to refined commit, per refined commit."""
    return marts.commit_freshness(refined_feed(spark, tables_dir))
