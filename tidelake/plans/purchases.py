"""Purchases per client per day, the smallest end-to-end slice of the lake.

Raw payment rows are refined (payload parsed, flattened, dated by the UTC day of
the payment time) and aggregated into a count and an exact amount per client
and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.operators.marts import MONEY_SUM, money
from tidelake.operators.refine import refine_changes
from tidelake.sources.files import spread


def client_day_purchases(raw_rows: DataFrame, state: str = "purchase") -> DataFrame:
    """Count and amount of payments in ``state`` (exact, case-sensitive) per client and day."""
    refined = refine_changes(spread(raw_rows), check_not_null=False)
    # A conditional aggregate instead of a filter: a filter on a parsed field
    # would be pushed below the projection and parse every document twice.
    is_match = F.col("transaction_state") == state
    grouped = refined.groupBy("clientId", "transaction_date").agg(
        F.count(F.when(is_match, F.lit(1))).alias("n"),
        F.sum(F.when(is_match, money("transaction_homeAmount"))).cast(MONEY_SUM).alias("_amount"),
    )
    return (grouped.where(F.col("n") > 0)
            .select("clientId", "transaction_date", "n", F.col("_amount").cast("double").alias("amount")))
