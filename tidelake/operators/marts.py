"""Data marts over refined changes: weighting, aggregates, enrichment joins.

Refined rows keep every raw change, so a mart weights each distinct change
+1 (insert, update_postimage) or -1 (delete, update_preimage). Counts and sums
are then exact under corrections and deletes, and a mart can be kept current by
adding the weighted sums of new changes alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.operators.refine import utc_date
from tidelake.schemas import (DELETE, INSERT, POSTIMAGE, PREIMAGE, REFINED_CHANGE_KEY,
                              REFINED_POSITION)

# Amounts are stored as double but carry two decimals; sums run on decimals so
# that they are exact, then come back as double.
MONEY = "decimal(20,2)"
MONEY_SUM = "decimal(38,2)"


def change_weight(change_type: Column | str = "_raw_change_type") -> Column:
    change_type = F.col(change_type) if isinstance(change_type, str) else change_type
    return (F.when(change_type.isin(INSERT, POSTIMAGE), F.lit(1))
            .when(change_type.isin(DELETE, PREIMAGE), F.lit(-1))
            .otherwise(F.lit(0)))


def distinct_changes(refined: DataFrame, key: list[str] = REFINED_CHANGE_KEY) -> DataFrame:
    """One row per refined change identity; replayed copies count once."""
    return refined.dropDuplicates(key)


def money(column: Column | str) -> Column:
    column = F.col(column) if isinstance(column, str) else column
    return column.cast(MONEY)


def weighted_measures(df: DataFrame, amount_col: str, weight: Column | None = None) -> DataFrame:
    """Add ``_w`` (the change weight) and ``_wamount`` (weight times amount, decimal)."""
    weight = change_weight() if weight is None else weight
    return (df.withColumn("_w", weight)
              .withColumn("_wamount", (F.col("_w") * money(amount_col)).cast(MONEY_SUM)))


def sum_weighted(df: DataFrame, keys: list[str], count_name: str = "payments",
                 amount_name: str = "amount") -> DataFrame:
    """Sum ``_w`` and ``_wamount`` per key (map-side partial aggregation keeps the
    shuffle to one row per key and input partition, even for a hot key)."""
    return df.groupBy(*keys).agg(
        F.sum("_w").cast("bigint").alias(count_name),
        F.sum("_wamount").alias(f"_{amount_name}_exact"),
    )


def finish_amount(df: DataFrame, amount_name: str = "amount") -> DataFrame:
    exact = f"_{amount_name}_exact"
    return df.withColumn(amount_name, F.coalesce(F.col(exact), F.lit(0)).cast("double")).drop(exact)


def mart_aggregate(refined: DataFrame, keys: list[str] | None = None,
                   amount_col: str = "transaction_homeAmount") -> DataFrame:
    """Payment count and amount per key from refined changes.

    Each distinct change is weighted by its raw change type; groups whose
    weighted count is 0 are dropped. A null key is its own group.
    """
    keys = keys or ["clientId", "transaction_date"]
    weighted = weighted_measures(distinct_changes(refined), amount_col)
    summed = sum_weighted(weighted, keys)
    return finish_amount(summed.where(F.col("payments") != 0))


def mart_join(changes: DataFrame, dimension: DataFrame, on: list[tuple[str, str]],
              how: str = "left") -> DataFrame:
    """Enrich change rows with dimension attributes by equality of key columns.

    ``how`` is 'inner' or 'left'. The dimension (current clients, one row per
    key) is not counted first: adaptive execution sees its real size and broadcasts
    it or splits skewed keys.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    condition = None
    for left_col, right_col in on:
        term = changes[left_col] == dimension[right_col]
        condition = term if condition is None else condition & term
    return changes.join(dimension, condition, how)


# Order of change types inside one raw commit: a postimage follows its preimage;
# a delete in the same commit as an insert wins.
_CHANGE_RANK = {PREIMAGE: 0, INSERT: 1, POSTIMAGE: 2, DELETE: 3}


def current_by_position(refined: DataFrame, values: list[str],
                        position: list[str] | None = None) -> DataFrame:
    """The current state of each log position from its refined changes.

    Changes apply in raw commit order: insert or postimage sets the row, delete
    removes it, preimage changes nothing. One ``max_by`` per position picks the
    last setting or removing change (partial aggregation, so a position's
    repeated changes meet once per input partition). Positions ending removed
    are dropped. Adds ``last_raw_commit_version``.
    """
    position = position or REFINED_POSITION
    rank = F.lit(None).cast("int")
    for kind, value in _CHANGE_RANK.items():
        rank = F.when(F.col("_raw_change_type") == kind, F.lit(value)).otherwise(rank)
    effective = refined.where(F.col("_raw_change_type").isin(INSERT, POSTIMAGE, DELETE))
    last = effective.groupBy(*position).agg(F.max_by(
        F.struct(F.col("_raw_change_type").alias("_kind"),
                 F.col("_raw_commit_version").alias("last_raw_commit_version"),
                 *[F.col(f"`{c}`") for c in values]),
        F.struct(F.col("_raw_commit_version"), rank)).alias("_last"))
    return (last.where(F.col("_last._kind") != DELETE)
                .select(*position, *[F.col(f"_last.`{c}`").alias(c) for c in values],
                        "_last.last_raw_commit_version"))


def clean_state(column: Column | str) -> Column:
    """Payment state trimmed of white space and upper-cased; null stays null."""
    column = F.col(column) if isinstance(column, str) else column
    return F.upper(F.regexp_replace(column, r"^\s+|\s+$", ""))


def state_counts(current: DataFrame) -> DataFrame:
    """Current payments and amount per client, day and cleaned state."""
    return current.groupBy("clientId", "transaction_date",
                           clean_state("transaction_state").alias("state")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum(money("transaction_homeAmount")), F.lit(0)).cast(MONEY_SUM).cast("double").alias("amount"))


def inserted_changes(refined: DataFrame) -> DataFrame:
    """Distinct refined changes that are raw inserts (one per paid transaction)."""
    return distinct_changes(refined.where(F.col("_raw_change_type") == INSERT))


def daily_customers(refined: DataFrame, approximate: bool = False, lg_config_k: int = 12) -> DataFrame:
    """Distinct paying customers per client and day.

    Exact: a two-phase distinct count. Approximate: a mergeable HLL sketch per
    group (relative standard error about 1.6% with ``lg_config_k`` 12); small
    groups stay exact because the sketch keeps every hash until it fills.
    """
    inserts = inserted_changes(refined).where(F.col("clientCustomerId").isNotNull())
    grouped = inserts.groupBy("clientId", "transaction_date")
    if not approximate:
        return grouped.agg(F.countDistinct("clientCustomerId").alias("customers"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("clientCustomerId", lg_config_k))
    return grouped.agg(estimate.cast("bigint").alias("customers"))


def amount_percentiles(refined: DataFrame, keys: list[str], amount_col: str = "transaction_homeAmount",
                       accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 95th percentile of the amount per group.

    ``percentile_approx`` returns values of the group whose rank is within
    1/``accuracy`` of the exact rank, from mergeable per-partition summaries.
    """
    inserts = inserted_changes(refined).where(F.col(amount_col).isNotNull())
    quantiles = F.percentile_approx(amount_col, [0.5, 0.95], accuracy)
    summary = inserts.groupBy(*keys).agg(F.count(F.lit(1)).alias("payments"), quantiles.alias("_q"))
    return summary.select(*keys, "payments", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def late_arrivals(refined: DataFrame) -> DataFrame:
    """Inserted payments that reached the log on a later UTC day than their payment day."""
    inserts = inserted_changes(refined).where(F.col("transaction_time").isNotNull())
    arrivals = inserts.select("transaction_date", utc_date("_kafka_timestamp").alias("arrival_date"),
                              ((F.unix_micros("_kafka_timestamp") - F.unix_micros("transaction_time"))
                               / F.lit(1_000_000)).alias("_lateness"))
    late = arrivals.where(F.col("arrival_date") > F.col("transaction_date"))
    return late.groupBy("transaction_date", "arrival_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.floor(F.max("_lateness")).cast("bigint").alias("max_lateness_seconds"))


def commit_freshness(refined: DataFrame) -> DataFrame:
    """Per refined commit: rows, commit time, largest and mean delay from log time.

    Exact copies count once. Copies share their change identity and commit, so
    rows are compared on those columns plus two independent hashes of the whole
    row (96 bits); the de-duplicating shuffle then carries a few narrow columns
    instead of the 95-column row.
    """
    every = [F.col(f"`{c}`") for c in refined.columns]
    key = [*REFINED_CHANGE_KEY, "_commit_version"]
    rows = refined.select(*key, "_commit_timestamp", "_kafka_timestamp",
                          F.xxhash64(*every).alias("_h1"), F.hash(*every).alias("_h2")
                          ).dropDuplicates([*key, "_h1", "_h2"])
    delay = (F.unix_micros("_commit_timestamp") - F.unix_micros("_kafka_timestamp")) / F.lit(1_000_000)
    return rows.groupBy("_commit_version").agg(
        F.max("_commit_timestamp").alias("commit_timestamp"),
        F.count(F.lit(1)).alias("rows"),
        F.max(delay).alias("max_delay_seconds"),
        F.avg(delay).alias("mean_delay_seconds"))
