"""Change feeds: netting, start points, commit summaries and snapshot capture."""

from __future__ import annotations

import datetime as dt

import pytest

FEED = "id int, amount int, _change_type string, _commit_version bigint, _commit_timestamp timestamp"


def feed(spark):
    t = [dt.datetime(2021, 11, 19), dt.datetime(2021, 11, 20), dt.datetime(2021, 11, 21)]
    rows = [(1, 10, "insert", 0, t[0]), (2, 20, "insert", 0, t[0]),
            (1, 10, "update_preimage", 1, t[1]), (1, 15, "update_postimage", 1, t[1]),
            (2, 20, "delete", 2, t[2])]
    return spark.createDataFrame(rows, FEED)


def count_and_sum(df):
    rows = df.collect()
    return len(rows), sum(r.amount for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_current_merchants_equal_the_newest_snapshot(spark, data_root, scale):
    import os
    from pyspark.sql import functions as F
    from tidelake.plans import feeds
    from tidelake.schemas import MERCHANT_COLUMNS
    tables = os.path.join(data_root, scale)
    snaps = spark.read.parquet(os.path.join(tables, "merchant_snapshot.parquet"))
    newest = snaps.agg(F.max("snapshot_version")).first()[0]
    expected = snaps.where(F.col("snapshot_version") == newest).select(*MERCHANT_COLUMNS).distinct()
    got = feeds.current_merchants(spark, tables)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
