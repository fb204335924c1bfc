"""Physical plans: decoders and refine do not shuffle, bounds reach the scan, scans read only needed columns."""

from __future__ import annotations

import os

from tidelake.operators import decode, refine
from tidelake.plans import feeds, marts, topics


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decoders_and_refine_do_not_shuffle(spark, sf_small):
    log = topics.event_log(spark, sf_small)
    schema = topics.event_value_schema(spark, sf_small)
    feed = feeds.transaction_feed(spark, sf_small)
    for df in (decode.avro_decode(log, schema), decode.cdc_envelope_parse(topics.cdc_log(spark, sf_small)),
               refine.refine_changes(feed), decode.strip_wire_header(log)):
        assert "Exchange" not in plan_of(df)


def test_single_file_inputs_are_spread_before_parsing(spark, sf_small):
    plan = plan_of(feeds.refine_events(spark, sf_small))
    assert "RoundRobinPartitioning" in plan


def test_only_the_avro_decoder_runs_python(spark, sf_small):
    assert "MapInArrow" in plan_of(topics.avro_decode(spark, sf_small)) or \
        "PythonMapInArrow" in plan_of(topics.avro_decode(spark, sf_small))
    for df in (feeds.refine_events(spark, sf_small), marts.mart_aggregate(spark, sf_small),
               topics.cdc_quality_report(spark, sf_small)):
        plan = plan_of(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInArrow" not in plan


def test_offset_bounds_and_topic_reach_the_scan(spark, sf_small):
    df = topics.topic_batch_scan(spark, sf_small, starting_offsets='{"Transaction": {"0": 1200}}')
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        scan = [line for line in plan_of(df).splitlines() if "PushedFilters" in line][0]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(topic,Transaction)" in scan and "GreaterThanOrEqual(offset,1200)" in scan


def test_scans_read_only_needed_columns(spark, sf_small):
    scan = [line for line in plan_of(marts.mart_aggregate(spark, sf_small)).splitlines() if "ReadSchema" in line][0]
    assert "paymentStore_storeName" not in scan and "transaction_homeAmount" in scan
    scan = [line for line in plan_of(topics.topic_partition_stats(spark, sf_small)).splitlines()
            if "ReadSchema" in line][0]
    assert "key:" not in scan and "timestampType" not in scan


def test_marts_aggregate_partially_before_the_shuffle(spark, sf_small):
    plan = plan_of(marts.mart_aggregate(spark, sf_small))
    assert "partial_sum" in plan
