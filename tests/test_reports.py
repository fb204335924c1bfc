"""Reports checked against brute-force Python over the same tables, and estimates against exact values."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import Counter, defaultdict

import pytest

from tidelake.operators.payload_checks import known_paths
from tidelake.plans import feeds, marts, topics
from tidelake.schemas import LOG_SCHEMA, PAYMENT_LEAVES

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$")
NUMBER = re.compile(r"^-?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


def documents(spark, tables):
    rows = spark.read.parquet(os.path.join(tables, "transaction_feed.parquet")).select("data", "_commit_version").collect()
    out = []
    for r in rows:
        try:
            doc = json.loads(r.data) if r.data is not None else None
        except ValueError:
            doc = None
        if isinstance(doc, dict):
            out.append((doc, r._commit_version))
    return out


def converts(value, kind):
    if kind == "timestamp":
        return isinstance(value, str) and bool(ISO.match(value))
    if kind == "double":
        return (isinstance(value, (int, float)) and not isinstance(value, bool)) or \
            (isinstance(value, str) and bool(NUMBER.match(value)))
    return isinstance(value, bool)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cast_failures_match_brute_force(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    expected = {}
    for path, dtype in PAYMENT_LEAVES:
        kind = dtype.simpleString()
        if kind == "string":
            continue
        failures = 0
        for doc, _ in documents(spark, tables):
            node = doc
            for part in path:
                node = node.get(part) if isinstance(node, dict) else None
            if node is not None and not converts(node, kind):
                failures += 1
        expected["_".join(path)] = failures
    got = {r.column_name: r.failures for r in feeds.conform_cast_failures(spark, tables).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_schema_drift_matches_brute_force(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    known = set(known_paths())
    rows, first = Counter(), {}

    def walk(node, prefix):
        for name, child in node.items():
            path = f"{prefix}.{name}" if prefix else name
            yield path
            if isinstance(child, dict):
                yield from walk(child, path)

    for doc, version in documents(spark, tables):
        for path in set(walk(doc, "")):
            if path not in known:
                rows[path] += 1
                first[path] = min(first.get(path, version), version)
    got = {r.path: (r.rows, r.first_commit_version) for r in feeds.payload_schema_drift(spark, tables).collect()}
    assert got == {p: (rows[p], first[p]) for p in rows}
    assert got, "the tables carry unknown fields"


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_approximate_customers_within_stated_error(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    exact = {(r.clientId, r.transaction_date): r.customers for r in marts.client_daily_customers(spark, tables).collect()}
    approx = {(r.clientId, r.transaction_date): r.customers
              for r in marts.client_daily_customers_approx(spark, tables).collect()}
    assert exact.keys() == approx.keys()
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert all(approx[k] == v for k, v in exact.items() if v <= 100)
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_percentiles_are_group_values_near_the_exact_rank(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    feed = spark.read.parquet(os.path.join(tables, "refined_feed.parquet")).dropDuplicates(
        ["_kafka_topic", "_kafka_partition", "_kafka_offset", "_raw_commit_version", "_raw_change_type"])
    groups = defaultdict(list)
    for r in feed.where("_raw_change_type = 'insert' and transaction_homeAmount is not null").collect():
        groups[(r.paymentStore_mcgCode, r.transaction_homeCurrency)].append(r.transaction_homeAmount)
    out = marts.category_amount_percentiles(spark, tables).collect()
    assert {(r.paymentStore_mcgCode, r.transaction_homeCurrency) for r in out} == set(groups)
    for r in out:
        values = sorted(groups[(r.paymentStore_mcgCode, r.transaction_homeCurrency)])
        n = len(values)
        assert r.payments == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cdc_quality_kinds_match_brute_force(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    log = spark.read.schema(LOG_SCHEMA).parquet(os.path.join(tables, "cdc_log.parquet"))
    seen = {(r.topic, r.partition, r.offset): r for r in log.collect()}
    expected = Counter()
    for (topic, _, _), r in seen.items():
        kind = "ok"
        if r.value is None:
            kind = "tombstone"
        elif not r.value.decode("utf-8", "replace").strip():
            kind = "empty"
        else:
            try:
                env = json.loads(r.value.decode("utf-8", "replace"))
            except ValueError:
                env = None
            if not isinstance(env, dict):
                kind = "malformed"
            elif not isinstance(env.get("payload"), dict):
                kind = "no_payload"
            else:
                ts = env["payload"].get("ts_ms")
                if ts is not None and (isinstance(ts, bool) or not isinstance(ts, int)):
                    kind = "bad_ts_ms"
        expected[(topic, kind)] += 1
    got = {(r.topic, r.kind): r.messages for r in topics.cdc_quality_report(spark, tables).collect()}
    assert got == dict(expected)


def test_producer_duplicates_match_brute_force(spark, odd_dir):
    log = spark.read.schema(LOG_SCHEMA).parquet(os.path.join(odd_dir, "event_log.parquet"))
    positions = {(r.topic, r.partition, r.offset): r for r in log.collect() if r.value is not None}
    groups = defaultdict(list)
    for (topic, partition, offset), r in positions.items():
        key = None if r.key is None else hashlib.sha256(r.key).hexdigest()
        groups[(topic, partition, key, bytes(r.value))].append(offset)
    expected = sorted((t, p, min(o), max(o), len(o)) for (t, p, _, _), o in groups.items() if len(o) > 1)
    got = sorted(tuple(r) for r in topics.producer_retry_duplicates(spark, odd_dir).collect())
    assert got == expected and got
