"""Message decoding: wire header, Avro bodies, UTF-8 text and the change-capture envelope."""

from __future__ import annotations

import json
import struct
from decimal import Decimal

import pytest
from tidelake.operators import decode
from tidelake.plans import topics
from tidelake.plans.order_lines import order_lines
from tidelake.schemas import LOG_SCHEMA

V2 = json.dumps({"type": "record", "name": "Transaction", "fields": [
    {"name": "clientId", "type": "string"},
    {"name": "clientTransactionId", "type": ["null", "string"], "default": None},
    {"name": "clientCustomerId", "type": ["null", "string"], "default": None},
    {"name": "clientPaymentSourceId", "type": ["null", "string"], "default": None},
    {"name": "data", "type": ["null", "string"], "default": None}]})
V1 = json.dumps({"type": "record", "name": "Transaction", "fields": [
    {"name": "clientId", "type": "string"},
    {"name": "clientTransactionId", "type": ["null", "string"], "default": None},
    {"name": "clientCustomerId", "type": ["null", "string"], "default": None},
    {"name": "data", "type": ["null", "string"], "default": None}]})
# ("c1", "t1", null, null, "{}") framed with magic 0 and schema id 1.
GOLDEN = bytes.fromhex("0000000001" + "04633102047431000002047b7d")


def log_rows(spark, values):
    rows = [(None, v, "Transaction", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_golden_message_and_bad_records(spark):
    # Deliberately damaged copies of the golden message, made up for the test.
    values = [GOLDEN, GOLDEN[:-2], b"\x07" + GOLDEN[1:], None, GOLDEN[:5], b"\x00\x00", GOLDEN + b"\x01\x02"]
    out = decode.avro_decode(log_rows(spark, values), V2).orderBy("offset").collect()
    fields = [(r.clientId, r.clientTransactionId, r.clientCustomerId, r.clientPaymentSourceId, r.data) for r in out]
    good = ("c1", "t1", None, None, "{}")
    empty = (None,) * 5
    # truncated body, wrong magic (decoded anyway), null, five bytes, two bytes, trailing bytes
    assert fields == [good, empty, good, empty, empty, empty, good]
    assert out[0].asDict().keys() >= {"topic", "partition", "offset", "timestamp", "timestampType"}
    assert "value" not in out[0].asDict() and "key" not in out[0].asDict()


def test_failfast_raises_on_bad_record(spark):
    df = decode.avro_decode(log_rows(spark, [GOLDEN, GOLDEN[:-2]]), V2, "FAILFAST")
    with pytest.raises(Exception, match="(?i)malformed"):
        df.count()
    assert decode.avro_decode(log_rows(spark, [GOLDEN]), V2, "FAILFAST").count() == 1


def test_decode_by_header_schema_id(spark):
    v1_body = bytes.fromhex("0463310204743100" + "02047b7d")  # clientId, txn, null customer, data
    v1 = bytes.fromhex("0000000003") + v1_body
    v2 = bytes.fromhex("000000000b") + GOLDEN[5:]
    unknown = bytes.fromhex("0000000061") + GOLDEN[5:]
    bad_magic = bytes.fromhex("010000000b") + GOLDEN[5:]
    truncated = v2[:-3]
    df = log_rows(spark, [v1, v2, unknown, bad_magic, truncated, None, b"\x00\x00\x00"])
    out = decode.decode_with_status(df, {3: V1, 11: V2, 4: '"string"'}, V2).orderBy("offset").collect()
    assert [r.status for r in out] == ["ok", "ok", "unknown_schema", "bad_magic", "bad_record",
                                       "null_value", "short_value"]
    assert (out[0].clientId, out[0].clientPaymentSourceId, out[0].data) == ("c1", None, "{}")
    assert out[1].schema_id == 11 and out[2].schema_id == 97 and out[5].schema_id is None


def test_wire_header_split(spark):
    df = log_rows(spark, [GOLDEN, bytes.fromhex("ffffffffff"), b"", None, b"\x00\x01"])
    out = decode.strip_wire_header(df).orderBy("offset").collect()
    assert [(r.magic_byte, r.schema_id) for r in out] == [(0, 1), (255, -1), (None, None), (None, None), (0, None)]
    assert [r.body for r in out] == [bytearray(GOLDEN[5:]), bytearray(b""), bytearray(b""), None, bytearray(b"")]


def test_message_to_text_replaces_invalid_utf8(spark):
    df = spark.createDataFrame([(b"k\xff", b"", "t", 0, 0, None, 0), (None, "é".encode(), "t", 0, 1, None, 0)],
                               LOG_SCHEMA)
    out = decode.message_to_text(df).orderBy("offset").collect()
    assert (out[0].key, out[0].value) == ("k�", "")
    assert (out[1].key, out[1].value) == (None, "é")


def test_cdc_envelope_cases(spark):
    # Made-up change-capture messages for the test.
    messages = [
        '{"schema": null, "payload": {"op": "c", "ts_ms": 1, "after": "{\\"_id\\": 7, \\"name\\": \\"a\\"}",'
        ' "source": {"db": "x", "ord": 1.50}}}',
        '{"schema": "s", "payload": {"op": "u", "ts_ms": "oops", "before": {"x": 1}}}',
        None, "", "{bad", '{"op": "c"}', '{"payload": null}', "[1, 2]",
    ]
    df = spark.createDataFrame([(None, m.encode() if m is not None else None, "Client", 0, i, None, 0)
                                for i, m in enumerate(messages)], LOG_SCHEMA)
    out = decode.cdc_envelope_parse(df).orderBy("offset").collect()
    assert out[0].after == '{"_id": 7, "name": "a"}' and out[0].op == "c" and out[0].ts_ms == 1
    assert json.loads(out[0].source) == {"db": "x", "ord": 1.5}
    assert (out[1].schema, out[1].op, out[1].ts_ms) == ("s", "u", None)
    payload = ["after", "patch", "filter", "source", "op", "ts_ms", "transaction"]
    for row in out[2:]:
        assert all(row[f] is None for f in payload)
    assert all(row.schema is None for row in out[2:])
    assert len(out) == len(messages)


def test_native_engine_needs_its_package(spark):
    if decode.native_avro_available(spark):
        pytest.skip("spark-avro is installed")
    with pytest.raises(RuntimeError, match="spark-avro"):
        decode.avro_decode(log_rows(spark, [GOLDEN]), V2, engine="native")


WIDE = json.dumps({"type": "record", "name": "Wide", "fields": [
    {"name": "s", "type": "string"}, {"name": "n", "type": ["null", "long"]}, {"name": "i", "type": "int"},
    {"name": "d", "type": ["double", "null"]}, {"name": "f", "type": "float"}, {"name": "b", "type": "boolean"},
    {"name": "e", "type": {"type": "enum", "name": "Kind", "symbols": ["A", "B", "C"]}},
    {"name": "raw", "type": ["null", "bytes"]}]})


def avro_java_encode(spark, schema_json, records):
    """Encode records with the Apache Avro Java library, independently of the decoders under test."""
    jvm = spark.sparkContext._jvm
    schema = jvm.org.apache.avro.Schema.Parser().parse(schema_json)
    writer = jvm.org.apache.avro.generic.GenericDatumWriter(schema)
    out = []
    for values in records:
        record = jvm.org.apache.avro.generic.GenericData.Record(schema)
        for name, value in values.items():
            if name == "e":
                value = jvm.org.apache.avro.generic.GenericData.EnumSymbol(schema.getField("e").schema(), value)
            if name == "raw" and value is not None:
                value = jvm.java.nio.ByteBuffer.wrap(bytearray(value))
            record.put(name, value)
        stream = jvm.java.io.ByteArrayOutputStream()
        encoder = jvm.org.apache.avro.io.EncoderFactory.get().binaryEncoder(stream, None)
        writer.write(record, encoder)
        encoder.flush()
        out.append(bytes(stream.toByteArray()))
    return out


def test_bodies_written_by_the_avro_library(spark):
    records = [
        {"s": "héllo 世界", "n": -(2 ** 62), "i": -7, "d": 2.5, "f": 0.25, "b": True, "e": "C", "raw": b"\x00\xff"},
        {"s": "", "n": None, "i": 2 ** 31 - 1, "d": None, "f": -1.5, "b": False, "e": "A", "raw": None},
        {"s": "x" * 300, "n": 1234567890123, "i": 0, "d": -0.0, "f": 3.0, "b": True, "e": "B", "raw": b""},
    ]
    bodies = avro_java_encode(spark, WIDE, records)
    df = log_rows(spark, [b"\x00\x00\x00\x00\x09" + body for body in bodies])
    out = decode.avro_decode(df, WIDE).orderBy("offset").collect()
    for row, expected in zip(out, records):
        assert (row.s, row.n, row.i, row.d, row.f, row.b, row.e) == \
            (expected["s"], expected["n"], expected["i"], expected["d"], expected["f"], expected["b"], expected["e"])
        assert (None if row.raw is None else bytes(row.raw)) == expected["raw"]


ORDER = json.dumps({"type": "record", "name": "Order", "namespace": "shop", "fields": [
    {"name": "order_key", "type": "long"},
    {"name": "ordered_at", "type": ["null", {"type": "long", "logicalType": "timestamp-micros"}]},
    {"name": "total", "type": ["null", {"type": "bytes", "logicalType": "decimal", "precision": 18, "scale": 2}]},
    {"name": "customer", "type": {"type": "record", "name": "Customer", "fields": [
        {"name": "key", "type": ["null", "long"]}, {"name": "priority", "type": ["null", "string"]}]}},
    {"name": "payer", "type": ["null", "Customer"]},
    {"name": "labels", "type": {"type": "map", "values": ["null", "string"]}},
    {"name": "either", "type": ["null", "string", "long"]},
    {"name": "lines", "type": {"type": "array", "items": {"type": "record", "name": "Line", "fields": [
        {"name": "number", "type": "int"}, {"name": "part_key", "type": "long"}, {"name": "price", "type": "double"},
        {"name": "shipped_on", "type": ["null", {"type": "int", "logicalType": "date"}]}]}}}]})


def avro_java_encode_json(spark, schema_json, texts):
    """Turn Avro's JSON form into message bodies with the Apache Avro Java library."""
    jvm = spark.sparkContext._jvm
    schema = jvm.org.apache.avro.Schema.Parser().parse(schema_json)
    out = []
    for text in texts:
        decoder = jvm.org.apache.avro.io.DecoderFactory.get().jsonDecoder(schema, text)
        record = jvm.org.apache.avro.generic.GenericDatumReader(schema).read(None, decoder)
        stream = jvm.java.io.ByteArrayOutputStream()
        encoder = jvm.org.apache.avro.io.EncoderFactory.get().binaryEncoder(stream, None)
        jvm.org.apache.avro.generic.GenericDatumWriter(schema).write(record, encoder)
        encoder.flush()
        out.append(b"\x00\x00\x00\x00\x09" + bytes(stream.toByteArray()))
    return out


def test_nested_and_logical_types(spark):
    # Made-up orders for the test; the total is -123.45 as two's complement bytes.
    full = {"order_key": 7, "ordered_at": {"long": -1}, "total": {"bytes": "\u00cf\u00c7"},
            "customer": {"key": {"long": 3}, "priority": {"string": " é "}},
            "payer": {"shop.Customer": {"key": None, "priority": None}},
            "labels": {"status": {"string": "F"}, "x": None}, "either": {"long": 5},
            "lines": [{"number": 1, "part_key": 2, "price": 0.5, "shipped_on": {"int": -1}},
                      {"number": 2, "part_key": 2, "price": -0.0, "shipped_on": None}]}
    bare = {"order_key": 8, "ordered_at": None, "total": None, "customer": {"key": None, "priority": None},
            "payer": None, "labels": {}, "either": None, "lines": []}
    messages = avro_java_encode_json(spark, ORDER, [json.dumps(full), json.dumps(bare)])
    log = log_rows(spark, [*messages, messages[0][:-1], None])
    rows = decode.avro_decode(log, ORDER).orderBy("offset").collect()
    first = rows[0]
    assert first.total == Decimal("-123.45") and first.labels == {"status": "F", "x": None}
    assert (first.payer.key, first.either.member0, first.either.member1) == (None, None, 5)
    assert rows[1].payer is None and rows[1].lines == [] and rows[1].labels == {}
    assert rows[2].order_key is None and rows[2].lines is None and rows[3].order_key is None

    lines = order_lines(log, ORDER).selectExpr("*", "unix_micros(ordered_at) as micros").collect()
    assert len(lines) == 5
    assert sorted((r.line_number, r.part_key, r.price, str(r.shipped_on), r.priority, r.status, r.micros)
                  for r in lines if r.order_key == 7) == [
        (1, 2, 0.5, "1969-12-31", " é ", "F", -1), (2, 2, 0.0, "None", " é ", "F", -1)]
    with pytest.raises(Exception, match="(?i)malformed"):
        order_lines(log, ORDER, "FAILFAST").collect()
    out = decode.decode_with_status(log, {9: ORDER}, ORDER).orderBy("offset").collect()
    assert [r.status for r in out] == ["ok", "ok", "bad_record", "null_value"]


def test_refund_versions(spark, tmp_path):
    def version(*fields):
        return json.dumps({"type": "record", "name": "Refund", "fields": [
            {"name": "clientId", "type": "string"}, {"name": "refundId", "type": ["null", "string"]},
            {"name": "amount", "type": "double"}, *fields]})

    plain, reasoned = version(), version({"name": "reason", "type": ["null", "string"]})
    spark.createDataFrame([("Refund-value", 1, 5, plain), ("Refund-value", 2, 6, reasoned),
                           ("Refund-value", 3, 7, plain), ("Other-value", 1, 8, plain)],
                          "subject string, version int, schema_id int, schema string"
                          ).write.parquet(str(tmp_path / "schema_registry.parquet"))
    body = bytes.fromhex("04633102047231") + struct.pack("<d", -2.5)   # a made-up refund "r1" of client "c1"
    values = [b"\0\0\0\0\x05" + body, b"\0\0\0\0\x06" + body + b"\x02\x02x", b"\0\0\0\0\x06" + body,
              b"\0\0\0\0\x08" + body, None]
    log = log_rows(spark, values)
    log.unionByName(log).write.parquet(str(tmp_path / "refund_log.parquet"))
    out = topics.refund_decode(spark, str(tmp_path)).orderBy("offset").collect()
    assert [(r.status, r.refundId, r.amount, r.reason) for r in out] == [
        ("ok", "r1", -2.5, None), ("ok", "r1", -2.5, "x"), ("bad_record", None, None, None),
        ("unknown_schema", None, None, None), ("null_value", None, None, None)]
