"""Decode log messages into typed columns: Avro events and JSON change-capture records.

Every decoder is a projection over the log, so it keeps one output row per
input row, works on batch and streaming input alike, and never shuffles.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.functions.avro import AvroRecord, is_record
from tidelake.functions.avro_batches import batch_decoder, output_fields
from tidelake.functions.binary import bytes_to_text, magic_byte, schema_id, wire_body
from tidelake.operators.flatten import expand_struct
from tidelake.schemas import CDC_ENVELOPE_SCHEMA, CDC_PAYLOAD_FIELDS, LOG_COORDINATES

PERMISSIVE, FAILFAST = "PERMISSIVE", "FAILFAST"
ARROW, NATIVE = "arrow", "native"
_OK = "_avro_ok"


def message_to_text(log: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text; other columns unchanged."""
    return log.select(*[bytes_to_text(c).alias(c) if c in ("key", "value") else F.col(f"`{c}`")
                        for c in log.columns])


def strip_wire_header(log: DataFrame) -> DataFrame:
    """Log position plus the value's magic byte, schema id and Avro body."""
    return log.select("topic", "partition", "offset",
                      magic_byte("value").alias("magic_byte"),
                      schema_id("value").alias("schema_id"),
                      wire_body("value").alias("body"))


def decode_values(df: DataFrame, value_col: str, record: AvroRecord, keep: list[str], *,
                  engine: str = ARROW, writers: dict[int, AvroRecord] | None = None) -> DataFrame:
    """``keep``, then the record's fields (typed), then ``_avro_ok``.

    ``value_col`` holds registry-framed messages. ``_avro_ok`` is null for a
    null message (or, with ``writers``, an id without a writer) and false for a
    body that is not a complete record. Engines: 'arrow' decodes Arrow batches
    inside the tasks; 'native' uses the spark-avro package (one writer schema only).
    """
    if engine == ARROW:
        out = T.StructType([df.schema[c] for c in keep]
                           + output_fields(record) + [T.StructField(_OK, T.BooleanType())])
        inputs = list(dict.fromkeys([*keep, value_col]))
        decoded = df.select(*[F.col(f"`{c}`") for c in inputs]).mapInArrow(
            batch_decoder(record, value_col, keep, writers=writers, ok_col=_OK), out)
        return decoded.select(*[F.col(f"`{c}`") for c in keep],
                              *[F.col(f"`{n}`").cast(record.spark_type(n)).alias(n) for n in record.field_names],
                              _OK)
    if engine != NATIVE:
        raise ValueError(f"engine must be {ARROW!r} or {NATIVE!r}")
    if writers is not None:
        raise ValueError("decoding by schema id needs the arrow engine")
    return _decode_native(df, value_col, record, keep)


def native_avro_available(spark) -> bool:
    """True when the spark-avro package (``from_avro``) is on the classpath."""
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("org.apache.spark.sql.avro.AvroDataToCatalyst")
        return True
    except Exception:
        return False


def _decode_native(df: DataFrame, value_col: str, record: AvroRecord, keep: list[str]) -> DataFrame:
    """Decode with Spark's own ``from_avro`` (needs the spark-avro package)."""
    if not native_avro_available(df.sparkSession):
        raise RuntimeError("the spark-avro package is not on the classpath; use engine 'arrow'")
    from pyspark.sql.avro.functions import from_avro
    body = wire_body(value_col)
    decoded = df.select(*[F.col(f"`{c}`") for c in keep], F.col(value_col).isNull().alias("_null"),
                        from_avro(body, record.schema_json, {"mode": "PERMISSIVE"}).alias("_rec"))
    return decoded.select(*[F.col(f"`{c}`") for c in keep],
                          *[F.col(f"_rec.`{n}`").cast(record.spark_type(n)).alias(n) for n in record.field_names],
                          F.when(~F.col("_null"), F.col("_rec").isNotNull()).alias(_OK))


def avro_decode(log: DataFrame, value_schema: str, mode: str = PERMISSIVE,
                keep: list[str] | None = None, engine: str = ARROW) -> DataFrame:
    """Decode each message's Avro body with one writer schema.

    The first five bytes are skipped without being checked. Output: the log
    coordinates (or ``keep``), then the record's fields in schema order; key and
    value are dropped. In PERMISSIVE mode a bad record gives null fields; in
    FAILFAST mode the query fails on the first bad record.
    """
    mode = mode.upper()
    if mode not in (PERMISSIVE, FAILFAST):
        raise ValueError("mode must be PERMISSIVE or FAILFAST")
    record = AvroRecord(value_schema)
    keep = list(keep if keep is not None else [c for c in LOG_COORDINATES if c in log.columns])
    clash = {c.lower() for c in keep} & {n.lower() for n in record.field_names}
    if clash:
        raise ValueError(f"decoded fields {sorted(clash)} clash with kept log columns")
    decoded = decode_values(log, "value", record, keep, engine=engine)
    if mode == FAILFAST:
        decoded = decoded.where(F.when(F.col(_OK) == F.lit(False), F.raise_error(
            F.lit("Malformed Avro record found while decoding in FAILFAST mode"))).otherwise(F.lit(True)))
    return decoded.select(*[F.col(f"`{c}`") for c in keep], *record.field_names)


def decode_with_status(log: DataFrame, schemas: dict[int, str], value_schema: str,
                       keep: list[str] | None = None) -> DataFrame:
    """Decode each message with the writer schema its own header names.

    ``schemas`` maps registry ids to schema text; ``value_schema`` fixes the
    output fields (a field the writer's schema lacks is null). Adds
    ``schema_id`` and ``status``: null_value, short_value, bad_magic,
    unknown_schema, bad_record or ok. Fields are null unless ok. Messages of a
    registered schema that is no record are bad records; a record schema that
    cannot be read raises.
    """
    target = AvroRecord(value_schema)
    keep = list(keep if keep is not None else ["topic", "partition", "offset"])
    writers = {sid: AvroRecord(text) for sid, text in schemas.items() if is_record(json.loads(text))}
    staged = log.select(*[F.col(f"`{c}`") for c in keep], "value",
                        schema_id("value").alias("schema_id"), magic_byte("value").alias("_magic"),
                        F.length("value").alias("_length"))
    decoded = decode_values(staged, "value", target, [*keep, "schema_id", "_magic", "_length"],
                            writers=writers)
    known = F.col("schema_id").isin(list(schemas)) if schemas else F.lit(False)
    status = (F.when(F.col("_length").isNull(), "null_value")
              .when(F.col("_length") <= 5, "short_value")
              .when(F.col("_magic") != 0, "bad_magic")
              .when(~known, "unknown_schema")
              .when(~F.coalesce(F.col(_OK), F.lit(False)), "bad_record")
              .otherwise("ok"))
    return decoded.select(*[F.col(f"`{c}`") for c in keep], "schema_id", status.alias("status"),
                          *[F.when(status == "ok", F.col(n)).alias(n) for n in target.field_names])


def cdc_envelope(value_text: Column) -> Column:
    """Parse change-capture JSON text into struct<schema, payload<...>>.

    Field names match case-sensitively, unknown fields are ignored, an object
    in a string field comes back as compact JSON, a non-integer ts_ms is null
    while the other fields are kept, and null, empty or non-object text gives
    a null struct.
    """
    return F.from_json(value_text, CDC_ENVELOPE_SCHEMA)


def cdc_envelope_parse(log: DataFrame) -> DataFrame:
    """Log rows to raw.cdc_client rows: key and value as text, log coordinates,
    then schema and the seven payload fields. No row is dropped."""
    text = message_to_text(log)
    parsed = text.select(*[F.col(f"`{c}`") for c in text.columns],
                         cdc_envelope(F.col("value")).alias("_envelope"))
    return parsed.select(
        *[F.col(f"`{c}`") for c in text.columns],
        F.col("_envelope.schema").alias("schema"),
        *[F.col(f"_envelope.payload.{n}").alias(n) for n in CDC_PAYLOAD_FIELDS],
    )


def expand_envelope(log: DataFrame) -> DataFrame:
    """Lift the parsed envelope beside the log coordinates, dropping key, value and the struct."""
    parsed = log.select(*[F.col(f"`{c}`") for c in log.columns],
                        cdc_envelope(bytes_to_text("value")).alias("_envelope"))
    lifted = parsed.select(*[F.col(f"`{c}`") for c in log.columns],
                           F.struct(F.col("_envelope.schema").alias("schema"),
                                    *[F.col(f"_envelope.payload.{n}").alias(n) for n in CDC_PAYLOAD_FIELDS]
                                    ).alias("_envelope"))
    return expand_struct(lifted, "_envelope", drop=["key", "value"])
