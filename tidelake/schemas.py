"""Fixed schemas of the message log, the raw and refined tables and the payment document."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven columns every archived or live topic read carries.
LOG_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
LOG_POSITION = ["topic", "partition", "offset"]
LOG_COORDINATES = ["topic", "partition", "offset", "timestamp", "timestampType"]

# Business fields of the event message, in the order of the newest value schema.
EVENT_FIELDS = ["clientId", "clientTransactionId", "clientCustomerId",
                "clientPaymentSourceId", "data"]

# raw.transaction: log coordinates, then the decoded event fields.
RAW_TRANSACTION_SCHEMA = T.StructType(
    [f for f in LOG_SCHEMA.fields if f.name in LOG_COORDINATES]
    + [T.StructField(name, T.StringType(), name != "clientId") for name in EVENT_FIELDS]
)
RAW_TRANSACTION_PARTITIONS = ["clientId"]

# Change-capture envelope of the document-store connector.
CDC_PAYLOAD_FIELDS = ["after", "patch", "filter", "source", "op", "ts_ms", "transaction"]
CDC_ENVELOPE_SCHEMA = T.StructType([
    T.StructField("schema", T.StringType()),
    T.StructField("payload", T.StructType([
        T.StructField("after", T.StringType()),
        T.StructField("patch", T.StringType()),
        T.StructField("filter", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("transaction", T.StringType()),
    ])),
])

# raw.cdc_client: key and value text, log coordinates, the eight envelope fields.
RAW_CDC_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
    + [f for f in LOG_SCHEMA.fields if f.name in LOG_COORDINATES]
    + [T.StructField("schema", T.StringType())]
    + list(CDC_ENVELOPE_SCHEMA["payload"].dataType.fields)
)

# Columns a change feed adds to a table's own columns.
CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP = "_change_type", "_commit_version", "_commit_timestamp"
CHANGE_SCHEMA = T.StructType([
    T.StructField(CHANGE_TYPE, T.StringType()),
    T.StructField(COMMIT_VERSION, T.LongType()),
    T.StructField(COMMIT_TIMESTAMP, T.TimestampType()),
])
INSERT, DELETE, PREIMAGE, POSTIMAGE = "insert", "delete", "update_preimage", "update_postimage"

_S, _TS, _D, _B = T.StringType(), T.TimestampType(), T.DoubleType(), T.BooleanType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_ADDRESS = _struct(("address1", _S), ("address2", _S), ("address3", _S), ("city", _S),
                   ("state", _S), ("zipCode", _S), ("countryCode", _S))
_AUDIT = [("createdBy", _S), ("createdDate", _TS), ("lastModifiedBy", _S), ("lastModifiedDate", _TS)]

# The payment document carried as JSON text in the event's data field. Leaf
# order is the refined table's column order.
PAYMENT_SCHEMA = _struct(
    ("paymentStore", _struct(
        ("storeId", _S), ("storeName", _S), ("categoryCode", _S), ("mcgCode", _S),
        ("mcgDescription", _S), ("mcgIcon", _S), ("acquirerBin", _S), ("cardAcceptorId", _S),
        ("address1", _S), ("address2", _S), ("city", _S), ("state", _S), ("zipCode", _S),
        ("countryCode", _S),
        ("Store", _struct(*_AUDIT, ("id", _S), ("name", _S), ("status", _S),
                          ("location", _struct(("longitude", _S), ("latitude", _S))),
                          ("address", _ADDRESS))),
        ("Merchant", _struct(*_AUDIT, ("id", _S), ("name", _S), ("displayName", _S),
                             ("code", _S), ("merchantLogoAssetId", _S), ("status", _S),
                             ("website", _S), ("contactName", _S), ("contactEmail", _S),
                             ("locale", _S), ("address", _ADDRESS))),
    )),
    ("paymentSource", _struct(
        ("externalId", _S), ("par", _S), ("last4Digits", _S), ("paymentSourceProduct", _S),
        ("paymentFundingSource", _S), ("paymentSourceNetwork", _S), ("paymentMethod", _S),
        ("bin", _S), ("cardArtWork", _S))),
    ("transaction", _struct(
        *_AUDIT, ("id", _S), ("clientId", _S), ("clientCode", _S), ("eventId", _S),
        ("clientTransactionId", _S), ("networkTransactionId", _S), ("time", _TS),
        ("state", _S), ("clientCustomerId", _S), ("homeCurrency", _S), ("homeAmount", _D),
        ("merchantCurrency", _S), ("merchantAmount", _D), ("savedInKafka", _B),
        ("receiptLinkingKey", _S))),
)


def leaf_paths(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], T.DataType]]:
    """Every non-struct leaf of a schema as (path, type), depth first, in field order."""
    out = []
    for field in schema.fields:
        path = prefix + (field.name,)
        if isinstance(field.dataType, T.StructType):
            out.extend(leaf_paths(field.dataType, path))
        else:
            out.append((path, field.dataType))
    return out


def as_text_schema(schema: T.StructType) -> T.StructType:
    """The same nesting with every leaf read as text, so nothing fails to parse."""
    return T.StructType([
        T.StructField(f.name, as_text_schema(f.dataType) if isinstance(f.dataType, T.StructType)
                      else T.StringType())
        for f in schema.fields
    ])


PAYMENT_LEAVES = leaf_paths(PAYMENT_SCHEMA)

# refined.transaction: log lineage, keys, raw-commit lineage, partition date, payload leaves.
REFINED_HEAD = T.StructType([
    T.StructField("_kafka_topic", _S), T.StructField("_kafka_partition", T.IntegerType()),
    T.StructField("_kafka_offset", T.LongType()), T.StructField("_kafka_timestamp", _TS),
    T.StructField("_kafka_timestampType", T.IntegerType()),
    T.StructField("clientId", _S, False), T.StructField("clientTransactionId", _S),
    T.StructField("clientCustomerId", _S), T.StructField("clientPaymentSourceId", _S),
    T.StructField("_raw_change_type", _S), T.StructField("_raw_commit_version", T.LongType()),
    T.StructField("_raw_commit_timestamp", _TS), T.StructField("transaction_date", T.DateType()),
])
REFINED_SCHEMA = T.StructType(
    list(REFINED_HEAD.fields)
    + [T.StructField("_".join(path), dtype) for path, dtype in PAYMENT_LEAVES]
)
REFINED_PARTITIONS = ["clientId", "transaction_date"]

# Identity of one refined change: the log position plus the raw change it came from.
REFINED_CHANGE_KEY = ["_kafka_topic", "_kafka_partition", "_kafka_offset",
                      "_raw_commit_version", "_raw_change_type"]
REFINED_POSITION = ["_kafka_topic", "_kafka_partition", "_kafka_offset"]

# The merchant table exported in merchant_snapshot, keyed by id.
MERCHANT_COLUMNS = ["id", "name", "displayName", "code", "merchantLogoAssetId", "status",
                    "website", "contactName", "contactEmail", "locale", "city", "countryCode",
                    "lastModifiedBy", "lastModifiedDate"]


def with_change_columns(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + list(CHANGE_SCHEMA.fields))
