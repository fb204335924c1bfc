"""Parse the JSON payment document into typed columns.

The document is parsed once with every leaf read as text, so that a value of
the wrong JSON type never voids its neighbours. Each typed leaf is then
converted with an explicit rule; a present value that does not follow the rule
becomes null:

* timestamp: ISO-8601 text, honouring its UTC offset (no offset means UTC);
* double: a JSON number, or text holding a plain decimal number such as "12.50";
* boolean: true or false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.schemas import PAYMENT_SCHEMA, as_text_schema

# ISO-8601 date or date-time, with an optional UTC designator or offset.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
ISO_WITH_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)$"
# A plain decimal number, as JSON writes numbers or as text holding one.
PLAIN_NUMBER = r"^-?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
PLAIN_INTEGER = r"^-?\d+$"


def text_to_timestamp(text: Column) -> Column:
    """ISO-8601 text to a UTC instant, independent of the session time zone."""
    zoned = F.when(text.rlike(ISO_WITH_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIMESTAMP), _try_cast(zoned, "timestamp"))


def _try_cast(column: Column, sql_type: str) -> Column:
    return column.try_cast(sql_type)


def text_to_double(text: Column) -> Column:
    return F.when(text.rlike(PLAIN_NUMBER), _try_cast(text, "double"))


def text_to_boolean(text: Column) -> Column:
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def text_to_type(text: Column, dtype: T.DataType) -> Column:
    """Convert one text leaf to its target type by the rules above."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.TimestampType):
        return text_to_timestamp(text)
    if isinstance(dtype, T.DoubleType):
        return text_to_double(text)
    if isinstance(dtype, T.BooleanType):
        return text_to_boolean(text)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.when(text.rlike(PLAIN_INTEGER), _try_cast(text, dtype.simpleString()))
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), _try_cast(text, "date"))
    if isinstance(dtype, T.DecimalType):
        return F.when(text.rlike(PLAIN_NUMBER), _try_cast(text, dtype.simpleString()))
    raise TypeError(f"no text conversion for {dtype.simpleString()}")


def parse_text_struct(column: Column | str, schema: T.StructType = PAYMENT_SCHEMA) -> Column:
    """Parse JSON text into the schema's nesting with every leaf kept as text.

    Malformed or non-object text gives null.
    """
    column = F.col(column) if isinstance(column, str) else column
    return F.from_json(column, as_text_schema(schema))


def typed_leaves(text_struct: Column, schema: T.StructType = PAYMENT_SCHEMA,
                 sep: str = "_") -> list[Column]:
    """One converted, aliased column per leaf, read from an already parsed text struct.

    Reading every leaf from one parsed column keeps the parse to once per row.
    """
    out = []

    def walk(node: Column, struct: T.StructType, prefix: str) -> None:
        for field in struct.fields:
            name = f"{prefix}{sep}{field.name}" if prefix else field.name
            child = node.getField(field.name)
            if isinstance(field.dataType, T.StructType):
                walk(child, field.dataType, name)
            else:
                out.append(text_to_type(child, field.dataType).alias(name))

    walk(text_struct, schema, "")
    return out


def _typed(text_struct: Column, schema: T.StructType) -> Column:
    fields = []
    for field in schema.fields:
        child = text_struct.getField(field.name)
        if isinstance(field.dataType, T.StructType):
            value = F.when(child.isNotNull(), _typed(child, field.dataType))
        else:
            value = text_to_type(child, field.dataType)
        fields.append(value.alias(field.name))
    return F.struct(*fields)


def parse_payload(column: Column | str, schema: T.StructType = PAYMENT_SCHEMA) -> Column:
    """Parse the payment document into a typed nested struct (null when not a JSON object)."""
    text_struct = parse_text_struct(column, schema)
    return F.when(text_struct.isNotNull(), _typed(text_struct, schema))
