"""Column functions over message bytes: UTF-8 text and the schema-registry wire header.

A registry-framed message is one magic byte, a 4-byte big-endian schema id and
the encoded record. All functions are built-in expressions and run inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bytes_to_text(column: Column | str) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(_col(column).cast("string"))


def magic_byte(value: Column | str) -> Column:
    """First byte of the value, 0 to 255; null if the value is null or empty."""
    value = _col(value)
    return F.when(F.length(value) >= 1, F.conv(F.hex(F.substring(value, 1, 1)), 16, 10).cast("int"))


def schema_id(value: Column | str) -> Column:
    """Bytes 2 to 5 as a signed big-endian integer; null when fewer than 5 bytes."""
    value = _col(value)
    unsigned = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned)
    return F.when(F.length(value) >= HEADER_BYTES, signed.cast("int"))


def wire_body(value: Column | str) -> Column:
    """The value without its 5 header bytes: empty when 5 bytes or fewer, null when null."""
    value = _col(value)
    return (F.when(F.length(value) > HEADER_BYTES, F.substring(value, HEADER_BYTES + 1, 2 ** 31 - 1))
             .when(value.isNotNull(), F.unhex(F.lit(""))))
