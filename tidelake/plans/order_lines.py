"""Order messages with nested content as one typed row per order line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.operators import decode


def order_lines(messages: DataFrame, value_schema: str, mode: str = decode.PERMISSIVE) -> DataFrame:
    """Decode order messages (column ``value``) and give one row per line, or one for an order without lines.

    An incomplete message gives a row of nulls, or fails the query in FAILFAST mode.
    """
    orders = decode.avro_decode(messages, value_schema, mode, keep=[])
    lines = orders.select("*", F.explode_outer("lines").alias("line"))
    return lines.select("order_key", "ordered_at", "total", F.col("customer.key").alias("customer_key"),
                        "customer.priority", F.col("labels")["status"].alias("status"),
                        F.col("line.number").alias("line_number"), "line.part_key", "line.price", "line.shipped_on")
