"""The refine hop as a stream: raw.transaction's change feed into refined.transaction.

Each micro-batch of raw changes is parsed, flattened, given lineage columns and
its partition date, conformed to the refined schema and committed once to the
refined change table, whose own change feed then feeds the curated marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidelake.operators.refine import refine_changes, violates_not_null
from tidelake.schemas import REFINED_PARTITIONS, REFINED_SCHEMA
from tidelake.streaming import sinks
from tidelake.streaming.changetable import ChangeTable


def refined_transaction_table(spark: SparkSession, path: str) -> ChangeTable:
    return ChangeTable(spark, path, REFINED_SCHEMA, REFINED_PARTITIONS)


def start_refine(raw_changes: DataFrame, refined: ChangeTable, checkpoint: str, *,
                 trigger: str | None = sinks.DEFAULT_TRIGGER) -> StreamingQuery:
    """Refine a stream of raw changes into the refined table, one commit per micro-batch.

    ``raw_changes`` is the raw table's change feed (``ChangeTable.changes_stream``).
    Every change is kept with its type in ``_raw_change_type``. Rows without a
    usable clientId never reach raw; any that do are left out here.
    """
    spark = raw_changes.sparkSession
    sinks.refuse_fresh_checkpoint_on_data(spark, checkpoint, refined.path)
    rows = refine_changes(raw_changes.where(~violates_not_null("clientId")))

    def land(batch: DataFrame, batch_id: int) -> None:
        batch = sinks.consumed(batch)
        try:
            refined.commit_batch(batch, "refine", batch_id)
        finally:
            batch.unpersist()

    return sinks.start_batches(rows, checkpoint, land, trigger=trigger)
