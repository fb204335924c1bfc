"""Stream a change table's feed from a version, a time, 'latest', or from its current rows.

A start is resolved once, when the reader's checkpoint is new, and kept in the
checkpoint folder, so a restart continues where the first run began instead of
resolving 'latest' or a time again. With no start the table's rows at its
newest version are handed over first, as inserts stamped with that version,
and the stream then carries every later commit.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidelake import fs
from tidelake.operators import changes
from tidelake.streaming import sinks
from tidelake.streaming.changetable import ChangeTable

_START_FILE = "_feed_start"


def resolve_feed_start(table: ChangeTable, checkpoint: str, starting_version: int | str | None = None,
                       starting_timestamp: str | None = None) -> dict:
    """{"from_version": n, "snapshot_version": v or None}, resolved once per checkpoint."""
    spark = table.spark
    saved = fs.read_text(spark, f"{checkpoint}/{_START_FILE}")
    if saved:
        return json.loads(saved)
    feed = table.changes()
    if starting_version is None and starting_timestamp is None:
        newest = table.newest_version()
        start = {"from_version": 0 if newest is None else newest + 1, "snapshot_version": newest}
    else:
        start = {"from_version": changes.resolve_start_version(feed, starting_version, starting_timestamp),
                 "snapshot_version": None}
    fs.write_text(spark, f"{checkpoint}/{_START_FILE}", json.dumps(start))
    return start


def start_from_change_feed(table: ChangeTable, checkpoint: str,
                           handler: Callable[[DataFrame, int], None], *,
                           starting_version: int | str | None = None, starting_timestamp: str | None = None,
                           trigger: str | None = sinks.DEFAULT_TRIGGER,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run ``handler(rows, batch_id)`` over a change table's feed.

    With no start, the current rows (as inserts) go to the handler first with
    batch id -1; the handler must treat a repeated batch id as done (the
    change-table and versioned sinks do). Then the stream of later commits runs
    with the handler on each micro-batch.
    """
    start = resolve_feed_start(table, checkpoint, starting_version, starting_timestamp)
    if start["snapshot_version"] is not None:
        feed = table.changes()
        version = start["snapshot_version"]
        commit_time = feed.where(f"_commit_version = {version}").agg({"_commit_timestamp": "max"}).first()[0]
        handler(changes.snapshot_as_inserts(feed, version, commit_time), -1)
    stream = table.changes_stream(start["from_version"], max_files_per_trigger)
    return sinks.start_batches(stream, checkpoint, handler, trigger=trigger)
