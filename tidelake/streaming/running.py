"""Marts kept current from streams whose records may be late, repeated, corrected or deleted.

A trigger costs what it changes, not what the mart or its history holds:

* The records of a source are kept in a narrow table, in slots. A record's slot follows from what it is
  about, so a micro-batch reads only the slots that it touches. What they come to with and without
  the micro-batch gives the change of each group.
* The totals of each source are kept in buckets. Those of changed groups are written to a new folder, and the
  catalog then switches the bucket to it. A repeated micro-batch finds its folder and counts nothing twice.

The mart itself is a view that adds the sources up, so they need not know of each other and may
arrive in any order. Replaced folders stay for running readers; the storage's own retention removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidelake import fs
from tidelake.streaming import sinks
from tidelake.streaming.named import BUCKET, create_table, insert, rebalanced

_SLOT, _BATCH, _SOURCE = "slot", "batch", "source"


@dataclass(frozen=True)
class Source:
    """A stream that a mart counts.

    Records with equal ``identity`` are one record, the first to arrive. ``about`` names the columns, never null,
    that say what a record is about. ``totals`` gets all records about the same things and returns their
    groups with measures; ``slot`` is computed from ``about`` and spreads the records.
    """
    name: str
    columns: list[str]
    identity: list[str]
    about: list[str]
    slot: Column
    totals: Callable[[DataFrame], DataFrame]


class RunningMart:
    """Measures per group, summed over sources.

    ``groups`` and ``measures`` give the columns of the totals; measures are whole numbers or decimals, so that
    sums are exact. ``select`` and ``having`` are the SQL of the mart over them, grouped by the groups.
    """

    def __init__(self, spark: SparkSession, name: str, root: str, groups: str, measures: str, select: str, having: str,
                 buckets: int = 64):
        self.spark, self.name, self.buckets = spark, name, buckets
        self.path = f"{root.rstrip('/')}/{name.replace('.', '/')}"
        self.groups, self.measures = T.StructType.fromDDL(groups), T.StructType.fromDDL(measures)
        self.totals_name = f"{name}_totals"
        self._select, self._having, self._move = select, having, False

    def create(self, move: bool = False) -> RunningMart:
        """Create the mart if absent; totals that are already in its folder count on.

        With ``move``, names that stand for tables of another folder are given to this mart's.
        """
        self._move = move
        places = T.StructType.fromDDL(f"{_SOURCE} string, {BUCKET} int")
        if create_table(self.spark, self.totals_name, T.StructType([*self.groups, *self.measures, *places]),
                        f"{self.path}_totals", [_SOURCE, BUCKET], move):
            self._find_buckets()
        keys = ", ".join(f"`{c}`" for c in self.groups.names)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS SELECT {keys}, {self._select} FROM {self.totals_name} "
                       f"GROUP BY {keys} HAVING {self._having}")
        return self

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def start(self, stream: DataFrame, source: Source, checkpoint: str, *,
              trigger: str | None = sinks.DEFAULT_TRIGGER) -> StreamingQuery:
        """Count a stream's records into the mart."""
        records = f"{self.name}_{source.name}"
        schema = T.StructType([*[stream.schema[c] for c in source.columns], *T.StructType.fromDDL(f"{_SLOT} string, {_BATCH} bigint")])
        create_table(self.spark, records, schema, f"{self.path}_{source.name}", [_SLOT, _BATCH], self._move)
        if sinks.checkpoint_is_fresh(self.spark, checkpoint) and not self.spark.table(records).isEmpty():
            raise RuntimeError(f"refusing a new checkpoint {checkpoint!r} for {self.name}, which has counted {source.name}")

        def count(batch: DataFrame, batch_id: int) -> None:
            self._count(batch, source, records, batch_id)

        return sinks.start_batches(stream.select(*source.columns), checkpoint, count, trigger=trigger)

    def _count(self, batch: DataFrame, source: Source, records: str, batch_id: int) -> None:
        spark = batch.sparkSession
        stamped = batch.withColumn(_SLOT, source.slot.cast("string")).withColumn(_BATCH, F.lit(batch_id).cast("long"))
        insert(stamped, records, [_SLOT], overwrite=True)

        own = spark.table(records).where(F.col(_BATCH) == batch_id)
        slots = [row[0] for row in own.select(_SLOT).distinct().collect()]
        if not slots:
            return
        values = [c for c in source.columns if c not in source.identity]
        held = (spark.table(records).where(F.col(_SLOT).isin(slots) & (F.col(_BATCH) <= batch_id))
                .join(own.select(*source.about).distinct(), source.about, "left_semi")
                .groupBy(*source.identity).agg(F.min(F.struct(_BATCH, *values)).alias("first"))
                .select(*source.identity, "first.*").persist(StorageLevel.MEMORY_AND_DISK))
        try:
            before = source.totals(held.where(F.col(_BATCH) < batch_id))
            names = self.measures.names
            taken_back = before.select(*self.groups.names, *[(-F.col(c)).alias(c) for c in names if c in before.columns])
            changes = source.totals(held).unionByName(taken_back)
            for field in self.measures:
                value = F.col(field.name) if field.name in changes.columns else F.lit(0)
                changes = changes.withColumn(field.name, F.coalesce(value, F.lit(0)).cast(field.dataType))
            self._add(changes.select(*self.groups.names, *names), source.name, batch_id)
        finally:
            held.unpersist()

    def _summed(self, rows: DataFrame, *places: str) -> DataFrame:
        keys = [*self.groups.names, *places]
        return rows.groupBy(*keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in self.measures])

    def _add(self, changes: DataFrame, source: str, batch_id: int) -> None:
        """Add to the totals of a source, once for each micro-batch."""
        spark, note = changes.sparkSession, f"{self.path}_versions/{source}-{batch_id:020d}"
        folder = fs.read_text(spark, note)
        if folder is None:
            folder = f"{self.path}_files/{uuid.uuid4().hex}"
            bucket = F.pmod(F.xxhash64(*self.groups.names), F.lit(self.buckets)).cast("int")
            changed = F.lit(False)
            for name in self.measures.names:
                changed |= F.col(name) != 0
            changes = self._summed(changes).where(changed).withColumn(BUCKET, bucket).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                touched = [row[0] for row in changes.select(BUCKET).distinct().collect()]
                held = spark.table(self.totals_name).where((F.col(_SOURCE) == source) & F.col(BUCKET).isin(touched))
                merged = self._summed(held.drop(_SOURCE).unionByName(changes), BUCKET)
                rebalanced(merged, [BUCKET], lambda rows: rows.write.partitionBy(BUCKET).parquet(folder))
            finally:
                changes.unpersist()
            fs.write_text(spark, note, folder)   # from here on the micro-batch counts as added
        self._switch(spark, source, {bucket: folder for bucket in self._buckets_in(spark, folder)})

    @staticmethod
    def _buckets_in(spark: SparkSession, folder: str) -> list[int]:
        return [int(name.split("=")[1]) for name in fs.list_names(spark, folder) if name.startswith(f"{BUCKET}=")]

    def _switch(self, spark: SparkSession, source: str, folders: dict[int, str]) -> None:
        known = {row[0] for row in spark.sql(f"SHOW PARTITIONS {self.totals_name}").collect()}   # a row per source and bucket
        new = []
        for bucket, folder in folders.items():
            partition, place = f"PARTITION ({_SOURCE} = '{source}', {BUCKET} = {bucket})", f"LOCATION '{folder}/{BUCKET}={bucket}'"
            if f"{_SOURCE}={source}/{BUCKET}={bucket}" in known:
                spark.sql(f"ALTER TABLE {self.totals_name} {partition} SET {place}")
            else:
                new.append(f"{partition} {place}")
        if new:
            spark.sql(f"ALTER TABLE {self.totals_name} ADD {' '.join(new)}")
        for session in (spark, self.spark):   # micro-batches run in a session of their own
            session.catalog.refreshTable(self.totals_name)

    def _find_buckets(self) -> None:
        """Point a catalog that does not know the mart to the newest folder of each bucket."""
        notes = [n for n in fs.list_names(self.spark, f"{self.path}_versions") if not n.startswith(".")]
        found: dict[str, dict[int, str]] = {}
        for note in sorted(notes, reverse=True):
            buckets = found.setdefault(note.rsplit("-", 1)[0], {})
            if len(buckets) < self.buckets:
                folder = fs.read_text(self.spark, f"{self.path}_versions/{note}")
                for bucket in self._buckets_in(self.spark, folder):
                    buckets.setdefault(bucket, folder)
        for source, buckets in found.items():
            self._switch(self.spark, source, buckets)
