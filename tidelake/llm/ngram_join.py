"""Near duplicates: documents whose word shingles reach a required Jaccard similarity.

The search is exact and works in four steps.

1. Each text becomes its set of shingle hashes; documents with equal sets are one
   member of the search, however many copies there are.
2. Routing. The hash range is cut into more parts than two similar sets can differ
   in, so similar sets agree in at least one part. All members that agree in a part
   are sent to the smallest of them, their hub. Two similar members therefore always
   meet at a hub, and no list of members is ever expanded to pairs. Many meet there by a
   common phrase alone, so short sketches of their sets go first, and the texts of those
   that no other set at the hub can be similar to stay where they are.
3. At each hub a T-occurrence search (DivideSkip) runs over inverted lists of
   shingles: short lists are merged to find candidates, long ones are only probed by
   binary search, and members that reach the required overlap are linked. The hub
   itself is searched for first, which links most members; after that only members
   of other classes are. The members of a busy hub are dealt over several tasks, and
   those it is not linked with visit all of them, in blocks that are bounded as well.
4. Links become classes by spreading the smallest id along them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.components import smallest_reachable
from tidelake.llm.stored import stored, without_ids
from tidelake.llm.words import Words, mix, split_words, window_hashes

SHINGLES_PER_TASK = 2_000_000  # of the members of one hub that are searched together, and of their visitors (16 MB)
ROWS_PER_PROBE = 4000          # list entries that are merged in the time of probing for one candidate
SKETCHES_AT_ONCE = 10_000      # members of one hub whose sketches are compared; busier hubs get all texts
HUB, MEMBER, VISITOR = 0, 1, 2  # roles of a document at a hub, in sort order


class ShingleSets:
    """The distinct shingle hashes of each text of a batch, in ascending order."""

    def __init__(self, texts: pa.Array, words_per_shingle: int):
        self.size = words_per_shingle
        self.words: Words = split_words(texts, lower=True)
        self.windows = window_hashes(self.words.hashes, words_per_shingle)

    def __iter__(self) -> Iterator[np.ndarray]:
        for first, end in zip(self.words.offsets[:-1], self.words.offsets[1:], strict=True):
            if end - first >= self.size:
                yield np.unique(self.windows[first:end - self.size + 1])
            else:   # a shorter text is one shingle, an empty one has none
                yield window_hashes(self.words.hashes[first:end], int(end - first))[:1]


def _set_key(shingles: np.ndarray) -> int:
    """A 64-bit key of a set; equal sets have equal keys."""
    total = np.add.reduce(mix(shingles), dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].view(np.int64))


def odd_sketch(shingles: np.ndarray) -> bytes:
    """One bit for each of about as many buckets as there are shingles: whether it holds an odd number.

    Two sketches differ in no more buckets than their sets differ in shingles.
    """
    buckets = max(64, 1 << (len(shingles) - 1).bit_length())
    places = (shingles & np.uint64(buckets - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=buckets) & 1).astype(bool)).tobytes()


def _folded(sketch: bytes, width: int) -> np.ndarray:
    """The sketch that the same set has with fewer buckets."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint8).reshape(-1, width), axis=0)


def may_link(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """Which sets have another one beside them that may be similar, by size and sketch.

    Sets that are similar are always among them.
    """
    order = np.argsort(sizes, kind="stable")
    sizes, sketches = sizes[order], [sketches[k] for k in order]
    ends = np.searchsorted(sizes, sizes * 100 // percent, side="right")   # no similar set is larger
    found, width = np.zeros(len(sizes), bool), 0
    for k, end in enumerate(ends.tolist()):
        if len(sketches[k]) != width:   # a larger set may have a longer sketch
            width, first = len(sketches[k]), k
            folded = np.stack([_folded(s, width) for s in sketches[k:]])
        if end > k + 1 and not found[k:end].all():
            differences = np.bitwise_count(folded[k - first] ^ folded[k + 1 - first:end - first]).sum(axis=1, dtype=np.int64)
            similar = differences * (100 + percent) <= (sizes[k] + sizes[k + 1:end]) * (100 - percent)
            found[k + 1:end] |= similar
            found[k] |= similar.any()
    result = np.empty_like(found)
    result[order] = found
    return result


def _difference_bound(size: int, percent: int) -> int:
    """The most elements in which a set can differ from a similar one that is no larger."""
    return 2 * size * (100 - percent) // (100 + percent)


def part_signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the contents of each part of a set, at each fineness a partner may use.

    The larger of two sets decides how finely both are cut. Parts without shingles
    say nothing, and are left out unless the set has so few others that a similar set
    might agree with it in empty parts alone.
    """
    size = len(shingles)
    largest = size * 100 // percent
    bits = [_bits(_difference_bound(n, percent)) for n in (size, largest)]
    found = []
    for b in range(max(1, bits[0]), bits[1] + 1):
        parts = shingles >> np.uint64(64 - b)
        starts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1]))
        level = np.uint64(b << 32)
        found.append(mix(np.add.reduceat(shingles, starts) ^ level))
        if len(starts) <= _difference_bound(largest, percent):
            empty = np.setdiff1d(np.arange(1 << b, dtype=np.uint64), parts[starts])
            found.append(mix(mix(empty + level)))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _bits(difference: int) -> int:
    """Bits of a part's number, so that an eighth of the parts may be empty; 0: sets must be equal."""
    return (((difference + 1) * 9 + 7) // 8 - 1).bit_length() if difference else 0


def _describe_sets(words_per_shingle: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(ShingleSets(batch["text"], words_per_shingle))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_key(s) for s in sets], pa.int64()),
                 pa.array([odd_sketch(s) if len(s) else None for s in sets], pa.binary())],
                ["id", "n_shingles", "member", "sketch"])
    return describe


def _signature_rows(words_per_shingle: int, percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()   # copies inside a partition add nothing
        for batch in batches:
            signatures, members = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for shingles in ShingleSets(batch["text"], words_per_shingle):
                if len(shingles) and (key := _set_key(shingles)) not in seen:
                    seen.add(key)
                    signatures.append(part_signatures(shingles, percent))
                    members.append(np.full(len(signatures[-1]), key, np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(signatures).view(np.int64)), pa.array(np.concatenate(members))],
                ["signature", "member"])
    return rows


def _local_hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest member of each signature of a sorted partition.

    Signatures at the partition's edges may go on in the next one and keep their number.
    """
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    signature, member = rows["signature"].to_numpy(), rows["member"].to_numpy()
    starts = np.flatnonzero(np.append(True, signature[1:] != signature[:-1]))
    sizes = np.diff(np.append(starts, len(signature)))
    hub = np.repeat(member[starts], sizes)
    edge = (signature == signature[0]) | (signature == signature[-1])
    useful = edge | (hub != member)
    yield from pa.table({
        "member": member[useful], "hub": hub[useful],
        "signature": pa.array(signature[useful], mask=~edge[useful]),
    }).to_batches(max_chunksize=100_000)


def _routes(docs: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """Which members go to which hubs: ``member long, hub long``, without repeats."""
    signatures = docs.select("text").mapInArrow(
        _signature_rows(words_per_shingle, percent), "signature long, member long")
    order = ["signature", "member"]
    local = stored(signatures.repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(_local_hubs, "member long, hub long, signature long"), "hubs")
    # At most two signatures per partition touch its edges.
    spanning = local.where("signature is not null").groupBy("signature").agg(F.min("hub").alias("first_hub"))
    return (local.join(F.broadcast(spanning), "signature", "left")
            .select("member", F.coalesce("first_hub", "hub").alias("hub")).where("member != hub").distinct())


def _drop_unlike(percent: int):
    """Leave out members that nothing at their hub can be similar to, and the hubs; partitions are sorted by hub."""
    def choose(rows: pa.Table) -> pa.Table:
        hubs, sizes, sketches = rows["hub"].to_numpy(), rows["n_shingles"].to_numpy(), rows["sketch"].to_pylist()
        starts = np.flatnonzero(np.append(True, hubs[1:] != hubs[:-1]))
        found = [may_link(sizes[a:b], sketches[a:b], percent) for a, b in zip(starts, np.append(starts[1:], len(hubs)), strict=True)]
        return rows.filter(pa.array(np.concatenate(found)))

    def sent(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        return iter(rows.filter(pc.not_equal(rows["member"], rows["hub"])).select(["hub", "id", "n_shingles"]).to_batches())

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, busy = None, None   # the rows of a hub that may go on, and a hub with too many to compare
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if busy is not None:
                yield from sent(rows.filter(pc.equal(rows["hub"], busy)))
                rows = rows.filter(pc.not_equal(rows["hub"], busy))
            rows = rows if held is None else pa.concat_tables([held, rows])
            if not rows.num_rows:
                continue
            hubs = rows["hub"].to_numpy()
            last = int(np.flatnonzero(hubs == hubs[-1])[0])
            if last:
                yield from sent(choose(rows.slice(0, last)))
            held = rows.slice(last)
            if held.num_rows > SKETCHES_AT_ONCE:
                yield from sent(held)
                held, busy = held.slice(0, 0), int(hubs[-1])
        if held is not None and held.num_rows:
            yield from sent(choose(held))
    return drop


class InvertedLists:
    """Sets by shingle, searched for those that overlap enough with one of them (DivideSkip)."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        shingles = np.concatenate(sets)
        self.sizes = np.array([len(s) for s in sets])
        positions = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(shingles, kind="stable")
        self.positions = positions[order]   # the lists one after another, each ascending
        self.shingles, self.starts, self.lengths = np.unique(
            shingles[order], return_index=True, return_counts=True)

    def search(self, query: int, percent: int, wanted: np.ndarray) -> Iterator[int]:
        """Positions of the wanted sets that are similar to the one at position ``query``."""
        own = self.sets[query]
        required = -(-len(own) * percent // 100)   # the overlap that any similar set has at least
        lists = np.searchsorted(self.shingles, own)
        lists = lists[np.argsort(self.lengths[lists], kind="stable")]
        short = len(own) - required + 1   # a similar set is in one of these lists at least
        merged = self._merge(lists[:short])
        found, overlaps = np.unique(merged[wanted[merged]], return_counts=True)
        long = lists[short:]
        if len(found) * ROWS_PER_PROBE < self.lengths[long].sum():
            probes = np.sort(self.shingles[long])
            overlaps = overlaps + np.array([_common(probes, self.sets[k]) for k in found.tolist()], np.int64)
        elif len(found):   # so many candidates that reading the long lists once is quicker
            overlaps = overlaps + np.bincount(self._merge(long), minlength=len(self.sets))[found]
        sizes = self.sizes[found]
        yield from found[100 * overlaps >= percent * (len(own) + sizes - overlaps)].tolist()

    def _merge(self, lists: np.ndarray) -> np.ndarray:
        return np.concatenate([self.positions[:0], *(
            self.positions[start:start + length]
            for start, length in zip(self.starts[lists].tolist(), self.lengths[lists].tolist(), strict=True))])


def _common(few: np.ndarray, many: np.ndarray) -> int:
    """How many sorted values of ``few`` a binary search finds in ``many``."""
    if not len(few) or not len(many):
        return 0
    at = np.searchsorted(many, few)
    at[at == len(many)] = 0
    return int(np.count_nonzero(many[at] == few))


def link_members(sets: list[np.ndarray], visitors: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of similar sets that meet at a hub, the first of the sets.

    Returns each set's class, named by its smallest position, and which sets are in another
    class than the hub. Where visitors come from the hub's other tasks, only they are searched
    for. Otherwise the hub is searched for first and then members of the smallest classes, until
    those not yet searched for are all in one class: any two classes have then been compared.
    """
    lists = InvertedLists(sets)
    classes = np.arange(len(sets))
    waiting = visitors.copy() if visitors.any() else np.ones(len(sets), bool)
    query = int(np.argmax(waiting))
    while True:
        for found in lists.search(query, percent, classes != classes[query]):
            low, high = sorted((classes[query], classes[found]))
            classes[classes == high] = low
        waiting[query] = False
        left = np.flatnonzero(waiting)
        _, first, sizes = np.unique(classes[left], return_index=True, return_counts=True)
        if not len(left) or (len(sizes) == 1 and not visitors.any()):
            return classes, (classes != classes[0]) & ~visitors
        query = int(left[first[sizes.argmin()]])


def _search_hubs(words_per_shingle: int, percent: int):
    """Link the members of each hub in a partition sorted by hub, deal, block of visitors and role."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, roles, sets, found = None, [], [], [], []

        def close() -> None:
            if len(sets) > 1:
                parent, unlike = link_members(sets, np.array(roles) == VISITOR, percent)
                found.extend((ids[i], ids[parent[i]], *key[:2], bool(unlike[i]))
                             for i in np.flatnonzero((parent != np.arange(len(sets))) | unlike))

        for batch in batches:
            keys = zip(*(batch[k].to_pylist() for k in ("hub", "deal", "block")), strict=True)
            shingle_sets = ShingleSets(batch["text"], words_per_shingle)
            for row_key, row_id, role, shingles in zip(
                    keys, batch["id"].to_pylist(), batch["role"].to_pylist(), shingle_sets, strict=True):
                if row_key != key:
                    close()
                    key, ids, roles, sets = row_key, [], [], []
                ids.append(row_id)
                roles.append(role)
                sets.append(shingles)
            yield _links(found, batch["id"].type)
            found.clear()
            id_type = batch["id"].type
        if key is not None:
            close()
            yield _links(found, id_type)
    return search


def _links(found: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*found, strict=True)) or [()] * 5
    types = [id_type, id_type, pa.int64(), pa.int64(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                      ["a", "b", "hub", "deal", "unlike"])


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with its class of near duplicates.

    Texts are lower-cased (A-Z) and split at ASCII white space. Two documents link when
    their shingle sets have a Jaccard similarity of ``percent`` or more; a class holds
    all that links connect. A text with fewer words than a shingle counts as one shingle;
    a null text or one without words has no shingles and links with nothing. Rows that
    share an id count as one document; a row without an id is in no class. Other columns
    are ignored, and an empty table gives an empty result.

    Returns ``<id_col>, n_shingles long, component_id``, the smallest id of the class.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    described = stored(docs.mapInArrow(_describe_sets(words_per_shingle),
                                       f"id {id_type}, n_shingles long, member long, sketch binary"), "shingle-sets")
    members = described.where("n_shingles > 0 and id is not null").groupBy("member").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))

    met = _routes(docs.where("id is not null"), words_per_shingle, percent)
    met = met.unionByName(met.select("hub", F.col("hub").alias("member")).distinct())
    routes = stored(met.join(members, "member").select("hub", "member", "id", "n_shingles", "sketch")
                    .repartition("hub").sortWithinPartitions("hub")
                    .mapInArrow(_drop_unlike(percent), f"hub long, id {id_type}, n_shingles long"), "routes")
    deals = routes.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / SHINGLES_PER_TASK).alias("deals"))
    hubs = (deals.join(members, deals["hub"] == members["member"])
            .select("hub", "id", F.lit(HUB).alias("role"), F.explode(F.sequence(F.lit(0), F.col("deals") - 1)).alias("deal")))
    dealt = stored(routes.join(deals, "hub").select(
        "hub", "id", F.lit(MEMBER).alias("role"), F.expr("pmod(xxhash64(id), deals)").alias("deal"))
        .unionByName(hubs), "hub-members")

    def searched(visits: DataFrame, label: str) -> DataFrame:
        order = ["hub", "deal", "block", "role"]
        rows = visits.join(docs, "id").select(*order, "id", "text")
        return stored(rows.repartition("hub", "deal", "block").sortWithinPartitions(*order).mapInArrow(
            _search_hubs(words_per_shingle, percent),
            f"a {id_type}, b {id_type}, hub long, deal long, unlike boolean"), label)

    links = searched(dealt.withColumn("block", F.lit(0).cast("long")), "links")
    # Members unlike a hub with several tasks visit its other tasks too, one block of them at a time.
    unlike = (links.where("unlike").select("hub", "deal", F.col("a").alias("id"))
              .join(deals.where("deals > 1"), "hub").join(members.select("id", "n_shingles"), "id"))
    blocks = unlike.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / SHINGLES_PER_TASK).alias("blocks"))
    others = dealt.where(F.col("role") == HUB).select("hub", F.col("deal").alias("other"))
    visitors = (unlike.join(blocks, "hub").join(others, "hub").where("deal != other")
                .select("hub", "id", F.lit(VISITOR).alias("role"), F.col("other").alias("deal"),
                        F.expr("pmod(xxhash64(id), blocks)").alias("block")))
    visited = dealt.join(visitors.select("hub", "deal", "block").distinct(), ["hub", "deal"])
    links = links.unionByName(searched(visited.unionByName(visitors), "visits"))

    smallest = smallest_reachable(
        links.select("a", "b").unionByName(
            described.join(members.select("member", F.col("id").alias("b")), "member")
            .select(F.col("id").alias("a"), "b")))
    return (described.join(smallest, described["id"] == smallest["node"], "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("smallest", "id").alias("component_id")))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one left of each class of near duplicates, the one with the smallest id."""
    classes = similar_documents(docs, id_col, text_col)
    return without_ids(docs, classes.where(F.col(id_col) != F.col("component_id")), id_col)
