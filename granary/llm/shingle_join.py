"""Groups of near-duplicate documents by the overlap of their word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold; a group is everything reachable by links. The result is
exact for all documents, in four steps:

1. Each document's shingles are hashed to a set. Equal sets are one set from
   here on, so exact copies cost nothing further.
2. Each set is split into parts by hash, a few more parts than two linked sets
   of its size can differ in, so linked sets agree on several whole parts. The
   fullest parts (by an order common to all sets) become keys; linked sets
   share at least one. Sets connected by shared keys form a neighbourhood.
3. Inside a neighbourhood a T-occurrence search finds the links: a set's
   inverted lists are divided into long and short ones, the short ones are
   merged by a heap, and documents met often enough there are looked up in the
   long ones by binary search (DivideSkip); lists with a good part of all sets
   are bit rows, looked up directly. Large neighbourhoods are cut into
   blocks that all hold the same few pivot sets. Sets linked to a pivot need
   no search of their own; only the others are then searched for, among the sets
   of about their size.
4. Links are joined to groups.

No pair list of a group is ever made: a search returns one link for each set
that joins another group.

Defined cases: a text with fewer words than a shingle counts as one shingle of
all its words; a null or wordless text has an empty set and stays alone.
Documents with equal sets are linked even where ``doc_id`` is null or repeated;
a group takes the smallest id in it.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.columns import unused_name
from granary.llm.text_arrays import limit_batches, mix, slices, text_bytes, word_hashes
from granary.operators.aggregates import top_k_per_group
from granary.operators.joins import without_keys
from granary.operators.similarity import connected_components
from granary.sources.files import input_path
from granary.sources.session import materialize

BATCH_BYTES = 4 << 20
KEY_BATCH_BYTES = 2 << 20
SHARD_SHINGLES = 1_000_000
BLOCK_SHINGLES = 1_000_000
PIVOTS = 4
FULL_SHARE = 32
BROADCAST_SETS = 200_000

_KEY_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(column: pa.Array, words_each: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, offsets = word_hashes(*text_bytes(column))
    n = max(0, len(words) - words_each + 1)
    joined = np.zeros(n, dtype=np.uint64)
    for i in range(words_each):
        joined = mix(joined + words[i : i + n]) + _KEY_STEP
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if b - a >= words_each:
            yield np.unique(joined[a : b - words_each + 1])
        elif b > a:
            whole = np.array([b - a], dtype=np.uint64)
            for word in words[a:b]:
                whole = mix(whole + word)
            yield whole
        else:
            yield np.zeros(0, dtype=np.uint64)


def most_differences(larger: int, percent: int) -> int:
    """Shingles in which two linked sets of up to ``larger`` can differ."""
    return 2 * larger * (100 - percent) // (100 + percent)


def size_classes(size: int, percent: int) -> list[int]:
    """Upper sizes of the classes in which a set of ``size`` can have linked
    sets at least as large as itself. A class spans a fifth of its size."""
    out, low = [], 1
    while low * percent <= size * 100:
        high = max(low, -(-low * 6 // 5) - 1)
        if high >= size:
            out.append(high)
        low = high + 1
    return out


def part_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two linked, unequal sets share at least one."""
    keys = [np.zeros(0, dtype=np.uint64)]
    for high in size_classes(len(hashes), percent):
        differences = most_differences(high, percent)
        if not differences:
            continue
        spare = differences // 3
        parts = differences + 1 + spare
        part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        held = np.bincount(part, minlength=parts)
        sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum(mix(hashes), out=sums[1:])
        ends = np.cumsum(held)
        content = sums[ends] - sums[ends - held]
        key = mix(content + np.arange(parts, dtype=np.uint64) * _KEY_STEP + np.uint64(high))
        keys.append(key[np.lexsort((key, -held))[: parts - spare]])
    return np.concatenate(keys)


def _signature(hashes: np.ndarray) -> int:
    """One value for equal sets; 0 only for the empty set."""
    if not len(hashes):
        return 0
    total = np.sum(mix(hashes ^ _KEY_STEP), keepdims=True) + np.uint64(len(hashes))
    return int(mix(total).view(np.int64)[0]) or 1


def _describe(words_each: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", BATCH_BYTES):
        found = [(len(hashes), _signature(hashes)) for hashes in shingle_sets(batch["text"], words_each)]
        sizes, signatures = zip(*found, strict=True)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["row_key"], pa.array(sizes, pa.int64()), pa.array(signatures, pa.int64())],
            ["doc_id", "row_key", "n_shingles", "set_id"],
        )


def _smallest_by_key(keys: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the smallest set of each, and an edge to it from
    every other set with the key (repeated edges once)."""
    order = np.argsort(keys)
    keys, sets = keys[order], sets[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    hubs = np.minimum.reduceat(sets, first) if len(first) else sets
    hub = np.repeat(hubs, np.diff(np.append(first, len(keys))))
    edges = np.unique(np.stack([sets, hub])[:, sets != hub], axis=1)
    return keys[first], hubs, edges


def _send_keys(words_each: int, percent: int, shards: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A batch's keys by shard, each key once with one set that has it. Edges
    between the batch's own sets travel under shards below zero."""
    for batch in slices(batches, "text", KEY_BATCH_BYTES):
        keys, sets = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
        for hashes in shingle_sets(batch.column(0), words_each):
            keys.append(part_keys(hashes, percent))
            sets.append(np.full(len(keys[-1]), _signature(hashes)))
        keys, sets, edges = _smallest_by_key(np.concatenate(keys), np.concatenate(sets))
        shard = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
        cuts = np.searchsorted(shard, np.arange(shards + 1)).tolist()
        rows = [(k, keys[a:b], sets[a:b]) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        if edges.size:
            rows.append((-1 - int(edges[0, 0]) % shards, edges[0], edges[1]))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([k for k, _, _ in rows], pa.int64()),
                pa.array([x.tobytes() for _, x, _ in rows], pa.binary()),
                pa.array([x.tobytes() for _, _, x in rows], pa.binary()),
            ],
            ["shard", "keys", "sets"],
        )


def _join_keys(table: pa.Table) -> pa.Table:
    """Edges between the sets that share a key of one shard."""
    keys, sets = (np.frombuffer(b"".join(table[c].to_pylist()), dtype=np.int64) for c in ("keys", "sets"))
    edges = np.stack([keys, sets]) if table["shard"][0].as_py() < 0 else _smallest_by_key(keys, sets)[2]
    return pa.table({"set_id": edges[0], "hub": edges[1]})


def _sets(words_each: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of the set that each text was chosen for, once in a task; the
    other columns pass through."""
    seen: set[int] = set()
    for batch in slices(batches, "text", BATCH_BYTES):
        rows, found = [], []
        for i, (wanted, hashes) in enumerate(zip(batch["set_id"].to_pylist(), shingle_sets(batch["text"], words_each), strict=True)):
            if wanted not in seen and wanted == _signature(hashes):
                seen.add(wanted)
                rows.append(i)
                found.append(hashes.tobytes())
        kept = batch.select(["set_id", "place", "blocks", "block"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found, pa.binary())], [*kept.schema.names, "hashes"])


class InvertedLists:
    """Sets by shingle, searched for sets with a required overlap."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.owners = owner[order]
        shingles = shingles[order]
        first = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
        self.shingles = shingles[first]
        self.starts = np.append(first, len(shingles))
        # One sorted array for all lists: a set is in list k if k * n + set is here.
        lengths = np.diff(self.starts)
        self.entries = np.repeat(np.arange(len(first)), lengths) * len(sets) + self.owners
        # Lists that hold much of the block are kept as rows that are looked up directly.
        full = np.flatnonzero((lengths * FULL_SHARE > len(sets)) & (lengths > FULL_SHARE))
        self.row = np.full(len(first), -1)
        self.row[full] = np.arange(len(full))
        self.rows = np.zeros((len(full), len(sets)), dtype=np.uint8)
        row = np.repeat(self.row, lengths)
        self.rows[row[row >= 0], self.owners[row >= 0]] = 1

    def linked(self, hashes: np.ndarray, percent: int) -> np.ndarray:
        """Indexes of the sets whose similarity with ``hashes`` is enough."""
        at = np.searchsorted(self.shingles, hashes)
        at[at == len(self.shingles)] = 0
        at = at[self.shingles[at] == hashes]
        needed = -(-percent * len(hashes) // 100)  # with the smallest set that can be linked
        if len(at) < needed:
            return np.zeros(0, dtype=np.int64)
        rows = self.row[at]
        full, at = rows[rows >= 0], at[rows < 0]
        in_full = self.rows[full].sum(axis=0, dtype=np.int64)
        if needed > len(at):
            # Full lists alone name everything that can be linked.
            shared = in_full
            for owner, count in self._merge(at, 1).items():
                shared[owner] += count
            return self._similar(np.flatnonzero(shared >= needed), shared[shared >= needed], len(hashes), percent)
        lengths = self.starts[at + 1] - self.starts[at]
        at = at[np.argsort(lengths, kind="stable")]
        least = needed - len(full)
        n_long = min(least - 1, int(least / (0.01 * np.log2(lengths.max() + 1) + 1)))
        short, long = at[: len(at) - n_long], at[len(at) - n_long :]
        met = self._merge(short, least - n_long)
        shared = np.array(list(met.values()), dtype=np.int64)
        met = np.array(list(met), dtype=np.int64)
        for some in np.array_split(long, len(long) * len(met) // 1_000_000 + 1):
            probes = some[:, None] * len(self.sets) + met[None, :]
            where = np.minimum(np.searchsorted(self.entries, probes), len(self.entries) - 1)
            shared += (self.entries[where] == probes).sum(axis=0)
        return self._similar(met, shared + in_full[met], len(hashes), percent)

    def _similar(self, met: np.ndarray, shared: np.ndarray, size: int, percent: int) -> np.ndarray:
        return met[100 * shared >= percent * (size + self.sizes[met] - shared)]

    def _merge(self, lists: np.ndarray, least: int) -> dict[int, int]:
        """Sets that occur in ``least`` of the lists or more, by a heap merge."""
        merged = heapq.merge(*(self.owners[self.starts[k] : self.starts[k + 1]].tolist() for k in lists))
        counted = ((owner, sum(1 for _ in run)) for owner, run in groupby(merged))
        return {owner: count for owner, count in counted if count >= least}


def _search(percent: int, table: pa.Table) -> pa.Table:
    """Links among the sets of one block: one for each set that joins a group.

    Searching sets look for links with all sets of the block. Where all sets
    search, those already in the group of their neighbourhood's first set need
    not: a link between two groups is also found from its other end.
    """
    table = table.combine_chunks().sort_by([("pivot", "descending"), ("set_id", "ascending"), ("searching", "descending")])
    # Repeated rows can bring a set from several tasks, and a set can meet itself.
    ids = table["set_id"].to_numpy()
    table = table.filter(pa.array(np.append(True, ids[1:] != ids[:-1])))
    ids = table["set_id"].to_pylist()
    places = table["place"].to_pylist()
    searching = table["searching"].to_pylist()
    index = InvertedLists([np.frombuffer(x, dtype=np.uint64) for x in table["hashes"].to_pylist()])
    every = all(searching)
    group = list(range(len(ids)))

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    first: dict[int, int] = {}
    links: list[tuple[int, int]] = []
    for i in range(len(ids)):
        pivot = first.setdefault(places[i], i)
        if searching[i] and not (every and i != pivot and top(i) == top(pivot)):
            for j in index.linked(index.sets[i], percent).tolist():
                if (a := top(i)) != (b := top(j)):
                    group[max(a, b)] = min(a, b)
                    links.append((ids[i], ids[j]))
    return pa.table(
        {"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())}
    )


def _neighbourhoods(docs: DataFrame, shingles: int, words_each: int, percent: int) -> DataFrame:
    """``set_id, place``: sets connected by shared keys, without the lone ones."""
    edges = (
        docs.select("text")
        .mapInArrow(
            partial(_send_keys, words_each, percent, shingles // SHARD_SHINGLES + 1), "shard long, keys binary, sets binary"
        )
        .groupBy("shard")
        .applyInArrow(_join_keys, "set_id long, hub long")
        .distinct()
    )
    return connected_components(edges, "set_id", "hub").select(F.col("vertex").alias("set_id"), F.col("label").alias("place"))


def _rung(size: Column, percent: int) -> Column:
    """Sizes in steps a little wider than those of two linked sets can differ, so
    linked sets are on the same rung or on neighbouring ones."""
    return F.floor(F.log(size) / math.log(101 / percent)).cast("int")


def _small(stored: DataFrame) -> DataFrame:
    """``stored``, marked for broadcast if it has few rows."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_SETS else stored


def _find_links(docs: DataFrame, described: DataFrame, words_each: int, percent: int) -> DataFrame:
    """``a, b``: links that connect every group of linked, unequal sets."""
    shingles = described.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    places = materialize(_neighbourhoods(docs, shingles, words_each, percent), "set-places")
    one_of_each = described.groupBy("set_id").agg(F.min("row_key").alias("row_key"), F.first("n_shingles").alias("size"))
    wanted = materialize(places.join(one_of_each, "set_id"), "set-members")
    sizes = wanted.select("set_id", "size")
    blocks = F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks")
    block = F.pmod(F.xxhash64("set_id"), "blocks").cast("int").alias("block")
    extent = wanted.groupBy("place").agg(blocks)
    placed = materialize(wanted.join(extent, "place").select("row_key", "set_id", "place", "blocks", block), "set-blocks")
    # Texts meet their block before they are hashed, so hashes move only once.
    texts = _keyed(docs).join(_small(placed), "row_key").select("text", "set_id", "place", "blocks", "block")
    members = texts.mapInArrow(partial(_sets, words_each), "set_id long, place long, blocks int, block int, hashes binary")
    members = materialize(members, "set-hashes")

    def search(block: pa.Table) -> pa.Table:
        return _search(percent, block)

    bins = max(1, wanted.agg(F.sum("size")).first()[0] or 0) // BLOCK_SHINGLES + 1
    small = members.where("blocks = 1").select(
        F.pmod(F.xxhash64("place"), F.lit(bins)).alias("place_bin"), F.lit(0).alias("block"),
        "set_id", "place", "hashes", F.lit(False).alias("pivot"), F.lit(True).alias("searching"),
    )
    large = members.where("blocks > 1")
    if not large.take(1):
        return small.groupBy("place_bin", "block").applyInArrow(search, "a long, b long")

    # What is decided about sets leaves their hashes where they are.
    ids = large.select("set_id", "place", "blocks", "block").distinct()
    pivots = _small(materialize(top_k_per_group(ids.drop("block"), ["place"], "set_id", PIVOTS).drop("rank"), "set-pivots"))
    spread = large.select("set_id", "hashes").join(pivots, "set_id")
    spread = spread.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def rows(df: DataFrame, pivot: bool, searching: bool, *more: str) -> DataFrame:
        return df.select(
            F.col("place").alias("place_bin"), "block", "set_id", "place", "hashes",
            F.lit(pivot).alias("pivot"), F.lit(searching).alias("searching"), *more,
        )

    others = large.join(pivots.select("set_id"), "set_id", "left_anti")
    first = rows(spread, True, True).unionByName(rows(others, False, True)).unionByName(small)
    links = materialize(first.groupBy("place_bin", "block").applyInArrow(search, "a long, b long"), "set-links")
    groups = connected_components(links, "a", "b").withColumnRenamed("vertex", "set_id")
    labelled = ids.join(groups, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    settled = pivots.groupBy("place").agg(F.min("set_id").alias("set_id")).join(labelled.select("set_id", "label"), "set_id")
    apart = labelled.join(_small(settled.select("place", F.col("label").alias("main"))), "place").where("label != main")
    # Sets outside the pivots' group search those of about their size, in packs and blocks.
    apart = materialize(apart.select("set_id", "place").join(sizes, "set_id"), "set-apart")
    rungs = F.array(*[_rung(F.col("size"), percent) + step for step in (-1, 0, 1)])
    visits = apart.withColumn("rung", F.explode(rungs))
    packs = visits.groupBy("place", "rung").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("packs"))
    held = ids.select("set_id", "place").join(sizes, "set_id").withColumn("rung", _rung(F.col("size"), percent))
    cells = _small(materialize(held.groupBy("place", "rung").agg(blocks).join(packs, ["place", "rung"]), "set-cells"))
    visits = materialize(visits.drop("size").join(cells, ["place", "rung"]), "set-visits")
    met = (
        large.select("set_id", "place", "hashes", _rung(F.octet_length("hashes") / 8, percent).alias("rung"))
        .join(cells, ["place", "rung"])
        .withColumn("block", block)
        .withColumn("pack", F.explode(F.sequence(F.lit(0), F.col("packs") - 1)))
    )
    visits = (
        large.select("set_id", "hashes")
        .join(_small(visits), "set_id")
        .withColumn("pack", F.pmod(F.xxhash64("set_id", F.lit("pack")), "packs").cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    second = rows(visits, False, True, "rung", "pack").unionByName(rows(met, False, False, "rung", "pack"))
    return links.unionByName(second.groupBy("place_bin", "rung", "block", "pack").applyInArrow(search, "a long, b long"))


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with a key that only rows of the same id and text share."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))


def _labelled(docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """``doc_id, row_key, n_shingles, label`` for each row of ``docs``; rows of
    one group, and all rows without words, share a label."""
    limit_batches(docs.sparkSession)
    described = materialize(
        _keyed(docs).mapInArrow(
            partial(_describe, words_each),
            "doc_id long, row_key long, n_shingles long, set_id long",
        ),
        "shingle-sets",
    )
    links = materialize(_find_links(docs, described, words_each, percent), "set-links")
    groups = connected_components(links, "a", "b").select(F.col("vertex").alias("set_id"), "label")
    rows = described.join(groups, "set_id", "left")
    return materialize(rows.withColumn("label", F.coalesce("label", "set_id")).drop("set_id"), "set-labels")


def near_duplicate_groups(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (doc_id,
    text); ``component_id`` is the smallest ``doc_id`` of the row's group."""
    rows = _labelled(docs, words_each, percent)
    smallest = rows.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def three_word_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles agree to nine tenths."""
    return near_duplicate_groups(spark.read.parquet(input_path(tables_dir, "documents")), words_each=3, percent=90)


def without_near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the
    smallest ``doc_id``. Rows without words are in no group and all stay."""
    rows = _labelled(docs, words_each, percent)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    worded = rows.where("n_shingles > 0").select("label", "row_key", order.alias("place"))
    first = worded.groupBy("label").agg(F.min("place").alias("first"))
    key = unused_name(docs, "key")
    later = worded.join(first, "label").where("row_key != first.row_key").select(F.col("row_key").alias(key)).distinct()
    later = materialize(later, "near-duplicates")
    # Rows repeated as they are share a key; one of them stays.
    again = worded.groupBy(F.col("row_key").alias(key)).count().where("count > 1").select(key)
    again = materialize(again.join(later, key, "left_anti"), "repeated-rows")
    # Most rows stay, so those that go are looked up, and no text moves for the others.
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    once = without_keys(keyed, later.unionByName(again), [key])
    repeated = keyed.join(_small(again), key, "left_semi").dropDuplicates([key])
    return once.unionByName(repeated).drop(key)
