"""Remove byte strings that occur more than once in a corpus.

A byte goes when a string of ``length`` bytes that covers it also starts
anywhere else, in the same text or in another. Sorting all positions by what
follows them, as a suffix array does, would take many times the size of the
corpus, so only anchors are compared, by hashes of the bytes after them. An
anchor is the position with the smallest hash among the first three quarters of
some ``length``-byte string; equal strings have it at the same place. All
strings with one anchor form a run of neighbouring starts. An anchor that is
unique in its first quarter ends its run; runs whose whole text repeats are
repeats throughout; only what lies between is decided string by string, by
comparing hashes of the strings themselves. The result is exact.

Sorting and counting go through aggregations that combine before the shuffle,
and strings are compared in shards by their own hash, each sent once per batch,
so a passage found in most texts makes no hot task.

Defined cases: a null or empty text has no bytes; texts shorter than
``length`` lose nothing; of equal texts every one loses all it repeats. Texts
are told apart by a 64-bit hash and their length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.columns import unused_name
from granary.llm.text_arrays import PrefixHashes, limit_batches, mix, slices, text_bytes
from granary.sources.files import input_path
from granary.sources.session import materialize

BATCH_BYTES = 1 << 20
GRAM = 16
SHARD_STRINGS = 500_000
BROADCAST_BYTES = 64 << 20

RUNS = "text_key long, start int, strings int, rank long, next long, whole long"
_PLACE = np.uint64(0xFFFFFFFF)


def text_key() -> Column:
    return F.xxhash64("text", F.length("text"))


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    rows = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    rows[: len(values)] = values
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(ahead[: len(values) - width + 1], behind[width - 1 : len(values)])


def _find_runs(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of strings with the same anchor: where they start, how many there
    are, two ranks of the anchor's first bytes and one of the run's whole text."""
    near, width = length // 8, length - 2 * (length // 8)
    for batch in slices(batches, "text", BATCH_BYTES):
        data, offsets = text_bytes(batch.column(1))
        long_enough = np.diff(offsets) >= length
        if not long_enough.any():
            continue
        hashed = PrefixHashes(data)
        grams = np.arange(len(data) - GRAM + 1)
        values = hashed.of(grams, grams + GRAM) & ~_PLACE | grams.astype(np.uint64)
        anchors = (_smallest_ahead(values, width) & _PLACE).astype(np.int64)
        text = np.repeat(np.arange(len(offsets) - 1), np.maximum(np.diff(offsets) - length + 1, 0))
        count = np.maximum(np.diff(offsets) - length + 1, 0)
        start = np.arange(len(text)) - (np.cumsum(count) - count)[text] + offsets[text]
        anchor = anchors[start]
        first = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(text, prepend=-1))
        last = np.append(first[1:], len(text)) - 1
        text, anchor, start, end = text[first], anchor[first], start[first], start[last] + length
        whole = mix(hashed.of(start, end) + (anchor - start).astype(np.uint64))
        keys = batch.column(0).to_numpy()
        yield pa.RecordBatch.from_pydict(
            {
                "text_key": keys[text],
                "start": (start - offsets[text]).astype(np.int32),
                "strings": (last - first + 1).astype(np.int32),
                "rank": hashed.of(anchor, anchor + near).view(np.int64),
                "next": hashed.of(anchor + near, anchor + 2 * near).view(np.int64),
                "whole": whole.view(np.int64),
            }
        )


def _hash_strings(length: int, shards: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the strings of some runs, by shard. A string met twice in a
    batch is sent once, as known to repeat, and its places come back at once."""
    partition = TaskContext.get().partitionId() << 32
    for batch_number, batch in enumerate(slices(batches, "text", BATCH_BYTES)):
        data, offsets = text_bytes(batch.column(1))
        hashed = PrefixHashes(data)
        runs = np.array([(i, *run) for i, held in enumerate(batch.column(2).to_pylist()) for run in held], dtype=np.int64)
        text, start, strings, is_open = runs.T
        row = np.repeat(np.arange(len(runs)), strings)
        at = start[row] + np.arange(len(row)) - (np.cumsum(strings) - strings)[row]
        text, is_open = text[row], is_open[row]
        values = hashed.of(offsets[text] + at, offsets[text] + at + length)
        _, first, index, counts = np.unique(values, return_index=True, return_inverse=True, return_counts=True)
        twice = counts[index] > 1
        keys = batch.column(0).to_numpy()
        shard = ((values >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
        sent = np.flatnonzero(~twice | (first[index] == np.arange(len(values))))
        sent = sent[np.argsort(shard[sent], kind="stable")]
        cuts = np.searchsorted(shard[sent], np.arange(shards + 1)).tolist()
        known = np.flatnonzero(twice & (is_open == 1))
        parts = [*(sent[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)), known]
        # The keys of the texts travel once, with the first part.
        carrier = next(number for number, part in enumerate(parts) if len(part))
        apart = -1 - int(values[0] % np.uint64(shards))  # any group of known strings will do
        for number, part in enumerate(parts):
            if len(part):
                # Texts by number, places of strings, and 0 (known), 1 (not to be answered) or 2.
                state = np.where(twice[part], 0, 1 + is_open[part]).astype(np.uint8)
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": pa.array([number if number < shards else apart], pa.int64()),
                        "batch": pa.array([partition + batch_number], pa.int64()),
                        "keys": pa.array([keys if number == carrier else []], pa.list_(pa.int64())),
                        "texts": [text[part].astype("<u4").tobytes()],
                        "places": [at[part].astype("<u4").tobytes()],
                        "states": [state.tobytes()],
                        "hashes": [values[part].tobytes() if number < shards else b""],
                    }
                )


STRINGS = "shard long, batch long, keys array<long>, texts binary, places binary, states binary, hashes binary"


ANSWERS = "batch long, keys array<long>, texts binary, places binary"


def _answer(table: pa.Table) -> pa.Table:
    """Of each batch that asked one shard, the places of repeated strings."""
    states = [np.frombuffer(x, dtype=np.uint8) for x in table["states"].to_pylist()]
    cuts = np.cumsum([0, *map(len, states)])
    state = np.concatenate(states)
    found = np.ones(len(state), dtype=bool)
    if table["shard"][0].as_py() >= 0:
        hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), dtype=np.uint64)
        distinct, index, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        known = np.zeros(len(distinct), dtype=bool)
        known[index[state == 0]] = True
        found = (state == 2) & ((counts[index] > 1) | known[index])
    picked = {
        name: pa.array(
            [np.frombuffer(x, "<u4")[found[a:b]].tobytes() for x, a, b in zip(table[name].to_pylist(), cuts[:-1], cuts[1:], strict=True)],
            pa.binary(),
        )
        for name in ("texts", "places")
    }
    return pa.table({"batch": table["batch"], "keys": table["keys"], **picked})


def _by_text(table: pa.Table) -> pa.Table:
    """The answers of all shards to one batch, by text."""
    keys = np.array(max(table["keys"].to_pylist(), key=len), dtype=np.int64)
    text, places = (np.frombuffer(b"".join(table[n].to_pylist()), dtype="<u4") for n in ("texts", "places"))
    order = np.lexsort((places, text))
    text, places = text[order].astype(np.int64), places[order]
    cuts = np.append(np.flatnonzero(np.diff(text, prepend=-1)), len(text))
    return pa.table(
        {
            "text_key": pa.array(keys[text[cuts[:-1]]], pa.int64()),
            "places": pa.array([places[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
        }
    )


def _join_spans(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Longest removed stretches of each text, as starts and ends."""
    for batch in batches:
        spans = []
        for runs, places in zip(batch["runs"].to_pylist(), batch["places"].to_pylist(), strict=True):
            runs = np.array([(r["start"], r["start"] + r["strings"] - 1 + length) for r in runs or []], dtype=np.int64)
            single = np.frombuffer(b"".join(places or []), dtype="<u4").astype(np.int64)
            both = np.concatenate([runs.reshape(-1, 2), np.stack([single, single + length], axis=1)])
            both = both[np.argsort(both[:, 0], kind="stable")]
            reach = np.maximum.accumulate(both[:, 1])
            first = np.flatnonzero(np.append(True, both[1:, 0] > reach[:-1]))
            ends = reach[np.append(first[1:], len(both)) - 1]
            spans.append(np.stack([both[first, 0], ends], axis=1).ravel())
        yield pa.RecordBatch.from_arrays([batch["text_key"], pa.array(spans, pa.list_(pa.int64()))], ["text_key", "spans"])


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """``text_key, spans`` of each text with repeats: starts and ends, in bytes,
    of what to remove. ``docs`` has column text."""
    limit_batches(docs.sparkSession)
    keyed = docs.select(text_key().alias("text_key"), "text")
    runs = keyed.where(F.octet_length("text") >= length).mapInArrow(partial(_find_runs, length), RUNS)
    # Both ranks as one: equal pairs have equal strings of twice the length.
    runs = materialize(runs.withColumn("rank", F.xxhash64("rank", "next")).drop("next"), "passage-runs")
    # Stored on its own, so that the join below can split a rank that many runs share.
    alike = materialize(
        runs.groupBy("rank")
        .agg(F.count(F.lit(1)).alias("n"), (F.min("whole") != F.max("whole")).alias("mixed"))
        .where("n > 1"),
        "passage-alike",
    )
    kept = materialize(runs.join(alike.drop("n"), "rank"), "passage-ranks")
    # Runs with equal anchors, told apart by the hash of their whole text.
    pairs = materialize(
        kept.where("mixed")
        .groupBy("rank", "whole")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("text_key", "start", "strings")).alias("one")),
        "passage-pairs",
    )
    repeated = kept.where("not mixed").unionByName(
        kept.where("mixed").join(pairs.where("n > 1").select("rank", "whole"), ["rank", "whole"])
    )
    compared = materialize(
        pairs.groupBy("one.text_key").agg(
            F.collect_list(
                F.array(F.col("one.start"), F.col("one.strings"), (F.col("n") == 1).cast("int"))
            ).alias("runs"),
            F.sum("one.strings").alias("strings"),
        ),
        "passage-compared",
    )
    strings, size = compared.agg(
        F.coalesce(F.sum("strings"), F.lit(0)), F.coalesce(F.sum(48 * F.size("runs") + 40), F.lit(0))
    ).first()
    some = compared.drop("strings")
    hashed = keyed.join(F.broadcast(some) if size <= BROADCAST_BYTES else some, "text_key")
    shards = strings // SHARD_STRINGS + 1
    singles = (
        hashed.select("text_key", "text", "runs")
        .mapInArrow(partial(_hash_strings, length, shards), STRINGS)
        .groupBy("shard")
        .applyInArrow(_answer, ANSWERS)
        .groupBy("batch")
        .applyInArrow(_by_text, "text_key long, places binary")
    )
    by_text = (
        repeated.groupBy("text_key")
        .agg(F.collect_set(F.struct("start", "strings")).alias("runs"))
        .join(singles.groupBy("text_key").agg(F.collect_list("places").alias("places")), "text_key", "full")
    )
    return materialize(by_text.mapInArrow(partial(_join_spans, length), "text_key long, spans array<long>"), "passage-spans")


def _with_spans(docs: DataFrame, length: int) -> DataFrame:
    spans = repeated_spans(docs, length)
    key, held = unused_name(docs, "text_key"), unused_name(docs, "spans")
    spans = spans.select(F.col("text_key").alias(key), F.col("spans").alias(held))
    size = spans.agg(F.coalesce(F.sum(8 * F.size(held) + 40), F.lit(0))).first()[0]
    joined = docs.withColumn(key, text_key()).join(F.broadcast(spans) if size <= BROADCAST_BYTES else spans, key, "left")
    return joined.select(*docs.columns, held)


def _keep(text: bytes, spans: list[int] | None) -> bytes:
    edges = [0, *(spans or []), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 8 * BATCH_BYTES):
        texts = [(x or "").encode() for x in batch["text"].to_pylist()]
        spans = [x or [] for x in batch["spans"].to_pylist()]
        kept = [_keep(text, s) for text, s in zip(texts, spans, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array([len(x) for x in texts], pa.int64()),
                pa.array([len(x) - len(k) for x, k in zip(texts, kept, strict=True)], pa.int64()),
                pa.array([len(s) // 2 for s in spans], pa.int64()),
                pa.array([hashlib.sha256(k).hexdigest() for k in kept]),
            ],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing every repeated 400-byte string leaves of each document."""
    docs = spark.read.parquet(input_path(tables_dir, "documents")).select("doc_id", "text")
    columns = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return _with_spans(docs, 400).select("doc_id", "text", "spans").mapInArrow(_digest, columns)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            x if x is None or not spans else _keep(x.encode(), spans).decode(errors="ignore")
            for x, spans in zip(batch["text"].to_pylist(), batch.columns[-1].to_pylist(), strict=True)
        ]
        columns = [pa.array(texts, c.type) if n == "text" else c for n, c in zip(batch.schema.names, batch.columns, strict=True)]
        yield pa.RecordBatch.from_arrays(columns[:-1], batch.schema.names[:-1])


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text``. A character that a
    cut leaves incomplete is dropped. Other columns stay as they are."""
    return _with_spans(docs, length).mapInArrow(_cut, docs.schema)
