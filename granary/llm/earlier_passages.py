"""Remove word sequences that a document with a smaller id already holds.

A window is ``length`` consecutive words. Each window has a minimiser: the word
group in it with the smallest hash. Neighbouring windows mostly share theirs, so
they form a stretch, and equal windows lie in stretches of the same minimiser.

First only hashes move. A minimiser found in one document alone settles its
stretches. Of equal stretches, all but those of the smallest id are repeats
throughout. What remains are different stretches with one minimiser: of each, one
copy travels as a single string to the bucket of its minimiser, where its windows
are sorted, and of equal windows the smallest id counts.

A minimiser in very many stretches, such as a phrase that many texts share,
would make its bucket too large. The windows of its stretches are counted one by
one instead, by digests of 128 bits, in an aggregation that combines before the
shuffle.

Defined cases: null texts, and texts of fewer words than a window, lose nothing;
a passage repeated within one document only stays; rows with the same id count
as one document; a missing id counts as larger than all others. An empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.text_arrays import BYTE_CODE, PrefixHashes, limit_batches, mix, slices, text_bytes, word_hashes
from granary.sources.files import input_path
from granary.sources.session import materialize

BATCH_BYTES = 1 << 20
GROUP_WORDS = 8
MOST_STRETCHES = 5_000
BUCKET_WORDS = 250_000
BROADCAST_BYTES = 64 << 20

STRETCHES = "doc long, text_key long, start int, windows int, minimiser long, content long"
_PLACE = np.uint64(0xFFFFFFFF)


def _smallest_of_next(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def _find_stretches(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group = min(GROUP_WORDS, length)
    for batch in slices(batches, "text", BATCH_BYTES):
        words, first_word = word_hashes(*text_bytes(batch["text"]), BYTE_CODE)
        windows = np.maximum(np.diff(first_word) - length + 1, 0)
        if not windows.any():
            continue
        groups = words[: len(words) - group + 1]
        for k in range(1, group):
            groups = mix(groups + words[k : len(words) - group + 1 + k])
        places = np.arange(len(groups), dtype=np.uint64)
        smallest = (_smallest_of_next(groups & ~_PLACE | places, length - group + 1) & _PLACE).astype(np.int64)
        text = np.repeat(np.arange(len(windows)), windows)
        start = np.arange(len(text)) - (np.cumsum(windows) - windows)[text] + first_word[text]
        at = smallest[start]
        first = np.flatnonzero(np.diff(at, prepend=-1) | np.diff(text, prepend=-1))
        count = np.diff(first, append=len(text))
        text, start, at = text[first], start[first], at[first]
        content = PrefixHashes(np.arange(len(words)), words).of(start, start + count + length - 1)
        yield pa.RecordBatch.from_pydict(
            {
                "doc": batch["doc"].to_numpy()[text],
                "text_key": batch["text_key"].to_numpy()[text],
                "start": (start - first_word[text]).astype(np.int32),
                "windows": count.astype(np.int32),
                "minimiser": groups[at].view(np.int64),
                "content": content.view(np.int64),
            }
        )


class SpacedWords:
    """The words of a text with one space between them."""

    def __init__(self, text: str | None):
        data = b" ".join((text or "").encode().split())  # splits at the six separators, no others
        self.data = data
        spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 0x20)
        self.starts = np.concatenate([[0], spaces + 1, [len(data) + 1]]) if data else np.zeros(1, np.int64)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def between(self, first: int, end: int) -> bytes:
        return self.data[self.starts[first] : self.starts[end] - 1] if first < end else b""


PACKED = "bucket long, minimiser long, content long, doc long, words binary"


def _pack_stretches(length: int, buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", BATCH_BYTES):
        rows = []
        for doc, text, asked in zip(batch["doc"].to_pylist(), batch["text"], batch["asked"].to_pylist(), strict=True):
            words = SpacedWords(text.as_py())
            for x in asked:
                held = words.between(x["start"], x["start"] + x["windows"] + length - 1)
                rows.append((x["minimiser"] % buckets, x["minimiser"], x["content"], doc, held))
        columns = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.binary()], strict=True)],
            ["bucket", "minimiser", "content", "doc", "words"],
        )


ANSWERS = "minimiser long, content long, earlier array<int>"


def _sort_windows(length: int, bucket: pa.Table) -> pa.Table:
    """For each stretch of a bucket, which of its windows a smaller id holds."""
    bucket = bucket.sort_by("minimiser")
    columns = [bucket[n].to_pylist() for n in ("minimiser", "content", "doc", "words")]
    found: dict[tuple[int, int], list[int]] = {}
    for minimiser, stretches in groupby(zip(*columns, strict=True), key=lambda row: row[0]):
        windows = []
        for _, content, doc, words in stretches:
            starts = [0, *(np.flatnonzero(np.frombuffer(words, np.uint8) == 0x20) + 1).tolist(), len(words) + 1]
            for k, (a, b) in enumerate(zip(starts, starts[length:], strict=False)):
                windows.append((words[a : b - 1], doc, content, k))
        windows.sort()
        window, smallest = None, 0
        for held, doc, content, k in windows:
            if held != window:
                window, smallest = held, doc
            elif doc > smallest:
                found.setdefault((minimiser, content), []).append(k)
    keys = list(found)
    return pa.table(
        {
            "minimiser": pa.array([m for m, _ in keys], pa.int64()),
            "content": pa.array([c for _, c in keys], pa.int64()),
            "earlier": pa.array(list(found.values()), pa.list_(pa.int32())),
        }
    )


WINDOWS = "minimiser long, content long, doc long, place int, digest binary"


def _digest_windows(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    for batch in slices(batches, "text", BATCH_BYTES):
        for doc, text, asked in zip(batch["doc"].to_pylist(), batch["text"], batch["asked"].to_pylist(), strict=True):
            words = SpacedWords(text.as_py())
            rows = [
                (x["minimiser"], x["content"], doc, k,
                 hashlib.blake2b(words.between(x["start"] + k, x["start"] + k + length), digest_size=16).digest())
                for x in asked
                for k in range(x["windows"])
            ]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["minimiser", "content", "doc", "place", "digest"])


def _merge_spans(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Longest removed runs of words of each text, as starts and ends."""
    for batch in batches:
        merged = []
        for repeats in batch["repeats"].to_pylist():
            spans: list[int] = []
            pairs = {
                (r["start"] + k, r["start"] + k + length) if r["earlier"] else (r["start"], r["start"] + r["windows"] + length - 1)
                for r in repeats
                for k in r["earlier"] or [0]
            }
            for start, end in sorted(pairs):
                if spans and start <= spans[-1]:
                    spans[-1] = max(spans[-1], end)
                else:
                    spans += [start, end]
            merged.append(spans)
        columns = [batch["doc"], batch["text_key"], pa.array(merged, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc", "text_key", "spans"])


def _keyed(docs: DataFrame) -> DataFrame:
    """Order of the document, a key to tell texts with equal ids apart, the text."""
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    return docs.select("doc_id", order.alias("doc"), F.xxhash64("text").alias("text_key"), "text")


def _by_size(df: DataFrame, size: int) -> DataFrame:
    """``df`` marked for broadcast if ``size``, its bytes, is small enough."""
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def earlier_spans(docs: DataFrame, length: int = 50) -> tuple[DataFrame, int]:
    """``(spans, size)``: for each text that loses words, by ``doc`` and
    ``text_key``, the starts and ends of the lost runs; and their size in bytes."""
    limit_batches(docs.sparkSession)
    keyed = _keyed(docs).drop("doc_id")
    long_enough = keyed.where(F.octet_length("text") >= 2 * length - 1)
    stretches = materialize(long_enough.mapInArrow(partial(_find_stretches, length), STRETCHES), "passage-stretches")
    # Stored on its own, so that the join can split a minimiser that many stretches share.
    shared = materialize(
        stretches.groupBy("minimiser")
        .agg(
            F.min("doc").alias("first"), F.max("doc").alias("last"), F.count(F.lit(1)).alias("stretches"),
            (F.min("content") != F.max("content")).alias("mixed"),
        )
        .where("first < last")
        .drop("last"),
        "passage-shared",
    )
    kept = materialize(stretches.join(shared, "minimiser"), "passage-candidates")
    alone = kept.where("not mixed and doc > first").withColumn("earlier", F.lit(None).cast("array<int>"))
    distinct = materialize(
        kept.where("mixed")
        .groupBy("minimiser", "content")
        .agg(
            F.min(F.struct("doc", "text_key", "start", "windows")).alias("one"), F.max("doc").alias("last"),
            F.max("stretches").alias("stretches"),
        ),
        "passage-distinct",
    )
    answers = materialize(_compare_stretches(keyed, distinct, length), "passage-answers")
    repeated = materialize(
        distinct.join(answers, ["minimiser", "content"], "left")
        .where("one.doc < last or earlier is not null")
        .select("minimiser", "content", F.col("one.doc").alias("holder"), "earlier"),
        "passage-repeated",
    )
    some = (
        kept.where("mixed")
        .join(repeated, ["minimiser", "content"])
        .withColumn("earlier", F.when(F.col("doc") == F.col("holder"), F.col("earlier")))
        .where("doc > holder or earlier is not null")
    )
    columns = ["doc", "text_key", F.struct("start", "windows", "earlier").alias("repeat")]
    by_text = alone.select(*columns).unionByName(some.select(*columns)).groupBy("doc", "text_key")
    merged = by_text.agg(F.collect_list("repeat").alias("repeats")).mapInArrow(
        partial(_merge_spans, length), "doc long, text_key long, spans array<int>"
    )
    spans = materialize(merged, "passage-word-spans")
    return spans, spans.agg(F.coalesce(F.sum(F.size("spans") * 4 + 40), F.lit(0))).first()[0]


def _compare_stretches(keyed: DataFrame, distinct: DataFrame, length: int) -> DataFrame:
    """Windows of different stretches with one minimiser that a smaller id holds."""
    hot = F.col("stretches") > MOST_STRETCHES
    count, words, hot_count = distinct.agg(
        F.count(F.lit(1)), F.coalesce(F.sum(F.col("one.windows") + length), F.lit(0)), F.count(F.when(hot, 1))
    ).first()

    def texts(which: DataFrame, rows: int) -> DataFrame:
        stretch = F.struct("one.start", "one.windows", "minimiser", "content")
        asked = which.groupBy("one.doc", "one.text_key").agg(F.collect_list(stretch).alias("asked"))
        once = keyed.join(_by_size(asked, 64 * rows), ["doc", "text_key"])
        return once.select("doc", "text", "asked")

    buckets = words // BUCKET_WORDS + 1
    packed = texts(distinct.where(~hot), count - hot_count).mapInArrow(partial(_pack_stretches, length, buckets), PACKED)
    answers = packed.groupBy("bucket").applyInArrow(lambda bucket: _sort_windows(length, bucket), ANSWERS)
    if not hot_count:
        return answers
    windows = materialize(
        texts(distinct.where(hot), hot_count).mapInArrow(partial(_digest_windows, length), WINDOWS), "passage-windows"
    )
    firsts = materialize(
        windows.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last"),
        "passage-first-windows",
    )
    later = windows.join(firsts, "digest").where("doc > first")
    return answers.unionByName(later.groupBy("minimiser", "content").agg(F.collect_list("place").alias("earlier")))


KEPT = "text string, n_words long, n_removed long"


def _keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 4 * BATCH_BYTES):
        kept, n_words, n_removed = [], [], []
        for text, spans in zip(batch["text"], batch["spans"].to_pylist(), strict=True):
            words, spans = SpacedWords(text.as_py()), spans or []
            edges = [0, *spans, len(words)]
            held = [words.between(a, b) for a, b in zip(edges[::2], edges[1::2], strict=True)]
            kept.append(b" ".join(filter(None, held)).decode())
            n_words.append(len(words))
            n_removed.append(sum(spans[1::2]) - sum(spans[::2]))
        columns = [batch["doc_id"], pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])


def keep_first_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` of each row of ``docs`` (doc_id, text):
    the words that stay, joined by single spaces, how many there were, and how many
    went because a window that covers them starts in a document with a smaller id."""
    spans, size = earlier_spans(docs, length)
    joined = _keyed(docs).join(_by_size(spans, size), ["doc", "text_key"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_keep_words, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {KEPT}")


def documents_without_earlier_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-word passages of earlier ones."""
    kept = keep_first_passages(spark.read.parquet(input_path(tables_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
