"""Align the tokens of two tokenizers and score each link by its corpus counts.

A text is cut wherever a token of both tokenizers ends. Within such a group
every token of the one is linked with every token of the other. How many
documents hold a pair of linked ids tells how typical the link is; each document
gets the counts of its own links back.

Tasks turn their documents into blocks. A block is an inverted index: for each
pair of ids it holds compressed bitmaps of the documents that link the pair,
one bitmap for each binary digit of the number of links (its multiplicity
planes). The planes of a pair merged by OR are its documents, and their bits are
counted. Spark adds the counts of all blocks up and hands them back to the
blocks, where the planes spread them over the documents. Frequent pairs cost one
row for each block, however many documents hold them.

Neither tokenizer joins a visible character with a space after it, so texts are
aligned in units that begin with spaces, and units seen before are looked up.

Defined cases: null and empty texts have no tokens; neither have texts that a
tokenizer can't reproduce byte by byte (a literal U+2581, for example). Repeated
rows count as documents of their own. An empty table gives an empty result.
Names of special tokens inside a text are ordinary text.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from granary.llm.text_arrays import limit_batches, return_memory, slices
from granary.sources.files import input_path
from granary.sources.session import materialize

BLOCK_BYTES = 4 << 20
BLOCK_DOCS = 1 << 16
SLICE_BYTES = 1 << 20
CACHED_UNITS = 300_000
SPACE = "▁"

_UNIT_EDGE = re.compile(r"(?<=\S)(?= )")

BLOCKS = (
    "block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>,"
    " groups_sha256 array<string>, pairs array<long>, documents array<long>,"
    " held array<binary>, places array<binary>, bits array<binary>"
)
SCORES = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and
    the others, in order, as the characters from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class AlignedUnits(dict):
    """Numbers of units; their alignments lie in arrays under these numbers."""

    def __init__(self, bpe_file: str, pieces_file: str):
        super().__init__()
        self._bpe = Tokenizer.from_file(bpe_file)
        self._bpe.encode_special_tokens = True
        byte = _byte_of_character()
        self._a_bytes = [b""] * self._bpe.get_vocab_size()
        for token, i in self._bpe.get_vocab().items():
            self._a_bytes[i] = bytes(byte[c] for c in token if c in byte)
        self._pieces = pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        self._b_bytes = [
            bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace(SPACE, " ").encode()
            for i in range(pieces.get_piece_size())
        ]
        self._a_length, self._b_length = (np.array(list(map(len, x))) for x in (self._a_bytes, self._b_bytes))
        # How an id is written inside a group, and at the end of its side.
        self._names = np.array(
            [f"{i}{mark}" for x, marks in ((self._a_bytes, ",|"), (self._b_bytes, ",;")) for mark in marks for i in range(len(x))],
            dtype=object,
        )
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.labels: list[str] = []
        self.sizes = array("q")  # for each unit: tokens of both, groups, links, 1 if it can't be reproduced
        self.pairs, self.times, self.ends = array("q"), array("q"), array("q", [0])

    def learn(self, units: list[str]) -> None:
        """Align units not seen before, all at once."""
        a = [x.ids for x in self._bpe.encode_batch_fast(units, add_special_tokens=False)]
        b = self._pieces.encode([u[1:] for u in units], num_threads=1)
        if " " in units:  # sentencepiece has no token for nothing
            b[units.index(" ")] = [self._pieces.piece_to_id(SPACE)]
        length = np.array([len(u.encode()) for u in units])
        wrong = np.zeros(len(units), dtype=np.int64)
        for ids, held in ((a, self._a_bytes), (b, self._b_bytes)):
            if b"".join(map(held.__getitem__, chain.from_iterable(ids))) != "".join(units).encode():
                wrong |= [b"".join(map(held.__getitem__, x)) != u.encode() for x, u in zip(ids, units, strict=True)]
        for k in np.flatnonzero(wrong):
            a[k], b[k], length[k] = [], [], 0
        n_a, n_b = (np.array(list(map(len, x))) for x in (a, b))
        a, b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        a_end, b_end, unit_end = np.cumsum(self._a_length[a]), np.cumsum(self._b_length[b]), np.cumsum(length)
        common = np.intersect1d(a_end, b_end, assume_unique=True)
        a_group, b_group, unit = (np.searchsorted(*x) for x in ((common, a_end), (common, b_end), (unit_end, common)))
        group, pairs, times = _links(a_group, a, b_group, b, len(common))
        n_links = np.zeros(len(units), dtype=np.int64)
        np.add.at(n_links, unit[group], times)
        self.pairs.frombytes(pairs.tobytes())
        self.times.frombytes(times.tobytes())
        ends = self.ends[-1] + np.cumsum(np.bincount(unit[group], minlength=len(units)))
        self.ends.frombytes(ends.tobytes())
        n_groups = np.bincount(unit, minlength=len(units))
        self.sizes.frombytes(np.stack([n_a, n_b, n_groups, n_links, wrong], axis=1).tobytes())
        self.labels += self._labels(a_group, a, b_group, b, n_a + n_b)
        self.update(zip(units, range(len(self), len(self) + len(units)), strict=True))

    def _labels(self, a_group: np.ndarray, a: np.ndarray, b_group: np.ndarray, b: np.ndarray, tokens: np.ndarray) -> list[str]:
        """The groups of each unit as text, each with a semicolon after it."""
        side = np.concatenate([2 * a_group, 2 * b_group + 1])
        last = np.concatenate([np.diff(x, append=-1) != 0 for x in (a_group, b_group)])
        n, m = len(self._a_bytes), len(self._b_bytes)
        name = np.concatenate([a, b + 2 * n]) + last * np.repeat([n, m], [len(a), len(b)])
        names = self._names[name[np.argsort(side, kind="stable")]].tolist()
        ends = np.cumsum(tokens).tolist()
        return ["".join(names[i:j]) for i, j in zip([0, *ends], ends, strict=False)]


def _links(a_group: np.ndarray, a: np.ndarray, b_group: np.ndarray, b: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id pair and number of links of each different pair within a group."""
    a_key, a_times = np.unique(a_group << 32 | a, return_counts=True)
    b_key, b_times = np.unique(b_group << 32 | b, return_counts=True)
    b_count = np.bincount(b_key >> 32, minlength=groups)
    b_first = np.cumsum(b_count) - b_count
    partners = b_count[a_key >> 32]
    row = np.repeat(np.arange(len(a_key)), partners)
    other = b_first[a_key[row] >> 32] + np.arange(len(row)) - (np.cumsum(partners) - partners)[row]
    pairs = (a_key[row] & 0xFFFFFFFF) << 32 | b_key[other] & 0xFFFFFFFF
    return a_key[row] >> 32, pairs, a_times[row] * b_times[other]


def _merge(pair: np.ndarray, place: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compressed bitmaps: the bytes other than zero of each pair's bitmap, with
    those at the same place merged by OR."""
    if not len(pair):
        return pair, place, bits
    key = pair << 16 | place
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    return key[first] >> 16, key[first] & 0xFFFF, np.bitwise_or.reduceat(bits[order], first)


def _index_block(units: AlignedUnits, words: np.ndarray, docs: np.ndarray) -> dict:
    """Pairs of a block, in how many documents each is, and its planes. ``words``
    are numbers of units and ``docs`` the document of each."""
    ends = np.array(units.ends)
    key, count = np.unique(docs * len(units.labels) + words, return_counts=True)
    doc, word = np.divmod(key, max(len(units.labels), 1))
    length = ends[word + 1] - ends[word]
    row = np.repeat(np.arange(len(word)), length)
    link = ends[word][row] + np.arange(len(row)) - (np.cumsum(length) - length)[row]
    pairs, pair = np.unique(np.array(units.pairs, dtype=np.int64)[link], return_inverse=True)
    key, index = np.unique(pair * BLOCK_DOCS + doc[row], return_inverse=True)
    times = np.zeros(len(key), dtype=np.int64)
    np.add.at(times, index, np.array(units.times, dtype=np.int64)[link] * count[row])
    pair, doc = np.divmod(key, BLOCK_DOCS)
    planes = []
    while times.any():
        odd = np.flatnonzero(times & 1)
        planes.append(_merge(pair[odd], doc[odd] >> 3, (1 << (doc[odd] & 7)).astype(np.uint8)))
        times >>= 1
    documents = np.zeros(len(pairs), dtype=np.int64)
    if planes:
        merged, _, bits = _merge(*(np.concatenate(x) for x in zip(*planes, strict=True)))
        np.add.at(documents, merged, np.bitwise_count(bits).astype(np.int64))
    return {
        "pairs": pairs,
        "documents": documents,
        "held": [np.bincount(p, minlength=len(pairs)).astype("<u4").tobytes() for p, _, _ in planes],
        "places": [x.astype("<u2").tobytes() for _, x, _ in planes],
        "bits": [x.tobytes() for _, _, x in planes],
    }


def _align_partition(bpe_file: str, pieces_file: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    units = AlignedUnits(bpe_file, pieces_file)
    number = TaskContext.get().partitionId() << 32
    ids: list = []
    hashes: list[str] = []
    words: list[np.ndarray] = []
    size = 0

    def block() -> pa.RecordBatch:
        nonlocal ids, hashes, words, size, number
        docs = np.repeat(np.arange(len(words)), [len(w) for w in words])
        flat = np.concatenate(words)
        sums = np.zeros((len(ids), 5), dtype=np.int64)
        np.add.at(sums, docs, np.array(units.sizes, dtype=np.int64).reshape(-1, 5)[flat])
        row = {"block": number, "doc_id": ids, "groups_sha256": hashes} | _index_block(units, flat, docs)
        row |= dict(zip(("n_a", "n_b", "n_groups", "n_links"), sums.T[:4], strict=True))
        ids, hashes, words, size, number = [], [], [], 0, number + 1
        return pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in schema], schema=schema)

    for batch in slices(batches, "text", SLICE_BYTES):
        texts = [_UNIT_EDGE.split(" " + text) if text else [] for text in batch["text"].to_pylist()]
        unseen = list(set().union(*texts).difference(units))
        if unseen:
            units.learn(unseen)
        for doc_id, text in zip(batch["doc_id"].to_pylist(), texts, strict=True):
            found = np.array([units[u] for u in text], dtype=np.int64)
            if len(found) and np.frombuffer(units.sizes, dtype=np.int64)[5 * found + 4].any():
                found = found[:0]
            ids.append(doc_id)
            words.append(found)
            label = "".join([units.labels[u] for u in found.tolist()])
            hashes.append(hashlib.sha256(label[:-1].encode()).hexdigest() if label else "")
            size += sum(map(len, text))
            if len(ids) == BLOCK_DOCS:
                yield block()
        if size >= BLOCK_BYTES:
            yield block()
            if len(units) > CACHED_UNITS:
                units.forget()
            return_memory()
    if ids:
        yield block()
    # The process stays for later tasks, which align other units.
    units.forget()
    return_memory()


def _score_block(schema: pa.Schema, block: pa.Table, counts: pa.Table) -> pa.Table:
    """Each document's links and the counts of their pairs, from the planes."""
    row = {n: block[n].combine_chunks().flatten() for n in schema.names if n in block.column_names}
    planes = [block[n][0].as_py() for n in ("held", "places", "bits")]
    order = np.argsort(counts["pair"].to_numpy())
    count = counts["count"].to_numpy()[order]
    best = counts["best"].to_numpy()[order].astype(np.int64)
    count_sum, n_best = np.zeros((2, len(row["doc_id"])), dtype=np.int64)
    for power, (held, places, bits) in enumerate(zip(*planes, strict=True)):
        pair = np.repeat(np.arange(len(count)), np.frombuffer(held, dtype="<u4"))
        entry, bit = np.nonzero(np.unpackbits(np.frombuffer(bits, np.uint8)[:, None], axis=1, bitorder="little"))
        doc = np.frombuffer(places, dtype="<u2").astype(np.int64)[entry] * 8 + bit
        np.add.at(count_sum, doc, count[pair[entry]] << power)
        np.add.at(n_best, doc, best[pair[entry]] << power)
    row |= {"count_sum": pa.array(count_sum), "n_best": pa.array(n_best)}
    return pa.table([row[n] for n in schema.names], schema=schema)


def _arrow_schema(spark: SparkSession, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], ddl).schema)


def align_tokenizers(docs: DataFrame, bpe_file: str, pieces_file: str) -> DataFrame:
    """Links between the tokens of each text of ``docs`` (doc_id, text) and what
    they are worth.

    ``bpe_file`` is a byte-level vocabulary of the tokenizers library, applied
    to a space and the text; ``pieces_file`` a sentencepiece model that adds that
    space itself. ``n_best`` counts the links whose pair is in as many documents
    as any pair of the same first id; ``count_sum`` adds up these document counts
    over all links. ``groups_sha256`` is a digest of the groups, written as
    ``a1,a2|b1;a3|b2,b3``.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    align = partial(_align_partition, bpe_file, pieces_file, _arrow_schema(spark, BLOCKS))
    blocks = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, BLOCKS), "alignment-blocks")
    held = blocks.select(F.explode(F.arrays_zip("pairs", "documents")).alias("held"))
    counts = held.groupBy(F.col("held.pairs").alias("pair")).agg(F.sum("held.documents").alias("count"))
    counts = materialize(counts.withColumn("a", F.shiftright("pair", 32)), "alignment-counts")
    # One row for each id of the first vocabulary.
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    counts = counts.join(F.broadcast(most), "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    answers = blocks.select(F.col("block").alias("asking"), F.explode("pairs").alias("pair")).join(counts, "pair")
    score = partial(_score_block, _arrow_schema(spark, SCORES))
    return blocks.groupBy("block").cogroup(answers.groupBy("asking")).applyInArrow(score, SCORES)


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of every document between the English byte-level vocabulary and
    the multilingual pieces in ``tokenizer_dir`` (TOKENIZER_DIR unless given)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(input_path(tables_dir, "documents"))
    return align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
