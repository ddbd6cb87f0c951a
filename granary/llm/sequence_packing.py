"""Pack tokenised documents into training sequences of several lengths.

Windows come in tiers (2048, 1024, 512 and 256 tokens). Each document is cut
into full windows of the longest tier; what remains goes to the shortest tier
that holds it. Tiers are packed longest first, and the gap a remainder leaves
in its window is filled with pieces of shorter tiers, cut to fit. The windows
of a pool are then dealt to step groups of equal token counts with the long
windows spread over them, so every optimiser step costs about the same.

Every task packs the rows of its own partition, one pool of tokens after the
other, so memory does not grow with the table and nothing is shuffled. Only
the last window of a partition can be partly empty.

Defined cases: a null or empty text is a single end-of-document token; a text
longer than a pool spans many windows; an empty table gives no pieces.
The string of a special token inside a text becomes that token.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.text_arrays import limit_batches
from granary.sources.files import input_path

TIERS = (2048, 1024, 512, 256)
END_OF_DOCUMENT = 1
POOL_TOKENS = 1 << 20
STEP_TOKENS = 1 << 17
CACHED_UNITS = 150_000
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long,"
    " sequence_id long, offset long, window long, step_group long"
)

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_DOUBLE_SPACE = re.compile(r"\s\s")
_UNIT_EDGE = re.compile(r"(?<=\S)(?= \S)")


class Tokenizer(dict):
    """Token ids of texts as little-endian 32-bit values.

    Tokens never span a single space between two visible characters, so a text
    is encoded unit by unit, and units seen before come from this dictionary.
    A special token's string in a text becomes that token.
    """

    def __init__(self, ranks_file: str):
        super().__init__()
        self._special = re.compile("(" + "|".join(map(re.escape, SPECIAL_TOKENS)) + ")")
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= CACHED_UNITS:
            self.clear()
        ids = b"".join(i.to_bytes(4, "little") for i in self._encoding.encode_ordinary(unit))
        if len(unit) < 40:
            self[unit] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *others = self._special.split(text)
        ids = self._encode_plain(first)
        for special, plain in zip(others[::2], others[1::2], strict=True):
            ids += SPECIAL_TOKENS[special].to_bytes(4, "little") + self._encode_plain(plain)
        return ids

    def _encode_plain(self, text: str) -> bytes:
        if _DOUBLE_SPACE.search(text):
            units = _UNIT_EDGE.split(text)
        else:
            first, *rest = text.split(" ")
            units = [first, *[" " + x for x in rest]]
        return b"".join(map(self.__getitem__, units))


def pack_pieces(pieces: Iterable[tuple], tiers: tuple[int, ...], last: bool) -> tuple[list[tuple[int, list]], list]:
    """``(windows, rest)``: pieces ``(document, start, length)`` cut into full
    windows ``(tokens, pieces)``. The rest fills no window; with ``last`` it
    becomes one partly filled window."""
    longest = tiers[0]
    windows: list[tuple[int, list]] = []
    queues: dict[int, deque] = {t: deque() for t in tiers}

    def route(doc, start, length):
        while length >= longest:
            windows.append((longest, [(doc, start, longest)]))
            start, length = start + longest, length - longest
        if length:
            queues[min(t for t in tiers if t >= length)].append((doc, start, length))

    for piece in pieces:
        route(*piece)
    rest: list = []
    for k, tier in enumerate(tiers):
        donors = [*tiers[k + 1 :], tier]
        while queues[tier]:
            held = [queues[tier].popleft()]
            gap = tier - held[0][2]
            while gap:
                donor = next((t for t in donors if queues[t]), None)
                if donor is None:
                    break
                doc, start, length = queues[donor].popleft()
                used = min(length, gap)
                held.append((doc, start, used))
                gap -= used
                if length > used:
                    rest_tier = min(t for t in tiers if t >= length - used)
                    queues[rest_tier].appendleft((doc, start + used, length - used))
            if gap:
                rest += held
            else:
                windows.append((tier, held))
    if last and rest:
        return windows + [(sum(p[2] for p in rest), rest)], []
    return windows, rest


def step_groups(lengths: list[int], step_tokens: int) -> list[int]:
    """A group for each window: longest first, each to the emptiest group."""
    groups = [(0, g) for g in range(max(1, round(sum(lengths) / step_tokens)))]
    out = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        held, g = groups[0]
        heapq.heapreplace(groups, (held + lengths[i], g))
        out[i] = g
    return out


def _pack_partition(ranks_file: str, tiers: tuple[int, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer(ranks_file)
    end = END_OF_DOCUMENT.to_bytes(4, "little")
    partition = TaskContext.get().partitionId() << 32
    schema = pa.schema(
        [(f.split()[0], pa.binary() if f.split()[1] == "binary" else pa.int64()) for f in PIECES.split(",")]
    )
    docs: dict[int, tuple] = {}  # by order of arrival: doc_id, ids
    pool: list[tuple] = []
    tokens = arrived = sequences = groups = 0

    def flush(last: bool) -> Iterator[pa.RecordBatch]:
        nonlocal pool, tokens, sequences, groups
        windows, pool = pack_pieces(pool, tiers, last)
        dealt = step_groups([w[0] for w in windows], STEP_TOKENS)
        out = defaultdict(list)
        size = 0
        for (window, held), group in zip(windows, dealt, strict=True):
            offset = 0
            for key, start, length in held:
                doc_id, ids = docs[key]
                row = (
                    doc_id, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4,
                    partition + sequences, offset, window, partition + groups + group,
                )
                for name, value in zip(schema.names, row, strict=True):
                    out[name].append(value)
                offset += length
                size += length
            sequences += 1
            if size >= 1 << 20:
                yield pa.RecordBatch.from_pydict(out, schema)
                out, size = defaultdict(list), 0
        if out:
            yield pa.RecordBatch.from_pydict(out, schema)
        groups += max(dealt, default=-1) + 1
        for key in docs.keys() - {p[0] for p in pool}:
            del docs[key]
        tokens = sum(p[2] for p in pool)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = tokenizer.encode(text.as_py() or "") + end
            docs[arrived] = (doc_id, ids)
            pool.append((arrived, 0, len(ids) // 4))
            arrived += 1
            tokens += len(ids) // 4
            if tokens >= POOL_TOKENS:
                yield from flush(last=False)
    yield from flush(last=True)


def pack_documents(docs: DataFrame, ranks_file: str, tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) in training sequences.

    Columns: doc_id, start (tokens of the document before the piece), length,
    ids (little-endian 32-bit), doc_tokens, sequence_id, offset in the
    sequence, window (tokens in the sequence) and step_group.
    """
    limit_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(partial(_pack_partition, ranks_file, tiers), PIECES)


def packed_pieces(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Where every token of every document lies, with a checksum of its ids."""
    return piece_digest(spark.read.parquet(input_path(tables_dir, "documents")), ranks_file)


def piece_digest(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Packed pieces of ``docs`` with ``ids_crc32`` in place of the ids. The
    vocabulary is ``byte_bpe_50k.tiktoken`` in TOKENIZER_DIR unless given."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(docs, ranks_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "window", "step_group",
    )
