"""Compress vectors to short codes with a codebook for each part of a vector.

Components become integers, vectors are cut into equal parts, and each part is
replaced by the number of the nearest entry in its position's codebook. The
codebooks come from Lloyd's rounds: assign all parts, then move each entry to the
rounded-down mean of its parts.

Most parts keep their entry from one round to the next, and ever fewer entries
move. Each part therefore remembers its entry and the exact distance to it. If
that entry stayed where it was, only the entries that moved are compared with the
remembered distance; otherwise the part is compared with all of them. Ties go to
the lower number in both cases, so the result is that of comparing everything.

Blocks of vectors are stored after each round with the sums that the next
codebooks need. Only these sums, a few thousand numbers, reach the driver; no
vector is shuffled. Once no entry moves, further rounds would change nothing.

Defined cases: vectors that are null or hold null, NaN or infinite components take
no part, nor do those with another number of components than the first ones.
Rows without an id sort last when the codebooks start; with fewer vectors than
entries the codebooks are shorter. Repeated rows are vectors of their own. An
empty table gives an empty result. Components must be below 2**28 after scaling,
so that distances stay exact; larger ones raise an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.joins import small_side
from granary.sources.files import input_path
from granary.sources.session import materialize

BLOCK_VECTORS = 8_192
LARGEST = 1 << 28


def integer_parts(vectors: pa.Array, parts: int, scale: int) -> np.ndarray:
    """Components as ``floor(scale * x)``, by vector, part and place in the part."""
    scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(scaled) and np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"a component is {LARGEST} or more after scaling")
    return scaled.astype(np.int64).reshape(len(vectors), parts, -1)


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of each point to each entry."""
    return np.stack([((points - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


def reassign(
    points: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, distance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each point and its squared distance, given those before
    the entries marked in ``moved`` took their present values."""
    code, distance = code.copy(), distance.copy()
    stayed, rest = np.flatnonzero(~moved[code]), np.flatnonzero(moved[code])
    active = np.flatnonzero(moved)
    if len(stayed) and len(active):
        found = _distances(points[stayed], entries[active])
        nearest = found.argmin(axis=1)
        other, own = found[np.arange(len(stayed)), nearest], distance[stayed]
        better = (other < own) | ((other == own) & (active[nearest] < code[stayed]))
        code[stayed[better]], distance[stayed[better]] = active[nearest[better]], other[better]
    if len(rest):
        found = _distances(points[rest], entries)
        code[rest] = found.argmin(axis=1)
        distance[rest] = found.min(axis=1)
    return code, distance


def _smallest_type(values: np.ndarray) -> np.ndarray:
    """The same integers in as few bytes each as all of them allow."""
    most = int(np.abs(values).max(initial=0))
    return values.astype(next(t for t in ("<i2", "<i4", "<i8") if most <= np.iinfo(t).max))


def _restore(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, dtype=f"<i{len(data) // max(count, 1)}").astype(np.int64)


def _sums(points: np.ndarray, code: np.ndarray, entries: int) -> np.ndarray:
    """For each part position and entry: how many parts it has, and their sum."""
    _, parts, width = points.shape
    sums = np.zeros((parts, entries, 1 + width), dtype=np.int64)
    for p in range(parts):
        sums[p, :, 0] = np.bincount(code[:, p], minlength=entries)
        np.add.at(sums[p, :, 1:], code[:, p], points[:, p])
    return sums.ravel()


def _first_assignment(schema: pa.Schema, codebooks: np.ndarray, scale: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, entries, _ = codebooks.shape
    for whole in batches:
        for first in range(0, whole.num_rows, BLOCK_VECTORS):
            batch = whole.slice(first, BLOCK_VECTORS)
            points = integer_parts(batch["embedding"], parts, scale)
            zeros = np.zeros((len(points), parts), dtype=np.int64)
            yield _block(schema, batch["vec_id"], batch["label"], points, zeros, zeros, codebooks, np.ones((parts, entries), dtype=bool))


def _next_assignment(schema: pa.Schema, codebooks: np.ndarray, moved: np.ndarray, blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, _, width = codebooks.shape
    for batch in blocks:
        for i in range(batch.num_rows):
            block = {n: batch[n][i] for n in batch.schema.names}
            ids = block["vec_id"].values
            points = _restore(block["points"].as_py(), len(ids) * parts * width).reshape(-1, parts, width)
            code = np.frombuffer(block["codes"].as_py(), dtype="<u2").astype(np.int64).reshape(-1, parts)
            distance = _restore(block["distances"].as_py(), len(ids) * parts).reshape(-1, parts)
            yield _block(schema, ids, block["label"].values, points, code, distance, codebooks, moved)


def _block(schema, ids, labels, points, code, distance, codebooks, moved) -> pa.RecordBatch:
    """One stored block, or with ``error`` in ``schema`` its vectors as rows."""
    found = [reassign(points[:, p], codebooks[p], moved[p], code[:, p], distance[:, p]) for p in range(len(codebooks))]
    code, distance = np.stack([c for c, _ in found], axis=1), np.stack([d for _, d in found], axis=1)
    if "error" in schema.names:
        digits = [f"{i:02x}" for i in range(codebooks.shape[1])]
        texts = pa.array(["".join(map(digits.__getitem__, row)) for row in code.tolist()], pa.string())
        return pa.RecordBatch.from_arrays([ids, labels, texts, pa.array(distance.sum(axis=1))], schema=schema)
    row = {
        "vec_id": ids, "label": labels, "points": _smallest_type(points).tobytes(), "codes": code.astype("<u2").tobytes(),
        "distances": _smallest_type(distance).tobytes(), "sums": _sums(points, code, codebooks.shape[1]),
    }
    lists = {
        n: pa.ListArray.from_arrays(pa.array([0, len(row[n])], pa.int32()), row[n], type=schema.field(n).type)
        for n in ("vec_id", "label")
    }
    return pa.RecordBatch.from_arrays([lists.get(f.name, pa.array([row[f.name]], f.type)) for f in schema], schema=schema)


def _moved_entries(codebooks: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Codebooks with each used entry at the rounded-down mean of its parts."""
    parts, entries, width = codebooks.shape
    sums = sums.reshape(parts, entries, 1 + width)
    used = sums[:, :, :1] > 0
    return np.where(used, sums[:, :, 1:] // np.maximum(sums[:, :, :1], 1), codebooks)


def compress_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, np.ndarray]:
    """``(codes, codebooks)`` of ``vectors`` (vec_id, embedding, label).

    ``codes`` has vec_id, label, code (two hexadecimal digits for each part) and
    error (the squared distance to what the code stands for); ``codebooks`` is an
    array by part, entry and component. Codebooks start as the parts of the
    ``entries`` smallest ids. At most 256 entries.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    spark = vectors.sparkSession
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = vectors.select("vec_id", "label", "embedding").where(F.col("embedding").isNotNull() & ~bad)
    label = sound.schema["label"].dataType.simpleString()
    ids = sound.schema["vec_id"].dataType.simpleString()
    start = sound.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()["embedding"]
    rows = f"vec_id {ids}, label {label}, code string, error long"
    if not len(start) or not len(start[0]):
        return spark.createDataFrame([], rows), np.zeros((parts, 0, 0), dtype=np.int64)
    width = len(start[0])
    if width % parts:
        raise ValueError(f"{width} components can't be cut into {parts} equal parts")
    alike = pa.array([x for x in start.to_pylist() if len(x) == width], pa.list_(pa.float64()))
    codebooks = integer_parts(alike, parts, scale).transpose(1, 0, 2)
    stored = (
        f"vec_id array<{ids}>, label array<{label}>, points binary, codes binary, distances binary, sums array<long>"
    )
    block_schema, row_schema = (to_arrow_schema(spark.createDataFrame([], s).schema) for s in (stored, rows))
    assign = partial(_first_assignment, block_schema, codebooks, scale)
    source = sound.where(F.size("embedding") == width)
    moved = np.ones(codebooks.shape[:2], dtype=bool)
    for _ in range(rounds):
        source = materialize(source.mapInArrow(assign, stored), "vector-blocks")
        added = source.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").toArrow()
        following = _moved_entries(codebooks, added["sum"].to_numpy())
        moved, codebooks = (following != codebooks).any(axis=2), following
        if not moved.any():
            break
        assign = partial(_next_assignment, block_schema, codebooks, moved)
    last = partial(_next_assignment, row_schema, codebooks, moved) if rounds else partial(_first_assignment, row_schema, codebooks, scale)
    return source.mapInArrow(last, rows), codebooks


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of all embeddings with the
    same label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(spark.read.parquet(input_path(tables_dir, "embeddings")))
    codes = materialize(codes, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(small_side(labels), F.col("label").eqNullSafe(F.col("same")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
