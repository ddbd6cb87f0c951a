"""Token alignment and vector codes against plain computations."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from granary.llm import tokenizer_alignment, vector_codes


def _plain_alignment(texts: list[str | None]) -> list[tuple]:
    """Whole texts through both tokenizers, and every link counted one by one."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def a_bytes(i: int) -> int:
        return len(bpe.id_to_token(i))  # one character stands for one byte

    def b_bytes(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    found = []
    for text in texts:
        a = bpe.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        if b"".join(map(b_bytes, b)) != (" " + text).encode() if text else True:
            found.append(None)
            continue
        a_ends, b_ends = np.cumsum([a_bytes(i) for i in a]), np.cumsum([len(b_bytes(i)) for i in b])
        groups, i, j = [], 0, 0
        for cut in sorted(set(a_ends.tolist()) & set(b_ends.tolist())):
            x, y = int(np.searchsorted(a_ends, cut)) + 1, int(np.searchsorted(b_ends, cut)) + 1
            groups.append((a[i:x], b[j:y]))
            i, j = x, y
        found.append((len(a), len(b), groups, [(x, y) for g, h in groups for x in g for y in h]))
    held = Counter(pair for f in found if f for pair in set(f[3]))
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    rows = []
    for f in found:
        if not f:
            rows.append((0, 0, 0, 0, 0, 0, ""))
            continue
        label = ";".join(f"{','.join(map(str, g))}|{','.join(map(str, h))}" for g, h in f[2])
        rows.append(
            (f[0], f[1], len(f[2]), len(f[3]), sum(held[p] == best[p[0]] for p in f[3]), sum(held[p] for p in f[3]),
             hashlib.sha256(label.encode()).hexdigest())
        )
    return rows


def test_alignment_equals_counting_every_link(spark, documents, rows, monkeypatch):
    odd = [
        " ", "  ", " a", "a ", "a  ", "a\n\n b", "tab\t  b \t c", "\n", "x  y　 z", "a literal ▁ mark", "<|endoftext|> </s> <0x41>",
        "é é ﬁ ½", "漢字かな交じり文 漢字", "🙂🙂 👩‍🔬", "a\x00b\r\nc", "naïve  café   déjà vu", "1234567 89,01 ... !!!", "\x85 x\x1c y",
    ]
    texts = [t for _, t, _ in rows] + odd
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    expected = {i: r for i, r in enumerate(_plain_alignment(texts))}
    got = tokenizer_alignment.align_tokenizers(table, *_files()).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) == expected[r.doc_id], texts[r.doc_id]
    assert tokenizer_alignment.align_tokenizers(table.where("false"), *_files()).count() == 0
    assert tokenizer_alignment.align_tokenizers(documents, *_files()).where("doc_id is null").count() == 2


def _files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int, scale: int) -> tuple[dict, list]:
    points = {i: np.floor(np.array(v, dtype=np.float64) * scale).astype(int).reshape(parts, -1) for i, v in rows}
    books = [[points[i][p].tolist() for i in sorted(points)[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            held = defaultdict(list)
            for x in points.values():
                held[nearest(p, x[p].tolist())[1]].append(x[p].tolist())
            for k, xs in held.items():
                books[p][k] = [sum(c) // len(xs) for c in zip(*xs, strict=True)]
    out = {}
    for i, x in points.items():
        found = [nearest(p, x[p].tolist()) for p in range(parts)]
        out[i] = ("".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found))
    return out, books


@pytest.mark.parametrize("scale", [4096, 3])  # a coarse scale makes many ties
def test_codes_equal_comparing_every_entry(spark, scale):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=12).astype(np.float32).tolist()) for i in range(0, 900, 3)]
    rows += [(i + 1, v) for i, v in rows[:40]]
    bad = [(901, None), (2, [float("nan")] * 12), (5, [float("inf")] + [0.0] * 11), (8, [None] + [0.0] * 11), (902, [1.0])]
    table = spark.createDataFrame([(i, v, i % 3 or None, i) for i, v in rows + bad], "vec_id long, embedding array<float>, label int, sums int")
    codes, books = vector_codes.compress_vectors(table.repartition(4), parts=4, entries=7, rounds=5, scale=scale)
    expected, expected_books = _plain_codes(rows, 4, 7, 5, scale)
    assert books.tolist() == expected_books
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == expected
    assert vector_codes.compress_vectors(table.where("false"))[0].count() == 0
    few, books = vector_codes.compress_vectors(table.where("vec_id in (0, 3)"), parts=4)
    assert few.count() == 2 and books.shape == (4, 2, 3)


def test_only_moved_entries_are_compared():
    rng = np.random.default_rng(5)
    points, entries = rng.integers(-9, 9, (500, 3)), rng.integers(-9, 9, (6, 3))
    every = np.ones(6, dtype=bool)
    code, distance = vector_codes.reassign(points, entries, every, np.zeros(500, int), np.zeros(500, int))
    for moved in (every, every & False, np.arange(6) == 2, np.arange(6) > 3):
        entries = np.where(moved[:, None], rng.integers(-9, 9, (6, 3)), entries)
        code, distance = vector_codes.reassign(points, entries, moved, code, distance)
        every_distance = ((points[:, None] - entries) ** 2).sum(axis=2)
        assert (code == every_distance.argmin(axis=1)).all() and (distance == every_distance.min(axis=1)).all()


def test_a_finished_task_keeps_no_aligned_units(monkeypatch):
    made = []

    class Units(tokenizer_alignment.AlignedUnits):
        def __init__(self, *files):
            super().__init__(*files)
            made.append(self)

    monkeypatch.setattr(tokenizer_alignment, "AlignedUnits", Units)
    monkeypatch.setattr(tokenizer_alignment, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    batch = pa.record_batch([pa.array([1, 2]), pa.array(["one two", "two three"])], names=["doc_id", "text"])
    schema = pa.schema([("doc_id", pa.list_(pa.int64()))])
    blocks = list(tokenizer_alignment._align_partition(*files, schema, iter([batch])))
    assert blocks[0]["doc_id"].to_pylist() == [[1, 2]]
    assert len(made) == 1 and not made[0] and not made[0].labels
