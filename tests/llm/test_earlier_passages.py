"""Passages of earlier documents against a plain comparison of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from granary.llm import earlier_passages

LAST = 1 << 63


def text_of(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(400)}" for _ in range(words))


def _plain(rows: list[tuple], length: int) -> Counter:
    words = [(LAST if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first: dict = {}
    for i, held in words:
        for k in range(len(held) - length + 1):
            window = tuple(held[k : k + length])
            first[window] = min(first.get(window, LAST), i)
    out = []
    for i, held in words:
        gone = {k + j for k in range(len(held) - length + 1) if first[tuple(held[k : k + length])] < i for j in range(length)}
        out.append((None if i == LAST else i, len(held), len(gone), " ".join(w for k, w in enumerate(held) if k not in gone)))
    return Counter(out)


@pytest.mark.parametrize("most, size", [(5_000, 64 << 20), (3, 0)])  # few or many hot minimisers, with and without broadcasts
def test_earlier_windows_go(spark, documents, rows, monkeypatch, most, size):
    monkeypatch.setattr(earlier_passages, "MOST_STRETCHES", most)
    monkeypatch.setattr(earlier_passages, "BROADCAST_BYTES", size)
    passage = text_of(7, 70)
    # Made up: a passage with other capitals, separators and neighbours, and one repeated only within its document.
    extra = [
        (500, passage), (501, passage.upper()), (502, passage.replace(" ", "\n\t ")), (503, f"{text_of(8, 9)} {passage} {text_of(9, 9)}"),
        (504, f"{text_of(10, 60)} {text_of(10, 60)}"), (505, passage.replace(" ", " ", 3)), (505, text_of(11, 60)), (506, text_of(11, 61)),
    ]
    listed = [(i, t) for i, t, _ in rows] + extra
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in listed], "doc_id long, text string, doc int, spans string").repartition(4)
    for length in (20, 50):
        got = earlier_passages.keep_first_passages(table, length).collect()
        assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in got) == _plain(listed, length)
    assert earlier_passages.keep_first_passages(table.where("false")).count() == 0
