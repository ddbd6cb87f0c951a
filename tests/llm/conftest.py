"""Helpers of the corpus tests: small documents, made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so", "ti", "va") for b in ("d", "l", "n", "r", "s", "t", "x", "z")]


def text_of(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Documents with near copies, exact copies, shared passages and odd rows;
    columns as a corpus has them, and others that clash with working names."""
    rng = random.Random(5)
    texts: list[str | None] = [text_of(i, rng.randint(20, 120)) for i in range(60)]
    for i in range(40):
        words = texts[i % 8].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    passage = text_of(99, 90)
    texts += [f"{text_of(200 + i, 15)} {passage} {text_of(300 + i, 15)}" for i in range(12)]
    texts += [texts[3]] * 5 + [None, "", " \n\t", "one", "One", "two words", "é ü 漢字 é ü 漢字", "x" * 5000, "a b " * 6000]
    rows = [(i, t, ("web", "books", None)[i % 3], len(t or ""), i) for i, t in enumerate(texts)]
    rows += [(None, texts[0], "web", 0, 1), (None, texts[1] + " end", "web", 0, 1), rows[2], rows[2]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, block int")
    clashing = {name: F.lit(name) for name in ("text_key", "spans", "row_key", "key", "_key", "row", "_row", "size", "taken", "label")}
    return docs.withColumns(clashing).repartition(5)


@pytest.fixture(scope="session")
def rows(documents):
    return [tuple(r) for r in documents.select("doc_id", "text", "source").collect()]
