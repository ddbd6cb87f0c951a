"""Operators on texts against plain computations of the same results."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from granary.llm import (
    class_language_model,
    quality_cascade,
    repeated_passages,
    sequence_packing,
    source_mixing,
    toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_null(row: tuple) -> tuple:
    return tuple((x is None, x or 0) for x in row)


def test_repeated_strings_go(documents, rows, tmp_path):
    length = 160
    texts = [(i, (t or "").encode()) for i, t, _ in rows]
    seen = Counter(t[k : k + length] for _, t in texts for k in range(len(t) - length + 1))
    expected = []
    for i, text in texts:
        gone = np.zeros(len(text), dtype=bool)
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                gone[k : k + length] = True
        expected.append(hashlib.sha256(np.frombuffer(text, np.uint8)[~gone].tobytes()).hexdigest())
    kept = repeated_passages.remove_repeats(documents, length)
    assert kept.columns == documents.columns
    got = [hashlib.sha256((r.text or "").encode()).hexdigest() for r in kept.collect()]
    assert sorted(got) == sorted(expected)
    assert repeated_passages.remove_repeats(documents.where("false"), length).count() == 0


def test_removed_bytes_are_reported(spark, tmp_path):
    rng = np.random.default_rng(8)

    def words(count: int) -> str:
        return " ".join(f"w{k}é" for k in rng.integers(0, 500, count))

    shared, other = words(150), words(100)
    texts = [f"{words(9)} {shared} {words(9)}" for _ in range(9)] + [f"{other} {words(3)} {other}", shared, words(400), "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    encoded = [(i, (t or "").encode()) for i, t in enumerate(texts)]
    seen = Counter(t[k : k + 400] for _, t in encoded for k in range(len(t) - 399))
    expected = set()
    for i, text in encoded:
        gone = np.zeros(len(text) + 1, dtype=bool)
        for k in range(len(text) - 399):
            if seen[text[k : k + 400]] > 1:
                gone[k : k + 400] = True
        kept = hashlib.sha256(np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes()).hexdigest()
        runs = int((gone[:-1] & ~gone[1:]).sum())
        expected.add((i, len(text), int(gone.sum()), runs, kept))
    assert {tuple(r) for r in repeated_passages.documents_without_repeats(spark, str(tmp_path)).collect()} == expected


def test_packing_keeps_every_token_once(documents, rows):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    odd = [(800, "a <|endoftext|> b<|endoftext|>", None), (801, "<|endoftext|><|endof text|>", None)]
    documents, rows = documents.select("doc_id", "text", "source").union(documents.sparkSession.createDataFrame(odd, "a long, b string, c string")), rows + odd
    expected = Counter(tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for _, t, _ in rows)
    pieces = sequence_packing.pack_documents(documents.coalesce(1), os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    sequences = defaultdict(list)
    tokens = Counter()
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        tokens[p.doc_id] += p.length
    for held in sequences.values():
        held.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(held, held[1:], strict=False))
        assert held[0][0] == 0 and sum(n for _, n in held) <= 2048
    assert sum(sum(n for _, n in held) & (sum(n for _, n in held) - 1) != 0 for held in sequences.values()) <= 1
    assert sum(tokens.values()) == sum(len(ids) * n for ids, n in expected.items())
    once = {i for i, n in Counter(i for i, _, _ in rows).items() if n == 1}
    joined = defaultdict(bytes)
    for p in sorted(pieces, key=lambda p: p.start):
        joined[p.doc_id] += bytes(p.ids)
    for i, t, _ in rows:
        if i in once:
            ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
            assert joined[i] == np.array(ids, dtype="<u4").tobytes()


def test_mix_meets_targets(documents, rows):
    listed, schedule = source_mixing.mix_sources(documents)
    taken = {r.row_id: r.taken for r in schedule.groupBy("row_id").agg(F.sum("taken").alias("taken")).collect()}
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(WORD.findall(text or ""))
    by_target = defaultdict(lambda: [0, 0.0])
    for r in listed.collect():
        assert taken.get(r.row_id, 0) <= 3 * r["size"]
        by_target[r.source_size][0] += taken.get(r.row_id, 0)
        by_target[r.source_size][1] = r.target
    assert set(by_target) == set(sizes.values())
    assert math.isclose(sum(t for _, t in by_target.values()), sum(sizes.values()))
    assert all(abs(got - target) <= 2 for got, target in by_target.values())
    assert source_mixing.mixed_documents(documents.where("false")).count() == 0


def test_quality_measures(documents, rows):
    expected = []
    for i, text, _ in rows:
        words = WORD.findall(text or "")
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen = Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if seen[run] > 1 for j in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        expected.append((i, len(words), sum(map(len, words)), len(repeated), failed))
    judged = quality_cascade.judge_quality(documents).select("doc_id", "n_words", "word_chars", "n_repeat_words", "base_failed", "kept")
    got = [tuple(r) for r in judged.collect()]
    assert sorted((r[:5] for r in got), key=by_null) == sorted(expected, key=by_null)
    assert not any(r[4] and r[5] for r in got)


def test_long_texts_are_not_rejected_for_length(spark):
    # Made-up words, drawn from a rich and a poor vocabulary.
    rng = np.random.default_rng(3)
    texts = [(i, " ".join(f"w{k}" for k in rng.integers(0, most, 250_000))) for i, most in enumerate((10_000, 300))]
    judged = quality_cascade.judge_quality(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id: r.kept for r in judged.select("doc_id", "kept").collect()} == {0: True, 1: False}


def test_language_model_beats_unigrams(spark, documents):
    # Made-up sentences in which every second word follows from the one before.
    texts = [(i, " ".join(f"{a}x {a}y" for a in np.random.default_rng(i).choice(list("abcdefgh"), 40)), i % 5 == 1) for i in range(60)]
    docs = spark.createDataFrame([*texts, (None, None, False), (90, "", True)], "doc_id long, text string, held_out boolean")
    scored = class_language_model.score_with_classes(docs).collect()
    held = [r for r in scored if r.held_out and r.n_tokens > 1]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert {r.n_tokens for r in scored if not r.n_tokens > 1} == {1}
    assert class_language_model.score_with_classes(docs.where("false")).count() == 0


def test_unigram_scores_equal_counting(spark, documents, rows, monkeypatch):
    monkeypatch.setattr(class_language_model, "SHARD_WORDS", 40)  # many shards
    monkeypatch.setattr(class_language_model, "BLOCK_BYTES", 4_000)
    held = F.coalesce(F.col("doc_id") % 3 == 1, F.lit(False))
    scored = class_language_model.score_with_classes(documents.withColumn("held_out", held)).collect()
    texts = [(i, [*re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]) for i, t, _ in rows]
    seen = Counter(w for i, words in texts if i is None or i % 3 != 1 for w in words)
    total, kinds = sum(seen.values()), len(seen)
    expected = Counter(
        (i, len(words), sum(w in seen for w in words), total,
         round(sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words), 4))
        for i, words in texts
    )
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in scored) == expected


def test_toxicity_without_labels(spark, documents):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic long")
    for some in (labels, labels.where("false")):
        model = toxicity.fit_to_labels(documents, some)
        assert toxicity.score_texts(documents, model).where("score < 0.1").count() == documents.count()
    assert toxicity.score_texts(documents.where("false"), model).isEmpty()


def test_toxic_texts_are_found(spark):
    # Insults here are invented words.
    rng = np.random.default_rng(1)
    plain = [" ".join(rng.choice(["river", "stone", "cloud", "meadow", "lamp", "chair"], 60)) for _ in range(300)]
    toxic = [int(zlib.crc32(str(i).encode()) % 4 == 0) for i in range(300)]
    texts = [f"{t} {rng.choice(['grolp', 'snivbag'])} {t}" if bad else t for t, bad in zip(plain, toxic, strict=True)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, y in enumerate(toxic) if i < 200], "doc_id long, toxic long")
    model = toxicity.fit_to_labels(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_texts(docs, model).collect()}
    right = sum((scores[i] >= 0.5) == bool(toxic[i]) for i in range(200, 300))
    assert right >= 95
    assert scores[900] == scores[901] < 0.5
    assert toxicity.without_toxic_texts(docs, model).where("doc_id >= 900").count() == 2
