"""Score texts for toxicity with a small recurrent network.

A bidirectional gated recurrent network reads a window of words. Each word
enters as a learned vector of its own and the mean of learned vectors of its
character sequences, so unseen forms of a toxic stem are recognised. Attention
weighs the network's states into one vector, from which the window is scored.
A text scores as its most toxic window, over all overlapping windows.

Labels belong to whole texts, so training goes in rounds: each round takes
the window that scores highest now from every text (with some others of clean
texts) and fits the network to them. Training is plain numpy on at most
TRAINING_TEXTS labelled texts; scoring runs in Spark tasks without a shuffle.

Defined cases: a null or empty text is one empty window and gets the score of
having no words; texts of any length are read in full; without a toxic label
to learn from, every score stays low; repeated rows score alike; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.text_arrays import LOWER_CODE, PrefixHashes, limit_batches, mix, slices, text_bytes, word_hashes, word_spans
from granary.sources.files import input_path

TRAINING_TEXTS = 4_000
TRAINING_BYTES = 1 << 16
NOTHING_LEARNED = -4.0  # logit of every text without a label to learn from
ROUNDS = 8
WINDOW, STEP = 32, 24
BATCH_BYTES = 1 << 20
BUCKETS = 1 << 17
LEAST_TEXTS = 3
WORD_SIZE, GRAM_SIZE, STATE = 4, 4, 8
GRAM_BYTES = 5

Model = dict[str, np.ndarray]


class Words:
    """The words of some texts: distinct words as hash buckets, and windows."""

    def __init__(self, column: pa.Array):
        data, offsets = text_bytes(column)
        starts, ends = word_spans(data, offsets)
        hashes, bounds = word_hashes(data, offsets)
        distinct, first, self.index = np.unique(hashes, return_index=True, return_inverse=True)
        self.bucket = (distinct % np.uint64(BUCKETS)).astype(np.int64)
        # Character sequences come from the distinct words alone, laid side by side.
        length = (ends - starts)[first]
        ends = np.cumsum(length)
        data = data[np.repeat(starts[first] - ends + length, length) + np.arange(length.sum())]
        starts = ends - length
        hashed = PrefixHashes(data, LOWER_CODE)
        grams = np.maximum(length - GRAM_BYTES + 1, 1)
        self.gram_word = np.repeat(np.arange(len(first)), grams)
        self.gram_count = grams
        self.gram_first = np.cumsum(grams) - grams
        within = np.arange(len(self.gram_word)) - self.gram_first[self.gram_word]
        at = starts[self.gram_word] + within
        grams = hashed.of(at, np.minimum(at + GRAM_BYTES, ends[self.gram_word])) + (within == 0).astype(np.uint64)
        self.gram = (mix(grams) % np.uint64(BUCKETS)).astype(np.int64)
        self.text_first, self.text_end = bounds[:-1], bounds[1:]
        length = self.text_end - self.text_first
        self.windows = 1 + np.maximum(0, -(-(length - WINDOW) // STEP))
        self.window_first = np.cumsum(self.windows) - self.windows

    def window_words(self, window: np.ndarray) -> np.ndarray:
        """Distinct-word numbers of windows, a column each; past the end of a
        text they are one past the last word."""
        text = np.searchsorted(self.window_first, window, side="right") - 1
        at = self.text_first[text] + (window - self.window_first[text]) * STEP
        at = at[None, :] + np.arange(WINDOW)[:, None]
        none = len(self.bucket)
        if not len(self.index):
            return np.full(at.shape, none)
        return np.where(at < self.text_end[text], self.index[np.minimum(at, len(self.index) - 1)], none)

    def grams_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The character sequences of ``words`` and how many each word has."""
        count = self.gram_count[words]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return self.gram[np.repeat(self.gram_first[words], count) + within], count

    def vectors(self, model: Model, words: np.ndarray | None = None) -> np.ndarray:
        """Input vector of each distinct word, or of ``words``; then zeros."""
        bucket = self.bucket if words is None else self.bucket[words]
        gram, count = (self.gram, self.gram_count) if words is None else self.grams_of(words)
        out = np.zeros((len(bucket) + 1, WORD_SIZE + GRAM_SIZE), dtype=np.float32)
        if len(bucket):
            out[:-1, :WORD_SIZE] = model["words"][bucket]
            sums = np.add.reduceat(model["grams"][gram], np.cumsum(count) - count, axis=0)
            out[:-1, WORD_SIZE:] = sums / count[:, None]
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(1) / (np.float32(1) + np.exp(-x))


def _read(inputs: np.ndarray, hidden: np.ndarray, words: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """States of one direction; ``inputs`` has each distinct word's share of
    the update gate, the reset gate and the new state."""
    state = np.zeros((words.shape[1], STATE), dtype=np.float32)
    states = np.empty((*words.shape, STATE), dtype=np.float32)
    kept = []
    for t, column in enumerate(words):
        from_word = inputs[column]
        from_state = state @ hidden
        gates = _sigmoid(from_word[:, : 2 * STATE] + from_state[:, : 2 * STATE])
        update, reset = gates[:, :STATE], gates[:, STATE:]
        new = np.tanh(from_word[:, 2 * STATE :] + reset * from_state[:, 2 * STATE :])
        before, state = state, new + update * (state - new)
        states[t] = state
        if keep:
            kept.append((before, from_state[:, 2 * STATE :], update, reset, new))
    return states, kept


def _forward(model: Model, vectors: np.ndarray, words: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
    """Logit of each window."""
    ahead, kept_ahead = _read(vectors @ model["in0"] + model["bias0"], model["hidden0"], words, keep)
    back, kept_back = _read(vectors @ model["in1"] + model["bias1"], model["hidden1"], words[::-1], keep)
    states = np.concatenate([ahead, back[::-1]], axis=2)
    weight = states @ model["attend"]
    weight = np.where(words < len(vectors) - 1, weight, np.float32(-30))
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tb,tbs->bs", weight, states)
    return pooled @ model["out"] + model["shift"], (states, weight, pooled, kept_ahead, kept_back)


def _backward(model: Model, vectors: np.ndarray, words: np.ndarray, error: np.ndarray, seen: tuple) -> Model:
    """Gradients for ``error``, the loss's slope in each window's logit."""
    states, weight, pooled, *kept = seen
    slope = {"out": pooled.T @ error, "shift": error.sum(keepdims=True)}
    to_pooled = error[:, None] * model["out"]
    to_weight = np.einsum("bs,tbs->tb", to_pooled, states)
    to_weight = weight * (to_weight - (weight * to_weight).sum(axis=0))
    slope["attend"] = np.einsum("tb,tbs->s", to_weight, states)
    to_states = weight[:, :, None] * to_pooled + to_weight[:, :, None] * model["attend"]
    to_vectors = np.zeros_like(vectors)
    for way in (0, 1):
        order = words if way == 0 else words[::-1]
        from_above = to_states[:, :, way * STATE : (way + 1) * STATE]
        from_above = from_above if way == 0 else from_above[::-1]
        hidden, to_hidden = model[f"hidden{way}"], np.zeros_like(model[f"hidden{way}"])
        to_inputs = np.zeros((len(vectors), 3 * STATE), dtype=np.float32)
        to_state = np.zeros_like(from_above[0])
        for t in range(len(order) - 1, -1, -1):
            before, proposal, update, reset, new = kept[way][t]
            to_state = to_state + from_above[t]
            to_new = to_state * (1 - update) * (1 - new * new)
            to_update = to_state * (before - new) * update * (1 - update)
            to_reset = to_new * proposal * reset * (1 - reset)
            to_gates = np.concatenate([to_update, to_reset, to_new], axis=1)
            np.add.at(to_inputs, order[t], to_gates)
            to_gates = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
            to_hidden += before.T @ to_gates
            to_state = to_state * update + to_gates @ hidden.T
        slope[f"hidden{way}"] = to_hidden
        slope[f"in{way}"] = vectors.T @ to_inputs
        slope[f"bias{way}"] = to_inputs.sum(axis=0)
        to_vectors += to_inputs @ model[f"in{way}"].T
    slope["vectors"] = to_vectors
    return slope


def _new_model(words: Words, toxic: np.ndarray) -> Model:
    """Random weights; the first value of each word's and character sequence's
    vector starts as the log odds of toxic texts that hold it. What fewer than
    LEAST_TEXTS texts hold says nothing about new texts and stays zero."""
    rng = np.random.default_rng(3)

    def normal(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    size = WORD_SIZE + GRAM_SIZE
    model = {"words": normal(BUCKETS, WORD_SIZE) * 0.1, "grams": normal(BUCKETS, GRAM_SIZE) * 0.1}
    for way in (0, 1):
        model |= {f"in{way}": normal(size, 3 * STATE), f"hidden{way}": normal(STATE, 3 * STATE)}
        model[f"bias{way}"] = np.zeros(3 * STATE, dtype=np.float32)
    model |= {"attend": normal(2 * STATE), "out": normal(2 * STATE), "shift": np.zeros(1, dtype=np.float32)}
    texts_with = {name: np.zeros((2, BUCKETS), dtype=np.int64) for name in ("words", "grams")}
    for a in range(0, len(toxic), 100):
        some = slice(words.text_first[a], words.text_end[min(a + 100, len(toxic)) - 1])
        text = np.repeat(np.arange(len(toxic[a : a + 100])), (words.text_end - words.text_first)[a : a + 100])
        held = np.unique(text * len(words.bucket) + words.index[some])
        text, word = held // max(1, len(words.bucket)), held % max(1, len(words.bucket))
        gram, count = words.grams_of(word)
        for name, texts, bucket in (("words", text, words.bucket[word]), ("grams", np.repeat(text, count), gram)):
            once = np.unique(texts * BUCKETS + bucket)
            label = toxic[a + once // BUCKETS]
            for k in (0, 1):
                texts_with[name][k] += np.bincount(once[label == k] % BUCKETS, minlength=BUCKETS)
    for name, (good, bad) in texts_with.items():
        odds = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((good + 0.5) / ((1 - toxic).sum() + 1))
        model[name][:, 0] = odds * (bad + good) / (bad + good + 8)
        model[name][bad + good < LEAST_TEXTS] = 0
    return model


def _fit_rows(table: np.ndarray, seen: np.ndarray, rows: np.ndarray, slope: np.ndarray, rate: float) -> None:
    """Adjust the used rows of a table; rows of rare words stay zero."""
    rows, at = np.unique(rows, return_inverse=True)
    total = np.zeros((len(rows), table.shape[1]), dtype=np.float32)
    np.add.at(total, at, slope)
    seen[rows] += total * total
    common = table[rows].any(axis=1, keepdims=True)
    table[rows] -= common * np.float32(rate) * total / (np.sqrt(seen[rows]) + np.float32(1e-6))


def train(texts: pa.Array, toxic: np.ndarray) -> Model:
    """Fit a model to texts and their labels (1 is toxic)."""
    words = Words(texts)
    model = _new_model(words, toxic)
    if not len(toxic):
        return {name: np.zeros_like(table) for name, table in model.items()} | {"shift": np.float32([NOTHING_LEARNED])}
    rng = np.random.default_rng(4)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.items()}
    steps = 0
    for round_ in range(ROUNDS + 1):
        vectors = words.vectors(model)
        logits = _logits(model, vectors, words) if round_ else _odds(vectors, words)
        best = _highest(logits, words)
        if round_ == ROUNDS or not len(toxic):
            break
        clean = np.flatnonzero(np.repeat(toxic, words.windows) == 0)
        others = rng.choice(clean, min(len(clean), len(toxic)), replace=False) if len(clean) else clean
        windows = rng.permutation(np.concatenate([np.repeat(best[toxic == 1], 3), best[toxic == 0], others]))
        label = toxic[np.searchsorted(words.window_first, windows, side="right") - 1].astype(np.float32)
        for a in range(0, len(windows), 128):
            used, shown = np.unique(words.window_words(windows[a : a + 128]), return_inverse=True)
            used = used[used < len(words.bucket)]
            vectors = words.vectors(model, used)
            logit, seen = _forward(model, vectors, shown, keep=True)
            error = (_sigmoid(logit) - label[a : a + 128]) / np.float32(len(logit))
            slope = _backward(model, vectors, shown, error, seen)
            to_vectors = slope.pop("vectors")[:-1]
            rate = 0.02 / (1 + round_)
            _fit_rows(model["words"], moments["words"][0], words.bucket[used], to_vectors[:, :WORD_SIZE], rate)
            gram, count = words.grams_of(used)
            to_grams = np.repeat(to_vectors[:, WORD_SIZE:] / count[:, None], count, axis=0)
            _fit_rows(model["grams"], moments["grams"][0], gram, to_grams, rate)
            steps += 1
            for name, g in slope.items():
                m, v = moments[name]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                model[name] -= (rate * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.99**steps)) + 1e-6)).astype(np.float32)
    return model


def _odds(vectors: np.ndarray, words: Words) -> np.ndarray:
    """A first guess at windows: the sum of their words' log odds."""
    odds = np.maximum(vectors[:, 0], 0) + np.maximum(vectors[:, WORD_SIZE], 0)
    return np.concatenate([odds[words.window_words(w)].sum(axis=0) for w in _window_runs(words)])


def _window_runs(words: Words, size: int = 4096) -> Iterator[np.ndarray]:
    total = int(words.windows.sum())
    for a in range(0, total, size):
        yield np.arange(a, min(a + size, total))


def _logits(model: Model, vectors: np.ndarray, words: Words) -> np.ndarray:
    return np.concatenate([_forward(model, vectors, words.window_words(w))[0] for w in _window_runs(words)])


def _highest(logits: np.ndarray, words: Words) -> np.ndarray:
    """Each text's window with the highest logit."""
    text = np.repeat(np.arange(len(words.windows)), words.windows)
    order = np.lexsort((logits, text))
    return order[np.cumsum(words.windows) - 1]


def score(model: Model, texts: pa.Array) -> np.ndarray:
    """Toxicity of each text, from 0 to 1."""
    words = Words(texts)
    logits = _logits(model, words.vectors(model), words)
    return _sigmoid(np.maximum.reduceat(logits, words.window_first)).astype(np.float64)


def _score_batches(model: Model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", BATCH_BYTES):
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(model, batch.column(1)))], ["doc_id", "score"])


def fit_to_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text): all
    labelled texts or, beyond TRAINING_TEXTS, as many drawn by hash. Of these,
    texts longer than TRAINING_BYTES aren't learned from."""
    limit_batches(docs.sparkSession)
    drawn = (
        labels.where("toxic is not null and doc_id is not null")
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(TRAINING_TEXTS)
    )
    short = docs.select("doc_id", "text").where(F.coalesce(F.octet_length("text"), F.lit(0)) <= TRAINING_BYTES)
    rows = short.join(F.broadcast(drawn), "doc_id").orderBy("doc_id", "toxic", "text").toArrow()
    return train(rows["text"].combine_chunks(), rows["toxic"].to_numpy().astype(np.int64))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for each row of ``docs`` (doc_id, text)."""
    return docs.select("doc_id", "text").mapInArrow(partial(_score_batches, model), "doc_id long, score double")


def held_out_fold(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(input_path(tables_dir, "documents"))
    labels = spark.read.parquet(input_path(tables_dir, "labels"))
    model = fit_to_labels(docs, labels.where(~held_out_fold()))
    return score_texts(docs, model).select(
        "doc_id", held_out_fold().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def _drop_toxic(model: Model, threshold: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", BATCH_BYTES):
        yield batch.filter(pa.array(score(model, batch.column(batch.schema.names.index("text"))) < threshold))


def without_toxic_texts(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below ``threshold``."""
    return docs.mapInArrow(partial(_drop_toxic, model, threshold), docs.schema)
