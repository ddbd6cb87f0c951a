"""Score texts with a class-based bigram language model.

Every word belongs to a class. The probability of a word after another is the
probability of its class after the other's class, times the probability of the
word within its class. Classes come from exchange clustering: frequent words
move between classes for as long as the training text gets more likely; each
rarer word then joins the class that fits its neighbours best.

Counts cover all training texts and never meet in one place. Texts are turned
into blocks (word numbers and the block's distinct words). Blocks send their
distinct words to shards by hash, where counts and classes are settled, and get
them back; a block sends each word once, so a word found everywhere is no hot
key. Only tables of classes and of FREQUENT_WORDS words reach the driver.

A word unseen in training counts as one unknown word, whose probability is
what discounting took from the seen words. The probabilities of all known words
and the unknown one sum to 1 after any word.

Defined cases: a null or empty text is a single end token; a null ``doc_id``
counts as training; with no training text every token is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.text_arrays import limit_batches, slices, text_bytes, word_hashes
from granary.sources.files import input_path
from granary.sources.session import materialize

BLOCK_BYTES = 4 << 20
FREQUENT_WORDS = 1_000
CLASSES = 32
EXCHANGE_ROUNDS = 8
SHARD_WORDS = 500_000
TRANSITION_PRIOR = 20.0

END = CLASSES  # the class of the end token
UNKNOWN = CLASSES + 1
STATES = CLASSES + 2
END_WORD = np.uint64(1)


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers below 2**24 as three byte planes, which compress well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    low, middle, high = np.frombuffer(planes, dtype=np.uint8).reshape(3, -1).astype(np.int64)
    return low | middle << 8 | high << 16


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks from rows of doc_id, text, held_out; words by falling count."""
    partition = TaskContext.get().partitionId() << 32
    for number, batch in enumerate(slices(batches, "text", BLOCK_BYTES)):
        hashes, offsets = word_hashes(*text_bytes(batch.column(1)))
        ends = offsets[1:] + np.arange(1, batch.num_rows + 1)
        tokens = np.insert(hashes, offsets[1:], END_WORD)
        words, index, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        index = place[index]
        held = np.repeat(batch.column(2).to_numpy(zero_copy_only=False), np.diff(ends, prepend=0))
        counts = np.bincount(index[~held], minlength=len(words))
        yield pa.RecordBatch.from_pydict(
            {
                "block": [partition + number],
                "doc_ids": [batch.column(0)],
                "held": [batch.column(2)],
                "ends": [ends],
                "tokens": [_planes(index)],
                "words": [words[order].tobytes()],
                "counts": [counts.astype("<i8").tobytes()],
            },
            pa.schema(
                [("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_())),
                 ("ends", pa.list_(pa.int64())), ("tokens", pa.binary()), ("words", pa.binary()), ("counts", pa.binary())]
            ),
        )


BLOCKS = (
    "block long, doc_ids array<long>, held array<boolean>, ends array<long>, tokens binary, words binary, counts binary"
)


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent words of each block with their training counts."""
    for batch in batches:
        for words, counts in zip(*(batch[c].to_pylist() for c in ("words", "counts")), strict=True):
            words, counts = np.frombuffer(words, dtype=np.int64), np.frombuffer(counts, dtype=np.int64)
            top = slice(0, 4 * FREQUENT_WORDS)
            yield pa.RecordBatch.from_pydict({"word": words[top], "n": counts[top]})


def _training_pairs(held: list[bool], ends: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Pairs ``(before, after)`` of a block's training texts; a text's first
    word comes after an end token."""
    keep = np.repeat(~np.array(held, dtype=bool), np.diff(ends, prepend=0))
    before = np.empty_like(classes)
    before[1:] = classes[:-1]
    before[:1] = classes[-1:]
    return np.stack([before[keep], classes[keep]])


def _count_bigrams(frequent: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often frequent words follow each other in a block."""
    for batch in batches:
        for row in batch.to_pylist():
            words = np.frombuffer(row["words"], dtype=np.uint64)
            slot = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
            slot = np.where(frequent[slot] == words, slot, -1)
            before, after = _training_pairs(row["held"], np.array(row["ends"]), slot[_numbers(row["tokens"])])
            both = (before >= 0) & (after >= 0)
            pairs, n = np.unique(before[both] * len(frequent) + after[both], return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": pairs, "n": n})


def exchange_classes(bigrams: np.ndarray, classes: int, rounds: int = EXCHANGE_ROUNDS) -> np.ndarray:
    """A class for each word of a square table of bigram counts. Words move,
    one at a time, to the class that makes the bigrams most likely."""
    n = len(bigrams)
    own = np.argsort(np.argsort(-(bigrams.sum(0) + bigrams.sum(1)), kind="stable"), kind="stable") % classes
    member = np.eye(classes)[own]
    after, before = bigrams @ member, bigrams.T @ member  # word by class
    table = member.T @ after

    def weigh(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1e-300))

    every = np.arange(classes)
    for _ in range(rounds):
        moved = 0
        for w in range(n):
            a, right, left, self_ = own[w], after[w], before[w], bigrams[w, w]
            # Take w out of its class.
            right = right - self_ * (every == a)
            left = left - self_ * (every == a)
            table[a] -= right
            table[:, a] -= left
            table[a, a] -= self_
            rows, columns = table + right, table + left[:, None]
            gain = (weigh(rows) - weigh(table)).sum(1) + (weigh(columns) - weigh(table)).sum(0)
            inner = table[every, every]
            gain += weigh(inner + right + left + self_) - weigh(inner + right) - weigh(inner + left) + weigh(inner)
            out, into = table.sum(1), table.sum(0)
            gain -= weigh(out + right.sum() + self_) - weigh(out) + weigh(into + left.sum() + self_) - weigh(into)
            b = int(np.argmax(gain))
            table[b] += right
            table[:, b] += left
            table[b, b] += self_
            if b != a:
                moved += 1
                own[w] = b
                after[:, a] -= bigrams[:, w]
                after[:, b] += bigrams[:, w]
                before[:, a] -= bigrams[w]
                before[:, b] += bigrams[w]
        if not moved:
            break
    return own


def _shard(words: np.ndarray, shards: int) -> np.ndarray:
    return ((words >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _ask(
    frequent: np.ndarray, own: np.ndarray, affinity: np.ndarray, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """A block's distinct words by shard, each with its training count and the
    class that fits its neighbours in the block best."""
    for batch in batches:
        for row in batch.to_pylist():
            words = np.frombuffer(row["words"], dtype=np.uint64)
            counts = np.frombuffer(row["counts"], dtype=np.int64)
            slot = np.minimum(np.searchsorted(frequent, words), max(len(frequent) - 1, 0))
            known = frequent[slot] == words if len(frequent) else np.zeros(len(words), dtype=bool)
            fixed = np.where(known, own[slot] if len(own) else 0, CLASSES)
            tokens = _numbers(row["tokens"])
            before, after = _training_pairs(row["held"], np.array(row["ends"]), tokens)
            fit = np.zeros((len(words), CLASSES), dtype=np.float32)
            for word, near, table in ((before, after, affinity), (after, before, affinity.T)):
                use = (fixed[near] < CLASSES) & (fixed[word] == CLASSES)
                met = np.bincount(word[use] * CLASSES + fixed[near[use]], minlength=len(words) * CLASSES)
                fit += met.reshape(-1, CLASSES).astype(np.float32) @ table.T.astype(np.float32)
            best = np.where(known, fixed, fit.argmax(axis=1)).astype(np.uint8)
            shard = _shard(words, shards)
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(shards + 1))
            asked = np.flatnonzero(np.diff(cuts))
            parts = [order[cuts[k] : cuts[k + 1]] for k in asked]
            yield pa.RecordBatch.from_pydict(
                {
                    "shard": asked,
                    "block": np.full(len(asked), row["block"]),
                    "words": [words[p].tobytes() for p in parts],
                    "counts": [counts[p].astype("<u4").tobytes() for p in parts],
                    "classes": [best[p].tobytes() for p in parts],
                }
            )


def _answer(table: pa.Table) -> pa.Table:
    """Settle the words of one shard: total count and class, sent back to each
    block in the order asked, and the shard's totals by class in one more row."""
    rows = table.sort_by("block")
    words, counts, classes = (rows[c].to_pylist() for c in ("words", "counts", "classes"))
    sizes = [len(x) for x in classes]
    words = np.frombuffer(b"".join(words), dtype=np.uint64)
    counts = np.frombuffer(b"".join(counts), dtype="<u4").astype(np.int64)
    classes = np.frombuffer(b"".join(classes), dtype=np.uint8).astype(np.int64)
    distinct, at = np.unique(words, return_inverse=True)
    total = np.bincount(at, weights=counts, minlength=len(distinct)).astype(np.int64)
    votes, vote = np.unique(at * CLASSES + classes, return_inverse=True)
    weight = np.bincount(vote, weights=counts, minlength=len(votes))
    order = np.lexsort((-votes, weight, votes // CLASSES))
    last = np.flatnonzero(np.diff(votes[order] // CLASSES, append=-1))
    settled = votes[order][last] % CLASSES if len(votes) else votes
    settled = np.where(distinct == END_WORD, END, np.where(total > 0, settled, UNKNOWN))
    cuts = np.cumsum([0, *sizes]).tolist()
    total_back, class_back = total[at].astype("<i8"), settled[at].astype(np.uint8)
    seen = total > 0
    stats = [
        *np.bincount(settled[seen], weights=total[seen], minlength=STATES).astype(np.int64).tolist(),
        *np.bincount(settled[seen], minlength=STATES).tolist(),
        int((total == 1).sum()),
        int((total == 2).sum()),
    ]
    back = list(zip(cuts[:-1], cuts[1:], strict=True))
    return pa.table(
        {
            "block": pa.array([*rows["block"].to_pylist(), None], pa.int64()),
            "shard": pa.array([rows["shard"][0].as_py()] * (len(back) + 1), pa.int64()),
            "totals": pa.array([*[total_back[a:b].tobytes() for a, b in back], None], pa.binary()),
            "classes": pa.array([*[class_back[a:b].tobytes() for a, b in back], None], pa.binary()),
            "stats": pa.array([*[None for _ in back], stats], pa.list_(pa.int64())),
        }
    )


def _read_blocks(shards: int, discount: float, norm: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: token counts, the parts of both scores that depend on words
    alone, and how often each class follows each."""
    for batch in batches:
        for row in batch.to_pylist():
            words = np.frombuffer(row["words"], dtype=np.uint64)
            order = np.argsort(_shard(words, shards), kind="stable")
            answers = sorted(row["answers"], key=lambda x: x["shard"])
            total, own = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
            total[order] = np.frombuffer(b"".join(x["totals"] for x in answers), dtype=np.int64)
            own[order] = np.frombuffer(b"".join(x["classes"] for x in answers), dtype=np.uint8)
            tokens, ends = _numbers(row["tokens"]), np.array(row["ends"])
            starts = np.concatenate([[0], ends[:-1]])
            base = np.log10(total + 0.5) - norm
            emitted = np.where(total > 0, np.log10(np.maximum(total - discount, 1e-9)), 0.0)
            classes = own[tokens]
            before = np.concatenate([[END], classes[:-1]])
            text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            pairs, n = np.unique((text * STATES + before) * STATES + classes, return_counts=True)
            cuts = np.searchsorted(pairs, np.arange(len(ends) + 1) * STATES * STATES)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["held"], pa.bool_()),
                    pa.array(ends - starts, pa.int64()),
                    pa.array(np.add.reduceat((total > 0)[tokens].astype(np.int64), starts)),
                    pa.array(np.add.reduceat(base[tokens], starts)),
                    pa.array(np.add.reduceat(emitted[tokens], starts)),
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(pairs % (STATES * STATES), pa.int32())),
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(n, pa.int32())),
                ],
                ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "emitted", "pairs", "n"],
            )


TEXTS = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, emitted double,"
    " pairs array<int>, n array<int>"
)


def _transition_scores(followed: np.ndarray, total: np.ndarray, kinds: np.ndarray, discount: float) -> np.ndarray:
    """log10 of what each pair of classes adds to a text's score: the class
    after the other, over the class's size (the word's count comes apart)."""
    share = total[: END + 1] / max(total.sum(), 1)
    known = followed[:, : END + 1]
    chance = (known + TRANSITION_PRIOR * share) / (known.sum(1, keepdims=True) + TRANSITION_PRIOR)
    size = np.maximum(total[: END + 1], 1)
    out = np.zeros((STATES, STATES))
    out[:, : END + 1] = np.log10(np.maximum(chance, 1e-300) / size)
    unseen = (chance * discount * kinds[: END + 1] / size).sum(1)
    out[:, UNKNOWN] = np.log10(unseen) if total.sum() else 0.0
    return out


def _finish(scores: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    flat = scores.ravel()
    for batch in batches:
        pairs, n = batch["pairs"], batch["n"]
        cuts = pairs.offsets.to_numpy()
        each = flat[pairs.values.to_numpy()] * n.values.to_numpy()
        added = np.add.reduceat(each, cuts[:-1]) if len(cuts) > 1 else each
        score = batch["emitted"].to_numpy() + added
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in ("doc_id", "held_out", "n_tokens", "n_known", "base_score")), pa.array(score)],
            ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"],
        )


def score_with_classes(docs: DataFrame) -> DataFrame:
    """Scores for each row of ``docs`` (doc_id, text, held_out), learned from
    the rows that aren't held out: ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (smoothed unigrams) and
    ``score``, both log10 probabilities of the text and its end."""
    spark = docs.sparkSession
    limit_batches(spark)
    blocks = materialize(docs.select("doc_id", "text", "held_out").mapInArrow(_to_blocks, BLOCKS), "lm-blocks")
    frequent = (
        blocks.select("words", "counts")
        .mapInArrow(_frequent, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where((F.col("n") > 0) & (F.col("word") != int(END_WORD)))
        .orderBy(F.desc("n"), "word")
        .limit(FREQUENT_WORDS)
        .toArrow()["word"]
        .to_numpy()
        .view(np.uint64)
    )
    frequent = np.sort(frequent)
    size = len(frequent)
    bigrams = np.zeros((size, size))
    if size:
        counted = (
            blocks.select("held", "ends", "tokens", "words")
            .mapInArrow(partial(_count_bigrams, frequent), "pair long, n long")
            .groupBy("pair")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        bigrams.ravel()[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    own = exchange_classes(bigrams, CLASSES)
    member = np.eye(CLASSES)[own]
    table = member.T @ bigrams @ member + 0.1
    affinity = np.log(table / table.sum(1, keepdims=True) / (table.sum(0) / table.sum()))
    shards = int((blocks.agg(F.sum(F.length("words"))).first()[0] or 0) // (8 * SHARD_WORDS)) + 1
    answers = materialize(
        blocks.select("block", "held", "ends", "tokens", "words", "counts")
        .mapInArrow(
            partial(_ask, frequent, own, affinity, shards),
            "shard long, block long, words binary, counts binary, classes binary",
        )
        .groupBy("shard")
        .applyInArrow(_answer, "block long, shard long, totals binary, classes binary, stats array<long>"),
        "lm-words",
    )
    sums = [F.coalesce(F.sum(F.get("stats", F.lit(i))), F.lit(0)) for i in range(2 * STATES + 2)]
    stats = np.array(answers.where("stats is not null").agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first())
    total, kinds, once, twice = stats[:STATES], stats[STATES : 2 * STATES], *stats[2 * STATES :]
    discount = float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.9))
    norm = float(np.log10(total.sum() + 0.5 * (kinds.sum() + 1)))
    by_block = (
        answers.where("block is not null").groupBy("block").agg(F.collect_list(F.struct("shard", "totals", "classes")).alias("answers"))
    )
    texts = materialize(
        blocks.drop("counts").join(by_block, "block").mapInArrow(partial(_read_blocks, shards, discount, norm), TEXTS),
        "lm-texts",
    )
    pairs = (
        texts.where("not held_out")
        .select(F.explode(F.arrays_zip("pairs", "n")).alias("x"))
        .groupBy("x.pairs")
        .agg(F.sum("x.n").alias("n"))
        .toArrow()
    )
    followed = np.zeros((STATES, STATES))
    followed.ravel()[pairs["pairs"].to_numpy()] = pairs["n"].to_numpy()
    scores = _transition_scores(followed, total, kinds, discount)
    columns = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    return texts.mapInArrow(partial(_finish, scores), columns).withColumn("train_tokens", F.lit(int(total.sum())).cast("long"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of every document, learned from four fifths of them."""
    docs = spark.read.parquet(input_path(tables_dir, "documents"))
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return score_with_classes(docs.select("doc_id", "text", held.alias("held_out")))
