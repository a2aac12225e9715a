"""Scoring texts with a hashed maximum-entropy language model trained on the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import computed, lower_ascii, saved, split_words

#: Word classes, the last one for rare words; buckets that context features are hashed to.
CLASSES, BUCKETS = 32, 1 << 15
#: Words that every task knows with their counts; all others are looked up by a join.
KNOWN_WORDS = 200_000
#: Tokens of one gradient update.
STEP_TOKENS = 8192
RATE = 0.3
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the most frequent words in order, their counts and classes; the words and
    tokens beyond them."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    tokens: int
    size: int

    def __post_init__(self):
        totals = np.bincount(self.classes, self.counts, CLASSES)
        rare = self.tokens - int(self.counts.sum())
        totals[-1] = rare
        object.__setattr__(self, "class_tokens", totals)
        object.__setattr__(self, "rare_total", rare + self.size - len(self.words) + 1)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word its place here, and whether it is one of these words."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return at, self.words[at] == words


def word_classes(counts: np.ndarray) -> np.ndarray:
    """Classes 0 to CLASSES - 2 for words in falling order of their counts, so that all hold
    about the same sum of square roots of counts: frequent words get classes of their own."""
    mass = np.cumsum(np.sqrt(np.sqrt(counts) * counts))
    return np.minimum((mass / max(mass[-1] if len(mass) else 1, 1) * (CLASSES - 1)).astype(int), CLASSES - 2)


def contexts(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Three buckets for each token: of the word before it, of the one before that (a skip),
    and of both together. Before a text stands nothing."""
    unsigned = words.view(np.uint64)
    one, two = np.zeros_like(unsigned), np.zeros_like(unsigned)
    one[1:], two[2:] = unsigned[:-1], unsigned[:-2]
    one[starts] = 0
    two[starts] = 0
    two[starts[starts + 1 < len(words)] + 1] = 0
    both = (one * MIXERS[1]) ^ (two * MIXERS[2] >> np.uint64(7))
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    return np.stack([(x * m >> shift).astype(np.int64) for x, m in zip((one, two, both), MIXERS)])


def steps(tokens: np.ndarray, starts: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Parts of :data:`STEP_TOKENS` tokens with their contexts, so that memory doesn't grow with the batch."""
    for i in range(0, len(tokens), STEP_TOKENS):
        before, end = max(i - 2, 0), i + STEP_TOKENS
        inside = starts[np.searchsorted(starts, before):np.searchsorted(starts, end)]
        yield slice(i, end), contexts(tokens[before:end], inside - before)[:, i - before:]


def log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


class ClassModel:
    """A maximum-entropy model of a token's class given its context: a weight for each pair of
    a feature's bucket and a class, and one for each class alone."""

    def __init__(self, bias: np.ndarray, weights: np.ndarray):
        self.bias, self.weights = bias, weights
        self.squares = np.full(weights.shape[:2], 1e-2, np.float32)

    def logits(self, buckets: np.ndarray) -> np.ndarray:
        w = self.weights
        return self.bias + w[0][buckets[0]] + w[1][buckets[1]] + w[2][buckets[2]]

    def step(self, buckets: np.ndarray, classes: np.ndarray) -> None:
        """One update by the gradient of these tokens' log-likelihood; a bucket's step is
        the smaller, the larger its gradients were so far."""
        slope = -np.exp(log_softmax(self.logits(buckets)))
        slope[np.arange(len(classes)), classes] += 1
        for feature, bucket in enumerate(buckets):
            order = np.argsort(bucket, kind="stable")
            at = bucket[order]
            first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
            total = np.add.reduceat(slope[order], first, axis=0)
            rows = at[first]
            self.squares[feature, rows] += (total * total).mean(axis=1)
            self.weights[feature, rows] += RATE * total / np.sqrt(self.squares[feature, rows])[:, None]


def _hashed_tokens(text: Column) -> Column:
    """Hashes of the lower-cased words, then of the end of the text, which no word equals."""
    return F.transform(F.array_append(split_words(lower_ascii(text)), F.lit("\n")),
                       lambda w: F.xxhash64(w))


def _joined(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of several texts one after the other, and where each text starts."""
    sizes = np.array([len(t) for t in texts])
    return np.concatenate(list(texts)).astype(np.int64), np.cumsum(sizes) - sizes


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """word (a hash) and count of every token in the texts, ends included."""
    return docs.select(F.explode(_hashed_tokens(F.col(text_column))).alias("word")).groupBy("word").agg(
        F.count("*").alias("count"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The :data:`KNOWN_WORDS` most frequent words of the counts, and the sums over all."""
    tokens, size = counts.agg(F.sum("count"), F.count("*")).first()
    top = counts.orderBy(F.desc("count"), "word").limit(KNOWN_WORDS).toPandas()
    top["class"] = word_classes(top["count"].to_numpy(np.float64))
    top = top.sort_values("word")
    return Vocabulary(*(top[c].to_numpy(np.int64) for c in ("word", "count", "class")), tokens or 0, size)


def train(docs: DataFrame, words: Vocabulary, rounds: int = 2, text_column: str = "text") -> ClassModel:
    """One pass over all texts in ``rounds`` parts.

    In each round every task updates its own copy of the weights on its share of the
    part; then the copies are averaged, bucket by bucket, by how many tokens used it.
    Copies are added up in a tree of tasks. Their size doesn't depend on the data, and their
    number only on the cores that train at the same time.
    """
    share = np.maximum(words.class_tokens, 1)
    bias = np.log(share / share.sum()).astype(np.float32)
    weights = np.zeros((3, BUCKETS, CLASSES), np.float32)
    context = docs.sparkSession.sparkContext
    part = F.pmod(F.xxhash64(text_column, F.lit(3)), F.lit(rounds))
    for number in range(rounds):
        shared = context.broadcast((words, weights))

        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known, start = shared.value
            model, used = ClassModel(bias, start.copy()), np.zeros((3, BUCKETS), np.float32)
            for batch in batches:
                tokens, starts = _joined(batch["tokens"])
                for part, buckets in steps(tokens, starts):
                    at, found = known.find(tokens[part])
                    model.step(buckets, np.where(found, known.classes[at] if len(known.words) else 0, CLASSES - 1))
                    for feature in range(3):
                        used[feature] += np.bincount(buckets[feature], minlength=BUCKETS)
            if used.any():
                moved = (model.weights - start) * used[:, :, None]
                yield pd.DataFrame({"moved": [moved.tobytes()], "used": [used.tobytes()]})

        def add(x: tuple[np.ndarray, np.ndarray], y: tuple[np.ndarray, np.ndarray]):
            return x[0] + y[0], x[1] + y[1]

        copies = (docs.where(part == number).select(_hashed_tokens(F.col(text_column)).alias("tokens"))
                  .coalesce(2 * context.defaultParallelism)
                  .mapInPandas(learn, "moved binary, used binary").rdd
                  .map(lambda r: tuple(np.frombuffer(b, np.float32) for b in r)))
        none = np.zeros(weights.size, np.float32), np.zeros(3 * BUCKETS, np.float32)
        moved, used = copies.treeAggregate(none, add, add, depth=3)
        weights = weights + moved.reshape(weights.shape) / np.maximum(used, 1).reshape(3, BUCKETS, 1)
        shared.unpersist()
    return ClassModel(bias, weights)


def score_texts(docs: DataFrame, is_training: Column, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Log10 probabilities of all texts under models learned from those with ``is_training``.

    Tokens are the words between ASCII white space, A-Z lower-cased, then one end. The
    model gives a token's class by a softmax over hashed features of the two words
    before it, and the word by its share of the class, which is what a softmax with a
    weight for each word alone comes to. One word in the class of rare words stands for
    all that training didn't meet.

    Returns the id, held_out, n_tokens, n_known (tokens that training met), train_tokens,
    base_score (single words with add-one smoothing) and score. Null texts are empty.
    Rows that repeat both id and text are returned once.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                       F.coalesce(is_training, F.lit(False)).alias("training"))
    training = rows.where("training")
    counts = saved(count_words(training))
    words = vocabulary(counts)
    model = train(training, words)
    shared = docs.sparkSession.sparkContext.broadcast((words, model.bias, model.weights))
    base_total = np.log10(float(words.tokens + words.size + 1))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, bias, weights = shared.value
        model = ClassModel(bias, weights)
        share = np.log10(known.counts / known.class_tokens[known.classes])
        base = np.log10(known.counts + 1)
        for batch in batches:
            tokens, starts = _joined(batch["tokens"])
            found, total, simple = np.zeros(len(tokens), bool), np.zeros(len(tokens)), np.full(len(tokens), -base_total)
            for part, buckets in steps(tokens, starts):
                at, met = known.find(tokens[part])
                at, classes = at[met], np.full(len(met), CLASSES - 1)
                classes[met] = known.classes[at]
                chances = log_softmax(model.logits(buckets))
                found[part], total[part] = met, chances[np.arange(len(chances)), classes] / np.log(10)
                total[part][met] += share[at]
                simple[part][met] += base[at]
            total[~found] -= np.log10(known.rare_total)
            keys = batch[["doc_id", "text_key", "training"]]
            yield keys.assign(
                n_tokens=np.diff(np.append(starts, len(tokens))), n_known=np.add.reduceat(found.astype(int), starts),
                base_score=np.add.reduceat(simple, starts), score=np.add.reduceat(total, starts),
                word=batch["text_key"], times=0)
            # Words that aren't known here are looked up among all counts.
            text = np.searchsorted(starts, np.flatnonzero(~found), side="right") - 1
            rare = keys.iloc[text].assign(n_tokens=0, n_known=0, base_score=0.0, score=0.0,
                                          word=tokens[~found], times=1)
            yield rare

    parts = computed(rows, F.col("doc_id"), F.xxhash64("text").alias("text_key"), F.col("training"),
                     _hashed_tokens(F.col("text")).alias("tokens")).mapInPandas(
        score, "doc_id long, text_key long, training boolean, n_tokens long, n_known long, "
               "base_score double, score double, word long, times int")
    met = parts.join(counts.select(F.col("word").alias("met"), "count"),
                     (F.col("word") == F.col("met")) & (F.col("times") > 0), "left")
    more = F.when((F.col("times") > 0) & F.col("count").isNotNull(), F.log10(F.col("count") + 1)).otherwise(0.0)
    copies = F.count(F.when(F.col("times") == 0, 1))
    return (met.groupBy("doc_id", "text_key", "training").agg(
        copies.alias("copies"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("times") > 0, F.col("count").isNotNull().cast("int")).otherwise(0))
        .alias("n_known"), F.sum(F.col("base_score") + more).alias("base_score"),
        F.sum(F.col("score") + more).alias("score"))
        .select(F.col("doc_id").alias(id_column), (~F.col("training")).alias("held_out"),
                *((F.col(c) / F.col("copies")).cast("long").alias(c) for c in ("n_tokens", "n_known")),
                F.lit(words.tokens).cast("long").alias("train_tokens"),
                *((F.col(c) / F.col("copies")).alias(c) for c in ("base_score", "score"))))
