"""Masked pseudo-likelihood of documents under a small bidirectional network.

The network hides one word at a time and predicts it from the words on both
sides.  A document's score is the sum of the log-probabilities of its words,
each predicted this way.

Frequent words have an embedding of their own and are predicted one by one.
All other words share ``SHARED`` leaves by their hash, and a word's share of its
leaf is its exact count in the corpus.  Those counts live in a table that grows
with the corpus: tasks hold the counts of frequent words, and the occurrences of
all others meet the table in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinepulse.llm.batches import map_texts, prepare_workers, quoted, text_groups
from cinepulse.llm.words import hashed_words
from cinepulse.sources.tables import load_table
from cinepulse.sources.workspace import stored

#: The network picks a class and then a place in it, so it tells ``SIDE`` squared leaves apart.
SIDE = 128
LEAVES = SIDE * SIDE
#: Leaves that words without one of their own share (a power of two).
SHARED = 1024
#: Words whose exact counts every task holds.
KNOWN_WORDS = 1 << 18
#: Words seen on each side, and the sizes of an embedding and of the hidden layer.
WINDOW, WIDTH, HIDDEN = 2, 16, 24
#: Every word is masked in one of the rounds; the weights of all tasks are averaged after each.
ROUNDS, BATCH, RATE = 2, 1024, 0.1
#: Largest weight of the output layer: with it no logit overflows, so none has to be shifted first.
LARGEST = 3
#: Pieces in which the weights of the tasks are averaged.
SLICES = 8
#: Stands for the count of a leaf without words.
NOTHING = 1e-9

OFFSETS = np.array([o for o in range(-WINDOW, WINDOW + 1) if o])
ONES = np.ones(SIDE, np.float32)


@dataclass
class Vocabulary:
    """Frequent words by hash, with their leaf and log-share of it, and the occurrences in every leaf."""

    words: np.ndarray
    leaves: np.ndarray
    log_share: np.ndarray
    totals: np.ndarray
    _places: np.ndarray | None = field(default=None, repr=False)

    @classmethod
    def from_counts(cls, words: np.ndarray, counts: np.ndarray, shared: np.ndarray) -> Vocabulary:
        """From the most frequent words in order, and the occurrences of all words by ``hash % SHARED``."""
        own = LEAVES - SHARED
        leaves = np.where(np.arange(len(words)) < own, np.arange(len(words)), own + (words & (SHARED - 1)))
        rest = shared - np.bincount(words[:own] & (SHARED - 1), counts[:own], SHARED)
        totals = np.concatenate((counts[:own], np.zeros(max(own - len(words), 0)), rest))
        order = np.argsort(words)
        share = np.log(counts / totals[leaves])
        return cls(words[order], leaves[order], share[order], totals)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Leaf of every word, its log-share of the leaf, and whether its count is known here.

        A word whose count is not known here gets the share of a single occurrence.
        """
        if self._places is None:  # guesses by the upper bits save most searches
            self._places = np.zeros(1 << 20, np.int64)
            self._places[(self.words >> 44) & 0xFFFFF] = np.arange(len(self.words))
        at = self._places[(hashes >> 44) & 0xFFFFF]
        known = self.words[at] == hashes
        missed = np.flatnonzero(~known)
        at[missed] = np.minimum(np.searchsorted(self.words, hashes[missed]), len(self.words) - 1)
        known[missed] = self.words[at[missed]] == hashes[missed]
        leaves, share = self.leaves[at], self.log_share[at]
        other = np.flatnonzero(~known)
        leaves[other] = LEAVES - SHARED + (hashes[other] & (SHARED - 1))
        share[other] = -np.log(np.maximum(self.totals[leaves[other]], 1))
        return leaves, share, known


def _class_and_place(leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where leaves stand in the square; the ``SIDE`` most frequent share neither class nor place."""
    own = leaves % SIDE
    return own, (own + leaves // SIDE) % SIDE


class MaskedNetwork:
    """Predicts a leaf from the embeddings of ``WINDOW`` words on each side.

    Without context it gives each leaf its share of the corpus.
    """

    SHAPES = [(LEAVES + 1, WIDTH), (len(OFFSETS) * WIDTH, HIDDEN), (HIDDEN, 2 * SIDE)]

    def __init__(self, totals: np.ndarray, weights: np.ndarray | None = None, seed: int = 3):
        sizes = [int(np.prod(s)) for s in self.SHAPES]
        if weights is None:
            weights = np.random.default_rng(seed).normal(0, 0.2, sum(sizes))
            weights[-sizes[-1]:] = 0
        self.weights = weights.astype(np.float32)  # the arrays below are views of it
        cuts = np.cumsum([0, *sizes])
        self.words, self.mix, self.out = (
            self.weights[a:b].reshape(s) for a, b, s in zip(cuts, cuts[1:], self.SHAPES))
        square = np.zeros((SIDE, SIDE))
        square[_class_and_place(np.arange(LEAVES))] = np.maximum(totals, NOTHING)
        by_class = square.sum(axis=1)
        self.class_bias = np.log(by_class / by_class.sum()).astype(np.float32)
        self.place_bias = np.log(square / by_class[:, None]).astype(np.float32)

    def _forward(self, stream: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """Leaves around ``at``, their embeddings, the hidden layer, logits (of classes, then of places), and
        where those of the hidden leaves stand in the flattened logits."""
        around = stream[at[:, None] + OFFSETS]
        seen = self.words.take(around, axis=0).reshape(len(at), -1)
        hidden = np.tanh(seen @ self.mix)
        own, place = _class_and_place(stream[at])
        logits = (hidden @ self.out).reshape(-1, 2, SIDE)
        logits[:, 0] += self.class_bias
        logits[:, 1] += self.place_bias.take(own, axis=0)
        wanted = np.stack((own, SIDE + place), axis=1) + 2 * SIDE * np.arange(len(at))[:, None]
        return around, seen, hidden, logits, wanted

    def log_likelihood(self, stream: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log-probability of the leaf at each position of ``at``, hidden from the network."""
        out = np.zeros(len(at))
        for start in range(0, len(at), BATCH):
            *_, logits, wanted = self._forward(stream, at[start:start + BATCH])
            found = logits.reshape(-1)[wanted]
            out[start:start + BATCH] = (found - np.log(np.exp(logits, out=logits) @ ONES)).sum(axis=1)
        return out

    def learn(self, stream: np.ndarray, at: np.ndarray, squares: MaskedNetwork, steps: np.ndarray) -> None:
        """Adagrad steps on the masked positions.

        ``squares`` holds the squared gradients so far, ``steps`` how often each embedding was changed.
        """
        for start in range(0, len(at), BATCH):
            some = at[start:start + BATCH]
            around, seen, hidden, logits, wanted = self._forward(stream, some)
            error = np.exp(logits, out=logits)
            error *= (1 / (error @ ONES * np.float32(len(some))))[:, :, None]
            error.reshape(-1)[wanted] -= np.float32(1 / len(some))
            error = error.reshape(-1, 2 * SIDE)
            back = (error @ self.out.T) * (1 - hidden * hidden)
            to_words = (back @ self.mix.T).reshape(-1, WIDTH)
            around = around.ravel()
            order = np.argsort(around)
            ends = np.flatnonzero(np.diff(around[order], append=-1))
            changed = around[order[ends]]
            running = np.cumsum(to_words.take(order, axis=0), axis=0, dtype=np.float64).take(ends, axis=0)
            running[1:] -= running[:-1].copy()
            for weights, square, gradient, where in (
                    (self.out, squares.out, hidden.T @ error, slice(None)),
                    (self.mix, squares.mix, seen.T @ back, slice(None)),
                    (self.words, squares.words, running.astype(np.float32), changed)):
                so_far = square[where] + gradient * gradient
                square[where] = so_far
                weights[where] -= np.float32(RATE) * gradient / np.sqrt(so_far)
            np.clip(self.out, -LARGEST, LARGEST, out=self.out)
            steps[changed] += 1


def _leaf_stream(texts: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
    """Leaves with padding around every text, the places of the words in it, words per text, and
    hash, log-share and known count of every word."""
    hashes, counts = hashed_words(texts)
    hashes = hashes.view(np.int64)
    leaves, share, known = vocabulary.find(hashes)
    places = np.arange(len(hashes)) + WINDOW * (1 + np.repeat(np.arange(len(texts)), counts))
    stream = np.full(len(hashes) + WINDOW * (len(texts) + 1), LEAVES, np.int32)
    stream[places] = leaves
    return stream, places, counts, hashes, share, known


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n``, its occurrences in all texts of ``docs``."""
    prepare_workers(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for start, end in text_groups(texts):
                words, n = np.unique(hashed_words(texts[start:end])[0].view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])

    return (docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def known_vocabulary(counts: DataFrame) -> Vocabulary | None:
    """The ``KNOWN_WORDS`` most frequent words of a table of counts; None if it is empty."""
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow()
    if not top.num_rows:
        return None
    sums = counts.groupBy(F.col("word").bitwiseAND(SHARED - 1).alias("leaf")).agg(F.sum("n").alias("n")).toArrow()
    shared = np.zeros(SHARED)
    shared[sums.column("leaf").to_numpy()] = sums.column("n").to_numpy()
    return Vocabulary.from_counts(top.column("word").to_numpy(), top.column("n").to_numpy(), shared)


def _train_round(docs: DataFrame, vocabulary: Vocabulary, weights: np.ndarray, turn: int) -> np.ndarray:
    """One pass over all documents from the same weights; each weight is then averaged by the steps it took."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights))
    others = len(weights) - (LEAVES + 1) * WIDTH

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = shared.value
        own = MaskedNetwork(vocabulary.totals, weights.copy())
        squares = MaskedNetwork(vocabulary.totals, np.full_like(weights, 1e-6))
        steps, learned = np.zeros(LEAVES + 1), 0
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for start, end in text_groups(texts):
                stream, places, *_ = _leaf_stream(texts[start:end], vocabulary)
                masked = np.random.default_rng(turn).permutation(places[turn::ROUNDS])
                own.learn(stream, masked, squares, steps)
                learned += len(masked)
        if learned:
            taken = np.concatenate((np.repeat(steps, WIDTH), np.full(others, learned)))
            parts = zip(np.array_split(taken, SLICES), np.array_split(own.weights * taken, SLICES))
            for i, (n, total) in enumerate(parts):
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([n.astype(np.float32)]),
                                                  pa.array([total.astype(np.float32)])], ["slice", "n", "total"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, part in enumerate(batch.column(0).to_pylist()):
                both = np.stack([batch.column(i)[row].values.to_numpy() for i in (1, 2)]).astype(np.float64)
                sums[part] = sums.get(part, 0) + both
        for part, (n, total) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([n.astype(np.float32)]),
                                              pa.array([total.astype(np.float32)])], ["slice", "n", "total"])

    schema = "slice int, n array<float>, total array<float>"
    sums = (docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(learn, schema)
            .repartition(SLICES, "slice").mapInArrow(add_up, schema).toArrow().sort_by("slice"))
    if not sums.num_rows:
        return weights
    n, total = (np.concatenate([v.values.to_numpy() for v in sums.column(c)]) for c in ("n", "total"))
    return np.where(n > 0, total / np.maximum(n, 1), weights).astype(np.float32)


def score_likelihood(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``docs`` with the pseudo-likelihood of each whole text under a model of all of them.

    ``log_likelihood`` sums the natural log-probabilities of the ``n_words``
    words, ``per_word`` is their mean.  Texts without words (NULL and empty
    ones too) have 0 in all three.  Every row is returned once, repeated rows
    included; an empty table gives an empty one.
    """
    counts = stored(count_words(docs), "word-counts")
    vocabulary = known_vocabulary(counts)
    if vocabulary is None:
        zero = F.lit(0.0)
        return docs.select(*map(quoted, keep), F.lit(0).cast("long").alias("n_words"),
                           zero.alias("log_likelihood"), zero.alias("per_word"))
    weights = MaskedNetwork(vocabulary.totals).weights
    for turn in range(ROUNDS):
        weights = _train_round(docs, vocabulary, weights, turn)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights))

    def score(texts: list[str]) -> dict[str, np.ndarray | pa.Array]:
        vocabulary, weights = shared.value
        stream, places, counts, hashes, share, known = _leaf_stream(texts, vocabulary)
        each = MaskedNetwork(vocabulary.totals, weights).log_likelihood(stream, places) + share
        ends = np.concatenate(([0], np.cumsum(counts)))
        total = np.diff(np.concatenate(([0.0], np.cumsum(each)))[ends])
        total[counts == 0] = 0
        rare_ends = np.concatenate(([0], np.cumsum(~known)))[ends]
        return {"n_words": counts, "partial": total,
                "rare": pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), pa.array(hashes[~known]))}

    kept = F.struct(*map(quoted, keep)).alias("kept")
    scored = stored(map_texts(docs, [F.monotonically_increasing_id().alias("row"), kept], score,
                              "n_words long, partial double, rare array<long>"), "likelihood")
    repeated = (scored.select("row", F.explode("rare").alias("word")).join(counts.where("n > 1"), "word")
                .groupBy("row").agg(F.sum(F.ln("n")).alias("more")))
    total = F.col("partial") + F.coalesce("more", F.lit(0.0))
    return scored.join(repeated, "row", "left").select(
        *(F.col("kept").getField(k).alias(k) for k in keep), "n_words", total.alias("log_likelihood"),
        (total / F.greatest("n_words", F.lit(1))).alias("per_word"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of every document."""
    return score_likelihood(load_table(spark, data_dir, "documents"), ["doc_id"])
