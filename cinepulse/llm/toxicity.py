"""Toxicity scores from a small convolutional text classifier.

Words are hashed to embeddings, filters of several widths slide over them, and
the strongest response of each filter anywhere in the text feeds a logistic
layer.  Embeddings, filters and output layer are trained together in numpy.
The decision threshold is calibrated for each language on all labelled rows kept
out of the training, and scores are shifted so that 0.5 is the threshold in each
of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinepulse.llm.batches import map_texts, quoted, text_groups
from cinepulse.llm.language_id import LanguageModel, sampled_ids
from cinepulse.llm.words import padded_buckets
from cinepulse.sources.tables import load_table
from cinepulse.sources.workspace import stored

#: Labelled texts of each class that the classifier learns from.
TRAIN_TEXTS_PER_CLASS = 3000
#: Share of the labelled texts that is never learned from, so that small tables can calibrate the thresholds too.
CALIBRATION_SHARE = 0.25
#: Largest log-odds told apart in calibration, and steps per unit.
LOGIT_LIMIT, LOGIT_STEPS = 60, 100
#: Fewest calibration texts of each class for a threshold of a language's own.
LEAST_CALIBRATION_TEXTS = 20
#: Fewest training texts with a word for an embedding of its own; rarer words read as padding.
LEAST_WORD_TEXTS = 4
#: Context length of the language model that picks the threshold.
LANGUAGE_ORDER = 2

BUCKETS, EMBEDDING, FILTERS, WIDTHS = 1 << 22, 8, 8, (1, 2, 3)
EPOCHS, BATCH, RATE, DECAY = 4, 64, 0.02, 1e-4


@dataclass
class TextClassifier:
    """Hashed embeddings, convolutions with max pooling, and a logistic output."""

    known: np.ndarray  # the buckets with an embedding, in order; their rows start at 1
    embeddings: np.ndarray
    filters: list[np.ndarray]  # one (width, embedding, filters) array per width
    bias: list[np.ndarray]
    weights: np.ndarray
    intercept: float
    _tables: list = field(default_factory=list, repr=False)
    _rows: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        """Without the lookup tables, which every process makes for itself."""
        return self.__dict__ | {"_tables": [], "_rows": None}

    @classmethod
    def train(cls, buckets: np.ndarray, sizes: np.ndarray, labels: np.ndarray, seed: int = 7) -> TextClassifier:
        """Fit with Adagrad on class-balanced gradients; the pooled maximum passes each gradient on.

        ``buckets`` holds the padded word buckets of all texts in turn, ``sizes`` their number for each text.
        """
        rng = np.random.default_rng(seed)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        text_words = np.unique(np.repeat(np.arange(len(sizes)) * BUCKETS, sizes) + buckets)
        found, place = np.unique(text_words % BUCKETS, return_inverse=True)
        clean, toxic = (np.bincount(place[labels[text_words // BUCKETS] == c], minlength=len(found)) for c in (0, 1))
        common = (clean + toxic >= LEAST_WORD_TEXTS) & (found > 0)
        size = int(common.sum()) + 1
        model = cls(found[common], rng.normal(0, 0.1, (size, EMBEDDING)).astype(np.float32),
                    [rng.normal(0, 0.3, (w, EMBEDDING, FILTERS)).astype(np.float32) for w in WIDTHS],
                    [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
                    rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32), 0.0)
        model.embeddings[0] = 0
        model.embeddings[1:, 0] = class_association(clean[common], toxic[common], float(np.mean(labels)))
        model.filters[0][0, 0] = np.abs(model.filters[0][0, 0])
        ids = model._rows_of(buckets)
        positive = max(float(np.mean(labels)), 1e-6)
        balance = np.where(labels > 0, 0.5 / positive, 0.5 / max(1 - positive, 1e-6))
        dense = [*model.filters, *model.bias, model.weights]
        seen = [np.full_like(p, 1e-3) for p in dense]
        seen_rows = np.full((size, 1), 1e-3, np.float32)
        seen_intercept = 1e-3
        for _ in range(EPOCHS):
            order = rng.permutation(len(sizes))
            for at in range(0, len(order), BATCH):
                rows = order[at:at + BATCH]
                own = np.concatenate([ids[starts[r]:ends[r]] for r in rows])
                sizes = (ends - starts)[rows]
                pooled, where = model._pool(own, np.cumsum(sizes) - sizes, True)
                error = (_sigmoid(pooled @ model.weights + model.intercept) - labels[rows]) * balance[rows] / len(rows)
                back = np.outer(error, model.weights) * (pooled > 0)
                grads = []
                words, moves = [], []
                for i, width in enumerate(WIDTHS):
                    part, spots = back[:, i * FILTERS:(i + 1) * FILTERS], where[i]
                    grad = np.zeros_like(model.filters[i])
                    for j in range(width):
                        near = own[np.minimum(spots + j, len(own) - 1)]  # text x filter
                        grad[j] = np.einsum("tf,tfe->ef", part, model.embeddings[near])
                        words.append(near.ravel())
                        moves.append((part[:, :, None] * model.filters[i][j].T[None]).reshape(-1, EMBEDDING))
                    grads.append(grad + DECAY * model.filters[i])
                grads += [back[:, i * FILTERS:(i + 1) * FILTERS].sum(0) for i in range(len(WIDTHS))]
                grads.append(pooled.T @ error + DECAY * model.weights)
                for parameter, grad, past in zip(dense, grads, seen):
                    past += grad ** 2
                    parameter -= RATE * grad / np.sqrt(past)
                touched, place = np.unique(np.concatenate(words), return_inverse=True)
                step = np.zeros((len(touched), EMBEDDING), np.float32)
                np.add.at(step, place, np.concatenate(moves))
                seen_rows[touched] += (step ** 2).mean(1, keepdims=True)
                model.embeddings[touched] -= (touched > 0)[:, None] * RATE * step / np.sqrt(seen_rows[touched])
                seen_intercept += float(error.sum()) ** 2
                model.intercept -= RATE * float(error.sum()) / seen_intercept ** 0.5
        return model

    def _rows_of(self, buckets: np.ndarray) -> np.ndarray:
        """Embedding row of each bucket, 0 for words that were too rare in training."""
        if self._rows is None:
            self._rows = np.zeros(BUCKETS, np.int32)
            self._rows[self.known] = np.arange(1, len(self.known) + 1)
        return self._rows[buckets]

    def _pool(self, ids: np.ndarray, starts: np.ndarray, places: bool = False):
        """Strongest response of every filter in each text (0 if none is positive), and where it was."""
        tables = self._tables if not places and self._tables else [
            [self.embeddings @ f[j] if not places else None for j in range(len(f))] for f in self.filters]
        if not places:
            self._tables = tables
        pooled, found = [], []
        for i, width in enumerate(WIDTHS):
            reach = len(ids) - width + 1
            response = np.tile(self.bias[i], (reach, 1))
            for j in range(width):
                near = ids[j:j + reach]
                response += self.embeddings[near] @ self.filters[i][j] if places else tables[i][j][near]
            most = np.maximum.reduceat(response, starts, axis=0)
            pooled.append(np.maximum(most, 0))
            if places:
                text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, reach)))
                spots = np.zeros((len(starts), FILTERS), np.int64)
                for k in range(FILTERS):
                    hits = np.flatnonzero(response[:, k] == most[text, k])
                    spots[text[hits][::-1], k] = hits[::-1]
                found.append(spots)
        return np.concatenate(pooled, axis=1), found

    def logits(self, texts: list[str]) -> np.ndarray:
        """Log-odds of the positive class for each whole text."""
        if not texts:
            return np.zeros(0)
        out = []
        for first, last in text_groups(texts):
            buckets, starts, _ = padded_buckets(texts[first:last], BUCKETS, max(WIDTHS))
            pooled, _ = self._pool(self._rows_of(buckets), starts)
            out.append(pooled @ self.weights + self.intercept)
        return np.concatenate(out).astype(np.float64)


def class_association(clean: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """Signed root of each word's likelihood ratio against appearing in both classes alike.

    The first embedding dimension starts from it, so that words seen in few
    texts get a gradient from the first epoch on.
    """
    total = np.maximum(clean + toxic, 1)
    ratio = sum(n * np.log(np.maximum(n, 1) / (total * max(s, 1e-9))) for n, s in ((clean, 1 - share), (toxic, share)))
    return np.sign(toxic - total * share) * np.sqrt(np.maximum(2 * ratio, 0)) / 4


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def best_threshold(counts: np.ndarray) -> float:
    """The log-odds cut with the best F1, midway between its neighbours.

    ``counts`` has the clean texts in row 0 and the toxic ones in row 1, by step of their log-odds.
    """
    used = np.flatnonzero(counts.sum(axis=0))[::-1]
    clean, toxic = counts[:, used]
    hits = np.cumsum(toxic)
    best = int(np.argmax(2 * hits / (np.cumsum(clean + toxic) + hits[-1])))
    after = used[best + 1] + 1 if best + 1 < len(used) else used[best] - LOGIT_STEPS
    return float(used[best] + after) / 2 / LOGIT_STEPS - LOGIT_LIMIT


def known_labels(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``toxic`` (0 or 1) of the usable rows of ``labels``."""
    return labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int"))


def _training_words(docs: DataFrame, known: DataFrame) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
    """Ids, word buckets, their number and class of up to ``TRAIN_TEXTS_PER_CLASS`` texts of each class of ``known``.

    The tasks turn texts into buckets, four bytes a word, which is all that the
    driver gets to hold.
    """
    ids = sampled_ids(known.join(docs.select("doc_id"), "doc_id", "left_semi"), "toxic", TRAIN_TEXTS_PER_CLASS)
    classes = dict(known.where(F.col("doc_id").isin(ids)).groupBy("doc_id").agg(F.max("toxic")).collect())

    def words(texts: list[str]) -> dict[str, pa.ListArray]:
        stream, starts, _ = padded_buckets(texts, BUCKETS, max(WIDTHS))
        return {"words": pa.ListArray.from_arrays(pa.array(np.append(starts, len(stream)), pa.int32()), pa.array(stream, pa.int32()))}

    rows = map_texts(docs.where(F.col("doc_id").isin(ids)), ["doc_id"], words, "words array<int>").toArrow().sort_by("doc_id")
    lists = rows.column("words").combine_chunks()
    return (ids, lists.flatten().to_numpy().astype(np.int64), lists.value_lengths().to_numpy().astype(np.int64),
            np.array([classes[i] for i in rows.column("doc_id").to_pylist()], np.float64))


def learn(docs: DataFrame, known: DataFrame) -> tuple[TextClassifier | None, DataFrame]:
    """A classifier learned from the labels ``known``, and those of them that it did not see.

    A part of the labels is kept out of the training in any case.  The
    classifier is None if either class has no text.
    """
    learnable = F.xxhash64("doc_id", F.lit("calibration")) / 2.0 ** 64 + 0.5 >= CALIBRATION_SHARE
    for some in (known.where(learnable), known):  # all of them if too few to set any apart
        ids, words, sizes, classes = _training_words(docs, some)
        if 0 < classes.sum() < len(classes):
            return TextClassifier.train(words, sizes, classes), known.where(~F.col("doc_id").isin(ids))
    return None, known


def judge(docs: DataFrame, classifier: TextClassifier, languages: LanguageModel, keep: list) -> DataFrame:
    """``keep`` columns of ``docs`` with the ``__logit`` and ``__language`` of each whole text, read once and stored."""
    shared = docs.sparkSession.sparkContext.broadcast((classifier, languages))

    def work(texts: list[str]) -> dict[str, Any]:
        classifier, languages = shared.value
        return {"__logit": classifier.logits(texts), "__language": languages.identify(texts)["lang_pred"]}

    return stored(map_texts(docs, keep, work, "__logit double, __language string"), "toxicity-logits")


def thresholds(judged: DataFrame, known: DataFrame, unseen: DataFrame) -> tuple[float, dict[str, float]]:
    """The log-odds cut over all languages and that of each language with enough labels.

    Both come from ``unseen``, the labels that the classifier did not learn from.
    ``judged`` brings ids, logits and languages, so only these meet the labels, not
    the texts.  What comes back are counts by step of the log-odds.
    """
    logit = F.greatest(F.lit(-LOGIT_LIMIT), F.least(F.lit(LOGIT_LIMIT), F.col("__logit")))
    steps = judged.select("doc_id", "__language", F.floor((logit + LOGIT_LIMIT) * LOGIT_STEPS).alias("step"))

    def counts_of(labels: DataFrame) -> dict[str, np.ndarray]:
        counts: dict[str, np.ndarray] = {}
        for language, toxic, step, n in steps.join(labels, "doc_id").groupBy("__language", "toxic", "step").count().collect():
            counts.setdefault(language, np.zeros((2, 2 * LOGIT_LIMIT * LOGIT_STEPS + 1)))[toxic, step] += n
        return counts

    def sizes(counts: dict[str, np.ndarray]) -> np.ndarray:
        return sum(own.sum(axis=1) for own in counts.values()) if counts else np.zeros(2)

    every = counts_of(known)
    counts = held if sizes(held := counts_of(unseen)).all() else every
    # training takes another share of each class; this restores their mix among all labelled texts
    weights = (sizes(every) / sizes(counts))[:, None]
    return best_threshold(sum(counts.values()) * weights), {
        language: best_threshold(own * weights) for language, own in counts.items() if own.sum(axis=1).min() >= LEAST_CALIBRATION_TEXTS}


def score_toxicity(docs: DataFrame, labels: DataFrame, keep: list) -> DataFrame:
    """``keep`` columns of ``docs`` with ``__score`` (0 to 1, toxic from 0.5 on) of each whole text.

    Learned from ``labels`` (``doc_id``, ``toxic``).  ``keep`` has to include
    ``doc_id``.  NULL and empty texts get the score of a text without words.  If
    the labels lack a class, every score is 0.  Every row is returned once; an
    empty table gives none.
    """
    known = known_labels(labels)
    classifier, unseen = learn(docs, known)
    if classifier is None:
        return docs.select(*(quoted(k) if isinstance(k, str) else k for k in keep), F.lit(0.0).alias("__score"))
    judged = judge(docs, classifier, LanguageModel.train(docs, LANGUAGE_ORDER), keep)
    common, own = thresholds(judged, known, unseen)
    cut = reduce(lambda rest, item: F.when(F.col("__language") == item[0], item[1]).otherwise(rest), own.items(), F.lit(common))
    return judged.withColumn("__score", 1 / (1 + F.exp(cut - F.col("__logit")))).drop("__logit", "__language")


def _in_test_fold(doc_id: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision of every document, learned without the held-out fifth of ids."""
    docs, labels = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    scored = score_toxicity(docs, labels.where(~_in_test_fold()), ["doc_id", _in_test_fold().alias("held_out")])
    return scored.select("doc_id", "held_out", F.col("__score").alias("score"), (F.col("__score") >= 0.5).cast("int").alias("predicted"))


def keep_clean(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose whole text is not predicted toxic; columns stay as they are."""
    return score_toxicity(docs, labels.where(~_in_test_fold()), docs.columns).where(F.col("__score") < 0.5).drop("__score")
