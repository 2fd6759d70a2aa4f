"""Language identification by prediction by partial matching (PPM).

One byte context tree per language holds how often each byte followed each
context of up to ``order`` bytes.  A text's code length under a language is the
sum over its bytes of -log2 p, where p comes from the longest context in which
the language has seen the byte, after paying the escape probability of every
longer context it knows (escape method C, statistics frozen after training).
The language with the shortest code wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cinepulse.llm.batches import map_texts
from cinepulse.sources.tables import load_table

#: Label of texts without any letter.
UNDETERMINED = "und"
#: Labelled documents per language that the trees learn from.
TRAIN_DOCS_PER_LANGUAGE = 300
#: Longest context, in bytes.
ORDER = 3
#: Bytes scored at once.
BLOCK_BYTES = 1_000_000
#: Bits per byte at which a language codes a text no better than raw bytes.
RAW_BITS = 8.0

_SEPARATOR = b"\xff"  # never part of UTF-8


def _joined_bytes(texts: list[str]) -> np.ndarray:
    """Lower-cased UTF-8 bytes of the texts, each followed by a separator."""
    lowered = [t.lower().encode("utf-8", "replace") for t in texts]
    return np.frombuffer(_SEPARATOR.join([*lowered, b""]), np.uint8)


@dataclass
class ContextTrees:
    """The context trees of all languages merged into one, with a column per language.

    Node 0 is dead, node 1 the root; ``child[node, symbol]`` is the node of the
    string one byte longer, or 0 if no language saw it.  ``bits[node]`` is the
    full code length of the node's last byte after its other bytes, and
    ``escape[node]`` the cost of leaving the node as a context (0 for a
    language that does not know it).
    """

    languages: list[str]
    order: int
    alphabet: np.ndarray  # byte -> symbol, 0 for bytes never seen
    child: np.ndarray
    bits: np.ndarray
    escape: np.ndarray

    @classmethod
    def fit(cls, texts: dict[str, list[str]], order: int = ORDER) -> ContextTrees:
        languages = sorted(texts)
        raw = [_joined_bytes(texts[lang]) for lang in languages]
        seen = np.isin(np.arange(256), np.concatenate([*raw, np.zeros(0, np.uint8)]))
        seen[_SEPARATOR[0]] = False
        alphabet = np.where(seen, np.cumsum(seen), 0).astype(np.int32)
        size, width = int(seen.sum()) + 1, len(languages)
        streams = [alphabet[r].astype(np.int64) for r in raw]
        at = [np.ones(len(s), np.int64) for s in streams]  # node of the string that ends at each byte
        child = np.zeros((2, size), np.int32)
        bits = np.full((2, width), RAW_BITS)
        escape = np.zeros((2, width))
        shorter = np.zeros(2, np.int64)  # node of the same string without its oldest byte
        for depth in range(1, order + 2):
            keys = []
            for stream, nodes in zip(streams, at):
                context = nodes if depth == 1 else np.concatenate(([0], nodes[:-1]))
                keys.append(np.where((context > 0) & (stream > 0), context * size + stream, 0))
            grams = np.unique(np.concatenate([*keys, np.zeros(1, np.int64)]))[1:]
            counts = np.zeros((len(grams), width))
            base, at = len(bits), []
            for i, key in enumerate(keys):
                place = np.searchsorted(grams, key)
                counts[:, i] = np.bincount(place[key > 0], minlength=len(grams))
                at.append(np.where(key > 0, place + base, 0))
            context, symbol = np.divmod(grams, size)
            child[context, symbol] = np.arange(base, base + len(grams))
            followed, distinct = np.zeros((2, base, width))
            np.add.at(followed, context, counts)
            np.add.at(distinct, context, counts > 0)
            total = np.maximum(followed + distinct, 1)
            leave = np.where(distinct > 0, -np.log2(np.maximum(distinct, 1) / total), 0)
            suffix = np.ones(len(grams), np.int64) if depth == 1 else child[shorter[context], symbol].astype(np.int64)
            own = np.log2(total[context]) - np.log2(np.maximum(counts, 1))
            bits = np.concatenate([bits, np.where(counts > 0, own, bits[suffix] + leave[context])])
            escape = np.concatenate([escape + leave, np.zeros((len(grams), width))])
            shorter = np.concatenate([shorter, suffix])
            if depth <= order:
                child = np.concatenate([child, np.zeros((len(grams), size), np.int32)])
        return cls(languages, order, alphabet, child, bits.astype(np.float32), escape.astype(np.float32))

    def _block_bits(self, symbols: np.ndarray) -> np.ndarray:
        """Code length of every byte of a block under every language."""
        at = np.ones(len(symbols), np.int32)
        longest = at
        levels = []
        for depth in range(1, self.order + 2):
            context = at if depth == 1 else np.concatenate((np.zeros(1, np.int32), at[:-1]))
            at = self.child[context, symbols]
            longest = np.where(at > 0, at, longest)
            levels.append((context, at))
        out = self.bits[longest]
        for context, node in levels:
            left = np.flatnonzero((context > 0) & (node == 0))
            out[left] += self.escape[context[left]]
        return out

    def code_lengths(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits of each text under each language, and each text's bytes."""
        raw = _joined_bytes(texts)
        ends = np.flatnonzero(raw == _SEPARATOR[0])
        starts = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
        total = np.zeros((len(texts), len(self.languages)))
        for begin in range(0, len(raw), BLOCK_BYTES):
            stop = min(begin + BLOCK_BYTES, len(raw))
            before = min(self.order, begin)
            block = raw[begin - before:stop]
            bits = self._block_bits(self.alphabet[block])
            bits[block == _SEPARATOR[0]] = 0
            bits[:before] = 0
            first, last = np.searchsorted(ends, begin), np.searchsorted(starts, stop)
            cuts = np.maximum(starts[first:last] - begin, 0) + before
            total[first:last] += np.add.reduceat(bits, cuts, axis=0, dtype=np.float64)
        return total, ends - starts


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def sampled_ids(labelled: DataFrame, label: str, most: int) -> list[int]:
    """Up to ``most`` ids of ``labelled`` for each value of column ``label``, picked by a hash of ``doc_id``.

    A label's hashes are spread evenly, so those below twice the wanted share of
    its rows hold the lowest ``most``: only these few are ranked, however many
    rows a label has.  Neither column may be NULL.
    """
    ids = labelled.select(F.col(label).alias("label"), "doc_id", F.xxhash64("doc_id").alias("mark"))
    sizes = ids.groupBy("label").agg(F.count(F.lit(1)).alias("size"))  # a row per label value
    low = ids.join(F.broadcast(sizes), "label").where(F.col("mark") / 2.0 ** 64 + 0.5 <= 2.0 * most / F.col("size"))
    picked = (low.select("label", "doc_id", "mark").distinct()
              .withColumn("place", F.expr("row_number() OVER (PARTITION BY label ORDER BY mark, doc_id)"))
              .where(F.col("place") <= most).select("doc_id").distinct().collect())
    return [r["doc_id"] for r in picked]


def labelled_rows(docs: DataFrame, label: str, most: int) -> list[Row]:
    """Up to ``most`` rows (label, doc_id, text) for each value of column ``label``.

    Only the ids take part in the choice, so the texts of the other rows are
    never shuffled.  Rows without label, id or text are left out.
    """
    known = docs.where(docs[label].isNotNull() & docs["doc_id"].isNotNull() & docs["text"].isNotNull())
    return (known.where(F.col("doc_id").isin(sampled_ids(known, label, most)))
            .groupBy(F.col(label).alias("label"), "doc_id").agg(F.min("text").alias("text"))
            .orderBy("doc_id", "label").collect())


def labelled_texts(docs: DataFrame, label: str, most: int) -> dict:
    """The texts of ``labelled_rows`` by label."""
    texts: dict = {}
    for row in labelled_rows(docs, label, most):
        texts.setdefault(row["label"], []).append(row["text"])
    return texts


class LanguageModel:
    """Context trees with the decision rule of the module."""

    def __init__(self, trees: ContextTrees):
        self.trees = trees

    @classmethod
    def train(cls, docs: DataFrame, order: int = ORDER,
              docs_per_language: int = TRAIN_DOCS_PER_LANGUAGE) -> LanguageModel:
        """Learn from columns ``text`` and ``lang`` of ``docs``, a bounded number of texts per language."""
        return cls(ContextTrees.fit(labelled_texts(docs, "lang", docs_per_language), order))

    def identify(self, texts: list[str]) -> dict[str, list]:
        """Language, its posterior probability and its bits per byte for each text.

        Texts without a letter, and all texts if no language was learned, are
        ``und`` with score 0.
        """
        if not self.trees.languages:
            return {"lang_pred": [UNDETERMINED] * len(texts), "score": [0.0] * len(texts),
                    "bits_per_byte": [0.0] * len(texts)}
        bits, size = self.trees.code_lengths(texts)
        best = bits.argmin(axis=1)
        least = bits[np.arange(len(texts)), best]
        score = 1 / np.exp2(least[:, None] - bits).sum(axis=1)
        known = np.array([has_letter(t) for t in texts], bool)
        return {"lang_pred": [self.trees.languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
                "score": np.where(known, score, 0.0),
                "bits_per_byte": np.where(known, least / np.maximum(size, 1), 0.0)}


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list) -> DataFrame:
    """``keep`` columns of ``docs`` with ``lang_pred``, ``score`` and ``bits_per_byte`` of each whole text.

    NULL and empty texts, and texts without a letter, are ``und``; every row is
    returned once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, keep, lambda texts: shared.value.identify(texts),
                     "lang_pred string, score double, bits_per_byte double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned without the held-out quarter of ids."""
    docs = load_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = LanguageModel.train(docs.where(~held_out))
    return identify_languages(docs, model, [F.col("doc_id"), held_out.alias("held_out")])


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is written in a language learned from its ``lang`` column.

    Texts without a letter go, and so do texts that the best language codes no
    shorter than raw bytes.  Columns stay as they are.
    """
    model = LanguageModel.train(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def readable(texts: list[str]) -> dict[str, list]:
        found = shared.value.identify(texts)
        return {"__keep": [lang != UNDETERMINED and bits < RAW_BITS
                           for lang, bits in zip(found["lang_pred"], found["bits_per_byte"])]}

    return map_texts(docs, docs.columns, readable, "`__keep` boolean").where("`__keep`").drop("__keep")
