"""Which tokens of two tokenizers stand for the same stretches of text, and how often corpus-wide.

Both tokenizers cut the same bytes.  Where tokens of both end, the text falls
into groups; tokens in the same group are linked.  The common ends are found by
divide and conquer: one near the middle by bisection, then both halves, until
an interval has none inside.  All texts of a batch are halved together, so the
steps run as array operations.

The corpus-wide document count of each pair of ids, with its rank among the
pairs of its first id, can steer the transfer of embeddings or vocabularies.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinepulse.llm.batches import prepare_workers, text_groups
from cinepulse.llm.sentencepieces import SPACE, encoder
from cinepulse.llm.tokenizing import token_bytes, tokenizer_file, word_tokens
from cinepulse.sources.tables import load_table
from cinepulse.sources.workspace import stored

BYTE_TOKENIZER, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Pairs of ids whose counts every task holds, the most frequent ones; the others are joined.
KNOWN_PAIRS = 4_000_000
#: Links of a group above which they are counted by distinct ids instead of one by one.
MANY_LINKS = 1 << 20

#: A column of sorted longs is stored as differences.
FILE_OPTIONS = {"parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary#pairs.list.element": "false"}


def shared_ends(first: np.ndarray, second: np.ndarray, begin: tuple, end: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Where the values that both rising arrays hold stand in each, by divide and conquer.

    ``begin`` and ``end`` are places of values known to be shared, in both
    arrays: the borders of the intervals to search.  Only those borders and
    what is found between them are returned, without the first of each.
    """
    low, high = np.stack(begin), np.stack(end)
    done = []
    while low.size:
        open_ = ((high - low) > 1).all(axis=0)
        done.append(high[:, ~open_])
        low, high = low[:, open_], high[:, open_]
        middle = (low[0] + high[0]) // 2
        found = _nearest_shared(first, second, middle, up=True)
        above = np.flatnonzero(found[0] == high[0])
        found[:, above] = _nearest_shared(first, second, middle[above] - 1, up=False)
        inside = found[0] > low[0]
        done.append(high[:, ~inside])
        low, high, found = low[:, inside], high[:, inside], found[:, inside]
        low, high = np.stack([low, found], axis=2).reshape(2, -1), np.stack([found, high], axis=2).reshape(2, -1)
    places = np.concatenate(done, axis=1) if done else np.zeros((2, 0), np.int64)
    places.sort(axis=1)
    return places[0], places[1]


def _nearest_shared(first: np.ndarray, second: np.ndarray, start: np.ndarray, up: bool) -> np.ndarray:
    """The next shared value from each place of ``first`` on, upwards or downwards, by bisecting the arrays in turn."""
    side, back = ("left", 0) if up else ("right", 1)
    places = np.stack([start, np.searchsorted(second, first[start], side) - back])
    apart = np.flatnonzero(first[places[0]] != second[places[1]])
    while apart.size:
        places[0, apart] = np.searchsorted(first, second[places[1, apart]], side) - back
        places[1, apart] = np.searchsorted(second, first[places[0, apart]], side) - back
        apart = apart[first[places[0, apart]] != second[places[1, apart]]]
    return places


class Vocabularies:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, tokenizer: str, model: str):
        self._words, self._pieces = word_tokens(tokenizer), encoder(model)
        self.bytes = token_bytes(tokenizer), self._pieces.token_bytes
        self.lengths = [np.array([*map(len, own)], np.int64) for own in self.bytes]
        #: how ids are written in a group: followed by a comma, by what ends the list, or by nothing
        self.written = [np.array([[b"%d%s" % (i, mark) for i in range(len(own))] for mark in (b",", end, b"")], "S8").view("<u8")
                        for own, end in zip(self.bytes, (b"|", b";"))]
        self.written_lengths = [np.array([[len(b"%d" % i) + more for i in range(len(own))] for more in (1, 1, 0)], np.int64)
                                for own in self.bytes]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``text`` after a space in both; none if a tokenizer loses or changes any of its bytes."""
        if text:
            ids = (np.frombuffer(self._words.encode_plain(" " + text), "<u4"),
                   np.frombuffer(self._pieces.words(SPACE + text.replace(" ", SPACE)), "<u4"))
            whole = b" " + text.encode()
            if all(b"".join(map(own.__getitem__, i.tolist())) == whole for own, i in zip(self.bytes, ids)):
                return ids
        return np.zeros(0, np.uint32), np.zeros(0, np.uint32)


@lru_cache(maxsize=2)
def vocabularies(tokenizer: str, model: str) -> Vocabularies:
    """The process's own pair of tokenizers."""
    return Vocabularies(tokenizer, model)


def _repeated(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of ``sizes`` in turn."""
    return np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)


@dataclass
class Alignment:
    """The tokens of some texts in both tokenizers and the groups they form."""

    own: Vocabularies
    ids: list[np.ndarray]  # of all texts in turn, by tokenizer
    counts: list[np.ndarray]  # tokens of each text, by tokenizer

    @classmethod
    def of(cls, own: Vocabularies, texts: list[str]) -> Alignment:
        encoded = [own.encode(t) for t in texts]
        return cls(own, [np.concatenate([e[side] for e in encoded]).astype(np.int64) for side in (0, 1)],
                   [np.array([len(e[side]) for e in encoded], np.int64) for side in (0, 1)])

    @cached_property
    def ends(self) -> list[np.ndarray]:
        """The number of tokens up to the end of each group, by tokenizer."""
        places = [np.concatenate(([0], np.cumsum(lengths[ids]))) for lengths, ids in zip(self.own.lengths, self.ids)]
        last = [np.cumsum(c) for c in self.counts]
        used = self.counts[0] > 0
        return [*shared_ends(*places, [(e - c)[used] for e, c in zip(last, self.counts)], [e[used] for e in last])]

    @cached_property
    def sizes(self) -> list[np.ndarray]:
        """Tokens of each group, by tokenizer."""
        return [np.diff(e, prepend=0) for e in self.ends]

    @cached_property
    def groups(self) -> np.ndarray:
        """Groups of each text."""
        return np.diff(np.searchsorted(self.ends[0], np.cumsum(self.counts[0]), "right"), prepend=0)

    def written(self) -> list[bytes]:
        """The groups of each text, such as ``1,2|7;3|8,9``."""
        before = [e - s for e, s in zip(self.ends, self.sizes)]
        total = int(sum(len(i) for i in self.ids))
        codes, lengths = np.zeros(total, "<u8"), np.zeros(total, np.int64)
        for side in (0, 1):
            mark = np.zeros(len(self.ids[side]), np.int64)
            mark[self.ends[side] - 1] = 1
            if side:
                mark[(np.cumsum(self.counts[1]) - 1)[self.counts[1] > 0]] = 2
            # the tokens of the other tokenizer that come first: of earlier groups, and of the same one
            place = np.arange(len(mark)) + np.repeat(self.ends[0] if side else before[1], self.sizes[side])
            codes[place] = self.own.written[side][mark, self.ids[side]]
            lengths[place] = self.own.written_lengths[side][mark, self.ids[side]]
        letters = codes.view(np.uint8)
        joined = memoryview(letters[letters != 0])
        until = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(self.counts[0] + self.counts[1])))]
        return [joined[a:b] for a, b in zip(until[:-1].tolist(), until[1:].tolist())]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of links of each text, and of its distinct pairs; then those pairs in order, and the links of each.

        A pair is the first id times the size of the second vocabulary plus the second id.
        """
        many = self.sizes[0] * self.sizes[1] > MANY_LINKS
        span = len(self.own.bytes[0]) * len(self.own.bytes[1])
        text = np.repeat(np.arange(len(self.groups)), self.groups)
        each = np.repeat(np.where(many, 0, self.sizes[1]), self.sizes[0])  # links of each token of the first tokenizer
        start = np.repeat(self.ends[1] - self.sizes[1], self.sizes[0])
        partner = self.ids[1][np.repeat(start, each) + _repeated(each)]
        owner = np.repeat(text, self.sizes[0]) * span + self.ids[0] * len(self.own.bytes[1])
        keys, times = np.unique(np.repeat(owner, each) + partner, return_counts=True)
        for group in np.flatnonzero(many):
            (a, a_times), (b, b_times) = (np.unique(ids[e[group] - s[group]:e[group]], return_counts=True)
                                          for ids, e, s in zip(self.ids, self.ends, self.sizes))
            own = text[group] * span + (a[:, None] * len(self.own.bytes[1]) + b).ravel()
            keys, place = np.unique(np.concatenate([keys, own]), return_inverse=True)
            times = np.bincount(place, np.concatenate([times, np.outer(a_times, b_times).ravel()])).astype(np.int64)
        cuts = np.searchsorted(keys, np.arange(len(self.groups) + 1) * span)
        total = np.diff(np.concatenate(([0], np.cumsum(times)))[cuts])
        return total, np.diff(cuts), keys % span, times


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(values))


def _map_alignments(docs: DataFrame, tokenizer: str, model: str, columns: Callable[[Alignment], dict], schema: str) -> DataFrame:
    """``doc_id`` and the ``columns`` of each text's alignment."""
    prepare_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabularies(tokenizer, model)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in text_groups(texts):
                made = columns(Alignment.of(own, texts[start:end]))
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0).slice(start, end - start), **made})

    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit(""))).mapInArrow(
        run, f"doc_id long, {schema}")


def align_documents(docs: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """Ids of every whole text of ``docs`` in both tokenizers, and how many of them form each group.

    ``tokenizer`` is a byte-level vocabulary, ``model`` a SentencePiece one; both
    read the text after a space.  Columns: ``doc_id``, ``a_ids``, ``b_ids``,
    ``a_sizes`` and ``b_sizes``, the tokens of each group in order.  The lists are
    empty if the text is NULL or empty, or if a tokenizer does not keep its bytes.
    Every row gives one, and an empty table none.
    """
    def columns(found: Alignment) -> dict:
        lists = {}
        for side, name in enumerate("ab"):
            lists[f"{name}_ids"] = _lists(found.counts[side], found.ids[side].astype(np.int32))
        for side, name in enumerate("ab"):
            lists[f"{name}_sizes"] = _lists(found.groups, found.sizes[side].astype(np.int32))
        return lists

    return _map_alignments(docs, tokenizer, model, columns,
                           "a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>")


def linked_pairs(docs: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """Size and checksum of each text's alignment, with its distinct pairs of linked ids.

    Columns: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``groups_sha256`` (of the groups written as ``a1,a2|b1;a3|b2``, empty without
    tokens), ``pairs``, ``times`` (the links of each pair) and ``row``, a number
    of its own.
    """
    def columns(found: Alignment) -> dict:
        total, distinct, pairs, times = found.links()
        return {"n_a": found.counts[0], "n_b": found.counts[1],
                "n_groups": found.groups, "n_links": total,
                "groups_sha256": [hashlib.sha256(w).hexdigest() if len(w) else "" for w in found.written()],
                "pairs": _lists(distinct, pairs), "times": _lists(distinct, times.astype(np.int32))}

    return _map_alignments(
        docs, tokenizer, model, columns, "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "pairs array<long>, times array<int>").withColumn("row", F.monotonically_increasing_id())


def pair_counts(linked: DataFrame, second_vocabulary: int) -> DataFrame:
    """For each ``pair`` of ``linked_pairs``, the documents ``n`` with it and whether its first id has no pair with more."""
    counts = linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    first = F.floor(F.col("pair") / second_vocabulary)
    most = counts.groupBy(first.alias("a")).agg(F.max("n").alias("most"))  # a row per id of the vocabulary
    return counts.join(F.broadcast(most), first == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _frequent(counts: DataFrame, most: int) -> tuple[int, bool]:
    """The least power of two that at most ``most`` pairs reach in ``n``, and whether all pairs do."""
    sizes = dict(counts.groupBy((F.length(F.bin("n")) - 1).alias("power")).count().collect())
    least = 0
    while sum(size for power, size in sizes.items() if power >= least) > most:
        least += 1
    return 2 ** least, all(power >= least for power in sizes)


def count_links(linked: DataFrame, counts: DataFrame, known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """``linked`` with the corpus-wide counts of each text's links, in place of its pairs.

    ``n_best`` are the links whose pair no other pair of its first id exceeds,
    ``count_sum`` adds up the counts over all links.  The ``known_pairs`` most
    frequent pairs, which make up nearly all links, are looked up in every task;
    the others meet their counts in a join.
    """
    least, all_known = _frequent(counts, known_pairs)
    known = counts.where(F.col("n") >= least).toArrow()
    order = np.argsort(known.column("pair").to_numpy())
    shared = linked.sparkSession.sparkContext.broadcast([known.column(c).to_numpy()[order] for c in ("pair", "n", "best")])
    kept = [f for f in linked.schema.fields if f.name not in ("pairs", "times")]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in batches:
            lists, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            asked, cuts = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            place = np.minimum(np.searchsorted(pairs, asked), max(len(pairs) - 1, 0))
            found = pairs[place] == asked if len(pairs) else np.zeros(len(asked), bool)
            place = place[found]

            def by_row(values: np.ndarray) -> np.ndarray:
                full = np.zeros(len(asked) + 1, np.int64)
                full[1:][found] = values
                return np.diff(np.cumsum(full)[cuts])

            rest = np.flatnonzero(~found)
            rests = np.diff(np.searchsorted(rest, cuts))
            yield pa.RecordBatch.from_pydict({
                **{f.name: batch.column(f.name) for f in kept}, "n_best": by_row(times[found] * best[place]),
                "count_sum": by_row(times[found] * n[place]),
                "pairs": _lists(rests, asked[rest]), "times": _lists(rests, times[rest])})

    sums = "n_best long, count_sum long"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    looked_up = linked.mapInArrow(look_up, f"{columns}, {sums}, pairs array<long>, times array<int>")
    if all_known:
        return looked_up.drop("pairs", "times")
    looked_up = stored(looked_up, "token-links")
    rare = (looked_up.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .select("row", "link.*").join(counts.where(F.col("n") < least), F.col("pairs") == F.col("pair"))
            .groupBy("row").agg(F.sum(F.col("times") * F.col("best").cast("int")).alias("rare_best"),
                                F.sum(F.col("times") * F.col("n")).alias("rare_sum")))
    return (looked_up.join(rare, "row", "left")
            .withColumn("n_best", F.col("n_best") + F.coalesce("rare_best", F.lit(0)))
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("rare_sum", F.lit(0)))
            .drop("pairs", "times", "rare_best", "rare_sum"))


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token groups and links of every document, with the corpus-wide counts of its links."""
    tokenizer, model = tokenizer_file(BYTE_TOKENIZER), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    linked = stored(linked_pairs(load_table(spark, data_dir, "documents"), tokenizer, model), "aligned-documents", FILE_OPTIONS)
    counts = stored(pair_counts(linked, len(vocabularies(tokenizer, model).bytes[1])), "pair-counts")
    return count_links(linked, counts).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
