"""SentencePiece encoding and decoding, with giant documents encoded in parallel chunks.

A split of a text into pieces is the model's own (byte-pair) encoding exactly
if every two neighbouring pieces are the encoding of their joined text.  So the
encoding is the best path through the lattice of pieces when a step between
neighbours weighs 0 if they pass that test and minus infinity if not: a
max-plus product.  A chunk of a giant document is summed up by its transfer
matrix, from each state at its left border to each state at its right one.
A state is the piece that reaches over the border and how far.  The matrices
are combined associatively along the document, which fixes the state at every
border, and then each chunk finds its own pieces.

Pieces never reach from one word into the next.  A chunk's matrix is therefore
worked out only up to its first word start and from its last one, and the words
between are encoded once and remembered.
"""

from __future__ import annotations

import os
from ast import literal_eval
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from cinepulse.llm.batches import prepare_workers
from cinepulse.sources.tables import load_table
from cinepulse.sources.workspace import stored

MODEL = "piece_bpe_32k.model"
#: Characters per chunk of a giant document; shorter documents are encoded in one go.
CHUNK_CHARS = 32_768
#: Words and pairs of pieces that a worker process remembers.
REMEMBERED = 400_000

SPACE = "▁"  # how the model spells a space
#: The state at a border where a text or word begins or ends: any piece may stand on either side.
OPEN = ("", 0)

State = tuple[str, int]
Matrix = dict[State, list[State]]  # the entries of weight 0; all others are minus infinity


class Encoder:
    """A SentencePiece byte-pair model applied to words, and to parts of words at chunk borders."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        model.normalizer_spec.add_dummy_prefix = False
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self._pieces = {p.piece for p in model.pieces if p.type == p.NORMAL}
        self.longest = max(map(len, self._pieces))
        self._words: dict[str, bytes] = {}
        self._pairs: dict[tuple[str, str], bool] = {}
        self.token_bytes = [bytes([int(p.piece[1:-1], 16)]) if p.type == p.BYTE else
                       p.piece.replace(SPACE, " ").encode() if p.type == p.NORMAL else b"" for p in model.pieces]

    def word(self, word: str) -> bytes:
        """Ids of a word or piece (32-bit little-endian)."""
        ids = self._words.get(word)
        if ids is None:
            ids = np.array(self._model.encode(word), "<i4").tobytes()
            if len(word) <= 40:
                if len(self._words) >= REMEMBERED:
                    self._words.clear()
                self._words[word] = ids
        return ids

    def words(self, text: str) -> bytes:
        """Ids of whole words."""
        first, *rest = text.split(SPACE)
        if "" in rest[:-1]:  # several spaces in a row belong to one word
            return b"".join(map(self.word, _split_words(text)))
        known, word = self._words.get, self.word
        return (word(first) if first else b"") + b"".join([known(w) or word(w) for w in map(SPACE.__add__, rest)])

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of the ids, with the space before the first word."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))

    def _fits(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces are the encoding of their joined text."""
        if not left or (right[0] == SPACE and left[-1] != SPACE):
            return self._own(right)
        pair = left, right
        if pair not in self._pairs:
            if len(self._pairs) >= REMEMBERED:
                self._pairs.clear()
            self._pairs[pair] = self.word(left + right) == self.word(left) + self.word(right) and \
                self._own(left) and self._own(right)
        return self._pairs[pair]

    def _own(self, piece: str) -> bool:
        return len(piece) == 1 or len(self.word(piece)) == 4

    def _pieces_from(self, text: str, start: int) -> Iterator[str]:
        yield text[start]  # characters without a piece become bytes
        for end in range(start + 2, min(start + self.longest, len(text)) + 1):
            if text[start:end] in self._pieces:
                yield text[start:end]

    def border_states(self, text: str, border: int) -> list[State]:
        """Every piece that could end at or reach over ``border``."""
        return [(piece, start + len(piece) - border) for start in range(max(0, border - self.longest), border)
                for piece in self._pieces_from(text, start) if start + len(piece) >= border]

    def _walk(self, text: str, entries: list[tuple[int, str, int]], stop: int) -> dict[int, dict[str, tuple[int, list]]]:
        """Pieces that begin before ``stop`` by where they end, with the entries (a bitset) that lead to them.

        ``entries`` are (position, piece before it, bit).  Each piece also lists
        the pieces that may stand before it.
        """
        ends: dict[int, dict[str, tuple[int, list]]] = {}
        for at, piece, bit in entries:
            before, links = ends.setdefault(at, {}).get(piece, (0, []))
            ends[at][piece] = before | bit, links
        for at in range(min(ends, default=stop), stop):
            if at not in ends:
                continue
            for piece in self._pieces_from(text, at):
                fitting = [(left, bits) for left, (bits, _) in ends[at].items() if self._fits(left, piece)]
                if fitting:
                    reached = 0
                    for _, bits in fitting:
                        reached |= bits
                    known, links = ends.setdefault(at + len(piece), {}).get(piece, (0, []))
                    ends[at + len(piece)][piece] = known | reached, [*links, *((at, left) for left, _ in fitting)]
        return ends

    def transfer(self, text: str, low: int, high: int, last: bool) -> Matrix:
        """Transfer matrix of the chunk ``text[low:high]``, shown with the characters around it."""
        entries = self.border_states(text, low) if low else [OPEN]
        first, final = _word_starts(text, low, high)
        bits = [(low + over, piece, 1 << i) for i, (piece, over) in enumerate(entries)]
        if first is not None:
            # a piece that reaches past the word start can't be
            reached = self._walk(text, [b for b in bits if b[0] <= first], first).get(first, {})
            through = 0
            for some, _ in reached.values():
                through |= some
            bits = [(final, "", through)]
        ends = self._walk(text, bits, high)
        matrix: Matrix = {}
        for end, pieces in ends.items():
            for piece, (some, _) in pieces.items():
                if end >= high and some and (not last or end == high):
                    for i, entry in enumerate(entries):
                        if some >> i & 1:
                            matrix.setdefault(entry, []).append(OPEN if last else (piece, end - high))
        return matrix

    def chunk(self, text: str, low: int, high: int, entry: State, leave: State) -> bytes:
        """Ids of the pieces that begin in the chunk, given the states at its borders."""
        first, final = _word_starts(text, low, high)
        begin, end = low + entry[1], high + leave[1]
        if first is None:
            return self._path(text, begin, entry[0], high, end, leave[0])
        return (self._path(text, begin, entry[0], first, first, "") + self.words(text[first:final])
                + self._path(text, final, "", high, end, leave[0]))

    def _path(self, text: str, begin: int, before: str, stop: int, end: int, goal: str) -> bytes:
        """Ids on the way from ``begin`` to ``end``, where piece ``goal`` (any, if empty) ends."""
        if begin == end:
            return b""
        ends = self._walk(text, [(begin, before, 1)], stop)
        piece, found = goal or next(iter(ends[end])), []
        while end > begin:
            found.append(self.word(piece))
            end, piece = ends[end][piece][1][0]
        return b"".join(reversed(found))


def _split_words(text: str) -> list[str]:
    """``text`` cut before every space that follows another character."""
    cuts = [0, *(i for i in range(1, len(text)) if text[i] == SPACE and text[i - 1] != SPACE), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]


def _word_starts(text: str, low: int, high: int) -> tuple[int | None, int | None]:
    """First and last position in ``[low, high]`` where a word begins, if any."""
    def begins(at: int) -> bool:
        return at == 0 or (text[at:at + 1] == SPACE and text[at - 1] != SPACE)

    first = next((i for i in range(low, high) if begins(i)), None)
    return first, None if first is None else next(i for i in range(high - 1, low - 1, -1) if begins(i))


def combine(left: Matrix, right: Matrix) -> Matrix:
    """Max-plus product of the matrices of two neighbouring stretches."""
    return {entry: found for entry, middles in left.items()
            if (found := sorted({leave for middle in middles for leave in right.get(middle, [])}))}


def border_path(matrices: list[Matrix]) -> list[State]:
    """The state at every border of a document, ends included, given its chunks' matrices in order."""
    upto = list(accumulate(matrices, combine))
    after = list(accumulate(reversed(matrices), lambda right, left: combine(left, right)))[::-1]
    inner = [next(s for s in before[OPEN] if OPEN in rest.get(s, [])) for before, rest in zip(upto, after[1:])]
    return [OPEN, *inner, OPEN]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The process's own encoder for the model at ``path``."""
    return Encoder(path)


def _spelled(text: str) -> str:
    return SPACE + text.replace(" ", SPACE) if text else ""


def _id_lists(ids: list[bytes]) -> pa.ListArray:
    sizes = np.array([len(i) // 4 for i in ids], np.int64)
    values = pa.Array.from_buffers(pa.int32(), int(sizes.sum()), [None, pa.py_buffer(b"".join(ids))])
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), values)


def encode_documents(docs: DataFrame, model: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """SentencePiece ids of every whole text of ``docs``, as the model itself encodes them.

    One row per chunk: ``doc_id``, ``chunk`` (from 0), ``ids`` and ``exact``,
    whether the ids decode to the chunk's characters.  Only documents over
    ``chunk_chars`` have several chunks; they are spread over the cluster.  NULL
    and empty texts have one chunk without ids.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    giant = F.length("text") >= chunk_chars

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                spelled = [_spelled(t) for t in rows.column(1).to_pylist()]
                ids = [own.words(t) for t in spelled]
                exact = [own.decode(np.frombuffer(i, "<i4")) == t.replace(SPACE, " ").encode() for i, t in zip(ids, spelled)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.zeros(len(ids), np.int32)), _id_lists(ids), pa.array(exact)],
                    ["doc_id", "chunk", "ids", "exact"])

    schema = "doc_id long, chunk int, ids array<int>, exact boolean"
    return texts.where(~giant).mapInArrow(whole, schema).union(_encode_giants(texts.where(giant), model, chunk_chars))


def _encode_giants(texts: DataFrame, model: str, chunk_chars: int) -> DataFrame:
    around = encoder(model).longest
    row = "row long, doc_id long, chunk int, last boolean, low int, high int, text string"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                text = _spelled(text)
                made = []
                for chunk, at in enumerate(range(0, len(text), chunk_chars)):
                    end, start = min(at + chunk_chars, len(text)), max(0, at - around)
                    made.append((number, doc_id, chunk, end == len(text), at - start, end - start, text[start:end + around]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(zip(*made), (pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.int32(),
                                                               pa.int32(), pa.string()))],
                    ["row", "doc_id", "chunk", "last", "low", "high", "text"])

    chunks = stored(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(cut, row)
                    .repartition("row", "chunk"), "text-chunks")

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in batches:
            made = [repr(own.transfer(r["text"], r["low"], r["high"], r["last"])) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("chunk"), pa.array(made, pa.string())],
                                             ["row", "chunk", "matrix"])

    def settle(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        states = border_path([literal_eval(m) for m in table.column("matrix").to_pylist()])
        return pa.table({"row": table.column("row"), "chunk": table.column("chunk"),
                         "entry": [s[0] for s in states[:-1]], "entry_over": pa.array([s[1] for s in states[:-1]], pa.int32()),
                         "leave": [s[0] for s in states[1:]], "leave_over": pa.array([s[1] for s in states[1:]], pa.int32())})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in batches:
            ids, exact = [], []
            for r in batch.to_pylist():
                ids.append(own.chunk(r["text"], r["low"], r["high"], (r["entry"], r["entry_over"]), (r["leave"], r["leave_over"])))
                covered = r["text"][r["low"] + r["entry_over"]:r["high"] + r["leave_over"]].replace(SPACE, " ")
                exact.append(own.decode(np.frombuffer(ids[-1], "<i4")) == covered.encode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("chunk"), _id_lists(ids), pa.array(exact, pa.bool_())],
                                             ["doc_id", "chunk", "ids", "exact"])

    matrices = chunks.mapInArrow(sum_up, "row long, chunk int, matrix string")
    states = matrices.groupBy("row").applyInArrow(
        settle, "row long, chunk int, entry string, entry_over int, leave string, leave_over int")
    return chunks.join(states, ["row", "chunk"]).mapInArrow(encode, "doc_id long, chunk int, ids array<int>, exact boolean")


def decode_documents(pieces: DataFrame, model: str) -> DataFrame:
    """Text of stored ids, as ``encode_documents`` returns them.

    One row per row of ``pieces``: ``doc_id``, ``chunk`` and ``text``.  Every chunk is
    decoded on its own; a document's text is that of its chunks in order.  NULL and
    empty id lists give an empty text, an empty table an empty one.  The character
    that spells a space in the model comes back as a space.
    """
    prepare_workers(pieces.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in batches:
            texts = []
            for row in range(batch.num_rows):
                ids = batch.column(2)[row].values
                text = own.decode(ids.to_numpy()).decode("utf-8", "replace") if ids is not None and len(ids) else ""
                # the model puts a space before every text
                texts.append(text[1:] if batch.column(1)[row].as_py() == 0 else text)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["doc_id", "chunk", "text"])

    return pieces.select("doc_id", "chunk", "ids").mapInArrow(decode, "doc_id long, chunk int, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    return encode_documents(load_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
