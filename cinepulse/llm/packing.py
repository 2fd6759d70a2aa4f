"""Packing of tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a rest.  Pieces
are packed by online best fit over a bounded number of open sequences: a bitset
marks which amounts of free space occur among them, a piece goes to the open
sequence it fills best, and when too many are open the fullest closes first.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinepulse.llm.batches import prepare_workers, text_groups
from cinepulse.llm.tokenizing import tokenizer_file, word_tokens
from cinepulse.sources.tables import load_table

TOKENIZER = "word_bpe_49k.json"
#: Id appended to every document.
END_ID = 0
#: Most tokens of a sequence.
CAPACITY = 2048
#: Sequences that a packing task keeps open at once.
OPEN_SEQUENCES = 16_384
#: UTF-8 bytes of text per packing task.  A token takes over two bytes of prose,
#: so a task seldom fills more sequences than it may keep open.
TASK_BYTES = 40_000_000


class OpenSequences:
    """A bounded set of partly filled sequences, found by their free space."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self._free = 0  # bit f is set if a sequence with f free tokens is open
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._count = self._next = 0

    def place(self, length: int) -> tuple[int, int]:
        """Number of the sequence that takes the piece, and the piece's offset in it."""
        fitting = self._free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self._next
            self._next += 1
        left = space - length
        if left:
            if self._count == self.most:
                self._take((self._free & -self._free).bit_length() - 1)  # closes the fullest
            self._open[left].append(sequence)
            self._free |= 1 << left
            self._count += 1
        return sequence, self.capacity - space

    def _take(self, space: int) -> int:
        sequence = self._open[space].pop()
        self._count -= 1
        if not self._open[space]:
            self._free ^= 1 << space
        return sequence


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 with_ids: bool = True) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every whole text of ``docs`` with ``end_id`` appended.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length``, ``ids_crc32``, and ``ids`` unless left out.  NULL
    texts are empty; every document has at least one piece.
    """
    prepare_workers(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(tokenizer)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, last in text_groups(texts):
                rows, pieces, parts = [], [], []
                for row in range(first, last):
                    ids = words.encode(texts[row]) + end
                    for piece, at in enumerate(range(0, len(ids), step)):
                        rows.append(row)
                        pieces.append(piece)
                        parts.append(ids[at:at + step])
                number, sizes = np.array(pieces, np.int32), np.array([len(p) // 4 for p in parts], np.int64)
                columns = {"doc_id": batch.column(0).take(pa.array(rows)), "piece": pa.array(number),
                           "start": pa.array(number.astype(np.int64) * capacity), "length": pa.array(sizes),
                           "ids_crc32": pa.array([zlib.crc32(p) for p in parts], pa.int64())}
                if with_ids:
                    values = pa.Array.from_buffers(pa.int32(), int(sizes.sum()), [None, pa.py_buffer(b"".join(parts))])
                    offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
                    columns["ids"] = pa.ListArray.from_arrays(offsets, values)
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, tasks: int, capacity: int = CAPACITY,
                open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each is packed into and its ``offset`` there.

    Pieces are dealt over ``tasks`` by a hash and arrive longest first, so that
    short ones fill what long ones leave.  Offsets of a sequence have no gaps.
    """
    prepare_workers(pieces.sparkSession)
    dealt = (pieces.repartition(tasks, F.xxhash64("doc_id", "piece", "ids_crc32"))
             .sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, first = OpenSequences(capacity, open_sequences), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [sequences.place(length) for length in batch.column("length").to_pylist()]
            numbers, offsets = np.array(placed, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers + first), pa.array(offsets)],
                                             [*batch.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return dealt.mapInArrow(pack, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, with_ids: bool = True) -> DataFrame:
    """Tokenize every whole text of ``docs`` and pack all of them; see ``token_pieces`` and ``pack_pieces``."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return pack_pieces(token_pieces(docs, tokenizer, with_ids=with_ids), max(1, math.ceil(size / TASK_BYTES)))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document goes, with a checksum of its ids."""
    return pack_documents(load_table(spark, data_dir, "documents"), tokenizer_file(TOKENIZER), with_ids=False)
