"""Documents as token ids in Parquet files made for selective reads.

Each document is one row: its id, its place in the corpus and a list column of
its ids.  Files are in ascending ``doc_id`` order and row groups are small, so
a reader of a few documents or of a token range skips the rest by file
statistics and page indexes, and a reader of the metadata never touches the
ids.  The ids are dictionary-encoded, the rising columns delta-encoded.
"""

from __future__ import annotations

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
from cinepulse.sources.workspace import run_folder

TOKENIZER = "byte_bpe_50k.json"
#: Id appended to every document.
END_ID = 2

#: Format version 2 brings delta encoding; ids keep a dictionary, whose size is bounded by the vocabulary.
FILE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.dictionary.page.size": str(1 << 20),
    **{f"parquet.enable.dictionary#{name}": "false" for name in ("doc_id", "part", "part_start", "n_tokens")},
    "compression": "lz4_raw",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the ids of every whole text of ``docs``, each with ``end_id`` appended, to ``path``.

    Rows are in ascending ``doc_id`` order (NULL first; equal ids by text) over
    the files, whose ``part`` numbers rise with it.  ``part_start`` counts the
    ids before the document within its part.  NULL texts are empty.
    """
    prepare_workers(docs.sparkSession)
    ordered = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, before = word_tokens(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, stop in text_groups(texts):
                ids = [words.encode(t) + end for t in texts[start:stop]]
                sizes = np.array([len(i) // 4 for i in ids], np.int64)
                ends = np.cumsum(sizes)
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                offsets = pa.array(np.concatenate(([0], ends)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), pa.array(np.full(len(ids), part, np.int32)),
                     pa.array(before + ends - sizes), pa.array(sizes), pa.ListArray.from_arrays(offsets, values)],
                    ["doc_id", "part", "part_start", "n_tokens", "ids"])
                before += int(ends[-1])

    (ordered.mapInArrow(encode, "doc_id long, part int, part_start long, n_tokens long, ids array<int>")
     .write.options(**FILE_OPTIONS).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents written to ``path`` with ``start``, the number of ids before each in the whole corpus.

    Columns: ``doc_id``, ``start``, ``n_tokens``, ``ids``.  Only the selected
    ones are read.
    """
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # one row per written part
    bases = sizes.select("part", F.expr("sum(size) OVER (ORDER BY part) - size").alias("base"))
    return (rows.join(F.broadcast(bases), "part")
            .select("doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids"))


def ids_checksum(rows: DataFrame, ids: str = "ids") -> DataFrame:
    """``rows`` with list column ``ids`` replaced by ``ids_crc32``, over its little-endian 32-bit integers."""
    kept = [f for f in rows.schema.fields if f.name != ids]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(kept))
            values = lists.values.to_numpy().astype("<u4", copy=False)
            cuts = lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b].data) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())],
                                             [*(f.name for f in kept), "ids_crc32"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "ids_crc32 long"])
    return rows.select(*(f.name for f in kept), ids).mapInArrow(digest, schema)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, then describe each document's ids as read back from them."""
    path = run_folder(spark, "token-files")
    write_token_files(load_table(spark, data_dir, "documents"), path, tokenizer_file(TOKENIZER))
    return ids_checksum(read_token_files(spark, path))
