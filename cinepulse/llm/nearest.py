"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: signs after rotations learned so that the signs
lose little (iterative quantization).  A code is indexed under each of its
16-bit substrings.  By the pigeonhole principle a code within Hamming radius r
of a query agrees with it in one of m substrings up to r // m bits, so probing
the buckets that near in every substring retrieves every code within r.  Those
are ranked by their exact distance on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinepulse.llm.batches import prepare_workers
from cinepulse.sources.tables import load_table
from cinepulse.sources.workspace import run_folder, stored

#: Vectors that the rotations and the search radius are learned from.
SAMPLE_VECTORS = 20_000
#: Bits of a code, in substrings of 16.
CODE_BITS = 128
SUBSTRING_BITS = 16
#: Share of the sample's true neighbours that the search radius must cover.
COVERED_NEIGHBOURS = 0.97
#: Queries held by every task at once, and vectors indexed at once by a task.
QUERY_BLOCK, INDEX_BLOCK = 20_000, 50_000


@lru_cache(maxsize=SUBSTRING_BITS + 1)
def _masks(most: int) -> np.ndarray:
    """All substrings with at most ``most`` bits set."""
    every = np.arange(1 << SUBSTRING_BITS, dtype=np.uint16)
    return every[np.bitwise_count(every) <= most]


@dataclass
class Encoder:
    """Binary codes of vectors, and the Hamming radius to search."""

    mean: np.ndarray
    rotations: np.ndarray  # dimension x CODE_BITS
    radius: int = 0

    @classmethod
    def fit(cls, sample: np.ndarray, neighbours: int, rounds: int = 30, seed: int = 5) -> Encoder:
        rng = np.random.default_rng(seed)
        mean, size = sample.mean(axis=0), sample.shape[1]
        centred, turns = sample - mean, []
        for _ in range(-(-CODE_BITS // size)):
            turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
            for _ in range(rounds):  # the rotation that brings the vectors closest to their signs
                u, _, v = np.linalg.svd(centred.T @ np.where(centred @ turn >= 0, 1.0, -1.0))
                turn = u @ v
            turns.append(turn)
        encoder = cls(mean, np.concatenate(turns, axis=1)[:, :CODE_BITS])
        codes, apart = encoder.encode(sample), []
        for i in rng.permutation(len(sample))[:300]:
            distance = ((sample - sample[i]) ** 2).sum(axis=1)
            near = np.argsort(distance, kind="stable")[:neighbours + 1]
            apart.append(np.bitwise_count(codes[near] ^ codes[i]).sum(axis=1))
        encoder.radius = int(np.quantile(np.concatenate(apart), COVERED_NEIGHBOURS)) if apart else 0
        return encoder

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of 16-bit substrings per vector."""
        return np.packbits((vectors - self.mean) @ self.rotations >= 0, axis=1).view(np.uint16)


class MultiIndex:
    """Codes of a block of vectors, indexed by every substring."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, encoder: Encoder):
        self.ids, self.vectors, self.radius = ids, vectors, encoder.radius
        self.codes = encoder.encode(vectors)
        self.order = np.argsort(self.codes, axis=0, kind="stable")
        self.starts = [np.searchsorted(self.codes[o, j], np.arange((1 << SUBSTRING_BITS) + 1))
                       for j, o in enumerate(self.order.T)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Positions of every code within ``radius`` of ``code``."""
        masks, found = _masks(min(radius // len(code), SUBSTRING_BITS)), np.zeros(len(self.ids), bool)
        for j, starts in enumerate(self.starts):
            buckets = (masks ^ code[j]).astype(np.int64)
            first, size = starts[buckets], starts[buckets + 1] - starts[buckets]
            first, size = first[size > 0], size[size > 0]
            places = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
            found[self.order[places, j]] = True
        near = np.flatnonzero(found)
        return near[np.bitwise_count(self.codes[near] ^ code).sum(axis=1) <= radius]

    def search(self, query_id: int, query: np.ndarray, code: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``count`` nearest found; the radius grows until there are as many."""
        radius = self.radius
        while True:
            near = self.within(code, radius)
            near = near[self.ids[near] != query_id]
            if len(near) >= count or radius >= CODE_BITS:
                break
            radius += CODE_BITS // 16
        distance = np.sqrt(((self.vectors[near] - query) ** 2).sum(axis=1))
        best = np.lexsort((self.ids[near], distance))[:count]
        return self.ids[near[best]], distance[best]


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the distinct vectors that can be compared.

    NULL and zero vectors and those with NULL or non-finite parts are left out,
    and so are vectors of another length than most have.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    good = (table.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)))
    sizes = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return good.where(F.size("embedding") == (sizes["size"] if sizes else 0)).distinct()


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest of ``vectors`` to each of ``queries``, by Euclidean distance.

    Both have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, the distance; ties go to the smaller
    id, and a query never finds its own id.  Of equal vectors only the
    ``count + 1`` smallest ids are indexed, as no query can return more.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    copies = F.expr("row_number() OVER (PARTITION BY embedding ORDER BY vec_id)")
    vectors = stored(vectors.withColumn("copy", copies).where(F.col("copy") <= count + 1).drop("copy"), "vectors")
    queries = stored(queries, "queries")
    path, schema = run_folder(spark, "neighbours"), "query_id long, vec_id long, score double"
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    encoder = Encoder.fit(_matrix(sample.column("embedding").combine_chunks()), count)
    blocks = -(-queries.count() // QUERY_BLOCK)
    spark.createDataFrame([], schema).write.parquet(path)
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if not rows.num_rows:
            continue
        asked = _matrix(rows.column("embedding").combine_chunks())
        shared = spark.sparkContext.broadcast((encoder, rows.column("vec_id").to_numpy(), asked, encoder.encode(asked)))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder, query_ids, asked, codes = shared.value
            for ids, block_vectors in _index_blocks(batches):
                index = MultiIndex(ids, block_vectors, encoder)
                for query_id, query, code in zip(query_ids, asked, codes):
                    found, distance = index.search(query_id, query, code, count)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), query_id)), pa.array(found), pa.array(distance)],
                        ["query_id", "vec_id", "score"])

        vectors.mapInArrow(search, schema).write.mode("append").parquet(path)
        shared.destroy()
    ranked = spark.read.schema(schema).parquet(path).withColumn(
        "rank", F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)"))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= INDEX_BLOCK:
            yield _block(held)
            held, size = [], 0
    if size:
        yield _block(held)


def _block(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    rows = pa.Table.from_batches(batches).combine_chunks()
    return rows.column("vec_id").to_numpy(), _matrix(rows.column("embedding").chunk(0))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = usable_vectors(load_table(spark, data_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0), 10)
