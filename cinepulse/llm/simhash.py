"""Near-duplicate documents by SimHash fingerprints, compared around anchor points.

Two 64-bit fingerprints that differ in at most 3 bits differ in at most one bit
in one of their 32-bit halves.  Each half has anchors: the words of a Hamming
code on 31 bits (with the last bit free), a covering code, so every half lies
within one bit of an anchor, its home.  A fingerprint is sent to every anchor
within covering radius plus threshold, two bits, about 17 per half.  It thereby
meets, at their home, all fingerprints that can be its partners, and only cells
of the same anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinepulse.llm.batches import map_texts, prepare_workers, quoted
from cinepulse.llm.components import connected_components, merge_labels
from cinepulse.sources.tables import load_table
from cinepulse.sources.workspace import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Rows from which an anchor's cell is split by the bytes of the other half.
CROWDED_CELL = 20_000
#: Fingerprint pairs compared at once.
BLOCK_PAIRS = 4_000_000

_HASHES_AT_ONCE = 1 << 18
_CHECKS = [np.uint32(sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1)) for k in range(5)]
_FLIP = np.array([0, *(1 << i for i in range(31))], np.uint32)
_LAST = np.uint32(1 << 31)


def fingerprint(text: str) -> int:
    """SimHash of the text's word shingles, repeats included, as an unsigned 64-bit integer.

    Words end at ASCII white space and A-Z are lowered.  A text of fewer words
    than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(SHINGLE_WORDS, len(words))
    spans = list(zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()))
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(spans), _HASHES_AT_ONCE):
        hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in spans[at:at + _HASHES_AT_ONCE]], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(votes * 2 > len(spans), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, keep: list, name: str = "fingerprint") -> DataFrame:
    """``keep`` columns of ``docs`` with the fingerprint of each whole text as a (signed) long."""
    def work(texts: list[str]) -> dict[str, np.ndarray]:
        return {name: np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64)}

    return map_texts(docs, keep, work, f"`{name}` long")


def anchors_near(half: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For 32-bit words: (position, anchor, whether it is the word's home) for every anchor within two bits."""
    syndrome = sum((np.bitwise_count(half & check) & 1).astype(np.int64) << k for k, check in enumerate(_CHECKS))
    home = half ^ _FLIP[syndrome]
    rows = np.arange(len(half))
    found = [(rows, home, np.ones(len(half), bool)), (rows, home ^ _LAST, np.zeros(len(half), bool))]
    for bit in range(1, 32):
        other = bit ^ syndrome
        pair = np.flatnonzero(other > bit)  # two flips that cancel the syndrome
        pair = pair[syndrome[pair] > 0]
        found.append((pair, half[pair] ^ _FLIP[bit] ^ _FLIP[other[pair]], np.zeros(len(pair), bool)))
    return tuple(np.concatenate(part) for part in zip(*found))


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        for at in range(0, len(prints), 50_000):
            own = prints[at:at + 50_000].view(np.uint64)
            for side in (0, 1):
                row, anchor, home = anchors_near((own >> np.uint64(32 * side)).astype(np.uint32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.astype(np.int64) | side << 32), pa.array(own[row].view(np.int64)), pa.array(home)],
                    ["anchor", "fingerprint", "home"])


def _cell_links(cells: np.ndarray, prints: np.ndarray, home: np.ndarray) -> pa.RecordBatch:
    """Links inside whole cells (rows of one cell stand together): each fingerprint to its group's first."""
    labels = np.arange(len(prints))
    cuts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
    sizes = np.diff(np.append(cuts, len(cells)))
    large = sizes > 64
    for start, size in zip(cuts[large], sizes[large]):
        own = np.arange(start, start + size)
        homes, step = own[home[own]], max(1, BLOCK_PAIRS // size)
        for at in range(0, len(homes), step):
            some = homes[at:at + step]
            a, b = np.nonzero(np.bitwise_count(prints[some, None] ^ prints[None, own]) <= MAX_BITS)
            merge_labels(labels, some[a], own[b])
    left = np.repeat(np.where(large, 0, sizes), sizes) - (np.arange(len(cells)) - np.repeat(cuts, sizes))
    for lag in range(1, 64):
        a = np.flatnonzero(left > lag)
        if not len(a):
            break
        a = a[home[a] | home[a + lag]]
        a = a[np.bitwise_count(prints[a] ^ prints[a + lag]) <= MAX_BITS]
        merge_labels(labels, a, a + lag)
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return pa.RecordBatch.from_arrays([pa.array(prints[linked].view(np.int64)),
                                       pa.array(prints[labels[linked]].view(np.int64))], ["a", "b"])


def _compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []  # the rows of the last cell, which may go on in the next batch
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = batch.column(0).to_numpy()
        last = int(np.searchsorted(cells, cells[-1])) if cells[0] != cells[-1] else 0
        if last or (held and held[-1].column(0)[0].as_py() != cells[0]):
            yield _links_of([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield _links_of(held)


def _links_of(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.Table.from_batches(batches)
    cells, prints, home = (rows.column(i).to_numpy() for i in range(3))
    return _cell_links(cells, prints.view(np.uint64), home)


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints reachable over differences of at most 3 bits.

    ``prints`` has a long column ``fingerprint`` without repeats.  In a dense
    group each fingerprint is tied to one other per anchor, not to all.  A cell
    with very many fingerprints is split: partners agree in at least one byte
    of the other half, so it is compared byte by byte.
    """
    prepare_workers(prints.sparkSession)
    near = prints.select("fingerprint").mapInArrow(_to_anchors, "anchor long, fingerprint long, home boolean")
    crowded = near.groupBy("anchor").count().where(F.col("count") > CROWDED_CELL).select("anchor", F.lit(True).alias("crowded"))
    other = F.when(F.col("anchor") < 1 << 32, F.shiftrightunsigned("fingerprint", 32)).otherwise(F.col("fingerprint"))
    by_byte = F.array(*(F.xxhash64("anchor", F.lit(i), F.shiftright(other, 8 * i).bitwiseAND(255)) for i in range(4)))
    cells = (near.join(crowded, "anchor", "left")
             .select(F.explode(F.when(F.col("crowded"), by_byte).otherwise(F.array("anchor"))).alias("cell"),
                     "fingerprint", "home"))
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_compare_cells, "a long, b long")


def group_fingerprints(prints: DataFrame) -> DataFrame:
    """Every distinct ``fingerprint`` of ``prints`` with the ``root`` of its group."""
    distinct = prints.select("fingerprint").distinct()
    roots = connected_components(link_fingerprints(distinct))
    return (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
            .select("fingerprint", F.coalesce("root", "fingerprint").alias("root")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    ``component_id`` is the smallest ``doc_id`` of the group (NULL if none of
    its documents has an id).  NULL and empty texts share fingerprint 0.
    """
    docs = stored(add_fingerprints(load_table(spark, data_dir, "documents"), ["doc_id"]), "fingerprints")
    groups = stored(docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
                    .join(group_fingerprints(docs), "fingerprint"), "fingerprint-groups")
    firsts = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    return (docs.join(groups.join(firsts, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per group of near duplicates, the one with the smallest ``doc_id``."""
    rows = stored(add_fingerprints(docs.withColumn("__row", F.monotonically_increasing_id()),
                                   [*docs.columns, "__row"], "__print"), "fingerprinted")
    prints = rows.select("doc_id", "__row", F.col("__print").alias("fingerprint"))
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    kept = (prints.groupBy("fingerprint").agg(F.min(first).alias("first"))
            .join(group_fingerprints(prints), "fingerprint")
            .groupBy("root").agg(F.min("first").alias("first")).select("first.__row"))
    return rows.join(kept, "__row", "left_semi").select(*map(quoted, docs.columns))
