"""Running numpy code over whole texts inside Spark tasks, one bounded Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinepulse.sources.workspace import ship_package

#: Most characters of text that a task works on at once; a longer single text is worked on alone.
BATCH_CHARS = 1_000_000
#: Most bytes of an Arrow batch.  A task holds its texts several times over: in the JVM, in Arrow and in Python.
ARROW_BATCH_BYTES = 16 << 20


def text_groups(texts: list[str], most: int = BATCH_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges ``[start, end)`` of ``texts`` of at most ``most`` characters (one text at least)."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable in Python workers and bound the batches they are sent."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))


def quoted(name: str) -> Column:
    """The column called ``name``, whatever characters the name has."""
    return F.col("`" + name.replace("`", "``") + "`")


def map_texts(docs: DataFrame, keep: list[str | Column],
              work: Callable[[list[str]], dict[str, Any]], schema: str, text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` plus the columns that ``work`` makes from the texts.

    ``work`` gets a list of whole texts (NULL reads as empty) and returns one
    value per text for each column of ``schema`` (DDL), in its order.  Rows are
    never dropped, repeated or moved to another partition.
    """
    prepare_workers(docs.sparkSession)
    columns = [quoted(k) if isinstance(k, str) else k for k in keep]
    kept = docs.select(*columns).schema.fields
    # mapInArrow looks its input up by name, which fails for names with dots
    source = docs.select(*(c.alias(f"c{i}") for i, c in enumerate(columns)), F.coalesce(quoted(text).cast("string"), F.lit("")))
    out = T.StructType([*kept, *T.StructType.fromDDL(schema)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(kept)).to_pylist()
            for start, end in text_groups(texts):
                made = work(texts[start:end])
                arrays = [batch.column(i).slice(start, end - start) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays(
                    [*arrays, *(v if isinstance(v, pa.Array) else pa.array(v) for v in made.values())],
                    [*(f.name for f in kept), *made])

    return source.mapInArrow(run, out)
