"""Reading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def utc_instants(df: DataFrame) -> DataFrame:
    """Turn zone-less timestamp columns, which hold UTC wall time, into instants.

    The result no longer depends on the session time zone.
    """
    cols = []
    for field in df.schema.fields:
        column = F.col("`" + field.name.replace("`", "``") + "`")  # a name may hold dots
        if isinstance(field.dataType, T.TimestampNTZType):
            column = F.convert_timezone(F.lit("UTC"), F.current_timezone(), column).cast("timestamp").alias(field.name)
        cols.append(column)
    return df.select(*cols)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; columns are pruned and filters pushed by Catalyst."""
    return utc_instants(spark.read.parquet(table_path(data_dir, name)))
