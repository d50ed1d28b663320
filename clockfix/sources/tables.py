"""Reading the input tables of the correction jobs.

Every table is a Parquet file or directory. Observation logs may be spread over many
append-only shards; they are united by column name so that shards written by older versions
of a collector (with fewer columns) still read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from clockfix.session import work_folder


def _schema(*fields) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


LIVE_SCHEMA = _schema(("source_url", StringType()), ("accession_number", StringType()),
                      ("acceptance_datetime_text", StringType()), ("retrieved_at", TimestampType()))
SGML_SCHEMA = _schema(("accession_number", StringType()), ("acceptance_datetime", TimestampNTZType()),
                      ("error", StringType()))
SGML_LOG_SCHEMA = _schema(
    ("accession_number", StringType()), ("cik", LongType()), ("acceptance_datetime", TimestampNTZType()),
    ("source_url", StringType()), ("retrieved_at", TimestampType()), ("elapsed_ms", DoubleType()),
    ("http_status", IntegerType()), ("content_sha256", StringType()), ("sgml_header", StringType()),
    ("error", StringType()), ("origin", StringType()))
LIVE_LOG_SCHEMA = _schema(
    ("source_url", StringType()), ("accession_number", StringType()), ("acceptance_datetime_text", StringType()),
    ("retrieved_at", TimestampType()), ("cik", LongType()), ("zip_text", StringType()),
    ("source_file", StringType()))


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def union_files(spark: SparkSession, paths: Iterable[str], schema: StructType) -> DataFrame:
    """Unite Parquet inputs by column name and keep ``schema``'s columns.

    Missing columns become typed NULLs; no inputs give an empty typed frame.
    """
    frames = [spark.read.parquet(p) for p in paths]
    if not frames:
        return spark.createDataFrame([], schema)
    united = frames[0]
    for f in frames[1:]:
        united = united.unionByName(f, allowMissingColumns=True)
    cols = []
    for field in schema.fields:
        if field.name in united.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return united.select(*cols)


def read_live_observations(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Live-JSON evidence as (source_url, accession_number, acceptance_datetime_text, retrieved_at)."""
    return union_files(spark, paths, LIVE_SCHEMA)


def read_header_observations(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Header evidence as (accession_number, acceptance_datetime, error)."""
    return union_files(spark, paths, SGML_SCHEMA)


def narrow_live(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in LIVE_SCHEMA.fields])


def narrow_sgml(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SGML_SCHEMA.fields])


def saved_stage(df: DataFrame, name: str, key: str | None = None, buckets: int = 1) -> DataFrame:
    """``df`` written to the session's work folder and read back, so that later steps need not compute it.

    With ``key`` the rows are kept in that many buckets of it: a later join or aggregation on the key
    reads them in place and moves only its other side.
    """
    spark, path = df.sparkSession, work_folder(df.sparkSession, name)
    if key is None:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    table = f"stage_{path[-12:]}"
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table)
    stage = spark.table(table)
    # Only the catalog tells buckets from plain files. Once read they are known, and the files outlive the entry.
    spark.sql(f"DROP TABLE {table}")
    return stage
