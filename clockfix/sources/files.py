"""Digests of stored files, taken in byte ranges on the executors.

A file of one range has its plain SHA-256. A longer file is cut into ranges, which different tasks may
read, and its digest is the SHA-256 of the ranges' digests in order. The same rule joins the files of a
table. No file is ever held whole, so its size has no limit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clockfix.session import qualified

RANGE_BYTES = 64 << 20
_READ_BYTES = 4 << 20


def open_file(path: str) -> pa.NativeFile:
    """Opens a file that can be read from any place: a local path, or an address that Arrow knows (hdfs, s3, gs, abfs)."""
    scheme, found, rest = path.partition(":/")
    if not found or scheme == "file":
        return LocalFileSystem().open_input_file("/" + rest.lstrip("/") if found else path)
    system, place = FileSystem.from_uri("s3" + path[len(scheme):] if scheme in ("s3a", "s3n") else path)
    return system.open_input_file(place)


def _range_digests(most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = []
        for row in batch.to_pylist():
            digest, left = hashlib.sha256(), min(most, row["size_bytes"] - row["start"])
            with open_file(row["path"]) as file:
                file.seek(row["start"])
                while left:
                    block = file.read(min(left, _READ_BYTES))
                    if not block:
                        raise OSError(f"{row['path']} is shorter than listed")
                    digest.update(block)
                    left -= len(block)
            digests.append(digest.hexdigest())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.string())], names=[*batch.schema.names, "sha256"])


def _joined(place: str) -> Column:
    """One digest for all parts of a group, in the order of ``place``; a single part's digest stays as it is."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct(place, "sha256"))), lambda part: part["sha256"])
    return F.when(F.size(parts) == 1, parts[0]).otherwise(F.sha2(F.array_join(parts, ""), 256)).alias("sha256")


def file_digests(spark: SparkSession, root: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Path, ``size_bytes`` and ``sha256`` of every data file under ``root``; Spark lists no empty ones."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes).cast("long")))
    ranges = files.select("path", F.col("length").alias("size_bytes"), starts.alias("start"))
    # A fixed number of tasks: adaptive execution would judge these rows by their own few bytes.
    ranges = ranges.repartition(spark.sparkContext.defaultParallelism, "path", "start")
    read = ranges.mapInArrow(partial(_range_digests, range_bytes), "path string, size_bytes long, start long, sha256 string")
    return read.groupBy("path", "size_bytes").agg(_joined("start"))


def table_digests(spark: SparkSession, root: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``name``, ``size_bytes`` and ``sha256`` of every table under ``root``, be it one file or a folder of files."""
    name = F.substring_index(F.substring("path", len(qualified(spark, root)) + 2, 1 << 30), "/", 1)
    files = file_digests(spark, root, range_bytes).withColumn("name", name)
    return files.groupBy("name").agg(F.sum("size_bytes").alias("size_bytes"), _joined("path"))


def file_digest(spark: SparkSession, path: str) -> str:
    """One digest for the file or folder of files at ``path``."""
    return file_digests(spark, path).agg(_joined("path")).first()[0]
