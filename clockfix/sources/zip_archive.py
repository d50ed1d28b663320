"""A Spark data source over a ZIP archive of per-company JSON members.

Spark has no ZIP reader, and loading the archive as one binary value would pass it through a
single task. This source splits the archive's members into ranges of positions in its central
directory; each task reads that directory and the bytes of its own members, wherever the archive
lies (see :func:`clockfix.sources.files.open_file`). The driver reads the directory and nothing else.

    spark.dataSource.register(ZipArchiveDataSource)
    members = spark.read.format("zip_members").option("path", path).load()

The rows are (member string, body string), the shape the extraction jobs take.
"""

from __future__ import annotations

import zipfile

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType

from clockfix.sources.files import open_file


class MemberRange(InputPartition):
    def __init__(self, start: int, end: int):
        super().__init__((start, end))
        self.start = start
        self.end = end


class ZipArchiveReader(DataSourceReader):
    def __init__(self, path: str, per_partition: int):
        self.path = path
        self.per_partition = per_partition

    def partitions(self):
        with open_file(self.path) as file, zipfile.ZipFile(file) as archive:
            count = sum(1 for info in archive.infolist() if not info.is_dir())
        step = max(1, self.per_partition)
        return [MemberRange(i, min(i + step, count)) for i in range(0, count, step)] or [MemberRange(0, 0)]

    def read(self, partition: MemberRange):
        with open_file(self.path) as file, zipfile.ZipFile(file) as archive:
            files = [info for info in archive.infolist() if not info.is_dir()]
            for info in files[partition.start:partition.end]:
                yield (info.filename, archive.read(info).decode("utf-8"))


class ZipArchiveDataSource(DataSource):
    """Options: ``path`` (the archive) and ``membersPerPartition`` (default 1000)."""

    @classmethod
    def name(cls) -> str:
        return "zip_members"

    def schema(self):
        return StructType([StructField("member", StringType(), False), StructField("body", StringType(), True)])

    def reader(self, schema):
        return ZipArchiveReader(self.options["path"], int(self.options.get("membersPerPartition", 1000)))


def read_zip_members(spark, path: str, members_per_partition: int = 1000):
    """Archive members of a ZIP file as (member, body) rows."""
    spark.dataSource.register(ZipArchiveDataSource)
    return (spark.read.format("zip_members").option("path", path)
            .option("membersPerPartition", members_per_partition).load())


def read_member_folder(spark, path: str):
    """Members of an unpacked archive folder as (member, body) rows: one row per JSON file,
    named by its file name, each file read whole by one task."""
    from pyspark.sql import functions as F

    files = spark.read.option("wholetext", True).option("pathGlobFilter", "*.json").text(path)
    return files.select(F.col("_metadata.file_name").alias("member"), F.col("value").alias("body"))
