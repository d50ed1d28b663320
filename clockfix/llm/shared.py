"""Helpers that the corpus operators share: saved steps, connected components, text as arrays."""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from clockfix.session import work_folder

# Bytes of text that one vectorised step takes at once; keeps a Python worker within about 150 MB.
SLICE_BYTES = 1 << 21
# Where each table of this run that `saved` returned lies.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage, so a lost executor costs no earlier step, and lets Spark delete the
    shuffle files of the finished step.
    """
    spark = df.sparkSession
    path = work_folder(spark, purpose)
    df.write.parquet(path)
    # Spark removes a shuffle's files once the driver's JVM has collected its plan.
    spark.sparkContext._jvm.System.gc()
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def dropped(*tables: DataFrame) -> None:
    """Delete the files of tables that :func:`saved` returned, once every step that reads them is saved itself."""
    for table in tables:
        spark = table.sparkSession
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected ``edges`` (a, b), both long.

    Returns (node, component) for every node that has an edge, where component is the smallest
    node it reaches. Alternates large-star and small-star steps until nothing changes. Minima are
    combined before each shuffle and saved before they are joined back, so that adaptive
    execution can split the links of a node that has very many. Edges with a NULL end are left out.
    """
    links = saved(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .filter("a is not null and b is not null and a <> b").distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = saved(both.groupBy("u").agg(F.min("v").alias("low")), "links")
        large = saved(both.filter("v > u").join(low, "u")
                      .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct(), "links")
        low = saved(large.groupBy("u").agg(F.min("v").alias("low")), "links")
        links = saved(large.join(low, "u").filter("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                      .unionAll(low.select("u", F.col("low").alias("v"))).distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def joined_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (smallest index of each set) after uniting the sets of a[i] and b[i]."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root = up


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each row starts and ends in them; NULL is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]


def row_slices(ends: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``most`` bytes each; a longer row comes alone."""
    first = 0
    while first < len(ends) - 1:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        yield first, last
        first = last


def appended(docs: DataFrame, found: str, compute, *text: str) -> DataFrame:
    """``docs`` as struct column ``row`` beside the struct ``found`` that ``compute`` makes of its texts.

    ``text`` is the path of the text column, the name alone or with the structs that hold it.
    ``compute`` takes the text column of one Arrow batch and returns one Arrow array for each field
    of ``found`` (a DDL list of fields). Names of the two never meet, whatever columns docs has.
    """
    schema = StructType([StructField("row", docs.schema), StructField("found", _parse_datatype_string(found))])
    names = schema["found"].dataType.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = column = batch["row"]
            for name in text:
                column = column.field(name)
            more = pa.StructArray.from_arrays(compute(column), names=names)
            yield pa.RecordBatch.from_arrays([rows, more], names=["row", "found"])

    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).mapInArrow(run, schema)
