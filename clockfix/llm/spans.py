"""Places of regular-expression matches in a text, with DataFrame functions only.

A span is a struct of start, kind and end: code points, end exclusive, kind a number into a list of
names. Matches are found from left to right and do not overlap, as java.util.regex finds them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT = 48
# Matches of one text that are worked on together, so that time grows hardly faster than their number.
CHUNK = 256
MATCH = "struct<start: int, end: int, value: string, before: string>"
PAIRS = "array<struct<gap: string, value: string>>"
SPAN = "struct<start: int, kind: int, end: int>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _chunks(items: Column) -> Column:
    """``items`` as an array of arrays of at most ``CHUNK``."""
    return _with(items, lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_) / CHUNK).cast("int")), lambda i: F.slice(all_, i * CHUNK + 1, F.lit(CHUNK))))


def matches(text: Column, pattern: str) -> Column:
    """Array of all matches: start, end, value, and ``before``, the last characters before each.

    ``before`` does not reach into the match before. A NULL text has no match.
    """
    gaps = F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), values.alias("value")), lambda x: x["value"].isNotNull())
    none = F.array().cast(f"array<{MATCH}>")

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        match = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"),
                         F.substring(x["gap"], -CONTEXT, CONTEXT).alias("before"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(match)).alias("found"))

    def starts(chunks: Column) -> Column:
        """Where each chunk starts in the text; one value more than chunks."""
        def length(chunk: Column) -> Column:
            return F.aggregate(chunk, F.lit(0), lambda n, x: n + F.length(x["gap"]) + F.length(x["value"]))

        return F.aggregate(F.transform(chunks, length), F.array(F.lit(0)), lambda at, n: F.concat(at, F.array(F.element_at(at, -1) + n)))

    def found_in(chunk: Column, at: Column) -> Column:
        return F.aggregate(F.coalesce(chunk, F.array().cast(PAIRS)), F.struct(at.alias("at"), none.alias("found")), add, lambda part: part["found"])

    found = _with(_chunks(pairs), lambda chunks: F.flatten(F.zip_with(chunks, starts(chunks), found_in)))
    return F.when(text.rlike(pattern), found).otherwise(none)


def spans(found: Column, kind: int) -> Column:
    """The spans of ``matches`` under one kind."""
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def count(found: Column, kind: int) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")


def free_of(found: Column, others: Column) -> Column:
    """Those of ``found`` that overlap none of ``others``."""
    def overlap(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    # A chunk of neighbours is looked into only where it overlaps as a whole.
    near = F.transform(F.filter(_chunks(F.array_sort(others)), lambda c: F.size(c) > 0), lambda c: F.struct(
        F.get(c, F.lit(0))["start"].alias("start"), F.array_max(F.transform(c, lambda b: b["end"])).alias("end"), c.alias("spans")))
    return _with(near, lambda chunks: F.filter(found, lambda a: ~F.exists(
        chunks, lambda c: overlap(a, c) & F.exists(c["spans"], lambda b: overlap(a, b)))))


def listed(found: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of sorted spans, comma-joined."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def masked(text: Column, found: Column, kinds: tuple[str, ...]) -> Column:
    """``text`` with every sorted, non-overlapping span replaced by its kind in square brackets."""
    names = F.array(*[F.lit(k.upper()) for k in kinds])

    def add(done: Column, s: Column) -> Column:
        gap = F.substring(done["part"], done["at"] - done["from"] + 1, F.greatest(F.lit(0), s["start"] - done["at"]))
        return F.struct(done["part"].alias("part"), done["from"].alias("from"), F.greatest(done["at"], s["end"]).alias("at"),
                        F.concat(done["text"], gap, F.lit("["), F.get(names, s["kind"]), F.lit("]")).alias("text"))

    def add_chunk(done: Column, chunk: Column) -> Column:
        end = F.greatest(done["at"], F.array_max(F.transform(chunk, lambda s: s["end"])))
        start = F.struct(F.substring(text, done["at"] + 1, end - done["at"]).alias("part"), done["at"].alias("from"),
                         done["at"].alias("at"), F.lit("").alias("text"))
        return F.struct(end.alias("at"), F.concat(done["texts"], F.array(
            F.aggregate(chunk, start, add, lambda part: part["text"]))).alias("texts"))

    def rest(done: Column) -> Column:
        return F.concat(F.array_join(done["texts"], ""), F.substring(text, done["at"] + 1, F.length(text)))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("texts"))
    return F.when(F.size(found) > 0, F.aggregate(_chunks(found), start, add_chunk, rest)).otherwise(text)
