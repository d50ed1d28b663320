"""Personal data: fixed formats as seeds, and contextual patterns bootstrapped from them.

The words before a seed entity form a lexical pattern. Patterns and the identifiers that follow
them make a graph; a pattern scores by the identifiers it is seen with and an identifier by its
patterns, in turns. Patterns that end with a high score mark identifiers of other formats as
personal data. All work is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clockfix.llm import spans
from clockfix.llm.shared import saved

KINDS = ("email", "ip", "card", "phone", "context")
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# What may be an identifier of another format: a token of six or more characters with a digit.
IDENTIFIER = r"(?<![A-Za-z0-9@._/+-])(?=[A-Za-z@._/+-]*+[0-9])[A-Za-z0-9@._/+-]{6,}+"

ROUNDS = 3
LEAST_SCORE = 0.8
LEAST_SEEDS = 5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def seeds(text: Column) -> list[Column]:
    """Valid e-mail addresses, IP addresses, payment cards and phone numbers, as matches of each kind."""
    return [
        spans.matches(text, EMAIL),
        F.filter(spans.matches(text, IP), lambda m: F.forall(
            F.split(m["value"], r"\."), lambda p: F.coalesce(p.try_cast("long") <= 255, F.lit(False)))),
        F.filter(spans.matches(text, CARD), lambda m: (F.length(_digits(m["value"])) <= 19) & F.call_function("luhn_check", _digits(m["value"]))),
        F.filter(spans.matches(text, PHONE), lambda m: F.length(_digits(m["value"])).between(9, 15)),
    ]


def _pattern(before: Column) -> Column:
    """The last two words before an entity, lower-cased, digits alike."""
    return F.regexp_replace(F.lower(F.regexp_extract(before, r"((?:\S+\s+)?\S+)\s*$", 1)), "[0-9]", "0")


def _scored(graph: DataFrame) -> DataFrame:
    """(pattern, score, seeds) after ``ROUNDS`` rounds over the (pattern, value, seed) graph."""
    start = F.when(F.col("seed"), 1.0).otherwise(0.0)
    values = saved(graph.groupBy("value").agg(F.max(start).alias("belief")), "pii-values")
    for last in [False] * (ROUNDS - 1) + [True]:
        scores = saved(graph.join(values, "value").groupBy("pattern").agg(
            (F.sum("belief") / (F.count("*") + 1)).alias("score"), F.count_if("seed").alias("seeds")), "pii-patterns")
        if not last:
            doubt = F.exp(F.sum(F.log(1 - F.col("score"))))
            values = saved(graph.join(scores, "pattern").groupBy("value").agg(
                F.greatest(F.max(start), 1 - doubt).alias("belief")), "pii-values")
    return scores


def find(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Personal data of every whole text: ``row`` (the input row), ``known`` and ``spans``.

    ``known`` are the fixed formats; ``spans`` adds identifiers behind high-scoring patterns, outside
    the known ones, in order of start and kind. A NULL or empty text has none. Rows are told apart
    by id and text, so repeated rows get equal results and rows without an id get their own.
    """
    column = F.col(text).cast("string")
    mark = F.xxhash64(F.col(key), column)
    kinds = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), mark.alias("mark"),
                        *[found.alias(f"kind{i}") for i, found in enumerate(seeds(column))],
                        spans.matches(column, IDENTIFIER).alias("other"))
    known = F.array_sort(F.concat(*[spans.spans(F.col(f"kind{i}"), i) for i in range(4)]))
    # Saved with the rows, so that each text is searched once.
    scanned = saved(kinds.select("row", "mark", known.alias("known"), F.concat("kind0", "kind1", "kind2", "kind3").alias("seeds"),
                                 "other"), "pii-scanned")
    seen = saved(scanned.filter("size(seeds) + size(other) > 0")
                 .select("mark", "seeds", spans.free_of(F.col("other"), F.col("seeds")).alias("other")).distinct(), "pii-seen")
    entities = seen.select("mark", F.explode("seeds").alias("m"), F.lit(True).alias("seed")).unionAll(
        seen.select("mark", F.explode("other").alias("m"), F.lit(False).alias("seed")))
    entities = saved(entities.select("mark", "seed", _pattern(F.col("m.before")).alias("pattern"), F.col("m.value").alias("value"),
                                     F.struct("m.start", F.lit(4).alias("kind"), "m.end").alias("span"))
                     .filter("pattern <> ''"), "pii-entities")
    graph = saved(entities.select("pattern", "value", "seed").distinct(), "pii-graph")
    trusted = _scored(graph).filter((F.col("score") >= LEAST_SCORE) & (F.col("seeds") >= LEAST_SEEDS)).select("pattern")
    more = saved(entities.filter("not seed").join(trusted, "pattern").groupBy("mark")
                 .agg(F.collect_list("span").alias("more")), "pii-more")
    joined = scanned.select("row", "mark", "known").join(more, "mark", "left")
    return joined.select("row", "known", F.when(F.col("more").isNull(), F.col("known")).otherwise(
        F.array_sort(F.concat("known", "more"))).alias("spans"))


def redact(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with each personal entity in ``text`` replaced by its kind, such as ``[EMAIL]``."""
    found = find(docs, text, key)
    masked = spans.masked(F.col(f"row.`{text}`").cast("string"), F.col("spans"), KINDS)
    return found.select(*[masked.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])
