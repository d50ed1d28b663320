"""Secret scanning: fixed formats, and character Markov models for everything else.

Two first-order Markov models give the chance of each character after the one before it, one for
random strings and one for ordinary words. A long token whose log-likelihood ratio speaks clearly
for the random model is reported too. All work on the text is done by DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clockfix.llm import spans
from clockfix.llm.shared import saved

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
# Assigned values that end in at least 20 characters of a token.
LONG_ASSIGN = ASSIGN + r"(?<=[A-Za-z0-9+/_.=-]{20})"
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"

# Documents with a known secret, and documents for ordinary words, that training uses at most, about.
SAMPLE_ROWS = 20_000
# Least log-likelihood ratio of a reported token: e^12 times likelier random than ordinary.
LEAST_RATIO = 12.0
# Printable ASCII without the space.
_FIRST, _SIZE = 33, 94


def known_formats(text: Column) -> Column:
    """Sorted spans of assigned passwords and tokens, access keys and long hexadecimal strings."""
    assigned = F.filter(spans.matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 2)) >= 6)
    return F.array_sort(F.concat(spans.spans(assigned, 0), spans.spans(spans.matches(text, ACCESS), 1),
                                 spans.spans(spans.matches(text, HEX), 2)))


def _drawn(rows: DataFrame, column: str) -> DataFrame:
    """About ``SAMPLE_ROWS`` of the rows, or all if there are fewer."""
    place = F.pmod(F.xxhash64(column), F.lit(1 << 30)) / float(1 << 30)
    return rows.filter(place < SAMPLE_ROWS / max(1, rows.count()))


def labelled_samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """(value, random): known secrets and ordinary words, each from a bounded sample of its own.

    Secrets are drawn from the documents that hold one, so that they are found however rare they are.
    """
    rows = docs.select(F.col(text).cast("string").alias("text"))
    secret = F.concat(F.regexp_extract_all("text", F.lit(ACCESS), F.lit(0)), F.regexp_extract_all("text", F.lit(HEX), F.lit(0)),
                      F.regexp_extract_all("text", F.lit(LONG_ASSIGN), F.lit(2)))
    holders = saved(rows.filter(F.col("text").rlike(f"{ACCESS}|{HEX}|{LONG_ASSIGN}")).select(secret.alias("values")).distinct(), "known-secrets")
    found = _drawn(holders, "values").select(F.explode("values").alias("value"), F.lit(True).alias("random"))
    ordinary = _drawn(rows, "text").select(F.explode(F.split("text", r"\s+")).alias("value"), F.lit(False).alias("random"))
    return found.unionAll(ordinary.filter(~F.col("value").rlike(f"{ACCESS}|{HEX}|[0-9]")))


def train(samples: DataFrame) -> list[float] | None:
    """Log-likelihood ratio of each pair of characters, random against ordinary, from (value, random) rows.

    Returns None unless both kinds occur.
    """
    letters = samples.filter(F.length("value") > 1).select("random", F.split("value", "").alias("letters"))
    pairs = letters.select("random", F.explode(F.zip_with(
        "letters", F.slice("letters", 2, F.size("letters")), lambda a, b: F.concat(a, b))).alias("pair"))
    counts = pairs.filter(F.col("pair").rlike("^[!-~]{2}$")).groupBy("random", "pair").count().collect()
    table = {True: [1.0] * _SIZE ** 2, False: [1.0] * _SIZE ** 2}
    if {r.random for r in counts} != {True, False}:
        return None
    for r in counts:
        table[r.random][(ord(r.pair[0]) - _FIRST) * _SIZE + ord(r.pair[1]) - _FIRST] += r["count"]
    after = {kind: [sum(t[i:i + _SIZE]) for i in range(0, _SIZE ** 2, _SIZE)] for kind, t in table.items()}
    return [math.log(table[True][i] / after[True][i // _SIZE] * after[False][i // _SIZE] / table[False][i])
            for i in range(_SIZE ** 2)]


def ratio(token: Column, model: list[float]) -> Column:
    """Log-likelihood ratio of a printable ASCII token."""
    weights = F.split(F.lit(",".join(f"{w:.4f}" for w in model)), ",").cast("array<double>")

    def add(done: Column, letter: Column) -> Column:
        code = F.ascii(letter) - _FIRST
        weight = F.coalesce(F.get(weights, done["last"] * _SIZE + code), F.lit(0.0))
        return F.struct(code.alias("last"), (done["total"] + weight).alias("total"))

    start = F.struct(F.lit(None).cast("int").alias("last"), F.lit(0.0).alias("total"))
    return F.aggregate(F.split(token, ""), start, add, lambda done: done["total"])


def random_tokens(text: Column, model: list[float]) -> Column:
    """Spans of long tokens with letters and digits that the Markov models take for random."""
    mixed = F.filter(spans.matches(text, TOKEN), lambda m: m["value"].rlike("[0-9]") & m["value"].rlike("[A-Za-z]"))
    return spans.spans(F.filter(mixed, lambda m: ratio(m["value"], model) >= LEAST_RATIO), 3)


def find(docs: DataFrame, samples: DataFrame | None = None, text: str = "text") -> DataFrame:
    """Secrets of every whole text: ``row`` (the input row), ``known`` and ``spans``.

    ``known`` are the fixed formats; ``spans`` adds random-looking tokens outside them, in order of
    start and kind. A NULL or empty text has none. Without labelled ``samples`` the models learn
    from known secrets and ordinary words of the documents; if either is missing nothing is added.
    """
    model = train(labelled_samples(docs, text) if samples is None else samples)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    column = F.col(text).cast("string")
    found = docs.select(row, known_formats(column).alias("known"),
                        (random_tokens(column, model) if model else F.array().cast(f"array<{spans.SPAN}>")).alias("more"))
    return found.select("row", "known", F.when(F.size("more") == 0, F.col("known")).otherwise(F.array_sort(
        F.concat("known", spans.free_of(F.col("more"), F.col("known"))))).alias("spans"))
