"""Flattening a bulk archive of per-company JSON documents into typed tables.

A primary document ``CIK##########.json`` holds company fields, ``filings.recent`` parallel
arrays and ``filings.files`` references to history members (``...-submissions-###.json``)
whose parallel arrays sit at the top level. Documents are parsed on the executors with
``from_json`` into string maps, so open schemas need no sampling: nested values stay compact
JSON text, and the set of keys is discovered with one distinct aggregation over key names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE_COLUMNS = {"filingDate", "reportDate", "from", "to", "filingFrom", "filingTo"}
INT_COLUMNS = {"cik", "sic"}
BIGINT_COLUMNS = {"size", "filingCount"}
BOOLEAN_COLUMNS = {"isXBRL", "isInlineXBRL", "isForeignLocation"}
COMPANY_EXCLUDED = ("filings", "addresses", "tickers", "exchanges", "formerNames")

# Columns every extracted table has, even when empty.
SEED_COLUMNS = {
    "filings": ["cik", "accessionNumber", "filingDate", "reportDate", "acceptanceDateTime", "act", "form",
                "fileNumber", "filmNumber", "items", "core_type", "size", "isXBRL", "isInlineXBRL",
                "primaryDocument", "primaryDocDescription", "source_file"],
    "companies": ["cik", "source_file"],
    "addresses": ["cik", "address_type", "source_file"],
    "tickers": ["cik", "ticker", "exchange", "source_file"],
    "former_names": ["cik", "name", "from", "to", "source_file"],
    "files": ["cik", "name", "filingCount", "filingFrom", "filingTo", "source_file", "available"],
}

_STRING_MAP = "map<string,string>"


def is_primary(member: Column) -> Column:
    return member.startswith("CIK") & member.endswith(".json") & ~member.contains("-submissions-")


def typed(name: str, value: Column) -> Column:
    """A text value typed by its column name; invalid values become NULL."""
    if name in DATE_COLUMNS:
        head = F.substring(value, 1, 10)
        return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), head.try_cast("date"))
    if name in INT_COLUMNS:
        return F.trim(value).try_cast("int")
    if name in BIGINT_COLUMNS:
        return F.trim(value).try_cast("bigint")
    if name in BOOLEAN_COLUMNS or name.endswith("Exists"):
        v = F.lower(F.trim(value))
        return F.when(v.isin("1", "true"), F.lit(True)).when(v.isin("0", "false"), F.lit(False))
    return value


def scan_archive(members: DataFrame) -> DataFrame:
    """Every member with its text and whether it is a company's primary document."""
    return members.select("member", F.col("body").alias("json"), is_primary(F.col("member")).alias("is_primary"))


def _document(body: Column, member: Column) -> Column:
    """A member's JSON object as a string map; one that cannot be read whole fails the job."""
    return F.when(F.json_object_keys(body).isNull(), F.raise_error(F.concat(
        F.lit("Unreadable JSON in archive member "), member))).otherwise(F.from_json(body, _STRING_MAP))


def primaries(members: DataFrame) -> DataFrame:
    """Primary documents parsed (once) into a top-level string map, with the company's cik."""
    docs = members.where(is_primary(F.col("member"))).select(
        F.col("member").alias("source_file"), _document(F.col("body"), F.col("member")).alias("doc"))
    return docs.select("source_file", "doc", typed("cik", F.col("doc")["cik"]).alias("cik"))


def _array_fields(fields: Column, where: Column) -> Column:
    """Parallel arrays of an object (a string map of its fields) as map<string, array<string>>;
    a field that is not an array fails the job."""
    scalar = F.exists(F.map_values(fields), lambda v: v.isNull() | ~F.ltrim(v).startswith("["))
    arrays = F.transform_values(fields, lambda k, v: F.from_json(v, "array<string>"))
    return F.when(F.coalesce(scalar, F.lit(False)),
                  F.raise_error(F.concat(F.lit("Non-array filing field in "), where))).otherwise(arrays)


def _rows_of_arrays(df: DataFrame) -> DataFrame:
    """One string map per array position; the longest array sets the row count."""
    n = F.aggregate(F.map_values(F.col("arrays")), F.lit(0), lambda acc, a: F.greatest(acc, F.size(a)))
    positions = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    # The records are built before the explode: after it, every row would carry all arrays along.
    records = F.transform(positions, lambda i: F.transform_values(F.col("arrays"), lambda k, a: F.get(a, i)))
    return df.select("cik", "source_file", F.explode(records).alias("record"))


def recent_filing_records(docs: DataFrame) -> DataFrame:
    """Records of every primary's recent filings (else its top-level arrays)."""
    filings = F.from_json(F.col("doc")["filings"], _STRING_MAP)
    recent = F.coalesce(F.from_json(filings["recent"], _STRING_MAP), F.col("doc"))
    with_arrays = docs.select("cik", "source_file", _array_fields(recent, F.col("source_file")).alias("arrays"))
    return _rows_of_arrays(with_arrays)


def history_refs(docs: DataFrame) -> DataFrame:
    """Every ``filings.files`` element of every primary, repeats included, as a string map."""
    files = F.from_json(F.from_json(F.col("doc")["filings"], _STRING_MAP)["files"], f"array<{_STRING_MAP}>")
    return docs.select("cik", "source_file", F.explode(F.coalesce(files, F.array().cast(f"array<{_STRING_MAP}>"))
                                                       ).alias("ref"))


def history_filing_records(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Records of each listed history member the archive holds, once per listing primary,
    attributed to the primary's cik and the member's name."""
    listed = history_refs(docs).select("cik", "source_file", F.col("ref")["name"].alias("member")).where(
        F.col("member").isNotNull()).distinct()
    held = listed.join(members.select("member", "body"), "member")
    with_arrays = held.select("cik", F.col("member").alias("source_file"),
                              _array_fields(_document(F.col("body"), F.col("member")), F.col("member")).alias("arrays"))
    return _rows_of_arrays(with_arrays)


def company_records(docs: DataFrame) -> DataFrame:
    rec = F.map_filter(F.col("doc"), lambda k, v: ~k.isin(*COMPANY_EXCLUDED))
    return docs.select("cik", "source_file", rec.alias("record"))


def address_records(docs: DataFrame) -> DataFrame:
    kinds = F.from_json(F.col("doc")["addresses"], _STRING_MAP)
    exploded = docs.select("cik", "source_file", F.explode(kinds).alias("address_type", "address"))
    fields = F.coalesce(F.from_json(F.col("address"), _STRING_MAP), F.create_map().cast(_STRING_MAP))
    return exploded.select("cik", "source_file", "address_type",
                           F.map_filter(fields, lambda k, v: ~k.isin("cik", "source_file", "address_type"))
                           .alias("record"))


def ticker_rows(docs: DataFrame) -> DataFrame:
    def listed(key: str) -> Column:
        return F.coalesce(F.from_json(F.col("doc")[key], "array<string>"), F.array().cast("array<string>"))

    t, e = listed("tickers"), listed("exchanges")
    n = F.greatest(F.size(t), F.size(e))
    positions = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    exploded = docs.select("cik", "source_file", t.alias("t"), e.alias("e"), F.explode(positions).alias("pos"))
    return exploded.select("cik", "source_file", F.get(F.col("t"), F.col("pos")).alias("ticker"),
                           F.get(F.col("e"), F.col("pos")).alias("exchange"))


def former_name_records(docs: DataFrame) -> DataFrame:
    names = F.from_json(F.col("doc")["formerNames"], f"array<{_STRING_MAP}>")
    return docs.select("cik", "source_file", F.explode(F.coalesce(names, F.array().cast(f"array<{_STRING_MAP}>")))
                       .alias("record"))


def file_ref_records(docs: DataFrame, members: DataFrame) -> DataFrame:
    refs = history_refs(docs)
    names = members.select(F.col("member").alias("_name"), F.lit(True).alias("_held"))
    joined = refs.join(names, refs["ref"]["name"] == names["_name"], "left")
    return joined.select("cik", "source_file", F.col("ref").alias("record"),
                         F.coalesce(F.col("_held"), F.lit(False)).alias("available"))


def discovered_keys_by_table(records: dict[str, DataFrame], column: str = "record") -> dict[str, list[str]]:
    """Key names seen in the records of several tables, found in one distinct aggregation."""
    tagged = None
    for table, df in records.items():
        keys = df.select(F.lit(table).alias("t"), F.explode(F.map_keys(F.col(column))).alias("k"))
        tagged = keys if tagged is None else tagged.unionByName(keys)
    found: dict[str, list[str]] = {table: [] for table in records}
    for r in tagged.distinct().collect():
        found[r["t"]].append(r["k"])
    return {table: sorted(keys) for table, keys in found.items()}


def discovered_keys(records: DataFrame, column: str = "record") -> list[str]:
    """Key names seen in any record (a small, distinct list collected to the driver)."""
    keys = records.select(F.explode(F.map_keys(F.col(column))).alias("k")).distinct()
    return sorted(r["k"] for r in keys.collect())


def widen_records(records: DataFrame, table: str, fixed: list[str], keys: list[str] | None = None) -> DataFrame:
    """A column for every seed and discovered key, typed by name; empty input keeps the seed.

    ``fixed`` columns already exist on ``records``; other keys come from its ``record`` map.
    Discovered columns follow the seed columns in name order. Keys differing only by case are
    refused, since they would collide as column names.
    """
    if keys is None:
        keys = discovered_keys(records)
    lowered: dict[str, str] = {}
    for k in keys:
        if k.lower() in lowered and lowered[k.lower()] != k:
            raise ValueError(f"keys {lowered[k.lower()]!r} and {k!r} of {table} differ only by case")
        lowered[k.lower()] = k
    seed = SEED_COLUMNS[table]
    names = seed + [k for k in keys if k not in seed]
    cols = []
    for name in names:
        if name in fixed:
            value = F.col(name)
            cols.append((value if name in ("cik", "available") else typed(name, value)).alias(name))
        else:
            cols.append(typed(name, F.col("record")[name]).alias(name))
    return records.select(*cols)
