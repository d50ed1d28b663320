"""Reviews of snapshots, live responses and releases for the people who use them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clockfix.functions.clocks import ny_clock, ny_instant
from clockfix.functions.vocabulary import FALLBACK_PROVENANCES, SUPPORTED_PROVENANCES


def snapshot_changes(old_groups: DataFrame, new_groups: DataFrame) -> DataFrame:
    """Accessions that came, went or changed their clocks between two snapshots' clock groups."""
    none = F.array().cast("array<timestamp_ntz>")
    before = old_groups.select("accessionNumber", F.col("clocks").alias("before"))
    after = new_groups.select("accessionNumber", F.col("clocks").alias("after"))
    both = before.join(after, "accessionNumber", "full")
    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "withdrawn")
              .when(F.col("before") != F.col("after"), "clocks_changed"))
    return both.select("accessionNumber", change.alias("change"), F.coalesce("before", none).alias("old_clocks"),
                       F.coalesce("after", none).alias("new_clocks")).where("change is not null")


def response_consistency(labels: DataFrame) -> DataFrame:
    """Per live response, its accessions by clock convention and how well one anchor predicts another."""
    each = labels.groupBy("source_url", "retrieved_at", "accession_number").agg(
        F.min("interpretation").alias("low"), F.max("interpretation").alias("high"))
    label = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise("contradiction")
    counts = each.groupBy("source_url", "retrieved_at").agg(*[
        F.count_if(label == kind).alias(name) for kind, name in (
            ("utc", "utc_accessions"), ("eastern", "eastern_accessions"), ("contradiction", "contradicting_accessions"))])
    u, e, c = (F.col(n).cast("double") for n in ("utc_accessions", "eastern_accessions", "contradicting_accessions"))
    draws = (u + e) * (u + e + c - 1)
    return counts.withColumn("one_anchor_accuracy", F.when(draws != 0, (u * (u - 1) + e * (e - 1)) / draws))


def ticker_filings(release: DataFrame, tickers: DataFrame) -> DataFrame:
    """Release rows of listed companies, one for each ticker, with New York acceptance times."""
    listed = tickers.where("ticker <> ''").select("cik", "ticker", "exchange").distinct()
    return release.join(listed, "cik").select(
        "release_row", "cik", "accessionNumber", "form", "ticker", "exchange",
        ny_clock(F.col("acceptanceDateTime")).alias("accepted_ny"),
        F.col("timestamp_provenance").isin(*SUPPORTED_PROVENANCES).alias("supported"))


def block_collection_yield(raw: DataFrame, live: DataFrame, reports: DataFrame, before: DataFrame,
                           after: DataFrame) -> DataFrame:
    """Per fetch round of a block, how many of its filings the live files matched and the next release resolved.

    Rounds come from the live observations and, where nothing matched, from the fetch reports.
    All counts are of distinct accessions.
    """
    held = raw.where("accessionNumber is not null").select(
        "source_file", F.col("accessionNumber").alias("accession_number")).distinct()
    sizes = held.groupBy("source_file").agg(F.count("*").alias("targets"))
    unresolved = before.where(F.col("timestamp_provenance").isin(*FALLBACK_PROVENANCES)).select(
        F.col("accessionNumber").alias("accession_number"), F.lit(True).alias("unresolved")).distinct()
    resolved = after.where("timestamp_reference_id is not null").select(
        F.col("accessionNumber").alias("accession_number"), F.lit(True).alias("resolved")).distinct()
    empty = reports.where("matched = 0").select(
        F.col("block_name").alias("source_file"), "retrieved_at", F.lit(None).cast("string").alias("accession_number"))
    seen = live.select("source_file", "retrieved_at", "accession_number").unionByName(empty).distinct()
    matched = seen.join(held.withColumn("held", F.lit(True)), ["source_file", "accession_number"], "left").join(
        unresolved, "accession_number", "left").join(resolved, "accession_number", "left")
    rounds = matched.groupBy("source_file", "retrieved_at").agg(
        F.count_if("held").alias("matched"), F.count_if(F.expr("held and unresolved")).alias("unresolved_before"),
        F.count_if(F.expr("held and unresolved and resolved")).alias("resolved_after"))
    return rounds.join(sizes, "source_file", "left").select(
        "source_file", "retrieved_at", F.coalesce("targets", F.lit(0)).cast("bigint").alias("targets"),
        "matched", "unresolved_before", "resolved_after")


def names_at_acceptance(release: DataFrame, companies: DataFrame, former_names: DataFrame) -> DataFrame:
    """The names that each release row's company bore on the New York day of its acceptance.

    A former name counts within its date range, the current one after all former ranges. Where several
    documents describe one filer, each is judged alone. Former names with a gap in name or range are ignored.
    """
    known = former_names.dropna(subset=["name", "from", "to"]).groupBy("cik", "source_file").agg(
        F.collect_set(F.struct("name", "from", "to")).alias("former"), F.max("to").alias("last"))
    documents = companies.select("cik", "source_file", "name").join(known, ["cik", "source_file"], "left")
    filers = documents.groupBy("cik").agg(F.collect_list(F.struct("name", "former", "last")).alias("documents"))
    day = F.to_date(ny_clock("acceptanceDateTime"))
    rows = release.select("release_row", "cik", "accessionNumber", day.alias("accepted_on")).join(filers, "cik")

    def borne(document: Column) -> Column:
        within = F.filter(document["former"], lambda f: F.col("accepted_on").between(f["from"], f["to"]))
        later = F.col("accepted_on").isNotNull() & (document["last"].isNull() | (F.col("accepted_on") > document["last"]))
        names = F.coalesce(F.transform(within, lambda f: f["name"]), F.array().cast("array<string>"))
        return F.concat(names, F.when(later, F.array(document["name"])).otherwise(F.array().cast("array<string>")))
    names = F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.transform("documents", borne)))))
    return rows.select("release_row", "cik", "accessionNumber", "accepted_on", names.alias("names"))


def judged_by_headers(release: DataFrame, sgml: DataFrame) -> DataFrame:
    """Release rows (accession, provenance, instant) beside the one instant that their filing headers agree on."""
    valid = sgml.filter("acceptance_datetime is not null and error is null").groupBy("accession_number").agg(
        F.min("acceptance_datetime").alias("clock"), F.max("acceptance_datetime").alias("latest")).filter("clock = latest")
    truth = valid.select(F.col("accession_number").alias("accessionNumber"), ny_instant("clock").alias("header_instant"))
    return release.select("accessionNumber", "timestamp_provenance", F.col("acceptanceDateTime").alias("instant")).join(truth, "accessionNumber")


def scores_by_provenance(judged: DataFrame) -> DataFrame:
    """How often the rows of each provenance have their header's instant."""
    return judged.groupBy("timestamp_provenance").agg(
        F.count_distinct("accessionNumber").alias("accessions"), F.count(F.lit(1)).alias("rows_n"),
        F.count_if(F.col("instant") == F.col("header_instant")).alias("agreements"),
        F.count_if(F.col("instant") != F.col("header_instant")).alias("disagreements"))


def resolution_changes(old: DataFrame, new: DataFrame, fetched: DataFrame) -> DataFrame:
    """Accessions whose resolved instant or provenance differs, and whether a valid header was ``fetched`` for them."""
    def side(resolved: DataFrame, name: str) -> DataFrame:
        return resolved.select("accession_number", F.col("corrected_instant").alias(f"{name}_instant"), F.col("provenance").alias(f"{name}_provenance"))
    valid = fetched.filter("acceptance_datetime is not null and error is null").select("accession_number", F.lit(True).alias("fetched")).distinct()
    both = side(old, "old").join(side(new, "new"), "accession_number", "full")
    same = F.col("old_instant").eqNullSafe(F.col("new_instant")) & F.col("old_provenance").eqNullSafe(F.col("new_provenance"))
    return both.filter(~same).join(valid, "accession_number", "left").fillna(False, "fetched")
