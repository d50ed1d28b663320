"""Matching fetched live JSON files to the raw rows of queued blocks.

For every queued block the collector fetched the block's own file, then (while targets were
missing) the filer's root file and the history files it lists, in listed order. A target is
found in its own block (the last entry when listed twice), else in the root file, else in the
first history file listing it (first entry); each good download of that file gives an observation.
A bad attempt at a file does not count once the same file was fetched well for the block. Unequal accession and clock arrays fail the block
for its own or root file and skip a history file; a failed fetch or unreadable JSON ends the
search but keeps earlier matches. The search order is expressed as a rank, so all files of all blocks are
matched in one join instead of a loop per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FILE_SCHEMA = (
    "struct<filings: struct<recent: struct<accessionNumber: array<string>, acceptanceDateTime: array<string>>,"
    " files: array<struct<name: string>>>, accessionNumber: array<string>, acceptanceDateTime: array<string>>"
)
_VALID_NAME = r"^CIK[^/]*\.json$"


def _classified(responses: DataFrame) -> DataFrame:
    text = F.decode(F.col("body"), "UTF-8")
    doc = F.from_json(text, _FILE_SCHEMA)
    recent = doc.getField("filings").getField("recent")
    accs = F.when(recent.isNotNull(), F.coalesce(recent.getField("accessionNumber"), F.array())).otherwise(
        F.coalesce(doc.getField("accessionNumber"), F.array()))
    clocks = F.when(recent.isNotNull(), F.coalesce(recent.getField("acceptanceDateTime"), F.array())).otherwise(
        F.coalesce(doc.getField("acceptanceDateTime"), F.array()))
    file_name = F.regexp_extract(F.col("source_url"), r"([^/]+)$", 1)
    root_name = F.format_string("CIK%010d.json", F.col("cik"))
    kind = (F.when(file_name == F.col("source_file"), F.lit(0))
            .when(file_name == root_name, F.lit(1)).otherwise(F.lit(2)))
    return responses.select(
        F.col("source_file").alias("block"), F.col("cik").cast("bigint").alias("block_cik"),
        "source_url", "retrieved_at", F.col("error").alias("fetch_error"), file_name.alias("file_name"),
        kind.alias("tier"), F.col("body").isNull().alias("failed"),
        (F.col("body").isNotNull() & F.json_object_keys(text).isNull()).alias("unparsed"),
        accs.alias("accs"), clocks.alias("clocks"),
        doc.getField("filings").getField("files").alias("files"))


def match_live_responses(targets: DataFrame, responses: DataFrame,
                         follow_history: bool = True) -> tuple[DataFrame, DataFrame]:
    """Live observations and one fetch report per block.

    ``targets``: (cik, accession_number, zip_text, source_file) rows of queued blocks.
    ``responses``: fetched files (source_url, retrieved_at, body, error, source_file = the
    queued block, cik). Without ``follow_history`` only each block's own file is searched.
    """
    files = _classified(responses)
    if not follow_history:
        files = files.where(F.col("tier") == 0)
    # Listed order of history files, taken from the block's root file (its own file when the
    # block is the root).
    listed = files.where(F.col("tier") < 2).select(
        "block", F.posexplode(F.coalesce(F.col("files"), F.array())).alias("order", "ref")).select(
        "block", F.col("ref.name").alias("file_name"), "order")
    listed = listed.groupBy("block", "file_name").agg(F.min("order").alias("order"))
    ranked = files.join(listed, ["block", "file_name"], "left").withColumn(
        "order", F.when(F.col("tier") < 2, F.lit(-1)).otherwise(F.col("order")))
    ranked = ranked.where(F.col("order").isNotNull())
    unequal = F.size("accs") != F.size("clocks")
    good = ~F.col("failed") & ~F.col("unparsed") & ~unequal
    fetched = F.max(good).over(Window.partitionBy("block", "file_name"))
    ranked = ranked.withColumn("fetched", fetched).where(good | ~F.col("fetched"))
    # Where the search stopped: a failed fetch or unreadable JSON anywhere, or unequal arrays in
    # the own or root file.
    stop = (F.col("failed") | F.col("unparsed") | (unequal & (F.col("tier") < 2)))
    stop_reason = (F.when(F.col("failed"), F.coalesce(F.col("fetch_error"), F.lit("fetch failed")))
                   .when(F.col("unparsed"), F.concat(F.lit("JSONDecodeError: unreadable JSON in "), F.col("source_url")))
                   .otherwise(F.concat(F.lit("ValueError: Mismatched accession/timestamp arrays in "),
                                       F.col("source_url"))))
    stops = ranked.where(stop).groupBy("block").agg(
        F.min(F.struct("tier", "order", stop_reason.alias("reason"))).alias("stop"))
    usable = ranked.where(good).join(stops, "block", "left").where(
        F.col("stop").isNull()
        | (F.struct("tier", "order") < F.struct(F.col("stop.tier"), F.col("stop.order"))))
    entries = usable.select(
        "block", "tier", "order", "source_url", "retrieved_at",
        F.posexplode(F.arrays_zip("accs", "clocks")).alias("pos", "e")).select(
        "block", F.col("e.accs").alias("accession_number"), F.col("e.clocks").alias("clock"),
        "source_url", "retrieved_at", F.struct("tier", "order").alias("rank"),
        F.when(F.col("tier") == 0, -F.col("pos")).otherwise(F.col("pos")).alias("pos"))
    downloads = entries.groupBy("block", "accession_number", "rank", "source_url", "retrieved_at").agg(
        F.min_by("clock", "pos").alias("clock"))
    best = downloads.groupBy("block", "accession_number", "rank").agg(
        F.collect_set(F.struct("source_url", "clock", "retrieved_at")).alias("hits")).groupBy(
        "block", "accession_number").agg(F.min_by("hits", "rank").alias("hits"))
    valid_block = F.col("source_file").rlike(_VALID_NAME)
    t = targets.withColumn("valid_block", valid_block)
    matched = t.join(best.withColumnRenamed("block", "source_file"), ["source_file", "accession_number"], "left")
    observations = matched.where("valid_block").withColumn("hit", F.explode("hits")).select(
        F.col("hit.source_url").alias("source_url"), "accession_number",
        F.col("hit.clock").alias("acceptance_datetime_text"), F.col("hit.retrieved_at").alias("retrieved_at"),
        F.col("cik").cast("bigint").alias("cik"), "zip_text", "source_file")
    per_block = matched.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_n"),
        F.count_if(F.col("hits").isNotNull() & F.col("valid_block")).alias("matched"),
        F.first("valid_block").alias("valid_block"))
    fetches = files.groupBy(F.col("block").alias("source_file")).agg(
        F.count(F.lit(1)).alias("requests"), F.max("retrieved_at").alias("retrieved_at"))
    report = per_block.join(fetches, "source_file", "left").join(
        stops.withColumnRenamed("block", "source_file"), "source_file", "left")
    error = (F.when(~F.col("valid_block"), F.concat(F.lit("ValueError: Invalid submissions filename: "),
                                                    F.col("source_file")))
             .otherwise(F.col("stop.reason")))
    report = report.select(
        F.col("source_file").alias("block_name"), F.col("matched").cast("bigint").alias("matched"),
        (F.col("rows_n") - F.col("matched")).cast("bigint").alias("missing"), error.alias("error"),
        F.coalesce(F.col("requests"), F.lit(0)).cast("bigint").alias("requests"), "retrieved_at")
    return observations, report
