"""Both zone readings of each raw clock, labelled against a known instant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockfix.functions.clocks import ny_instant, utc_instant, zone_label
from clockfix.operators.carry import prior_rows


def known_instants(prior: DataFrame) -> DataFrame:
    """Accessions whose previous rows carry exactly one distinct instant and no NULL one."""
    rows = prior_rows(prior).where(F.col("accession").isNotNull())
    agg = rows.groupBy("accession").agg(F.min("instant").alias("lo"), F.max("instant").alias("hi"),
                                       F.count_if(F.col("instant").isNull()).alias("nulls"))
    return agg.where((F.col("lo") == F.col("hi")) & (F.col("nulls") == 0)).select(
        F.col("accession").alias("accessionNumber"), F.col("lo").alias("known_instant"))


def interpret_clocks(rows: DataFrame, prior: DataFrame) -> DataFrame:
    """Each raw row of an accession with a known instant: UTC and NY readings and the label
    'utc', 'eastern' or 'anomalous' (also for a NULL clock)."""
    joined = rows.join(known_instants(prior), "accessionNumber")
    return joined.select("accessionNumber", "cik", "raw_clock",
                         utc_instant("raw_clock").alias("utc_instant"),
                         ny_instant("raw_clock").alias("ny_instant"), "known_instant",
                         zone_label("raw_clock", "known_instant", "anomalous").alias("label"))
