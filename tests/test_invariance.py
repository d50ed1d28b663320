"""The corrected release does not depend on row order, partitioning or repeated observations."""

import os

from pyspark.sql import functions as F

from clockfix.functions.clocks import utc_clock
from clockfix.plans.reconcile import Reconciliation
from clockfix.sources import tables


def _release_rows(r: Reconciliation):
    df = r.release().select("cik", "accessionNumber", "source_file", "acceptanceDateTime",
                            utc_clock("acceptanceDateTime").alias("t"), "timestamp_provenance",
                            "timestamp_interpretation").drop("acceptanceDateTime")
    return sorted((tuple(x) for x in df.collect()), key=repr)


def test_release_is_invariant(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")

    def read(name):
        return tables.read_table(spark, folder, name)

    base = Reconciliation(read("filings"), read("prior_release"), read("live_obs"), read("sgml_obs"),
                          read("old_filings"), reuse=False)
    expected = _release_rows(base)
    assert len(expected) == read("filings").count()

    shuffled = {n: read(n).orderBy(F.rand(7)).repartition(5) for n in
                ("filings", "prior_release", "live_obs", "sgml_obs", "old_filings")}
    doubled_live = shuffled["live_obs"].unionByName(shuffled["live_obs"])
    doubled_sgml = shuffled["sgml_obs"].unionByName(shuffled["sgml_obs"])
    other = Reconciliation(shuffled["filings"], shuffled["prior_release"], doubled_live, doubled_sgml,
                           shuffled["old_filings"], reuse=False)
    assert _release_rows(other) == expected


def test_resolved_accessions_have_one_instant(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")

    def read(name):
        return tables.read_table(spark, folder, name)

    r = Reconciliation(read("filings"), read("prior_release"), read("live_obs"), read("sgml_obs"),
                       read("old_filings"), reuse=False)
    resolved = r.release().where(F.col("timestamp_reference_id").isNotNull())
    per_acc = resolved.groupBy("accessionNumber").agg(F.count_distinct("acceptanceDateTime").alias("n"))
    assert per_acc.where("n > 1").count() == 0
