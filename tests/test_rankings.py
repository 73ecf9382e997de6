"""Rankings of every year end on hand-written rows, and outputs that are published as one set."""

from __future__ import annotations

import os
import tempfile

import pytest

from mallmetrics.plans import rankings, sales
from mallmetrics.sources.releases import publish_set, published_set
from mallmetrics.sources.sinks import write_table
from tests.conftest import table_dir

CLEAN = "lease_key long, year int, tenant_name string, chain_name string, categories string, brand_tier string, sales_12m decimal(19,4)"


def test_names_are_followed_from_year_to_year(spark):
    clean = spark.createDataFrame([
        (1, 2019, "Ash", "A", "Apparel", "T1", 10), (2, 2019, "Birch", None, "Apparel", None, 30), (3, 2019, "Cedar", "A", "All Other", "T1", 50),
        (1, 2020, "Ash", "A", "Apparel", "T1", 20), (4, 2020, "Ash", "A", "Apparel", "T1", 10), (2, 2020, "Birch", None, "Apparel", None, 30),
        (2, 2022, "Birch", None, "Apparel", None, None)], CLEAN.replace("decimal(19,4)", "int"))
    got = {(r.ranking, r.year, r["rank"]): (r.name, r.grouping, r.gross_12m, r.uniq_leases, r.previous_rank) for r in rankings.yearly_rankings(clean).collect()}
    assert got == {
        ("tenants_by_category", 2019, 1): ("Birch", "Apparel", 30, 1, None), ("tenants_by_category", 2019, 2): ("Ash", "Apparel", 10, 1, None),
        # Equal sales: the name decides.
        ("tenants_by_category", 2020, 1): ("Ash", "Apparel", 30, 2, 2), ("tenants_by_category", 2020, 2): ("Birch", "Apparel", 30, 1, 1),
        # The year before is missing, so there is no previous rank.
        ("tenants_by_category", 2022, 1): ("Birch", "Apparel", 0, 1, None),
        ("tenants_by_tier", 2019, 1): ("Cedar", "T1", 50, 1, None), ("tenants_by_tier", 2019, 2): ("Ash", "T1", 10, 1, None),
        ("tenants_by_tier", 2020, 1): ("Ash", "T1", 30, 2, 2),
        ("chains", 2019, 1): ("A", None, 60, 2, None), ("chains", 2019, 2): (None, None, 30, 1, None),
        ("chains", 2020, 1): ("A", None, 30, 2, 1), ("chains", 2020, 2): (None, None, 30, 1, 2),
        ("chains", 2022, 1): (None, None, 0, 1, None)}


def test_places_end_at_the_size_of_the_ranking(spark):
    clean = spark.createDataFrame([(i, 2021, f"n{i:03}", f"c{i:03}", "Apparel", "T1", i) for i in range(150)], CLEAN.replace("decimal(19,4)", "int"))
    got = rankings.yearly_rankings(clean).groupBy("ranking").count().collect()
    assert {r.ranking: r["count"] for r in got} == rankings.PLACES


def test_a_stopped_export_leaves_the_old_set_readable(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="sets-"), "export")
    assert published_set(spark, folder) == {}
    numbers = lambda n: {"first": spark.range(n), "second": spark.range(2 * n)}
    counts = lambda: {name: spark.read.parquet(path).count() for name, path in published_set(spark, folder).items()}
    publish_set(numbers(3), folder)
    assert counts() == {"first": 3, "second": 6}

    def stops_at_second(df, path):
        if path.endswith("second"):
            raise OSError("no space left")
        return write_table(df, path)

    with pytest.raises(OSError):
        publish_set(numbers(5), folder, stops_at_second)
    assert counts() == {"first": 3, "second": 6}
    publish_set(numbers(5), folder)
    assert counts() == {"first": 5, "second": 10}


def test_the_three_rankings_are_exported_together(spark):
    folder = tempfile.mkdtemp(prefix="rankings-")
    written = sales.export_rankings(spark, table_dir("sf0.001"), folder)
    assert published_set(spark, folder) == written
    assert set(written) == {"top25_tenants_by_category", "top100_tenants_by_tier", "top25_chains"}
    chains = spark.read.option("header", True).csv(written["top25_chains"])
    assert chains.count() == sales.top25_chains(spark, table_dir("sf0.001")).count()
