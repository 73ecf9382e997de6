"""Tenant and chain rankings of every year end, to follow names over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallmetrics.functions.columns import sum_or_zero
from mallmetrics.plans import sales
from mallmetrics.plans.traffic import AS_OF
from mallmetrics.session import checkpointed, shared_dir
from mallmetrics.sources.releases import publish_set
from mallmetrics.sources.tables import day_of

FIRST_YEAR = 2016
#: Places of each ranking.
PLACES = {"tenants_by_category": 25, "tenants_by_tier": 100, "chains": 25}


def yearly_rankings(clean: DataFrame) -> DataFrame:
    """The first places of each ranking and year by 12-month sales: ranking, year, rank, name,
    grouping (category or tier), gross_12m, uniq_leases, previous_rank.

    `clean` has the columns of `ranking_sales_clean`.  A row counts in up to three
    rankings, which share one aggregation.  Ties go by name, then by grouping.
    previous_rank is null for names that were not in the list a year earlier."""
    entry = lambda ranking, name, grouping: F.struct(F.lit(ranking).alias("ranking"), F.col(name).alias("name"), grouping.alias("grouping"))
    entries = F.array(F.when(F.col("categories") != "All Other", entry("tenants_by_category", "tenant_name", F.col("categories"))),
                      F.when(F.col("brand_tier").isNotNull(), entry("tenants_by_tier", "tenant_name", F.col("brand_tier"))),
                      entry("chains", "chain_name", F.lit(None).cast("string")))
    totals = (clean.select("year", "lease_key", "sales_12m", F.explode(entries).alias("entry")).where("entry is not null")
              .select("year", "lease_key", "sales_12m", "entry.*").groupBy("ranking", "year", "name", "grouping")
              .agg(sum_or_zero("sales_12m").cast(sales.MONEY_SUM).alias("gross_12m"), F.countDistinct("lease_key").alias("uniq_leases")))
    order = Window.partitionBy("ranking", "year").orderBy(F.desc_nulls_last("gross_12m"), F.asc_nulls_last("name"), F.asc_nulls_last("grouping"))
    places = F.create_map(*[F.lit(x) for pair in PLACES.items() for x in pair])
    # The first bound is a constant, so that tasks drop lower places before rows are exchanged.
    ranked = (totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= max(PLACES.values()))
              .where(F.col("rank") <= places[F.col("ranking")]))
    before = Window.partitionBy("ranking", "name", "grouping").orderBy("year")
    previous = F.when(F.lag("year").over(before) == F.col("year") - 1, F.lag("rank").over(before))
    return ranked.select("ranking", "year", "rank", "name", "grouping", "gross_12m", "uniq_leases", previous.alias("previous_rank"))


def ranking_history(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """The three rankings of every year end since 2016, published together in `folder` (by default a new shared one)."""
    last = sales.ranking_years(day_of(tables, AS_OF))[0]
    ranked = checkpointed(yearly_rankings(sales.ranking_sales_clean(spark, tables, list(range(FIRST_YEAR, last + 1)))))
    paths = publish_set({name: ranked.where(F.col("ranking") == name) for name in PLACES}, folder or shared_dir(spark, "rankings"))
    return spark.read.schema(ranked.schema).parquet(*paths.values())


# Reference SQL (DuckDB): each ranking on its own, over the same cleaned sales of all year ends.
_CLEAN_SQL = sales.RANKING_SALES_CLEAN_SQL.replace("f.date_key IN (20191231, 20201231, 20211231)",
                                             "f.date_key % 10000 = 1231 AND f.date_key BETWEEN 20160101 AND 20211231")


def _places_sql(ranking: str, name: str, grouping: str, condition: str) -> str:
    return f"""
SELECT '{ranking}' AS ranking, year, {name} AS name, {grouping} AS grouping,
       CAST(COALESCE(SUM(sales_12m), 0) AS DECIMAL(29,4)) AS gross_12m, COUNT(DISTINCT lease_key) AS uniq_leases,
       CAST(ROW_NUMBER() OVER (PARTITION BY year ORDER BY COALESCE(SUM(sales_12m), 0) DESC, {name} NULLS LAST, {grouping} NULLS LAST) AS INTEGER) AS rank
FROM c WHERE {condition} GROUP BY year, {name}, {grouping} QUALIFY rank <= {PLACES[ranking]}"""


RANKING_HISTORY_SQL = "WITH c AS (" + _CLEAN_SQL + "), r AS (" + " UNION ALL ".join([
    _places_sql("tenants_by_category", "tenant_name", "categories", "categories <> 'All Other'"),
    _places_sql("tenants_by_tier", "tenant_name", "brand_tier", "brand_tier IS NOT NULL"),
    _places_sql("chains", "chain_name", "CAST(NULL AS VARCHAR)", "TRUE")]) + """)
SELECT r.ranking, r.year, r.rank, r.name, r.grouping, r.gross_12m, r.uniq_leases, p.rank AS previous_rank
FROM r LEFT JOIN r p ON p.ranking = r.ranking AND p.year = r.year - 1 AND p.name IS NOT DISTINCT FROM r.name
                    AND p.grouping IS NOT DISTINCT FROM r.grouping
"""
