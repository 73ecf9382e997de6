"""Lease sales: the enriched monthly fact, portfolio revenue, retailer scorecard,
tenant / chain rankings with three years of history, tenant lists.

Fact filters are tested on the raw text (before trimming), as the business
rules were written: a padded 'N ' is not 'N', a padded building id is kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallmetrics.functions.columns import date_from_key, sum_or_zero, trim_strings
from mallmetrics.operators.periods import compare_periods, period_envelope, select_periods
from mallmetrics.operators.reshape import month_year_table
from mallmetrics.plans.traffic import AS_OF, TRAFFIC_DAILY_CLEAN_SQL, traffic_daily_clean
from mallmetrics.session import checkpointed
from mallmetrics.sources import read_table, write_csv, write_table
from mallmetrics.sources.releases import publish_set
from mallmetrics.sources.tables import day_of

FIRST_DATE_KEY = 20151231
EXCLUDED_BUILDING = "B0900"
KEPT_CATEGORIES = ("Apparel", "Accessories")
ATHLETIC_SUBCATEGORY = "Active"
RANKING_YEARS = [2021, 2020, 2019]
LARGE_TENANT_SQFT = 20_000
REVENUE_YEARS = [2017, 2018, 2019, 2020, 2021]
MONEY_SUM = "decimal(29,4)"


def _report_month(as_of: dt.date) -> dt.date:
    """First day of the report month of `as_of` (see calendar.report_date)."""
    back = 2 if as_of.day < 20 else 1
    y, m = as_of.year, as_of.month - back
    while m <= 0:
        y, m = y - 1, m + 12
    return dt.date(y, m, 1)


def ranking_years(as_of: dt.date) -> list[int]:
    """The last three years whose December was reported by `as_of`, latest first."""
    month = _report_month(as_of)
    last = month.year if month.month == 12 else month.year - 1
    return [last, last - 1, last - 2]


def categorize(df: DataFrame) -> DataFrame:
    """commercial_cat, commercial_subcat and categories from trimmed descriptions."""
    cat = F.when(F.col("category_desc").isin(list(KEPT_CATEGORIES)), F.col("category_desc")).otherwise("All Other")
    sub = F.when(F.col("subcategory_desc") == ATHLETIC_SUBCATEGORY, "Athletic").otherwise("All Other SubCat")
    return (df.withColumns({"commercial_cat": cat, "commercial_subcat": sub})
            .withColumn("categories", F.when(F.col("commercial_subcat") == "Athletic", "Athletic")
                        .otherwise(F.col("commercial_cat"))))


def lease_sales_enriched(spark: SparkSession, tables: str, months: tuple | None = None) -> DataFrame:
    """Monthly lease sales star-joined to centers and tenants, trimmed, categorised,
    with sales per square foot.  `months` = (first, last) date restricts the
    fact's integer date key at the scan."""
    fact = (read_table(spark, tables, "lease_sales")
            .where((F.col("date_key") > FIRST_DATE_KEY) & (F.col("bldg_id") != EXCLUDED_BUILDING)))
    if months:
        first, last = months[:2]
        fact = fact.where(F.col("date_key").between(first.year * 10000 + first.month * 100,
                                                    last.year * 10000 + last.month * 100 + 99))
    centers = read_table(spark, tables, "centers").select("center_id", "bldg_group_name")
    tenants = read_table(spark, tables, "tenants").select(
        "tenant_key", "tenant_name", "chain_name", "brand_tier", "category_desc", "subcategory_desc")
    joined = (fact.join(centers, "center_id", "left").join(tenants, "tenant_key", "left")
              .select("lease_key", "date_key", "center_id", "bldg_group_name", "tenant_key", "tenant_name",
                      "chain_name", "brand_tier", "is_temp", "is_nonreporting", "last_lsf", "sales_1m",
                      "sales_12m", "category_desc", "subcategory_desc"))
    t = categorize(trim_strings(joined))
    lsf = F.col("last_lsf")
    spsf = F.when(lsf.isNull() | (lsf == 0), F.lit(0).cast("decimal(19,4)")).otherwise(
        F.round(F.col("sales_1m") / lsf.cast("decimal(24,6)"), 4).cast("decimal(19,4)"))
    return t.select("lease_key", "date_key", F.trunc(date_from_key("date_key"), "month").alias("month"),
                    "center_id", "bldg_group_name", "tenant_key", "tenant_name", "chain_name", "brand_tier",
                    "is_temp", "is_nonreporting", "last_lsf", "sales_1m", "sales_12m",
                    "commercial_cat", "commercial_subcat", "categories", spsf.alias("adjust_spsf"))


def save_lease_sales_enriched(df: DataFrame, path: str) -> str:
    """Write the enriched fact partitioned by month, replacing earlier output."""
    return write_table(df, path, ["month"])


def sales_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """Portfolio sales per month (returns count, nulls ignored)."""
    e = lease_sales_enriched(spark, tables)
    return e.groupBy("month").agg(sum_or_zero("sales_1m").cast(MONEY_SUM).alias("sales"))


def revenue_month_year_actuals(spark: SparkSession, tables: str, years: list[int] = REVENUE_YEARS) -> DataFrame:
    """Month-by-year portfolio sales."""
    t = month_year_table(sales_monthly(spark, tables), "month", "sales", years, null_poisons=False)
    return t.select("month_num", "month_name", *[F.col(f"y{y}").cast(MONEY_SUM).alias(f"y{y}") for y in years],
                    "business_goal")


def retailer_sales_scorecard(spark: SparkSession, tables: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Retailer sales of locked month / locked year-to-date, CY / LY / LY2, by
    portfolio, commercial category and sub-category."""
    month_cap = _report_month(as_of)
    periods = select_periods(read_table(spark, tables, "date_periods"), ["Lck-MTD", "Lck-YTD"])
    env = period_envelope(periods)
    e = (lease_sales_enriched(spark, tables, env).where(F.col("month") <= F.lit(month_cap))
         .withColumn("day", F.last_day("month")))
    groupings = [("All", F.lit("Portfolio")), ("CommercialCat", F.col("commercial_cat")),
                 ("CommercialSubCat", F.col("commercial_subcat"))]
    return compare_periods(e, periods, "day", groupings, sum_or_zero("sales_1m").cast(MONEY_SUM), envelope=env)


def ranking_sales_clean(spark: SparkSession, tables: str, years: list[int] | None = None) -> DataFrame:
    """Year-end lease sales for the rankings: positive area, open centers,
    reporting permanent leases, trimmed names, categories and tier.

    Without `years`, those that the rankings of the report date compare."""
    year_ends = [year * 10000 + 1231 for year in years or ranking_years(day_of(tables, AS_OF))]
    fact = (read_table(spark, tables, "lease_sales")
            .where(F.col("date_key").isin(year_ends) & (F.col("last_lsf") > 0)
                   & (F.col("is_temp") == "N") & (F.col("is_nonreporting") == "N")))
    centers = read_table(spark, tables, "centers").select("center_id", "is_closed")
    tenants = read_table(spark, tables, "tenants").select(
        "tenant_key", "tenant_name", "chain_name", "brand_tier", "category_desc", "subcategory_desc")
    joined = (fact.join(centers, "center_id", "left")
              .where(~F.coalesce(F.col("is_closed"), F.lit(False)))
              .join(tenants, "tenant_key", "left")
              .select("lease_key", (F.col("date_key") / 10000).cast("int").alias("year"), "tenant_name",
                      "chain_name", "brand_tier", "category_desc", "subcategory_desc", "sales_1m", "sales_12m"))
    return categorize(trim_strings(joined)).select(
        "lease_key", "year", "tenant_name", "chain_name", "categories", "brand_tier", "sales_1m", "sales_12m")


def top_with_history(clean: DataFrame, name: str, by: str | None, top_n: int,
                     rank_filter: Column | None = None, years: list[int] = RANKING_YEARS) -> DataFrame:
    """Top `top_n` names of the first year in `years` by 12-month sales, with
    each year's aggregate side by side.

    One aggregation per (year, name[, by]) is computed once (checkpointed: it
    is small, one row per name and year) and reused three times: for the
    portfolio totals (one scalar subquery over it), for the ranking
    (`orderBy().limit()` keeps only `top_n` rows per task before the final
    merge) and for the history (the ranked list, at most `top_n` rows, is
    broadcast to the aggregate).  Names match null-safely; a name ranked twice
    brings its history once per rank.
    """
    current = years[0]
    keys = ["year", name] + ([by] if by else [])
    agg = checkpointed(clean.groupBy(*keys)
                       .agg(sum_or_zero("sales_1m").cast(MONEY_SUM).alias("gross_1m"),
                            sum_or_zero("sales_12m").cast(MONEY_SUM).alias("gross_12m"),
                            F.countDistinct("lease_key").alias("uniq_leases")))
    totals = agg.agg(F.struct(F.sum("gross_1m").cast("double").alias("t1"),
                              F.sum("gross_12m").cast("double").alias("t12"))).scalar()
    agg = agg.select(
        *keys, "gross_1m", "gross_12m", "uniq_leases",
        (F.col("gross_1m").cast("double") / F.nullif(totals["t1"], F.lit(0.0))).alias("perc_1m"),
        (F.col("gross_12m").cast("double") / F.nullif(totals["t12"], F.lit(0.0))).alias("perc_12m"))
    candidates = agg.where(F.col("year") == current)
    if rank_filter is not None:
        candidates = candidates.where(rank_filter)
    order = [F.col("gross_12m").desc_nulls_last(), F.col(name).asc_nulls_last()] + \
            ([F.col(by).asc_nulls_last()] if by else [])
    top = candidates.orderBy(*order).limit(top_n).select("gross_12m", name, *([by] if by else []))
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                        F.col(name).alias("_rname"))
    matched = agg.join(F.broadcast(ranked), F.col(name).eqNullSafe(F.col("_rname")), "inner")
    out_keys = ["rank"] + ([by] if by else [])
    cols = []
    for y in years:
        is_y = F.col("year") == y
        for c in [name, "gross_1m", "gross_12m", "uniq_leases", "perc_1m", "perc_12m"]:
            cols.append(F.max(F.when(is_y, F.col(c))).alias(f"{c}_{y}"))
    return matched.groupBy(*out_keys).agg(*cols).orderBy(*out_keys)


def top25_tenants_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Top 25 tenant names of the last full year outside 'All Other', three years side by side."""
    return top_with_history(ranking_sales_clean(spark, tables), "tenant_name", "categories", 25,
                            F.col("categories") != "All Other", ranking_years(day_of(tables, AS_OF)))


def top100_tenants_by_tier(spark: SparkSession, tables: str) -> DataFrame:
    """Top 100 tier-labelled tenant names of the last full year, three years side by side."""
    return top_with_history(ranking_sales_clean(spark, tables), "tenant_name", "brand_tier", 100,
                            F.col("brand_tier").isNotNull(), ranking_years(day_of(tables, AS_OF)))


def top25_chains(spark: SparkSession, tables: str) -> DataFrame:
    """Top 25 chains of the last full year (a null chain is one group), three years side by side."""
    return top_with_history(ranking_sales_clean(spark, tables), "chain_name", None, 25, years=ranking_years(day_of(tables, AS_OF)))


def export_rankings(spark: SparkSession, tables: str, out_dir: str) -> dict[str, str]:
    """Write the three rankings as CSV and make them visible together (see `published_set`)."""
    outputs = {"top25_tenants_by_category": top25_tenants_by_category,
               "top100_tenants_by_tier": top100_tenants_by_tier, "top25_chains": top25_chains}
    return publish_set({n: fn(spark, tables) for n, fn in outputs.items()}, out_dir, write_csv)


def tenant_category_map(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (tenant_name, chain_name, commercial_cat, categories) combinations."""
    return lease_sales_enriched(spark, tables).select(
        "tenant_name", "chain_name", "commercial_cat", "categories").distinct()


def large_tenants(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (tenant_name, categories) of tenants with at least 20,000 sq ft in some month."""
    return (lease_sales_enriched(spark, tables).where(F.col("last_lsf") >= LARGE_TENANT_SQFT)
            .select("tenant_name", "categories").distinct())


def sales_per_vehicle_monthly(spark: SparkSession, tables: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly portfolio sales per vehicle; months with only one side are kept."""
    traffic = (traffic_daily_clean(spark, tables, as_of)
               .groupBy(F.trunc("date", "month").alias("month"))
               .agg(F.sum("traffic").cast("long").alias("total_traffic")))
    joined = traffic.join(sales_monthly(spark, tables), "month", "full_outer")
    t = F.col("total_traffic")
    return joined.select("month", "total_traffic", "sales",
                         F.when(t.isNotNull() & (t != 0) & F.col("sales").isNotNull(),
                                F.col("sales").cast("double") / t.cast("double")).alias("sales_per_car"))


# Reference SQL (DuckDB, UTC session).
LEASE_SALES_ENRICHED_SQL = """
WITH j AS (
  SELECT f.lease_key, f.date_key, f.center_id, trim(c.bldg_group_name) AS bldg_group_name, f.tenant_key,
         trim(t.tenant_name) AS tenant_name, trim(t.chain_name) AS chain_name, trim(t.brand_tier) AS brand_tier,
         trim(f.is_temp) AS is_temp, trim(f.is_nonreporting) AS is_nonreporting, f.last_lsf, f.sales_1m,
         f.sales_12m, trim(t.category_desc) AS cat, trim(t.subcategory_desc) AS sub
  FROM lease_sales f LEFT JOIN centers c USING (center_id) LEFT JOIN tenants t USING (tenant_key)
  WHERE f.date_key > 20151231 AND f.bldg_id <> 'B0900'
), k AS (
  SELECT *, CASE WHEN cat IN ('Apparel', 'Accessories') THEN cat ELSE 'All Other' END AS commercial_cat,
         CASE WHEN sub = 'Active' THEN 'Athletic' ELSE 'All Other SubCat' END AS commercial_subcat
  FROM j
)
SELECT lease_key, date_key, make_date(date_key // 10000, (date_key // 100) % 100, 1) AS month, center_id,
       bldg_group_name, tenant_key, tenant_name, chain_name, brand_tier, is_temp, is_nonreporting, last_lsf,
       sales_1m, sales_12m, commercial_cat, commercial_subcat,
       CASE WHEN commercial_subcat = 'Athletic' THEN 'Athletic' ELSE commercial_cat END AS categories,
       CASE WHEN last_lsf IS NULL OR last_lsf = 0 THEN CAST(0 AS DECIMAL(19,4))
            ELSE CAST(ROUND(sales_1m / CAST(last_lsf AS DECIMAL(24,6)), 4) AS DECIMAL(19,4)) END AS adjust_spsf
FROM k
"""

_ENRICHED = "WITH e AS (" + LEASE_SALES_ENRICHED_SQL + ")"

SALES_MONTHLY_SQL = _ENRICHED + """
SELECT month, CAST(COALESCE(SUM(sales_1m), 0) AS DECIMAL(29,4)) AS sales FROM e GROUP BY month
"""

TENANT_CATEGORY_MAP_SQL = _ENRICHED + """
SELECT DISTINCT tenant_name, chain_name, commercial_cat, categories FROM e
"""

LARGE_TENANTS_SQL = _ENRICHED + """
SELECT DISTINCT tenant_name, categories FROM e WHERE last_lsf >= 20000
"""

RANKING_SALES_CLEAN_SQL = """
WITH j AS (
  SELECT f.lease_key, CAST(f.date_key // 10000 AS INTEGER) AS year, trim(t.tenant_name) AS tenant_name,
         trim(t.chain_name) AS chain_name, trim(t.brand_tier) AS brand_tier, trim(t.category_desc) AS cat,
         trim(t.subcategory_desc) AS sub, f.sales_1m, f.sales_12m
  FROM lease_sales f LEFT JOIN centers c USING (center_id) LEFT JOIN tenants t USING (tenant_key)
  WHERE f.date_key IN (20191231, 20201231, 20211231) AND f.last_lsf > 0
    AND f.is_temp = 'N' AND f.is_nonreporting = 'N' AND NOT COALESCE(c.is_closed, FALSE)
)
SELECT lease_key, year, tenant_name, chain_name,
       CASE WHEN sub = 'Active' THEN 'Athletic' WHEN cat IN ('Apparel', 'Accessories') THEN cat ELSE 'All Other' END AS categories,
       brand_tier, sales_1m, sales_12m
FROM j
"""

SALES_PER_VEHICLE_MONTHLY_SQL = """
WITH s AS (""" + SALES_MONTHLY_SQL + """),
clean AS (""" + TRAFFIC_DAILY_CLEAN_SQL + """),
t AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(SUM(traffic) AS BIGINT) AS total_traffic
      FROM clean GROUP BY 1)
SELECT COALESCE(t.month, s.month) AS month, t.total_traffic, s.sales,
       CAST(s.sales AS DOUBLE) / NULLIF(CAST(t.total_traffic AS DOUBLE), 0) AS sales_per_car
FROM t FULL OUTER JOIN s ON t.month = s.month
"""


def _ranking_sql(name: str, by: str | None, top_n: int, rank_filter: str) -> str:
    keys = f"year, {name}" + (f", {by}" if by else "")
    by_sel = f", a.{by}" if by else ""
    cols = []
    for y in RANKING_YEARS:
        for c in [name, "gross_1m", "gross_12m", "uniq_leases", "perc_1m", "perc_12m"]:
            cols.append(f"MAX({c}) FILTER (WHERE year = {y}) AS {c}_{y}")
    return "WITH c AS (" + RANKING_SALES_CLEAN_SQL + f"""),
a0 AS (SELECT {keys}, CAST(COALESCE(SUM(sales_1m), 0) AS DECIMAL(29,4)) AS gross_1m,
              CAST(COALESCE(SUM(sales_12m), 0) AS DECIMAL(29,4)) AS gross_12m,
              COUNT(DISTINCT lease_key) AS uniq_leases FROM c GROUP BY ALL),
tot AS (SELECT CAST(SUM(gross_1m) AS DOUBLE) AS t1, CAST(SUM(gross_12m) AS DOUBLE) AS t12 FROM a0),
a AS (SELECT a0.*, CAST(gross_1m AS DOUBLE) / NULLIF(t1, 0) AS perc_1m,
             CAST(gross_12m AS DOUBLE) / NULLIF(t12, 0) AS perc_12m FROM a0, tot),
r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY gross_12m DESC, {name} ASC NULLS LAST{by_sel.replace('a.', '')} ) AS INTEGER) AS rank,
             {name} AS rname
      FROM a WHERE year = 2021 AND {rank_filter} ORDER BY rank LIMIT {top_n}),
m AS (SELECT r.rank, a.* FROM a JOIN r ON a.{name} IS NOT DISTINCT FROM r.rname)
SELECT rank{', ' + by if by else ''}, {", ".join(cols)} FROM m GROUP BY rank{', ' + by if by else ''}
"""


TOP25_TENANTS_BY_CATEGORY_SQL = _ranking_sql("tenant_name", "categories", 25, "categories <> 'All Other'")
TOP100_TENANTS_BY_TIER_SQL = _ranking_sql("tenant_name", "brand_tier", 100, "brand_tier IS NOT NULL")
TOP25_CHAINS_SQL = _ranking_sql("chain_name", None, 25, "TRUE")


def _scorecard_sql():
    from mallmetrics.plans.traffic import scorecard_pivot_sql
    return _ENRICHED + """,
d AS (SELECT last_day(month) AS day, * FROM e WHERE month <= DATE '2021-12-01'),
g AS (SELECT 'All' AS grouping, 'Portfolio' AS group_value, day, sales_1m FROM d
      UNION ALL SELECT 'CommercialCat', commercial_cat, day, sales_1m FROM d
      UNION ALL SELECT 'CommercialSubCat', commercial_subcat, day, sales_1m FROM d),
agg AS (
  SELECT grouping, group_value, p.period_type, p.date_order, p.period_year,
         CAST(COALESCE(SUM(sales_1m), 0) AS DECIMAL(29,4)) AS gross, MIN(day) AS first_day, MAX(day) AS last_day
  FROM g JOIN date_periods p ON day BETWEEN p.start_date AND p.end_date
  WHERE p.period_type IN ('Lck-MTD', 'Lck-YTD') GROUP BY ALL
)
""" + scorecard_pivot_sql("grouping, group_value")


def _revenue_sql():
    from mallmetrics.plans.traffic import month_year_sql
    return month_year_sql("WITH s AS (" + SALES_MONTHLY_SQL + "), src AS (SELECT month AS date, sales FROM s)",
                          "sales", REVENUE_YEARS, null_poisons=False, cast="DECIMAL(29,4)")


RETAILER_SALES_SCORECARD_SQL = _scorecard_sql()
REVENUE_MONTH_YEAR_ACTUALS_SQL = _revenue_sql()
