"""The scheduled refresh: rebuild cleaned tables, scorecards, rankings, KPI
series, forecasts and goal tables for a report date, and write every output.

Every output is written with overwrite semantics into its own folder under
`out_dir`, so a rerun replaces rather than appends.  With `resume=True`, an
output whose folder already holds Spark's success marker is kept, so a run
stopped half way continues where it stopped.  Stages that later steps read
(the cleaned daily tables, the scenario grid) are read back from their
written copy, which also cuts their lineage.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallmetrics.plans import activity, contacts, forecasts, goals, members, receipts, sales, traffic, web
from mallmetrics.session import checkpoint_root, shared_dir
from mallmetrics.sources.tables import TablesOn
from mallmetrics.sources import write_csv, write_table

BUNDLE_COLUMNS = ["source", "lookup", "type_name", "grouping", "group_value", "period_type", "gross_cy",
                  "gross_ly", "gross_ly2", "dates_cy", "dates_ly", "dates_ly2", "year_cy", "year_ly", "year_ly2",
                  "perc_cy_ly", "perc_cy_ly2"]


def scorecard_bundle(cards: dict[str, DataFrame]) -> DataFrame:
    """Stack scorecards by column name with a source tag and a lookup key
    'source|type_name|grouping|group_value|period_type' (null parts as 'NA')."""
    out = None
    for source, df in cards.items():
        d = df
        for c in ["type_name", "grouping", "group_value"]:
            if c not in d.columns:
                d = d.withColumn(c, F.lit(None).cast("string"))
        d = d.withColumn("source", F.lit(source))
        for g in ["gross_cy", "gross_ly", "gross_ly2"]:
            d = d.withColumn(g, F.col(g).cast("double"))
        key = F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("NA"))
                                 for c in ["source", "type_name", "grouping", "group_value", "period_type"]])
        d = d.withColumn("lookup", key).select(*BUNDLE_COLUMNS)
        out = d if out is None else out.unionByName(d)
    return out


SCORECARDS = {
    "traffic": lambda spark, tables, as_of: traffic.traffic_scorecard(spark, tables, as_of),
    "retail": lambda spark, tables, as_of: sales.retailer_sales_scorecard(spark, tables, as_of),
    "receipts": lambda spark, tables, as_of: receipts.receipts_scorecard(spark, tables),
    "loyalty": lambda spark, tables, as_of: members.loyalty_health_scorecard(spark, tables),
    "csr_wifi": lambda spark, tables, as_of: contacts.csr_wifi_scorecard(spark, tables),
    "active": lambda spark, tables, as_of: activity.active_members_scorecard(spark, tables),
}


def scorecards(spark: SparkSession, tables: str, as_of: dt.date = traffic.AS_OF) -> dict[str, DataFrame]:
    """Every scorecard as a DataFrame.  Each build runs a small job (its period
    envelope) and plans its query on the driver, so the six are built from
    concurrent threads."""
    with ThreadPoolExecutor(max_workers=len(SCORECARDS)) as pool:
        futures = {name: pool.submit(build, spark, tables, as_of) for name, build in SCORECARDS.items()}
        return {name: f.result() for name, f in futures.items()}


def scorecard_bundle_export(spark: SparkSession, tables: str, as_of: dt.date = traffic.AS_OF) -> DataFrame:
    """All scorecards in one keyed table (write it with `write_scorecard_bundle`)."""
    return scorecard_bundle(scorecards(spark, tables, as_of))


def write_scorecard_bundle(df: DataFrame, path: str) -> str:
    """One CSV file with header and NA for null (the bundle is small: groups x periods)."""
    return write_csv(df.orderBy("lookup"), path)


def _done(spark: SparkSession, path: str) -> bool:
    """Whether a complete earlier write left its success marker at `path`
    (resolved by Spark, so any file system URI works)."""
    try:
        spark.read.text(os.path.join(path, "_SUCCESS"))
        return True
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise


# Independent outputs are submitted from this many threads at once, so the
# cluster keeps working while the driver plans the next job (Spark schedules
# concurrent jobs of one application side by side).
REFRESH_PARALLEL_JOBS = 4
#: Month-by-year tables begin with this year and end with that of the report date.
FIRST_GOAL_YEAR = 2017


def refresh_dir(out_dir: str, as_of: dt.date) -> str:
    """The folder of the outputs of one report date."""
    return os.path.join(out_dir, f"report_date={as_of.isoformat()}")


def kpi_refresh(spark: SparkSession, tables: str, out_dir: str, as_of: dt.date = traffic.AS_OF,
                resume: bool = False, parallel_jobs: int = REFRESH_PARALLEL_JOBS) -> DataFrame:
    """Rebuild and write every output for `as_of`; returns a manifest
    (output, path, format, status) in a fixed order.

    Every output is made from what was known at the end of `as_of`.  Each report
    date has a folder of its own below `out_dir`, so `resume` continues a stopped
    run and never keeps another date's outputs.

    Two phases: first the cleaned stages, staged scorecards, rankings,
    cohort and seasonal reports and the scenario grid (all independent);
    then the outputs made from staged copies (scorecard CSVs, the bundle,
    goal tables).  Within a phase outputs are written concurrently."""
    checkpoint_root(spark)   # settle the shared folder before any thread uses it
    tables = TablesOn(tables, as_of)
    out_dir = refresh_dir(out_dir, as_of)

    def path_of(name: str) -> str:
        return os.path.join(out_dir, name)

    def emit(name: str, build, fmt: str = "parquet", partition_by: list[str] | None = None) -> tuple:
        path = path_of(name)
        if resume and _done(spark, path):
            return name, path, fmt, "kept"
        df = build()
        if fmt == "csv":
            write_csv(df, path)
        else:
            write_table(df, path, partition_by)
        return name, path, fmt, "written"

    def run_phase(tasks: list[tuple]) -> list[tuple]:
        with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
            futures = [pool.submit(emit, *task) for task in tasks]
            return [f.result() for f in futures]

    csv = "csv"
    year = as_of.year
    years, full_years = list(range(FIRST_GOAL_YEAR, year + 1)), list(range(FIRST_GOAL_YEAR, year))
    first = [
        # cleaned stage tables
        ("traffic_daily_clean", lambda: traffic.traffic_daily_clean(spark, tables, as_of)
         .withColumn("year", F.year("date")), "parquet", ["year"]),
        ("receipts_valid", lambda: receipts.receipts_valid_clean(spark, tables)
         .withColumn("created_month", F.trunc("created_day", "month")), "parquet", ["created_month"]),
        ("lease_sales_enriched", lambda: sales.lease_sales_enriched(spark, tables), "parquet", ["month"]),
        ("wifi_daily_optins", lambda: contacts.wifi_daily_optins(spark, tables, as_of)),
        ("new_members_daily_by_channel", lambda: members.new_members_daily_by_channel(spark, tables)),
        ("web_sessions_daily", lambda: web.web_sessions_daily_load(spark, tables)),
        ("receipts_daily_funnel", lambda: receipts.receipts_daily_funnel(spark, tables)),
        # forecasts: the whole scenario grid in one job (read back for the goal tables)
        ("kpi_scenario_grid", lambda: forecasts.kpi_scenario_grid(spark, tables), "parquet", ["series_id"]),
        # scorecards, each computed once into a Parquet stage
        *[(f"stage/scorecard_{name}", lambda build=build: build(spark, tables, as_of))
          for name, build in SCORECARDS.items()],
        ("traffic_center_drilldown", lambda: traffic.traffic_center_drilldown(spark, tables, as_of), csv),
        # rankings and tenant lists
        ("top25_tenants_by_category", lambda: sales.top25_tenants_by_category(spark, tables), csv),
        ("top100_tenants_by_tier", lambda: sales.top100_tenants_by_tier(spark, tables), csv),
        ("top25_chains", lambda: sales.top25_chains(spark, tables), csv),
        ("tenant_category_map", lambda: sales.tenant_category_map(spark, tables), csv),
        ("large_tenants", lambda: sales.large_tenants(spark, tables), csv),
        # series and cohorts
        ("sales_per_vehicle_monthly", lambda: sales.sales_per_vehicle_monthly(spark, tables, as_of), csv),
        ("active_member_history", lambda: activity.active_member_history(spark, tables)),
        ("same_year_conversion", lambda: members.same_year_conversion(spark, tables), csv),
        ("receipt_retention_flags", lambda: members.receipt_retention_flags(spark, tables), csv),
        # receipts seasonal trends (report tables next to the receipts goal table)
        ("receipts_first_month_matrix", lambda: receipts.receipts_first_month_matrix(spark, tables, full_years), csv),
        ("receipt_customers_per_year", lambda: receipts.receipt_customers_per_year(spark, tables, [FIRST_GOAL_YEAR - 1, *full_years]), csv),
        ("receipt_customers_month_share", lambda: receipts.receipt_customers_month_share(spark, tables), csv),
        ("traffic_goal_display", lambda: traffic.traffic_goal_display(spark, tables, as_of, years), csv),
    ]
    manifest = run_phase(first)

    staged = {name: spark.read.parquet(path_of(f"stage/scorecard_{name}")) for name in SCORECARDS}
    grid = spark.read.parquet(path_of("kpi_scenario_grid"))
    daily_traffic = lambda: traffic.month_year_from_daily(spark.read.parquet(path_of("traffic_daily_clean")), years)

    def goal(actuals, series_id, columns, keys=None, clamp=False):
        return lambda: goals.goal_table(actuals(), grid.where(F.col("series_id").isin(series_id)), columns,
                                        keys=keys, clamp_negative=clamp, year=year)

    member_fc = grid.where(F.col("series_id").startswith("members_")).withColumns({
        "web_cent": F.when(F.col("series_id") == "members_web", "Web").otherwise("Center"),
        "label": F.regexp_replace("label", "[CW]$", "")})
    high_low_mid = {label: f"fc{year}_{label.lower()}" for label in ("High", "Low", "Mid")}
    m1_m4 = {f"M{i}": f"fc{year}_m{i}" for i in range(1, 5)}
    second = [
        *[(f"scorecard_{name}", lambda df=df: df, csv) for name, df in staged.items()],
        ("scorecard_bundle", lambda: scorecard_bundle(staged).orderBy("lookup"), csv),
        ("traffic_month_year_actuals", daily_traffic, csv),
        ("traffic_goal_table", goal(daily_traffic, ["traffic"], high_low_mid), csv),
        ("revenue_goal_table", goal(lambda: sales.revenue_month_year_actuals(spark, tables, full_years), ["revenue"],
                                    high_low_mid), csv),
        ("wifi_goal_table", goal(lambda: contacts.wifi_month_year_actuals(spark, tables, years), ["wifi"], m1_m4), csv),
        ("receipts_goal_table", goal(lambda: receipts.receipts_month_year_actuals(spark, tables, years), ["receipts"],
                                     m1_m4), csv),
        ("web_sessions_goal_table", goal(lambda: web.web_sessions_month_year_actuals(spark, tables, years), ["web"],
                                         {label: f"fc{year}_{label.lower()}" for label in ("Flat", "High", "Mid")}), csv),
        ("new_member_goal_tables", lambda: goals.goal_table(
            members.new_member_month_year_actuals(spark, tables, years), member_fc,
            {f"M{i}": f"fc{year}_m{i}" for i in range(1, 4)}, keys=["web_cent"], clamp_negative=True, year=year),
         csv),
    ]
    manifest += run_phase(second)
    return spark.createDataFrame(manifest, "output string, path string, format string, status string")


def kpi_refresh_entry(spark: SparkSession, tables: str, out_dir: str | None = None,
                      as_of: dt.date = traffic.AS_OF, resume: bool = False) -> DataFrame:
    """Scheduled entry point.  Without `out_dir`, outputs go to a new folder
    under the session's shared checkpoint root."""
    return kpi_refresh(spark, tables, out_dir or shared_dir(spark, "kpi-refresh"), as_of, resume)


def _bundle_sql():
    parts = [("traffic", traffic.TRAFFIC_SCORECARD_SQL, "NULL", "grouping", "group_value"),
             ("retail", sales.RETAILER_SALES_SCORECARD_SQL, "NULL", "grouping", "group_value"),
             ("receipts", receipts.RECEIPTS_SCORECARD_SQL, "type_name", "NULL", "NULL"),
             ("loyalty", members.LOYALTY_HEALTH_SCORECARD_SQL, "type_name", "grouping", "group_value"),
             ("csr_wifi", contacts.CSR_WIFI_SCORECARD_SQL, "NULL", "grouping", "group_value"),
             ("active", activity.ACTIVE_MEMBERS_SCORECARD_SQL, "NULL", "grouping", "group_value")]
    selects = []
    for source, sql, tn, g, gv in parts:
        selects.append(f"""
SELECT '{source}' AS source,
       concat_ws('|', '{source}', COALESCE(CAST({tn} AS VARCHAR), 'NA'), COALESCE(CAST({g} AS VARCHAR), 'NA'),
                 COALESCE(CAST({gv} AS VARCHAR), 'NA'), COALESCE(period_type, 'NA')) AS lookup,
       CAST({tn} AS VARCHAR) AS type_name, CAST({g} AS VARCHAR) AS grouping, CAST({gv} AS VARCHAR) AS group_value,
       period_type, CAST(gross_cy AS DOUBLE) AS gross_cy, CAST(gross_ly AS DOUBLE) AS gross_ly,
       CAST(gross_ly2 AS DOUBLE) AS gross_ly2, dates_cy, dates_ly, dates_ly2, year_cy, year_ly, year_ly2,
       perc_cy_ly, perc_cy_ly2
FROM ({sql}) s""")
    return "\nUNION ALL\n".join(selects)


# Reference SQL (DuckDB, UTC session) of the stacked scorecards.
SCORECARD_BUNDLE_EXPORT_SQL = _bundle_sql()
