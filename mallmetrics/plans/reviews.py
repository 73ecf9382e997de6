"""Tables for KPI reviews: every KPI by month, by center, and as display text;
comparable-lease sales; reporting periods of any run day; what cleaning dropped.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallmetrics.functions.calendar import reporting_periods
from mallmetrics.functions.columns import sum_or_zero, utc_date, utc_ts
from mallmetrics.operators.reshape import add_total_row
from mallmetrics.plans import contacts, members, receipts, sales, traffic, web
from mallmetrics.session import shared_dir
from mallmetrics.sources import read_table, write_table

MONEY = "decimal(29,4)"
DISPLAY_YEARS = [2017, 2018, 2019, 2020, 2021, 2022]
CENTER_NAME_SUFFIXES = (" Outlet Center", " Outlets")


def kpi_monthly_trends(spark: SparkSession, tables: str, as_of: dt.date = traffic.AS_OF) -> DataFrame:
    """Monthly sums of every KPI series, labelled 'history' before the year of `as_of`, else 'current'.

    Daily distinct customers are added up.  New members are split by channel."""
    series = [("traffic", traffic.traffic_daily_clean(spark, tables, as_of), "date", "traffic"),
              ("revenue", sales.sales_monthly(spark, tables), "month", "sales"),
              ("receipts", receipts.receipts_daily_funnel(spark, tables), "date", "uniq_cust"),
              ("wifi", contacts.wifi_daily_optins(spark, tables), "date", "distc_cust"),
              ("web", web.web_sessions_daily_load(spark, tables), "date", "sessions"),
              ("new_members", members.new_members_daily_by_channel(spark, tables), "date", "new_mem_count")]
    months = [df.groupBy(F.lit(kpi).alias("kpi"),
                         (F.col("web_cent") if "web_cent" in df.columns else F.lit("Portfolio")).alias("channel"),
                         F.trunc(day, "month").alias("month")).agg(sum_or_zero(value).cast(MONEY).alias("value"))
              for kpi, df, day, value in series]
    era = F.when(F.col("month") < F.lit(dt.date(as_of.year, 1, 1)), "history").otherwise("current")
    return reduce(DataFrame.unionByName, months).select(
        "kpi", "channel", "month", F.year("month").alias("year"), F.month("month").alias("month_num"),
        era.alias("era"), "value")


def scaled_text(value: Column, digits: int, power: int = 0, suffix: str = "", currency: str = "") -> Column:
    """`value` / 10^power as text like '-$1,234.5K'; halves round away from zero."""
    unit = F.lit(1).cast("decimal(10,9)") if not power else F.lit(f"1e-{power}").cast("decimal(10,9)")
    scaled = F.round(F.abs(value.cast("decimal(24,4)")) * unit, digits)
    return F.concat(F.when(value < 0, "-").otherwise(""), F.lit(currency), F.format_number(scaled, digits), F.lit(suffix))


def money_text(value: Column, digits: int) -> Column:
    """Dollars in the largest of billions, millions and thousands that the amount reaches."""
    size = F.abs(value)
    return (F.when(size >= 10**9, scaled_text(value, digits, 9, "B", "$")).when(size >= 10**6, scaled_text(value, digits, 6, "M", "$"))
            .when(size >= 10**3, scaled_text(value, digits, 3, "K", "$")).otherwise(scaled_text(value, digits, currency="$")))


def kpi_goal_display(spark: SparkSession, tables: str) -> DataFrame:
    """Month-by-year tables of all KPIs but traffic as display text, with a total row over complete years."""
    new = members.new_member_month_year_actuals(spark, tables)
    total = F.col("month_num") == 13
    shown = {
        "revenue": (sales.revenue_month_year_actuals(spark, tables),
                    lambda v: F.when(total, money_text(v, 2)).otherwise(money_text(v, 1))),
        "receipts": (receipts.receipts_month_year_actuals(spark, tables), lambda v: scaled_text(v, 1, 3, "K")),
        "wifi": (contacts.wifi_month_year_actuals(spark, tables), lambda v: scaled_text(v, 1, 3, "K")),
        "web": (web.web_sessions_month_year_actuals(spark, tables), lambda v: scaled_text(v, 2, 6, "M")),
        "members_center": (new.where("web_cent = 'Center'"), lambda v: scaled_text(v, 0)),
        "members_web": (new.where("web_cent = 'Web'"), lambda v: scaled_text(v, 0)),
    }
    out = []
    for kpi, (table, text) in shown.items():
        years = [F.col(f"y{y}").cast(MONEY).alias(f"y{y}") if f"y{y}" in table.columns else F.lit(None).cast(MONEY).alias(f"y{y}")
                 for y in DISPLAY_YEARS]
        table = add_total_row(table.select("month_num", "month_name", *years), [f"y{y}" for y in DISPLAY_YEARS],
                              excluded=[f"y{DISPLAY_YEARS[-1]}"])
        out.append(table.select(F.lit(kpi).alias("kpi"), "month_num", "month_name",
                                *[F.coalesce(text(F.col(f"y{y}")), F.lit("-")).alias(f"t{y}") for y in DISPLAY_YEARS]))
    return reduce(DataFrame.unionByName, out)


def center_kpi_monthly(spark: SparkSession, tables: str, as_of: dt.date = traffic.AS_OF) -> DataFrame:
    """One row per center and month with rows in any source; a measure without rows there is null."""
    wifi = contacts.wifi_optin_rows(read_table(spark, tables, "contacts"), read_table(spark, tables, "contact_types"),
                                    members.closed_centers(spark, tables), as_of=as_of).dropDuplicates(["contact_id"])
    count = F.count(F.lit(1))
    sources = [
        (traffic.traffic_daily_clean(spark, tables, as_of), F.col("date"), {"traffic": F.sum("traffic").cast("long")}),
        (sales.lease_sales_enriched(spark, tables), F.col("month"), {"sales": sum_or_zero("sales_1m").cast(MONEY)}),
        (receipts.receipts_valid_clean(spark, tables), F.col("purchase_day"),
         {"receipts": count, "receipt_customers": F.countDistinct("customer_id")}),
        (members.new_member_lines(spark, tables), F.col("date"), {"new_members": count}),
        (wifi, utc_date("contact_date"), {"wifi_optins": count}),
    ]
    months = [df.groupBy("center_id", F.trunc(day, "month").alias("month")).agg(*[m.alias(n) for n, m in measures.items()])
              for df, day, measures in sources]
    names = [n for _, _, measures in sources for n in measures]
    panel = (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), months)
             .groupBy("center_id", "month").agg(*[F.max(n).alias(n) for n in names]))
    center = reduce(lambda name, suffix: F.replace(name, F.lit(suffix), F.lit("")), CENTER_NAME_SUFFIXES, F.trim("bldg_group_name"))
    centers = read_table(spark, tables, "centers").select("center_id", center.alias("center"), "region")
    per_car = F.when(F.col("traffic") != 0, F.col("sales").cast("double") / F.col("traffic"))
    return panel.join(centers, "center_id").select("center_id", "month", "center", "region", *names, per_car.alias("sales_per_car"))


def comparable_lease_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Sales of leases that reported in a month and in the same month a year earlier, by category and in all.

    Each report counts for its own month and as last year's for the month a
    year later, so one aggregation by lease brings both together."""
    reports = sales.lease_sales_enriched(spark, tables).where("sales_1m is not null")
    roles = reports.select("lease_key", "categories", F.inline(F.array(
        F.struct(F.col("month").alias("month"), F.col("sales_1m").alias("now"), F.lit(None).cast("decimal(19,4)").alias("before")),
        F.struct(F.add_months("month", 12).alias("month"), F.lit(None).cast("decimal(19,4)").alias("now"), F.col("sales_1m").alias("before")))))
    units = roles.groupBy("lease_key", "categories", "month").agg(F.sum("now").alias("now"), F.sum("before").alias("before")).where("now is not null")
    both = F.col("before").isNotNull()
    out = (units.select("month", "now", "before", F.explode(F.array("categories", F.lit("Portfolio"))).alias("category"))
           .groupBy("month", "category")
           .agg(F.count(F.lit(1)).alias("reporting_leases"), F.count("before").alias("comp_leases"),
                F.sum(F.when(both, F.col("now"))).cast(MONEY).alias("sales"), F.sum("before").cast(MONEY).alias("sales_ly")))
    change = F.when(F.col("sales_ly") != 0, F.col("sales").cast("double") / F.col("sales_ly").cast("double") - 1)
    return out.where("comp_leases > 0").withColumn("perc_change", change)


def reporting_periods_for_days(spark: SparkSession, tables: str) -> DataFrame:
    """The reporting periods of every day with counter readings, to rebuild scorecards for any of them."""
    return reporting_periods(read_table(spark, tables, "traffic_counts").select(utc_date("count_date").alias("run_day")).distinct())


def judged_inputs(spark: SparkSession, tables: str, as_of: dt.date = traffic.AS_OF) -> DataFrame:
    """Every raw receipt and counter reading with the first cleaning rule that it breaks, or 'kept'.

    Returns source, month, reason and record (the row as JSON)."""
    bought = read_table(spark, tables, "receipts")
    tenant = F.col("tenant_code")
    broken = (F.when(F.col("status") != "A", "status").when(F.col("deleted_on").isNotNull(), "deleted")
              .when(tenant.isNull() | tenant.isin(list(receipts.PLACEHOLDER_TENANTS)), "tenant")
              .when(F.col("receipt_amount").isNull() | (F.col("receipt_amount") >= receipts.AMOUNT_CAP), "amount").otherwise("kept"))
    bought = bought.select(F.lit("receipts").alias("source"), F.trunc(utc_date("purchase_date"), "month").alias("month"),
                           broken.alias("reason"), F.to_json(F.struct("*")).alias("record"))
    counts = read_table(spark, tables, "traffic_counts")
    # Copies are counted before they are dealt out, so a reading with very many copies is no burden.
    copies = (counts.groupBy(*counts.columns).agg(F.count(F.lit(1)).alias("copies"))
              .select(*counts.columns, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
    reporting = (read_table(spark, tables, "centers").where((F.col("is_active") == 1) & F.col("bldg_group_name").isNotNull())
                 .select("center_id", F.lit(True).alias("reporting")))
    day = F.col("count_date")
    broken = (F.when(F.col("copy") > 1, "repeat")
              .when((day < utc_ts(traffic.HISTORY_START)) | (day >= utc_ts(as_of - dt.timedelta(days=1))), "date")
              .when(F.col("modified_on").isNull() & ~F.col("center_id").isin(list(traffic.PEOPLE_COUNTED_CENTERS)), "unconfirmed")
              .when(F.col("reporting").isNull(), "center").otherwise("kept"))
    read = copies.join(reporting, "center_id", "left").select(
        F.lit("traffic_counts").alias("source"), F.trunc(utc_date("count_date"), "month").alias("month"),
        broken.alias("reason"), F.to_json(F.struct(*counts.columns)).alias("record"))
    return bought.unionByName(read)


def kpi_input_reconciliation(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Rows kept and dropped by source, month and reason.

    Dropped rows are written to the folder `quarantine`, in place of what an
    earlier run wrote there (a new folder under the checkpoint folder if none is given)."""
    judged = judged_inputs(spark, tables)
    write_table(judged.where("reason <> 'kept'"), quarantine or shared_dir(spark, "quarantine"), ["source", "reason"])
    return judged.groupBy("source", "month", "reason").agg(F.count(F.lit(1)).alias("row_count"))
