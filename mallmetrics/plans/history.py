"""Scorecards as they were on every past run day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallmetrics.functions.columns import pct_change, utc_date
from mallmetrics.operators.moving_windows import window_totals
from mallmetrics.operators.periods import explode_groupings
from mallmetrics.plans import activity, contacts, members, receipts, sales, traffic
from mallmetrics.plans.reviews import reporting_periods_for_days
from mallmetrics.session import checkpointed
from mallmetrics.sources import read_table

#: Later than every row: no cut-off, as windows end where their run day cuts them.
NO_CUT = dt.date(2200, 1, 1)
KEYS = ["source", "filter", "grouping", "group_value"]


def windows_of_sources(periods: DataFrame) -> DataFrame:
    """`periods` (of reporting_periods) as each source counts them: window_set, kind, and the dates cut to what a run day knew."""
    run = F.col("run_day")
    sets = [("all", F.lit(True), F.col("start_date"), F.col("end_date")),
            ("locked", F.col("period_type").isin(list(receipts.LOCKED_PERIODS)), F.col("start_date"), F.col("end_date")),
            ("traffic", F.lit(True), F.col("start_date"), F.least("end_date", F.date_sub(run, 2))),
            ("wifi", F.lit(True), F.col("start_date"), F.least("end_date", F.date_sub(run, 1))),
            ("active", F.col("period_type").isin(activity.ACTIVE_PERIODS), F.add_months("start_date", -activity.ACTIVE_WINDOW_MONTHS), F.col("end_date"))]
    counted = F.array_compact(F.array(*[F.when(kept, F.struct(F.lit(name).alias("window_set"), start.alias("from_date"), end.alias("to_date")))
                                        for name, kept, start, end in sets]))
    return (periods.select("run_day", "period_type", "date_order", F.col("end_date").alias("period_end"), F.inline(counted))
            .withColumn("kind", F.concat_ws(" ", "window_set", "period_type")).withColumnsRenamed({"from_date": "start_date", "to_date": "end_date"}))


def _fact(df: DataFrame, source: str, window_set: str, day: str, n: Column, total: Column, last_day: str | None = None, **keys: Column) -> DataFrame:
    named = [keys.get(k, F.col(k) if k in df.columns else F.lit(None)).cast("string").alias(k) for k in KEYS[1:]]
    return df.select(F.lit(source).alias("source"), *named, F.lit(window_set).alias("window_set"), F.col(day).alias("first_day"),
                     F.col(last_day or day).alias("last_day"), n.cast("long").alias("n"), total.cast("decimal(29,4)").alias("total"),
                     (F.col("customer_id") if "customer_id" in df.columns else F.lit(None)).cast("long").alias("member"))


def scorecard_facts(spark: SparkSession, tables: str) -> DataFrame:
    """The rows that all scorecards count, by source, filter and group, with their days, amount and customer."""
    one, none = F.lit(1), F.lit(None)
    portfolio = ("All", F.lit("Portfolio"))
    visits = traffic.clean_traffic_with_flags(spark, tables, NO_CUT).where(~F.coalesce(F.col("is_closed"), F.lit(False)))
    visits = explode_groupings(visits, [portfolio, ("Region", F.col("region")), ("RelativeSize", F.col("relative_size"))])
    leases = explode_groupings(sales.lease_sales_enriched(spark, tables).withColumn("day", F.last_day("month")),
                               [portfolio, ("CommercialCat", F.col("commercial_cat")), ("CommercialSubCat", F.col("commercial_subcat"))])
    bought = receipts.receipts_valid_clean(spark, tables)
    both = bought.withColumns({"early": F.least("purchase_day", "created_day"), "late": F.greatest("purchase_day", "created_day")})
    joined = explode_groupings(members.new_member_lines(spark, tables), [portfolio, ("WebCent", F.col("web_cent"))]).drop("customer_id")
    created = explode_groupings(members.new_customers(spark, tables), [portfolio, ("TCorInsid", F.col("tc_or_insid"))])
    optins = contacts.wifi_optin_rows(read_table(spark, tables, "contacts"), read_table(spark, tables, "contact_types"), members.closed_centers(spark, tables),
                                      as_of=NO_CUT).select("contact_id", "contact_date").dropDuplicates(["contact_id"])
    wifi = optins.groupBy(utc_date("contact_date").alias("date")).agg(F.count(one).alias("n"))
    amount = F.col("receipt_amount")
    facts = [_fact(visits, "traffic", "traffic", "date", one, F.col("traffic")),
             _fact(leases, "retail", "locked", "day", one, F.col("sales_1m")),
             _fact(bought.where("within_24h"), "receipts", "all", "purchase_day", one, amount, filter=F.lit("24h")),
             _fact(bought, "receipts", "locked", "purchase_day", one, amount, filter=F.lit("all")),
             _fact(both, "receipts", "locked", "early", one, amount, "late", filter=F.lit("same")),
             _fact(joined, "loyalty", "all", "date", one, one, filter=F.lit("NewMembers")),
             _fact(created, "loyalty", "all", "date", one, none, filter=F.lit("NewCustomers")),
             _fact(contacts.csr_daily(spark, tables), "csr_wifi", "all", "date", F.col("n"), F.col("n"), grouping=F.lit("CSR"), group_value=F.lit("CSR")),
             _fact(wifi, "csr_wifi", "wifi", "date", F.col("n"), F.col("n"), grouping=F.lit("wifi"), group_value=F.lit("wifi")),
             _fact(activity.activity_events(spark, tables), "active", "active", "day", one, none, grouping=F.lit("actMem"), group_value=F.lit("actMem"))]
    out = facts[0]
    for fact in facts[1:]:
        out = out.unionByName(fact)
    return out


def scorecards_of_days(spark: SparkSession, tables: str, periods: DataFrame) -> DataFrame:
    """The scorecards of every run day in `periods`, each over what that day knew.

    All run days come from one pass over the facts: run_day, lookup, source,
    type_name, grouping, group_value, period_type, gross_cy, gross_ly,
    gross_ly2 and both changes."""
    windows = checkpointed(windows_of_sources(periods))
    facts = scorecard_facts(spark, tables)
    counted = facts.select(*KEYS, "window_set", "first_day", "last_day", "n", "total")
    people = facts.where("member is not null").select(*KEYS, "window_set", "first_day", "last_day", "member")
    totals = checkpointed(window_totals(counted, people, windows, KEYS))
    total, n, people = F.col("total").cast("double"), F.col("n").cast("double"), F.col("n_members").cast("double")
    named = lambda name, value: F.struct(name.alias("type_name"), value.alias("gross"))
    measures = (F.when(F.col("source") == "receipts", F.array(*[named(F.concat(F.lit(m + "|"), "filter"), v) for m, v in
                                                                zip(receipts.MEASURES, (total, people, n, total / n))]))
                .otherwise(F.array(named(F.col("filter"), F.when((F.col("source") == "active") | (F.col("filter") == "NewCustomers"), people).otherwise(total)))))
    values = totals.select("source", "grouping", "group_value", "kind", "start_date", "end_date", F.inline(measures))
    group = ["source", "type_name", "grouping", "group_value"]
    of_day = windows.join(values, ["kind", "start_date", "end_date"]).select("run_day", "period_type", "date_order", *group, "gross")
    # The opt-in calendar is filled with zeros, so a period without opt-ins has none instead of no value.
    filled = windows.where((F.col("window_set") == "wifi") & (F.col("period_end") >= F.lit(contacts.WIFI_START))).select(
        "run_day", "period_type", "date_order", F.lit("csr_wifi").alias("source"), F.lit(None).cast("string").alias("type_name"),
        F.lit("wifi").alias("grouping"), F.lit("wifi").alias("group_value"), F.lit(0.0).alias("gross"))
    orders = [F.sum(F.when(F.col("date_order") == o, F.col("gross"))).alias(f"gross_{o.lower()}") for o in ("CY", "LY", "LY2")]
    cards = of_day.unionByName(filled).groupBy("run_day", *group, "period_type").agg(*orders)
    lookup = F.concat_ws("|", *[F.coalesce(c, F.lit("NA")) for c in [*group, "period_type"]])
    return cards.select("run_day", lookup.alias("lookup"), *group, "period_type", "gross_cy", "gross_ly", "gross_ly2",
                        pct_change("gross_cy", "gross_ly").alias("perc_cy_ly"), pct_change("gross_cy", "gross_ly2").alias("perc_cy_ly2"))


def scorecard_history(spark: SparkSession, tables: str) -> DataFrame:
    """All scorecards of every day with counter readings, to look any of them up or chart them over time."""
    return scorecards_of_days(spark, tables, reporting_periods_for_days(spark, tables))
