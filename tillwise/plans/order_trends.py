"""Orders over time: months restated after their close, and a forecast per branch."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions import casts as C
from tillwise.functions.json import attr, parse
from tillwise.operators.branches import attach_branch
from tillwise.plans.gold import Gold, raw_text
from tillwise.session import use_utc
from tillwise.sources.tables import Tables


def closed_month_restatement(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Orders and revenue per branch and month, as known when the month closed and as known now.

    A version of a sale was in force from its extraction until that of the next
    one. A month's books show the versions in force at the first instant of the
    next month.
    """
    record = ["tenant", "branch_id", "record_id"]
    order = ["extracted_at", "ingest_seq", "payload_checksum"]
    doc = parse(F.col("payload"))
    versions = (
        raw.where(F.col("entity") == "sales")
        .where(raw_text("$.id").isNotNull())
        .select(*record, *order, attr(doc, "total").alias("total"), attr(doc, "createdAt").alias("created"))
    )
    until = F.lead("extracted_at").over(Window.partitionBy(*record).orderBy(*order))
    held = versions.withColumn("until", until).withColumn("now", F.col("until").isNull())
    # Only current versions have to be well-formed; an older one with a bad date has no month.
    date = F.when(F.col("now"), C.to_timestamp(F.col("created"), "createdAt")).otherwise(C.try_timestamp(F.col("created")))
    dated = held.withColumn("month", F.trunc(date, "month"))
    close = F.add_months("month", 1).cast("timestamp")
    closed = (F.col("extracted_at") < close) & (F.col("now") | (F.col("until") >= close))
    used = dated.withColumn("closed", closed).where("month is not null and (now or closed)")
    amounts = used.withColumn("amount", C.to_double(F.col("total"), "total"))
    orders = amounts.groupBy(*record, "month").agg(
        F.max("closed").alias("closed"),
        F.max(F.when(F.col("closed"), F.col("amount"))).alias("amount_closed"),
        F.max("now").alias("now"),
        F.max(F.when(F.col("now"), F.col("amount"))).alias("amount_now"),
    )
    return (
        attach_branch(orders, registry)
        .groupBy("tenant", "id_branch_nro", "month")
        .agg(
            F.count_if("closed").alias("orders_at_close"),
            F.sum("amount_closed").alias("revenue_at_close"),
            F.count_if("now").alias("orders_now"),
            F.sum("amount_now").alias("revenue_now"),
            F.count_if(F.expr("now and not closed")).alias("added_orders"),
            F.count_if(F.expr("closed and not now")).alias("removed_orders"),
            F.count_if(F.expr("closed and now and not (amount_closed <=> amount_now)")).alias("repriced_orders"),
        )
    )


FORECAST_DAYS = 28
HISTORY_DAYS = 56  # days before the cutoff that the forecast rests on


def branch_order_forecast(g: Gold, cutoff: _dt.date) -> DataFrame:
    """Daily orders expected per branch for four weeks from ``cutoff``, beside the actual ones.

    A day is expected to bring what the same weekday brought on average over the
    last eight weeks, or since the branch's first order if that is later; a
    branch that has not seen the weekday yet gets its mean day.
    """
    branch = ["tenant", "id_branch_nro"]
    start = F.lit(cutoff)
    daily = (
        g.sales_orders.where("date_order is not null")
        .groupBy(*branch, F.to_date("date_order").alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    past = daily.where(F.col("day") < start)
    age = F.date_diff(start, F.col("day"))
    recent = age <= HISTORY_DAYS
    weekday = F.pmod(-age, F.lit(7))  # days after the cutoff's weekday
    seen = past.groupBy(*branch).agg(
        F.least(F.max(age), F.lit(HISTORY_DAYS)).alias("days"),
        F.coalesce(F.sum(F.when(recent, F.col("orders"))), F.lit(0)).alias("total"),
        *(F.coalesce(F.sum(F.when(recent & (weekday == i), F.col("orders"))), F.lit(0)).alias(f"weekday{i}") for i in range(7)),
    )
    ahead = seen.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(FORECAST_DAYS - 1))))
    step = F.col("ahead") % 7
    times = F.floor((F.col("days") + step) / 7)
    same = F.element_at(F.array(*(F.col(f"weekday{i}") for i in range(7))), step + 1)
    expected = F.when(times > 0, same / times).otherwise(F.col("total") / F.col("days"))
    forecast = ahead.select(*branch, F.date_add(start, F.col("ahead")).alias("day"), expected.alias("expected_orders"))
    return forecast.join(daily, [*branch, "day"], "left").select(
        *branch, "day", "expected_orders", F.coalesce("orders", F.lit(0)).alias("actual_orders")
    )


# --- entry points over a table folder -------------------------------------------

DEFAULT_CUTOFF = _dt.date(2026, 6, 3)


def closed_month_restatement_job(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, folder)
    return closed_month_restatement(t.raw_records(), t.branch_registry())


def branch_order_forecast_job(spark: SparkSession, folder: str, cutoff: _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    return branch_order_forecast(Gold.at(spark, folder), cutoff)
