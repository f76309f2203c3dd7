"""Default rates of each month's scoring requests as they age, so that newer lending can be compared with older."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import use_utc
from ..sources.tables import read_requests, read_table

STEP = 30  # days between two ages

DEFAULT_VINTAGES_SQL = """
WITH q AS (SELECT DISTINCT request_id, received_at FROM risk_requests),
o AS (SELECT DISTINCT * FROM request_outcomes),
ages AS (
  SELECT month, age_days FROM (SELECT DISTINCT date_trunc('month', received_at)::DATE AS month FROM q),
    (SELECT unnest(range(30, 36500, 30))::INT AS age_days)
  WHERE month + INTERVAL 1 MONTH + to_days(age_days) <= (SELECT max(reported_at) FROM o)::TIMESTAMP),
known AS (
  SELECT a.month, a.age_days, q.request_id, arg_max(coalesce(o.defaulted, -1), (o.reported_at, o.report_id)) AS outcome
  FROM ages a JOIN q ON date_trunc('month', q.received_at)::DATE = a.month
    LEFT JOIN o ON o.request_id = q.request_id AND o.reported_at <= q.received_at + to_days(a.age_days)
  GROUP BY ALL)
SELECT month, age_days, count(*) AS requests, count(*) FILTER (outcome IN (0, 1)) AS decided,
  count(*) FILTER (outcome = 1) AS defaults,
  count(*) FILTER (outcome = 1) / nullif(count(*) FILTER (outcome IN (0, 1)), 0) AS default_rate
FROM known GROUP BY ALL"""


def vintages(requests: DataFrame, reports: DataFrame, step: int = STEP) -> DataFrame:
    """Requests, decisions and defaults per month of receipt (UTC) and age in days.

    An age is shown once all requests of the month have reached it by the latest report. What counts is the latest report on
    a request that was made by then (ties: the highest report id). Requests and reports count once, however often they were delivered."""
    month = F.trunc("received_at", "month")
    reports = reports.dropDuplicates(["report_id"])
    latest = reports.agg(F.max("reported_at")).scalar()
    full = F.add_months(month, 1).cast("timestamp")
    steps = F.floor((F.unix_micros(latest) - F.unix_micros(full)) / (step * 86_400_000_000)).cast("int")
    aged = (requests.dropDuplicates(["request_id"]).select("request_id", "received_at", month.alias("month"), steps.alias("steps"))
            .where("steps > 0").select("request_id", "received_at", "month", F.explode(F.sequence(F.lit(1), "steps")).alias("age"))
            .withColumn("age_days", F.col("age") * step))
    in_time = F.unix_micros("reported_at") <= F.unix_micros("received_at") + F.col("age_days") * F.lit(86_400_000_000)
    known = (aged.join(reports, "request_id", "left").groupBy("request_id", "month", "age_days")
             .agg(F.max(F.when(in_time, F.struct("reported_at", "report_id", "defaulted"))).alias("last")))
    defaulted = F.col("last.defaulted")
    return known.groupBy("month", "age_days").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(defaulted.isin(0, 1)).alias("decided"),
        F.count_if(defaulted == 1).alias("defaults")).withColumn("default_rate", F.try_divide("defaults", "decided"))


def default_vintages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default rates of the stored requests by month and age."""
    use_utc(spark)
    return vintages(read_requests(spark, base_dir).select("request_id", "received_at"), read_table(spark, base_dir, "request_outcomes"))
