"""Per-customer aggregations of a transaction table: recency, frequency and monetary value,
amount and date statistics, most common categories, counts and the fused customer profile.

Every operator is a single `groupBy(key).agg(...)`: one shuffle on the customer key with
map-side partial aggregation, so a customer owning a large share of all rows is combined
on the map side before it reaches its reducer. Snapshot times are scalar subqueries.
Column names are arguments; nothing is guessed from names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import money_mean, money_sum, money_sum_or_zero, nan_to_null, round_cents, whole_days
from ..functions.stats import large_groups, spread_medians

LARGE = 1_000_000  # rows of a customer whose median is found across tasks


def latest_time(tx: DataFrame, ts: str):
    """The latest non-null time of the table, as a scalar subquery column."""
    return tx.select(F.max(ts)).scalar()


def customer_features(tx: DataFrame, key: str = "CustomerId", ts: str = "t", amount: str = "amt") -> DataFrame:
    """Recency from the latest time overall, frequency, monetary (sum of positive amounts)
    and amount statistics per customer.

    recency is in whole days and NULL for a customer without any time; monetary and
    total_amount are 0 without amounts; std_amount is the sample deviation, 0 below two values.
    """
    a = nan_to_null(amount)
    per_customer = tx.groupBy(key).agg(
        F.max(ts).alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        money_sum_or_zero(F.when(a > 0, a)).alias("monetary"),
        money_mean(a).alias("avg_amount"),
        F.coalesce(F.stddev_samp(a), F.lit(0.0)).alias("std_amount"),
        F.max(a).alias("max_amount"),
        F.min(a).alias("min_amount"),
        money_sum_or_zero(a).alias("total_amount"),
    )
    return per_customer.select(
        key,
        whole_days("_last", latest_time(tx, ts)).alias("recency"),
        "frequency", "monetary", "avg_amount", "std_amount", "max_amount", "min_amount",
        F.col("frequency").alias("transaction_count"),
        "total_amount",
    )


def rfm(tx: DataFrame, key: str = "CustomerId", ts: str = "t", amount: str = "amt",
        offset_days: int = 1, dated_only: bool = False) -> DataFrame:
    """Recency from (latest time + offset_days), row count and net monetary sum per customer."""
    snapshot = latest_time(tx, ts) + F.make_interval(days=F.lit(offset_days))
    out = tx.groupBy(key).agg(
        F.max(ts).alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        money_sum_or_zero(nan_to_null(amount)).alias("monetary"),
    ).select(key, whole_days("_last", snapshot).alias("recency"), "frequency", "monetary")
    if dated_only:
        out = out.where(F.col("recency").isNotNull())
    return out


def refreshed_recency(recency: str = "recency", offset_days: int = 30, default: int = 180):
    """Recency against a snapshot so many days later than the one it was taken at; customers without
    one get `default`. Whole days shift exactly, so the payments need not be read again."""
    return F.coalesce(F.col(recency) + offset_days, F.lit(default)).cast("bigint")


def amount_stat_columns(amount: str, rounded: bool = True, std_default=None) -> list:
    """Aggregates of a customer's amounts, for aggregate_with_median."""
    a = nan_to_null(amount)
    std = F.stddev_samp(a)
    if std_default is not None:
        std = F.coalesce(std, F.lit(float(std_default)))
    parts = [
        ("amount_sum", money_sum_or_zero(a)),
        ("amount_mean", money_mean(a)),
        ("amount_std", std),
        ("amount_min", F.min(a)),
        ("amount_max", F.max(a)),
        ("amount_median", F.median(F.when(F.col("_is_large").isNull(), a))),
    ]
    cols = [F.count(a).alias("amount_count")]
    cols += [(round_cents(e) if rounded else e).alias(n) for n, e in parts]
    return cols


def aggregate_with_median(tx: DataFrame, key: str, amount: str, aggregates, rounded: bool = True, large: int = LARGE) -> DataFrame:
    """One row per customer of aggregates that include amount_stat_columns. The median of a customer with more than
    `large` rows is found across tasks, as one buffer would have to hold all the customer's amounts."""
    few = F.broadcast(large_groups(tx, key, large))
    flagged = tx.join(few, F.col(key).eqNullSafe(F.col("_large")), "left")
    medians = spread_medians(flagged.where("_is_large").select(key, nan_to_null(amount).alias("_amount")), key, "_amount")
    median = round_cents("_median") if rounded else F.col("_median")
    return (flagged.groupBy(key).agg(*aggregates).join(F.broadcast(medians), F.col(key).eqNullSafe(F.col("_large")), "left")
            .withColumn("amount_median", F.coalesce("amount_median", median)).drop("_large", "_median"))


def amount_stats(tx: DataFrame, key: str = "CustomerId", amount: str = "amt", large: int = LARGE) -> DataFrame:
    """Count, sum, mean, sample std, min, max and interpolated median of amounts, rounded to cents."""
    return aggregate_with_median(tx, key, amount, amount_stat_columns(amount), large=large)


def date_stat_columns(ts: str, latest) -> tuple[list, list]:
    aggs = [F.min(ts).alias("date_min"), F.max(ts).alias("date_max"), F.count(ts).alias("date_count")]
    derived = [
        whole_days("date_max", latest).alias("days_since_last_transaction"),
        (whole_days("date_min", "date_max") / F.col("date_count")).alias("transaction_frequency_days"),
    ]
    return aggs, derived


def date_stats(tx: DataFrame, key: str = "CustomerId", ts: str = "t") -> DataFrame:
    """First and last time, dated row count, whole days since the last time (against the latest
    time overall) and whole days between first and last divided by the count."""
    aggs, derived = date_stat_columns(ts, latest_time(tx, ts))
    return tx.groupBy(key).agg(*aggs).select(key, "date_min", "date_max", "date_count", *derived)


def most_common(tx: DataFrame, key: str = "CustomerId", cols: Sequence[str] = ()) -> DataFrame:
    """Per customer the most frequent non-null value of each column, ties to the smallest."""
    return tx.groupBy(key).agg(*[F.mode(c, True).alias(f"most_common_{c}") for c in cols])


def customer_summary(tx: DataFrame, key: str, ts: str, amount: str) -> DataFrame:
    """First and last time and count of dated rows, plus amount sum, mean, sample std, min
    and max rounded to cents, named <column>_<statistic>."""
    a = nan_to_null(amount)
    return tx.groupBy(key).agg(
        F.min(ts).alias(f"{ts}_min"),
        F.max(ts).alias(f"{ts}_max"),
        F.count(ts).alias(f"{ts}_count"),
        round_cents(money_sum_or_zero(a)).alias(f"{amount}_sum"),
        round_cents(money_mean(a)).alias(f"{amount}_mean"),
        round_cents(F.stddev_samp(a)).alias(f"{amount}_std"),
        round_cents(F.min(a)).alias(f"{amount}_min"),
        round_cents(F.max(a)).alias(f"{amount}_max"),
    )


def transaction_counts(tx: DataFrame, key: str = "CustomerId", name: str = "transaction_count") -> DataFrame:
    """Rows per customer."""
    return tx.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def top_customers(tx: DataFrame, key: str = "CustomerId", k: int = 5) -> DataFrame:
    """The k customers with the most rows, ties by key; a top-k, planned as TakeOrderedAndProject."""
    counts = transaction_counts(tx, key)
    top = counts.orderBy(F.desc("transaction_count"), F.asc(key)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("transaction_count"), F.asc(key)))
    return top.select(rank.cast("int").alias("rank"), key, "transaction_count")


def customer_profile(tx: DataFrame, key: str = "CustomerId", ts: str = "t", amount: str = "amt",
                     category_cols: Sequence[str] = (), std_default=0.0, large: int = LARGE) -> DataFrame:
    """Amount statistics, date statistics and most common categories in one aggregate.

    The three tables share the grouping key, so instead of full outer joins of three
    aggregates this is one shuffle with one combined aggregation buffer per customer.
    """
    date_aggs, date_derived = date_stat_columns(ts, latest_time(tx, ts))
    agg = aggregate_with_median(tx, key, amount, [
        *amount_stat_columns(amount, std_default=std_default),
        *date_aggs,
        *[F.mode(c, True).alias(f"most_common_{c}") for c in category_cols],
    ], large=large)
    amount_cols = ["amount_count", "amount_sum", "amount_mean", "amount_std", "amount_min", "amount_max",
                   "amount_median"]
    return agg.select(key, *amount_cols, "date_min", "date_max", "date_count", *date_derived,
                      *[f"most_common_{c}" for c in category_cols])


def behaviour_features(tx: DataFrame, key: str = "CustomerId", ts: str = "t", category: str = "ProductCategory",
                       provider: str = "ProviderId") -> DataFrame:
    """Tenure, regularity of payments and favourite category-provider pair of each customer.

    `tx` must hold each payment once. Gaps are taken within a day first and then between days,
    so the history of a very active customer is never sorted in one task. Sums are whole
    seconds, so results do not depend on row order."""
    named = F.lower(F.regexp_replace(F.col(category), r"^\s+|\s+\z", ""))
    rows = tx.select(F.col(key).alias("_key"), F.unix_seconds(ts).alias("s"), F.to_date(ts).alias("day"),
                     named.alias("category"), F.col(provider).alias("provider"))
    within = rows.withColumn("gap", F.col("s") - F.lag("s").over(Window.partitionBy("_key", "day").orderBy("s")))
    days = within.groupBy("_key", "day").agg(
        F.min("s").alias("first"), F.max("s").alias("last"), F.count("s").alias("dated"),
        F.max("gap").alias("longest"), F.sum(F.col("gap") * F.col("gap")).alias("squares"))
    before = F.col("first") - F.lag("last").over(Window.partitionBy("_key").orderBy("day"))
    days = days.withColumns({"longest": F.greatest("longest", before),
                             "squares": F.coalesce("squares", F.lit(0)) + F.coalesce(before * before, F.lit(0))})
    pairs = (rows.where("category is not null and provider is not null").groupBy("_key", "category", "provider")
             .agg(F.count(F.lit(1)).alias("n")).select("_key", F.struct((-F.col("n")).alias("n"), "category", "provider").alias("pair")))
    gaps, span = F.col("dated") - 1, F.col("last") - F.col("first")
    exact = "decimal(38,0)"
    spread = (gaps.cast(exact) * F.col("squares").cast(exact) - span.cast(exact) * span.cast(exact)).cast("double")
    return (days.unionByName(pairs, allowMissingColumns=True).groupBy("_key").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("dated").alias("dated"), F.count("first").alias("active_days"),
        F.max("longest").alias("longest"), F.sum("squares").alias("squares"), F.count("pair").alias("pairs"), F.min("pair").alias("top"))
        .select(F.col("_key").alias(key), F.floor(span / 86_400).cast("bigint").alias("tenure_days"), "active_days",
                F.when(gaps > 0, span / gaps / 86_400).alias("mean_gap_days"),
                F.when(gaps > 1, F.sqrt(spread / gaps / (gaps - 1)) / 86_400).alias("std_gap_days"),
                (F.col("longest") / 86_400).alias("max_gap_days"), "pairs",
                F.col("top.category").alias("top_category"), F.col("top.provider").alias("top_provider")))
