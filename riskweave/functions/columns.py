"""Column expressions shared by every job. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two text layouts of payment start times, both UTC.
ISO_Z_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
SPACED_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

MICROS_PER_DAY = 86_400_000_000
MONEY = "decimal(38,6)"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c) -> Column:
    """Text time in either export layout to a UTC timestamp; any other text gives NULL.

    The text is rewritten to one layout with an explicit +0000 offset, so the result does
    not depend on the session time zone, and impossible dates fail the strict parser.
    """
    c = col(c)
    canonical = F.when(
        c.rlike(ISO_Z_TIME) | c.rlike(SPACED_TIME),
        F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8), F.lit(" +0000")),
    )
    return F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd HH:mm:ss Z"))


def strict_event_time(c) -> Column:
    """As parse_event_time, but a non-null text that does not parse raises an error naming it."""
    c = col(c)
    parsed = parse_event_time(c)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparseable time value: '"), c, F.lit("'"))).cast("timestamp"),
    ).otherwise(parsed)


def nan_to_null(c) -> Column:
    """NaN is treated as missing everywhere."""
    return F.nanvl(col(c).cast("double"), F.lit(None).cast("double"))


def whole_days(start, end) -> Column:
    """Whole elapsed 24-hour periods from start to end (floor, also for negative gaps)."""
    micros = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def round_cents(c) -> Column:
    """Round to 2 places with exact halves to even, on x * 100 in double arithmetic."""
    return F.rint(col(c) * 100.0) / 100.0


def money_sum(c) -> Column:
    """Order-independent exact sum of amounts: add as decimals, return a double."""
    return F.sum(col(c).cast(MONEY)).cast("double")


def money_sum_or_zero(c) -> Column:
    return F.coalesce(money_sum(c), F.lit(0.0))


def money_mean(c) -> Column:
    return (money_sum(c) / F.count(col(c))).cast("double")


def suffix_number(c) -> Column:
    """Integer after the last underscore of an identifier such as CustomerId_17."""
    return F.regexp_extract(col(c), r"_(\d+)$", 1).cast("bigint")


def safe_ratio(num, den) -> Column:
    """num / den, 0 when the denominator is 0 or missing."""
    return F.coalesce(F.try_divide(col(num).cast("double"), col(den).cast("double")), F.lit(0.0))
