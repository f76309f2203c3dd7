"""Shared pieces of the DuckDB reference SQL that states, independently of Spark, what the
customer and profiling jobs return. Tests run these against the same Parquet tables."""

# payments with the parsed UTC time `t` and the amount with NaN as NULL
TYPED_PAYMENTS = r"""
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(TransactionStartTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
           THEN try_strptime(TransactionStartTime, '%Y-%m-%dT%H:%M:%SZ')
         WHEN regexp_full_match(TransactionStartTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(TransactionStartTime, '%Y-%m-%d %H:%M:%S') END AS t,
    CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS amt
  FROM payments)"""

# customer features as the customer-feature build defines them: R, F, M per customer
CUSTOMER_FEATURES = TYPED_PAYMENTS + r""",
cf AS (
  SELECT CustomerId,
    floor((epoch_us((SELECT max(t) FROM p)) - epoch_us(max(t))) / 86400000000.0)::BIGINT AS recency,
    count(*) AS frequency,
    coalesce(sum(CAST(CASE WHEN amt > 0 THEN amt END AS DECIMAL(38,6))), 0)::DOUBLE AS monetary
  FROM p GROUP BY CustomerId)"""


def whole_days(a: str, b: str) -> str:
    return f"floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0)::BIGINT"


def cents(x: str) -> str:
    return f"round_even(({x}) * 100.0, 0) / 100.0"
