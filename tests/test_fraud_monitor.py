"""Daily fraud counts of a stream that is stopped, repeated and late (payments made up for the test)."""

import tempfile

from riskweave.sources.tables import PAYMENTS_SCHEMA
from riskweave.streaming.fraud_monitor import monitor_payments


def payment(number, time, category, amount, fraud):
    row = dict.fromkeys(PAYMENTS_SCHEMA.names)
    return tuple((row | {"TransactionId": f"T_{number}", "CustomerId": "C_1", "TransactionStartTime": time,
                         "ProductCategory": category, "Amount": amount, "FraudResult": fraud}).values())


def test_late_and_repeated_payments_count_once_in_their_own_day(spark):
    root = tempfile.mkdtemp(prefix="riskweave-fraud-test-")
    first = [payment(1, "2024-01-02T10:00:00Z", " TV\t", -50.0, 1), payment(2, "2024-01-02 23:59:59", "tv", 5.0, 0),
             payment(3, "no time", "tv", 9.0, 1), payment(4, "2024-01-03T00:00:00Z", None, float("nan"), 1)]
    second = [first[0], payment(5, "2024-01-02T11:00:00Z", "Tv", None, 1), payment(6, "2023-12-01T00:00:00Z", "tv", 1.5, 1)]

    def arrive(rows):
        spark.createDataFrame(rows, PAYMENTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/in")
        found = monitor_payments(spark, f"{root}/in", f"{root}/out")
        return {(str(r.day), r.category): tuple(r)[2:] for r in found.collect()}

    assert arrive(first) == {("2024-01-02", "tv"): (2, 1, 0.5, 50.0), ("2024-01-03", None): (1, 1, 1.0, 0.0)}
    assert arrive(second) == {("2024-01-02", "tv"): (3, 2, 2 / 3, 50.0), ("2024-01-03", None): (1, 1, 1.0, 0.0),
                              ("2023-12-01", "tv"): (1, 1, 1.0, 1.5)}
    assert [r.TransactionId for r in spark.read.parquet(f"{root}/out/rejects").collect()] == ["T_3"]
