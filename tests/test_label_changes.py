import datetime as dt

from riskweave.plans.segmentation import label_changes


def test_customers_are_compared_with_the_month_end_before(spark):
    jan, feb, mar = dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)
    labels = {"a": (1, 1, 0), "b": (1, 0, 0), "c": (0, 1, 1), "d": (None, 1, 1)}
    rows = [(end, c, v[i]) for c, v in labels.items() for i, end in enumerate((jan, feb, mar)) if v[i] is not None]
    frame = spark.createDataFrame(rows, "month_end date, CustomerId string, is_high_risk int")
    got = {r[0]: tuple(r)[1:] for r in label_changes(frame).collect()}
    assert got == {jan: (3, 2, 0, 0, 0, 0, None), feb: (4, 3, 3, 1, 1, 1, 1 - 2 / 3), mar: (4, 2, 4, 2, 0, 1, 0.75)}
    assert label_changes(frame.limit(0)).count() == 0
