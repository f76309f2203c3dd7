"""Attaching customer labels to payments and to customer tables.

Both are equi-joins on the customer key. The label side holds one row per customer, so
neither join can repeat a payment row. The join method is left to the planner and
adaptive execution, which broadcast the label side only when its measured size is small
and otherwise split a skewed customer's partition of the payments side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_transactions(tx: DataFrame, labels: DataFrame, key: str = "CustomerId", label: str = "is_high_risk") -> DataFrame:
    """Every payment with its customer's label; NULL for customers without a label row."""
    return tx.join(labels.select(key, label), key, "left")


def label_customers(features: DataFrame, labels: DataFrame, key: str = "CustomerId", label: str = "is_high_risk",
                    default: int = 0) -> tuple[DataFrame, object]:
    """Left-join the label table; unmatched customers keep NULL label columns except the
    label itself, which gets `default`. Returns (joined frame, unmatched count as a scalar column)."""
    right = labels.withColumn("_matched", F.lit(True))
    joined = features.join(right, key, "left")
    out = joined.withColumn(label, F.coalesce(F.col(label), F.lit(default)).cast("int")) \
        .withColumn("matched", F.coalesce(F.col("_matched"), F.lit(False))).drop("_matched")
    unmatched = features.join(labels.select(key), key, "left_anti").select(F.count(F.lit(1))).scalar()
    return out, unmatched
