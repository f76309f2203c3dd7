"""Training rows at the end of a long plan are computed once (customers made up for the test)."""

from pyspark.sql import functions as F

from riskweave.operators import training as trn


def test_training_rows_are_computed_once(spark):
    customers = spark.range(600).selectExpr("cast(id % 7 as double) as a", "cast(id % 5 as double) as b", "cast(id % 2 as int) as label")
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(a):
        seen.add(1)
        return a

    trn.fit_preset(customers.withColumn("a", counted("a")), ["a", "b"], "label", "random_forest", {"n_estimators": 3, "max_depth": 2})
    assert seen.value == 600
