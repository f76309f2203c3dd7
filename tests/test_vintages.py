import pytest
from oracle import assert_same

from riskweave.plans.vintages import DEFAULT_VINTAGES_SQL, default_vintages


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    found = default_vintages(spark, base)
    assert_same(found, base, DEFAULT_VINTAGES_SQL)
    assert found.count() > 20 and found.where("defaults > 0").count() > 5
