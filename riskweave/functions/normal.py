"""Normal-distribution tail probabilities as a vectorised pandas UDF (Spark SQL has no erfc).

Used only on small result frames (one row per tested metric)."""

import math

import pandas as pd
from pyspark.sql.functions import pandas_udf


@pandas_udf("double")
def two_sided_normal_p(z: pd.Series) -> pd.Series:
    """2 * (1 - Phi(z)) = erfc(z / sqrt(2)); NULL stays NULL."""
    return z.map(lambda v: math.erfc(v / math.sqrt(2.0)) if pd.notna(v) else None).astype("float64")
