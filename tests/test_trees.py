"""How the trees learn, on made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from furlong.ml import trees as TR


@pytest.fixture(scope="module")
def steps(spark):
    """Labels that depend on two of eight features, by steps."""
    x = [(F.pmod(F.xxhash64("id", F.lit(i)), F.lit(1000)) / 10).alias(f"x{i}") for i in range(8)]
    rows = spark.range(6000).select("id", F.array(*x).alias("features"))
    return rows.withColumn("label", F.when(F.col("features")[2] > 40, 3.0).otherwise(1.0)
                           + F.when(F.col("features")[5] > 70, 1.0).otherwise(0.0)).localCheckpoint()


def test_the_best_split_leaves_enough_rows_on_both_sides():
    counts, sums = np.array([[[1.0, 4, 5, 0]]]), np.array([[[9.0, 4, 10, 0]]])
    histogram = np.concatenate([counts, sums])
    assert TR._best_splits(histogram, 4, 1)[0][:2] == (0, 0)
    assert TR._best_splits(histogram, 4, 2)[0] is None or TR._best_splits(histogram, 4, 2)[0][:2] == (0, 1)
    assert TR._best_splits(histogram, 4, 6) == [None]
