"""Tests for bucketed running sums, which avoid sorting an entire group."""

import itertools
import random

from pyspark.sql.functions import col, floor

from forgemart.operators import relational
from forgemart.sources.tables import inline_table
from tests.helpers import rows_of


def test_bucketed_running_sum_matches_python_reference(spark):
    values_by_group = {
        "hot": random.Random(1).sample(range(-500, 500), 300),
        "single": [4],
    }
    input_df = inline_table(
        spark,
        [(g, v) for g in values_by_group for v in values_by_group[g]],
        "g string, v bigint",
    )
    result_df = relational.with_running_sum(
        input_df, ["g"], floor(col("v") / 50), ["v"], col("v")
    )
    assert rows_of(result_df, "g", "v", "running_sum", "total") == [
        (group, value, running_sum, sum(values))
        for group, values in values_by_group.items()
        for value, running_sum in zip(
            sorted(values), itertools.accumulate(sorted(values))
        )
    ]
