"""Save linear heads as tables."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from rayfold.operators.heads import RUN_ID, heads_table
from rayfold.sources.tables import materialize_table


def checkpoint_head(
    spark: SparkSession,
    heads: Mapping[object, np.ndarray],
    path: str,
    id_column: str = RUN_ID,
) -> DataFrame:
    """Write heads using the `saved_heads` schema and return the reloaded table."""
    return materialize_table(heads_table(spark, heads, id_column).coalesce(1), path)
