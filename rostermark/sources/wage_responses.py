"""Raw statistics API responses on regional weekly pay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode


def wage_observations(responses: DataFrame) -> DataFrame:
    """Explode ``obs`` into one row per element, including nulls, with its response metadata and position."""
    response_columns = ["response_id", "fetched_at"]
    exploded_df = responses.select(
        *response_columns, posexplode("obs").alias("position", "observation")
    )
    return exploded_df.select(*response_columns, "position", "observation.*")
