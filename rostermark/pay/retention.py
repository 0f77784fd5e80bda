"""Compare the cost of a pay rise with the turnover costs it could prevent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count

from rostermark.catalog import query
from rostermark.domain import ROLE_REGION_KEYS
from rostermark.operators.joins import union_by_name
from rostermark.pay.turnover import HIGH_FROM, score_turnover_risk
from rostermark.pay.uplift import HIGH_UPLIFT, pay_uplift_cost

# Cost of replacing one leaver: agency fees, onboarding and contractor cover.
REPLACEMENT_COST = 70_000


def compare_retention_costs(
    uplift_costs: DataFrame,
    risk_scores: DataFrame,
    replacement_cost: int = REPLACEMENT_COST,
) -> DataFrame:
    """Compare the high uplift with the cost of replacing high-risk staff, per role and region in :func:`uplift_cost`.

    ``break_even_leavers`` is the number of resignations the uplift must prevent to break even, and
    ``best_case_saving`` is the net saving if everyone rated High by :func:`turnover_risk` is retained.
    """
    roles = (
        union_by_name([uplift_costs, risk_scores.where(col("risk_score") >= HIGH_FROM)])
        .groupBy(*ROLE_REGION_KEYS)
        .agg(
            F.max("staff_count").alias("staff_count"),
            count("employee_id").alias("high_risk_staff"),
            F.max(f"cost_{HIGH_UPLIFT}_pct").alias("uplift_cost"),
        )
    )
    cost = col("uplift_cost")
    return roles.where(cost.isNotNull()).withColumns(
        {
            "break_even_leavers": ceil(cost / replacement_cost).cast("bigint"),
            "best_case_saving": col("high_risk_staff") * replacement_cost - cost,
        }
    )


@query
def retention_business_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cost of a 15 percent rise with that of replacing likely leavers, per role and region."""
    return compare_retention_costs(
        pay_uplift_cost(spark, data_dir), score_turnover_risk(spark, data_dir)
    )
