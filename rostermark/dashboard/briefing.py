"""Top findings per sector for the executive briefing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, lit

from rostermark.catalog import query
from rostermark.domain import ROLE_REGION_KEYS
from rostermark.market.demand import vacancy_demand_report
from rostermark.operators.joins import union_by_name
from rostermark.operators.ranking import top_per_group
from rostermark.pay.gap import salary_gap_report
from rostermark.succession.risk import succession_risk_report


def _to_findings(
    report: DataFrame, finding: str, count_col: str, value_col: str, sign: int
) -> DataFrame:
    metric = col(value_col).cast("double")
    return report.withColumns(
        {
            "finding": lit(finding),
            "base": col(count_col),
            "value": metric,
            "alarm": metric * sign,
        }
    )


def get_top_sector_findings(
    gaps: DataFrame, risks: DataFrame, demand: DataFrame
) -> DataFrame:
    """Select each category's worst pay gap, highest succession risk and market with the most postings.

    No minimum group size is applied; ``base`` is the sample size (employees or postings) for each value.
    """
    markets = demand.withColumnRenamed("soc_title", "job_title")
    findings = union_by_name(
        [
            _to_findings(
                gaps, "worst_pay_gap", "employee_count", "salary_gap_percentage", -1
            ),
            _to_findings(
                risks,
                "highest_succession_risk",
                "total_employees",
                "composite_succession_risk_score",
                1,
            ),
            _to_findings(
                markets,
                "most_postings",
                "active_postings_count",
                "active_postings_count",
                1,
            ),
        ]
    )
    valid_findings = findings.where(col("value").isNotNull())
    top_findings = top_per_group(
        valid_findings,
        ["category", "finding"],
        1,
        desc("alarm"),
        *map(asc_nulls_last, ROLE_REGION_KEYS),
    )
    return top_findings.select(
        "category", "finding", *ROLE_REGION_KEYS, "base", "value"
    )


@query
def sector_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's worst pay gap, highest succession risk and market with the most postings."""
    reports = (salary_gap_report, succession_risk_report, vacancy_demand_report)
    return get_top_sector_findings(*(report(spark, data_dir) for report in reports))
