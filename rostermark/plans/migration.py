"""Conform the star schema to relational database constraints, which file storage does not enforce.

Valid rows are cast to the declared types and stored. Invalid rows are quarantined unchanged, along with
the names of the failing columns, so a load never fails midway on a constraint violation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, substring

from rostermark.catalog import query
from rostermark.functions.adverts import posted_on
from rostermark.operators.constraints import (
    DateConstraint,
    TableConstraints,
    NumberConstraint,
    TextConstraint,
    cast_to_declared_types,
    validate_constraints,
)
from rostermark.operators.joins import flag_known
from rostermark.plans.warehouse import Warehouse
from rostermark.sources.entities import current_adverts
from rostermark.sources.inputs import Inputs
from rostermark.sources.scratch import materialise_to_scratch

# The column sizes and NOT NULL constraints of the target tables.
FACT_EMPLOYEES: TableConstraints = {
    "employee_id": TextConstraint(10, required=True),
    "name": TextConstraint(100, required=True),
    "age": NumberConstraint(3, required=True),
    "department": TextConstraint(50, required=True),
    "job_title": TextConstraint(100, required=True),
    "salary": NumberConstraint(10, required=True),
    "region": TextConstraint(50, required=True),
    "soc_code": TextConstraint(10, required=True),
    "skills": TextConstraint(500),
    "tenure_years": NumberConstraint(4, 1, required=True),
    "performance_rating": NumberConstraint(1),
    "retirement_risk": TextConstraint(10),
    "succession_readiness": TextConstraint(50),
}
FACT_MARKET_VACANCIES: TableConstraints = {
    "job_id": TextConstraint(20, required=True),
    "title": TextConstraint(150, required=True),
    "description": TextConstraint(500),
    "created": DateConstraint(),
    "company": TextConstraint(100),
    "region": TextConstraint(50, required=True),
    "soc_code": TextConstraint(10, required=True),
    "salary_min": NumberConstraint(10),
    "salary_max": NumberConstraint(10),
    "category": TextConstraint(50, required=True),
    "skills_required": TextConstraint(500),
    "source": TextConstraint(20, required=True),
}

# Descriptions are truncated to this length in the target. The full text stays in the warehouse.
DESCRIPTION_LENGTH = 450


def _validate_with_taxonomy(
    df: DataFrame, constraints: TableConstraints, taxonomy_df: DataFrame
) -> DataFrame:
    flagged_df = flag_known(df, taxonomy_df, "soc_code", "soc_known")
    return validate_constraints(
        flagged_df, constraints, soc_code=~col("soc_known")
    ).drop("soc_known")


def validate_employees(employees_df: DataFrame, taxonomy_df: DataFrame) -> DataFrame:
    """Deduplicate and validate employees, adding the ``copies`` count, ``violations`` and ``accepted``."""
    deduplicated_df = employees_df.groupBy(*FACT_EMPLOYEES).agg(
        count("*").alias("copies")
    )
    return _validate_with_taxonomy(deduplicated_df, FACT_EMPLOYEES, taxonomy_df)


def validate_adverts(
    postings_df: DataFrame, taxonomy_df: DataFrame, constraints: TableConstraints
) -> DataFrame:
    """Deduplicate adverts and add ``violations`` and ``accepted``. Null descriptions become empty strings."""
    value_cols = [name for name in constraints if name != "job_id"]
    return _validate_with_taxonomy(
        current_adverts(postings_df.fillna("", "description"), *value_cols),
        constraints,
        taxonomy_df,
    )


def target_name(column: str) -> str:
    """Return the target column name. Only ``created`` is renamed, as it changes from free text to a date."""
    return "created_date" if column == "created" else column


def select_accepted_rows(
    validated_df: DataFrame, constraints: TableConstraints
) -> DataFrame:
    """Return the accepted rows with the target table's types and column names."""
    return cast_to_declared_types(validated_df.where("accepted"), constraints).toDF(
        *map(target_name, constraints)
    )


def migrate(
    validated_df: DataFrame,
    constraints: TableConstraints,
    table_name: str,
    warehouse: Warehouse,
) -> DataFrame:
    """Overwrite the table with accepted rows, quarantine the rest, and return all rows with validation results."""
    validated_df = materialise_to_scratch(validated_df, table_name)
    warehouse.store(table_name, select_accepted_rows(validated_df, constraints))
    warehouse.quarantine(
        table_name, validated_df.where(~col("accepted")).drop("accepted")
    )
    return validated_df


@query
def conform_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform the roster to the relational schema and report constraint violations per employee."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    validated_df = validate_employees(inputs.employees, inputs.occupations)
    migrated_df = migrate(
        validated_df, FACT_EMPLOYEES, "conformed_fact_employees", warehouse
    )
    return migrated_df.select("employee_id", "copies", "violations", "accepted")


@query
def conform_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform the adverts to the relational schema and report constraint violations per advert."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    truncated_df = inputs.job_postings.withColumn(
        "description", substring("description", 1, DESCRIPTION_LENGTH)
    )
    validated_df = validate_adverts(
        truncated_df, inputs.occupations, FACT_MARKET_VACANCIES
    )
    migrated_df = migrate(
        validated_df,
        FACT_MARKET_VACANCIES,
        "conformed_fact_market_vacancies",
        warehouse,
    )
    return migrated_df.select(
        "job_id",
        "description",
        posted_on().alias("created_date"),
        "violations",
        "accepted",
    )
