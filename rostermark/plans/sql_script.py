"""Export the star schema as standard SQL, for databases that can only be loaded from a script.

Row values are rendered with column expressions, so the script is a distributed write like any other
table. Executing the files in path order creates and populates the tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, count_if, lit

from rostermark.catalog import query
from rostermark.dimensions.taxonomy import soc_taxonomy
from rostermark.domain import MARKET_KEYS
from rostermark.operators.constraints import (
    TableConstraints,
    NumberConstraint,
    TextConstraint,
    cast_to_declared_types,
    validate_constraints,
)
from rostermark.operators.joins import union_by_name
from rostermark.plans import migration
from rostermark.plans.parallel import run_in_parallel
from rostermark.plans.star_schema import COPIED_INPUTS
from rostermark.plans.warehouse import Tables, Warehouse
from rostermark.skills.mining import extract_skills, read_descriptions
from rostermark.sources.files import replace
from rostermark.sources.inputs import Inputs
from rostermark.sources.scratch import materialise_to_scratch

ROWS_PER_INSERT = 100

_TAXONOMY_TABLE = "dim_soc_taxonomy"


@dataclass(frozen=True)
class TargetTable:
    """Definition of a target database table. Fact tables have a foreign key on ``soc_code``."""

    key: list[str]
    columns: TableConstraints
    is_fact: bool = False


_SOC_CODE_CONSTRAINT = TextConstraint(10, required=True)
_BENCHMARK_CONSTRAINTS = {
    "soc_code": _SOC_CODE_CONSTRAINT,
    "soc_title": TextConstraint(150),
    "category": TextConstraint(50),
    "region": TextConstraint(50, required=True),
}
# Descriptions are not truncated. Adverts whose description exceeds this limit are quarantined.
_ADVERT_CONSTRAINTS = {
    **migration.FACT_MARKET_VACANCIES,
    "description": TextConstraint(4_000),
}

# Primary keys, column sizes and NOT NULL constraints of the target tables, in load order.
TARGET_TABLES = {
    _TAXONOMY_TABLE: TargetTable(
        ["soc_code"],
        {
            "soc_code": _SOC_CODE_CONSTRAINT,
            "soc_title": TextConstraint(150, required=True),
            "category": TextConstraint(50, required=True),
        },
    ),
    "dim_salary_benchmark": TargetTable(
        MARKET_KEYS,
        {
            **_BENCHMARK_CONSTRAINTS,
            "median_salary": NumberConstraint(10),
            "mean_salary": NumberConstraint(10),
            "hourly_median": NumberConstraint(6, 2),
        },
    ),
    "dim_labor_supply": TargetTable(
        MARKET_KEYS,
        {
            **_BENCHMARK_CONSTRAINTS,
            "employed_count": NumberConstraint(10),
            "unemployed_count": NumberConstraint(10),
            "retirement_risk_rate": NumberConstraint(5, 3),
            "annual_grad_supply": NumberConstraint(10),
        },
    ),
    "dim_extracted_skills": TargetTable(
        ["jd_id"],
        {
            "jd_id": NumberConstraint(18, required=True),
            "job_title": TextConstraint(100, required=True),
            "soc_code": _SOC_CODE_CONSTRAINT,
            "extracted_skills": TextConstraint(500),
            "skills_count": NumberConstraint(5),
        },
    ),
    "fact_employees": TargetTable(
        ["employee_id"], migration.FACT_EMPLOYEES, is_fact=True
    ),
    "fact_market_vacancies": TargetTable(["job_id"], _ADVERT_CONSTRAINTS, is_fact=True),
}


def create_statement(name: str) -> str:
    """Build the ``CREATE TABLE`` statement for a target table."""
    target = TARGET_TABLES[name]
    definitions = [
        f"{migration.target_name(column)} {constraint.sql_type}{' NOT NULL' if constraint.required else ''}"
        for column, constraint in target.columns.items()
    ]
    definitions.append(f"PRIMARY KEY ({', '.join(target.key)})")
    if target.is_fact:
        definitions.append(
            f"FOREIGN KEY (soc_code) REFERENCES {_TAXONOMY_TABLE} (soc_code)"
        )
    return f"CREATE TABLE {name} (\n    " + ",\n    ".join(definitions) + "\n);"


def build_insert_statements(
    name: str, validated_df: DataFrame, rows_per_insert: int = ROWS_PER_INSERT
) -> DataFrame:
    """Render accepted rows as ``INSERT`` statements of up to ``rows_per_insert`` rows, each on a new line.

    Multi-row inserts avoid repeating the table and column names, which are almost as long as a row.
    """
    if rows_per_insert < 1:
        raise ValueError("An INSERT needs room for at least one row")
    constraints = TARGET_TABLES[name].columns
    insert_prefix = f"INSERT INTO {name} ({', '.join(map(migration.target_name, constraints))}) VALUES ("
    sql_literals = [
        coalesce(constraint.literal(col(column)), lit("NULL"))
        for column, constraint in constraints.items()
    ]

    def concat_row_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = pa.ListArray.from_arrays(
                [*range(0, len(batch), rows_per_insert), len(batch)], batch["rows"]
            )
            yield pa.record_batch(
                [pc.binary_join(chunks, pa.scalar("),\n(", batch["rows"].type))],
                ["rows"],
            )

    values_df = cast_to_declared_types(
        validated_df.where("accepted"), constraints
    ).select(concat_ws(", ", *sql_literals).alias("rows"))
    return values_df.mapInArrow(concat_row_chunks, "rows string").select(
        concat(lit(insert_prefix), "rows", lit(");"))
    )


def _validate_star_tables(star_tables: Tables) -> dict[str, DataFrame]:
    """Validate each target table. Facts are checked against accepted taxonomy rows only, matching the foreign key."""
    validated_tables = {
        name: validate_constraints(star_tables[name], target.columns)
        for name, target in TARGET_TABLES.items()
        if not target.is_fact
    }
    taxonomy_df = validated_tables[_TAXONOMY_TABLE].where("accepted")
    validated_tables["fact_employees"] = migration.validate_employees(
        star_tables["fact_employees"], taxonomy_df
    )
    validated_tables["fact_market_vacancies"] = migration.validate_adverts(
        star_tables["fact_market_vacancies"], taxonomy_df, _ADVERT_CONSTRAINTS
    )
    return validated_tables


def write_sql_script(
    star_tables: Tables, warehouse: Warehouse, rows_per_insert: int = ROWS_PER_INSERT
) -> DataFrame:
    """Overwrite ``sql_script/``, quarantine invalid rows, and return accepted and rejected counts per table.

    If database storage is limited, pass a :func:`posting_sample` as ``fact_market_vacancies``.
    If the database does not support multi-row ``INSERT``, set ``rows_per_insert`` to 1.
    """
    spark = warehouse.spark
    script_dir = f"{warehouse.folder}/sql_script"
    validated_tables = _validate_star_tables(star_tables)
    ddl = lit("\n".join(map(create_statement, TARGET_TABLES)))
    replace(
        spark.range(1, numPartitions=1).select(ddl), f"{script_dir}/0-schema", "text"
    )

    def export_table(name: str) -> DataFrame:
        validated_df = materialise_to_scratch(
            validated_tables[name], name, compression="zstd"
        )
        is_accepted = col("accepted")
        statements_df = build_insert_statements(name, validated_df, rows_per_insert)
        replace(
            statements_df,
            f"{script_dir}/{list(TARGET_TABLES).index(name) + 1}-{name}",
            "text",
        )
        warehouse.quarantine(
            f"sql_script/{name}", validated_df.where(~is_accepted).drop("accepted")
        )
        count_exprs = [
            count_if(is_accepted).alias("inserted_rows"),
            count_if(~is_accepted).alias("refused_rows"),
        ]
        return validated_df.agg(lit(name).alias("table_name"), *count_exprs)

    return union_by_name(run_in_parallel(spark, TARGET_TABLES, export_table).values())


@query
def export_sql_script(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the star schema as CREATE TABLE and INSERT statements that satisfy all its constraints."""
    inputs = Inputs(spark, data_dir)
    star_tables = {name: inputs.read(source) for name, source in COPIED_INPUTS.items()}
    star_tables[_TAXONOMY_TABLE] = soc_taxonomy(inputs.occupations)
    star_tables["dim_extracted_skills"] = extract_skills(
        read_descriptions(inputs), inputs.skill_terms
    )
    return write_sql_script(star_tables, Warehouse.at(spark, output_dir))
