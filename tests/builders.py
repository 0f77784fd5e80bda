"""Builders for test input rows. Tests specify only the relevant values; columns without a default are null."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rostermark.sources.inputs import Inputs
from rostermark.sources.schemas import INPUTS

_id_counter = count(1)


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def employee(**values: object) -> dict:
    return {
        "employee_id": f"E{next(_id_counter):06d}",
        "soc_code": "2136",
        "region": "London",
        **values,
    }


def posting(**values: object) -> dict:
    market = {"soc_code": "2136", "region": "London"}
    return {
        "job_id": f"J{next(_id_counter):06d}",
        "fetched_at": parse_utc_timestamp("2024-01-01"),
        **market,
        **values,
    }


def description(text: str | None, **values: object) -> dict:
    return {
        "jd_id": next(_id_counter),
        "soc_code": "2136",
        "description_text": text,
        **values,
    }


def page(body: str | None, **values: object) -> dict:
    metadata = {
        "page_id": next(_id_counter),
        "search_term": "nurse",
        "fetched_at": parse_utc_timestamp("2024-03-01T23:30"),
    }
    return {**metadata, "body": body, **values}


def line(text: str, **values: object) -> dict:
    metadata = {
        "line_id": next(_id_counter),
        "file_name": "extract.csv",
        "extracted_at": parse_utc_timestamp("2024-02-01"),
    }
    return {**metadata, "line_text": text, **values}


def occupation(soc_code: str, **values: object) -> dict:
    return {
        "soc_code": soc_code,
        "soc_title": f"Title {soc_code}",
        "is_corporate": False,
        **values,
    }


def published(soc_code: str = "2136", region: str = "London", **values: object) -> dict:
    return {"soc_code": soc_code, "region": region, **values}


def terms(*texts: str) -> list[dict]:
    return [{"term_id": term_id, "term": text} for term_id, text in enumerate(texts)]


def make_arrow_table(name: str, records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(INPUTS[name]))


def table(spark: SparkSession, name: str, records: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from ``records`` with the schema of the input table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, records), INPUTS[name])


def write_tables(
    spark: SparkSession, data_dir: Path, **tables: Iterable[dict]
) -> Inputs:
    """Append one Parquet file to each of the named input tables in ``data_dir``."""
    for name, records in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, records),
            data_dir / f"{name}.parquet" / f"part-{next(_id_counter)}.parquet",
        )
    return Inputs(spark, str(data_dir))
