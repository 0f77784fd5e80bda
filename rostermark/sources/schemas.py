"""Explicit schemas. Schema inference is not used, so codes such as ``041944`` keep their leading zero."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
RATE = DecimalType(5, 3)


def record(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


EMPLOYEES = record(
    employee_id=TEXT,
    name=TEXT,
    age=INT,
    department=TEXT,
    job_title=TEXT,
    salary=BIGINT,
    region=TEXT,
    soc_code=TEXT,
    skills=TEXT,
    tenure_years=DecimalType(4, 1),
    performance_rating=INT,
    retirement_risk=TEXT,
    succession_readiness=TEXT,
)
ROSTER_LINES = record(
    line_id=BIGINT, file_name=TEXT, extracted_at=TIMESTAMP, line_text=TEXT
)
LEAVERS = record(exit_id=BIGINT, employee_id=TEXT, left_on=DATE, reason=TEXT)
JOB_DESCRIPTIONS = record(
    jd_id=BIGINT, job_title=TEXT, soc_code=TEXT, description_text=TEXT
)
JOB_POSTINGS = record(
    job_id=TEXT,
    title=TEXT,
    description=TEXT,
    created=TEXT,
    company=TEXT,
    region=TEXT,
    soc_code=TEXT,
    salary_min=BIGINT,
    salary_max=BIGINT,
    category=TEXT,
    skills_required=TEXT,
    source=TEXT,
    fetched_at=TIMESTAMP,
)
POSTING_PAGES = record(
    page_id=BIGINT, search_term=TEXT, fetched_at=TIMESTAMP, body=TEXT
)
WAGE_OBSERVATION = record(
    geography=TEXT, period_start=DATE, weekly_pay=DOUBLE, status=TEXT
)
WAGE_RESPONSES = record(
    response_id=BIGINT, fetched_at=TIMESTAMP, obs=ArrayType(WAGE_OBSERVATION)
)
OCCUPATIONS = record(
    soc_code=TEXT,
    soc_title=TEXT,
    is_corporate=BOOLEAN,
    base_salary=BIGINT,
    base_vacancies=BIGINT,
    national_employment=BIGINT,
    retirement_rate=RATE,
    annual_graduates=BIGINT,
)
REGION_FACTORS = record(
    region=TEXT, pay_multiplier=RATE, vacancy_weight=RATE, employment_share=RATE
)
SKILL_TERMS = record(term_id=BIGINT, term=TEXT)

_BENCHMARK_FIELDS = {
    "soc_code": TEXT,
    "soc_title": TEXT,
    "category": TEXT,
    "region": TEXT,
}
SALARY_BENCHMARKS = record(
    **_BENCHMARK_FIELDS,
    median_salary=BIGINT,
    mean_salary=BIGINT,
    hourly_median=DecimalType(6, 2),
)
VACANCY_BENCHMARKS = record(
    **_BENCHMARK_FIELDS, vacancies_2023=BIGINT, vacancies_2024=BIGINT, growth_rate=RATE
)
LABOUR_SUPPLY = record(
    **_BENCHMARK_FIELDS,
    employed_count=BIGINT,
    unemployed_count=BIGINT,
    retirement_risk_rate=RATE,
    annual_grad_supply=BIGINT,
)

SOC_TAXONOMY = record(soc_code=TEXT, soc_title=TEXT, category=TEXT)
REGIONS = record(region=TEXT, country=TEXT)
EXTRACTED_SKILLS = record(
    jd_id=BIGINT, job_title=TEXT, soc_code=TEXT, extracted_skills=TEXT, skills_count=INT
)

INPUTS = {
    "employees": EMPLOYEES,
    "roster_lines": ROSTER_LINES,
    "job_descriptions": JOB_DESCRIPTIONS,
    "job_postings": JOB_POSTINGS,
    "posting_pages": POSTING_PAGES,
    "wage_responses": WAGE_RESPONSES,
    "leavers": LEAVERS,
    "occupations": OCCUPATIONS,
    "region_factors": REGION_FACTORS,
    "skill_terms": SKILL_TERMS,
    "salary_benchmarks": SALARY_BENCHMARKS,
    "vacancy_benchmarks": VACANCY_BENCHMARKS,
    "labour_supply": LABOUR_SUPPLY,
}
