"""Column expressions for a job posting's date, salary and employer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from rostermark.functions.dates import parse_date_prefix
from rostermark.functions.text import normalise_text

# Placeholder company name that feeds use for anonymous employers.
ANONYMOUS_COMPANY = "Confidential"


def posted_on() -> Column:
    """Return the posting date, or null if ``created`` cannot be parsed."""
    return parse_date_prefix("created")


def salary_midpoint() -> Column:
    """Return the midpoint of the salary range if ``0 < salary_min <= salary_max``, otherwise null."""
    salary_min = col("salary_min")
    salary_max = col("salary_max")
    return when(
        (salary_min > 0) & (salary_min <= salary_max), salary_min / 2 + salary_max / 2
    )


def normalised_employer() -> Column:
    """Return the normalised company name, or null if it is missing or anonymous."""
    name = normalise_text("company")
    return when(~name.isin("", ANONYMOUS_COMPANY.lower()), name)
