"""Monthly headcount flows per market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    make_date,
    month,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from rostermark.catalog import query
from rostermark.domain import MARKET_KEYS
from rostermark.functions.dates import to_utc_date
from rostermark.operators.joins import union_by_name
from rostermark.operators.latest import get_latest_per_key
from rostermark.sources.inputs import Inputs
from rostermark.sources.roster_lines import (
    UPDATE_ORDER,
    select_accepted_lines,
    parse_roster_lines,
)

YEAR = 2024

_MONTHS = 12
_EXIT_REASON_BY_COLUMN = {"resignations": "Resignation", "retirements": "Retirement"}


def _next_month_start_index(date: Column, year: int) -> Column:
    """Return the index of the next month start after ``date``: 0 for January or earlier, 12 for year end, 13 if later."""
    return least(
        greatest((F.year(date) - year) * _MONTHS + month(date), lit(0)),
        lit(_MONTHS + 1),
    )


def _count_market_histories(
    employees: DataFrame, lines: DataFrame, leavers: DataFrame, year: int
) -> DataFrame:
    """Count employees by exit ``reason`` and ``markets``, their market at 13 month boundaries (null if not employed).

    Only each employee's few change events are shuffled. Histories are expanded by month after aggregation.
    """
    market = struct(*MARKET_KEYS).alias("market")
    effective_month = _next_month_start_index(to_utc_date("extracted_at"), year).alias(
        "since"
    )
    extracts = select_accepted_lines(parse_roster_lines(lines)).select(
        "employee_id", effective_month, market, *UPDATE_ORDER
    )
    changes = get_latest_per_key(
        extracts, ["employee_id", "since"], UPDATE_ORDER, columns=["market"]
    )
    events = union_by_name(
        [
            employees.select("employee_id", lit(-1).alias("since"), market),
            changes,
            leavers,
        ]
    )

    record = when(col("market").isNotNull(), struct("since", "market"))
    first_exit = F.min(
        when(col("left_on").isNotNull(), struct("left_on", "exit_id", "reason"))
    )
    histories = events.groupBy("employee_id").agg(
        sort_array(collect_set(record), asc=False).alias("records"),
        when(
            first_exit.isNotNull(), _next_month_start_index(first_exit["left_on"], year)
        ).alias("gone"),
        first_exit["reason"].alias("reason"),
    )

    def get_market_as_of(month_index: Column) -> Column:
        effective_records = F.filter(
            "records", lambda entry: entry["since"] <= month_index
        )
        return when(col("gone") <= month_index, None).otherwise(
            get(effective_records, 0)["market"]
        )

    markets = transform(sequence(lit(0), lit(_MONTHS)), get_market_as_of)
    return (
        histories.groupBy("records", "gone", "reason")
        .count()
        .select(markets.alias("markets"), "reason", "count")
    )


def compute_workforce_flows(
    employees: DataFrame, lines: DataFrame, leavers: DataFrame, year: int = YEAR
) -> DataFrame:
    """Compute opening headcount, joiners, transfers, leavers and closing headcount per month and market.

    An employee's point-in-time record is their latest valid line extracted before that time, falling back to their
    roster row. They count as employed up to and including their earliest exit date. Months begin at midnight UTC.
    """
    history_counts = _count_market_histories(employees, lines, leavers, year)
    monthly_df = history_counts.withColumn(
        "month", explode(sequence(lit(1), lit(_MONTHS)))
    )
    monthly_df = monthly_df.withColumns(
        {"opened": get("markets", col("month") - 1), "closed": get("markets", "month")}
    )
    per_market_df = monthly_df.withColumn(
        "market", explode(array_compact(array_distinct(array("opened", "closed"))))
    )

    opening_market = col("opened")
    closing_market = col("closed")
    is_opening_market = opening_market.eqNullSafe(col("market"))
    is_closing_market = closing_market.eqNullSafe(col("market"))
    flow_conditions = {
        "opening_staff": is_opening_market,
        "joiner_count": opening_market.isNull(),
        "transfers_in": opening_market.isNotNull() & ~is_opening_market,
        "transfers_out": closing_market.isNotNull() & ~is_closing_market,
        "leaver_count": closing_market.isNull(),
        **{
            name: closing_market.isNull() & (col("reason") == reason)
            for name, reason in _EXIT_REASON_BY_COLUMN.items()
        },
        "closing_staff": is_closing_market,
    }
    month_start = make_date(lit(year), "month", lit(1)).alias("month_start")
    return per_market_df.groupBy(
        month_start, *(col("market")[name].alias(name) for name in MARKET_KEYS)
    ).agg(
        *(
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in flow_conditions.items()
        )
    )


@query
def monthly_workforce_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly opening headcount, workforce flows and closing headcount per occupation and region."""
    inputs = Inputs(spark, data_dir)
    return compute_workforce_flows(
        inputs.employees, inputs.spread("roster_lines"), inputs.leavers
    )
