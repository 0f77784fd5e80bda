"""Tests for the accuracy of approximate aggregates and for sampling and calibration guarantees."""

from collections import Counter

import pandas as pd
import pytest

from rostermark.market.adverts import sample_postings
from rostermark.market.employers import estimate_feed_reach
from rostermark.market.pay_bands import PERCENTILES, compute_pay_bands
from rostermark.market.published import compute_calibration_weights
from tests.support import rows, run_sql, fetch_sql_rows


@pytest.fixture(params=["medium", "awkward", "empty"])
def inputs(request):
    return request.getfixturevalue(request.param)


def test_pay_band_rank_error_is_within_one_percent(inputs):
    groups = fetch_sql_rows(
        inputs.folder,
        """SELECT CASE grouping(soc_code, region) WHEN 0 THEN 'market' WHEN 1 THEN 'occupation' ELSE 'total' END,
                  soc_code, region, coalesce(list(pay), [])
           FROM {{current_adverts}} WHERE pay IS NOT NULL GROUP BY ROLLUP (soc_code, region)""",
    )
    estimates = {
        row[:3]: row[3:] for row in rows(compute_pay_bands(inputs.job_postings))
    }
    assert len(estimates) == len(groups)
    for *key, salaries in groups:
        count, *bands = estimates[tuple(key)]
        assert count == len(salaries)
        assert bands == (sorted(bands) if salaries else [None] * len(PERCENTILES))
        for percentile, band in zip(PERCENTILES, bands):
            assert sum(pay < band for pay in salaries) <= (percentile + 1) / 100 * count
            assert (
                sum(pay <= band for pay in salaries) >= (percentile - 1) / 100 * count
            )


def test_approx_distinct_counts_are_within_five_percent(inputs):
    groups = fetch_sql_rows(
        inputs.folder,
        """SELECT soc_code, coalesce(month, 'All'), count(*), count(DISTINCT job_id),
                  count(DISTINCT name) FILTER (name NOT IN ('', 'confidential'))
           FROM (SELECT *, strftime(fetch_day, '%Y-%m') AS month, lower(trim(company, ' ')) AS name
                 FROM {{dated_postings}})
           GROUP BY soc_code, ROLLUP (month)""",
    )
    estimates = {
        row[:2]: row[2:] for row in rows(estimate_feed_reach(inputs.job_postings))
    }
    assert len(estimates) == len(groups)
    for code, month, row_count, *distinct_counts in groups:
        expected_counts = (
            pytest.approx(count, rel=0.05, abs=2 if count else 0)
            for count in distinct_counts
        )
        assert estimates[code, month] == (row_count, *expected_counts)


def test_approx_distinct_counts_are_unaffected_by_duplicates_or_partitioning(spark):
    postings_df = spark.range(60_000).selectExpr(
        "string(id) job_id",
        "string(id div 4) company",
        "'2136' soc_code",
        "timestamp_seconds(id * 99) fetched_at",
    )
    columns = ("month", "adverts", "employers")
    baseline = rows(estimate_feed_reach(postings_df.coalesce(1)), *columns)
    assert baseline == rows(
        estimate_feed_reach(postings_df.union(postings_df).repartition(5)), *columns
    )
    assert baseline[-1] == (
        "All",
        pytest.approx(60_000, rel=0.03),
        pytest.approx(15_000, rel=0.03),
    )


def test_calibration_matches_iterative_proportional_fitting(inputs):
    cells = run_sql(
        inputs.folder,
        """SELECT soc_code, region, vacancies_2024 AS target, count(*) AS advert_count
           FROM {{current_adverts}} JOIN vacancy_benchmarks USING (soc_code, region)
           WHERE region <> 'United Kingdom' AND vacancies_2024 > 0 GROUP BY ALL ORDER BY ALL""",
    ).to_pandas()
    fitted = cells.advert_count.astype(float)
    for group_key in [cells.soc_code, cells.region] * 500:
        fitted *= cells.target.groupby(group_key).transform("sum") / fitted.groupby(
            group_key
        ).transform("sum")
    expected = cells.drop(columns="target").assign(
        weight=fitted / cells.advert_count, weighted_adverts=fitted
    )
    weights_df = compute_calibration_weights(
        inputs.job_postings, inputs.vacancy_benchmarks
    ).orderBy("soc_code", "region")
    pd.testing.assert_frame_equal(weights_df.toArrow().to_pandas(), expected, rtol=1e-9)


def test_sample_contains_only_scraped_rows_and_preserves_region_and_year_distribution(
    spark, inputs
):
    eligible = inputs.job_postings.where("source = 'scraped_mock'").collect()
    sample = sample_postings(spark, inputs.folder).collect()
    assert len(sample) == min(600, len(eligible))
    assert Counter(sample) <= Counter(eligible)
    for key_fn in (lambda row: row.region, lambda row: row.fetched_at.year):
        sample_counts = Counter(map(key_fn, sample))
        for value, count in Counter(map(key_fn, eligible)).items():
            assert sample_counts[value] / len(sample) == pytest.approx(
                count / len(eligible), abs=0.06
            )
