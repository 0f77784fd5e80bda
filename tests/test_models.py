"""Tests for the models against held-out postings, reference solutions and degenerate training data."""

import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from rostermark.dimensions.taxonomy import soc_taxonomy
from rostermark.models.advert_pay import estimated_pay
from rostermark.models.forecast import forecast_demand
from rostermark.models.occupation import predict_occupations
from rostermark.models.pay_regression import fit_pay_regression
from rostermark.models.talent_pools import cluster_talent_pools
from tests.builders import employee, occupation, posting, table
from tests.support import index_by_key, rows, run_sql, fetch_sql_rows


def load_adverts_with_split(inputs, has_label_sql):
    split_expr = f"if({has_label_sql}, if(posted_on < '2024-07-01', 'train', 'test'), 'unlabelled') AS split"
    return run_sql(
        inputs.folder,
        f"SELECT *, {split_expr} FROM " + "{{current_adverts}} ORDER BY job_id",
    ).to_pandas()


@pytest.mark.parametrize(("tables", "accuracy"), [("medium", 0.85), ("awkward", 0.0)])
def test_occupation_model_meets_holdout_accuracy_threshold(request, tables, accuracy):
    inputs = request.getfixturevalue(tables)
    expected = load_adverts_with_split(
        inputs, "soc_code IN (SELECT soc_code FROM occupations)"
    )
    predictions = (
        predict_occupations(inputs.job_postings, inputs.occupations)
        .orderBy("job_id")
        .toPandas()
    )
    assert predictions[["job_id", "split"]].equals(expected[["job_id", "split"]])
    assert set(predictions.predicted_soc_code) <= set(
        expected.soc_code[expected.split == "train"]
    )
    assert (predictions.predicted_soc_code == expected.soc_code)[
        expected.split == "test"
    ].mean() >= accuracy


def test_occupation_model_is_fitted_only_on_training_text(spark):
    train = [
        posting(created="2024-01-01", title=title, soc_code=code)
        for title, code in zip(["nurse", "dev"], "12")
    ]
    holdout = [
        posting(job_id=f"later{i}", created="2024-08-01", title="NURSE", soc_code="3")
        for i in range(5)
    ]
    occupations_df = table(spark, "occupations", map(occupation, "123"))
    predictions_df = predict_occupations(
        table(spark, "job_postings", train + holdout), occupations_df
    )
    assert (
        rows(predictions_df.where("split = 'test'"), "predicted_soc_code")
        == [("1",)] * 5
    )


@pytest.mark.parametrize(
    ("tables", "error_share"), [("medium", 0.45), ("awkward", math.inf)]
)
def test_pay_model_beats_median_baseline_on_holdout(request, tables, error_share):
    inputs = request.getfixturevalue(tables)
    expected = load_adverts_with_split(inputs, "pay IS NOT NULL")
    predictions = estimated_pay(inputs.job_postings).orderBy("job_id").toPandas()
    assert predictions[["job_id", "split", "pay"]].equals(
        expected[["job_id", "split", "pay"]]
    )
    assert (
        np.isfinite(predictions.estimated_pay).all()
        and (predictions.estimated_pay > 0).all()
    )
    holdout = predictions[predictions.split == "test"]
    baseline = predictions.pay[predictions.split == "train"].median()
    assert (holdout.estimated_pay - holdout.pay).abs().mean() <= error_share * (
        baseline - holdout.pay
    ).abs().mean()


@pytest.mark.parametrize(
    ("created", "code", "pay"),
    [("2024-01-01", "2136", 30_000), ("2024-07-01", None, None)],
)
def test_posting_models_handle_single_blank_or_no_training_row(
    spark, created, code, pay
):
    postings_df = table(
        spark,
        "job_postings",
        [posting(created=created, salary_min=30_000, salary_max=30_000), posting()],
    )
    occupations_df = table(spark, "occupations", [occupation("2136")])
    assert (
        rows(predict_occupations(postings_df, occupations_df), "predicted_soc_code")
        == [(code,)] * 2
    )
    assert rows(estimated_pay(postings_df), "estimated_pay") == [(pay,)] * 2


@pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])
def test_pay_coefficients_match_numpy_least_squares(request, tables):
    inputs = request.getfixturevalue(tables)
    groups = fetch_sql_rows(
        inputs.folder,
        """SELECT soc_code, list([1, tenure_years::DOUBLE, performance_rating, if(region = 'London', 1, 0)]),
                  list(salary)
           FROM {{distinct_staff}}
           WHERE salary > 0 AND soc_code IS NOT NULL AND tenure_years IS NOT NULL AND performance_rating BETWEEN 1 AND 5
           GROUP BY soc_code""",
    )
    fitted = {row[0]: row[1:] for row in rows(fit_pay_regression(inputs.employees))}
    assert len(fitted) == len(groups)
    for code, design_matrix, salaries in groups:
        coefficients, residual, rank, _ = np.linalg.lstsq(design_matrix, salaries)
        if len(salaries) >= 30 and rank == 4:
            r_squared = 1 - residual[0] / (np.var(salaries) * len(salaries))
            assert fitted[code] == pytest.approx(
                (len(salaries), *coefficients, r_squared), rel=1e-8
            )
        else:
            assert fitted[code] == (len(salaries), *[None] * 5)


def test_pay_coefficients_require_full_rank_design_matrix(spark):
    def generate_employees(code, **overrides):
        for i in range(40):
            rating = i % 5 + 1
            region = "London" if i % 3 else None
            defaults = dict(
                salary=30_000 + i,
                tenure_years=Decimal(i % 7),
                performance_rating=rating,
                region=region,
            )
            yield employee(
                soc_code=code,
                **defaults | {name: fn(defaults) for name, fn in overrides.items()},
            )

    employees = [
        *generate_employees("constant", tenure_years=lambda _: Decimal("0.1")),
        *generate_employees(
            "collinear",
            tenure_years=lambda row: Decimal("0.3") * row["performance_rating"]
            + bool(row["region"]),
        ),
        *generate_employees("same_pay", salary=lambda _: 33_333),
    ]
    fitted = {
        row[0]: row[2:]
        for row in rows(fit_pay_regression(table(spark, "employees", employees)))
    }
    assert fitted["constant"] == fitted["collinear"] == (None,) * 5
    assert fitted["same_pay"] == pytest.approx((33_333, 0, 0, 0, None), abs=1e-8)


@pytest.mark.parametrize("tables", ["small", "medium", "awkward"])
def test_talent_pools_reduce_within_cluster_variance_and_group_identical_vectors(
    request, tables
):
    inputs = request.getfixturevalue(tables)
    vocabulary = [term for (term,) in rows(inputs.skill_terms, "term")]
    employees = fetch_sql_rows(
        inputs.folder,
        "SELECT employee_id, skill_set FROM {{distinct_staff}} ORDER BY 1",
    )
    employees = {
        key: vector
        for key, skills in employees
        if any(vector := tuple(term in skills for term in vocabulary))
    }
    employee_ids, skill_counts, pool_ids = zip(
        *rows(cluster_talent_pools(inputs.employees, inputs.skill_terms))
    )
    vectors = np.array(list(employees.values()), dtype=float)

    assert (list(employee_ids), list(skill_counts)) == (
        list(employees),
        list(vectors.sum(axis=1)),
    )
    assert set(pool_ids) <= set(range(20))
    assert len(set(zip(employees.values(), pool_ids))) == len(set(employees.values()))
    pools = (vectors[np.array(pool_ids) == pool_id] for pool_id in set(pool_ids))
    assert (
        sum(len(pool) * pool.var(axis=0).sum() for pool in pools)
        <= 0.8 * len(vectors) * vectors.var(axis=0).sum()
    )


def test_clustering_and_forecast_return_no_rows_for_empty_input(empty):
    assert cluster_talent_pools(empty.employees, empty.skill_terms).isEmpty()
    assert forecast_demand(
        empty.job_postings, soc_taxonomy(empty.occupations)
    ).isEmpty()


def test_forecast_beats_naive_baseline_without_data_leakage(medium):
    query = "SELECT soc_code, date_trunc('month', posted_on)::DATE, count(*) FROM {{current_adverts}} GROUP BY ALL"
    counts = {
        (code, month): count
        for code, month, count in fetch_sql_rows(medium.folder, query)
    }
    taxonomy_df = soc_taxonomy(medium.occupations)
    forecast = rows(forecast_demand(medium.job_postings, taxonomy_df))

    assert all(
        actual == counts.get((code, month), 0) for code, month, actual, _ in forecast
    )
    naive_error = sum(
        abs(actual - counts.get((code, date(2024, 9, 1)), 0))
        for code, _, actual, _ in forecast
    )
    assert (
        sum(abs(actual - predicted) for _, _, actual, predicted in forecast)
        < 0.9 * naive_error
    )
    train_only_forecast = rows(
        forecast_demand(
            medium.job_postings.where(col("created") < "2024-10"), taxonomy_df
        )
    )
    assert [row[3] for row in train_only_forecast] == pytest.approx(
        [row[3] for row in forecast], rel=1e-12
    )


def test_forecast_from_single_month_extrapolates_daily_rate(spark):
    postings = [posting(created="2024-09-15") for _ in range(60)]
    postings += [
        posting(created="1999-01-01", soc_code="old"),
        posting(created="2024-10-01", soc_code="new"),
    ]
    taxonomy_df = soc_taxonomy(
        table(spark, "occupations", map(occupation, ["2136", "old", "new"]))
    )
    october_df = forecast_demand(
        table(spark, "job_postings", postings), taxonomy_df, months=1
    )
    assert index_by_key(october_df, "soc_code", "forecast_adverts") == pytest.approx(
        {"2136": 62, "old": 0}
    )


def test_forecast_uses_sparse_and_old_history(spark):
    postings = [
        posting(created=f"2024-{month:02d}-15")
        for month in (7, 8, 9)
        for _ in range(60)
    ]
    postings += [
        posting(created="2024-03-15", soc_code="thin"),
        posting(created="2022-03-15", soc_code="old"),
    ]
    taxonomy_df = soc_taxonomy(
        table(spark, "occupations", map(occupation, ["2136", "thin", "old"]))
    )
    october_df = forecast_demand(
        table(spark, "job_postings", postings), taxonomy_df, months=1
    )
    forecast = index_by_key(october_df, "soc_code", "forecast_adverts")
    assert forecast["2136"] == pytest.approx(60, rel=0.02)
    assert 0 < forecast["old"] == pytest.approx(forecast["thin"] / 16)


@pytest.fixture(scope="module")
def wordy(spark):
    """Return postings with 40,500 distinct words, each more frequent than a rare occupation's code and terms."""

    def make_posting(pay, created="2024-01-01", **overrides):
        return posting(salary_min=pay, salary_max=pay, created=created, **overrides)

    titles = [
        " ".join(f"w{i}" for i in range(start, start + 90))
        for start in range(0, 40_500, 90)
    ]
    common = [
        make_posting(30_000 * (1 + i % 3), title=title, soc_code=str(i % 3))
        for i, title in enumerate(titles * 4)
    ]
    rare = [
        make_posting(
            90_000, soc_code="rare", description="glassblower furnace annealing"
        )
        for _ in range(3)
    ]
    holdout = [
        rare[0] | {"job_id": code, "soc_code": code, "created": "2024-08-01"}
        for code in ("rare", "new")
    ]
    return table(spark, "job_postings", common + rare + holdout)


def test_pay_model_retains_rare_occupation_effect_with_large_vocabulary(wordy):
    estimates = index_by_key(estimated_pay(wordy), "job_id", "estimated_pay")
    assert estimates["rare"] > 1.4 * estimates["new"]


def test_occupation_model_predicts_rare_class_with_large_vocabulary(spark, wordy):
    predictions_df = predict_occupations(
        wordy, table(spark, "occupations", map(occupation, [*"012", "rare"]))
    )
    assert rows(predictions_df.where("job_id = 'new'"), "predicted_soc_code") == [
        ("rare",)
    ]


def test_pay_model_extrapolates_beyond_training_range(spark):
    pay = {
        ("a", "Wales"): 20_000,
        ("b", "Wales"): 40_000,
        ("a", "London"): 40_000,
        ("b", "London"): None,
    }
    postings = [
        posting(
            soc_code=code,
            region=region,
            salary_min=salary,
            salary_max=salary,
            created="2024-01-01",
        )
        for (code, region), salary in pay.items()
    ]
    estimates_df = estimated_pay(table(spark, "job_postings", postings)).where(
        "pay IS NULL"
    )
    assert rows(estimates_df, "estimated_pay") == [(pytest.approx(80_000, rel=0.03),)]
