"""Estimate pay for adverts that do not state it.

The model is a ridge regression of log pay, so occupation, region, each title word and the time
trend have multiplicative effects on pay. Each occupation, region and category has its own
coefficient, words use feature hashing, and solver memory scales only with the number of coefficients.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, datediff, exp, lit, log

from rostermark.catalog import query
from rostermark.functions.adverts import salary_midpoint, posted_on
from rostermark.functions.numbers import clamp, coalesce_zero
from rostermark.models.training import (
    TRAIN,
    TRAIN_BEFORE,
    split_by_date,
    value_trait,
    build_feature_hasher,
    extract_prefixed_tokens,
)
from rostermark.operators.ordered import magnitude_band
from rostermark.sources.entities import current_adverts
from rostermark.sources.inputs import Inputs
from rostermark.sources.scratch import materialise_to_scratch

MAX_HASH_FEATURES = 65_536
L2_REG_PARAM = 0.002

# Day rates look like very low annual salaries, so winsorise this fraction of each tail before fitting.
TAIL_FRACTION = 0.01
# Clamp the time trend to this many years either side of the training cutoff.
TREND_YEARS = 3.0

_CATEGORICAL_COLUMNS = ["soc_code", "region", "category"]
_MAX_VOCAB_SIZE = 2**31 - 1
# Keeps the estimate for a pathological title within the range of a double.
_MAX_EXPONENT = 600.0


def _prepare_features(postings: DataFrame, train_before: date) -> DataFrame:
    years_from_cutoff = clamp(
        datediff(posted_on(), lit(train_before)) / 365.25, -TREND_YEARS, TREND_YEARS
    )
    return current_adverts(
        postings,
        "title",
        "created",
        *_CATEGORICAL_COLUMNS,
        salary_midpoint().alias("pay"),
    ).select(
        "job_id",
        split_by_date(col("pay").isNotNull(), train_before),
        "pay",
        extract_prefixed_tokens("title").alias("traits"),
        concat(*map(value_trait, _CATEGORICAL_COLUMNS)).alias("values"),
        coalesce_zero(years_from_cutoff).alias("years"),
    )


def _estimate_pay_bounds(train_df: DataFrame) -> tuple[float, float]:
    """Estimate the winsorisation bounds for pay from a histogram of at most about a thousand bins."""
    histogram = (
        train_df.groupBy(magnitude_band("pay"))
        .agg(count("*"), F.min("pay"), F.max("pay"))
        .collect()
    )
    _, counts, bin_mins, bin_maxes = zip(*sorted(histogram))
    lower_bin, upper_bin = np.searchsorted(
        np.cumsum(counts) / sum(counts), [TAIL_FRACTION, 1 - TAIL_FRACTION]
    )
    return bin_mins[lower_bin], bin_maxes[upper_bin]


def estimated_pay(postings: DataFrame, train_before: date = TRAIN_BEFORE) -> DataFrame:
    """Fit the pay model and return every advert with its dataset split, stated pay and estimated pay."""
    features_df = materialise_to_scratch(
        _prepare_features(postings, train_before), "advert-traits"
    )
    train_df = features_df.where(col("split") == TRAIN)
    if train_df.isEmpty():
        return features_df.select(
            "job_id", "split", "pay", lit(None).cast("double").alias("estimated_pay")
        )
    low, high = _estimate_pay_bounds(train_df)
    stages = [
        CountVectorizer(
            inputCol="values", outputCol="categories", vocabSize=_MAX_VOCAB_SIZE
        ),
        build_feature_hasher(train_df, "words", MAX_HASH_FEATURES)[0],
        VectorAssembler(inputCols=["categories", "words", "years"], outputCol="design"),
        LinearRegression(
            featuresCol="design",
            solver="l-bfgs",
            regParam=L2_REG_PARAM,
            maxIter=50,
            tol=1e-4,
        ),
    ]
    model = Pipeline(stages=stages).fit(
        train_df.withColumn("label", log(clamp(col("pay"), low, high) / low))
    )
    estimate = low * exp(clamp(col("prediction"), -_MAX_EXPONENT, _MAX_EXPONENT))
    return model.transform(features_df).select(
        "job_id", "split", "pay", estimate.alias("estimated_pay")
    )


@query
def estimate_posting_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pay for every advert, using a model trained on adverts with stated pay."""
    return estimated_pay(Inputs(spark, data_dir).job_postings)
