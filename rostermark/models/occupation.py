"""Predict an advert's occupation from its text."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit

from rostermark.catalog import query
from rostermark.models.training import (
    TRAIN,
    TRAIN_BEFORE,
    split_by_date,
    build_feature_hasher,
    extract_prefixed_tokens,
)
from rostermark.operators.joins import flag_known
from rostermark.sources.entities import current_adverts
from rostermark.sources.inputs import Inputs
from rostermark.sources.scratch import materialise_to_scratch

# Caps the number of model weights per occupation, regardless of vocabulary size.
MAX_HASH_FEATURES = 32_768
SMOOTHING = 0.1


def extract_text_features() -> Column:
    """Build ``traits`` from title and description tokens, plus a constant token so the array is never empty."""
    return concat(
        array(lit("advert")),
        extract_prefixed_tokens("title"),
        extract_prefixed_tokens("description"),
    ).alias("traits")


def fit_occupation_model(
    adverts: DataFrame, max_features: int = MAX_HASH_FEATURES
) -> PipelineModel:
    """Fit Naive Bayes to predict ``soc_code`` from ``traits``. The model adds ``predicted_soc_code`` and can be saved."""
    hasher, fill_ratio = build_feature_hasher(adverts, "features", max_features)
    label_indexer = StringIndexer(
        inputCol="soc_code", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(adverts)
    classifier = NaiveBayes(smoothing=SMOOTHING * fill_ratio).fit(
        label_indexer.transform(hasher.transform(adverts))
    )
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_soc_code",
        labels=label_indexer.labels,
    )
    return PipelineModel([hasher, classifier, label_decoder])


def predict_occupations(
    postings: DataFrame, occupations: DataFrame, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Return each advert's split and predicted SOC code, training on labelled adverts before ``train_before``."""
    features_df = materialise_to_scratch(
        current_adverts(postings, "title", "description", "soc_code", "created")
        .transform(flag_known, occupations, "soc_code", "coded")
        .select(
            "job_id",
            "soc_code",
            split_by_date(col("coded"), train_before),
            extract_text_features(),
        ),
        "advert-words",
    )
    train_df = features_df.where(col("split") == TRAIN)
    if train_df.isEmpty():
        return features_df.select(
            "job_id", "split", lit(None).cast("string").alias("predicted_soc_code")
        )
    return (
        fit_occupation_model(train_df)
        .transform(features_df)
        .select("job_id", "split", "predicted_soc_code")
    )


@query
def predict_posting_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each advert's occupation code with a text classifier trained on labelled adverts."""
    inputs = Inputs(spark, data_dir)
    return predict_occupations(inputs.job_postings, inputs.occupations)
