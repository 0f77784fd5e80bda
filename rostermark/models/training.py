"""Shared training utilities: date-based train/test splits and text feature hashing."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    explode,
    lit,
    transform,
    when,
)

from rostermark.functions.adverts import posted_on
from rostermark.functions.text import normalise_text, tokens

TRAIN = "train"
TRAIN_BEFORE = date(2024, 7, 1)

_BUCKETS_PER_TOKEN = 8


def split_by_date(is_labelled: Column, train_before: date) -> Column:
    """Assign each advert to ``unlabelled``, ``train`` or ``test``. Testing on later adverts mirrors production use."""
    return (
        when(~is_labelled, "unlabelled")
        .when(posted_on() < train_before, TRAIN)
        .otherwise("test")
        .alias("split")
    )


def extract_prefixed_tokens(column: str) -> Column:
    """Tokenise a text column and prefix each token with the column name. Null is treated as an empty string."""
    return transform(
        tokens(coalesce(column, lit(""))),
        lambda token: concat(lit(f"{column}:"), token),
    )


def value_trait(column: str) -> Column:
    """Encode a categorical column as one token, ignoring case and surrounding spaces. Null gets its own token."""
    return array(concat_ws("=", lit(column), normalise_text(column)))


def build_feature_hasher(
    df: DataFrame, output_column: str, max_buckets: int
) -> tuple[HashingTF, float]:
    """Return a binary ``HashingTF`` for ``traits`` and the fraction of its buckets ``df`` is expected to fill.

    Every token is hashed, with no minimum frequency. The bucket count is sized to keep collisions
    rare and capped at ``max_buckets`` to bound the model size.
    """
    vocabulary_size = max(df.select(explode("traits")).distinct().count(), 1)
    num_buckets = min(
        1 << (vocabulary_size * _BUCKETS_PER_TOKEN).bit_length(), max_buckets
    )
    hasher = HashingTF(
        inputCol="traits", outputCol=output_column, numFeatures=num_buckets, binary=True
    )
    return hasher, -math.expm1(-vocabulary_size / num_buckets)
