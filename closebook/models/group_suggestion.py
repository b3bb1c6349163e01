"""Suggest P&L groups for unmapped ledger lines using a classifier trained on mapped lines."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    get,
    lit,
    log2,
    lower,
    regexp_extract_all,
    signum,
    when,
)

from closebook.functions.text import position_in
from closebook.rules import HEAD_OFFICE, UNMAPPED
from closebook.scaling.scratch import materialize

# Tokens are hashed into this many features, so the model size is independent of the memo vocabulary.
_NUM_FEATURES = 1 << 15


def _feature_tokens() -> Column:
    """Build tokens from the memo words, head office flag and amount sign and magnitude. The account is excluded."""
    words = regexp_extract_all(
        lower(coalesce("memo", lit(""))), lit(r"[\p{L}\p{M}]+"), 0
    )
    sign_token = concat_ws(":", col("cost_center") == HEAD_OFFICE, signum("amount"))
    magnitude_token = concat_ws(":", sign_token, floor(log2(F.abs("amount"))))
    return concat(array_distinct(words), array(sign_token, magnitude_token))


def suggest_groups(mapped_lines: DataFrame, holdout_from: str) -> DataFrame:
    """Predict a `suggested_group` and its `confidence` for every unmapped or holdout line.

    A naive Bayes model is trained on mapped lines before the period `holdout_from`. Mapped lines from that
    period on get the `role` holdout, and their known groups are used to evaluate the predictions.
    """
    role = (
        when(col("pnl_group") == UNMAPPED, "unmapped")
        .when(col("period") >= holdout_from, "holdout")
        .when(col("period") < holdout_from, "training")
    )
    lines = materialize(
        mapped_lines.select(
            "line_id",
            role.alias("role"),
            "account",
            "pnl_group",
            "memo",
            "amount",
            "cost_center",
        )
    )
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=_NUM_FEATURES
    )
    featurized = hashing_tf.transform(lines.withColumn("clues", _feature_tokens()))
    training = featurized.filter("role = 'training'")
    scored = featurized.filter("role != 'training'")
    groups = sorted(
        row.pnl_group for row in training.select("pnl_group").distinct().collect()
    )
    suggestion = lit(None).cast("string")
    confidence = lit(None).cast("double")
    if groups:
        model = NaiveBayes(smoothing=0.1).fit(
            training.withColumn("label", position_in(col("pnl_group"), groups) - 1)
        )
        scored = model.transform(scored)
        suggestion = get(lit(groups), col("prediction").cast("int"))
        confidence = array_max(vector_to_array(col("probability")))
    return scored.select(
        "line_id",
        "role",
        "account",
        "pnl_group",
        suggestion.alias("suggested_group"),
        confidence.alias("confidence"),
    )


def holdout_accuracy(suggestions: DataFrame) -> DataFrame:
    """Return a single row with the number of holdout lines and the prediction accuracy on them."""
    is_correct = (col("suggested_group") == col("pnl_group")).cast("int")
    return suggestions.filter("role = 'holdout'").agg(
        count("*").alias("lines"), avg(is_correct).alias("accuracy")
    )
