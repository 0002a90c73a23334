"""Tokenize survey answers and encode them as sparse feature vectors."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hash each token to several features so that tokens stay distinguishable after a single collision.
FEATURES_PER_TOKEN = 2

_HASH_BUCKETS_PER_TOKEN = 32
_MAX_HASH_BUCKETS = 2**22


def is_held_out() -> Column:
    """Return a predicate for the 20% of respondents held out from training as the test set."""
    return F.col("response_id") % 5 == 0


def tokenize_answers(attributes: Sequence[str]) -> Column:
    """Build the `tokens` column, with one 'attribute=value' token per attribute and language."""
    attribute_sql = ", ".join(
        f"concat_ws('=', '{name}', string({name}))" for name in attributes
    )
    language_sql = "transform(languages, language -> 'language=' || language)"
    return F.expr(f"concat(array({attribute_sql}), {language_sql}) AS tokens")


def fit_encoder(df: DataFrame) -> PipelineModel | None:
    """Return an encoder from `tokens` to `features`, or None if `df` has no tokens.

    Feature hashing covers every token regardless of frequency or cardinality, so no vocabulary is
    collected. The feature dimension is sized to keep collisions rare.
    """
    tokens_df = df.selectExpr("explode(tokens) AS token")
    cardinality = tokens_df.agg(F.approx_count_distinct("token")).first()[0]
    if not cardinality:
        return None
    exprs = (
        f"transform(tokens, token -> token || {salt})"
        for salt in range(FEATURES_PER_TOKEN)
    )
    salting = SQLTransformer(
        statement=f"SELECT *, concat({', '.join(exprs)}) terms FROM __THIS__"
    )
    num_buckets = min(
        2 ** (_HASH_BUCKETS_PER_TOKEN * cardinality).bit_length(), _MAX_HASH_BUCKETS
    )
    hashing = HashingTF(numFeatures=num_buckets, inputCol="terms", outputCol="features")
    return PipelineModel([salting, hashing])
