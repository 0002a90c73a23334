"""Impute missing roles from respondents' languages and other answers."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.cleaning.responses import select_cleaned_columns
from wagemart.functions.text import UNKNOWN
from wagemart.models.features import tokenize_answers, is_held_out
from wagemart.storage.scratch import spill
from wagemart.warehouse.schema import CATEGORY_ATTRIBUTES

ROLE = "devtype_name"
ROLE_PREDICTORS = (
    "experience_band",
    *[name for name in CATEGORY_ATTRIBUTES if name != ROLE],
)

# Dirichlet smoothing: each role gets this many pseudo-counts from the global token distribution.
_PRIOR_TOKENS = 200.0
_MAX_SCORES_PER_BATCH = 200_000


def impute_role(
    responses_df: DataFrame, max_training_rows: int = 2_000_000
) -> DataFrame:
    """Return a `predicted_role` for every unlabelled or held-out respondent.

    The model is naive Bayes, stored as a sparse count table covering every role and answer in the
    training set. To bound the table size, larger training sets are downsampled by ID hash to about
    `max_training_rows`. Held-out rows keep their `known_role`, so accuracy can be computed from
    the result.
    """
    role = F.col(ROLE)
    known_role = F.when(~role.isin("", UNKNOWN), role).alias("known_role")
    answers_df = select_cleaned_columns(
        responses_df, "response_id", ROLE, *ROLE_PREDICTORS, "languages"
    ).distinct()
    respondents_df = spill(
        answers_df.select("response_id", known_role, tokenize_answers(ROLE_PREDICTORS)),
        "respondents",
    )
    is_training = F.isnotnull("known_role") & ~is_held_out()
    train_df = respondents_df.where(is_training)
    inference_df = respondents_df.where(~is_training)
    n_train = train_df.count()
    if not n_train:
        return inference_df.selectExpr(
            "response_id", "known_role", "string(NULL) AS predicted_role"
        )

    # Append one null token per respondent so that the same aggregation yields the class priors.
    sample_df = train_df.where(
        F.pmod(F.xxhash64("response_id"), F.lit(n_train)) < max_training_rows
    )
    tokens_df = sample_df.selectExpr(
        "known_role", "explode(array_append(tokens, NULL)) AS token"
    )
    counts = tokens_df.groupBy("token", "known_role").count().toArrow()
    predicted_role = F.arrow_udf(_build_naive_bayes_predictor(counts), "string")(
        "tokens"
    ).alias("predicted_role")
    return inference_df.select("response_id", "known_role", predicted_role)


def _build_naive_bayes_predictor(counts: pa.Table) -> Callable[[pa.Array], pa.Array]:
    """Build a classifier from token lists to roles, using counts by `token` and `known_role`."""
    priors = counts.filter(counts["token"].is_null()).sort_by("known_role")
    roles = priors["known_role"].combine_chunks()
    log_priors = np.log(priors["count"].to_numpy())

    pairs = counts.drop_null().sort_by("token")
    encoded = pairs["token"].combine_chunks().dictionary_encode()
    vocabulary = encoded.dictionary
    token_ids = encoded.indices.to_numpy()
    role_ids = pc.index_in(pairs["known_role"], roles).to_numpy()
    freqs = pairs["count"].to_numpy()
    offsets = np.searchsorted(token_ids, np.arange(len(vocabulary) + 2))
    pseudo_counts = _PRIOR_TOKENS * np.bincount(token_ids, freqs) / freqs.sum()
    weights = np.log1p(freqs / pseudo_counts[token_ids])
    log_norms = np.log1p(np.bincount(role_ids, freqs) / _PRIOR_TOKENS)

    def predict_role_ids(batch: pa.Array) -> np.ndarray:
        rows = np.repeat(np.arange(len(batch)), batch.value_lengths().to_numpy())
        tokens = (
            pc.index_in(batch.flatten(), vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        sizes = offsets[tokens + 1] - offsets[tokens]
        pair_ids = np.repeat(offsets[tokens + 1] - np.cumsum(sizes), sizes) + np.arange(
            sizes.sum()
        )
        scores = log_priors - np.outer(
            np.bincount(rows, sizes > 0, len(batch)), log_norms
        )
        np.add.at(
            scores.ravel(),
            np.repeat(rows, sizes) * len(roles) + role_ids[pair_ids],
            weights[pair_ids],
        )
        return scores.argmax(axis=1)

    def predict(token_lists: pa.Array) -> pa.Array:
        batch_size = max(1, _MAX_SCORES_PER_BATCH // len(roles))
        predictions = [
            predict_role_ids(token_lists[i : i + batch_size])
            for i in range(0, len(token_lists), batch_size)
        ]
        return roles.take(np.concatenate(predictions))

    return predict
