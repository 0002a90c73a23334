"""Cluster respondents by language, giving each one segment instead of many bridge table rows."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.concurrency import run_concurrently
from wagemart.functions.text import entry_set
from wagemart.models.features import fit_encoder
from wagemart.sources.tables import LANGUAGE_LIST
from wagemart.storage.scratch import spill


def cluster_by_languages(
    responses_df: DataFrame, k: int = 6, restarts: int = 2, seed: int = 0
) -> DataFrame:
    """Return `n_languages` and a zero-based `segment` for each respondent with any language.

    K-means runs on the distinct language sets, weighted by respondent count. It can converge to a
    poor local optimum, so it runs `restarts` times and the lowest-cost model is used.
    """
    languages_df = responses_df.select("response_id", LANGUAGE_LIST).distinct()
    parsed_df = languages_df.select(
        "response_id", entry_set(LANGUAGE_LIST).alias("tokens")
    )
    respondents_df = spill(parsed_df, "respondents").where("size(tokens) > 0")
    output_cols = ["response_id", F.size("tokens").alias("n_languages")]
    language_sets_df = spill(respondents_df.groupBy("tokens").count(), "stacks")
    sample_sets = sorted(
        row["tokens"] for row in language_sets_df.limit(k + 1).collect()
    )
    if len(sample_sets) <= k:
        set_index = (
            F.array_position(
                F.lit(sample_sets).cast("array<array<string>>"), F.col("tokens")
            )
            - 1
        )
        return respondents_df.select(
            *output_cols, set_index.cast("int").alias("segment")
        )

    encoder = fit_encoder(language_sets_df)
    features_df = encoder.transform(language_sets_df)

    def fit_kmeans(attempt: int) -> KMeansModel:
        return KMeans(k=k, weightCol="count", maxIter=10, seed=seed + attempt).fit(
            features_df
        )

    models = run_concurrently(
        responses_df.sparkSession, fit_kmeans, range(restarts)
    ).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    clustered_df = best_model.transform(encoder.transform(respondents_df))
    return clustered_df.select(*output_cols, F.col("prediction").alias("segment"))
