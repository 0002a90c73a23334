"""Predict a respondent's pay from their survey answers."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagemart.facts import USD_CENTS, Facts
from wagemart.models.features import (
    FEATURES_PER_TOKEN,
    tokenize_answers,
    fit_encoder,
    is_held_out,
)
from wagemart.operators.measuring import checkpoint
from wagemart.operators.partitioning import get_partition_count, shuffles_sized_for
from wagemart.storage.scratch import spill
from wagemart.warehouse.schema import CATEGORY_ATTRIBUTES

# The parent levels of both hierarchies provide a fallback for rare countries and experience values.
PAY_PREDICTORS = (
    "country_name",
    "sub_region",
    "region",
    "years_code_pro",
    "experience_band",
    *CATEGORY_ATTRIBUTES,
)

# Regularization strength, roughly the number of zero-effect pseudo-observations per token.
_PRIOR_ROWS = 2.0

# Responses whose absolute residual in ln(pay) exceeds this are downweighted in the next pass.
_HUBER_DELTA = 0.4


def fit_log_pay(
    train_df: DataFrame, weight: Column | None = None
) -> PipelineModel | None:
    """Fit `log_pay` on `tokens` to predict `expected_log_pay`. Return None for empty input.

    Uses ridge regression, refitted with Huber weights to limit the influence of outliers. Rare
    tokens are regularized rather than dropped. `weight` sets the sample weights of the initial fit.
    """
    encoder = fit_encoder(train_df)
    if encoder is None:
        return None
    weight = F.lit(1.0) if weight is None else weight
    examples_df = _limit_partition_size(
        train_df, "tokens", "log_pay", weight.alias("trust")
    )
    encoded = checkpoint(
        encoder.transform(examples_df).select("features", "log_pay", "trust")
    )
    regression = LinearRegression(
        labelCol="log_pay",
        weightCol="trust",
        predictionCol="expected_log_pay",
        solver="l-bfgs",
        maxIter=40,
        tol=1e-4,
        standardization=False,
        regParam=FEATURES_PER_TOKEN * _PRIOR_ROWS / encoded.rows,
    )
    initial_fit_df = regression.fit(encoded.frame).transform(encoded.frame)
    clipped_residual = F.greatest(
        F.expr("abs(log_pay - expected_log_pay)"), F.lit(_HUBER_DELTA)
    )
    reweighted_df = initial_fit_df.withColumn("trust", _HUBER_DELTA / clipped_residual)
    return PipelineModel(
        [encoder, regression.fit(reweighted_df.drop("expected_log_pay"))]
    )


def _limit_partition_size(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` from distinct, materialized rows, repartitioned to about the task row limit.

    Scans are split by size on disk. Tokens compress so well that their feature vectors are over ten
    times larger, and each training iteration reads those vectors a whole partition at a time.
    """
    num_partitions = get_partition_count(df.sparkSession, df.count())
    if num_partitions == 1:
        return df.select(*columns)
    hashed_df = df.select(*columns, F.xxhash64(*df.columns).alias("_row"))
    return hashed_df.repartition(num_partitions, "_row").drop("_row")


def held_out_pay_predictions(facts: Facts) -> DataFrame:
    """Train on 80% of the respondents and return the held-out 20% with `predicted_usd`."""
    facts_df = facts.select(
        "response_id", "comp_usd", USD_CENTS, *PAY_PREDICTORS, "languages"
    )
    output_cols = ["response_id", "country_name", "comp_usd"]
    log_pay = F.expr(f"ln({USD_CENTS} / 100) AS log_pay")
    positive_pay_df = facts_df.where(f"{USD_CENTS} > 0").distinct()
    tokenized_df = positive_pay_df.select(
        *output_cols, tokenize_answers(PAY_PREDICTORS), log_pay
    )
    with shuffles_sized_for(facts.spark, facts.max_rows):
        respondents_df = spill(tokenized_df, "respondents")

    test_df = respondents_df.where(is_held_out())
    model = fit_log_pay(respondents_df.where(~is_held_out()))
    if model is None:
        return test_df.select(*output_cols, F.lit(1.0).alias("predicted_usd"))
    predicted_usd = F.exp("expected_log_pay").alias("predicted_usd")
    return model.transform(test_df).select(*output_cols, predicted_usd)
