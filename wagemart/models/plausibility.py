"""Detect implausible responses with multivariate outlier scores.

The percentile trim uses only the global pay distribution, so it drops a genuine top earner but
keeps a student who reports a director's salary. This module makes three comparisons instead:

* pay against a robust regression's prediction from the other answers,
* years of professional experience against respondents in the same age band,
* the number of languages against respondents in the same role.

Each is a robust z-score on a log scale. Low experience and low language counts are not suspicious,
so those two checks are one-sided and flag only high values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.cleaning.responses import CleanSurvey, select_cleaned_columns
from wagemart.concurrency import run_concurrently
from wagemart.facts import MIN_FACTS
from wagemart.models.features import tokenize_answers
from wagemart.models.pay import PAY_PREDICTORS, fit_log_pay
from wagemart.operators.joins import skew_aware_join
from wagemart.operators.measuring import Measured, checkpoint
from wagemart.operators.partitioning import shuffles_sized_for
from wagemart.storage.scratch import spill

# Maps each score to the SQL expression to compare and the column that defines the peer group.
_PEER_COMPARISONS = {
    "pay_score": ("log_pay - expected_log_pay", "region"),
    "experience_score": ("ln(years_code_pro + 5)", "age_band"),
    "language_score": ("ln(language_count + 1)", "devtype_name"),
}

# The z-score of the 90th percentile of a normal distribution.
_NORMAL_P90 = 1.2816

# Lower bound on the spread, so that small deviations in a low-variance group are not extreme.
_MIN_SPREAD = 0.1

# Sample weight in the initial fit for responses that the percentile trim would drop.
_TRIMMED_ROW_WEIGHT = 0.05


def implausible_response_scores(
    survey: CleanSurvey, threshold: float = 4.0
) -> DataFrame:
    """Score each respondent that passes the pay and country rules, before the percentile trim.

    `score` is the maximum of |`pay_score`|, `experience_score` and `language_score`, and `reason`
    names the comparison if the score exceeds `threshold`. `survives_trim` indicates whether the
    load would keep the response.
    """
    scored_df = base_df = _with_expected_pay(survey)
    peer_stats = run_concurrently(
        survey.spark,
        lambda name: _compute_peer_stats(base_df, *_PEER_COMPARISONS[name]),
        _PEER_COMPARISONS,
    )
    for name, (value_sql, group_col) in _PEER_COMPARISONS.items():
        median = F.coalesce("centre", F.lit(peer_stats[name].metrics["centre"]))
        spread = F.coalesce("spread", F.lit(peer_stats[name].metrics["spread"]))
        scored_df = (
            skew_aware_join(
                scored_df, peer_stats[name], [group_col], "left", counted=base_df
            )
            .withColumn(
                name, F.coalesce((F.expr(value_sql) - median) / spread, F.lit(0.0))
            )
            .drop("centre", "spread")
        )

    score = F.greatest(F.abs("pay_score"), "experience_score", "language_score")
    reason = (
        F.when(score <= threshold, None)
        .when(F.col("pay_score") == score, "pay_too_high")
        .when(F.col("pay_score") == -score, "pay_too_low")
        .when(F.col("experience_score") == score, "too_experienced_for_age")
        .otherwise("too_many_languages")
    )
    return scored_df.select(
        "response_id",
        "country_name",
        "pay",
        F.exp("expected_log_pay").alias("expected_pay"),
        *_PEER_COMPARISONS,
        score.alias("score"),
        (score > threshold).alias("implausible"),
        reason.alias("reason"),
        "survives_trim",
    )


def _with_expected_pay(survey: CleanSurvey) -> DataFrame:
    """Return one row per respondent with `expected_log_pay` and the other scoring inputs."""
    answers_df = select_cleaned_columns(
        survey.untrimmed, "response_id", "pay", *PAY_PREDICTORS, "languages"
    )
    features_df = answers_df.distinct().select(
        "*",
        tokenize_answers(PAY_PREDICTORS),
        # Clamp zero, negative and extreme amounts to bounds far from any realistic prediction.
        F.expr("ln(least(greatest(pay, 1), 1e12)) AS log_pay"),
        F.size("languages").alias("language_count"),
        survey.bounds.keep("pay").alias("survives_trim"),
    )
    with shuffles_sized_for(survey.spark, survey.rows_before_trim):
        respondents_df = spill(features_df.drop("languages"), "respondents")

    weight = F.when(F.col("survives_trim"), 1.0).otherwise(_TRIMMED_ROW_WEIGHT)
    model = fit_log_pay(respondents_df, weight)
    if model is None:
        return respondents_df.withColumn("expected_log_pay", F.col("log_pay"))
    return spill(
        model.transform(respondents_df).drop("tokens", "terms", "features"), "fitted"
    )


def _compute_peer_stats(
    respondents_df: DataFrame, value_sql: str, group_col: str
) -> Measured:
    """Compute the `centre` (median) and `spread` of `value_sql` for each large enough peer group.

    The metrics of the same names hold the global values, used as a fallback for small groups.
    """
    stats_df = (
        respondents_df.selectExpr(group_col, f"{value_sql} AS quantity")
        .rollup(group_col)
        .agg(
            F.count("quantity").alias("n"),
            F.percentile_approx("quantity", [0.5, 0.9], 1000).alias("cuts"),
        )
        .where(F.col("n") >= MIN_FACTS)
        .selectExpr(
            group_col,
            "cuts[0] AS centre",
            f"greatest((cuts[1] - cuts[0]) / {_NORMAL_P90}, {_MIN_SPREAD}) AS spread",
        )
    )
    overall = {
        name: f"max(if({group_col} IS NULL, {name}, NULL))"
        for name in ("centre", "spread")
    }
    return checkpoint(stats_df, **overall)
