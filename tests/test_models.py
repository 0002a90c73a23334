"""Tests that the models beat simple baselines on held-out data and handle very small inputs."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.made_up import make_response
from tests.support import assert_same_rows, run_reference_query, collect_rows
from wagemart.cleaning.responses import CleanSurvey
from wagemart.cleaning.rules import CleaningRules
from wagemart.models.pay import held_out_pay_predictions
from wagemart.plans import analysis
from wagemart.sources.tables import PAY, Sources


def test_pay_model_beats_country_median_baseline(spark, sample_folder):
    query = "SELECT DISTINCT response_id, country_name, comp_usd FROM facts WHERE comp_usd > 0"
    respondents = run_reference_query(sample_folder, query)
    is_held_out = respondents["response_id"] % 5 == 0
    training = respondents[~is_held_out]

    predictions = analysis.pay_model(spark, sample_folder).toPandas()
    assert sorted(predictions["response_id"]) == sorted(
        respondents["response_id"][is_held_out]
    )
    medians = predictions["country_name"].map(
        training.groupby("country_name")["comp_usd"].median()
    )
    model_error, baseline_error = (
        np.abs(np.log(estimate / predictions["comp_usd"].astype(float))).mean()
        for estimate in (
            predictions["predicted_usd"],
            medians.fillna(training["comp_usd"].median()),
        )
    )
    assert model_error <= 0.85 * baseline_error


def test_pay_model_does_not_leak_held_out_labels(spark, survey, awkward_folder):
    original_df = survey.sources.responses.where(F.col(PAY).between(1, 1e7))
    perturbed_df = original_df.withColumn(
        PAY, F.expr(f"if(response_id % 5 = 0, 7, 1) * {PAY}")
    )
    expected_df, actual_df = (
        held_out_pay_predictions(
            CleanSurvey(
                Sources.read(spark, awkward_folder, responses_df),
                CleaningRules(trim_percents=(0, 100)),
            )
        ).select("response_id", "predicted_usd")
        for responses_df in (original_df, perturbed_df)
    )
    assert_same_rows(actual_df, expected_df)


def test_role_imputation_beats_majority_class_baseline(spark, sample_folder):
    respondents = run_reference_query(
        sample_folder, "SELECT DISTINCT response_id, devtype_name AS role FROM answers"
    )
    is_training = ~respondents["role"].isin(["", "Unknown"]) & (
        respondents["response_id"] % 5 != 0
    )
    training_roles = respondents["role"][is_training]

    predictions = analysis.impute_role(spark, sample_folder).toPandas()
    assert sorted(predictions["response_id"]) == sorted(
        respondents["response_id"][~is_training]
    )
    assert predictions["predicted_role"].isin(training_roles).all()
    labeled = predictions.dropna(subset="known_role")
    baseline_accuracy = (labeled["known_role"] == training_roles.mode()[0]).mean()
    assert (
        labeled["known_role"] == labeled["predicted_role"]
    ).mean() >= baseline_accuracy + 0.08


def test_models_learn_rare_roles_and_languages(spark, tmp_path):
    def make_respondent(response_id, language_id):
        answers = dict(
            dev_type=f"Role {language_id % 300}",
            language_have_worked_with=f"L{language_id}",
        )
        return make_response(
            response_id, pay=[20_000.0, 80_000.0][language_id % 2], **answers
        )

    rows = [
        make_respondent(5 * i + offset, i) for i in range(5000) for offset in (0, 1)
    ]
    folder = made_up.write_sources(tmp_path, survey_responses=rows)

    roles = analysis.impute_role(spark, folder).toPandas()
    assert len(roles) == 5000 and (roles["known_role"] == roles["predicted_role"]).all()
    pay = analysis.pay_model(spark, folder).toPandas()
    assert (
        (pay["predicted_usd"] > 40_000) == (pay["comp_usd"] > 40_000)
    ).mean() > 0.995


def test_segments_explain_variance_in_language_usage(spark, sample_folder):
    stacks = run_reference_query(
        sample_folder,
        """SELECT DISTINCT response_id, array_to_string(languages, ';') AS listed
           FROM responses WHERE languages <> []""",
    )
    segments = analysis.language_segments(spark, sample_folder).toPandas()
    merged = stacks.merge(segments, how="outer", validate="1:1")
    features = merged["listed"].str.get_dummies(";")
    assert (features.sum(axis=1) == merged["n_languages"]).all()
    assert set(merged["segment"]) == set(range(6))
    assert merged.groupby("listed")["segment"].nunique().max() == 1
    inertia = (
        ((features - features.groupby(merged["segment"]).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia <= 0.82 * ((features - features.mean()) ** 2).to_numpy().sum()


def test_injected_anomalies_are_flagged_with_reasons(spark, tmp_path):
    rng = random.Random(8)
    typical_pay = {"Land A": 10_000, "Land B": 150_000}
    typical_years = {"20 to 26": 3, "53 to 62": 30}

    def make_respondent(response_id, country, age, **overrides):
        answers = {
            "pay": typical_pay[country] * rng.lognormvariate(0, 0.25),
            "years_code_pro": str(typical_years[age] + rng.randint(-3, 3)),
            "language_have_worked_with": ";".join(
                rng.sample(made_up.LANGUAGES, rng.randint(2, 5))
            ),
        }
        return make_response(response_id, country, age=age, **{**answers, **overrides})

    normal_rows = [
        make_respondent(
            response_id, rng.choice([*typical_pay]), rng.choice([*typical_years])
        )
        for response_id in range(800)
    ]
    # Synthetic anomalies. The first two amounts would be typical in the other country.
    many_languages = ";".join(f"Language {i}" for i in range(60))
    anomalies = {
        "pay_too_high": make_respondent(-1, "Land A", "20 to 26", pay=150_000.0),
        "pay_too_low": make_respondent(-2, "Land B", "53 to 62", pay=10_000.0),
        "too_experienced_for_age": make_respondent(
            -3, "Land A", "20 to 26", years_code_pro="45"
        ),
        "too_many_languages": make_respondent(
            -4, "Land A", "20 to 26", language_have_worked_with=many_languages
        ),
    }
    invalid_pay_rows = [
        make_response(-5, pay=float("inf")),
        make_response(-6, pay=-1.0),
    ]
    rows = [*normal_rows, *normal_rows[:5], *anomalies.values(), *invalid_pay_rows]
    folder = made_up.write_sources(tmp_path, survey_responses=rows)

    scores = analysis.implausible_response_scores(spark, folder).toPandas()
    scores = scores.set_index("response_id", verify_integrity=True)
    assert np.isfinite(scores["score"]).all()
    assert [*scores["reason"][[-1, -2, -3, -4]]] == [*anomalies]
    assert scores["survives_trim"][[-1, -2]].all()
    assert scores["implausible"][[-5, -6]].all()
    assert scores["implausible"][pd.RangeIndex(800)].mean() < 0.01


@pytest.mark.parametrize(
    "ids", [[], [5], [1, 2, 5]], ids=["nobody", "none trains", "all alike"]
)
def test_models_handle_empty_and_minimal_input(spark, tmp_path, ids):
    rows = [
        make_response(i, dev_type="Tester", language_have_worked_with="Go") for i in ids
    ]
    folder = made_up.write_sources(tmp_path, survey_responses=rows)
    held_out_ids = [i for i in ids if i == 5]

    predictions = analysis.pay_model(spark, folder).collect()
    assert [
        row["response_id"] for row in predictions if 0 < row["predicted_usd"] < 1e6
    ] == held_out_ids
    role = "Tester" if 1 in ids else None
    assert collect_rows(analysis.impute_role(spark, folder)) == [
        (5, "Tester", role)
    ] * len(held_out_ids)
    assert_same_rows(
        analysis.language_segments(spark, folder), [(i, 1, 0) for i in ids]
    )
    scores_df = analysis.implausible_response_scores(spark, folder)
    assert dict(
        collect_rows(scores_df.select("response_id", "implausible"))
    ) == dict.fromkeys(ids, False)
