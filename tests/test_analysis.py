"""Test analyses that SQL cannot express against naive row-level reference implementations."""

from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests import made_up
from tests.support import assert_same_rows, run_reference_query, collect_rows
from wagemart.analysis import approximate
from wagemart.analysis.language_sets import frequent_language_sets
from wagemart.analysis.pay_factors import FACTORS, median_polish
from wagemart.analysis.raking import raked_country_ranking
from wagemart.analysis.remote_effect import adjusted_remote_effect
from wagemart.analysis.sampling import stratified_sample
from wagemart.analysis.uncertainty import bootstrap_rank_stability
from wagemart.cleaning.responses import CleanSurvey
from wagemart.cleaning.rules import CleaningRules
from wagemart.sources.tables import Sources


@pytest.fixture(scope="module")
def facts(awkward_folder):
    return run_reference_query(awkward_folder, "FROM facts")


@pytest.fixture(scope="module")
def adjusted(facts):
    return facts.dropna(subset="adj_cents")


@pytest.fixture(scope="module")
def reordered_survey(spark, survey, awkward_folder):
    responses_df = survey.sources.responses.repartition(5, "age", "years_code_pro")
    return CleanSurvey(Sources.read(spark, awkward_folder, responses_df))


def get_large_country_groups(pdf):
    return [
        (name, group) for name, group in pdf.groupby("country_name") if len(group) >= 30
    ]


def test_raking_matches_row_level_reweighting(survey_at_any_scale, adjusted):
    mode = adjusted["work_mode"]
    pdf = adjusted.assign(
        work_mode=mode.where(mode.isin(["Remote", "In-person"]), "else")
    )
    results = []
    for name, group in get_large_country_groups(pdf):
        group = group.sort_values("adj_cents")
        weight = pd.Series(1.0, group.index)
        for margin in ["experience_band", "work_mode"] * 20:
            target = group[margin].map(pdf[margin].value_counts(normalize=True))
            weight *= target / weight.groupby(group[margin]).transform("sum")
        median = group["adj_cents"][weight.cumsum() >= 0.499999999 * weight.sum()].iloc[
            0
        ]
        results.append(
            (name, len(group), weight.sum() ** 2 / (weight**2).sum(), median / 100)
        )
    expected = [
        (*row, 1 + sum(other[3] > row[3] for other in results)) for row in results
    ]

    ranking_df = raked_country_ranking(survey_at_any_scale)
    assert_same_rows(
        ranking_df.withColumn("median_raked", ranking_df[3].cast("double")), expected
    )


def test_median_polish_matches_row_level_residual_sweeps(survey_at_any_scale, adjusted):
    pdf = adjusted[adjusted["adj_cents"] > 0]
    log_pay = np.log(pdf["adj_cents"] / 100)
    residual = log_pay - log_pay.median()
    effects = dict.fromkeys(FACTORS, 0)
    for factor, column in [*FACTORS.items()] * 5:
        group_medians = residual.groupby(pdf[column]).median()
        effects[factor] += group_medians
        residual -= pdf[column].map(group_medians)
    expected = [("base", "(all)", len(pdf), np.exp(log_pay.median()))] + [
        (factor, level, (pdf[FACTORS[factor]] == level).sum(), np.exp(effect))
        for factor, level_effects in effects.items()
        for level, effect in level_effects.items()
    ]
    assert_same_rows(median_polish(survey_at_any_scale), expected)


def test_remote_effect_matches_row_level_least_squares(survey, adjusted):
    pdf = adjusted.query("adj_cents > 0 and work_mode in ['Remote', 'In-person']")
    expected = []
    for region, group in pdf.groupby("region"):
        is_remote = group["work_mode"] == "Remote"
        log_pay = np.log(group["adj_cents"] / 100)
        if min(is_remote.sum(), (~is_remote).sum()) >= 30:
            dummies = pd.get_dummies(
                group[["country_name", "experience_band", "devtype_name"]]
            )
            design_matrix = np.column_stack([is_remote, dummies]).astype(float)
            raw_effect = log_pay[is_remote].mean() - log_pay[~is_remote].mean()
            ratios = np.exp(
                [raw_effect, np.linalg.lstsq(design_matrix, log_pay, rcond=None)[0][0]]
            )
            expected.append((region, is_remote.sum(), (~is_remote).sum(), *ratios))
    assert len(expected) == 2
    assert_same_rows(adjusted_remote_effect(survey), expected)


def test_remote_effect_is_null_when_work_mode_is_collinear_with_country_or_role(
    spark, tmp_path
):
    cells = [
        ("Land A", "Tester", "Remote"),
        ("Land B", "Tester", "In-person"),
        ("Georgia", "Tester", "Remote"),
        ("Georgia", "Chief", "In-person"),
    ]
    rows = [
        made_up.make_response(i, country, 1000.0 + i, dev_type=role, remote_work=mode)
        for i, (country, role, mode) in enumerate(cells * 30)
    ]
    folder = made_up.write_sources(tmp_path, survey_responses=rows)
    untrimmed_survey = CleanSurvey.read(
        spark, folder, CleaningRules(trim_percents=(0, 100))
    )
    ratios_df = adjusted_remote_effect(untrimmed_survey).select(
        "region", "adjusted_ratio"
    )
    assert dict(collect_rows(ratios_df)) == {"Europe": None, "Asia": None}


def test_bootstrap_matches_explicit_resampling(
    survey_at_any_scale, reordered_survey, adjusted
):
    rng = np.random.default_rng(7)
    medians = pd.DataFrame(
        {
            name: np.median(rng.choice(group["adj_cents"], (5000, len(group))), axis=1)
            for name, group in get_large_country_groups(adjusted)
        }
    )
    top10_probs = (medians.rank(axis=1, ascending=False, method="min") <= 10).mean()
    assert top10_probs.between(0.1, 0.9).sum() >= 2

    actual = collect_rows(bootstrap_rank_stability(survey_at_any_scale))
    assert {name: prob for name, _, prob in actual} == pytest.approx(
        dict(top10_probs), abs=0.05
    )
    assert_same_rows(bootstrap_rank_stability(reordered_survey), actual)


def test_stratified_sample_is_exact_size_uniform_and_deterministic(
    survey_at_any_scale, reordered_survey, facts
):
    sample_df = stratified_sample(survey_at_any_scale)
    samples_by_country = sample_df.toPandas().groupby("country_name")
    for name, group in facts.drop_duplicates("response_id").groupby("country_name"):
        country_sample = samples_by_country.get_group(name)
        is_sampled = group["response_id"].isin(country_sample["response_id"])
        assert len(country_sample) == is_sampled.sum() == min(100, len(group))
        assert country_sample["weight"].sum() == pytest.approx(len(group))
        for column in ("response_id", "usd_cents"):
            sorted_mask = is_sampled[group.sort_values(column).index].to_numpy()
            assert (
                np.abs(
                    np.cumsum(sorted_mask / len(country_sample) - 1 / len(group))
                ).max()
                < 0.2
            )
    assert_same_rows(stratified_sample(reordered_survey), sample_df)


def test_different_seeds_produce_different_samples(survey):
    first, second = (
        set(collect_rows(stratified_sample(survey, 5, seed))) for seed in (1, 2)
    )
    assert len(first) == len(second) > 2 * len(first & second)


def test_frequent_language_sets_match_brute_force_counts(survey, awkward_folder):
    stacks = run_reference_query(
        awkward_folder, "FROM responses WHERE languages <> []"
    )["languages"]
    counts = Counter(
        subset
        for stack in stacks
        for size in range(1, len(stack) + 1)
        for subset in combinations(stack, size)
    )
    expected = [
        (";".join(subset), len(subset), n, n / len(stacks))
        for subset, n in counts.items()
        if n >= 30 and 50 * n >= len(stacks)
    ]
    assert_same_rows(frequent_language_sets(survey.sources.responses), expected)


def assert_near_quantile(estimate, values, quantile, rank_error):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


@pytest.mark.parametrize("sources", ["awkward_folder", "sample_folder"])
class TestEstimatesKeepTheirErrorBounds:
    @pytest.fixture
    def folder(self, request, sources):
        return request.getfixturevalue(sources)

    def test_trim_bounds(self, spark, folder):
        pay = run_reference_query(folder, "SELECT pay FROM untrimmed")["pay"]
        n, low, high, n_retained = approximate.approx_trim_bounds(
            CleanSurvey.read(spark, folder)
        ).first()
        assert (n, n_retained) == (len(pay), pay.between(low, high).sum())
        assert_near_quantile(low, pay, 0.01, 0.001)
        assert_near_quantile(high, pay, 0.99, 0.001)

    def test_geography_medians(self, spark, folder):
        pdf = run_reference_query(folder, "FROM adjusted")
        actual = collect_rows(
            approximate.approx_geography_medians(CleanSurvey.read(spark, folder))
        )
        facts_per_level = Counter()
        for level, *names, n, median in actual:
            group = pdf
            for column, name in zip(["region", "sub_region", "country_name"], names):
                group = group if name == "(all)" else group[group[column] == name]
            assert n == len(group)
            assert_near_quantile(median, group["adj_cents"] / 100, 0.5, 0.01)
            facts_per_level[level] += n
        levels = ["world", "region", "sub_region", "country"]
        assert facts_per_level == dict.fromkeys(levels, len(pdf))

    def test_distinct_counts(self, spark, folder):
        exact_pdf = run_reference_query(
            folder,
            """SELECT coalesce(country_name, '(all)'), count(*), count(DISTINCT response_id),
                      count(DISTINCT languages) FILTER (languages <> [])
               FROM responses WHERE NOT excluded AND country_name IS NOT NULL
               GROUP BY ROLLUP (country_name)""",
        )
        actual = collect_rows(
            approximate.approx_distinct_stacks(CleanSurvey.read(spark, folder))
        )
        for actual_row, expected_row in zip(
            sorted(actual), sorted(exact_pdf.itertuples(index=False)), strict=True
        ):
            assert actual_row[:2] == expected_row[:2]
            assert actual_row[2:] == pytest.approx(expected_row[2:], rel=0.05, abs=3)


def test_empty_input_returns_no_rows_or_zero_counts(spark, empty_folder):
    empty_survey = CleanSurvey.read(spark, empty_folder)
    assert collect_rows(approximate.approx_trim_bounds(empty_survey)) == [
        (0, None, None, 0)
    ]
    assert collect_rows(approximate.approx_distinct_stacks(empty_survey)) == [
        ("(all)", 0, 0, 0)
    ]
    assert collect_rows(frequent_language_sets(empty_survey.sources.responses)) == []
    assert collect_rows(median_polish(empty_survey, sweeps=1)) == []
    for analysis in (
        adjusted_remote_effect,
        approximate.approx_geography_medians,
        bootstrap_rank_stability,
        raked_country_ranking,
        stratified_sample,
    ):
        assert collect_rows(analysis(empty_survey)) == []
