"""Clean raw survey responses into fact rows.

The filters apply in this order: a response must have pay, must not come from an excluded place,
must match a master country, and its pay must lie within the trim percentiles of the remaining
responses. Duplicate rows are retained.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemart.cleaning.countries import (
    SURVEY_ALIASES,
    checked_cost_index,
    is_excluded,
    join_country_costs,
    with_canonical_name,
)
from wagemart.cleaning.rules import DEFAULT_RULES, CleaningRules
from wagemart.concurrency import run_together
from wagemart.facts import ADJUSTED_CENTS, USD_CENTS, Facts
from wagemart.functions.experience import experience_band, whole_years
from wagemart.functions.money import adjust_by_index, from_cents, nan_as_null, to_cents
from wagemart.functions.text import category, entry_set, list_entries
from wagemart.operators.cutoffs import Cutoffs, compute_exact_cutoffs
from wagemart.operators.measuring import checkpoint
from wagemart.sources.tables import COST_OF_LIVING, LANGUAGE_LIST, PAY, Sources
from wagemart.warehouse.schema import CATEGORIES, INDEX_TYPE

HAS_PAY = f"{PAY} IS NOT NULL AND NOT isnan({PAY})"

_DERIVED_COLUMNS: dict[str, Callable[[], Column]] = {
    "pay": lambda: nan_as_null(PAY),
    "pay_adjusted": lambda: adjust_by_index(
        F.col(PAY), checked_cost_index(COST_OF_LIVING)
    ),
    USD_CENTS: lambda: to_cents(F.col(PAY)),
    ADJUSTED_CENTS: lambda: to_cents(_DERIVED_COLUMNS["pay_adjusted"]()),
    "comp_usd": lambda: from_cents(_DERIVED_COLUMNS[USD_CENTS]()),
    "comp_adjusted": lambda: from_cents(_DERIVED_COLUMNS[ADJUSTED_CENTS]()),
    "col_index": lambda: checked_cost_index(COST_OF_LIVING).cast(INDEX_TYPE),
    "experience_band": lambda: experience_band(F.col("years_code_pro")),
    "languages": lambda: entry_set(LANGUAGE_LIST),
    "language_name": lambda: F.explode(F.array_distinct(list_entries(LANGUAGE_LIST))),
    **{
        dimension.attribute: partial(category, dimension.answer)
        for dimension in CATEGORIES
    },
}


def select_cleaned_columns(responses: DataFrame, *columns: str) -> DataFrame:
    """Select cleaned columns from raw responses.

    Supports the columns of `Facts`, the unrounded `pay` and `pay_adjusted`, and any input column.
    Adjusted pay requires rows that `CleanSurvey` has joined to the country table.
    """
    if {"years_code_pro", "experience_band"} & set(columns):
        responses = responses.withColumn(
            "years_code_pro", whole_years(F.col("years_code_pro"))
        )
    return responses.select(
        *[
            _DERIVED_COLUMNS[name]().alias(name) if name in _DERIVED_COLUMNS else name
            for name in columns
        ]
    )


@dataclass(frozen=True)
class TrimBounds:
    """Inclusive pay bounds for outlier trimming. Both are None if there are no pay values."""

    low: float | None
    high: float | None

    @classmethod
    def of(cls, cutoffs: Cutoffs, percentiles: tuple[float, float]) -> "TrimBounds":
        return cls(*map(cutoffs.at.get, percentiles))

    def keep(self, pay_column: str) -> Column:
        return F.col(pay_column).between(self.low, self.high)


class CleanSurvey(Facts):
    """Fact rows derived from the raw tables, along with the intermediate cleaning stages.

    The country tables are reconciled eagerly, and the trim bounds are computed on first use.
    Everything else is a lazy scan of the responses, with no shuffle.
    """

    def __init__(self, sources: Sources, rules: CleaningRules = DEFAULT_RULES):
        self.spark = sources.responses.sparkSession
        self.sources = sources
        self.rules = rules
        self.countries, self._aliases = run_together(
            self.spark,
            lambda: checkpoint(join_country_costs(sources, rules)),
            lambda: checkpoint(sources.aliases),
        )

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        rules: CleaningRules = DEFAULT_RULES,
        *,
        priced: bool = True,
    ) -> "CleanSurvey":
        """Read a survey from a source folder. Pass `priced=False` if adjusted pay is not needed."""
        return cls(Sources.read(spark, folder, priced=priced), rules)

    @property
    def max_rows(self) -> int:
        return self.rows_before_trim

    @property
    def rows_before_trim(self) -> int:
        return self._cutoffs.n

    @cached_property
    def located(self) -> DataFrame:
        """All responses with their country columns (null if unmatched) and an `excluded` flag."""
        return (
            with_canonical_name(
                self.sources.responses, self._aliases.join_side, SURVEY_ALIASES
            )
            .withColumn("excluded", is_excluded(self.rules.excluded_places))
            .join(
                self.countries.join_side,
                F.expr("country_canon = country_name AND first_copy"),
                "left",
            )
        )

    @cached_property
    def from_listed_countries(self) -> DataFrame:
        """Responses that pass the country filters, with or without pay."""
        return self.located.where("NOT excluded AND country_name IS NOT NULL")

    @cached_property
    def untrimmed(self) -> DataFrame:
        """Responses that pass the country and pay filters, before outlier trimming."""
        return self.from_listed_countries.where(HAS_PAY)

    @cached_property
    def _cutoffs(self) -> Cutoffs:
        return compute_exact_cutoffs(self.untrimmed, PAY, self.rules.trim_percents)

    @property
    def bounds(self) -> TrimBounds:
        return TrimBounds.of(self._cutoffs, self.rules.trim_percents)

    @cached_property
    def kept(self) -> DataFrame:
        """Responses that pass every filter, with their raw answers."""
        return self.untrimmed.where(self.bounds.keep(PAY))

    def select(self, *columns: str) -> DataFrame:
        return select_cleaned_columns(self.kept, *columns)

    def screened(self) -> DataFrame:
        """Return all responses with a rejection `reason`: the first failed rule, null if valid."""
        reason = (
            F.when(F.expr(f"NOT ({HAS_PAY})"), "no_pay")
            .when(F.col("excluded"), "excluded_place")
            .when(F.isnull("country_name"), "unmatched_country")
            .when(F.col(PAY) < self.bounds.low, "below_trim")
            .when(F.col(PAY) > self.bounds.high, "above_trim")
        )
        return self.located.withColumn("reason", reason)


def normalize_years(responses: DataFrame) -> DataFrame:
    """Derive whole years and experience band, flagging unparseable answers as `unreadable`."""
    flagged_df = responses.withColumn("answered", F.isnotnull("years_code_pro"))
    years_df = select_cleaned_columns(
        flagged_df, "response_id", "years_code_pro", "experience_band", "answered"
    )
    is_unparseable = F.expr("answered AND years_code_pro IS NULL")
    return years_df.withColumn("unreadable", is_unparseable).drop("answered")


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate on response ID, country, pay and languages, counting occurrences in `copies`."""
    answer_columns = ["country", "pay", LANGUAGE_LIST]
    cleaned_df = select_cleaned_columns(responses, "response_id", *answer_columns)
    counts_df = cleaned_df.groupBy(*cleaned_df.columns).agg(
        F.count("*").alias("copies")
    )
    return counts_df.select("response_id", "copies", *answer_columns)
