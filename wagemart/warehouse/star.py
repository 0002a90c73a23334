"""Build all twelve star schema tables from cleaned responses.

The DataFrames are not cast to their storage types yet, so validation can detect values that do
not fit those types.
"""

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.cleaning.responses import CleanSurvey, select_cleaned_columns
from wagemart.facts import ADJUSTED_CENTS, USD_CENTS
from wagemart.functions.money import to_cents
from wagemart.functions.text import LIST_SEPARATOR
from wagemart.operators.joins import salted_join
from wagemart.operators.measuring import Measured
from wagemart.operators.numbering import add_row_number, range_sort
from wagemart.sources.tables import ANSWERS
from wagemart.storage.scratch import COMPACT_CODEC, spill
from wagemart.warehouse.dimensions import (
    ANSWER_DIMENSIONS,
    AnswerDimensions,
    answer_columns,
    build_geography_dimension,
    natural_key,
)
from wagemart.warehouse.schema import (
    BRIDGE,
    FACT,
    GEOGRAPHY,
    LANGUAGE,
    UNROUNDED_PAY,
    Table,
)

_LOADED_ANSWERS = [answer for answer in ANSWERS if answer != "remarks"]
_SORT_KEYS = ("response_id", "content")
_DOLLAR_EXPRS = {
    "comp_usd": f"{USD_CENTS} / 100",
    "comp_adjusted": f"{ADJUSTED_CENTS} / 100",
}

# Fact columns derived from the response. All others are surrogate keys assigned during the load.
REPORTED_COLUMNS = ("response_id", *_DOLLAR_EXPRS)


class Star:
    """Star schema tables for `survey`. Shared steps are computed once, on first use.

    The retained responses are read and cleaned once, and the dimensions are built from the result.
    Answers are replaced with integer surrogate keys before the fact rows are shuffled to number
    them by response ID. Key lookups are outer joins, so an unmatched key fails validation instead
    of silently dropping a row.

    To build only the bridge table, `dimensions` needs just the language dimension.
    """

    def __init__(
        self, survey: CleanSurvey, dimensions: Sequence[Table] = ANSWER_DIMENSIONS
    ):
        self._survey = survey
        self._answer_dimensions = dimensions

    @cached_property
    def geography(self) -> DataFrame:
        return build_geography_dimension(self._survey.countries.frame)

    @cached_property
    def fact(self) -> DataFrame:
        return _select_in_dollars(self._numbered, FACT.columns)

    @cached_property
    def unkeyed_fact(self) -> DataFrame:
        """Fact rows with answers instead of surrogate keys, read directly from the responses."""
        answer_cols = ["country_name", *answer_columns(self._answer_dimensions)]
        responses_df = self._survey.select(
            "response_id", USD_CENTS, ADJUSTED_CENTS, *answer_cols
        )
        return _select_in_dollars(responses_df, [*REPORTED_COLUMNS, *answer_cols])

    @cached_property
    def bridge(self) -> DataFrame:
        exploded_df = self._numbered.selectExpr(
            FACT.key, "explode(languages) AS language_name"
        )
        return self._with_key(exploded_df, LANGUAGE).selectExpr(*BRIDGE.columns)

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables by name, each cheap enough to read twice (to validate and to write)."""
        is_broadcast = self._dimensions[LANGUAGE].is_small
        return {
            GEOGRAPHY.name: self.geography,
            **{
                table.name: measured.frame
                for table, measured in self._dimensions.items()
            },
            FACT.name: self.fact,
            BRIDGE.name: self.bridge if is_broadcast else spill(self.bridge, "bridge"),
            UNROUNDED_PAY.name: self._numbered.where(f"pay != {USD_CENTS} / 100"),
        }

    def _with_key(self, rows: DataFrame, dimension: Table) -> DataFrame:
        join_key = natural_key(dimension)
        key_lookup = self._dimensions[dimension].select(join_key, dimension.key, "uses")
        return salted_join(rows, key_lookup, [join_key], "uses").drop(join_key, "uses")

    @cached_property
    def _cleaned(self) -> DataFrame:
        # Break ties on response ID with a content hash, so the sort does not depend on input order.
        content_hash = F.expr(f"xxhash64({', '.join(_LOADED_ANSWERS)})")
        responses_df = self._survey.kept.withColumn("content", content_hash)
        columns = [*_SORT_KEYS, GEOGRAPHY.key, *answer_columns(self._answer_dimensions)]
        return spill(
            select_cleaned_columns(responses_df, *columns, "pay", ADJUSTED_CENTS),
            "cleaned",
            COMPACT_CODEC,
        )

    @cached_property
    def _dimensions(self) -> dict[Table, Measured]:
        builder = AnswerDimensions(self._cleaned, self._answer_dimensions)
        return {
            dimension: builder.table(dimension) for dimension in self._answer_dimensions
        }

    @cached_property
    def _numbered(self) -> DataFrame:
        """Fact rows with their surrogate key, dimension foreign keys and `languages` array."""
        single_valued_dims = [
            table for table in self._answer_dimensions if table is not LANGUAGE
        ]
        keyed_df = reduce(self._with_key, single_valued_dims, self._cleaned)
        # A delimited string of languages takes less space than an array in the sorts and shuffle.
        compact_df = keyed_df.withColumn(
            "languages", F.array_join("languages", LIST_SEPARATOR)
        )
        sorted_df = range_sort(compact_df, _SORT_KEYS, self._survey.max_rows).drop(
            "content"
        )
        languages = F.array_remove(F.split("languages", LIST_SEPARATOR), "")
        numbered_df = add_row_number(
            sorted_df.withColumn("languages", languages), FACT.key
        )
        return numbered_df.withColumn(USD_CENTS, to_cents(F.col("pay")))


def _select_in_dollars(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.selectExpr(
        *[f"{_DOLLAR_EXPRS.get(name, name)} AS {name}" for name in columns]
    )
