"""Build the dimension tables.

Surrogate keys are consecutive and assigned in member sort order, regardless of input row order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.functions.experience import experience_band
from wagemart.functions.text import UNKNOWN
from wagemart.operators.measuring import Measured, checkpoint, row_size_sql
from wagemart.operators.numbering import add_row_number_by_group
from wagemart.sources.tables import COST_INDICES
from wagemart.warehouse.schema import (
    CATEGORY_DIMENSIONS,
    EXPERIENCE,
    GEOGRAPHY,
    LANGUAGE,
    Table,
)

# Dimensions whose members are derived from the survey answers.
ANSWER_DIMENSIONS = (EXPERIENCE, *CATEGORY_DIMENSIONS, LANGUAGE)


def natural_key(dimension: Table) -> str:
    """Return the natural key column, used to look up a member's surrogate key."""
    return dimension.fields[1].name


def answer_columns(dimensions: Sequence[Table]) -> list[str]:
    """Return the fact columns that the given dimensions are derived from."""
    return [
        "languages" if table is LANGUAGE else natural_key(table) for table in dimensions
    ]


def build_geography_dimension(countries_df: DataFrame) -> DataFrame:
    """Map the output of `join_country_costs` to warehouse columns. Adds no Unknown member."""
    return countries_df.withColumnsRenamed(COST_INDICES).selectExpr(*GEOGRAPHY.columns)


class AnswerDimensions:
    """Build the selected `ANSWER_DIMENSIONS` in a single scan of the facts' `answer_columns`.

    Surrogate keys start at 1. Key 0 is the Unknown member, which exists even if no fact references
    it. Only the language dimension omits it, since a fact without languages has no bridge rows.
    """

    def __init__(
        self, fact_df: DataFrame, dimensions: Sequence[Table] = ANSWER_DIMENSIONS
    ):
        members = checkpoint(_get_distinct_members(fact_df, dimensions))
        numbered_df = add_row_number_by_group(
            members, "dimension", ["known", "years", "member"], "place"
        )
        key_sql = f"place - int(dimension <> '{LANGUAGE.name}') AS member_key"
        keyed_df = numbered_df.selectExpr("dimension", key_sql, "member", "uses")

        # Free-text answers can make any dimension large, so collect size metrics per dimension.
        def size_metrics_sql(table: Table) -> str:
            predicate = f"dimension = '{table.name}'"
            return f"struct(count_if({predicate}), sum(if({predicate}, {row_size_sql(keyed_df.schema)}, 0)))"

        size_metrics = {table.name: size_metrics_sql(table) for table in dimensions}
        self._members = checkpoint(keyed_df, **size_metrics)

    def members(self) -> DataFrame:
        """Return all dimensions' members as `dimension`, `member_key` and a string `member`."""
        return self._members.frame.selectExpr(
            "dimension", "int(member_key) member_key", "member"
        )

    def table(self, dimension: Table) -> Measured:
        """Return one dimension table, with each member's approximate frequency in `uses`."""
        name = natural_key(dimension)
        data_type = dimension.fields[1].type
        df = self._members.frame.where(f"dimension = '{dimension.name}'").selectExpr(
            f"member_key AS {dimension.key}",
            f"try_cast(member AS {data_type}) AS {name}",
            "uses",
        )
        if dimension is EXPERIENCE:
            df = df.withColumn("experience_band", experience_band(F.col(name)))
        row_count, size_bytes = self._members.metrics[dimension.name]
        return Measured(df, row_count, size_bytes or 0)


def _get_distinct_members(fact_df: DataFrame, dimensions: Sequence[Table]) -> DataFrame:
    """Return each distinct (`dimension`, `member`) pair with its frequency in `uses`.

    Includes sort columns that put Unknown first and order years of experience numerically.
    """
    array_exprs = [
        (
            column
            if table is LANGUAGE
            else f"array(coalesce(string({column}), '{UNKNOWN}'))"
        )
        for table, column in zip(dimensions, answer_columns(dimensions))
    ]
    answers_df = fact_df.selectExpr(*array_exprs).toDF(
        *[table.name for table in dimensions]
    )
    dimension_names = ", ".join(f"'{table.name}'" for table in dimensions)
    unknown_members_df = (
        fact_df.sparkSession.range(0, 1, 1, 1)
        .selectExpr(
            f"explode(array({dimension_names})) AS dimension", f"'{UNKNOWN}' AS member"
        )
        .where(f"dimension <> '{LANGUAGE.name}'")
    )
    return (
        answers_df.unpivot([], None, "dimension", "members")
        .selectExpr("dimension", "explode(members) AS member")
        .unionByName(unknown_members_df)
        .groupBy("dimension", "member")
        .agg(F.count("*").alias("uses"))
        .selectExpr(
            "*",
            f"member <> '{UNKNOWN}' OR dimension = '{LANGUAGE.name}' AS known",
            f"if(dimension = '{EXPERIENCE.name}', try_cast(member AS int), NULL) AS years",
        )
    )
