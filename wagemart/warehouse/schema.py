"""Define the twelve warehouse tables. Parquet schemas, validation rules and DDL derive from them."""

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wagemart.functions.money import MONEY_TYPE
from wagemart.operators.constraints import ForeignKey, RowRule, Rule, UniqueKey
from wagemart.sources.tables import COST_INDICES

INDEX_TYPE = "decimal(6,1)"
CODE_LENGTH = 3


@dataclass(frozen=True)
class Field:
    """A column definition. `references` names the parent table with a same-named primary key."""

    name: str
    type: str
    required: bool = True
    unique: bool = False
    max_length: int | None = None
    references: str | None = None

    @property
    def misfit(self) -> str:
        """SQL predicate matching numbers that overflow the column's type."""
        cast_fails = f"try_cast({self.name} AS {self.type}) IS NULL"
        decimal_match = re.fullmatch(r"decimal\((\d+),(\d+)\)", self.type)
        if not decimal_match:
            return cast_fails
        # Casting is slow, especially on failure, so only cast values that rounding could overflow.
        abs_value = f"abs({self.name})"
        limit = 10 ** (int(decimal_match[1]) - int(decimal_match[2]))
        return f"{abs_value} > {limit - 1} AND ({abs_value} >= {limit} OR {cast_fails})"


@dataclass(frozen=True)
class Table:
    name: str
    role: str
    primary_key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        """The surrogate key of a dimension or of the fact table."""
        return self.primary_key[0]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def spark_schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *[f"CAST({f.name} AS {f.type}) AS {f.name}" for f in self.fields]
        )

    def rules(self) -> list[Rule]:
        """Return the table's constraints, to be checked before casting to the declared types."""
        return [
            UniqueKey(self.name, "primary key", self.primary_key),
            *self.rules_on(self.columns),
        ]

    def rules_on(self, columns: Collection[str]) -> list[Rule]:
        """Return the column-level constraints for the given columns."""
        rules: list[Rule] = []
        for field in (field for field in self.fields if field.name in columns):
            name = field.name
            not_null = f"{field.name} IS NOT NULL"
            if field.required:
                rules.append(
                    RowRule(self.name, f"{name} is present", f"{name} IS NULL")
                )
            # Foreign keys need no range check because the referenced key already has one.
            if field.type not in ("string", "bigint") and not field.references:
                rules.append(
                    RowRule(
                        self.name, f"{name} fits {field.type}", field.misfit, not_null
                    )
                )
            if field.max_length:
                rule_name = f"{name} has at most {field.max_length} characters"
                too_long = f"length({name}) > {field.max_length}"
                rules.append(RowRule(self.name, rule_name, too_long, not_null))
            if field.unique:
                rules.append(UniqueKey(self.name, f"{name} is unique", (name,)))
            if field.references:
                rule_name = f"{name} refers to {field.references}"
                rules.append(
                    ForeignKey(self.name, rule_name, name, field.references, name)
                )
        return rules


@dataclass(frozen=True)
class Category:
    """A single-attribute dimension built from the whitespace-stripped survey column `answer`."""

    table: Table
    attribute: str
    answer: str


def _define_dimension(name: str, description: str, *attributes: Field) -> Table:
    key = f"{name}_key"
    return Table(f"dim_{name}", description, (key,), (Field(key, "int"), *attributes))


def _define_category(
    name: str, description: str, attribute: str, source_col: str
) -> Category:
    table = _define_dimension(
        name, description, Field(attribute, "string", unique=True)
    )
    return Category(table, attribute, source_col)


GEOGRAPHY = _define_dimension(
    "geography",
    "Countries with their sub-region, region and price indices",
    Field("country_name", "string", unique=True),
    Field("alpha3", "string", unique=True, max_length=CODE_LENGTH),
    Field("sub_region", "string"),
    Field("region", "string"),
    *[Field(index, INDEX_TYPE, required=False) for index in COST_INDICES.values()],
)

EXPERIENCE = _define_dimension(
    "experience",
    "Years of professional work and their bands",
    Field("years_code_pro", "smallint", required=False),
    Field("experience_band", "string"),
)

CATEGORIES = (
    _define_category("devtype", "Roles", "devtype_name", "dev_type"),
    _define_category("education", "Levels of education", "education_level", "ed_level"),
    _define_category("orgsize", "Employer sizes", "org_size", "org_size"),
    _define_category("remotework", "Work modes", "work_mode", "remote_work"),
    _define_category(
        "employment", "Combinations of statuses", "employment_status", "employment"
    ),
    _define_category("industry", "Industries", "industry_name", "industry"),
    _define_category("age", "Age bands", "age_band", "age"),
)
CATEGORY_ATTRIBUTES = tuple(category.attribute for category in CATEGORIES)
CATEGORY_DIMENSIONS = tuple(category.table for category in CATEGORIES)

LANGUAGE = _define_dimension(
    "language",
    "Programming languages, reached through the bridge",
    Field("language_name", "string", unique=True),
)

FACT_DIMENSIONS = (GEOGRAPHY, EXPERIENCE, *CATEGORY_DIMENSIONS)
DIMENSIONS = (*FACT_DIMENSIONS, LANGUAGE)

FACT = Table(
    "fact_survey_response",
    "One row per kept response, with nominal and adjusted pay",
    ("fact_key",),
    (
        Field("fact_key", "bigint"),
        Field("response_id", "bigint"),
        *[Field(table.key, "int", references=table.name) for table in FACT_DIMENSIONS],
        Field("comp_usd", MONEY_TYPE),
        Field("comp_adjusted", MONEY_TYPE, required=False),
    ),
)

BRIDGE = Table(
    "bridge_response_language",
    "One row per fact and language that it lists",
    (FACT.key, LANGUAGE.key),
    (
        Field(FACT.key, "bigint", references=FACT.name),
        Field(LANGUAGE.key, "int", references=LANGUAGE.name),
    ),
)

# Not part of the star schema. Allows recomputing adjusted pay without rereading the responses.
UNROUNDED_PAY = Table(
    "unrounded_pay",
    "The pay of the few facts that reported fractions of a cent",
    (FACT.key,),
    (Field(FACT.key, "bigint"), Field("pay", "double")),
)

# Stages are in dependency order: foreign keys only reference tables in earlier stages.
LOAD_STAGES = (DIMENSIONS, (FACT,), (BRIDGE,))
TABLES = tuple(table for stage in LOAD_STAGES for table in stage)
