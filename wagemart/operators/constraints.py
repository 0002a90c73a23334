"""Declarative table constraints, validated in Spark because Parquet does not enforce them.

Key constraints are validated without a join. Each table projects its referencing or referenced key
values, and one aggregation over their union evaluates all the rules. Partial aggregation before the
shuffle prevents a hot key or a large parent table from overloading a task.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wagemart.operators.joins import skew_aware_join, union_all
from wagemart.operators.measuring import checkpoint


@dataclass(frozen=True)
class RowRule:
    """Rows that match the SQL predicate `applies` must not match the SQL predicate `broken`."""

    table: str
    name: str
    broken: str
    applies: str = "true"

    @property
    def violation(self) -> str:
        return f"(({self.applies}) AND ({self.broken}))"


@dataclass(frozen=True)
class UniqueKey:
    """Each combination of values in `columns` must be unique. Nulls compare as equal."""

    table: str
    name: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKey:
    """Every non-null value of `column` must exist in `parent_column` of the `parent` table."""

    table: str
    name: str
    column: str
    parent: str
    parent_column: str


Rule = RowRule | UniqueKey | ForeignKey
Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class _KeyProjection:
    """SQL expressions for the `key` that each row of `table` emits for the rule at index `rule`.

    `uses` evaluates to 1 for keys to validate and to 0 for keys supplied by a parent table.
    """

    table: str
    rule: int
    key: Mapping[str, str]
    uses: str = "1"


def check_rules(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with `table_name`, `rule`, `checked`, `violations` and `surplus`.

    `checked` counts the rows that the rule applies to and `violations` those that fail it. For a
    unique key, `violations` counts the duplicated keys and `surplus` the rows beyond the first per
    key. A '/' suffix in a table name distinguishes derived tables and is omitted from the output.
    """
    metrics = ("checked", "violations", "surplus")
    rule_ids_df = tables[rules[0].table].sparkSession.range(0, len(rules), 1, 1)
    counts = [
        rule_ids_df.selectExpr(
            "int(id) AS rule", *[f"0L AS {name}" for name in metrics]
        )
    ]
    counts += _count_row_violations(tables, rules)
    if projections := list(_build_key_projections(tables, rules)):
        counts.append(_count_key_violations(tables, rules, projections))

    table_names = _string_array_sql([rule.table.partition("/")[0] for rule in rules])
    rule_names = _string_array_sql([rule.name for rule in rules])
    return (
        union_all(counts)
        .groupBy("rule")
        .agg(*[F.sum(name).alias(name) for name in metrics])
        .selectExpr(
            f"{table_names}[rule] AS table_name",
            f"{rule_names}[rule] AS rule",
            *metrics,
        )
    )


def find_tables_with_violations(tables: Tables, rules: Sequence[Rule]) -> set[str]:
    """Return the exact set of tables that violate a rule. Much faster than `check_rules`.

    Each table is scanned once, and 64 consecutive integer keys share a bitmap, so dense surrogate
    keys are compressed up to 64x before the shuffle.
    """
    projections = list(_build_key_projections(tables, rules))
    for table, row_rules in _group_row_rules_by_table(rules).items():
        # Represent a row rule violation as an orphan key.
        conditions = " OR ".join(rule.violation for rule in row_rules.values())
        flag = f"if({conditions}, 1, 0)"
        projections.append(
            _KeyProjection(table, min(row_rules), {"bigint_0": f"bigint({flag})"}, flag)
        )
    violations_df = _count_key_violations(
        tables, rules, projections, block_bits=6
    ).where("violations > 0")
    return {
        rules[row["rule"]].table
        for row in violations_df.select("rule").distinct().collect()
    }


def offending_rows(tables: Tables, table: str, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows of `table` that violate any rule, with the rule names in `broken_rules`."""
    df, violation_exprs = tables[table], []
    for index, rule in enumerate(rule for rule in rules if rule.table == table):
        flag = f"_found_{index}"
        match rule:
            case RowRule():
                violation_sql = rule.violation
            case UniqueKey():
                duplicates = (
                    tables[table].groupBy(*rule.columns).agg(F.count("*").alias(flag))
                )
                duplicates = checkpoint(duplicates.where(f"{flag} > 1"))
                df = skew_aware_join(
                    df, duplicates, rule.columns, "left", tables[table]
                )
                violation_sql = f"{flag} IS NOT NULL"
            case ForeignKey():
                parent_df = tables[rule.parent].select(
                    F.col(rule.parent_column).alias(rule.column)
                )
                parent_keys = checkpoint(
                    parent_df.distinct().withColumn(flag, F.lit(True))
                )
                df = skew_aware_join(
                    df, parent_keys, [rule.column], "left", tables[table]
                )
                violation_sql = f"`{rule.column}` IS NOT NULL AND {flag} IS NULL"
        violation_exprs.append(F.when(F.expr(violation_sql), rule.name))
    broken_rules = F.array_compact(F.array(*violation_exprs)).alias("broken_rules")
    return df.select(*tables[table].columns, broken_rules).where(
        "size(broken_rules) > 0"
    )


def _group_row_rules_by_table(rules: Sequence[Rule]) -> dict[str, dict[int, RowRule]]:
    grouped = defaultdict(dict)
    for index, rule in enumerate(rules):
        if isinstance(rule, RowRule):
            grouped[rule.table][index] = rule
    return grouped


def _count_row_violations(tables: Tables, rules: Sequence[Rule]) -> Iterator[DataFrame]:
    """Yield the row rule metrics, using one aggregation per table."""
    for table, row_rules in _group_row_rules_by_table(rules).items():
        counts_sql = ", ".join(
            f"struct({index} AS rule, count_if({rule.applies}) AS checked,"
            f" count_if({rule.violation}) AS violations, 0L AS surplus)"
            for index, rule in row_rules.items()
        )
        yield tables[table].selectExpr(f"inline(array({counts_sql}))")


def _build_key_projections(
    tables: Tables, rules: Sequence[Rule]
) -> Iterator[_KeyProjection]:
    for index, rule in enumerate(rules):
        if isinstance(rule, UniqueKey):
            yield _KeyProjection(
                rule.table, index, _build_key_exprs(tables[rule.table], rule.columns)
            )
        elif isinstance(rule, ForeignKey):
            child_key = _build_key_exprs(tables[rule.table], [rule.column])
            yield _KeyProjection(
                rule.table, index, child_key, f"int(`{rule.column}` IS NOT NULL)"
            )
            parent_key = _build_key_exprs(tables[rule.parent], [rule.parent_column])
            yield _KeyProjection(rule.parent, index, parent_key, "0")


def _build_key_exprs(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Build SQL for each key column, named by type and position so all keys share one schema."""
    exprs = {}
    for position, column in enumerate(columns):
        sql_type = (
            "bigint"
            if isinstance(df.schema[column].dataType, IntegralType)
            else "string"
        )
        exprs[f"{sql_type}_{position}"] = f"{sql_type}(`{column}`)"
    return exprs


def _count_key_violations(
    tables: Tables,
    rules: Sequence[Rule],
    projections: Sequence[_KeyProjection],
    block_bits: int = 0,
) -> DataFrame:
    """Compute validation metrics for each rule and projected key.

    Keys that differ only in the lowest `block_bits` bits of a leading integer are grouped into one
    block. A block's `violations` then only indicates whether it has any, not how many.
    """
    key_cols = sorted(
        {"bigint_0"}.union(*[projection.key for projection in projections])
    )
    defaults = {
        column: "0L" if column.startswith("bigint") else "''" for column in key_cols
    }
    rows_by_table = defaultdict(list)
    for projection in projections:
        key_sql = ", ".join({**defaults, **projection.key}.values())
        rows_by_table[projection.table].append(
            f"{projection.rule}, {projection.uses}, {key_sql}"
        )
    columns = ", ".join(["rule", "uses", *key_cols])
    keys_df = union_all(
        tables[table].selectExpr(
            f"stack({len(rows)}, {', '.join(rows)}) AS ({columns})"
        )
        for table, rows in rows_by_table.items()
    )

    bitmask = f"shiftleft(1L, int(coalesce(bigint_0, 0) & {2**block_bits - 1}))"
    blocks_df = keys_df.groupBy(
        "rule", F.shiftright("bigint_0", block_bits), *key_cols[1:]
    ).agg(
        F.expr("sum(uses) AS checked"),
        F.expr(f"bit_or(if(uses = 1, {bitmask}, 0)) AS used"),
        F.expr(f"bit_or(if(uses = 0, {bitmask}, 0)) AS offered"),
    )

    unique_rules = [
        str(index) for index, rule in enumerate(rules) if isinstance(rule, UniqueKey)
    ]
    is_unique_rule = f"rule IN ({', '.join(unique_rules)})" if unique_rules else "false"
    duplicates = "checked - bit_count(used)"
    orphans = "if((used & ~offered) = 0, 0, checked)"
    return blocks_df.selectExpr(
        "rule",
        "checked",
        f"if({is_unique_rule}, least({duplicates}, 1), {orphans}) AS violations",
        f"if({is_unique_rule}, {duplicates}, 0) AS surplus",
    )


def _string_array_sql(values: Sequence[str]) -> str:
    escaped = [value.replace("\\", "\\\\").replace("'", "\\'") for value in values]
    return "array(" + ", ".join(f"'{value}'" for value in escaped) + ")"
