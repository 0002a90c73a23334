"""Full refresh: build the star schema, validate it, and publish it atomically."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wagemart.cleaning.responses import CleanSurvey
from wagemart.cleaning.rules import DEFAULT_RULES, CleaningRules
from wagemart.concurrency import run_concurrently, run_together
from wagemart.operators.constraints import (
    Rule,
    Tables,
    UniqueKey,
    check_rules,
    offending_rows,
    find_tables_with_violations,
)
from wagemart.operators.measuring import Measured, materialize_with_metrics
from wagemart.settings import get_task_row_limit
from wagemart.sources.tables import Sources
from wagemart.storage.buckets import get_bucket_count, write_bucketed
from wagemart.storage.scratch import COMPACT_CODEC, write_and_reread
from wagemart.storage.snapshots import Snapshots
from wagemart.warehouse.published import Warehouse
from wagemart.warehouse.schema import (
    BRIDGE,
    DIMENSIONS,
    FACT,
    GEOGRAPHY,
    TABLES,
    UNROUNDED_PAY,
    Table,
)
from wagemart.warehouse.star import REPORTED_COLUMNS, Star

log = logging.getLogger(__name__)

# A duplicate alias would load every matching response twice.
_UNIQUE_ALIAS_RULE = UniqueKey(
    "country_aliases", "raw_name is unique per source", ("applies_to", "raw_name")
)


@dataclass(frozen=True)
class Violation:
    table: str
    rule: str
    count: int


class LoadCancelled(Exception):
    """Raised by an `on_written` callback to cancel the load before it is published."""


class LoadRejected(Exception):
    """Raised when a load violates warehouse constraints. Nothing is written to the target."""

    def __init__(
        self,
        violations: Sequence[Violation],
        tables: Tables,
        failed_rules: Sequence[Rule],
    ):
        reasons = "; ".join(
            f"{v.table}: {v.rule} ({v.count} violations)" for v in violations
        )
        super().__init__(f"Load rejected. {reasons}")
        self.violations = violations
        self._tables = tables
        self._broken = failed_rules

    def offending_rows(self) -> dict[str, DataFrame]:
        """Return the invalid rows and the rules they violate, keyed by table name.

        Facts with an invalid ID or pay are rejected before surrogate keys are assigned, so they
        contain the survey answers instead of keys.
        """
        table_names = dict.fromkeys(violation.table for violation in self.violations)
        return {
            name: offending_rows(self._tables, name, self._broken)
            for name in table_names
        }


def validate(tables: Tables, rules: Sequence[Rule]) -> None:
    """Raise `LoadRejected` if any rule is violated."""
    invalid_tables = find_tables_with_violations(tables, rules)
    if invalid_tables:
        _raise_on_violations(
            tables, [rule for rule in rules if rule.table in invalid_tables]
        )


def _raise_on_violations(tables: Tables, rules: Sequence[Rule]) -> None:
    """Count the violations of each rule, and raise `LoadRejected` if there are any."""
    rules_by_key = {(rule.table, rule.name): rule for rule in rules}
    counts_df = check_rules(tables, [*rules_by_key.values()]).select(
        "table_name", "rule", "violations"
    )
    violations = [
        Violation(*row) for row in sorted(counts_df.where("violations > 0").collect())
    ]
    if violations:
        failed_rules = [
            rules_by_key[violation.table, violation.rule] for violation in violations
        ]
        raise LoadRejected(violations, tables, failed_rules)


def validate_countries(geography_df: DataFrame, aliases_df: DataFrame) -> None:
    tables = {GEOGRAPHY.name: geography_df, "country_aliases": aliases_df}
    validate(tables, [*GEOGRAPHY.rules(), _UNIQUE_ALIAS_RULE])


def load_warehouse(
    sources: Sources,
    target: str,
    rules: CleaningRules = DEFAULT_RULES,
    on_written: Callable[[Table], None] | None = None,
) -> Warehouse:
    """Rebuild the warehouse at `target` from `sources` and return it.

    The new tables become visible atomically once all are written. If the load is rejected or
    interrupted, readers still see the previous version and the load is safe to retry.
    `on_written` is called after each table is written and may raise to cancel the load.
    """
    survey = CleanSurvey(sources, rules)
    star = Star(survey)

    # Validate the country tables while computing the trim bounds, so invalid reference data fails
    # the load before any responses are shuffled.
    run_together(
        survey.spark,
        lambda: validate_countries(star.geography, sources.aliases),
        lambda: survey.bounds,
    )
    # Catch invalid IDs or pay in one column-pruned scan before key lookup, sorting and numbering.
    _raise_on_violations(
        {FACT.name: star.unkeyed_fact}, FACT.rules_on(REPORTED_COLUMNS)
    )
    tables = star.tables()
    validate(
        tables,
        [rule for table in TABLES if table is not GEOGRAPHY for rule in table.rules()],
    )

    is_large = survey.max_rows > get_task_row_limit(survey.spark)
    details = {
        "trim_bounds": [survey.bounds.low, survey.bounds.high],
        "rows_before_trim": survey.rows_before_trim,
        "buckets": get_bucket_count(survey.spark) if is_large else None,
    }
    return publish(survey.spark, tables, target, on_written, **details)


def publish(
    spark: SparkSession,
    tables: Tables,
    target: str,
    on_written: Callable[[Table], None] | None = None,
    amend: bool = False,
    **details: Any,
) -> Warehouse:
    """Write validated tables to a new folder, commit them atomically, and return the warehouse.

    With `amend`, the other tables and the `details` of the current version carry over. If the
    details set `buckets`, the fact and bridge tables are bucketed identically so they can be
    joined without a shuffle.
    """
    snapshots = Snapshots(spark, target)
    folder = snapshots.new_folder()
    manifest = snapshots.latest() if amend else {"tables": {}, "details": {}}
    details = manifest["details"] | details

    def write_table(table: Table) -> Measured:
        df = table.conform(tables[table.name])
        path = f"{snapshots.path(folder)}/{table.name}"
        write_fn = partial(write_and_reread, path=path)
        if details["buckets"] and table in (FACT, BRIDGE):
            df = df.repartition(details["buckets"], FACT.key)
            write_fn = partial(
                write_bucketed, path=path, key=FACT.key, buckets=details["buckets"]
            )
        result = materialize_with_metrics(df, partial(write_fn, codec=COMPACT_CODEC))
        if on_written:
            on_written(table)
        return result

    for stage in (DIMENSIONS, (FACT, BRIDGE, UNROUNDED_PAY)):
        tables_to_write = [table for table in stage if table.name in tables]
        for table, result in run_concurrently(
            spark, write_table, tables_to_write
        ).items():
            metadata = {
                "folder": folder,
                "rows": result.rows,
                "size_bytes": result.size_bytes,
            }
            manifest["tables"][table.name] = metadata
    folders = sorted({entry["folder"] for entry in manifest["tables"].values()})
    snapshots.commit(folders, tables=manifest["tables"], details=details)

    warehouse = Warehouse(spark, target)
    log.info("Published version %d at %s", warehouse.version, target)
    return warehouse
