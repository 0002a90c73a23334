"""Materialize a DataFrame to shared storage and measure its actual size in the same pass.

Spark cannot reliably estimate the output size of a join or an aggregation. Without a hint, it would
shuffle the large side of a downstream join before discovering that the other side is small.
"""

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from wagemart.settings import get_broadcast_byte_limit
from wagemart.storage.scratch import ensure_shared_root


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame and the metrics observed while writing it."""

    frame: DataFrame
    rows: int
    size_bytes: float
    metrics: dict[str, Any] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= get_broadcast_byte_limit(self.frame.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it is small, otherwise a sort-merge join hint."""
        return F.broadcast(self.frame) if self.is_small else self.frame.hint("merge")

    def select(self, *expressions: str) -> "Measured":
        """Select and optionally rename columns, keeping the measured size as an upper bound."""
        return replace(self, frame=self.frame.selectExpr(*expressions))


def materialize_with_metrics(
    frame: DataFrame, materialize: Callable[[DataFrame], DataFrame], **metrics: str
) -> Measured:
    """Write `frame` with `materialize` and measure it. `metrics` are additional SQL aggregates."""
    metric_exprs = {
        "rows": "count(*)",
        "size_bytes": f"sum({row_size_sql(frame.schema)})",
        **metrics,
    }
    observation = Observation()
    aggregates = [
        F.expr(f"{aggregate} AS `{name}`") for name, aggregate in metric_exprs.items()
    ]
    materialized_df = materialize(frame.observe(observation, *aggregates))
    stats = dict(observation.get)
    return Measured(
        materialized_df, stats.pop("rows"), stats.pop("size_bytes") or 0, stats
    )


def checkpoint(frame: DataFrame, **metrics: str) -> Measured:
    """Write a reliable checkpoint of `frame`, collecting its metrics in the same pass."""
    ensure_shared_root(frame.sparkSession)
    return materialize_with_metrics(frame, lambda df: df.checkpoint(), **metrics)


def prepare_lookup_table(frame: DataFrame) -> DataFrame:
    """Checkpoint a lookup table and mark it for broadcast only if its measured size is small."""
    return checkpoint(frame).join_side


def row_size_sql(schema: StructType) -> str:
    """Build SQL to estimate a row's in-memory size: 8 bytes per field plus string and binary data.

    Nested types are treated as infinitely large, so rows that contain them are never broadcast.
    """
    terms = [f"{8 * (len(schema) + 1)}L"]
    for column in schema:
        if isinstance(column.dataType, StringType | BinaryType):
            terms.append(f"coalesce(octet_length(`{column.name}`), 0)")
        elif not isinstance(column.dataType, AtomicType):
            return "double('inf')"
    return " + ".join(terms)
