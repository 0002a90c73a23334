"""Read a published warehouse."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemart.cleaning.responses import TrimBounds
from wagemart.facts import ADJUSTED_CENTS, USD_CENTS, Facts, Slice
from wagemart.functions.money import to_cents
from wagemart.operators.grouping import ALL
from wagemart.operators.joins import skew_aware_join
from wagemart.operators.measuring import Measured, checkpoint
from wagemart.storage.buckets import read_bucketed
from wagemart.storage.snapshots import Snapshots
from wagemart.warehouse.schema import (
    BRIDGE,
    CATEGORIES,
    FACT,
    FACT_DIMENSIONS,
    GEOGRAPHY,
    LANGUAGE,
    TABLES,
    Table,
)

FACT_GEO_VIEW = "v_fact_geo"

_CENTS_SOURCE_COLUMNS = {USD_CENTS: "comp_usd", ADJUSTED_CENTS: "comp_adjusted"}
_LANGUAGE_COLUMNS = {"language_name", LANGUAGE.key}
_BRIDGE_JOIN_COLUMNS = {*_LANGUAGE_COLUMNS, "languages"}

# Dimensions built from free-text answers. They grow with the data and have one key per name.
_FREE_TEXT_DIMENSIONS = {
    "language_name": LANGUAGE,
    **{category.attribute: category.table for category in CATEGORIES},
}


def join_fact_geography(fact_df: DataFrame, geography: Measured) -> DataFrame:
    """Build the shared reporting view: facts with non-null adjusted pay joined to geography."""
    joined_df = skew_aware_join(
        fact_df.where("comp_adjusted IS NOT NULL"), geography, [GEOGRAPHY.key]
    )
    return joined_df.selectExpr(
        *FACT.columns, "country_name", "sub_region", "region", "col_index"
    )


class Warehouse(Facts):
    """A warehouse reader pinned to the latest snapshot at `location` at construction time.

    Later loads do not affect it, so all reports built from one instance are consistent.
    """

    def __init__(self, spark: SparkSession, location: str):
        snapshots = Snapshots(spark, location)
        manifest = snapshots.latest()
        if manifest is None:
            raise FileNotFoundError(f"No warehouse has been published at {location}")
        self.spark = spark
        self.version: int = manifest["version"]
        self.bounds = TrimBounds(*manifest["details"]["trim_bounds"])
        self.rows_before_trim: int = manifest["details"]["rows_before_trim"]
        self.row_counts = {
            table.name: manifest["tables"][table.name]["rows"] for table in TABLES
        }
        self._buckets: int | None = manifest["details"]["buckets"]
        self._snapshots = snapshots
        self._stored: dict[str, dict[str, Any]] = manifest["tables"]
        self._tables: dict[Table, DataFrame] = {}

    @staticmethod
    def exists(spark: SparkSession, location: str) -> bool:
        return Snapshots(spark, location).latest() is not None

    @property
    def max_rows(self) -> int:
        return self.row_counts[FACT.name]

    def table(self, table: Table) -> DataFrame:
        if table not in self._tables:
            reader = self.spark.read.schema(table.spark_schema)
            self._tables[table] = reader.parquet(self._path(table))
        return self._tables[table]

    def measured(self, table: Table) -> Measured:
        """Return a table with its load-time size statistics, used to choose a join strategy."""
        metadata = self._stored[table.name]
        return Measured(self.table(table), metadata["rows"], metadata["size_bytes"])

    def view(self) -> DataFrame:
        return join_fact_geography(self.table(FACT), self.measured(GEOGRAPHY))

    def create_views(self) -> None:
        """Create or replace temporary views for each table and for `v_fact_geo`."""
        for table in TABLES:
            self.table(table).createOrReplaceTempView(table.name)
        self.view().createOrReplaceTempView(FACT_GEO_VIEW)

    def sql(self, query: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run SQL over the tables and the view. `:name` markers are bound to `parameters`."""
        self.create_views()
        return self.spark.sql(query, args=dict(parameters or {}))

    def select(self, *columns: str) -> DataFrame:
        return self._star_join(self._facts_for(columns), columns)

    def adjusted(self, *columns: str) -> DataFrame:
        fact_geo_df = join_fact_geography(
            self._facts_for(columns), self.measured(GEOGRAPHY)
        )
        return self._star_join(fact_geo_df, columns)

    def keys_for(self, attributes: Iterable[str]) -> dict[str, str]:
        return {
            name: _FREE_TEXT_DIMENSIONS[name].key
            for name in attributes
            if name in _FREE_TEXT_DIMENSIONS
        }

    def keyed(self, filters: Slice) -> Slice:
        """Rewrite filters on free-text attributes as filters on surrogate keys.

        Each name maps to at most one key, and key filters are pushed down to the fact table scan.
        """
        resolved_filters = dict(filters)
        for attribute, key in self.keys_for(filters).items():
            names = resolved_filters.pop(attribute)
            matches_name = F.col(attribute).isin(
                [names] if isinstance(names, str) else [*names]
            )
            keys_df = (
                self.table(_FREE_TEXT_DIMENSIONS[attribute])
                .where(matches_name)
                .select(key)
            )
            resolved_filters[key] = [row[key] for row in keys_df.collect()]
        return resolved_filters

    def named(self, grouped_df: DataFrame, attribute: str) -> DataFrame:
        # Compare keys as strings because subtotal rows use '(all)' as their key.
        key = _FREE_TEXT_DIMENSIONS[attribute].key
        lookup = self.measured(_FREE_TEXT_DIMENSIONS[attribute]).select(
            f"string({key}) AS {key}", attribute
        )
        grouped_df = grouped_df.withColumn(key, F.col(key).cast("string"))
        grouped_df = grouped_df if lookup.is_small else checkpoint(grouped_df).frame
        return (
            skew_aware_join(grouped_df, lookup, [key], "left")
            .fillna(ALL, [attribute])
            .drop(key)
        )

    def _path(self, table: Table) -> str:
        return (
            f"{self._snapshots.path(self._stored[table.name]['folder'])}/{table.name}"
        )

    def _facts_for(self, columns: tuple[str, ...]) -> DataFrame:
        return (
            self._by_fact_key(FACT)
            if _BRIDGE_JOIN_COLUMNS & set(columns)
            else self.table(FACT)
        )

    def _by_fact_key(self, table: Table) -> DataFrame:
        """Read the fact or bridge table for a fact key join, bucketed if the load was large."""
        if not self._buckets:
            return self.table(table)
        path = self._path(table)
        return read_bucketed(
            self.spark, path, table.spark_schema, FACT.key, self._buckets
        )

    def _star_join(self, df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        """Join facts to only the tables needed for the requested columns.

        The bridge is joined first, while the facts are still partitioned by bucket.
        """
        missing_cols = set(columns) - set(df.columns)
        if "languages" in missing_cols:
            languages_expr = F.expr(
                "sort_array(collect_list(language_name)) AS languages"
            )
            bridge_df = self._with_language_name(self._by_fact_key(BRIDGE))
            df = df.join(
                bridge_df.groupBy(FACT.key).agg(languages_expr), FACT.key, "left"
            )
            df = df.withColumn("languages", F.expr("nvl(languages, array())"))
        if missing_cols & _LANGUAGE_COLUMNS:
            df = df.join(self._by_fact_key(BRIDGE), FACT.key)
        if "language_name" in missing_cols:
            df = self._with_language_name(df)

        for dimension in FACT_DIMENSIONS:
            attributes = [name for name in dimension.columns if name in missing_cols]
            if attributes:
                lookup = self.measured(dimension).select(dimension.key, *attributes)
                df = skew_aware_join(
                    df, lookup, [dimension.key], counted=self.table(FACT)
                )

        for name in missing_cols & _CENTS_SOURCE_COLUMNS.keys():
            df = df.withColumn(
                name, to_cents(F.col(_CENTS_SOURCE_COLUMNS[name]).cast("double"))
            )
        return df.selectExpr(*columns)

    def _with_language_name(self, df: DataFrame) -> DataFrame:
        languages = self.measured(LANGUAGE)
        return skew_aware_join(
            df, languages, [LANGUAGE.key], counted=self.table(BRIDGE)
        )
