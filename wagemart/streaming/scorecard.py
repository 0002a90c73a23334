"""Incrementally update the country ranking as responses arrive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wagemart.cleaning.responses import TrimBounds, select_cleaned_columns
from wagemart.concurrency import run_together
from wagemart.facts import ADJUSTED_CENTS, MIN_FACTS
from wagemart.operators.cutoffs import compute_exact_cutoffs
from wagemart.operators.measuring import Measured, checkpoint
from wagemart.operators.quantiles import rank_distinct_values, covers_position_sql
from wagemart.operators.ranking import rank_descending
from wagemart.reports.median_pay import round_to_dollars, compute_medians_in_dollars
from wagemart.storage.incremental import IncrementalTable
from wagemart.storage.snapshots import Snapshots
from wagemart.streaming.job import StreamJob

# Each bin covers a pay range of about 0.1%.
_BINS_PER_LOG_UNIT = 1024

_AMOUNT_KEYS = ("country_name", "pay", ADJUSTED_CENTS)
_COUNTS_SCHEMA = f"cell bigint, country_name string, pay double, {ADJUSTED_CENTS} double, responses bigint"
_RANKING_SCHEMA = "country_name string, n bigint, median_adj bigint, rank_real bigint"


def _log_bin_sql(amount_col: str) -> str:
    """Return a SQL expression for the log-scale bin index of `amount_col`."""
    return (
        f"floor(signum({amount_col}) * log1p(abs({amount_col})) * {_BINS_PER_LOG_UNIT})"
    )


def _aggregate_by_amount(tally: DataFrame) -> DataFrame:
    """Sum response counts per amount, sorted by bin so bin filters can skip most Parquet pages."""
    totals_df = tally.groupBy("cell", *_AMOUNT_KEYS).agg(
        F.sum("responses").alias("responses")
    )
    return totals_df.repartitionByRange("cell", "pay").sortWithinPartitions("cell")


def _aggregate_by_bin(tally: DataFrame) -> DataFrame:
    """Sum response counts per bin, representing each bin by its minimum amounts."""
    min_exprs = [F.min(name).alias(name) for name in ("pay", ADJUSTED_CENTS)]
    return tally.groupBy("cell", "country_name").agg(
        *min_exprs, F.sum("responses").alias("responses")
    )


class LiveScorecard(StreamJob):
    """Maintain a country ranking that matches a full refresh after every micro-batch.

    A new response can shift the trim bounds, changing which earlier responses are included. The
    job therefore stores response counts per country and exact amount, plus a histogram by country
    and narrow pay bin (the `cell` column) whose size does not grow with the response count. The
    histogram locates the bins containing a trim bound or a median, and exact counts are read only
    for those bins.
    """

    min_n = MIN_FACTS

    def writer(self, stream_df: DataFrame, source_dir: str) -> DataStreamWriter:
        amounts_df = select_cleaned_columns(
            self.survey(stream_df, source_dir).untrimmed, *_AMOUNT_KEYS
        )
        bin_id_sql = f"xxhash64(country_name, {_log_bin_sql('pay')}, {_log_bin_sql(ADJUSTED_CENTS)}) AS cell"
        counts_df = amounts_df.selectExpr(bin_id_sql, "*", "1L AS responses")
        return counts_df.writeStream.foreachBatch(self._refresh)

    def read(self) -> DataFrame:
        snapshots = Snapshots(self.spark, self.path("ranking"))
        return self.spark.read.schema(_RANKING_SCHEMA).parquet(
            *snapshots.current_paths()
        )

    def read_cells(self, bin_ids: Sequence[int]) -> DataFrame:
        """Read the per-amount response counts for the given bins."""
        return self._tally().read_uncombined().where(_is_in_bins(bin_ids))

    def _tally(self) -> IncrementalTable:
        return IncrementalTable(
            self.spark, self.path("amounts"), _COUNTS_SCHEMA, _aggregate_by_amount
        )

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        histogram = IncrementalTable(
            self.spark, self.path("cells"), _COUNTS_SCHEMA, _aggregate_by_bin
        )
        run_together(
            self.spark,
            lambda: self._tally().upsert(batch_df, batch_id),
            lambda: histogram.upsert(batch_df, batch_id),
        )
        snapshots = Snapshots(self.spark, self.path("ranking"))
        folder = snapshots.new_folder()
        self._rank(histogram.read_uncombined()).write.parquet(snapshots.path(folder))
        snapshots.commit([folder], batch_id=batch_id)

    def _rank(self, histogram_df: DataFrame) -> DataFrame:
        percentiles = self.rules.trim_percents
        refined = self._exact_at(histogram_df, histogram_df, [], "pay", percentiles)
        cutoffs = compute_exact_cutoffs(
            refined.frame, "pay", percentiles, weight="responses"
        )
        bounds = TrimBounds.of(cutoffs, percentiles)

        is_valid = bounds.keep("pay") & F.isnotnull(ADJUSTED_CENTS)
        group_cols = ["country_name"]
        refined = self._exact_at(
            refined.frame,
            refined.frame.where(is_valid),
            group_cols,
            ADJUSTED_CENTS,
            [50],
        )
        medians_df = compute_medians_in_dollars(
            refined.frame.where(is_valid),
            group_cols,
            min_n=self.min_n,
            weight="responses",
            max_rows=refined.rows,
        )
        return round_to_dollars(
            medians_df.withColumn("rank_real", rank_descending("median_adj"))
        )

    def _exact_at(
        self,
        histogram_df: DataFrame,
        population_df: DataFrame,
        group_cols: Sequence[str],
        amount_col: str,
        percentiles: Sequence[float],
    ) -> Measured:
        """Expand the bins of `histogram_df` that contain the percentiles into exact amounts.

        Percentiles are located within each group of `population_df`.
        """
        binned_df = population_df.selectExpr(
            "*", f"{_log_bin_sql(amount_col)} AS value"
        )
        predicate = " OR ".join(
            covers_position_sql(f"(total - 1) * {float(p)!r}D / 100")
            for p in percentiles
        )
        # Each group has one distinct value per bin, so ranking needs no further binning.
        target_bins_df = rank_distinct_values(
            binned_df, group_cols, "value", predicate, weight="responses", max_rows=0
        )
        matched_df = (
            binned_df.join(target_bins_df, [*group_cols, "value"], "left_semi")
            .select("cell")
            .distinct()
        )
        bin_ids = [row["cell"] for row in matched_df.collect()]
        return checkpoint(
            histogram_df.where(~_is_in_bins(bin_ids)).unionByName(
                self.read_cells(bin_ids)
            )
        )


def _is_in_bins(bin_ids: Sequence[int]) -> Column:
    return F.expr(
        f"cell IN ({', '.join(f'{bin_id}L' for bin_id in bin_ids)})"
        if bin_ids
        else "false"
    )
