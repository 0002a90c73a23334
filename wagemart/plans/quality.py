"""Data-quality jobs."""

from pyspark.sql import DataFrame, SparkSession

from wagemart.cleaning.responses import CleanSurvey
from wagemart.plans.inputs import open_warehouse
from wagemart.quality import (
    audits,
    load_reports,
    reconciliation,
    response_bias,
    source_checks,
)
from wagemart.quality.profiling import profile_text_columns
from wagemart.sources.tables import Sources, read_table
from wagemart.storage.scratch import new_quarantine_path, create_scratch_folder


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Check for missing values in the source columns that the warehouse depends on."""
    return source_checks.check_missing_values(Sources.read(spark, folder))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Check source values against the warehouse's length, range and precision constraints."""
    return source_checks.check_value_domains(Sources.read(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Check for duplicate keys in the sources."""
    late_responses_df = read_table(spark, folder, "late_responses")
    return source_checks.check_duplicate_keys(
        Sources.read(spark, folder), late_responses_df
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check for orphaned foreign keys in the stored warehouse and the sources."""
    warehouse = open_warehouse(spark, folder)
    sources = Sources.read(spark, folder)
    late_responses_df = read_table(spark, folder, "late_responses")
    return source_checks.check_referential_integrity(
        warehouse, sources, late_responses_df
    )


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing values, padding, cardinality and mode for each response text column."""
    return profile_text_columns(read_table(spark, folder, "survey_responses"))


def canonicalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each country spelling maps to the country master."""
    return reconciliation.reconcile_country_spellings(Sources.read(spark, folder))


def alias_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest known country name for each unmatched spelling."""
    return reconciliation.alias_suggestions(
        CleanSurvey.read(spark, folder, priced=False)
    )


def cost_index_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report countries without a cost index, the affected facts, and unmatched cost rows."""
    return reconciliation.compute_cost_index_coverage(CleanSurvey.read(spark, folder))


def master_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Report the master rows a load renames, trims or drops, and the responses referencing each."""
    return reconciliation.find_master_repairs(Sources.read(spark, folder))


def pay_nonresponse(spark: SparkSession, folder: str) -> DataFrame:
    """Find the respondent groups least likely to disclose pay and so reach the fact table."""
    return response_bias.compute_pay_nonresponse(
        CleanSurvey.read(spark, folder, priced=False)
    )


def duplicate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Count identical questionnaires submitted under multiple ids, per country."""
    return response_bias.count_duplicate_submissions(
        CleanSurvey.read(spark, folder, priced=False)
    )


def stage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report a load's row counts per stage, trim bounds and main output sizes."""
    return audits.stage_audit(CleanSurvey.read(spark, folder, priced=False))


def rejected_responses(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Quarantine every response that the load rejects, with the first rule it failed."""
    path = new_quarantine_path(target or create_scratch_folder(spark, "rejected"))
    return audits.quarantine_rejected(
        CleanSurvey.read(spark, folder, priced=False), path
    )


def load_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report summary counts for the stored warehouse."""
    return load_reports.quality_report(open_warehouse(spark, folder))


def smoke_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten countries in the stored warehouse as a smoke test."""
    return load_reports.smoke_ranking(open_warehouse(spark, folder))
