"""Audit row counts and quarantine rejected rows to account for every response in a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.cleaning.countries import get_valid_countries
from wagemart.cleaning.responses import HAS_PAY, CleanSurvey, select_cleaned_columns
from wagemart.functions.text import entry_set
from wagemart.sources.tables import LANGUAGE_LIST
from wagemart.storage.scratch import write_and_reread


def stage_audit(survey: CleanSurvey) -> DataFrame:
    """Return one row with response counts after each rule, trim bounds and main output sizes."""
    languages = F.when(F.isnull("reason"), entry_set(LANGUAGE_LIST))
    exploded_df = survey.screened().select(
        "*", F.posexplode_outer(languages).alias("place", "language")
    )

    def count_responses_sql(condition: str, alias: str) -> str:
        return f"count_if(nvl(place, 0) = 0 AND {condition}) AS {alias}"

    counts_df = exploded_df.selectExpr(
        count_responses_sql("true", "raw_rows"),
        count_responses_sql(HAS_PAY, "with_pay"),
        count_responses_sql(f"{HAS_PAY} AND NOT excluded", "not_excluded"),
        count_responses_sql(
            f"{HAS_PAY} AND NOT excluded AND country_name IS NOT NULL", "matched"
        ),
        count_responses_sql("reason IS NULL", "facts"),
        "count(DISTINCT language) AS language_rows",
        "count(language) AS bridge_rows",
    )
    country_count_df = get_valid_countries(survey.sources.master, survey.rules).agg(
        F.count("*")
    )
    return counts_df.select(
        "raw_rows",
        "with_pay",
        "not_excluded",
        "matched",
        F.lit(survey.bounds.low).cast("double").alias("pay_low"),
        F.lit(survey.bounds.high).cast("double").alias("pay_high"),
        "facts",
        country_count_df.scalar().alias("geography_rows"),
        "language_rows",
        "bridge_rows",
    )


def quarantine_rejected(survey: CleanSurvey, path: str) -> DataFrame:
    """Write rejected responses with their `reason` to a new table and return it."""
    rejected_df = survey.screened().where("reason IS NOT NULL")
    return write_and_reread(
        select_cleaned_columns(rejected_df, "response_id", "country", "pay", "reason"),
        path,
    )
