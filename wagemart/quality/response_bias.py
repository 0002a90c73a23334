"""Checks for response bias in the facts: pay nonresponse and duplicate submissions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.cleaning.responses import HAS_PAY, CleanSurvey, select_cleaned_columns
from wagemart.facts import MIN_FACTS
from wagemart.warehouse.schema import CATEGORY_ATTRIBUTES


def compute_pay_nonresponse(survey: CleanSurvey, min_n: int = MIN_FACTS) -> DataFrame:
    """Compute the pay disclosure rate per attribute value for responses from valid countries.

    A load keeps only responses with pay, so a group with a low `disclosure_rate` is
    under-represented in every report.
    """
    attributes = ["region", "experience_band", *CATEGORY_ATTRIBUTES]
    responses = survey.from_listed_countries.withColumn("disclosed", F.expr(HAS_PAY))
    return (
        select_cleaned_columns(responses, "disclosed", *attributes)
        .unpivot("disclosed", attributes, "attribute", "member")
        .groupBy("attribute", "member")
        .agg(F.count("*").alias("responses"), F.count_if("disclosed").alias("with_pay"))
        .where(F.col("responses") >= min_n)
        .withColumn("disclosure_rate", F.expr("with_pay / responses"))
    )


def count_duplicate_submissions(survey: CleanSurvey) -> DataFrame:
    """Count, per country, the responses with pay that duplicate all answers of another response.

    Answers are compared after cleaning, so whitespace, aliases and language order do not hide a
    duplicate. Copies of a row share an ID and count once. `largest_group` is the highest number of
    IDs with identical answers, and `example_response_id` is the lowest ID in any duplicate group.
    """
    answer_cols = [
        "country_name",
        "pay",
        "years_code_pro",
        *CATEGORY_ATTRIBUTES,
        "languages",
    ]
    return (
        select_cleaned_columns(survey.untrimmed, "response_id", *answer_cols)
        .groupBy(*answer_cols)
        .agg(
            F.count_distinct("response_id").alias("ids"),
            F.min("response_id").alias("first_id"),
        )
        .groupBy("country_name")
        .agg(
            F.expr("sum(ids) AS respondents"),
            F.expr("sum(ids - 1) AS resubmissions"),
            F.expr("max(ids) AS largest_group"),
            F.expr("min(first_id) FILTER (WHERE ids > 1) AS example_response_id"),
        )
    )
