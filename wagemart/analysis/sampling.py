"""Reproducible random sampling of respondents, stratified by country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagemart.facts import Facts
from wagemart.operators.measuring import prepare_lookup_table
from wagemart.operators.quantiles import rank_distinct_values, covers_position_sql
from wagemart.storage.scratch import spill

COUNTRY = "country_name"


def stratified_sample(facts: Facts, per_country: int = 100, seed: int = 0) -> DataFrame:
    """Sample up to `per_country` respondents from each country, with their sampling `weight`.

    The respondents with the lowest hash of the seed and their id are selected. Each country's hash
    cutoff is computed first, so the window sorts only the rows at or below it.
    """
    sample_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "response_id"), 1)
    respondents = facts.select("response_id", COUNTRY, "comp_usd").distinct()
    respondents = spill(respondents.withColumn("ticket", sample_hash), "respondents")

    is_cutoff = covers_position_sql(f"least(total, {int(per_country)}) - 1")
    cutoffs = rank_distinct_values(
        respondents, [COUNTRY], "ticket", is_cutoff, max_rows=facts.max_rows
    )
    country_window = Window.partitionBy(COUNTRY).orderBy("ticket", "response_id")
    return (
        respondents.join(
            prepare_lookup_table(cutoffs.select(COUNTRY, "value", "total")), COUNTRY
        )
        .where("ticket <= value")
        .withColumn("place", F.row_number().over(country_window))
        .where(F.col("place") <= per_country)
        .withColumn("weight", F.col("total") / F.least("total", F.lit(per_country)))
        .select("response_id", COUNTRY, "comp_usd", "weight")
    )
