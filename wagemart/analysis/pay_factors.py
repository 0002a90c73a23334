"""Tukey's median polish: pay as a base times one multiplier each for country, experience and role.

Unlike a regression, it uses only medians, so it is robust to the remaining outliers.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.facts import ADJUSTED_CENTS, Facts
from wagemart.operators.grouping import ALL
from wagemart.operators.joins import skew_aware_join, union_all
from wagemart.operators.measuring import Measured, materialize_with_metrics
from wagemart.operators.quantiles import compute_medians
from wagemart.storage.scratch import spill

FACTORS = {
    "country": "country_name",
    "experience": "experience_band",
    "role": "devtype_name",
}


def median_polish(
    facts: Facts, factors: Mapping[str, str] = FACTORS, sweeps: int = 5
) -> DataFrame:
    """Return `factor`, `member`, `n` and `multiplier` for each factor level, plus a 'base' row.

    Residuals are never materialized. Adding a level's median residual to its effect is equivalent
    to setting the effect to the median after subtracting the other factors' effects, so each step
    joins the current effects to the same table of counts.
    """
    factor_cols = [*factors.values()]
    positive_pay = facts.adjusted(*factor_cols, ADJUSTED_CENTS).where(
        f"{ADJUSTED_CENTS} > 0"
    )
    log_pay = F.expr(f"ln({ADJUSTED_CENTS} / 100) AS log_pay")
    counts = spill(
        positive_pay.groupBy(*factor_cols, log_pay).agg(F.count("*").alias("facts")),
        "polish",
    )

    def fit_effects(df: DataFrame, keys: list[str], residual_sql: str) -> Measured:
        df = df.selectExpr(*keys, "facts", f"{residual_sql} AS residual")
        medians = compute_medians(
            df, keys, {"effect": "residual"}, weight="facts", max_rows=facts.max_rows
        )
        # A checkpoint would inherit a size estimate, which multiplies at each step until it stalls
        # query planning. Writing the table out resets the estimate.
        return materialize_with_metrics(
            medians, lambda effects: spill(effects, "effects"), effect="max(effect)"
        )

    base = fit_effects(counts, [], "log_pay")
    centred = counts.withColumn("log_pay", F.col("log_pay") - base.metrics["effect"])
    effects: dict[str, Measured] = {}
    for factor_col in factor_cols * sweeps:
        df, residual_sql = centred, "log_pay"
        for other_col, other_effects in effects.items():
            if other_col != factor_col:
                effect = other_effects.select(other_col, f"effect AS of_{other_col}")
                df = skew_aware_join(df, effect, [other_col], counted=counts)
                residual_sql += f" - of_{other_col}"
        effects[factor_col] = fit_effects(df, [factor_col], residual_sql)

    def to_multipliers(factor: str, member_sql: str, fitted: Measured) -> DataFrame:
        labels = [f"'{factor}' AS factor", f"{member_sql} AS member"]
        return fitted.frame.selectExpr(*labels, "n", "exp(effect) AS multiplier")

    multipliers = [
        to_multipliers(factor, name, effects[name]) for factor, name in factors.items()
    ]
    return union_all([to_multipliers("base", f"'{ALL}'", base), *multipliers])
