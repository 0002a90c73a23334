"""Estimate the remote-work premium, controlling for country, experience band and role.

Per region, ln(adjusted pay) is regressed on a remote indicator and fixed effects. Spark aggregates
the facts to cell means, and the cells to normal equations. Roles are free text and may have high
cardinality, so they are absorbed by centring within each role (Frisch-Waugh-Lovell). The remaining
system has one unknown per country and band, regardless of the number of facts and roles.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagemart.facts import ADJUSTED_CENTS, IN_PERSON, MIN_FACTS, REMOTE, Facts
from wagemart.operators.measuring import checkpoint


def adjusted_remote_effect(facts: Facts, min_n: int = MIN_FACTS) -> DataFrame:
    """Compute the raw and adjusted ratio of remote to in-person pay per region.

    A region needs at least `min_n` facts in each work mode. `adjusted_ratio` is null when the
    remote indicator is collinear with the fixed effects.
    """
    group_cols = ["region", "devtype_name", "country_name", "experience_band"]
    df = facts.adjusted(*group_cols, "work_mode", ADJUSTED_CENTS)
    cells = checkpoint(
        df.where(
            F.col("work_mode").isin(REMOTE, IN_PERSON) & (F.col(ADJUSTED_CENTS) > 0)
        )
        .groupBy(*group_cols, (F.col("work_mode") == REMOTE).alias("remote"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"avg(ln({ADJUSTED_CENTS} / 100)) AS log_pay"),
        )
    ).frame

    def mean_log_pay(condition: str) -> str:
        return f"sum(n * log_pay) FILTER (WHERE {condition}) / sum(n) FILTER (WHERE {condition})"

    regions = cells.groupBy("region").agg(
        F.expr("sum(if(remote, n, 0)) AS n_remote"),
        F.expr("sum(if(remote, 0, n)) AS n_inperson"),
        F.expr(
            f"exp({mean_log_pay('remote')} - {mean_log_pay('NOT remote')}) AS raw_ratio"
        ),
    )
    regions = regions.where(F.least("n_remote", "n_inperson") >= min_n)
    return regions.join(
        _solve_normal_equations(_build_normal_equations(cells)), "region", "left"
    )


def _build_normal_equations(cells: DataFrame) -> DataFrame:
    """Compute the cross product of each pair of terms per region, after centring within each role.

    `by_fact` weights each cell by its fact count and is used for the estimate. `by_cell` weights
    cells equally; it has the same matrix rank, which it reveals reliably even when cell sizes
    differ by a factor of 1e9.
    """

    def compute_cross_products(pdf: pd.DataFrame) -> pd.DataFrame:
        dummies = pd.get_dummies(pdf[["country_name", "experience_band"]])
        terms = np.array(["remote", "log_pay", *dummies.columns], dtype=object)
        design = np.column_stack([pdf["remote"], pdf["log_pay"], dummies]).astype(float)
        products = {
            "region": pdf["region"].iloc[0],
            "term": np.repeat(terms, len(terms)),
            "other": np.tile(terms, len(terms)),
        }
        for name, weights in (
            ("by_fact", pdf["n"].to_numpy()),
            ("by_cell", np.ones(len(pdf))),
        ):
            centred = design - np.average(design, axis=0, weights=weights)
            products[name] = (centred.T * weights @ centred).ravel()
        return pd.DataFrame(products)

    schema = "region string, term string, other string, by_fact double, by_cell double"
    # Skip single-cell roles (most free-text entries), as they are all zeros after centring.
    role_cell_count = F.count("*").over(Window.partitionBy("region", "devtype_name"))
    return (
        cells.withColumn("role_cells", role_cell_count)
        .where("role_cells > 1")
        .groupBy("region", "devtype_name")
        .applyInPandas(compute_cross_products, schema)
        .groupBy("region", "term", "other")
        .agg(F.sum("by_fact").alias("by_fact"), F.sum("by_cell").alias("by_cell"))
    )


def _solve_normal_equations(equations: DataFrame) -> DataFrame:
    """Return exp of the remote coefficient per region, or null if it is not identifiable."""

    def solve_region(pdf: pd.DataFrame) -> pd.DataFrame:
        matrices = pdf.pivot(
            index="term", columns="other", values=["by_fact", "by_cell"]
        )
        by_fact = matrices["by_fact"].fillna(0)
        by_cell = matrices["by_cell"].fillna(0)
        terms = ["remote", *by_fact.index.difference(["remote", "log_pay"])]
        eigenvalues, eigenvectors = np.linalg.eigh(by_cell.loc[terms, terms])
        basis = eigenvectors[:, eigenvalues > 1e-10 * max(eigenvalues.max(), 1)]

        ratio = None
        # The coefficient is identifiable if and only if its unit vector is in the span of the data.
        if abs(basis[0] @ basis[0] - 1) < 1e-7:
            gram = basis.T @ by_fact.loc[terms, terms].to_numpy() @ basis
            moments = basis.T @ by_fact.loc[terms, "log_pay"].to_numpy()
            ratio = np.exp(basis[0] @ np.linalg.solve(gram, moments))
        return pd.DataFrame(
            {"region": [pdf["region"].iloc[0]], "adjusted_ratio": [ratio]}
        )

    return equations.groupBy("region").applyInPandas(
        solve_region, "region string, adjusted_ratio double"
    )
