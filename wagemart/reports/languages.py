"""Pay and popularity by programming language.

A fact is counted once for each language it lists, so metrics are valid per language but are not
additive across languages.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagemart.facts import ADJUSTED_CENTS, MIN_FACTS, Facts
from wagemart.operators.itemsets import extend_itemsets, init_itemsets
from wagemart.operators.joins import skew_aware_join
from wagemart.operators.measuring import checkpoint, prepare_lookup_table
from wagemart.operators.quantiles import compute_medians
from wagemart.operators.ranking import top_k
from wagemart.reports.median_pay import (
    round_to_dollars,
    median_pay,
    compute_medians_in_dollars,
)
from wagemart.storage.scratch import spill

MIN_USERS = 200


def top_languages(facts: Facts, min_n: int = MIN_USERS, k: int = 15) -> DataFrame:
    """Return the top `k` languages by median adjusted pay."""
    medians = round_to_dollars(median_pay(facts, ["language_name"], min_n=min_n))
    return top_k(medians, "median_adj", "language_name", k)


def get_top_languages_per_region(
    facts: Facts, min_n: int = MIN_FACTS, k: int = 5
) -> DataFrame:
    """Return the top `k` languages per region by median adjusted pay, with the rank in `place`."""
    medians = round_to_dollars(
        median_pay(facts, ["region", "language_name"], min_n=min_n)
    )
    rank_window = Window.partitionBy("region").orderBy(
        F.desc("median_adj"), "language_name"
    )
    return (
        medians.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= k)
        .select("region", "place", "language_name", "n", "median_adj")
    )


def compute_language_premium(facts: Facts, min_n: int = MIN_USERS) -> DataFrame:
    """Compute each language's median percentage pay premium over its users' peer groups.

    A language can lead the overall ranking simply because its users are senior or live in
    high-paying countries. To control for this, each fact is first compared with the median for
    its country and experience band.
    """
    peer_keys = ["country_name", "experience_band"]
    peer_medians = compute_medians(
        facts.adjusted(*peer_keys, ADJUSTED_CENTS),
        peer_keys,
        {"peer_cents": ADJUSTED_CENTS},
        max_rows=facts.max_rows,
    )
    premiums = (
        facts.adjusted(*peer_keys, "language_name", ADJUSTED_CENTS)
        .join(
            prepare_lookup_table(peer_medians.where("peer_cents > 0").drop("n")),
            peer_keys,
        )
        .withColumn("premium", F.expr(f"100 * ({ADJUSTED_CENTS} / peer_cents - 1)"))
    )
    measures = {"premium_percent": "premium"}
    medians = compute_medians(
        premiums, ["language_name"], measures, min_n=min_n, max_rows=facts.max_rows
    )
    return medians.orderBy(F.desc("premium_percent"), "language_name")


def language_share_by_country(facts: Facts, min_n: int = MIN_FACTS) -> DataFrame:
    """Compute each language's `share` of a country's facts and its `lift` over the global share."""
    # Append a null language to each fact so that the same scan also counts the denominators.
    exploded = facts.select("country_name", "languages").selectExpr(
        "country_name", "explode(array_append(languages, NULL)) AS language_name"
    )
    counts = checkpoint(
        exploded.groupBy("country_name", "language_name").agg(F.count("*").alias("n")),
        all_facts="sum(if(language_name IS NULL, n, 0))",
    )
    language_counts = counts.frame.where("language_name IS NOT NULL")
    country_totals = counts.frame.where("language_name IS NULL")
    global_counts = language_counts.groupBy("language_name").agg(
        F.sum("n").alias("world_users")
    )
    share = F.col("n") / F.col("country_facts")
    global_share = F.col("world_users") / counts.metrics["all_facts"]
    return (
        language_counts.where(F.col("n") >= min_n)
        .join(
            country_totals.selectExpr("country_name", "n AS country_facts"),
            "country_name",
        )
        .join(global_counts, "language_name")
        .select(
            "country_name",
            "language_name",
            "n",
            share.alias("share"),
            (share / global_share).alias("lift"),
        )
    )


def language_pair_pay(facts: Facts, min_n: int = MIN_USERS) -> DataFrame:
    """Compute Jaccard similarity and median pay for language pairs in at least `min_n` facts.

    A pair cannot be more frequent than either of its languages, so infrequent languages are pruned
    (Apriori property). Facts with identical languages and pay are pre-aggregated into one weighted
    row, so their pairs are generated only once.
    """
    baskets = facts.adjusted("languages", ADJUSTED_CENTS)
    baskets = spill(
        baskets.groupBy(*baskets.columns).agg(F.count("*").alias("facts")), "stacks"
    )
    singletons = extend_itemsets(init_itemsets(baskets, "languages"), "language_a")
    language_counts = singletons.groupBy("language_a").agg(
        F.sum("facts").alias("users_a")
    )
    frequent_a = checkpoint(language_counts.where(F.col("users_a") >= min_n))

    pairs = extend_itemsets(
        skew_aware_join(singletons, frequent_a, ["language_a"]), "language_b"
    )
    frequent_b = frequent_a.select("language_a AS language_b", "users_a AS users_b")
    pairs = skew_aware_join(pairs, frequent_b, ["language_b"])
    keys = ["language_a", "language_b", "users_a", "users_b"]
    medians = compute_medians_in_dollars(
        pairs, keys, min_n=min_n, weight="facts", max_rows=facts.max_rows
    )
    return round_to_dollars(medians).selectExpr(
        "language_a",
        "language_b",
        "n",
        "n / (users_a + users_b - n) AS jaccard",
        "median_adj",
    )
