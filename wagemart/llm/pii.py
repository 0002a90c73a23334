"""Replace PII and secrets with keyed surrogates of the same kind, using only Spark built-ins.

Each entity maps to one surrogate across the corpus, regardless of how its mentions are formatted.
Distinct entities get distinct surrogates, and no generated value collides with a real value in the
corpus. Common given names are swapped with others of the same gender and script; other given names
get a generated name of that gender and script.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagemart.llm.documents import join_on_doc_id, deduplicate_by_id, select_texts
from wagemart.llm.pii_entities import classify_mention, mention_pattern
from wagemart.llm.pii_names import assign_name_roles, extract_person_names
from wagemart.llm.pii_surrogates import (
    SurrogateGenerator,
    build_given_name_surrogates,
    render_surrogate,
    normalize_mention,
)
from wagemart.llm.skew import SaltedGroups
from wagemart.llm.staging import stage_table
from wagemart.operators.joins import union_all

_MAX_FORMAT_PRESERVING_ATTEMPTS = 4
_MAX_ATTEMPTS = 64


def replace_personal_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Return `doc_id`, the pseudonymised `text`, `n_replaced` mentions and their sorted `kinds`.

    For a given `key`, an entity's surrogate is stable across corpora, unless it has a collision in
    one of them or is a name with a different role there.

    The key defaults to a digest of all entities, which is deterministic for a corpus and as hard to
    guess as the entities themselves. Query plans expose the key and scratch tables contain the
    entities, so protect logs and `spark.checkpoint.dir` like the corpus itself.

    Texts without mentions are unchanged, and null texts become empty. Null and duplicate ids are
    handled as in `deduplicate_by_id`.
    """
    docs = select_texts(deduplicate_by_id(docs))
    detections = stage_table(_detect_pii(docs), "mentions")
    mentions = detections.select(
        "doc_id", F.posexplode("mentions").alias("place", "mention")
    )
    roles = assign_name_roles(detections.select(F.explode("people").alias("person")))

    # Classify and rewrite each distinct spelling once, regardless of how often it occurs.
    kind, mention = F.col("kind"), F.col("mention")
    by_spelling = SaltedGroups(mentions, ["mention"])
    spellings = by_spelling.summarise().join(roles, "mention", "left")
    spellings = spellings.withColumn(
        "kind", F.coalesce("role", classify_mention(mention))
    )
    spellings = stage_table(
        spellings.withColumn("value", normalize_mention(kind, mention)), "spellings"
    )
    surrogates = assign_surrogates(spellings.select("kind", "value").distinct(), key)
    replacements = spellings.join(surrogates, ["kind", "value"])
    replacements = replacements.withColumn(
        "text", render_surrogate(kind, mention, F.col("surrogate"))
    )

    sorted_edits = F.sort_array(F.collect_list(F.struct("place", "kind", "text")))
    edits = (
        by_spelling.join_back(replacements)
        .groupBy("doc_id")
        .agg(sorted_edits.alias("edits"))
    )
    pattern = mention_pattern(extract_person_names(F.col("text")))
    segments = F.zip_with(
        F.split("text", pattern), "edits.text", lambda a, b: F.concat_ws("", a, b)
    )
    kinds = F.coalesce("edits.kind", F.array())
    return join_on_doc_id(docs, edits).select(
        "doc_id",
        F.when(F.isnull("edits"), F.col("text"))
        .otherwise(F.concat_ws("", segments))
        .alias("text"),
        F.size(kinds).cast("long").alias("n_replaced"),
        F.sort_array(F.array_distinct(kinds)).alias("kinds"),
    )


def _detect_pii(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, detected `people` and ordered `mentions` for documents with any mention."""

    def extract_mentions(people: Column) -> Column:
        mentions = F.regexp_extract_all("text", mention_pattern(people), 0)
        return F.struct(people.alias("people"), mentions.alias("mentions"))

    detections = F.inline(
        F.transform(F.array(extract_person_names(F.col("text"))), extract_mentions)
    )
    return docs.select("doc_id", detections).where("size(mentions) > 0")


def assign_surrogates(entities: DataFrame, key: str | None = None) -> DataFrame:
    """Assign a unique `surrogate` to each distinct (`kind`, `value`) pair.

    Each attempt generates one candidate per pending entity. An entity is retried if its candidate
    collides with a real value, an assigned surrogate, or the candidate of an entity that sorts
    before it. Collisions are checked across all kinds.
    """
    key = key or _compute_digest(entities)
    name_map = build_given_name_surrogates(key)
    mapped_name = F.map_from_arrays(
        _word_array(name_map), _word_array(name_map.values())
    )[F.col("value")]
    assigned = [
        entities.where("kind = 'given_name'").withColumn("surrogate", mapped_name)
    ]
    real_values = entities.select("kind", "value", F.col("value").alias("surrogate"))

    pending = entities.where("kind != 'given_name'")
    for attempt in range(_MAX_ATTEMPTS):
        seed = F.sha2(
            F.concat_ws("\0", F.lit(f"{key}\0{attempt}"), "kind", "value"), 256
        )
        generator = SurrogateGenerator(
            F.col("seed"), slack=max(0, attempt - _MAX_FORMAT_PRESERVING_ATTEMPTS + 1)
        )
        # explode() stops the optimiser from inlining the digest into every character's expression.
        seeded = pending.select("kind", "value", F.explode(F.array(seed)).alias("seed"))
        surrogate = generator.surrogate(F.col("kind"), F.col("value")).alias(
            "surrogate"
        )
        candidates = stage_table(
            seeded.select("kind", "value", surrogate), "drawn-surrogates"
        )

        first_entity = F.min(F.struct("kind", "value")).alias("first")
        deduplicated = (
            candidates.groupBy("surrogate")
            .agg(first_entity)
            .select("first.*", "surrogate")
        )
        accepted = deduplicated.join(
            union_all([real_values, *assigned]), "surrogate", "left_anti"
        )
        assigned.append(stage_table(accepted, "surrogates"))
        pending = candidates.join(assigned[-1], ["kind", "value"], "left_anti")
        if pending.isEmpty():
            return union_all(assigned)
    raise RuntimeError(
        f"No free surrogates are left for the kind {pending.first().kind}"
    )


def _compute_digest(entities: DataFrame) -> str:
    hashes = (F.bit_xor(F.xxhash64(F.lit(salt), "kind", "value")) for salt in range(4))
    return str(tuple(entities.agg(*hashes).first()))


def _word_array(words) -> Column:
    return F.split(F.lit(" ".join(words)), " ")
