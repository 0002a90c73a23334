"""Mine lexicons of toxic words and stems from a bounded sample of labelled texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.llm.arrays import split_batches
from wagemart.llm.toxicity_voters import (
    STEM_LENGTHS,
    TermCounts,
    Terms,
    get_stem_length,
)

# Term counts are capped per text, so a term needs at least two texts to reach the minimum.
_MAX_TERM_COUNT = 4
_MIN_TERM_COUNT = 2 * _MAX_TERM_COUNT
_MIN_TOXIC_SHARE = 0.7
_SUSPECT_FAMILIES = 2


def find_toxic_terms(labelled: DataFrame) -> dict[str, float]:
    """Map terms found mostly in toxic texts to their non-toxic count, highest toxic count first."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            terms = Terms(batch["text"])
            vocabulary = terms.vocabulary()
            matches = terms.count(vocabulary)
            counts = np.minimum(matches.counts, _MAX_TERM_COUNT)
            n_toxic = np.bincount(
                matches.terms, counts * batch["toxic"].to_numpy()[matches.rows]
            )
            totals = {"toxic": n_toxic, "uses": np.bincount(matches.terms, counts)}
            float_totals = {name: total.astype(float) for name, total in totals.items()}
            yield pa.record_batch({"term": vocabulary, **float_totals})

    totals = (
        labelled.mapInArrow(count_terms, "term string, toxic double, uses double")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses"))
        .where(f"toxic >= {_MIN_TERM_COUNT} AND toxic >= {_MIN_TOXIC_SHARE} * uses")
    )
    ranked_terms = sorted(totals.collect(), key=lambda row: (-row.toxic, row.term))
    return {row.term: row.uses - row.toxic for row in ranked_terms}


def mine_lexicons(
    labelled: DataFrame, candidates: dict[str, float]
) -> dict[str, list[str]]:
    """Build a lexicon per term type, excluding terms that are frequent only due to duplicate texts.

    `candidates` comes from `find_toxic_terms`. A term qualifies if greedy set cover needs it for
    toxic texts that no more frequent term covers. The texts covered by one word form a cluster,
    which includes all their duplicates. A term also qualifies if it still meets the count and
    toxic share thresholds after excluding the clusters where it occurs most.
    """
    vocabulary = pa.array(list(candidates), pa.string())

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows, terms, counts = Terms(batch["text"]).count(vocabulary)
            columns = [
                batch["doc_id"].take(rows),
                terms,
                np.minimum(counts, _MAX_TERM_COUNT),
            ]
            yield pa.record_batch(columns, ["doc_id", "term", "uses"])

    counts_df = labelled.where("toxic = 1").mapInArrow(
        count_candidates, "doc_id long, term long, uses long"
    )
    matches = TermCounts(*(column.to_numpy() for column in counts_df.toArrow().columns))
    stem_lengths = np.array([get_stem_length(term) for term in candidates], int)
    covers = [
        dict(
            _greedy_set_cover(
                _filter_term_counts(matches, stem_lengths[matches.terms] == size)
            )
        )
        for size in STEM_LENGTHS
    ]

    clusters = [
        _filter_term_counts(matches, np.isin(matches.rows, rows))
        for rows in covers[0].values()
    ]
    totals = np.zeros(len(stem_lengths))
    top_counts = np.zeros((_SUSPECT_FAMILIES, len(stem_lengths)))
    for cluster in clusters:
        cluster_counts = np.bincount(cluster.terms, cluster.counts, len(stem_lengths))
        totals = totals + cluster_counts
        top_counts = np.sort(np.vstack([top_counts, cluster_counts]), axis=0)[1:]
    n_toxic = totals - top_counts.sum(axis=0)
    n_clean = np.array(list(candidates.values()))
    qualifies = (n_toxic >= _MIN_TERM_COUNT) & (
        n_toxic >= _MIN_TOXIC_SHARE * (n_toxic + n_clean)
    )
    qualifies[[term for cover in covers for term in cover]] = True

    names = [
        f"mined {size}-letter stems" if size else "mined words" for size in STEM_LENGTHS
    ]
    lexicons = (
        vocabulary.filter(qualifies & (stem_lengths == size)) for size in STEM_LENGTHS
    )
    return {name: terms.to_pylist() for name, terms in zip(names, lexicons)}


def _filter_term_counts(matches: TermCounts, mask: np.ndarray) -> TermCounts:
    return TermCounts(*(column[mask] for column in matches))


def _greedy_set_cover(matches: TermCounts) -> Iterator[tuple[int, np.ndarray]]:
    """Repeatedly yield the term that occurs in the most uncovered texts, with those texts' ids."""
    while (
        is_frequent := np.bincount(matches.terms, matches.counts) >= _MIN_TERM_COUNT
    ).any():
        best_term = int(np.argmax(np.bincount(matches.terms) * is_frequent))
        covered_rows = matches.rows[matches.terms == best_term]
        yield best_term, covered_rows
        matches = _filter_term_counts(matches, ~np.isin(matches.rows, covered_rows))
