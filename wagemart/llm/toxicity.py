"""Score texts for toxicity with a classifier trained by weak supervision.

Lexicon and pattern labelling functions (voters) are applied to every text. A generative label model
estimates their accuracies and correlations from corpus-wide vote counts and turns votes into
probabilistic labels. A logistic regression on terms and votes is trained on those labels and
produces the final score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wagemart.llm.arrays import counts_to_offsets, split_batches, iter_text_slices
from wagemart.llm.documents import deduplicate_by_id, text_or_empty, select_texts
from wagemart.llm.label_model import LabelModel, sigmoid
from wagemart.llm.staging import stage_table
from wagemart.llm.toxicity_lexicons import mine_lexicons, find_toxic_terms
from wagemart.llm.toxicity_voters import SEED_LEXICONS, Voters

THRESHOLD = 0.7

_TRAINING_STEPS = 300
_VOTE_L2_PENALTY = 0.1
_TERM_L2_PENALTY = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier. `weights` is ordered as intercept, voters, then vocabulary terms."""

    voters: Voters
    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return a score from 0 to 1 based only on the text. Null is scored as an empty string."""
        voters, weights = self.voters, self.weights

        def score_texts(column: pa.Array) -> pa.Array:
            scores = np.zeros(len(column))
            for text_slice in iter_text_slices(column):
                votes, matches = voters.examine(column[text_slice])
                rows, features = _build_feature_indices(
                    votes, matches.rows, matches.terms
                )
                scores[text_slice] = sigmoid(np.bincount(rows, weights[features]))
            return pa.array(scores)

        return F.arrow_udf(score_texts, DoubleType())(text_or_empty(text))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (0 or 1) per row, even for null or duplicate ids."""
    scored = select_texts(docs).select(
        "doc_id", model.score(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the input rows that score below the threshold."""
    return docs.where(model.score(F.col("text")) < threshold)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled_rows: int = 20_000,
    max_training_rows: int = 100_000,
) -> ToxicityModel:
    """Train on a corpus and `labels` (`doc_id`, `toxic`) for any subset of it, possibly empty.

    At most `max_labelled_rows` labels are used to mine lexicons and anchor the label model. The
    label model is fitted on the votes of all rows. The classifier is fitted on at most
    `max_training_rows` weakly labelled rows. Both samples are hash-based.

    Labels with a null in either column are ignored, and an id is toxic if any of its labels is.
    Without labels, training relies only on the hand-written voters.
    """
    docs = select_texts(docs)
    labels_df = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    labels_df = labels_df.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    gold_labels = F.broadcast(
        stage_table(_sample(labels_df, max_labelled_rows), "labels")
    )

    labelled = deduplicate_by_id(
        stage_table(docs.join(gold_labels, "doc_id"), "labelled-texts")
    )
    candidates = find_toxic_terms(labelled)
    voters = Voters(
        {**SEED_LEXICONS, **mine_lexicons(labelled, candidates)}, candidates
    )

    features = stage_table(_extract_votes_and_terms(docs, voters), "votes")
    vote_counts = (
        features.join(gold_labels, "doc_id", "left")
        .groupBy("votes", "toxic")
        .count()
        .toArrow()
    )
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("toxic", "ascending")])
    label_model = LabelModel.fit(
        _unpack_votes(vote_counts["votes"], voters),
        vote_counts["count"].to_numpy(),
        vote_counts["toxic"].cast(pa.float64()).to_numpy(),
    )

    train_data = _sample(features, max_training_rows).toArrow()
    return ToxicityModel(
        voters, label_model, _fit_classifier(train_data, voters, label_model)
    )


def _sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by hash, prefiltering to keep the final sort small."""
    row_hash = F.xxhash64(*df.columns)
    prefiltered = df.where(F.pmod(row_hash, F.lit(max(df.count(), 1))) < max_rows)
    return prefiltered.orderBy(row_hash).limit(max_rows)


def _extract_votes_and_terms(docs: DataFrame, voters: Voters) -> DataFrame:
    """Return each row's `votes` bitmask (one bit per voter) and matched vocabulary `terms`."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            votes, matches = voters.examine(batch["text"])
            offsets = counts_to_offsets(
                np.bincount(matches.rows, minlength=len(batch))
            ).astype(np.int32)
            terms = pa.ListArray.from_arrays(offsets, matches.terms.astype(np.int32))
            bitmasks = votes @ (1 << np.arange(len(voters.names)))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "votes": bitmasks, "terms": terms}
            )

    return docs.mapInArrow(
        extract_features, "doc_id long, votes long, terms array<int>"
    )


def _unpack_votes(bitmasks: pa.ChunkedArray, voters: Voters) -> np.ndarray:
    return (bitmasks.to_numpy()[:, None] >> np.arange(len(voters.names))) & 1


def _build_feature_indices(
    votes: np.ndarray, rows: np.ndarray, terms: np.ndarray
) -> np.ndarray:
    """Return the nonzero (row, feature) indices of the binary [intercept, votes, terms] matrix."""
    dense_features = np.hstack([np.ones((len(votes), 1), int), votes])
    return np.hstack(
        [np.nonzero(dense_features), [rows, terms + dense_features.shape[1]]]
    )


def _fit_classifier(
    train_data: pa.Table, voters: Voters, label_model: LabelModel
) -> np.ndarray:
    """Fit an L2-regularised logistic regression to the label model's posteriors using AdaGrad."""
    votes = _unpack_votes(train_data["votes"], voters)
    terms = train_data["terms"].combine_chunks()
    targets = label_model.posterior(votes)
    term_rows = np.repeat(np.arange(len(votes)), terms.value_lengths().to_numpy())
    rows, features = _build_feature_indices(
        votes, term_rows, terms.flatten().to_numpy()
    )

    sizes = 1 + len(voters.names), len(voters.vocabulary)
    penalties = np.repeat([_VOTE_L2_PENALTY, _TERM_L2_PENALTY], sizes)
    weights = np.zeros(len(penalties))
    squared_gradients = np.ones(len(penalties))
    for _ in range(_TRAINING_STEPS):
        errors = sigmoid(np.bincount(rows, weights[features], len(votes))) - targets
        gradient = (
            np.bincount(features, errors[rows], len(weights)) + penalties * weights
        )
        squared_gradients = 0.95 * squared_gradients + gradient**2
        weights -= 0.3 * gradient / np.sqrt(squared_gradients + 1)
    return weights
