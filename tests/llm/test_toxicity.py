import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, frame, generate_text
from wagemart.llm.label_model import LabelModel
from wagemart.llm.toxicity import score_toxicity, train_toxicity_model

# Synthetic abusive terms that do not appear in any seed lexicon.
SLURS = [f"grobz{suffix}" for suffix in ("ak", "ul", "iv", "op")] + ["vuk", "dwog"]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(20_000) < 0.2
    recall = [0.8, 0.7, 0.75, 0.6, 0.5]
    false_positive_rates = [0.02, 0.03, 0.02, 0.01, 0.2]
    vote_probs = np.where(y_true[:, None], recall, false_positive_rates)
    votes = (rng.random(vote_probs.shape) < vote_probs).astype(int)
    votes = np.hstack([votes, votes[:, 4:]])

    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))

    assert model.accuracies() == pytest.approx(
        y_true @ votes / votes.sum(axis=0), abs=0.1
    )
    assert model.correlations()[4, 5] > 0.95 > 0.2 > abs(model.correlations()[0, 4])
    assert np.mean((model.posterior(votes) > 0.5) == y_true) > 0.96
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1]]))[0] < 0.2


def test_learns_new_toxic_terms_without_overfitting_to_duplicated_text(spark):
    rng = random.Random(0)
    texts = {doc_id: generate_text(doc_id, 60) for doc_id in range(400)}
    toxic_ids = set(range(0, 400, 5)) | set(range(400, 420))
    for doc_id in range(0, 400, 5):
        texts[doc_id] += " " + " ".join(rng.choices(SLURS, k=4))
    texts[500] = "harmless words " * 5
    texts.update(
        {doc_id: f"{texts[500]} vuk dwog copy{doc_id}" for doc_id in range(400, 420)}
    )
    texts[501] = "you stupid idiot, shut up"

    labels = [
        (doc_id, int(doc_id in toxic_ids))
        for doc_id in texts
        if doc_id < 250 or 400 <= doc_id < 420
    ]
    labels += [(None, 1), (1, None), (0, 0)]
    docs_df = frame(spark, [*texts.items(), *EDGE_CASE_ROWS])
    result = score_toxicity(
        docs_df, train_toxicity_model(docs_df, create_labels_df(spark, labels))
    ).collect()

    assert Counter(row.doc_id for row in result) == Counter(
        [*texts, *(doc_id for doc_id, _ in EDGE_CASE_ROWS)]
    )
    assert all(0 <= row.score <= 1 for row in result)
    assert {row.doc_id for row in result if row.predicted} - {501} == toxic_ids


def test_falls_back_to_heuristic_labeling_functions_without_labels(spark):
    # Synthetic insults for this test.
    insults = " you stupid idiot, worthless scum"
    rows = [
        (doc_id, generate_text(doc_id, 40) + insults * (doc_id < 10))
        for doc_id in range(80)
    ]
    docs_df = frame(spark, rows)
    result = score_toxicity(
        docs_df, train_toxicity_model(docs_df, create_labels_df(spark, []))
    ).collect()
    assert sorted(row.doc_id for row in result if row.predicted) == list(range(10))


def test_empty_table(spark):
    model = train_toxicity_model(frame(spark, []), create_labels_df(spark, [(1, 1)]))
    assert score_toxicity(frame(spark, []), model).collect() == []
    assert score_toxicity(frame(spark, [(1, None)]), model).collect() == [(1, 0.5, 0)]
