"""Small test corpora and helpers. All texts are synthetic."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score row original dropped spans start end digest fingerprint component_id group kind value "
    "edits toxic votes count _salt n_words kept item_id"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    letters = (rng.choices("aeinrstlmé", k=rng.randint(2, 7)) for _ in range(n_words))
    return " ".join(map("".join, letters))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def frame(spark, rows, n_partitions=3):
    """Build a DataFrame from (id, text) rows, with null metadata and conflicting column names."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.nulls(len(rows), pa.int64()),
        **{
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(n_partitions)


EDGE_CASE_ROWS = [
    (-(2**63), None),
    (-5, ""),
    (-4, " \t\n\r\n"),
    (-3, "Ünï cödé 文字 🙂\x00 <|endoftext|> İ"),
    (-2, generate_text(900, 70)),
    (-2, generate_text(900, 70)),
    (-1, "a text that loses its id to another"),
    (-1, "the greater text of this id"),
    (None, generate_text(900, 70)),
    (2**63 - 2, "x" * 70_000),
    (2**63 - 1, generate_text(901, 200_000) + " " + generate_text(900, 70)),
]


def expected_texts_by_id(rows) -> dict[int, str]:
    """Drop null ids and keep the greatest text per id, as the operators do. Sort by id."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def generate_overlapping_rows(
    seed: int, n_docs: int, n_words: int
) -> list[tuple[int, str]]:
    """Generate texts with copied, edited and spliced passages, including repeating patterns."""
    rng = random.Random(seed)
    sources = [generate_text(seed * 100 + i, n_words).split() for i in range(5)]
    sources += [
        ["ha"] * n_words,
        ["ha", "ho"] * n_words,
        rng.choices(["a", "b"], k=n_words),
    ]
    rows = []
    for doc_id in rng.sample(range(10 * n_docs), n_docs):
        words = []
        for source in rng.choices(sources, k=rng.randint(1, 3)):
            start = rng.choice([0, rng.randrange(n_words)])
            words += source[start : start + rng.randint(1, n_words)]
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = "edit"
        rows.append((doc_id, rng.choice([" ", " ", "\n", " \t"]).join(words)))
    return rows


def find_duplicate_positions(
    sequences: dict[int, tuple | bytes], window: int
) -> dict[int, set[int]]:
    """Find by brute force the positions in windows that also occur in a document with a lower id."""
    first_doc_ids, positions = {}, {}
    for doc_id, sequence in sorted(sequences.items()):
        positions[doc_id] = set()
        for start in range(len(sequence) - window + 1):
            if (
                first_doc_ids.setdefault(sequence[start : start + window], doc_id)
                < doc_id
            ):
                positions[doc_id].update(range(start, start + window))
    return positions


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
