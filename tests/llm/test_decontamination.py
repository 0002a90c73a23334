import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    expected_texts_by_id,
    frame,
    get_executed_plan,
    generate_text,
)
from wagemart.llm.arrays import extract_normalized_words
from wagemart.llm.benchmark_index import BenchmarkIndex, HammingIndex, SlidingSimHash
from wagemart.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def best_similarity(item, text):
    def get_shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    def count_bytes(shingles):
        return sum(len("".join(shingle).encode()) for shingle in shingles)

    item, text = item.split(), text.split()
    windows = (get_shingles(text[i : i + len(item)]) for i in range(len(text)))
    return max(
        count_bytes(window & get_shingles(item)) for window in windows
    ) / count_bytes(get_shingles(item))


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 50, np.uint64)
    queries = rng.choice(fingerprints, 3000) ^ np.packbits(
        rng.random((3000, 64)) < 0.1
    ).view(np.uint64)
    matches = set(zip(*HammingIndex(fingerprints, radius).within_radius(queries)))
    assert matches == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius))
    )


@pytest.mark.parametrize("size", [1, 30, 200])
def test_sliding_simhash_matches_per_window_fingerprints(size):
    rng = np.random.default_rng(size)
    hashes = rng.integers(0, 2**64, 700, np.uint64)
    lengths = rng.integers(1, 9, 700)
    signs = 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) - 1
    votes = signs * (1 + (lengths > 3))[:, None]
    expected = [votes[i : i + size].sum(axis=0) > 0 for i in range(701 - size)]
    fingerprints = SlidingSimHash(hashes, lengths, size).windows(size)
    assert fingerprints.tolist() == np.packbits(expected).view(np.uint64).tolist()


def test_recall_on_edited_items_against_brute_force():
    items = [generate_text(i, 25 + i % 70) for i in range(200)]
    texts = []
    for i, item in enumerate(items):
        words = item.split()
        edit_pos = 7 * i % len(words)
        words[edit_pos : edit_pos + i % 2] = ["changed"][: i % 3]
        texts.append(
            f"{generate_text(1000 + i, 12)} {' '.join(words)} {generate_text(2000 + i, 12)}"
        )

    best_scores = {}
    index = BenchmarkIndex(extract_normalized_words(pa.array(items)), 5, 0.8, 7)
    for matches in index.search(extract_normalized_words(pa.array(texts))):
        for row, item, similarity, _ in zip(*matches):
            assert row == item
            best_scores[row] = max(similarity, best_scores.get(row, 0))

    exact_scores = list(map(best_similarity, items, texts))
    assert all(
        0.8 <= similarity <= exact_scores[row] + 1e-9
        for row, similarity in best_scores.items()
    )
    assert len(best_scores) >= 0.95 * sum(
        similarity >= 0.8 for similarity in exact_scores
    )


def test_finds_all_truncated_items_that_meet_similarity_threshold():
    items = [generate_text(i, 15 + i % 80) for i in range(160)]
    texts = []
    for i, words in enumerate(map(str.split, items)):
        n_removed = len(words) // (5 + i % 3)
        truncated = words[i % (n_removed + 1) :][: len(words) - n_removed]
        texts.append(
            " ".join(
                [
                    generate_text(1000 + i, i % 9),
                    *truncated,
                    generate_text(2000 + i, i % 4),
                ]
            )
        )

    index = BenchmarkIndex(extract_normalized_words(pa.array(items)), 5, 0.8, 7)
    matched_rows = {
        row
        for rows, *_ in index.search(extract_normalized_words(pa.array(texts)))
        for row in rows
    }
    exact_scores = map(best_similarity, items, texts)
    assert matched_rows == {
        row for row, similarity in enumerate(exact_scores) if similarity >= 0.8
    }
    assert 50 < len(matched_rows) < len(items)


def test_finds_items_regardless_of_case_spacing_and_block(spark):
    long_item = generate_text(1, 300)
    short_item = "What is é?"
    cjk_item = "天地玄黄宇宙洪荒"
    items = [
        (1, long_item),
        (1, long_item),
        (2, short_item),
        (None, cjk_item),
        (4, None),
        (5, "..."),
    ]
    items.append((6, generate_text(900, 70)))
    halves = long_item.split()[:150], long_item.split()[150:]
    rows = [
        (1, f"{generate_text(2, 20)} “{long_item.upper().replace(' ', ',  ')}”"),
        (2, "so — WHAT is É"),
        (3, f"他说：{cjk_item}日月"),
        *((4 + i, " ".join(half)) for i, half in enumerate(halves)),
        *EDGE_CASE_ROWS,
    ]
    leaks = find_leaks(
        frame(spark, rows, 1), create_benchmark_df(spark, items), block_bytes=1000
    )
    assert sorted(leaks.collect()) == [
        (-2, 6, 1, 0),
        (1, 1, 1, 20),
        (2, 2, 1, 1),
        (3, None, 1, 2),
        (2**63 - 1, 6, 1, 200_000),
    ]


@pytest.mark.parametrize("block_bytes, shuffles", [(10_000, False), (400, True)])
def test_drop_contaminated_returns_same_rows_for_single_and_multiple_blocks(
    spark, block_bytes, shuffles
):
    docs = frame(
        spark,
        [
            (1, generate_text(1, 40)),
            (2, generate_text(2, 40)),
            *EDGE_CASE_ROWS[:5],
            *EDGE_CASE_ROWS[-3:],
        ],
        1,
    )
    items = create_benchmark_df(
        spark, [(1, generate_text(1, 40)), (2, generate_text(900, 70))]
    )
    clean_docs = drop_contaminated(docs, items, block_bytes=block_bytes)
    assert clean_docs.dtypes == docs.dtypes
    assert ("Exchange" in get_executed_plan(clean_docs)) == shuffles
    assert sorted(row.doc_id for row in clean_docs.collect()) == [
        -(2**63),
        -5,
        -4,
        -3,
        2,
        2**63 - 2,
    ]


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            frame(spark, []), create_benchmark_df(spark, [(1, "a b")])
        ).collect()
        == []
    )
    flagged = flag_contaminated(
        frame(spark, EDGE_CASE_ROWS), create_benchmark_df(spark, [])
    )
    assert sorted(flagged.collect()) == [
        (doc_id, False, 0, 0) for doc_id in expected_texts_by_id(EDGE_CASE_ROWS)
    ]
