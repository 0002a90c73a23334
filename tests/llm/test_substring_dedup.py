import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    expected_texts_by_id,
    frame,
    generate_overlapping_rows,
    find_duplicate_positions,
    positions_to_spans,
    split_words,
)
from wagemart.llm.arrays import mix64
from wagemart.llm.recompression import select_window_symbols
from wagemart.llm.substring_dedup import remove_repeated_passages

symbol_lists = st.lists(st.integers(1, 4), max_size=40)


@settings(deadline=None, max_examples=300)
@given(
    symbol_lists,
    symbol_lists,
    symbol_lists,
    st.lists(st.integers(1, 4), min_size=1, max_size=60),
)
def test_identical_windows_get_same_symbol_regardless_of_context(
    prefix, gap, suffix, passage
):
    hashes = mix64(np.array(prefix + passage + gap + passage + suffix, np.uint64))
    symbols = select_window_symbols(hashes, len(passage))
    expected = select_window_symbols(mix64(np.array(passage, np.uint64)), len(passage))[
        0
    ]
    assert symbols[len(prefix)] == symbols[len(prefix + passage + gap)] == expected


def test_many_consecutive_windows_share_a_symbol():
    symbols = select_window_symbols(mix64(np.arange(1, 20_000, dtype=np.uint64)), 50)
    assert len(symbols) / np.count_nonzero(np.diff(symbols)) > 12


@pytest.mark.parametrize(
    "window, odd_rows", [(50, EDGE_CASE_ROWS), (7, [])], ids=["odd rows", "short"]
)
def test_dedup_matches_brute_force(spark, window, odd_rows):
    rows = generate_overlapping_rows(window, 150, 4 * window) + odd_rows
    texts = expected_texts_by_id(rows)
    sequences = {doc_id: tuple(split_words(text)) for doc_id, text in texts.items()}
    duplicates_by_doc = find_duplicate_positions(sequences, window)

    result = remove_repeated_passages(frame(spark, rows), window).collect()
    assert sorted(row.doc_id for row in result) == list(texts)
    for row in result:
        dup_positions, sequence = duplicates_by_doc[row.doc_id], sequences[row.doc_id]
        assert (row.n_words, row.n_removed, row.spans) == (
            len(sequence),
            len(dup_positions),
            positions_to_spans(dup_positions),
        )
        assert split_words(row.text) == [
            word for i, word in enumerate(sequence) if i not in dup_positions
        ]
        assert dup_positions or row.text == texts[row.doc_id]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_empty_table_or_texts(spark, rows):
    result = remove_repeated_passages(frame(spark, rows)).collect()
    assert sorted(result) == [(doc_id, 0, 0, [], "") for doc_id, _ in rows]
