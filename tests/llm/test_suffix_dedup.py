import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    expected_texts_by_id,
    frame,
    generate_overlapping_rows,
    generate_text,
    find_duplicate_positions,
    positions_to_spans,
)
from wagemart.llm import suffix_dedup
from wagemart.llm.suffix_arrays import SuffixArrays
from wagemart.llm.suffix_dedup import SuffixIndex, remove_repeated_bytes


def ranges_to_positions(ranges, doc_ids):
    positions = {doc_id: set() for doc_id in doc_ids}
    for doc_id, start, end in ranges:
        positions[doc_id].update(range(start, end))
    return positions


def assert_matches_brute_force(result, rows, match_bytes):
    texts = {
        doc_id: text.encode() for doc_id, text in expected_texts_by_id(rows).items()
    }
    duplicates_by_doc = find_duplicate_positions(texts, match_bytes)
    assert sorted(row.doc_id for row in result) == list(texts)
    for row in result:
        dup_positions, text = duplicates_by_doc[row.doc_id], texts[row.doc_id]
        assert (row.n_bytes, row.n_removed, row.spans) == (
            len(text),
            len(dup_positions),
            positions_to_spans(dup_positions),
        )
        assert row.kept == bytes(
            byte for i, byte in enumerate(text) if i not in dup_positions
        )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "\0", "é", "abcabc", "aaaaaaa"])).map("".join)
    ),
    st.integers(10, 21),
    st.booleans(),
)
def test_single_suffix_array_matches_brute_force(texts, match_bytes, has_hot_prefixes):
    arrays = SuffixArrays(match_bytes)
    entries = arrays.sample(np.arange(len(texts)), pa.array(texts, pa.string()))
    entries, _ = arrays.keyed(
        entries, arrays.prefix_hashes(entries)[: 3 * has_hot_prefixes]
    )
    _, dup_ranges = arrays.merge_scan(arrays.unpack(arrays.pack(entries)), [])
    expected = find_duplicate_positions(
        dict(enumerate(map(str.encode, texts))), match_bytes
    )
    assert ranges_to_positions(dup_ranges.tolist(), expected) == expected


def test_dedup_matches_brute_force(spark):
    rows = generate_overlapping_rows(1, 150, 40) + EDGE_CASE_ROWS
    result = remove_repeated_bytes(frame(spark, rows), batches=3, shard_bytes=100_000)
    assert_matches_brute_force(result.collect(), rows, 50)


def test_hot_prefixes_and_oversized_shards_do_not_affect_result(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_MAX_UNSCANNED_ENTRIES", 5)
    common_phrase = "a phrase that nearly every text has, in 47 bytes"
    rows = [
        (i, f"{generate_text(i % 40, 4)} {common_phrase} {generate_text(i % 7, 4)}")
        for i in range(200)
    ]
    result = remove_repeated_bytes(frame(spark, rows), batches=2, shard_bytes=1000)
    assert_matches_brute_force(result.collect(), rows, 50)


def test_levels_merge_like_a_binary_counter_across_sessions(spark, tmp_path):
    rows = generate_overlapping_rows(2, 60, 30)
    dup_ranges, levels = [], []
    for batch_id in range(5):
        index = SuffixIndex(frame(spark, rows), str(tmp_path), 10_000, shard_bytes=1000)
        dup_ranges += index.add(
            f"day {batch_id}", frame(spark, rows[batch_id::5])
        ).collect()
        levels.append(sorted(index.levels.levels()))

    assert levels == [[0], [0, 0], [0, 1], [0, 0, 1], [0, 2]]
    assert index.levels.settings["crowded"]
    expected = find_duplicate_positions(
        {doc_id: text.encode() for doc_id, text in rows}, 50
    )
    assert ranges_to_positions(dup_ranges, expected) == expected
    with pytest.raises(ValueError, match="already indexed"):
        index.add("day 3", frame(spark, rows[3::5]))


def test_empty_table(spark):
    assert remove_repeated_bytes(frame(spark, [])).collect() == []
