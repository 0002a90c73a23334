"""Tests for tokenization, token counting and sequence packing."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TOKENIZER_DIR,
    expected_texts_by_id,
    frame,
    generate_text,
)
from tests.support import create_isolated_session
from tests.test_executor_loss import with_nondeterministic_order, read_with_shuffle_loss
from wagemart.llm.packing import (
    TournamentTree,
    assemble_sequences,
    pack_documents,
    plan_sequences,
)
from wagemart.llm.token_counts import count_tokens
from wagemart.llm.tokenizer import DEFAULT_TOKENIZER, SharedTokenizer

REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / DEFAULT_TOKENIZER))

fragments = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "　",
        "᠎",
        "'s",
        "'",
        "word",
        "é",
        "12",
        "?!",
        "文",
        "🙂",
        "<|endoftext|>",
    ]
)


def reference_token_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer(spark):
    return SharedTokenizer(spark)


@settings(deadline=None, max_examples=400)
@given(st.lists(st.lists(fragments | st.text(max_size=3)).map("".join), min_size=1))
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, texts):
    ids, counts = tokenizer.encode(pa.array(texts))
    assert counts.tolist() == [len(reference_token_ids(text)) for text in texts]
    assert ids.tolist() == [
        token for text in texts for token in reference_token_ids(text)
    ]


def test_counts_tokens_for_every_row(spark):
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(
        map(tuple, count_tokens(frame(spark, EDGE_CASE_ROWS)).collect())
    ) == Counter(expected)


def test_cache_appends_only_distinct_misses_and_is_keyed_by_tokenizer(spark, tmp_path):
    def count_with_cache(texts, tokenizer_path=None):
        counts_df = count_tokens(
            frame(spark, enumerate(texts)), tokenizer_path, str(tmp_path)
        )
        counts = [row.n_tokens for row in sorted(counts_df.collect())]
        return counts, spark.read.parquet(str(tmp_path)).count()

    assert count_with_cache(["one two", "one two", None, ""]) == ([2, 2, 0, 0], 2)
    assert count_with_cache(["one two", "one two three"]) == ([2, 3], 3)
    assert count_with_cache(["one two three"]) == ([3], 3)

    model_path = str(TOKENIZER_DIR / "piece_bpe_32k.model")
    encode = SentencePieceProcessor(model_file=model_path).encode
    expected_counts = [len(ids) for ids in encode(["one two", "文🙂"])]
    assert count_with_cache(["one two", "文🙂"], model_path) == (expected_counts, 5)


def test_other_tokenizer_types_encode_whole_texts(spark):
    path = str(TOKENIZER_DIR / "word_bpe_49k.json")
    text = "Mixed  Case\n<|endoftext|> é"
    ids, _ = SharedTokenizer(spark, path).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


@given(st.lists(st.integers(1, 20)))
def test_tournament_tree_selects_first_fit_bin(sizes):
    tree = TournamentTree(len(sizes), 20)
    free_space = [20] * len(sizes)
    for size in sizes:
        expected_bin = next(i for i, free in enumerate(free_space) if free >= size)
        free_space[expected_bin] -= size
        assert tree.place(size) == expected_bin


@given(st.lists(st.integers(1, 50), min_size=1), st.sampled_from([0.0, 1.0]))
def test_plan_assigns_every_token_exactly_once(lengths, max_padding):
    sequences = plan_sequences(lengths, 16, max_padding)
    pieces = [piece for sequence in sequences for piece in sequence]
    positions = [
        (piece.document, piece.start + j)
        for piece in pieces
        for j in range(piece.length)
    ]
    assert sorted(positions) == [
        (i, j) for i, size in enumerate(lengths) for j in range(size)
    ]
    assert all(
        0 < sum(piece.length for piece in sequence) <= 16 for sequence in sequences
    )
    if max_padding:
        assert len(pieces) == sum(-(-size // 16) for size in lengths)
    else:
        assert len(sequences) == -(-sum(lengths) // 16)


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(i, generate_text(i, 7 * i)) for i in range(120)] + EDGE_CASE_ROWS
    pieces = pack_documents(frame(spark, rows), group_bytes=300_000)
    sequences = assemble_sequences(pieces, pad_id=7).collect()

    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.token_ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            pieces_by_doc[piece.doc_id][piece.start] = ids[piece.offset : offset]
        assert ids[offset:] == (
            [] if offset.bit_count() == 1 else [7] * (1024 - offset)
        )

    tokens_by_doc = {
        doc_id: [i for _, ids in sorted(doc_pieces.items()) for i in ids]
        for doc_id, doc_pieces in pieces_by_doc.items()
    }
    assert tokens_by_doc == {
        doc_id: reference_token_ids(text) + [0]
        for doc_id, text in expected_texts_by_id(rows).items()
    }
    assert sum(sequence.n_tokens for sequence in sequences) > 0.99 * 1024 * len(
        sequences
    )


def test_packing_does_not_depend_on_row_order(spark):
    rows = [(i, generate_text(i % 3, 100)) for i in range(40)]
    forward_df, reversed_df = (
        pack_documents(frame(spark, rows[::step], 2 + step)) for step in (1, -1)
    )
    assert sorted(forward_df.collect()) == sorted(reversed_df.collect())


def test_packing_recovers_from_shuffle_loss(spark):
    session = create_isolated_session(spark, {"spark.sql.adaptive.enabled": "false"})
    docs = frame(session, [(i, generate_text(i, 100)) for i in range(60)]).select(
        "doc_id", "text"
    )
    result = read_with_shuffle_loss(
        pack_documents(with_nondeterministic_order(docs), group_bytes=5000)
    )
    assert sorted(result) == sorted(pack_documents(docs, group_bytes=5000).collect())


def test_empty_table(spark):
    assert count_tokens(frame(spark, [])).collect() == []
    assert pack_documents(frame(spark, [])).collect() == []
