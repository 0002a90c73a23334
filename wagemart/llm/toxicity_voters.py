"""Weak supervision signals for toxicity: curated or mined lexicons, and regex patterns.

Mined lexicons come from labelled texts. A term is a lowercase word or a prefix followed by `*`.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wagemart.llm.arrays import binary_array, extract_normalized_words

# Common abusive terms in English. The mined lexicons cover other languages and jargon.
SEED_LEXICONS = {
    "insults": (
        "clown coward cretin dumb dumbass fool idiot idiotic idiots imbecile jerk loser losers "
        "moron moronic morons stupid"
    ).split(),
    "contempt": (
        "degenerate despicable disgusting filth garbage pathetic repulsive scum scumbag subhuman "
        "trash vermin vile worthless"
    ).split(),
    "profanity": (
        "asshole bastard bitch bullshit crap dickhead fuck* piss prick shit* wanker"
    ).split(),
}

# RE2 patterns for hostile phrasing.
PATTERNS = {
    "name calling": r"(?i)\byou(?: are|'re)? (?:\w+ ){0,2}(?:idiot|moron|loser|stupid|dumb|ugly)",
    "threat": r"(?i)\b(?:kill yourself|go die|i(?: will|'ll) (?:kill|hurt|beat) you)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|screw you|i hate you|nobody likes you)\b",
    "masked swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)",
}

# Stem length for each term type; 0 means whole words.
STEM_LENGTHS = (0, 4, 5, 6)

_WORDS_PER_DENSE_HIT = 400


class TermCounts(NamedTuple):
    """Sparse document-term count matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, terms: np.ndarray) -> "TermCounts":
        packed_keys, counts = np.unique((rows << 32) | terms, return_counts=True)
        return cls(packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts)


class Terms:
    """Words and stems extracted from a batch of texts."""

    def __init__(self, texts: pa.Array):
        words = extract_normalized_words(texts)
        self.rows = words.rows()
        self.n_words = np.diff(words.bounds)
        offsets = np.append(
            np.stack([words.starts, words.ends], axis=1).ravel(), len(words.data)
        )
        tokens = binary_array(words.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )
        self._words = tokens.dictionary_encode()

    def by_kind(self) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield, per term type, each distinct word's term and each token's dictionary index."""
        words = self._words.dictionary.cast(pa.string())
        indices = self._words.indices.to_numpy()
        word_lengths = pc.utf8_length(words)
        yield words, indices
        for size in STEM_LENGTHS[1:]:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, size), "*", ""
            )
            yield pc.if_else(pc.less(word_lengths, size), None, stems), indices

    def count(self, vocabulary: pa.Array) -> TermCounts:
        """Count the occurrences of each vocabulary term in each text."""
        rows, matched_ids = [], []
        for terms, indices in self.by_kind():
            term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[indices]
            hits = np.flatnonzero(term_ids >= 0)
            rows.append(self.rows[hits])
            matched_ids.append(term_ids[hits])
        return TermCounts.of(np.concatenate(rows), np.concatenate(matched_ids))

    def vocabulary(self) -> pa.Array:
        return pa.concat_arrays(
            [terms.drop_null().unique() for terms, _ in self.by_kind()]
        )


def get_stem_length(term: str) -> int:
    return len(term) - 1 if term.endswith("*") else 0


class Voters:
    """Labelling functions: two per lexicon (any match, high match density) and one per pattern.

    `vocabulary` contains the lexicon terms plus `other_terms`, which are counted but do not vote.
    """

    def __init__(
        self, lexicons: Mapping[str, Sequence[str]], other_terms: Sequence[str] = ()
    ):
        self.lexicons = dict(lexicons)
        lexicon_voters = [
            f"{mode} {name}" for mode in ("any", "dense") for name in lexicons
        ]
        self.names = [*lexicon_voters, *PATTERNS]
        self.vocabulary = pa.array(
            sorted(set(other_terms).union(*lexicons.values())), pa.string()
        )
        self._members = [
            pc.is_in(self.vocabulary, pa.array(terms, pa.string())).to_numpy(
                zero_copy_only=False
            )
            for terms in lexicons.values()
        ]

    def examine(self, texts: pa.Array) -> tuple[np.ndarray, TermCounts]:
        """Return each text's votes (1 = toxic, 0 = abstain) and vocabulary term counts."""
        terms = Terms(texts)
        matches = terms.count(self.vocabulary)
        hit_counts = [
            np.bincount(
                matches.rows, matches.counts * lexicon_mask[matches.terms], len(texts)
            )
            for lexicon_mask in self._members
        ]
        dense_threshold = np.maximum(2, terms.n_words / _WORDS_PER_DENSE_HIT)
        votes = [
            count >= threshold
            for threshold in (1, dense_threshold)
            for count in hit_counts
        ]
        return (
            np.stack([*votes, *_compute_pattern_votes(texts)], axis=1).astype(np.int64),
            matches,
        )


def _compute_pattern_votes(texts: pa.Array) -> np.ndarray:
    """Return votes per pattern, prefiltering with one combined regex as most texts match none."""
    votes = np.zeros((len(PATTERNS), len(texts)), bool)
    any_pattern = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, any_pattern)).to_numpy()
    for voter, pattern in enumerate(PATTERNS.values()):
        votes[voter, rows] = pc.match_substring_regex(
            texts.take(rows), pattern
        ).to_pylist()
    return votes
