"""Broadcast a pretrained tokenizer to the executors and apply it to whole Arrow columns."""

import hashlib
import json
import os
from collections.abc import Callable
from functools import partial
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from wagemart.llm.arrays import (
    binary_array,
    buffers,
    is_space,
    counts_to_offsets,
    iter_text_slices,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_MAX_CACHE_BYTES = 96 << 20
_BYTES_PER_ENTRY = 130
_WORDS_PER_PHRASE = 128
_BATCH_BYTES = 4 << 20

# The concatenated token ids of a batch of texts, and the token count of each text.
Encoded = tuple[np.ndarray, np.ndarray]


class SharedTokenizer:
    """A `tokenizers` (.json) or `sentencepiece` (.model) tokenizer, broadcast for use in tasks.

    `path` defaults to `DEFAULT_TOKENIZER` in the `TOKENIZER_DIR` directory. Texts are encoded with
    the library's defaults, but without added special tokens, truncation or padding. `version` is a
    hash of the file content and the library version.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        if file.suffix not in _LIBRARIES:
            raise ValueError(f"{file} is not one of {', '.join(_LIBRARIES)}")
        library = _LIBRARIES[file.suffix]
        content = file.read_bytes()
        self.version = hashlib.sha256(version(library).encode() + content).hexdigest()[
            :32
        ]
        self._shared = spark.sparkContext.broadcast(
            {"library": library, "content": content}
        )

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode a column of texts, which must be non-empty and contain no nulls."""
        # Python workers reuse broadcast values across tasks, so cache the loaded encoder there.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = _load_encoder(state["library"], state["content"])
        slices = iter_text_slices(texts, _BATCH_BYTES)
        ids, counts = zip(
            *(state["encoder"](texts[text_slice]) for text_slice in slices)
        )
        return np.concatenate(ids), np.concatenate(counts)


def _load_encoder(library: str, content: bytes) -> Callable[[pa.Array], Encoded]:
    if library == "sentencepiece":
        from sentencepiece import SentencePieceProcessor

        return _make_batch_encoder(SentencePieceProcessor(model_proto=content).encode)

    from tokenizers import Tokenizer

    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _supports_word_level_encoding(json.loads(content)):
        return _CachedWordEncoder(tokenizer)
    return _make_batch_encoder(partial(_encode_with_tokenizer, tokenizer))


def _make_batch_encoder(
    encode: Callable[[str], list[int]],
) -> Callable[[pa.Array], Encoded]:
    def encode_batch(texts: pa.Array) -> Encoded:
        ids = [encode(text) for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), np.fromiter(
            map(len, ids), np.int64
        )

    return encode_batch


def _supports_word_level_encoding(config: dict) -> bool:
    """Check for plain byte-level BPE, where no token spans a word and its trailing whitespace."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not config.get("normalizer")
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in config.get("added_tokens", [])
        )
    )


class _CachedWordEncoder:
    """Caches token ids by word on each worker and calls the tokenizer only on cache misses.

    The output is identical to the tokenizer's. A word includes its leading whitespace.
    """

    def __init__(self, tokenizer):
        self._tokenizer = tokenizer
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

        # Lookup table of the last two UTF-8 bytes of each non-ASCII space; the highest is U+3000.
        self._ends_wide_space = np.zeros((256, 256), bool)
        for space in ["\u180e", *filter(str.isspace, map(chr, range(0x80, 0x3001)))]:
            self._ends_wide_space[tuple(space.encode()[-2:])] = True

    def __call__(self, texts: pa.Array) -> Encoded:
        data, offsets = buffers(texts)
        is_boundary = self._word_ends(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = buffers(self._ids_of(words.dictionary).take(words.indices))
        counts = (
            np.diff(id_offsets[np.searchsorted(word_offsets, offsets)])
            // ID_TYPE.itemsize
        )
        return ids.view(ID_TYPE), counts

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the positions where ASCII whitespace follows non-whitespace."""
        space_mask = is_space(data)
        ends = np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1
        is_word_end = np.zeros(len(data) + 1, bool)
        is_word_end[ends] = ~self._ends_wide_space[data[ends - 2], data[ends - 1]]
        return is_word_end

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        ids = pa.array(list(map(self._known.get, _to_bytes_list(words))), pa.binary())
        new_words = words.filter(ids.is_null())
        new_ids = self._encode(new_words)
        self._known.update(zip(_to_bytes_list(new_words), _to_bytes_list(new_ids)))
        self._known_bytes += (
            new_words.nbytes + new_ids.nbytes + _BYTES_PER_ENTRY * len(new_words)
        )
        return pc.replace_with_mask(ids, ids.is_null(), new_ids)

    def _encode(self, words: pa.Array) -> pa.Array:
        """Encode words as phrases for speed, then split the token ids per word by byte offset."""
        data, offsets = buffers(words)
        is_phrase_start = ~self._word_ends(data)[offsets]
        is_phrase_start[::_WORDS_PER_PHRASE] = True
        phrases = binary_array(data, offsets[is_phrase_start]).cast(pa.string())
        ids, _ = _make_batch_encoder(partial(_encode_with_tokenizer, self._tokenizer))(
            phrases
        )
        token_offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), offsets
        )
        return binary_array(ids.view(np.uint8), token_offsets * ID_TYPE.itemsize)


def _encode_with_tokenizer(tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _to_bytes_list(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()
