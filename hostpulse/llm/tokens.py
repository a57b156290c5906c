"""Batch text tokenization that encodes each distinct word only once."""

from __future__ import annotations

import os
import re
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hostpulse.llm.arrays import to_binary_array, byte_view, to_bytes_list

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Punctuation split from the preceding letter, so a word is not re-tokenized for each trailing character.
_PUNCTUATION = ".,;:!?#$%&*"
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_BYTES = 48
_WORDS_PER_CALL = 1_024


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a ``tokenizers`` file, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("pass the path of a tokenizer file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Return True if no token can span a boundary found by :func:`_word_ends`."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            not token.rstrip and not re.search(rf"[\s{_PUNCTUATION}]", token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries in UTF-8 data.

    A boundary is a space or line feed after a visible character, or punctuation after an ASCII letter.
    """
    # There is no whitespace from U+00C0 to U+0FFF or from U+3001 to U+FFFF.
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_visible[2:] |= (data[:-2] == 0xE0) | (
        (data[:-2] >= 0xE3) & (data[:-2] <= 0xEF) & (data[2:] != 0x80)
    )
    whitespace_offsets = (
        np.flatnonzero(is_visible[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))) + 1
    )
    candidate_offsets = np.flatnonzero((data[1:] > 0x20) & (data[1:] < 0x40)) + 1
    prev_lower = data[candidate_offsets - 1] | 0x20
    is_punct = (
        np.isin(data[candidate_offsets], list(_PUNCTUATION.encode()))
        & (prev_lower >= ord("a"))
        & (prev_lower <= ord("z"))
    )
    return np.concatenate([whitespace_offsets, candidate_offsets[is_punct]])


def _encode_words(
    tokenizer: Tokenizer, words: list[bytes], cache: dict[bytes, bytes]
) -> list[bytes]:
    if len(cache) > _MAX_CACHED_WORDS:
        # Evict the newest entries, since the words seen first tend to be the most frequent.
        for word in list(islice(cache, _MAX_CACHED_WORDS * 3 // 4, None)):
            del cache[word]
    encoded = list(map(cache.get, words))
    cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
    for start in range(0, len(cache_misses), _WORDS_PER_CALL):
        indices = cache_misses[start : start + _WORDS_PER_CALL]
        result = tokenizer.encode(
            [words[i].decode() for i in indices],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        offsets = (
            np.searchsorted(result.word_ids, np.arange(len(indices) + 1))
            * ID_TYPE.itemsize
        )
        for index, ids in zip(
            indices,
            to_bytes_list(to_binary_array(np.array(result.ids, ID_TYPE), offsets)),
            strict=True,
        ):
            encoded[index] = ids
            if len(words[index]) <= _MAX_CACHED_WORD_BYTES:
                cache[words[index]] = ids
    return encoded


def encode_texts(
    tokenizer: Tokenizer, texts: pa.Array, cache: dict[bytes, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of ``texts`` and the offsets that delimit each text.

    The ids match the tokenizer's own output. ``cache`` holds a bounded number of encoded words across calls.
    Texts are encoded whole if tokens may span word boundaries.
    """
    data, text_offsets = byte_view(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    if _supports_per_word_encoding(tokenizer):
        is_boundary[_word_ends(data)] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = to_binary_array(data, word_offsets).dictionary_encode()
    encoded = pa.array(
        _encode_words(tokenizer, to_bytes_list(words.dictionary), cache),
        pa.large_binary(),
    )
    ids, id_offsets = byte_view(encoded.take(words.indices))
    return (
        ids.view(ID_TYPE),
        id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
    )
