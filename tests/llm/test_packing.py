"""Tests for tokenization and packing, checked against the tokenizer and sequential shortest-pack-first packing."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hostpulse.llm.packing import assemble_sequences, pack_documents, plan_packs
from hostpulse.llm.tokens import encode_texts, load_tokenizer
from hostpulse.operators.joins import BROADCAST_BYTES_SETTING
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    deterministic_settings,
)
from tests.support import settings

FRAGMENTS = [
    *"a Z é ß 7 . ! - ' 's 漢 😀 <|endoftext|> word".split(),
    *" \n\t\r\x1c\x85\xa0 　",
    "  ",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
@deterministic_settings
def test_per_word_encoding_matches_tokenizer(tokenizer, texts):
    ids, offsets = encode_texts(tokenizer, pa.array(texts), {})
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encode_text(tokenizer, text) for text in texts
    ]


def laid_out(histogram, capacity, max_padding):
    """Check that the packing plan places each token once with no gaps, and return the sorted sequence lengths."""
    seq_lengths, tokens_packed = Counter(), Counter()
    for step in plan_packs(histogram, capacity, max_padding):
        for n in range(step.pieces):
            assert seq_lengths[step.first_sequence + n] == step.offset
            assert tokens_packed[step.length, step.first_rank + n] == step.skipped
            seq_lengths[step.first_sequence + n] += step.taken
            tokens_packed[step.length, step.first_rank + n] += step.taken
    assert tokens_packed == {
        (length, rank): length
        for length, count in histogram.items()
        for rank in range(count)
    }
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values(), default=0) <= capacity
    )
    return sorted(seq_lengths.values())


@given(
    histogram=st.dictionaries(st.integers(1, 32), st.integers(1, 40)),
    padding=st.sampled_from([0, 0.02, 0.6]),
)
@deterministic_settings
def test_plan_respects_max_padding(histogram, padding):
    seq_lengths = laid_out(histogram, 32, padding)
    assert 32 * len(seq_lengths) - sum(seq_lengths) <= max(
        31, padding * 32 * len(seq_lengths)
    )


def test_plan_assigns_longest_pieces_to_shortest_pack_first():
    assert laid_out({7: 1, 6: 1, 3: 1, 2: 1}, 10, 0.9) == [9, 9]
    assert laid_out({6: 5}, 10, 0.9) == [6] * 5
    assert laid_out({6: 5}, 10, 0) == [10] * 3


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**6, 10**10) for length in range(1, 1025)}
    assert len(list(plan_packs(histogram, 1024, 0.002))) < 50_000


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 400])
def test_every_token_is_packed_exactly_once(spark, tokenizer, broadcast_bytes):
    rows = (
        make_edge_case_rows()
        + [(n, generate_text(n, 5 + n * 7 % 400)) for n in range(150)]
        + [(n, "tie") for n in range(150, 220)]
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        packed_df = pack_documents(documents(spark, rows), capacity=256)
    pieces = packed_df.collect()
    actual = Counter()
    expected = Counter()
    sequences = defaultdict(list)
    for doc_id, text in rows:
        ids = [*encode_text(tokenizer, text), 0]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (len(ids), piece.offset) == (
            piece.length,
            len(sequences[piece.sequence_id]),
        )
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
        sequences[piece.sequence_id] += ids
    assert actual == expected and sorted(sequences) == list(range(len(sequences)))
    assert expected.total() / (256 * len(sequences)) > 0.995
    assembled = {
        row.sequence_id: row.input_ids
        for row in assemble_sequences(packed_df, 256, padding_id=-1).collect()
    }
    assert assembled == {
        sequence_id: ids + [-1] * (256 - len(ids))
        for sequence_id, ids in sequences.items()
    }


def test_empty_input_produces_no_pieces(spark):
    assert pack_documents(documents(spark, [])).collect() == []
