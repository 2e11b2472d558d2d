"""Tests for tokenization and sequence packing: lossless round trips and all packing limits."""

import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flockmart.llm import jobs, tokens
from flockmart.llm.packing import (
    PackingLimits,
    pack_best_fit,
    pack_pieces,
    build_sequences,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
BYTE_LEVEL_TOKENIZER_PATH = str(TOKENIZER_DIR / jobs.TOKENIZER_FILE)
TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\u00a0\u2003\u3000aBé'1.<漢😀",
    " ",
    " ",
    "the",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = (TOKENIZER_DIR / request.param).read_text(encoding="utf-8")
    return tokens.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_token_ids(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_tokenizer(encoders, texts):
    assert_same_token_ids(encoders, texts)


def test_word_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    for seed in range(4):
        assert_same_token_ids(
            encoders, [generate_text(seed, 2000), generate_text(seed, 100, "cc")]
        )


def test_best_fit_selects_sequence_by_remaining_capacity_or_dot_product():
    lengths = np.array([6, 7, 7, 3])
    sequence_ids, offsets = pack_best_fit(lengths, PackingLimits(tokens=10))
    assert sequence_ids.tolist() == [0, 1, 2, 1] and offsets.tolist() == [0, 0, 0, 7]
    assert pack_best_fit(lengths, PackingLimits(tokens=10, rule="dot"))[0].tolist() == [
        0,
        1,
        2,
        0,
    ]


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_respects_token_document_and_attention_limits(rule):
    lengths = -np.sort(-np.random.default_rng(0).geometric(0.05, 2000))
    sequence_ids, _ = pack_best_fit(
        lengths, PackingLimits(tokens=100, documents=6, attention_share=0.3, rule=rule)
    )
    has_multiple_pieces = np.bincount(sequence_ids) > 1
    max_usage = [
        np.bincount(sequence_ids, lengths**power)[has_multiple_pieces].max()
        for power in (0, 1, 2)
    ]
    assert max_usage[:2] == [6, 100] and 2900 < max_usage[2] <= 3000


def test_round_trips_edge_case_long_and_duplicate_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000),
        " a" * 63,
        " a" * 64,
        *(generate_text(n, n) for n in range(60)),
    ]
    docs = add_conflicting_columns(documents(spark, texts), "piece", "ids")
    pieces_df = tokens.tokenize_documents(
        docs.union(docs), BYTE_LEVEL_TOKENIZER_PATH, max_tokens=64
    )
    packed_df = pack_pieces(
        add_conflicting_columns(pieces_df, "offset", "sequence_id"),
        PackingLimits(tokens=64),
        pool_size=40,
    )
    sequences = build_sequences(packed_df).collect()
    tokens_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequences
    }

    restored = defaultdict(dict)
    lengths = defaultdict(list)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.piece):
        ids = tokens_by_sequence[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
        restored[piece.doc_id].update(enumerate(ids.tolist(), start=piece.start))
        lengths[piece.doc_id].append(piece.length)
    tokenizer = Tokenizer.from_file(BYTE_LEVEL_TOKENIZER_PATH)
    for doc_id, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert restored[doc_id] == dict(enumerate(expected))
        assert sum(lengths[doc_id]) == 2 * len(expected) and set(
            lengths[doc_id][2:]
        ) <= {64}
    assert max(map(len, tokens_by_sequence.values())) == 64
    assert sum(map(len, tokens_by_sequence.values())) == sum(map(sum, lengths.values()))


def test_handles_null_and_oversized_lengths_and_empty_input(spark):
    pieces_df = spark.createDataFrame([(None,), (30,), (4,), (6,)], "length long")
    assert (
        pack_pieces(pieces_df, PackingLimits(tokens=10))
        .select("sequence_id")
        .distinct()
        .count()
        == 2
    )
    assert jobs.tokenize_and_pack(documents(spark, [])).count() == 0


def test_job_achieves_high_packing_efficiency(spark, sample_folder):
    sequence_lengths = (
        jobs.packed_pieces(spark, sample_folder)
        .toPandas()
        .groupby("sequence_id")
        .length.sum()
    )
    assert sequence_lengths.max() <= 2048 and sequence_lengths.mean() > 0.99 * 2048
