"""Tests for token IDs, token counts and sequence packing, using the tokenizers library as the reference."""

import json
import math
import random
import statistics
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from reelgraph.llm import jobs, packing, tokenizer
from reelgraph.llm.packing import (
    CostModel,
    assemble_sequences,
    pack_balanced_sequences,
    pack_documents,
)
from reelgraph.llm.token_counts import count_tokens, find_whole_tokens
from reelgraph.llm.tokenizer import ID_TYPE, CachingEncoder, resolve_tokenizer_path
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    query_corpus,
    create_documents_df,
    make_edge_case_rows,
    generate_words,
    with_clashing_columns,
)

TOKENIZER_NAMES = [jobs.BYTE_TOKENIZER, jobs.WORD_TOKENIZER]
TEXT_FRAGMENTS = [
    *"ab Z9 \n\r\t.,'<|>é×  \u0085᠎̸́\x0b\x1cΣİ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@cache
def encoder(name):
    return CachingEncoder(Path(resolve_tokenizer_path(name)).read_text())


def get_reference_token_ids(name, text):
    return encoder(name).tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_encoding_matches_reference(caching_encoder, texts):
    ids, bounds = caching_encoder.encode(pa.array(texts, pa.string()), end_id=2)
    expected = [
        [*caching_encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


def assert_valid_packing(pieces, capacity):
    """Assert that sequences have no gaps and fit within the capacity, and return their lengths."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_text_splitting_preserves_token_ids(name, texts):
    assert_encoding_matches_reference(encoder(name), texts)


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_encodes_unicode_characters_adjacent_to_letters_and_spaces(name):
    assert_encoding_matches_reference(
        encoder(name), [f"{c} a{c}b {c}  x{c}.\n{c}" for c in map(chr, range(0x3100))]
    )


def test_small_cache_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHE_SLOTS", 8)
    monkeypatch.setattr(tokenizer, "CACHE_BYTES", 2_000)
    small_cache_encoder = CachingEncoder(
        Path(resolve_tokenizer_path(TOKENIZER_NAMES[0])).read_text()
    )
    for seed in (0, 0, 1, 2, 0):
        assert_encoding_matches_reference(
            small_cache_encoder, [" ".join(generate_words(seed, 40))]
        )


def test_unsupported_pre_tokenizer_falls_back_to_unsplit_text():
    config = json.loads(Path(resolve_tokenizer_path(TOKENIZER_NAMES[0])).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert_encoding_matches_reference(
        CachingEncoder(json.dumps(config)), EDGE_CASE_TEXTS
    )


def test_whole_tokens_exclude_entries_unreachable_by_bpe_merges():
    vocabulary = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4, "abc": 5}
    bpe_tokenizer = Tokenizer(
        models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")])
    )
    assert find_whole_tokens(bpe_tokenizer) == ["a", "b", "c", "bc", "ab"]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_count_tokens_handles_edge_case_rows_and_clashing_columns(spark, name):
    rows = [
        *make_edge_case_rows(),
        (70, "the cat and the dog"),
        (71, "the cat and the dog sleep"),
    ]
    result_df = count_tokens(
        with_clashing_columns(create_documents_df(spark, rows)),
        resolve_tokenizer_path(name),
        limit=5,
    )
    sizes = [
        (doc_id, len((text or "").encode()), len(get_reference_token_ids(name, text)))
        for doc_id, text in rows
    ]
    expected = [(*row, row[2] > 5, "mine") for row in sizes]
    assert_same_rows(
        result_df.select("doc_id", "n_bytes", "n_tokens", "over_limit", "score"),
        expected,
    )
    assert result_df.filter("doc_id = 70").first()["n_whole_tokens"] == 5


def test_token_counts_job_matches_reference(spark, small_dir):
    texts = query_corpus(small_dir, "SELECT doc_id, text FROM documents")
    sizes = [
        (
            doc_id,
            len(text.encode()),
            len(get_reference_token_ids(TOKENIZER_NAMES[0], text)),
        )
        for doc_id, text in texts
    ]
    result_df = jobs.document_token_counts(spark, small_dir).drop("n_whole_tokens")
    assert_same_rows(result_df, [(*row, row[2] > 1024) for row in sizes])


@settings(deadline=None)
@given(st.lists(st.integers(0, 50), max_size=30), st.integers(1, 20))
def test_balanced_packing_places_each_token_once_in_fewest_sequences(lengths, capacity):
    placements = pack_balanced_sequences(lengths, CostModel(capacity, 10))
    tokens_placed = Counter()
    sequence_lengths = Counter()
    for document, start, length, sequence, offset in placements:
        assert (start, offset) == (
            tokens_placed[document],
            sequence_lengths[sequence],
        ) and 0 < length <= capacity - offset
        tokens_placed[document] += length
        sequence_lengths[sequence] += length
    assert [tokens_placed[document] for document in range(len(lengths))] == lengths
    assert len(sequence_lengths) == math.ceil(sum(lengths) / capacity)


def test_packing_prefers_lowest_cost_sequence_with_capacity_over_shortest():
    # With [7] and [4, 4] packed, the second sequence is longer but costs less, so it gets the 2; the 1 then fits only in the first.
    placements = sorted(
        pack_balanced_sequences(
            [7, 4, 4, 2, 1], CostModel(capacity=10, parity_length=1)
        )
    )
    assert [placement.sequence for placement in placements] == [0, 1, 1, 1, 0]


def test_balanced_packing_has_less_cost_skew_than_sequential_packing():
    rng, model = random.Random(5), CostModel()
    lengths = [min(int(rng.lognormvariate(5.5, 0.8)) + 1, 1_500) for _ in range(3_000)]
    balanced_costs, sequential_costs, n_tokens = Counter(), Counter(), 0
    for placement in pack_balanced_sequences(lengths, model):
        balanced_costs[placement.sequence] += model.cost(placement.length)
    for length in lengths:
        head_length = min(length, model.capacity - n_tokens % model.capacity)
        sequential_costs[n_tokens // model.capacity] += model.cost(head_length)
        sequential_costs[n_tokens // model.capacity + 1] += model.cost(
            length - head_length
        )
        n_tokens += length
    full_sequence_costs = [
        sequential_costs[sequence] for sequence in range(n_tokens // model.capacity)
    ]
    assert statistics.stdev(balanced_costs.values()) < 0.7 * statistics.stdev(
        full_sequence_costs
    )
    assert max(balanced_costs.values()) < max(full_sequence_costs)


def test_edge_case_rows_pack_losslessly_into_padded_sequences(spark):
    model = CostModel(capacity=100)
    docs_df = with_clashing_columns(create_documents_df(spark, make_edge_case_rows()))
    packed_df = pack_documents(
        docs_df,
        resolve_tokenizer_path(TOKENIZER_NAMES[1]),
        2,
        model,
        pool_bytes=200_000,
    ).cache()
    pieces = packed_df.collect()
    tokens = Counter(
        (p.doc_id, *token)
        for p in pieces
        for token in enumerate(np.frombuffer(p.ids, ID_TYPE), p.start)
    )
    encoded = [
        (doc_id, [*get_reference_token_ids(TOKENIZER_NAMES[1], text), 2])
        for doc_id, text in make_edge_case_rows()
    ]
    assert tokens == Counter(
        (doc_id, *token) for doc_id, ids in encoded for token in enumerate(ids)
    )
    assert_valid_packing(pieces, 100)

    ids_by_sequence = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        ids_by_sequence[piece.sequence_id] += piece.ids
    for sequence in assemble_sequences(packed_df, pad_id=7, model=model).collect():
        n_tokens = sum(sequence.lengths)
        padding = [] if n_tokens.bit_count() == 1 else [7] * (100 - n_tokens)
        assert (
            sequence.ids
            == ids_by_sequence.pop(sequence.sequence_id)
            + np.array(padding, ID_TYPE).tobytes()
        )
    assert not ids_by_sequence


def test_heavily_duplicated_row_is_packed_in_bounded_batches(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_ROWS_PER_ID", 50)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    docs_df = create_documents_df(session, [(1, "the same words again")] * 900)
    pieces = pack_documents(
        docs_df,
        resolve_tokenizer_path(TOKENIZER_NAMES[1]),
        2,
        CostModel(capacity=16),
        pool_bytes=1_000,
    ).collect()
    assert sum(assert_valid_packing(pieces, 16)) == 900 * 5


def test_packing_job_covers_all_tokens_in_fewest_sequences(spark, small_dir):
    texts = query_corpus(small_dir, "SELECT doc_id, text FROM documents")
    ids_by_doc = {
        doc_id: np.array([*get_reference_token_ids(TOKENIZER_NAMES[1], text), 2], "<u4")
        for doc_id, text in texts
    }
    pieces = sorted(jobs.packed_pieces(spark, small_dir).collect())
    tokens_placed = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        token_ids = ids_by_doc[doc_id]
        assert (start, checksum, doc_tokens) == (
            tokens_placed[doc_id],
            zlib.crc32(token_ids[start : start + length]),
            len(token_ids),
        )
        tokens_placed[doc_id] += length
    assert tokens_placed == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert len(assert_valid_packing(pieces, 4096)) == math.ceil(
        tokens_placed.total() / 4096
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            count_tokens(
                create_documents_df(spark, []),
                resolve_tokenizer_path(TOKENIZER_NAMES[0]),
                limit=5,
            )
        )
        == []
    )
    assert (
        collect_rows(
            pack_documents(
                create_documents_df(spark, []),
                resolve_tokenizer_path(TOKENIZER_NAMES[1]),
                2,
            )
        )
        == []
    )
