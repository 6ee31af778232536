"""Tests for lossless round trips and corruption detection in the entropy coder and token store."""

import shutil
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from reelgraph.llm import jobs, rans
from reelgraph.llm.rans import CorruptDataError, FrequencyTable
from reelgraph.llm.token_store import (
    Block,
    read_blocks,
    read_token_store,
    write_token_store,
)
from reelgraph.llm.tokenizer import encode_documents, resolve_tokenizer_path
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    query_corpus,
    create_documents_df,
    make_edge_case_rows,
    generate_words,
    with_clashing_columns,
)


def build_token_store(spark, rows, path):
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    write_token_store(
        docs_df,
        resolve_tokenizer_path(jobs.BYTE_TOKENIZER),
        2,
        str(path),
        block_tokens=1_000,
    )


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    rows = [
        *make_edge_case_rows(),
        *[(doc_id, generate_words(doc_id, 40)) for doc_id in range(100, 300)],
        *[(77, "copy")] * 150,
    ]
    build_token_store(spark, rows, path := tmp_path_factory.mktemp("tokens") / "store")
    return (
        collect_rows(
            encode_documents(
                create_documents_df(spark, rows),
                resolve_tokenizer_path(jobs.BYTE_TOKENIZER),
                end_id=2,
            )
        ),
        path,
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 70_000), max_size=40), st.sampled_from([1, 37, 300]))
def test_rans_round_trip(values, n_repeats):
    ids = np.array(values * n_repeats, np.int64)
    table = FrequencyTable.from_counts(np.bincount(ids, minlength=1))
    assert np.array_equal(rans.decode(*rans.encode(ids, table), len(ids), table), ids)


def test_encoded_size_is_close_to_entropy():
    ids = np.random.default_rng(1).zipf(1.2, 500_000) % 50_000
    counts = np.bincount(ids)
    states, words = rans.encode(ids, FrequencyTable.from_counts(counts))
    assert len(states) > 900
    assert (
        8 * (states.nbytes + words.nbytes)
        < 1.03 * -np.log2(counts[ids] / len(ids)).sum()
    )


def test_read_blocks_detects_bit_flips_truncation_and_wrong_frequency_table():
    ids = np.arange(60) % 7
    table, wrong_table = (
        FrequencyTable.from_counts(np.bincount(sample_ids))
        for sample_ids in (ids, ids[:9])
    )
    frame = Block(
        np.array([4, 5]), np.array([20, 40]), *rans.encode(ids, table)
    ).to_bytes(table)
    assert len(list(read_blocks(frame * 2, table, "file"))) == 2
    # Deliberately corrupted copies.
    flipped = [
        frame[:offset] + bytes([frame[offset] ^ 1]) + frame[offset + 1 :]
        for offset in range(len(frame))
    ]
    truncated = [frame[:offset] for offset in range(1, len(frame))]
    for content, decode_table in [
        (frame, wrong_table),
        *((content, table) for content in flipped + truncated),
    ]:
        with pytest.raises(CorruptDataError):
            list(read_blocks(content, decode_table, "file"))


def test_edge_case_rows_round_trip_in_id_order_across_files(spark, stored):
    rows, path = stored
    actual = sorted(
        read_token_store(spark, str(path)).collect(), key=lambda row: row.start
    )
    assert len(list(path.glob("blocks/part-*"))) > 10
    assert Counter((row.doc_id, row.ids) for row in actual) == Counter(
        row for row in rows if row[0] is not None
    )
    assert [row.doc_id for row in actual] == sorted(row.doc_id for row in actual)
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        [len(row.ids) // 4 for row in actual]
    ).tolist()


@pytest.mark.parametrize(
    ("n_bytes", "complaint"), [(None, "is missing"), (-3, "is damaged")]
)
def test_reading_missing_or_truncated_file_raises(
    spark, stored, tmp_path, n_bytes, complaint
):
    largest_file = max(
        stored[1].glob("blocks/part-*"), key=lambda file: file.stat().st_size
    )
    store_copy = shutil.copytree(
        stored[1],
        tmp_path / "store",
        ignore=shutil.ignore_patterns("*.crc", largest_file.name),
    )
    if n_bytes:
        (store_copy / "blocks" / largest_file.name).write_bytes(
            largest_file.read_bytes()[:n_bytes]
        )
    with pytest.raises(Exception, match=complaint):
        read_token_store(spark, str(store_copy)).collect()


def test_empty_store_is_readable_and_not_overwritten(spark, tmp_path):
    build_token_store(spark, [], tmp_path)
    with pytest.raises(AnalysisException, match="already exists"):
        build_token_store(spark, ["more"], tmp_path)
    assert collect_rows(read_token_store(spark, str(tmp_path))) == []


def test_stored_token_ids_job_matches_reference_tokenizer(spark, small_dir):
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
    )
    expected = []
    start = 0
    for doc_id, text in query_corpus(
        small_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ):
        ids = np.array(
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(jobs.stored_token_ids(spark, small_dir), expected)
