"""Tests that word and shingle hashes match if and only if the words do, and that batching preserves all rows."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelgraph.llm import batches, words
from tests.helpers import assert_same_rows
from tests.llm.corpus import plain_words

texts_strategy = st.lists(
    st.none() | st.text("aAé \t\n\0", max_size=60), min_size=1, max_size=6
)


@settings(deadline=None)
@given(texts_strategy, st.integers(1, 5))
def test_shingle_hashes_match_iff_words_match(texts, width):
    hashes, bounds = words.shingles(
        words.split_words(pa.array(["left out", *texts], pa.string())[1:]), width
    )
    expected = [
        [
            tuple(doc_words[start : start + width])
            for start in range(max(len(doc_words) - width + 1, min(len(doc_words), 1)))
        ]
        for doc_words in map(plain_words, texts)
    ]
    assert np.diff(bounds).tolist() == list(map(len, expected))
    all_shingles = [shingle for doc_shingles in expected for shingle in doc_shingles]
    assert (
        len(set(zip(all_shingles, hashes.tolist())))
        == len(set(all_shingles))
        == len(set(hashes.tolist()))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * offset + "y" + "x" * (99 - offset) for offset in range(100)]
    assert len(set(words.split_words(pa.array(variants)).hashes.tolist())) == 100


def test_split_batches_are_size_bounded_and_preserve_rows():
    batch = pa.record_batch({"text": ["a" * 30, None, "b" * 500, "", *["c" * 40] * 9]})
    chunks = list(batches.split_batches_by_bytes([batch, batch[:0]], limit=100))
    assert pa.concat_batches(chunks) == batch
    assert all(
        len("".join(filter(None, chunk["text"][:-1].to_pylist()))) < 100
        for chunk in chunks
    )


def test_groups_are_not_split_across_arrow_batches(spark):
    def count_by_key(batch):
        return pa.record_batch(
            list(np.unique(batch["key"], return_counts=True)), ["key", "n"]
        )

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    keys_df = session.range(400).selectExpr("CAST(sqrt(id) AS BIGINT) AS key")
    result_df = batches.map_sorted_groups(
        keys_df, "key", count_by_key, "key bigint, n bigint"
    )
    assert_same_rows(result_df, [(key, 2 * key + 1) for key in range(20)])


def test_arrays_are_summed_over_tasks_and_chunks(spark):
    def accumulate_counts(acc, batch):
        np.add.at(acc, batch["id"].to_numpy() % len(acc), 1)

    assert (
        batches.sum_over_tasks(spark.range(60_000), accumulate_counts, 20_000, np.int64)
        == 3
    ).all()
    assert not batches.sum_over_tasks(spark.range(0), accumulate_counts, 5).any()
