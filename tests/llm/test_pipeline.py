"""Tests that each corpus pipeline stage removes only the documents it targets. All texts are synthetic."""

import pytest

import corpus_pipeline
from reelgraph.llm.tables import read_corpus_table
from tests.helpers import collect_rows
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_words,
    with_clashing_columns,
    write_corpus,
)


def write_synthetic_corpus(output_dir):
    passage = generate_words("passage", 60)
    benchmark_item = generate_words("item", 20)
    texts = {
        doc_id: generate_words(doc_id, 120) + ["idiot", "loser", "scum"] * (doc_id < 20)
        for doc_id in range(100)
    }
    texts |= {
        100: texts[30],
        101: apply_random_edits(texts[31], 1, 0),
        102: [*texts[5][:100], "idiot", "idiot", "scum"],
    }
    texts |= {
        103: generate_words(103, 90) + passage,
        104: passage + generate_words(104, 90),
        105: passage,
        106: generate_words(106, 200) + benchmark_item,
    }
    rows = [
        (doc_id, " ".join(words), "en", "web", len(" ".join(words)))
        for doc_id, words in texts.items()
    ]
    labels = [(doc_id, 1, int(doc_id < 20)) for doc_id in range(5, 90)]
    return write_corpus(
        output_dir,
        documents=rows,
        labels=labels,
        benchmark=[(0, " ".join(benchmark_item))],
    )


def test_stages_remove_expected_documents_and_rerun_resumes(
    spark, tmp_path, monkeypatch
):
    data_dir = write_synthetic_corpus(tmp_path)
    pieces = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()
    removed_by_stage = {
        "toxicity": {*range(20), 102},
        "near_duplicates": {100, 101},
        "substring_dedup": {105},
    }
    expected_ids = set(range(107))
    for stage_name, removed_ids in (
        removed_by_stage | {"decontamination": {106}}
    ).items():
        docs_df, expected_ids = (
            spark.read.parquet(f"{tmp_path}/out/{stage_name}"),
            expected_ids - removed_ids,
        )
        assert docs_df.dtypes == read_corpus_table(spark, data_dir, "documents").dtypes
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(expected_ids)
    deduplicated_text = " ".join(generate_words(104, 90))
    assert collect_rows(docs_df.filter("doc_id = 104")) == [
        (104, deduplicated_text, "en", "web", len(deduplicated_text))
    ]
    assert {piece.doc_id for piece in pieces} == expected_ids

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(stage_name, pytest.fail) for stage_name, _ in corpus_pipeline.STAGES],
    )
    assert corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").count() == len(
        pieces
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_clashing_columns(spark, tmp_path, name):
    docs_df = with_clashing_columns(
        create_documents_df(spark, make_edge_case_rows())
    ).selectExpr("*", "'mine' AS removed_words", "'mine' AS `a.b`")
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, write_corpus(tmp_path)
    )
    if name == "packing":
        assert result_df.filter("start = 0").count() == len(make_edge_case_rows())
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert set(collect_rows(result_df)) == set(collect_rows(docs_df))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert collect_rows(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []
