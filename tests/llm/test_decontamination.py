"""Tests for benchmark decontamination, verified against brute-force containment."""

import random
from fractions import Fraction

import pytest
import regex

from reelgraph.llm import decontamination, jobs, jobs_sql
from reelgraph.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    session_with_task_rows,
)
from tests.llm.corpus import (
    query_corpus,
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_words,
    shingle_set,
    with_clashing_columns,
)


def create_items_df(spark, rows):
    return create_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def brute_force_containment(docs, items, threshold=0.8):
    def collect_shingle_sets(df):
        rows = set(collect_rows(df))
        return [
            (
                id_,
                shingle_set(
                    regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()), 5
                ),
            )
            for id_, text in rows
        ]

    doc_sets = collect_shingle_sets(docs)
    overlaps = [
        (doc_id, item_id, len(doc_set & item_set), len(item_set))
        for item_id, item_set in collect_shingle_sets(items)
        if item_set
        for doc_id, doc_set in doc_sets
    ]
    return [
        (*row, row[2] / row[3])
        for row in overlaps
        if row[2] >= Fraction(str(threshold)) * row[3]
    ]


@pytest.mark.parametrize(
    ("threshold", "task_rows"), [(0.8, None), (0.5, 40), (1.0, None)]
)
def test_matches_brute_force_across_item_sizes_and_thresholds(
    spark, threshold, task_rows
):
    rng = random.Random(4)
    session = session_with_task_rows(spark, task_rows)
    items = [
        generate_words(f"item {size}", size)
        for size in (5, 6, 9, 14, 20, 21, 36, 37, 70, 300)
    ]
    excerpts = [
        item[: rng.randrange(len(item) // 2, len(item) + 1)] for item in items * 6
    ]
    excerpts += [
        apply_random_edits(item, n_edits, n_edits)
        for item in items
        for n_edits in range(4)
    ]
    docs = create_documents_df(
        session,
        [
            generate_words(n, rng.choice([0, 40, 900])) + excerpt + ["end"]
            for n, excerpt in enumerate(excerpts)
        ],
    )
    expected = brute_force_containment(docs, create_items_df(session, items), threshold)
    assert 10 <= len(expected) < len(excerpts)
    assert_same_rows(
        find_contamination(docs, create_items_df(session, items), threshold=threshold),
        expected,
    )


def test_ignores_case_punctuation_and_whitespace(spark):
    items = create_items_df(spark, ["What is the capital of Österreich? Answer: Wien."])
    docs = create_documents_df(
        spark,
        [
            'Quiz -- "WHAT is the\ncapital of ÖSTERREICH" (answer: wien)',
            "What is the capital?",
        ],
    )
    assert collect_rows(find_contamination(docs, items)) == [(0, 0, 4, 4, 1.0)]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = create_documents_df(spark, make_edge_case_rows())
    items = create_items_df(
        spark,
        [
            None,
            "",
            "no id at all",
            (None, "one text"),
            (7, generate_words("twice", 30)),
            (7, "TWO words"),
        ],
    )
    matches = find_contamination(
        with_clashing_columns(docs), with_clashing_columns(items.union(items))
    )
    assert_same_rows(matches, brute_force_containment(docs, items))
    clean_docs = drop_contaminated(with_clashing_columns(docs), items)
    assert clean_docs.columns == with_clashing_columns(docs).columns
    contaminated_texts = {
        "no id at all",
        "one text",
        "Two  words",
        " ".join(generate_words("twice", 70)),
    }
    assert_same_rows(
        clean_docs.select("doc_id", "text"),
        [row for row in make_edge_case_rows() if row[1] not in contaminated_texts],
    )


def test_empty_tables(spark):
    assert (
        collect_rows(
            find_contamination(
                create_documents_df(spark, []), create_items_df(spark, ["a b"])
            )
        )
        == []
    )
    assert collect_rows(
        drop_contaminated(
            create_documents_df(spark, ["a b"]), create_items_df(spark, [])
        )
    ) == [(0, "a b")]


def test_job_matches_reference_sql_without_python_udfs_or_cross_joins(
    spark, medium_dir, monkeypatch
):
    intermediate_dfs = []
    original_materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: intermediate_dfs.append(df) or original_materialize(df),
    )
    matches = jobs.contaminated_documents(spark, medium_dir)
    assert_same_rows(matches, query_corpus(medium_dir, jobs_sql.CONTAINED_ITEMS))
    assert not regex.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join(map(physical_plan, [*intermediate_dfs, matches])),
    )


def test_drops_all_contaminated_duplicates_when_they_exceed_task_row_limit(spark):
    session = session_with_task_rows(spark, 10)
    item = generate_words("item", 12)
    docs = create_documents_df(
        session,
        [(None, item)] * 30
        + [(n, generate_words(n, 20) + item * (n % 2)) for n in range(60)],
    )
    clean_docs = drop_contaminated(docs, create_items_df(session, [item]))
    assert_same_rows(clean_docs.select("doc_id"), [(n,) for n in range(0, 60, 2)])
