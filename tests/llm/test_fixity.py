"""Tests for WARC round trips and replica corruption detection, using synthetic pages and corruption."""

import gzip

import pytest

from reelgraph.llm import fixity, warc
from reelgraph.llm.raw_files import read_files
from reelgraph.llm.tables import SCHEMAS
from reelgraph.operators.tables import create_literal_df
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, with_clashing_columns

DATE = "2025-01-01T00:00:00Z"
REPLICAS = ["a", "b", "c"]


def make_record(record_id, text=None):
    return warc.to_record(
        record_id,
        f"http://example.org/{record_id}",
        (text or " ".join(generate_words(record_id, 400))).encode(),
        DATE,
    )


RECORDS = [make_record(record_id) for record_id in range(300)]


def get_record_offset(index):
    return sum(map(len, RECORDS[:index]))


def build_archive(replacements):
    return b"".join(
        replacements.get(index, record) for index, record in enumerate(RECORDS)
    )


def flip_bit(record):
    return record[:99] + bytes([record[99] ^ 4]) + record[100:]


def create_replica_files_df(spark, contents):
    """Create a DataFrame from a mapping of file name to that file's content in each replica."""
    rows = [
        (replica, file, content)
        for file, copies in contents.items()
        for replica, content in zip(REPLICAS, copies)
    ]
    return create_literal_df(spark, rows, "replica string, file string, content binary")


def test_edge_case_pages_round_trip_through_valid_gzip_files(spark, tmp_path):
    pages = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(EDGE_CASE_TEXTS)
    ]
    pages += [
        pages[3],
        (None, None, "WARC/1.1\r\n\r\n"),
        (20, "a b\r\nWARC-Type: x", "long " * 4_000_000),
    ]
    pages_df = with_clashing_columns(create_literal_df(spark, pages, SCHEMAS["pages"]))
    warc.write_archive(
        pages_df.coalesce(2), f"{tmp_path}/archive", DATE, records_per_file=4
    )
    normalized_urls = {
        None: "about:blank",
        "a b\r\nWARC-Type: x": "a%20b%0D%0AWARC-Type:%20x",
    }
    expected = [
        (normalized_urls.get(url, url), (html or "").encode()) for _, url, html in pages
    ]
    assert_same_rows(
        warc.read_records(read_files(spark, f"{tmp_path}/archive")).select(
            "url", "body"
        ),
        expected,
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("archive/part-*")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: resource\r\n") == len(pages)
    replicas_df = fixity.read_replicas(
        spark, dict.fromkeys(REPLICAS, f"{tmp_path}/archive")
    )
    assert collect_rows(fixity.audit_replicas(replicas_df, REPLICAS)) == []


def test_merkle_root_depends_on_every_byte_and_record_order():
    content = make_record(1, "one") + make_record(2, "two")
    variants = [
        content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
        for offset in range(len(content))
    ]
    variants += [
        content,
        content[:-1],
        content + b"\0",
        make_record(2, "two") + make_record(1, "one"),
    ]
    roots = [fixity.build_merkle_tree(variant)[-1] for variant in variants]
    assert len({root.digest for root in roots}) == len(variants)
    assert [root.length for root in roots] == list(map(len, variants))


def test_audit_locates_each_corruption_type(spark):
    intact = build_archive({})
    rewritten = [RECORDS[7][:4] + bytes([mtime]) + RECORDS[7][5:] for mtime in (1, 2)]
    contents = {
        "sound": [intact, intact, intact],
        "flip": [build_archive({40: flip_bit(RECORDS[40])}), intact, intact],
        "two flips": [
            build_archive({40: flip_bit(RECORDS[40])}),
            build_archive({40: flip_bit(RECORDS[40])}),
            intact,
        ],
        "rewrite": [intact, build_archive({7: rewritten[0]}), intact],
        "two rewrites": [intact, *(build_archive({7: record}) for record in rewritten)],
        "drop": [intact, build_archive({100: b""}), intact],
        "insert": [
            build_archive({200: make_record(999) + RECORDS[200]}),
            intact,
            intact,
        ],
        "truncate": [intact, intact, intact[: get_record_offset(298) + 5]],
        "all alike": [intact + b"junk"] * 3,
    }
    expected = [
        *(("flip", "a", finding, 40) for finding in ("unreadable", "missing")),
        *(
            ("two flips", replica, finding, 40)
            for replica in "ab"
            for finding in ("unreadable", "missing")
        ),
        ("rewrite", "b", "altered", 7),
        *(("two rewrites", replica, "disputed", 7) for replica in REPLICAS),
        *(("drop", "b", finding, 100) for finding in ("missing", "shifted")),
        ("insert", "a", "extra", 200),
        *(
            ("truncate", "c", *finding)
            for finding in (("unreadable", 298), ("missing", 298), ("missing", 299))
        ),
        *(("all alike", replica, "unreadable", 300) for replica in REPLICAS),
    ]
    expected = [(*row[:3], get_record_offset(row[3])) for row in expected]
    findings_df = fixity.audit_replicas(
        create_replica_files_df(spark, contents), REPLICAS
    ).cache()
    shifted = ("insert", "a", "shifted", get_record_offset(200) + len(make_record(999)))
    assert_same_rows(
        findings_df.select("file", "replica", "finding", "offset"), [*expected, shifted]
    )
    repairs_df = findings_df.filter(
        "file = 'two flips' AND finding = 'missing'"
    ).select("length", "url", "good_replica")
    assert collect_rows(repairs_df.distinct()) == [
        (len(RECORDS[40]), "http://example.org/40", "c")
    ]


def test_tree_comparison_traverses_only_corrupted_range(spark, tmp_path):
    contents = {
        "sound": [build_archive({})] * 3,
        "flip": [
            build_archive({}),
            build_archive({}),
            build_archive({150: flip_bit(RECORDS[150])}),
        ],
    }
    trees_df = fixity.write_trees(
        fixity.build_trees(create_replica_files_df(spark, contents)),
        f"{tmp_path}/trees",
    )
    leaves_df = fixity.find_suspect_leaves(trees_df, REPLICAS)
    assert collect_rows(leaves_df.select("file", "parent").distinct()) == [
        ("flip", get_record_offset(150) >> 15)
    ]
    assert leaves_df.count() < 100


def test_audit_handles_missing_null_and_duplicate_files(spark):
    content = b"".join(RECORDS[:2])
    files_df = create_replica_files_df(
        spark,
        {
            "lost": [content],
            "blank": [content, None, b""],
            None: [b"x"],
            "fine": [content] * 3,
        },
    )
    findings_df = fixity.audit_replicas(
        with_clashing_columns(files_df.union(files_df)), REPLICAS
    )
    expected = [
        (file, replica, "missing", "a")
        for file in ("lost", "blank")
        for replica in "bc"
    ] * 2
    assert_same_rows(
        findings_df.select("file", "replica", "finding", "good_replica"), expected
    )


def test_reading_corrupted_archive_raises(spark):
    with pytest.raises(Exception, match="Bytes 0 to .* of bad are no WARC record"):
        warc.read_records(
            create_replica_files_df(spark, {"bad": [flip_bit(RECORDS[0])]})
        ).collect()


def test_empty_archive_has_no_audit_findings(spark, tmp_path):
    warc.write_archive(
        create_literal_df(spark, [], SCHEMAS["pages"]), f"{tmp_path}/archive", DATE
    )
    assert (
        collect_rows(
            fixity.audit_replicas(
                fixity.read_replicas(spark, {"a": f"{tmp_path}/archive"}), ["a"]
            )
        )
        == []
    )
