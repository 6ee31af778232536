"""Small test corpora. All texts, including the abusive ones, are synthetic."""

import random
import re
from itertools import product

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelgraph.llm.tables import SCHEMAS
from reelgraph.operators.tables import create_literal_df
from reelgraph.sources.tables import table_path

VOCABULARY = [
    "".join(parts)
    for parts in product(["ba", "ke", "lié", "mo", "nu", "schü", "ta", "vo"], repeat=4)
]
# Names that the operators also use for their output or intermediate columns.
CLASHING_COLUMNS = [
    "row",
    "doc",
    "name",
    "count",
    "score",
    "ids",
    "pool",
    "bucket",
    "passages",
    "chains",
    "n_tokens",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two  words",
    "it's 1,234.50 -- isn't it?!\r\n\r\n  'll  ",
    "a <|endoftext|> b<|endoftext|><|startoftext|>c <|endof text|>",
    "no break   wide　   line\u0085 \x1c x\x00y",
    "é ≮ ΟΔΟΣ İß ǅ 東京 😀😀 ªµº ÀÞÿ",
    "x" * 3_000,
]


def generate_words(seed, n_words):
    """Generate random words; texts with different seeds have no long word sequence in common."""
    return random.Random(seed).choices(VOCABULARY, k=n_words)


def apply_random_edits(words, n_edits, seed):
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[position : position + n_deleted] = [
            f"edit{rng.randrange(10**6)}"
        ] * n_inserted
    return words


def create_documents_df(spark, rows, n_partitions=3):
    """Create a DataFrame from `(doc_id, text)` tuples or texts indexed from 0. A text may be a list of words."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    return create_literal_df(spark, rows, "doc_id bigint, text string").repartition(
        n_partitions
    )


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS))


def make_edge_case_rows():
    """Return rows with edge-case and very long texts, extreme and null ids, a duplicate row and an id with two texts."""
    duplicate_row = (50, " ".join(generate_words("twice", 70)))
    extra_rows = [
        (2**63 - 1, "last id"),
        (-(2**63), "first id"),
        (None, "no id at all"),
        (None, None),
        duplicate_row,
        duplicate_row,
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *extra_rows,
        (51, "one text"),
        (51, "another"),
        (52, " ".join(generate_words("long", 60_000))),
    ]


def plain_words(text):
    return re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def shingle_set(words, width):
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def write_corpus(data_dir, **tables):
    """Write the corpus tables and return the directory path. Omitted tables are empty; short rows are null-padded."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), table_path(data_dir, name))
    return str(data_dir)


def query_corpus(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return connection.execute(sql).fetchall()
