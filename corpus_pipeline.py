"""Pipeline that turns raw documents into training sequences using the `reelgraph.llm` operators.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the corpus tables.
Every stage except the last preserves its input columns, and all stages accept an empty DataFrame. See the
individual operators for how nulls and duplicate rows are handled.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

from reelgraph.llm.decontamination import drop_contaminated
from reelgraph.llm.jaccard_join import drop_near_duplicates
from reelgraph.llm.jobs import END_ID, WORD_TOKENIZER, piece_manifest
from reelgraph.llm.packing import pack_documents
from reelgraph.llm.substring_dedup import remove_repeated_passages
from reelgraph.llm.tables import read_corpus_table
from reelgraph.llm.tokenizer import resolve_tokenizer_path
from reelgraph.llm.toxicity import drop_toxic, fit_from_verdicts
from reelgraph.sources.outputs import Outputs
from reelgraph.sources.tables import table_path
from reelgraph.storage import scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain fitted on the labelled `docs`. No-op without labels."""
    return drop_toxic(
        docs, fit_from_verdicts(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard threshold of 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and update `n_chars`. Drop documents emptied as a result."""
    deduped = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("given"))
    )
    columns = {name: F.col("given").getField(name) for name in docs.columns} | {
        "text": F.col("text")
    }
    is_unchanged = F.col("removed_words") == 0
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(is_unchanged, columns["n_chars"]).otherwise(length)
    return deduped.filter(is_unchanged | (F.col("text") != "")).select(
        *(col.alias(name) for name, col in columns.items())
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences. Return one row per chunk, with its position and token `ids`."""
    return piece_manifest(
        pack_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER), END_ID), "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("substring_dedup", remove_passages),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, saving each result. Reuse `output_dir` to resume an interrupted run."""
    input_paths = [
        table_path(sf_dir, name) for name in ("documents", "labels", "benchmark")
    ]
    outputs = Outputs(spark, "corpus_pipeline", output_dir, input_paths)
    docs = spark.read.parquet(input_paths[0])
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = outputs.stage(name, partial(stage, spark, docs, sf_dir))
    return docs
