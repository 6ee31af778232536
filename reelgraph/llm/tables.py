"""Corpus table schemas and readers. Each table is stored as Parquet at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from reelgraph.llm.batches import limit_batch_bytes
from reelgraph.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replace null texts with empty strings, and cap the batch size sent to Python."""
    limit_batch_bytes(docs.sparkSession)
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total uncompressed size of all texts in bytes.

    Operators use this to size their tasks, because file sizes underestimate it when texts repeat.
    """
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0
