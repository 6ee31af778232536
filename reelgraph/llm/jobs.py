"""Jobs that run each operator on a full corpus table. Each takes a Spark session and the input data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, crc32, lit

from reelgraph.llm.decontamination import find_contamination
from reelgraph.llm.jaccard_join import jaccard_join
from reelgraph.llm.packing import pack_documents
from reelgraph.llm.quality import fit_quality, with_statistics
from reelgraph.llm.substring_dedup import remove_repeated_passages
from reelgraph.llm.tables import read_corpus_table
from reelgraph.llm.token_counts import count_tokens
from reelgraph.llm.token_store import read_token_store, write_token_store
from reelgraph.llm.tokenizer import resolve_tokenizer_path
from reelgraph.llm.top_k_search import quantize, top_k_search
from reelgraph.llm.toxicity import fit_from_verdicts
from reelgraph.operators.skew import balanced_join
from reelgraph.storage import materialize, new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
TOKEN_LIMIT = 1024
QUALITY_THRESHOLD = 0.7


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner-product neighbours of every 50th embedding, after quantising to multiples of 1/256."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("weights")
    )
    return top_k_search(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality. Labels for a quarter of the ids are held out for evaluation."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    doc_stats = materialize(with_statistics(_read_texts(spark, data_dir)).drop("text"))
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    labels = materialize(labels.groupBy("doc_id").agg(avg("quality").alias("label")))
    scored = fit_quality(materialize(balanced_join(doc_stats, labels, "doc_id"))).score(
        doc_stats
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains at least 80% of the item's 5-word shingles."""
    return find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count, using a Jaccard threshold of 0.9 on word trigrams."""
    return jaccard_join(_read_texts(spark, data_dir), width=3, threshold=0.9)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into cost-balanced 4,096-token sequences and return each piece's position and checksum."""
    return piece_manifest(
        pack_documents(
            _read_texts(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER), END_ID
        )
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability for each toxicity category and whether it is rejected."""
    docs = _read_texts(spark, data_dir)
    return (
        fit_from_verdicts(docs, read_corpus_table(spark, data_dir, "labels"))
        .score(docs)
        .drop("text")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than 1,024 tokens."""
    token_counts = count_tokens(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        TOKEN_LIMIT,
    )
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "n_whole_tokens"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document. Return each document and its removed passages."""
    return remove_repeated_passages(_read_texts(spark, data_dir))


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents' token ids to a new token store, then read it back and return one row per document."""
    store_path = output_dir or new_scratch_path(spark, "token_store")
    write_token_store(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        END_ID,
        store_path,
    )
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def piece_manifest(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the position and checksum of each piece from `pack_documents`, followed by `extra_cols`."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
