"""Exact token counts with a fast path for whole tokens.

A vocabulary string does not always encode to a single token, since the BPE merges may never produce it. Each one
is therefore encoded on its own before the job to verify that it round-trips to its own id. A pre-token that
matches a verified string counts as one token and skips merging; only the rest go through the merges.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length
from tokenizers import Tokenizer

from reelgraph.llm.batches import lengths_to_offsets, with_text_results
from reelgraph.llm.tokenizer import ID_TYPE, CachingEncoder, broadcast_encoder


def find_whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """Return the vocabulary strings that encode to exactly their own token id in isolation."""
    ids = sorted(tokenizer.get_vocab().values())
    decoded = list(
        zip(
            ids,
            tokenizer.decode_batch(
                [[token] for token in ids], skip_special_tokens=False
            ),
        )
    )
    if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
        decoded = [
            (token, prefix + text.removesuffix(suffix))
            for token, text in decoded
            for prefix in ("", " ")
        ]
    return [
        text
        for token, text in decoded
        if tokenizer.encode(text, add_special_tokens=False).ids == [token]
    ]


def count_batch_tokens(
    texts: pa.Array, encoder: CachingEncoder, whole_tokens: pa.Array
) -> dict[str, np.ndarray]:
    """Count each text's tokens (`n_tokens`) and how many of them needed no merging (`n_whole_tokens`)."""
    pieces = encoder.cut(texts)
    is_whole = pc.is_in(pieces.distinct, whole_tokens).to_numpy(zero_copy_only=False)
    counts = np.ones(len(is_whole), np.int64)
    counts[~is_whole] = (
        pc.binary_length(encoder.merge(pieces.distinct.filter(~is_whole))).to_numpy()
        // ID_TYPE.itemsize
    )
    per_piece = {"n_tokens": counts, "n_whole_tokens": is_whole}
    return {
        name: np.diff(lengths_to_offsets(values[pieces.order])[pieces.bounds])
        for name, values in per_piece.items()
    }


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int) -> DataFrame:
    """Add `n_bytes`, `n_tokens`, `n_whole_tokens` and `over_limit` (more than `limit` tokens) to every row.

    No special tokens are added and nothing is truncated. Null or empty texts count as zero. Rows are counted
    independently, regardless of id. Other columns are kept; existing columns with the output names are overwritten.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    whole_tokens = spark.sparkContext.broadcast(
        pa.array(find_whole_tokens(get_encoder().tokenizer), pa.binary())
    )

    def count(texts: pa.Array) -> dict[str, np.ndarray]:
        return count_batch_tokens(texts, get_encoder(), whole_tokens.value)

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    counts_df = with_text_results(
        docs.withColumn("n_bytes", n_bytes),
        count,
        "n_tokens bigint, n_whole_tokens bigint",
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)
