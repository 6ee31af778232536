"""Benchmark decontamination: find short benchmark items in long documents using only built-in DataFrame functions.

An item's containment in a document is the fraction of its shingles that occur in the document. Jaccard similarity
tends to zero as the document grows, so only the items are sketched, by their smallest shingle hashes, and every
document shingle is probed against the sketches (containment MinHash; Broder 1997, Koslicki and Zabeti 2019).

Items are partitioned by size, as in LSH Ensemble (Zhu et al. 2016), and each partition's upper bound sets its
sketch length: the number of shingles a contained item can be missing, plus `MIN_SKETCH_HITS`. This rules out false
negatives, and a few chance hits do not produce a candidate. Candidates are verified against the exact shingle text.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_or,
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    row_number,
    sequence,
    split,
    struct,
    xxhash64,
)

from reelgraph.operators.skew import balanced_join
from reelgraph.storage import materialize

# Words are runs of letters, marks and digits, so matching ignores punctuation and whitespace.
SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"
MIN_SKETCH_HITS = 3
# Maximum number of 64-bit words in the Bloom filter, and the shifts that select which bits a hash sets in its word.
BLOOM_FILTER_WORDS = 1 << 20
BLOOM_FILTER_SHIFTS = (20, 26, 32)


def find_contamination(
    docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return `(doc_id, item_id, n_shared, n_shingles, containment)` where containment is at least `threshold`.

    `items` has `item_id` and `text` columns. Shingles are `width` lower-case words; a shorter text forms a single
    shingle, so a shorter item matches only a document with exactly the same words. Null texts and texts without words
    never match. Each row is evaluated on its own text, even if its id is null or duplicated, and rows with the same
    id and text are deduplicated. Extra columns are ignored, and either table may be empty.
    """
    matches = _find_containment_matches(docs, items, width, threshold)
    containment = (col("n_shared") / col("n_shingles")).alias("containment")
    return matches.select(
        "doc.doc_id", "item.item_id", "n_shared", "n_shingles", containment
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows of `docs` in which `find_contamination` finds an item, preserving all columns."""
    contaminated = materialize(
        _find_containment_matches(docs, items, width, threshold)
        .select("doc")
        .distinct()
    )
    keyed_docs = docs.select(
        _surrogate_key("doc_id").alias("doc"), struct("*").alias("row")
    )
    return balanced_join(keyed_docs, contaminated, "doc", "left_anti").select("row.*")


def size_partitioned_sketches(
    item_shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build a bottom-k sketch of each item's distinct shingles, as `(hash, item, n_shingles, hits_needed)` rows."""
    item_window = Window.partitionBy("item")
    ranked = item_shingles.withColumns(
        {
            "n_shingles": count("*").over(item_window),
            "rank": row_number().over(item_window.orderBy("hash", "shingle")),
        }
    )
    size = col("n_shingles")
    partition_bound = F.pow(2, ceil(log2("n_shingles"))).cast("bigint")
    sketch_length = least(
        size, _max_missing_shingles(partition_bound, threshold) + MIN_SKETCH_HITS
    )
    hits_needed = (sketch_length - _max_missing_shingles(size, threshold)).alias(
        "hits_needed"
    )
    return ranked.filter(col("rank") <= sketch_length).select(
        "hash", "item", "n_shingles", hits_needed
    )


def _find_containment_matches(
    docs: DataFrame, items: DataFrame, width: int, threshold: float
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive and the threshold above 0 and at most 1."
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    docs = docs.select(_surrogate_key("doc_id").alias("doc"), "text")
    items = items.select(_surrogate_key("item_id").alias("item"), "text")
    item_shingles = materialize(_explode_shingles(items, "item", width).distinct())

    sketches = materialize(size_partitioned_sketches(item_shingles, exact_threshold))
    hits = balanced_join(
        _apply_bloom_filter(
            _explode_shingles(docs, "doc", width).drop("shingle"), sketches
        ),
        sketches,
        "hash",
    )
    hits = hits.groupBy("doc", "item", "n_shingles", "hits_needed").agg(
        count_distinct("hash").alias("n_hits")
    )
    candidates = materialize(
        hits.filter(col("n_hits") >= col("hits_needed")).select(
            "doc", "item", "n_shingles"
        )
    )

    candidate_docs = balanced_join(docs, candidates.select("doc"), "doc", "left_semi")
    shared_shingles = _apply_bloom_filter(
        _explode_shingles(candidate_docs, "doc", width), item_shingles
    )
    shared_shingles = balanced_join(
        shared_shingles, item_shingles.drop("hash"), "shingle"
    )
    counts = shared_shingles.groupBy("doc", "item").agg(
        count_distinct("shingle").alias("n_shared")
    )
    is_contained = col("n_shingles") - col("n_shared") <= _max_missing_shingles(
        col("n_shingles"), exact_threshold
    )
    return candidates.join(counts, ["doc", "item"]).filter(is_contained)


def _apply_bloom_filter(shingles: DataFrame, build_side: DataFrame) -> DataFrame:
    """Keep the shingles whose hash may be in `build_side`, using a fixed-size Bloom filter.

    Regardless of the number of items, only a small fraction of the corpus's shingles reaches the join with them.
    """
    word_index = col("hash").bitwiseAND(BLOOM_FILTER_WORDS - 1).alias("word")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in BLOOM_FILTER_SHIFTS
        )
    )
    bloom_filter = broadcast(
        build_side.groupBy(word_index).agg(bit_or(bitmask).alias("bits"))
    )
    probed = shingles.select("*", word_index).join(bloom_filter, "word")
    return probed.filter(bitmask.bitwiseAND(col("bits")) == bitmask).select(
        shingles.columns
    )


def _surrogate_key(id_column: str) -> Column:
    """Build a key that distinguishes rows with null or duplicate ids, and avoids skew from duplicate texts."""
    return struct(col(id_column).alias(id_column), xxhash64("text").alias("text_hash"))


def _max_missing_shingles(size: Column, threshold: Fraction) -> Column:
    return floor(
        size * (threshold.denominator - threshold.numerator) / threshold.denominator
    )


def _explode_shingles(texts: DataFrame, key: str, width: int) -> DataFrame:
    """Return `(key, hash, shingle)` for each position in each text. Exploding positions preserves whole-stage codegen."""
    words = array_remove(split(lower("text"), SEPARATORS), "")
    # The explode acts as an optimizer barrier, so Spark does not split the text again for each use of `words`.
    texts = texts.select(key, explode(array(words)).alias("words")).filter(
        F.size("words") > 0
    )
    positions = texts.withColumn(
        "place", explode(sequence(lit(0), greatest(F.size("words") - width, lit(0))))
    )
    tokens = [get("words", col("place") + offset) for offset in range(width)]
    return positions.select(
        key, xxhash64(*tokens).alias("hash"), concat_ws(" ", *tokens).alias("shingle")
    )
