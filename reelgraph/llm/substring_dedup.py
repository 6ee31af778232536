"""Substring deduplication: remove passages that are exact or near duplicates of text in an earlier document.

1. Extract seeds from every document and join each seed to its first occurrence in the corpus. This produces one
   anchor per occurrence rather than one per pair, regardless of how many documents share a passage.
2. Chain the collinear anchors between a document and a source, with a gap penalty.
3. Fetch the source words around each chain and align them with the document to find the passage.
4. A first occurrence may be a quote too short to be a passage, masking a later text that contains the full passage.
   To catch these, compare in full the few remaining passage-length word runs whose seed was seen before.

Seed occurrences are aggregated in two stages, within each slab (a size-bounded batch) and then across slabs, so
even a hot seed that appears in a third of all documents shuffles only one record per slab to its bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from reelgraph.llm.batches import (
    PACKED_SCHEMA,
    Batches,
    binary_array,
    map_sorted_groups,
    choose_bucket_count,
    is_run_start,
    pack_records,
    build_records,
    iter_runs,
    split_batches_by_bytes,
    unpack_records,
)
from reelgraph.llm.chaining import (
    MAX_GAP_EDITS,
    MAX_WINDOW,
    Aligner,
    Match,
    collinear_chains,
    count_within,
    minimizers,
    runs_with_known_seeds,
)
from reelgraph.llm.tables import select_ids_and_texts, total_text_bytes
from reelgraph.llm.words import GOLDEN_GAMMA, Words, mix64, split_words
from reelgraph.operators.skew import balanced_join, hot_keys, salted_join
from reelgraph.storage import materialize, scratch_folder

SEED_DTYPE = np.dtype([("seed", "<u8"), ("doc_id", "<i8"), ("position", "<i4")])
ANCHOR_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("position", "<i4"),
        ("source_id", "<i8"),
        ("source_position", "<i4"),
    ]
)
ANCHOR_SCHEMA = "doc_id bigint, position int, source_id bigint, source_position int, within_slab boolean"
# Word hashes are truncated to this type for alignment.
WORD_TYPE = np.dtype("<u4")
TEXT_BYTES_PER_SEED = 20
MAX_CHAINS_PER_TASK = 20_000

CHAIN_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "source_id": pa.int64(),
        "first": pa.int64(),
        "last": pa.int64(),
        "matches": pa.binary(),
    }
)
PASSAGE_TYPE = pa.struct(
    dict.fromkeys(
        ["start", "end", "source_doc_id", "source_start", "n_edits"], pa.int64()
    )
)
RUN_TYPE = pa.struct({"run": pa.int64(), "start": pa.int64()})
ALIGNED_TYPE = pa.struct(
    {"passages": pa.list_(PASSAGE_TYPE), "open_runs": pa.list_(RUN_TYPE)}
)
RESULT_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "removed_words": pa.int64(),
        "passages": pa.list_(PASSAGE_TYPE),
    }
)


@dataclass(frozen=True)
class PassageRule:
    """Criteria for a duplicate passage: at least `min_words` words and an edit rate of at most `1 - min_identity`."""

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 8

    def __post_init__(self):
        if not (
            2 <= self.seed_words <= min(self.min_words // 2 + 1, MAX_WINDOW)
            and 0 < self.min_identity <= 1
        ):
            raise ValueError(
                "Seeds need 2 to 256 words, at most half a passage; the identity lies in (0, 1]."
            )

    @property
    def seed_shapes(self) -> list[tuple[int, int]]:
        """The minimizer parameters (words per k-mer, k-mers per window) for short and long seeds.

        Short seeds tolerate edits, and adjacent ones always overlap. Every unedited passage also contains a long
        seed, which identifies its source even if all of its short seeds first occurred in common phrases.
        """
        long_k = self.min_words // 2 + 1
        return [
            (self.seed_words, self.seed_words - 1),
            (long_k, min(self.min_words - long_k + 1, MAX_WINDOW)),
        ]

    @property
    def margin(self) -> int:
        """The number of words to align on each side of a chain, enough to extend a single seed into a passage."""
        return self.min_words + MAX_GAP_EDITS


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove passages from each `text` that also occur in a document with a smaller id, and record the removals.

    Words are split on ASCII whitespace and compared after ASCII lowercasing. `passages` lists the word range,
    source and edit count of each passage, and `removed_words` counts the words removed. The remaining text and
    each passage's first occurrence are preserved byte for byte. All rows and other columns are kept; existing
    columns with the output names are overwritten. Rows with a null text or id are unchanged. Rows that share an
    id are not compared with each other, and repetition within a single text is ignored.
    """
    texts = select_ids_and_texts(docs).where(col("doc_id").isNotNull())
    with scratch_folder(docs.sparkSession) as scratch:
        chain_fn = partial(_chain_anchors, rule=rule)
        chains = map_sorted_groups(
            _find_anchors(texts, rule, scratch),
            "doc_id",
            chain_fn,
            from_arrow_type(CHAIN_TYPE),
        )
        aligned = materialize(
            _align_documents(texts, materialize(chains, scratch), rule, scratch),
            scratch,
        )
        passages = aligned.select("holder", explode("passages").alias("passage"))
        passages = passages.union(_find_missed_passages(aligned, rule, scratch))
        passages = materialize(
            passages.groupBy("holder").agg(collect_set("passage").alias("passages"))
        )

    @arrow_udf(from_arrow_type(RESULT_TYPE))
    def remove_passages(text: pa.Array, passages: pa.Array) -> pa.Array:
        batches = pa.table({"text": text, "passages": passages}).to_batches()
        return pa.concat_arrays(
            [
                pa.array(_remove_passages_from_batch(batch), RESULT_TYPE)
                for batch in split_batches_by_bytes(batches)
            ]
        )

    joined = balanced_join(
        docs.select(_document_key(), struct("*").alias("row")),
        passages,
        "holder",
        "left",
    )
    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for a downstream filter on its result.
    text_to_dedup = when(col("passages").isNotNull(), col("row.text"))
    joined = joined.withColumn(
        "cut", remove_passages.asNondeterministic()(text_to_dedup, "passages")
    )
    columns = {name: col("row").getField(name) for name in docs.columns} | {
        "text": coalesce(col("cut.text").cast("string"), "row.text"),
        "removed_words": col("cut.removed_words"),
        "passages": col("cut.passages"),
    }
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def _document_key() -> Column:
    """Build a composite join key that distinguishes different texts with the same id."""
    return struct(
        col("doc_id").cast("bigint").alias("id"), xxhash64("text").alias("text_hash")
    ).alias("holder")


def _find_anchors(texts: DataFrame, rule: PassageRule, scratch: str) -> DataFrame:
    """Pair each seed occurrence with the seed's first occurrence, if that is in an earlier document."""
    n_buckets = choose_bucket_count(
        texts.sparkSession, total_text_bytes(texts) / TEXT_BYTES_PER_SEED
    )

    def extract_seeds(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = split_words(batch["text"])
            seeds, row, position = map(
                np.concatenate,
                zip(*(minimizers(words, *shape) for shape in rule.seed_shapes)),
            )
            first_seen, anchors = _anchor_to_first_occurrence(
                build_records(
                    SEED_DTYPE, seeds, batch["doc_id"].to_numpy()[row], position
                )
            )
            yield _with_slab_flag(
                pack_records(first_seen, first_seen["seed"] % n_buckets),
                within_slab=False,
            )
            yield _with_slab_flag(
                pack_records(
                    anchors, mix64(anchors["doc_id"].view(np.uint64)) % n_buckets
                ),
                within_slab=True,
            )

    def resolve_anchors(key: tuple, rows: pa.Table) -> pa.Table:
        within_slab = key[1].as_py()
        anchors = (
            unpack_records(rows, ANCHOR_DTYPE)
            if within_slab
            else _anchor_to_first_occurrence(unpack_records(rows, SEED_DTYPE))[1]
        )
        return _with_slab_flag(
            pa.table({name: anchors[name] for name in ANCHOR_DTYPE.names}), within_slab
        )

    packed = texts.mapInArrow(extract_seeds, f"{PACKED_SCHEMA}, within_slab boolean")
    anchors = materialize(
        packed.groupBy("bucket", "within_slab").applyInArrow(
            resolve_anchors, ANCHOR_SCHEMA
        ),
        scratch,
    )
    in_batch, cross_batch = (
        anchors.where(col("within_slab") == flag).drop("within_slab")
        for flag in (True, False)
    )
    source_lookup = cross_batch.toDF(
        "source_id", "source_position", "first_id", "first_position"
    )
    resolved = in_batch.join(
        source_lookup, ["source_id", "source_position"], "left"
    ).select(
        "doc_id",
        "position",
        coalesce("first_id", "source_id"),
        coalesce("first_position", "source_position"),
    )
    return cross_batch.union(resolved).where(col("source_id") < col("doc_id"))


def _with_slab_flag(
    rows: pa.RecordBatch | pa.Table, within_slab: bool
) -> pa.RecordBatch | pa.Table:
    return rows.append_column("within_slab", pa.array(np.full(len(rows), within_slab)))


def _anchor_to_first_occurrence(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first occurrence of each seed, and an anchor to it from every other distinct occurrence."""
    seeds = seeds.take(np.argsort(seeds["seed"]))
    is_start = np.append(is_run_start(seeds["seed"]), True)
    is_singleton = is_start[:-1] & is_start[1:]
    repeated = seeds[~is_singleton]
    repeated = repeated.take(
        np.lexsort((repeated["position"], repeated["doc_id"], repeated["seed"]))
    )
    repeated = repeated[is_run_start(*(repeated[name] for name in SEED_DTYPE.names))]
    is_start = is_run_start(repeated["seed"])
    first_seen = repeated[is_start]
    later = repeated[~is_start]
    source = first_seen.take(np.cumsum(is_start)[~is_start] - 1)
    anchors = build_records(
        ANCHOR_DTYPE,
        later["doc_id"],
        later["position"],
        source["doc_id"],
        source["position"],
    )
    return np.concatenate([seeds[is_singleton], first_seen]), anchors


def _chain_anchors(anchors: pa.RecordBatch, rule: PassageRule) -> pa.RecordBatch:
    """Chain the anchors of complete documents and attach the source word range needed to align each chain."""
    doc_id, position, source_id, source_position = (
        anchors[name].to_numpy() for name in ANCHOR_DTYPE.names
    )
    order = np.lexsort((position, position - source_position, source_id, doc_id))
    doc_id, position, source_id, source_position = (
        x[order] for x in (doc_id, position, source_id, source_position)
    )
    # Merge overlapping or adjacent seeds on the same diagonal into one exact match.
    is_start = is_run_start(doc_id, source_id, position - source_position)
    is_start[1:] |= np.diff(position) > rule.seed_words
    starts = np.flatnonzero(is_start)
    lengths = np.maximum.reduceat(position, starts) - position[starts] + rule.seed_words
    order = np.lexsort((position[starts], source_id[starts], doc_id[starts]))
    starts, lengths = starts[order], lengths[order]
    matches = list(
        map(
            Match,
            position[starts].tolist(),
            source_position[starts].tolist(),
            lengths.tolist(),
        )
    )

    chains = []
    for group in iter_runs(doc_id[starts], source_id[starts]):
        ids = int(doc_id[starts[group.start]]), int(source_id[starts[group.start]])
        for chain in collinear_chains(matches[group], rule.seed_words):
            window_start = max(chain[0].source_start - rule.margin, 0)
            window_end = chain[-1].source_start + chain[-1].length + rule.margin
            chains.append(
                (*ids, window_start, window_end, np.array(chain, "<i4").tobytes())
            )
    return pa.RecordBatch.from_struct_array(pa.array(chains, CHAIN_TYPE))


def _chains_with_source_words(
    chains: DataFrame, texts: DataFrame, scratch: str
) -> DataFrame:
    """Attach source word hashes to each chain and return `(doc_id, chains)`.

    A document has at most one chain per seed, so the collected list is bounded by the document's length.
    """

    def hash_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = split_words(batch["text"])
            hashes = binary_array(
                words.hashes.astype(WORD_TYPE), words.bounds * WORD_TYPE.itemsize
            )
            yield pa.record_batch({"source_id": batch["doc_id"], "words": hashes})

    sources = _filter_texts_by_ids(texts, chains.select("source_id"), scratch)
    sources = sources.mapInArrow(
        hash_words, "source_id bigint, words binary"
    ).distinct()
    chains = salted_join(
        chains,
        sources,
        "source_id",
        "inner",
        hot_keys(chains, "source_id", MAX_CHAINS_PER_TASK),
    )
    start, end = (
        (col(name) * WORD_TYPE.itemsize).cast("int") for name in ("first", "last")
    )
    chain = struct(
        "source_id",
        "first",
        "matches",
        substring("words", start + 1, end - start).alias("words"),
    )
    chains = chains.select("doc_id", chain.alias("chain")).repartition("doc_id")
    return chains.groupBy("doc_id").agg(collect_list("chain").alias("chains"))


def _filter_texts_by_ids(texts: DataFrame, ids: DataFrame, scratch: str) -> DataFrame:
    return balanced_join(
        texts,
        materialize(ids.toDF("doc_id").distinct(), scratch),
        "doc_id",
        "left_semi",
    )


def _align_documents(
    texts: DataFrame, chains: DataFrame, rule: PassageRule, scratch: str
) -> DataFrame:
    """Return `(holder, passages, open_runs)` for each text that is the source or target of a chain."""

    @arrow_udf(from_arrow_type(ALIGNED_TYPE))
    def align(text: pa.Array, chains: pa.Array) -> pa.Array:
        batches = pa.table({"text": text, "chains": chains}).to_batches()
        return pa.concat_arrays(
            [_align_batch(batch, rule) for batch in split_batches_by_bytes(batches)]
        )

    docs = _filter_texts_by_ids(
        texts, chains.select(explode(array("doc_id", "source_id"))), scratch
    )
    chains = _chains_with_source_words(chains, texts, scratch)
    docs = salted_join(docs, chains, "doc_id", "left", hot_keys(texts, "doc_id"))
    return docs.select(_document_key(), align("text", "chains").alias("found")).select(
        "holder", "found.*"
    )


def _align_batch(batch: pa.RecordBatch, rule: PassageRule) -> pa.Array:
    """Return each row's duplicate passages and the remaining word runs that may still occur in an earlier text."""
    words, passages = split_words(batch["text"]), []
    hashes = words.hashes.astype(WORD_TYPE)
    is_aligned, is_removed = np.zeros((2, len(hashes)), bool)
    for row, chains in enumerate(batch["chains"].to_pylist()):
        span = slice(words.bounds[row], words.bounds[row + 1])
        passages.append([])
        for start, end, *source in (
            hit
            for chain in chains or []
            for hit in _align_chain(hashes[span], chain, rule)
        ):
            is_aligned[span][start:end] = True
            if end - start >= rule.min_words:
                is_removed[span][start:end] = True
                passages[row].append((start, end, *source))
    starts = runs_with_known_seeds(
        words, *rule.seed_shapes[-1], rule.min_words, is_aligned
    )
    open_runs = _hash_runs_by_text(
        words,
        starts[count_within(is_removed, starts, rule.min_words) == 0],
        rule.min_words,
    )
    passages = pa.array(map(_drop_nested_passages, passages), pa.list_(PASSAGE_TYPE))
    return pa.StructArray.from_arrays([passages, open_runs], fields=list(ALIGNED_TYPE))


def _hash_runs_by_text(words: Words, starts: np.ndarray, width: int) -> pa.Array:
    """Return the hash and position of each `width`-word run, grouped by text. `starts` must be ascending."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = hashes * GOLDEN_GAMMA + words.hashes[starts + offset]
    bounds = starts.searchsorted(words.bounds)
    columns = [
        hashes.view(np.int64),
        starts - np.repeat(words.bounds[:-1], np.diff(bounds)),
    ]
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(columns, fields=list(RUN_TYPE))
    )


def _find_missed_passages(
    aligned: DataFrame, rule: PassageRule, scratch: str
) -> DataFrame:
    """Return `(holder, passage)` for each run in `open_runs` that is also listed for a document with a smaller id."""
    open_runs = aligned.select("holder", inline("open_runs"))
    doc_id = col("holder.id")
    first_seen = F.min(
        struct(doc_id.alias("source_doc_id"), col("start").alias("source_start"))
    ).alias("first")
    run_flags = open_runs.groupBy("run").agg(
        (F.min(doc_id) < F.max(doc_id)).alias("shared")
    )
    shared_runs = balanced_join(
        open_runs, materialize(run_flags.where("shared"), scratch), "run", "left_semi"
    )
    matched_runs = balanced_join(
        open_runs,
        materialize(shared_runs.groupBy("run").agg(first_seen), scratch),
        "run",
    )
    end = (col("start") + rule.min_words).alias("end")
    n_edits = lit(0).cast("bigint").alias("n_edits")
    passage = struct("start", end, "first.source_doc_id", "first.source_start", n_edits)
    return matched_runs.where(col("first.source_doc_id") < doc_id).select(
        "holder", passage.alias("passage")
    )


def _remove_passages_from_batch(batch: pa.RecordBatch) -> list[tuple]:
    """Return each row's remaining text (None if unchanged), removed word count and removed passages."""
    words, results = split_words(batch["text"]), []
    for row, hits in enumerate(batch["passages"].to_pylist()):
        passages = _drop_nested_passages(
            _merge_exact_passages([tuple(passage.values()) for passage in hits or []])
        )
        if not passages:
            results.append((None, 0, []))
            continue
        text = batch["text"][row].as_buffer().to_pybytes()
        span = slice(words.bounds[row], words.bounds[row + 1])
        starts = np.append(words.starts[span] - words.offsets[row], len(text))
        parts = [text[: starts[0]]]
        n_removed = 0
        prev_end = 0
        for start, end, *_ in passages:
            parts.append(text[starts[prev_end] : starts[start]])
            n_removed = n_removed + end - max(start, prev_end)
            prev_end = end
        remaining = b"".join(parts) + text[starts[prev_end] :]
        results.append(
            (
                remaining if prev_end < len(starts) - 1 else remaining.rstrip(),
                n_removed,
                passages,
            )
        )
    return results


def _align_chain(
    word_hashes: np.ndarray, chain: dict, rule: PassageRule
) -> Iterator[tuple]:
    matches = (
        np.frombuffer(chain["matches"], "<i4").reshape(-1, len(Match._fields)).tolist()
    )
    offset = max(matches[0][0] - rule.margin, 0)
    source_offset = chain["first"]
    target = word_hashes[
        offset : matches[-1][0] + matches[-1][2] + rule.margin
    ].tolist()
    source = np.frombuffer(chain["words"], WORD_TYPE).tolist()
    matches = [
        Match(start - offset, source_start - source_offset, length)
        for start, source_start, length in matches
    ]
    # Drop out-of-range matches: when different texts share an id, the chain may belong to another of them.
    matches = [
        match
        for match in matches
        if match.start < len(target) and match.source_start < len(source)
    ]
    for start, end, source_start, _, n_edits in Aligner(
        target, source, rule.min_identity
    ).align(matches):
        yield offset + start, offset + end, chain[
            "source_id"
        ], source_offset + source_start, n_edits


def _merge_exact_passages(passages: list[tuple]) -> list[tuple]:
    """Merge overlapping or adjacent exact-match passages that share a source and alignment diagonal."""
    merged, last_by_diagonal = [], {}
    for start, end, source_id, source_start, n_edits in sorted(passages):
        previous = (
            None if n_edits else last_by_diagonal.get((source_id, start - source_start))
        )
        if previous and start <= previous[1]:
            previous[1] = max(previous[1], end)
            continue
        merged.append([start, end, source_id, source_start, n_edits])
        if not n_edits:
            last_by_diagonal[source_id, start - source_start] = merged[-1]
    return list(map(tuple, merged))


def _drop_nested_passages(passages: list[tuple]) -> list[tuple]:
    """Return the passages not contained in another, in document order. Ties go to the earliest source."""
    outermost = []
    for passage in sorted(passages, key=lambda p: (p[0], -p[1], p[2:])):
        if not outermost or passage[1] > outermost[-1][1]:
            outermost.append(passage)
    return outermost
