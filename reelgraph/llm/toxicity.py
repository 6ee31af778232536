"""Toxicity classification with a classifier chain (Read, Pfahringer, Holmes and Frank 2011).

Each category has a logistic regression model whose features are a text's terms and the predicted probabilities
of the preceding categories. Training uses out-of-fold probabilities, so later models learn how reliable earlier
ones are on unseen texts. The last model in the chain predicts the overall toxicity label.

A term is a word or a byte prefix of a word. Prefixes act as stems, so the model generalizes to other inflections.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    desc,
    greatest,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from reelgraph.llm.batches import (
    Batches,
    lengths_to_offsets,
    split_batches_by_bytes,
    with_text_results,
)
from reelgraph.llm.logistic import SparseRows, fit_logistic, predict_probabilities
from reelgraph.llm.tables import select_ids_and_texts
from reelgraph.llm.words import (
    NON_SEPARATOR_TABLE,
    hash_spans,
    owners,
    shingles,
    split_words,
)
from reelgraph.operators.skew import balanced_join
from reelgraph.storage import materialize, materialize_with, scratch_folder

OVERALL = "toxic"
# Seed words for deriving category labels when only a binary toxicity label is available.
CATEGORY_SEEDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": (
        "destroy you",
        "hurt you",
        "kill you",
        "watch your back",
        "you will pay",
    ),
}
STEM_BYTES = range(4, 11)
# G-test critical values for p = 1e-3 and p = 1e-6.
WEAK_EVIDENCE, STRONG_EVIDENCE = 10.83, 23.93
# Cap on a term's count per text. Abusive terms tend to repeat within a text, while incidental words do not.
MAX_TERM_COUNT = 2
FILTER_CELLS = 1 << 20


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for fitting the chain on at most `max_examples` labelled documents, sampled by id hash.

    Only counts of the `max_terms` most informative terms are collected to the driver, never the texts.
    """

    max_examples: int = 20_000
    max_terms: int = 1_024
    n_folds: int = 3
    penalty: float = 0.3


class ToxicityChain(NamedTuple):
    """A fitted chain: sorted `terms` and per-category weights for `term_counts`, earlier categories and the intercept."""

    categories: tuple[str, ...]
    terms: np.ndarray
    weights: tuple[np.ndarray, ...]

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Predict each text's category probabilities, keyed by `p_<category>`."""
        features = term_counts(texts, self.terms)
        predictions = {}
        for category, weights in zip(self.categories, self.weights):
            predictions[f"p_{category}"] = predict_probabilities(features, weights)
            features = features.with_column(predictions[f"p_{category}"])
        return predictions

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `p_<category>` columns and a `rejected` flag, set when the last probability is at least `threshold`.

        Null and empty texts are scored as having no known terms. Rows are scored independently, regardless of
        id. Other columns are preserved, except that any sharing a name with an output column are overwritten.
        """
        scored = with_text_results(
            docs,
            self.predict,
            ", ".join(f"`p_{name}` double" for name in self.categories),
        )
        return scored.withColumn(
            "rejected", col(f"`p_{self.categories[-1]}`") >= threshold
        )


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = (OVERALL,),
    plan: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Sample up to `plan.max_examples` labelled documents, returning `doc_id`, `text` and 0/1 `categories`.

    Label rows containing nulls are dropped. A document is positive for a category if any of its label rows is.
    """
    labels = labels.select("doc_id", *categories).dropna()
    labels = labels.groupBy("doc_id").agg(
        *(F.max(col(name).cast("int")).alias(name) for name in categories)
    )
    matched_labels = labels.join(docs.select("doc_id").distinct(), "doc_id")
    sample = materialize(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(plan.max_examples)
    )
    return balanced_join(select_ids_and_texts(docs), sample, "doc_id")


def with_seeded_categories(
    examples: DataFrame, seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS
) -> DataFrame:
    """Add a label column per category, positive only for toxic examples that contain one of its seed words."""

    def contains_any(words: Sequence[str]) -> Column:
        return col("text").rlike(
            r"(?iu)\b(?:" + "|".join(rf"\Q{word}\E" for word in words) + r")\b"
        )

    is_toxic = col(OVERALL) == 1
    return examples.withColumns(
        {
            name: (is_toxic & contains_any(words)).cast("int")
            for name, words in seeds.items()
        }
    )


def fit_chain(
    examples: DataFrame,
    categories: Sequence[str],
    plan: TrainingSettings = TrainingSettings(),
) -> ToxicityChain:
    """Fit one model per category, in the given order, on the output of `sample_labelled_examples`.

    Exact and near duplicates are removed so that a frequently repeated text does not bias all its words toward its
    label. A category with no positive examples always gets a low probability, so a chain fitted on empty input
    rejects no documents.
    """
    with scratch_folder(examples.sparkSession) as scratch_dir:
        examples = _deduplicate_examples(examples, categories).withColumn(
            "any", array_max("labels")
        )
        examples, stats = materialize_with(
            examples, scratch_dir, n_positives=F.sum("any")
        )
        terms = _select_informative_terms(
            examples, stats["n_rows"], stats["n_positives"] or 0, plan.max_terms
        )
        features, labels = _collect_training_data(
            examples, terms, len(categories), plan.max_examples
        )

    folds = np.arange(features.n_rows) % plan.n_folds
    weights = []
    for targets in labels.T:
        weights.append(
            fit_logistic(
                features, targets, np.ones(features.n_rows, bool), plan.penalty
            )
        )
        if len(weights) < len(categories):
            features = features.with_column(
                predict_out_of_fold(features, targets, folds, plan.penalty)
            )
    return ToxicityChain(tuple(categories), terms, tuple(weights))


def fit_from_verdicts(
    docs: DataFrame, labels: DataFrame, plan: TrainingSettings = TrainingSettings()
) -> ToxicityChain:
    """Fit a chain for the seeded categories and overall toxicity from binary `(doc_id, toxic)` labels."""
    examples = with_seeded_categories(sample_labelled_examples(docs, labels, plan=plan))
    return fit_chain(examples, [*CATEGORY_SEEDS, OVERALL], plan)


def drop_toxic(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows of `docs` that `chain` rejects, preserving all input columns."""
    scored = chain.score(docs.select("text", struct("*").alias("row")), threshold)
    return scored.filter(~col("rejected")).select("row.*")


def predict_out_of_fold(
    features: SparseRows, targets: np.ndarray, folds: np.ndarray, penalty: float
) -> np.ndarray:
    """Predict each row's probability using a model fitted with that row's fold held out."""
    predictions = np.zeros(features.n_rows)
    for fold in np.unique(folds):
        held_out = folds == fold
        predictions[held_out] = predict_probabilities(
            features, fit_logistic(features, targets, ~held_out, penalty)
        )[held_out]
    return predictions


def term_counts(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    """Compute `log(1 + count)` per text for each of the sorted `terms`, plus a last column for their total count.

    The total lets rare terms benefit from the weight learned from frequent ones.
    """
    prefilter = np.zeros(FILTER_CELLS, bool)
    prefilter[terms.view(np.int64) & (FILTER_CELLS - 1)] = True
    hashes, text_indices = _extract_terms(texts)
    candidates = np.flatnonzero(prefilter[hashes.view(np.int64) & (FILTER_CELLS - 1)])
    columns = terms.searchsorted(hashes[candidates])
    is_match = terms.take(columns, mode="clip") == hashes[candidates]
    row_bits = text_indices[candidates[is_match]] << 32
    packed_keys, counts = np.unique(
        np.append(row_bits | columns[is_match], row_bits | len(terms)),
        return_counts=True,
    )
    return SparseRows(
        packed_keys >> 32,
        packed_keys & 0xFFFFFFFF,
        np.log1p(counts),
        len(texts),
        len(terms) + 1,
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every term occurrence."""
    words = split_words(texts, NON_SEPARATOR_TABLE)
    starts = words.starts
    lengths = words.ends - words.starts
    hashes = [words.hashes]
    text_indices = [owners(words.bounds)]
    for n_bytes in STEM_BYTES:
        longer_words = np.flatnonzero(lengths > n_bytes)
        starts = starts[longer_words]
        lengths = lengths[longer_words]
        hashes.append(
            ~hash_spans(words.folded, starts, np.full(len(longer_words), n_bytes))
        )
        text_indices.append(text_indices[-1][longer_words])
    return np.concatenate(hashes), np.concatenate(text_indices)


def _deduplicate_examples(examples: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Deduplicate by labels and minimum shingle hash (MinHash), returning `(signature, labels, text)`."""

    def compute_minhash(texts: pa.Array) -> dict[str, np.ndarray]:
        hashes, bounds = shingles(split_words(texts, NON_SEPARATOR_TABLE), 5)
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, owners(bounds), hashes.view(np.int64))
        return {"signature": min_hashes}

    df = examples.select(
        "text", F.array(*(col(name).cast("int") for name in categories)).alias("labels")
    )
    with_signatures = with_text_results(df, compute_minhash, "signature bigint")
    return with_signatures.groupBy("signature", "labels").agg(
        F.min("text").alias("text")
    )


def _select_informative_terms(
    examples: DataFrame, n_examples: int, n_positives: int, max_terms: int
) -> np.ndarray:
    """Select the terms most associated with any category by G-test, keeping weak ones only if none is far stronger."""

    def count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            hashes, text_indices = _extract_terms(batch["text"])
            table = pa.table({"term": hashes.view(np.int64), "text": text_indices})
            table = table.group_by(table.column_names, use_threads=False).aggregate(
                [([], "count_all")]
            )
            capped = np.minimum(table["count_all"], MAX_TERM_COUNT)
            table = pa.table(
                {
                    "term": table["term"],
                    "n": capped,
                    "both": capped * batch["any"].to_numpy()[table["text"]],
                }
            )
            yield from table.group_by("term", use_threads=False).aggregate(
                [("n", "sum"), ("both", "sum")]
            ).to_batches()

    counts = examples.select("text", "any").mapInArrow(
        count_terms, "term bigint, n_sum bigint, both_sum bigint"
    )
    g_score = _g_statistic(
        F.sum("both_sum"),
        F.sum("n_sum"),
        MAX_TERM_COUNT * n_positives,
        MAX_TERM_COUNT * n_examples,
    )
    candidates = (
        counts.groupBy("term")
        .agg(g_score.alias("evidence"))
        .filter(col("evidence") >= WEAK_EVIDENCE)
    )
    top_terms = candidates.orderBy(desc("evidence"), "term").take(max_terms)
    terms = [
        row.term
        for row in top_terms
        if row.evidence >= min(STRONG_EVIDENCE, top_terms[0].evidence / 2)
    ]
    return np.sort(np.array(terms, np.int64).view(np.uint64))


def _g_statistic(
    n_joint: Column, n_term: Column, n_positive: int, n_total: int
) -> Column:
    """Compute the term-category log-likelihood ratio (Dunning 1993), or null unless they are positively associated."""

    def sum_n_log_n(*counts: Column) -> Column:
        return sum(count * log(greatest(count, lit(1))) for count in counts)

    cell_sum = sum_n_log_n(
        n_joint,
        n_term - n_joint,
        n_positive - n_joint,
        n_total - n_positive - n_term + n_joint,
    )
    constant = sum(
        sign * n * math.log(max(n, 1))
        for sign, n in ((1, n_total), (-1, n_positive), (-1, n_total - n_positive))
    )
    is_associated = (n_joint > MAX_TERM_COUNT) & (
        n_joint * n_total > n_term * n_positive
    )
    return when(
        is_associated, 2 * (cell_sum - sum_n_log_n(n_term, n_total - n_term) + constant)
    )


def _collect_training_data(
    examples: DataFrame, terms: np.ndarray, n_categories: int, limit: int
) -> tuple[SparseRows, np.ndarray]:
    """Collect features and labels to the driver in a deterministic order, independent of the cluster."""

    def featurize(texts: pa.Array) -> dict[str, pa.Array]:
        features = term_counts(texts, terms)
        offsets = lengths_to_offsets(np.bincount(features.rows, minlength=len(texts)))
        arrays = {
            "columns": features.columns.astype(np.int32),
            "values": features.values.astype(np.float32),
        }
        return {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in arrays.items()
        }

    rows = with_text_results(
        examples, featurize, "columns array<int>, `values` array<float>"
    ).drop("text")
    rows = materialize(rows).orderBy("signature", "labels").limit(limit).toArrow()
    columns, values, labels = (
        rows[name].combine_chunks() for name in ("columns", "values", "labels")
    )
    coo_arrays = (
        np.asarray(array)
        for array in (
            columns.value_parent_indices(),
            columns.flatten(),
            values.flatten(),
        )
    )
    return SparseRows(*coo_arrays, len(rows), len(terms) + 1), np.asarray(
        labels.flatten()
    ).reshape(-1, n_categories)
