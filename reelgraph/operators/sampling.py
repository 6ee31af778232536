"""Deterministic user sampling, hold-out splits and cross-validation folds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from reelgraph.functions.hashing import SEED, bucket, digest, in_hash_sample
from reelgraph.operators.ratings import (
    CELL_KEY_COLUMNS,
    filter_valid_ratings,
    user_item_matrix,
)
from reelgraph.operators.skew import balanced_join

# By default, sample 50% of users, capped at 27,000, and use 75% of user-movie pairs for training.
SAMPLE_FRACTION = 0.5
SAMPLE_SIZE = 27_000
TRAIN_FRACTION = 0.75


def sample_users(
    ratings: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    n: int | None = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Sample `fraction` of the users uniformly, regardless of rating count, capped at `n` unless it is None."""
    users = ratings.select("user_id").filter(col("user_id").isNotNull()).distinct()
    hashed_users = users.withColumn("draw", digest("user_id", seed=seed))
    if n is not None:
        hashed_users = hashed_users.orderBy("draw", "user_id").limit(n)
    return hashed_users.filter(in_hash_sample(col("draw"), fraction)).select("user_id")


def filter_ratings_by_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return all ratings by the given users."""
    return balanced_join(ratings, users.select("user_id"), "user_id", "left_semi")


def is_training(fraction: float = TRAIN_FRACTION, seed: int = SEED) -> Column:
    """Return a predicate for training rows. It hashes only the user-movie key, so duplicates never leak into the test set."""
    return in_hash_sample(digest(*CELL_KEY_COLUMNS, seed=seed), fraction)


def assign_fold(n_folds: int, seed: int = SEED) -> Column:
    """Assign each user-movie pair a cross-validation fold, independent of the hold-out split."""
    return bucket(n_folds, lit(seed), *CELL_KEY_COLUMNS)


def split_ratings(
    ratings: DataFrame,
    fraction: float = TRAIN_FRACTION,
    n_folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Return the valid ratings with their `split` ('train' or 'test') and, for training rows, their `fold`."""
    split_label = when(is_training(fraction, seed), "train").otherwise("test")
    split_df = user_item_matrix(filter_valid_ratings(ratings)).withColumn(
        "split", split_label
    )
    return split_df.withColumn(
        "fold", when(col("split") == "train", assign_fold(n_folds, seed))
    )


def train_and_test(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets from the output of `split_ratings`."""
    train, test = (
        user_item_matrix(split_df.filter(col("split") == name))
        for name in ("train", "test")
    )
    return train, test
