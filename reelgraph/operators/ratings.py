"""Build the user-movie matrix from rating history, deduplicate it, and compute upserts from an event feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from reelgraph.functions.numeric import is_finite

CELL_KEY_COLUMNS = ["user_id", "movie_id"]


def user_item_matrix(
    df: DataFrame,
    user_col: str = "user_id",
    item_col: str = "movie_id",
    rating_col: str = "rating",
) -> DataFrame:
    """Return the sparse matrix in long format, `(user_id, movie_id, rating)`; unrated pairs have no row."""
    return df.select(
        col(user_col).cast("bigint").alias("user_id"),
        col(item_col).cast("bigint").alias("movie_id"),
        col(rating_col).cast("double").alias("rating"),
    )


def drop_null_ids(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null `user_id` or `movie_id`."""
    return ratings.filter(col("user_id").isNotNull() & col("movie_id").isNotNull())


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and a finite rating, as required for model training."""
    return drop_null_ids(ratings).filter(is_finite("rating"))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest `rating` and `rated_at` per user-movie pair, with its valid row count as `n_rows`.

    Null timestamps sort as oldest, and ties within the same second go to the higher rating.
    """
    latest = F.max(struct("rated_at", "rating")).alias("newest")
    deduplicated = (
        filter_valid_ratings(ratings)
        .groupBy(CELL_KEY_COLUMNS)
        .agg(latest, count("*").alias("n_rows"))
    )
    return deduplicated.select(
        *CELL_KEY_COLUMNS, "newest.rating", "newest.rated_at", "n_rows"
    )


def latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event per user-movie pair from a batch or streaming DataFrame.

    Ties within the same second go to the higher `event_id`. The max aggregation is idempotent, so
    redelivered events need no separate deduplication.
    """
    latest = F.max(struct("rated_at", "event_id", "rating")).alias("newest")
    deduplicated = filter_valid_ratings(events).groupBy(CELL_KEY_COLUMNS).agg(latest)
    return deduplicated.select(
        *CELL_KEY_COLUMNS, "newest.event_id", "newest.rating", "newest.rated_at"
    )


def matrix_changes(matrix: DataFrame, events: DataFrame) -> DataFrame:
    """Return the events to upsert into `matrix`, with a `status` of 'inserted' or 'updated'.

    `matrix` has the same columns as the result. Historical ratings have a null `event_id`, so incoming events
    take precedence on timestamp ties. Only strictly newer events qualify, so already merged events are skipped.
    """
    existing = matrix.select(
        *CELL_KEY_COLUMNS, struct("rated_at", "event_id").alias("stored"), "status"
    )
    is_newer = col("stored").isNull() | (struct("rated_at", "event_id") > col("stored"))
    status = when(col("status").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    return (
        latest_events(events)
        .join(existing, CELL_KEY_COLUMNS, "left")
        .filter(is_newer)
        .withColumn("status", status)
        .drop("stored")
    )
