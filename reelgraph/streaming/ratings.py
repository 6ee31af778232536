"""Tables updated incrementally from a stream of rating events or CSV lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    sqrt,
    try_divide,
    unix_seconds,
    when,
)

from reelgraph.functions.days import DAY_SECONDS, day_start, utc_date
from reelgraph.functions.numeric import finite_or_null, is_finite, squared_error
from reelgraph.operators.als import FactorModel
from reelgraph.operators.profiling import count_ratings_by
from reelgraph.operators.ratings import CELL_KEY_COLUMNS, latest_events
from reelgraph.session import run_concurrently
from reelgraph.sources import csv_files
from reelgraph.sources.keyed_table import KeyedTable
from reelgraph.storage import list_committed_tables, write_table
from reelgraph.streaming.runner import consume, upsert_batches

FILE_COUNTS_SCHEMA = "file_name string, n_good bigint, n_bad bigint, n_skipped bigint"
MOVIE_STATS_SCHEMA = "movie_id bigint, n_ratings bigint, mean_rating double"
USER_ACTIVITY_SCHEMA = "user_id bigint, n_stored bigint, n_new bigint"
DAILY_RATINGS_SCHEMA = (
    "day_start bigint, n_ratings bigint, mean_rating double, n_late bigint"
)
LATEST_RATINGS_SCHEMA = (
    "user_id bigint, movie_id bigint, event_id bigint, rating double, rated_at bigint"
)
DAILY_ERRORS_SCHEMA = "received_on date, n_events bigint, n_scored bigint, baseline_squares double, model_squares double"


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Deduplicate by `event_id`, however late duplicates arrive. No watermark is set, as it would drop late events."""
    return feed.dropDuplicates(["event_id"])


def ingest_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Append valid CSV lines to `ratings` and invalid ones to `quarantine`; return the line counts per file."""
    spark = lines.sparkSession

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_lines = csv_files.check_lines(batch_df)
        tables = {
            "ratings": csv_files.good_ratings(validated_lines),
            "quarantine": csv_files.rejected_lines(validated_lines),
            "counts": csv_files.file_counts(validated_lines),
        }
        writes = [
            partial(write_table, df, f"{folder}/{name}/batch={batch_id}")
            for name, df in tables.items()
        ]
        run_concurrently(spark, writes)

    consume(lines, folder, append_batch)
    batch_paths = [
        f"{folder}/counts/{name}"
        for name in list_committed_tables(spark, f"{folder}/counts")
    ]
    return _sum_by(
        "file_name", spark.read.schema(FILE_COUNTS_SCHEMA).parquet(*batch_paths)
    )


def track_movie_stats(feed: DataFrame, folder: str) -> DataFrame:
    """Maintain each movie's event count and mean rating."""
    stats = deduplicate_events(feed).groupBy("movie_id").agg(*_count_and_mean())
    return upsert_batches(
        stats, KeyedTable(feed.sparkSession, folder, MOVIE_STATS_SCHEMA, ["movie_id"])
    )


def track_daily_ratings(feed: DataFrame, folder: str) -> DataFrame:
    """Maintain the rating count, mean rating and count of events over a day late for each event-time day."""
    events = deduplicate_events(feed.filter(col("rated_at").isNotNull()))
    is_late = unix_seconds("received_at") - DAY_SECONDS > col("rated_at")
    events_by_day = events.groupBy(day_start(col("rated_at")).alias("day_start"))
    stats = events_by_day.agg(*_count_and_mean(), count_if(is_late).alias("n_late"))
    return upsert_batches(
        stats,
        KeyedTable(feed.sparkSession, folder, DAILY_RATINGS_SCHEMA, ["day_start"]),
    )


def track_latest_ratings(feed: DataFrame, folder: str) -> DataFrame:
    """Maintain the latest rating for each user and movie; a late event never overwrites a newer one."""
    return upsert_batches(
        latest_events(feed),
        KeyedTable(feed.sparkSession, folder, LATEST_RATINGS_SCHEMA, CELL_KEY_COLUMNS),
    )


def track_user_activity(history: DataFrame, feed: DataFrame, folder: str) -> DataFrame:
    """Initialize each user's rating count from `history`, then add the streamed events to it."""
    table = KeyedTable(feed.sparkSession, folder, USER_ACTIVITY_SCHEMA, ["user_id"])
    if table.next_version() == 0:
        counts = count_ratings_by(history, "user_id").withColumnRenamed(
            "n_ratings", "n_stored"
        )
        table.upsert(counts.withColumn("n_new", lit(0).cast("bigint")), 0)

    def with_stored_counts(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        stored_counts = stored_df.select(col("user_id").alias("known_id"), "n_stored")
        return batch_df.join(
            stored_counts, col("user_id").eqNullSafe(col("known_id")), "left"
        ).fillna(0, ["n_stored"])

    new_counts = count_ratings_by(
        deduplicate_events(feed), "user_id"
    ).withColumnRenamed("n_ratings", "n_new")
    activity = upsert_batches(new_counts, table, with_stored_counts)
    return activity.withColumn("n_ratings", col("n_stored") + col("n_new"))


def track_model_error(model: FactorModel, feed: DataFrame, folder: str) -> DataFrame:
    """Maintain the scored event count, model RMSE and mean-rating baseline RMSE for each arrival date."""

    def merge_daily_errors(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        predictions = model.predict(batch_df, keep_unknown=True)
        is_scored = is_finite("rating") & col("prediction").isNotNull()
        batch_errors = predictions.groupBy("received_on").agg(
            count("*").alias("n_events"),
            count_if(is_scored).alias("n_scored"),
            F.sum(when(is_scored, squared_error(lit(model.mean_rating)))).alias(
                "baseline_squares"
            ),
            F.sum(when(is_scored, squared_error(col("prediction")))).alias(
                "model_squares"
            ),
        )
        return _sum_by("received_on", stored_df.unionByName(batch_errors))

    events = deduplicate_events(feed).select(
        utc_date("received_at").alias("received_on"), *CELL_KEY_COLUMNS, "rating"
    )
    daily_errors = upsert_batches(
        events,
        KeyedTable(feed.sparkSession, folder, DAILY_ERRORS_SCHEMA, ["received_on"]),
        merge_daily_errors,
    )
    rmse_columns = {
        f"{prefix}_rmse": sqrt(try_divide(f"{prefix}_squares", "n_scored"))
        for prefix in ("baseline", "model")
    }
    return daily_errors.withColumns(rmse_columns).drop(
        "baseline_squares", "model_squares"
    )


def _sum_by(key: str, df: DataFrame) -> DataFrame:
    return df.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in df.columns if name != key)
    )


def _count_and_mean() -> tuple:
    return count("*").alias("n_ratings"), avg(finite_or_null("rating")).alias(
        "mean_rating"
    )
