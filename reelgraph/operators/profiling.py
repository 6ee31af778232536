"""Profiling statistics for a ratings table. Null counts as one distinct id unless stated otherwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    percentile_approx,
    posexplode,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reelgraph.functions.numeric import finite_or_null, total
from reelgraph.operators.ratings import CELL_KEY_COLUMNS, drop_null_ids

# Ratings range from 0.5 to 5 stars in increments of 0.5.
VALID_RATING_VALUES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def count_ratings_by(ratings: DataFrame, key: str) -> DataFrame:
    """Return the row count, `n_ratings`, per user or movie."""
    return ratings.groupBy(key).agg(count("*").alias("n_ratings"))


def mean_rating_by(ratings: DataFrame, *keys: str) -> DataFrame:
    """Return the mean of the finite ratings, `mean_rating`, per user, movie or user-movie pair."""
    return ratings.groupBy(*keys).agg(
        avg(finite_or_null("rating")).alias("mean_rating")
    )


def activity_summary(user_counts: DataFrame, movie_counts: DataFrame) -> DataFrame:
    """Return one row with rating, user and movie counts and the average number of ratings per user and per movie."""
    counts = user_counts.select(col("n_ratings").alias("by_user")).unionByName(
        movie_counts.select(col("n_ratings").alias("by_movie")),
        allowMissingColumns=True,
    )
    return counts.agg(
        total("by_user").alias("n_ratings"),
        count("by_user").alias("n_users"),
        count("by_movie").alias("n_movies"),
        avg("by_user").alias("avg_per_user"),
        avg("by_movie").alias("avg_per_movie"),
    )


def histogram(df: DataFrame, column: str, n_bins: int = 20) -> DataFrame:
    """Return `(bin, lo, hi, n, density)` for equal-width bins from the minimum to the maximum non-null value.

    The last bin includes the maximum, and empty bins are omitted.
    """
    values = df.select(col(column).cast("double").alias("x")).filter(
        col("x").isNotNull()
    )
    stats = values.agg(
        struct(
            F.min("x").alias("min"), F.max("x").alias("max"), count("*").alias("n_all")
        )
    )
    with_stats = values.select("x", stats.scalar().alias("extent")).select(
        "x", "extent.*"
    )

    value_range = col("max") - col("min")
    bin_index = coalesce(
        floor(try_divide((col("x") - col("min")) * n_bins, value_range)), lit(0)
    )
    counts = with_stats.groupBy(
        least(bin_index, lit(n_bins - 1)).cast("int").alias("bin"),
        "min",
        "max",
        "n_all",
    ).count()
    return counts.select(
        "bin",
        (col("min") + col("bin") * value_range / n_bins).alias("lo"),
        (col("min") + (col("bin") + 1) * value_range / n_bins).alias("hi"),
        col("count").alias("n"),
        (col("count") / col("n_all")).alias("density"),
    )


def quality_checks(ratings: DataFrame) -> DataFrame:
    """Return `(check_name, n_rows)` for nulls, invalid rating values, duplicate rows and duplicate user-movie pairs."""
    columns = [*CELL_KEY_COLUMNS, "rating", "rated_at"]
    row_count = col("count")
    checks = {f"null_{name}": when(col(name).isNull(), row_count) for name in columns}
    checks["off_scale"] = when(~col("rating").isin(VALID_RATING_VALUES), row_count)
    checks["repeated_row"] = row_count - 1

    distinct_rows = ratings.groupBy(columns).count()
    pair_counts = distinct_rows.groupBy(CELL_KEY_COLUMNS).agg(
        F.sum(row_count).alias("count"),
        *(F.sum(expr).alias(name) for name, expr in checks.items()),
    )
    n_duplicates = when(
        col("user_id").isNotNull() & col("movie_id").isNotNull(), row_count - 1
    )
    totals = pair_counts.agg(
        *(total(name).alias(name) for name in checks),
        total(n_duplicates).alias("repeated_pair"),
    )
    return totals.unpivot([], totals.columns, "check_name", "n_rows")


def describe_ratings(ratings: DataFrame) -> DataFrame:
    """Return one row with the row count, distinct non-null user and movie counts, and rating summary statistics."""
    return ratings.agg(
        count("*").alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
        try_divide(count("*"), count_distinct("user_id")).alias("avg_per_user"),
        avg(finite_or_null("rating")).alias("mean_rating"),
        stddev_samp(finite_or_null("rating")).alias("stddev_rating"),
    )


def estimate_matrix_shape(ratings: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct user, movie and user-movie pair counts in one pass, shuffling only HyperLogLog sketches.

    The default of 2^14 registers has a standard error of 0.8%.
    """
    ids = {
        "n_users": col("user_id"),
        "n_movies": col("movie_id"),
        "n_cells": xxhash64(*CELL_KEY_COLUMNS),
    }
    estimates = (
        hll_sketch_estimate(hll_sketch_agg(expr, precision)).alias(name)
        for name, expr in ids.items()
    )
    shape = drop_null_ids(ratings).agg(count("*").alias("n_rows"), *estimates)
    return shape.withColumn(
        "density",
        try_divide("n_cells", col("n_users").cast("double") * col("n_movies")),
    )


def estimate_percentiles(
    df: DataFrame, column: str, percents: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Return `(percent, column)` with a rank error of at most `1 / accuracy`; empty input returns no rows."""
    values = percentile_approx(
        column, [percent / 100 for percent in percents], accuracy
    )
    percentiles = df.agg(values.alias("values")).select(
        posexplode("values").alias("place", column)
    )
    return percentiles.select(
        lit(list(percents))[col("place")].alias("percent"), column
    )
