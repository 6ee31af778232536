"""Streaming results are independent of micro-batch boundaries, arrival order and restarts."""

import math
import random
import statistics
from collections import defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from reelgraph.plans import ingest_sql
from reelgraph.plans.recommender import fit_on_history
from reelgraph.sources.keyed_table import KeyedTable
from reelgraph.sources.tables import SCHEMAS, read_table
from reelgraph.streaming import graphs, jobs, jobs_sql, ratings, runner
from tests import odd_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    list_scratch_tables,
    fetch_sql_rows,
    write_rows,
)

# Maps each tracker to (initial state table or None, streaming source table, SQL for the expected result).
TRACKERS = {
    ratings.track_movie_stats: (None, "rating_feed", jobs_sql.MOVIE_STATS),
    ratings.track_daily_ratings: (None, "rating_feed", jobs_sql.DAILY_RATINGS),
    ratings.track_latest_ratings: (None, "rating_feed", jobs_sql.LATEST_RATINGS),
    ratings.track_user_activity: ("ratings", "rating_feed", jobs_sql.USER_ACTIVITY),
    graphs.track_strong_edges: (
        "ratings",
        "rating_feed",
        jobs_sql.INCREMENTAL_STRONG_EDGES,
    ),
    graphs.track_components: ("people", "friendships", jobs_sql.FRIEND_COMPONENTS),
}


@pytest.fixture
def crash_once(monkeypatch):
    """Fail the stream once, after batch 1 is written but before it is committed to the checkpoint."""
    original_consume = runner.consume
    crashed_batches = []

    def consume_and_crash(stream_df, state_dir, process_batch, *args):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and not crashed_batches:
                crashed_batches.append(batch_id)
                raise RuntimeError("planned stop")

        original_consume(stream_df, state_dir, process_and_crash, *args)

    for module in (runner, ratings, graphs):
        monkeypatch.setattr(module, "consume", consume_and_crash)


def run_with_crash_and_resume(spark, tmp_path, table_name, track):
    """Run `track` on a random two thirds of the rows until it crashes, then add the rest and resume."""
    rows = getattr(odd_tables, table_name)()
    random.Random(9).shuffle(rows)
    for part in (0, 1):
        write_rows(tmp_path / "inbox" / f"{part}.parquet", table_name, rows[part::3])
    stream_df = (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/inbox")
    )
    with pytest.raises(StreamingQueryException, match="planned stop"):
        track(stream_df, f"{tmp_path}/state")
    write_rows(tmp_path / "inbox" / "2.parquet", table_name, rows[2::3])
    return track(stream_df, f"{tmp_path}/state")


def compute_daily_errors(model):
    users = dict(model.users.collect())
    movies = dict(model.movies.collect())
    errors_by_day = defaultdict(list)
    for _, user, movie, rating, _, received_at in {
        row[0]: row for row in odd_tables.rating_feed()
    }.values():
        is_scorable = (
            user in users
            and movie in movies
            and rating is not None
            and math.isfinite(rating)
        )
        errors = (
            (model.mean_rating - rating, np.dot(users[user], movies[movie]) - rating)
            if is_scorable
            else None
        )
        errors_by_day[received_at.date()].append(errors)
    for day, event_errors in errors_by_day.items():
        scored = [errors for errors in event_errors if errors]
        rmses = [
            (
                math.sqrt(statistics.fmean(errors[i] ** 2 for errors in scored))
                if scored
                else None
            )
            for i in (0, 1)
        ]
        yield day, len(event_errors), len(scored), *rmses


@pytest.mark.parametrize("track", TRACKERS, ids=lambda track: track.__name__)
def test_tracker_applies_events_exactly_once_across_restart(
    spark, odd_dir, tmp_path, crash_once, track
):
    initial_table, source_table, sql = TRACKERS[track]
    initial_dfs = [read_table(spark, odd_dir, initial_table)] if initial_table else []
    assert_matches_sql(
        run_with_crash_and_resume(
            spark, tmp_path, source_table, partial(track, *initial_dfs)
        ),
        odd_dir,
        sql,
    )


def test_model_error_metrics_are_correct_after_restart(
    spark, odd_dir, tmp_path, crash_once
):
    model = fit_on_history(spark, odd_dir)
    result_df = run_with_crash_and_resume(
        spark, tmp_path, "rating_feed", partial(ratings.track_model_error, model)
    )
    assert_same_rows(result_df, compute_daily_errors(model))


def test_model_beats_mean_baseline_on_rating_feed(spark, medium_dir):
    days = jobs.stream_model_error(spark, medium_dir).collect()
    model_sse, baseline_sse = (
        sum(day["n_scored"] * day[metric] ** 2 for day in days)
        for metric in ("model_rmse", "baseline_rmse")
    )
    assert math.sqrt(model_sse / baseline_sse) <= 0.8


def test_directory_source_is_read_in_place_and_picks_up_new_files(
    spark, odd_dir, tmp_path
):
    for part in (0, 1):
        rows = odd_tables.rating_feed()[part::2]
        write_rows(
            tmp_path / "rating_feed.parquet" / f"{part}.parquet", "rating_feed", rows
        )
        result_df = jobs.stream_movie_stats(spark, str(tmp_path), f"{tmp_path}/out")
    assert_matches_sql(result_df, odd_dir, jobs_sql.MOVIE_STATS)
    assert not (tmp_path / "out" / "inbox").exists()


@pytest.mark.parametrize(
    "changed",
    ["rating_feed.parquet", "rating_feed.parquet/0.parquet", "ratings.parquet"],
)
def test_resume_fails_when_processed_input_has_changed(spark, tmp_path, changed):
    table = changed.split(".")[0]
    paths = {
        name: tmp_path / f"{name}.parquet" for name in ("ratings", "rating_feed")
    } | {table: tmp_path / changed}
    for name, path in paths.items():
        write_rows(path, name, odd_tables.build_all_tables()[name][:1])
    jobs.stream_user_activity(spark, str(tmp_path), f"{tmp_path}/out")
    write_rows(paths[table], table, odd_tables.build_all_tables()[table][1:9])
    with pytest.raises(ValueError, match="cannot be resumed"):
        jobs.stream_user_activity(spark, str(tmp_path), f"{tmp_path}/out")


@pytest.mark.slow
def test_small_batches_prune_buckets_and_clean_up_scratch_tables(
    spark, tmp_path, monkeypatch
):
    for i in range(20):
        write_rows(
            tmp_path / "inbox" / f"{i}.parquet",
            "friendships",
            [(f"{i:02}", f"{i + 1:02}", "")],
        )
    edges_df = (
        spark.readStream.schema(SCHEMAS["friendships"])
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/inbox")
    )
    people_df = spark.range(100).selectExpr("format_string('%02d', id) AS id")
    scans = []
    original_scan = KeyedTable._scan
    tables_before = list_scratch_tables(spark)
    monkeypatch.setattr(
        KeyedTable,
        "_scan",
        lambda table, parts: scans.append(parts) or original_scan(table, parts),
    )
    components_df = graphs.track_components(people_df, edges_df, f"{tmp_path}/state")
    assert_same_rows(
        components_df, [(f"{i:02}", f"{i if i > 20 else 0:02}") for i in range(100)]
    )
    assert max(len({part.bucket for part in parts}) for parts in scans[:-2]) <= 2
    assert list_scratch_tables(spark) == tables_before


def test_model_error_returns_no_rows_for_empty_feed(spark, empty_dir):
    assert collect_rows(jobs.stream_model_error(spark, empty_dir)) == []


def test_csv_files_are_ingested_exactly_once_across_restart(
    spark, odd_dir, tmp_path, crash_once
):
    with pytest.raises(StreamingQueryException, match="planned stop"):
        jobs.stream_ingest_csv(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        jobs.stream_ingest_csv(spark, odd_dir, str(tmp_path)),
        odd_dir,
        jobs_sql.FILE_COUNTS,
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/ratings").drop("batch"),
        odd_dir,
        ingest_sql.VALID_RATINGS,
    )
    rejected = fetch_sql_rows(
        odd_dir, f"SELECT file_name, line, reason FROM ({ingest_sql.REJECTED_LINES})"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("batch"), rejected
    )
