"""Tests for the ALS recommender: train/test split, holdout accuracy and outputs derived from its factors."""

import math
import random
import statistics
from collections import Counter, defaultdict
from dataclasses import replace
from functools import partial
from itertools import product

import numpy as np
import pytest

from reelgraph.operators import als
from reelgraph.operators.als import FactorModel
from reelgraph.operators.sampling import split_ratings
from reelgraph.plans import recommender
from reelgraph.plans.ingest_sql import VALID_RATING_PREDICATE
from reelgraph.plans.recommender_sql import HOLDOUT_CTE
from reelgraph.session import run_concurrently
from reelgraph.sources.tables import read_table
from reelgraph.storage import materialize
from tests.helpers import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    fetch_sql_rows,
    session_with_task_rows,
)

USABLE_RATINGS_SQL = (
    f"SELECT user_id, movie_id, rating FROM ratings WHERE {VALID_RATING_PREDICATE}"
)
SCORABLE_RATINGS_SQL = f"WITH {HOLDOUT_CTE} SELECT * FROM test SEMI JOIN train USING (user_id) SEMI JOIN train seen USING (movie_id)"


def make_low_rank_ratings():
    """Sample half of a 200 x 60 rank-3 rating matrix, using 64-bit IDs that collide in their low 32 bits."""
    rng = random.Random(8)
    return [
        (
            user << 32,
            -(movie << 32),
            0.5
            + 4.5 * ((user % 7) * (movie % 5) / 24 + (user % 3) * (movie % 4) / 6) / 2,
        )
        for user in range(200)
        for movie in range(60)
        if rng.random() < 0.5
    ]


def collect_factors(factors_df):
    return {id_: np.array(factors) for id_, factors in factors_df.collect()}


def root_mean_square(errors):
    return math.sqrt(statistics.fmean(error * error for error in errors))


def rank_top_ten(scores):
    ranked = sorted(
        sorted(scores), key=lambda id_: round(scores[id_], 12), reverse=True
    )
    return [
        (position, id_, float(scores[id_]))
        for position, id_ in enumerate(ranked[:10], 1)
    ]


def assert_user_factors_optimal(model, ratings_df):
    """Assert the KKT conditions of the regularised loss: each gradient is zero, or positive with a zero factor."""
    users = collect_factors(model.users)
    movies = collect_factors(model.movies)
    gradients = defaultdict(float)
    for user, movie, rating in ratings_df.collect():
        gradients[user] += (users[user] @ movies[movie] - rating) * movies[
            movie
        ] + 0.1 * users[user]
    assert gradients
    for user, gradient in gradients.items():
        assert np.minimum(users[user], gradient) == pytest.approx(0, abs=1e-7)


def test_split_is_hash_based_with_balanced_folds(spark, medium_dir):
    split_df = recommender.train_test_split(spark, medium_dir)
    expected_sql = f"WITH {HOLDOUT_CTE} SELECT *, 'train' FROM train UNION ALL SELECT *, 'test' FROM test"
    assert_same_rows(split_df.drop("fold"), fetch_sql_rows(medium_dir, expected_sql))
    assignments = set(collect_rows(split_df.drop("rating")))
    assert len(assignments) == len({row[:2] for row in assignments})
    assert {fold for _, _, split, fold in assignments if split == "test"} == {None}
    fold_counts = Counter(fold for _, _, split, fold in assignments if split == "train")
    fold_fractions = {fold: n / fold_counts.total() for fold, n in fold_counts.items()}
    assert fold_fractions == pytest.approx(dict.fromkeys(range(5), 0.2), abs=0.02)


def test_split_is_stable_when_rows_are_added(spark, odd_dir):
    ratings_df = read_table(spark, odd_dir, "ratings")
    subset_df = ratings_df.filter("user_id < 50").repartition(5)
    assert set(collect_rows(split_ratings(subset_df))) < set(
        collect_rows(split_ratings(ratings_df))
    )


def test_holdout_rmse_beats_mean_baseline(spark, medium_dir):
    report = recommender.als_train_and_evaluate(spark, medium_dir).first()
    stats_sql = f"WITH {HOLDOUT_CTE} SELECT count(*), avg(rating), (SELECT count(*) FROM test) FROM train"
    [(n_train, mean, n_test)], scorable = fetch_sql_rows(
        medium_dir, stats_sql
    ), fetch_sql_rows(medium_dir, SCORABLE_RATINGS_SQL)
    assert report[:3] == (n_train, n_test, len(scorable))
    assert report["baseline_rmse"] == pytest.approx(
        root_mean_square(rating - mean for _, _, rating in scorable)
    )
    assert report["test_rmse"] <= 0.8 * report["baseline_rmse"]


def test_holdout_predictions_cover_exactly_the_scorable_rows(spark, odd_dir):
    predictions_df = recommender.als_holdout_predictions(spark, odd_dir)
    assert_same_rows(
        predictions_df.drop("prediction"), fetch_sql_rows(odd_dir, SCORABLE_RATINGS_SQL)
    )
    assert all(0 <= row["prediction"] < math.inf for row in predictions_df.collect())


@pytest.mark.slow
def test_train_rmse_is_below_holdout_rmse_at_every_rank(spark, medium_dir):
    report = recommender.als_overfitting_by_rank(spark, medium_dir).collect()
    assert sorted(row["rank"] for row in report) == [10, 25, 40, 50]
    assert {row["n_scored"] for row in report} == {
        len(fetch_sql_rows(medium_dir, SCORABLE_RATINGS_SQL))
    }
    assert all(
        row["train_rmse"] < row["test_rmse"] <= 0.8 * row["baseline_rmse"]
        for row in report
    )


def test_ranking_recommends_highly_rated_movies_and_writes_mean_metrics(
    spark, medium_dir, tmp_path
):
    report = recommender.als_ranking_quality(spark, medium_dir, str(tmp_path)).collect()
    means = dict(
        fetch_sql_rows(
            medium_dir,
            f"WITH {HOLDOUT_CTE} SELECT movie_id, avg(rating) FROM train GROUP BY CUBE (1)",
        )
    )
    recommended_means = [
        means[int(movie)] for row in report for movie in row["als_movies"].split(",")
    ]
    assert len(recommended_means) == 10 * len(report)
    assert statistics.fmean(recommended_means) >= means[None] + 0.5
    liked_counts = Counter(
        user
        for user, _ in {
            row[:2]
            for row in fetch_sql_rows(medium_dir, SCORABLE_RATINGS_SQL)
            if row[2] >= 4
        }
    )
    assert {row["user_id"]: row["n_liked"] for row in report} == liked_counts
    expected = [
        (
            method,
            *(
                statistics.fmean(row[f"{method}_{metric}"] for row in report)
                for metric in ("precision", "recall")
            ),
        )
        for method in ("als", "popular")
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/means"), expected)


def test_request_predictions_beat_mean_baseline_on_rated_pairs(spark, medium_dir):
    predictions = {
        row[1:3]: row[3]
        for row in recommender.als_score_requests(spark, medium_dir).collect()
    }
    ratings = fetch_sql_rows(medium_dir, USABLE_RATINGS_SQL)
    mean = statistics.fmean(row[2] for row in ratings)
    scored = [row for row in ratings if row[:2] in predictions]
    rmse = root_mean_square(
        predictions[user, movie] - rating for user, movie, rating in scored
    )
    assert rmse < root_mean_square(mean - rating for *_, rating in scored)


def test_exported_factors_reconstruct_ratings(spark, medium_dir):
    factors = defaultdict(lambda: np.full(10, np.nan))
    for side, id_, position, value in recommender.als_factors(
        spark, medium_dir
    ).collect():
        factors[side, id_][position] = value
    ratings = fetch_sql_rows(medium_dir, USABLE_RATINGS_SQL)
    assert set(factors) == {("user", row[0]) for row in ratings} | {
        ("movie", row[1]) for row in ratings
    }
    assert all((vector >= 0).all() for vector in factors.values())
    rmse = root_mean_square(
        factors["user", user] @ factors["movie", movie] - rating
        for user, movie, rating in ratings
    )
    assert rmse <= 0.6 * statistics.stdev(rating for *_, rating in ratings)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_fold_in_predicts_initial_ratings_of_new_users(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    predictions_df = recommender.als_fold_in_new_users(spark, data_dir)
    expected_sql = f"""
        WITH used AS ({USABLE_RATINGS_SQL})
        SELECT DISTINCT event_id, user_id, movie_id, rating FROM rating_feed
        WHERE {VALID_RATING_PREDICATE} AND movie_id IN (SELECT movie_id FROM used) AND user_id NOT IN (SELECT user_id FROM used)"""
    assert_same_rows(
        predictions_df.drop("prediction"), fetch_sql_rows(data_dir, expected_sql)
    )
    ratings, predictions = np.array(
        predictions_df.select("rating", "prediction").collect()
    ).T
    assert root_mean_square(predictions - ratings) < ratings.std()


def test_jobs_handle_empty_tables(spark, empty_dir):
    expected = {
        recommender.als_train_and_evaluate: [(0, 0, 0, None, None)],
        recommender.als_overfitting_by_rank: [
            (rank, 0, None, None, None) for rank in (10, 25, 40, 50)
        ],
        recommender.als_tune_rank_only: [
            (rank, 0.1, None, rank == 10, None, None) for rank in (10, 15, 20)
        ],
        recommender.als_holdout_predictions: [],
        recommender.als_factors: [],
        recommender.als_score_requests: [],
        recommender.als_top_movies_per_user: [],
        recommender.als_similar_movies: [],
        recommender.als_fold_in_new_users: [],
    }
    results = run_concurrently(
        spark, [partial(job, spark, empty_dir) for job in expected]
    )
    for result_df, expected_rows in zip(results, expected.values()):
        assert_same_rows(result_df, expected_rows)


@pytest.mark.parametrize("keep_unknown", [False, True])
def test_large_model_predicts_without_joining_factors_to_each_pair(spark, keep_unknown):
    rng = np.random.default_rng(4)
    session = session_with_task_rows(spark, 40)
    users, movies = (
        {n << 33: rng.random(3).tolist() for n in range(size)} for size in (9, 60)
    )
    factor_dfs = [
        session.createDataFrame(list(factors.items())) for factors in (users, movies)
    ]
    model = FactorModel(
        factor_dfs[0].toDF("user_id", "factors"),
        factor_dfs[1].toDF("movie_id", "factors"),
        3,
        None,
    )
    pairs = [
        ("asked", *pair)
        for pair in [*product([*users, 1, None], [*movies, 1, None]), *[(0, 0)] * 50]
    ]
    scored_df = model.predict(
        session.createDataFrame(pairs, "note string, user_id bigint, movie_id bigint"),
        keep_unknown,
    )
    scores = {
        (user, movie): float(np.dot(users[user], movies[movie]))
        for user, movie in product(users, movies)
    }
    assert_same_rows(
        scored_df,
        [
            (*row, scores.get(row[1:]))
            for row in pairs
            if keep_unknown or row[1:] in scores
        ],
    )
    assert "user_id_factors" not in physical_plan(scored_df)


def spy_on_fits(monkeypatch):
    """Patch `ALS.fit` to record each call's checkpoint interval, user block count and number of concurrent fits."""
    fit_calls = []
    active_fits = []
    original_fit = als.ALS.fit

    def fit_spy(estimator, df):
        active_fits.append(estimator)
        fit_calls.append(
            (
                estimator.getCheckpointInterval(),
                estimator.getNumUserBlocks(),
                len(active_fits),
            )
        )
        model = original_fit(estimator, df)
        active_fits.remove(estimator)
        return model

    monkeypatch.setattr(als.ALS, "fit", fit_spy)
    return fit_calls
