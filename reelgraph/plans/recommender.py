"""Jobs that train, tune, evaluate and apply the recommender."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, unix_micros, when

from reelgraph.operators import evaluation, recommend, tuning
from reelgraph.operators.als import AlsSettings, FactorModel, TrainingSet, als_fit
from reelgraph.operators.evaluation import Holdout
from reelgraph.operators.ratings import (
    CELL_KEY_COLUMNS,
    filter_valid_ratings,
    user_item_matrix,
)
from reelgraph.operators.sampling import split_ratings, train_and_test
from reelgraph.operators.skew import balanced_join
from reelgraph.operators.tables import union_with_label
from reelgraph.session import run_concurrently
from reelgraph.sources.models import ModelRegistry, write_model
from reelgraph.sources.outputs import Outputs
from reelgraph.sources.tables import read_table
from reelgraph.storage import materialize, materialize_with

# Retrained models are evaluated on the last week of events.
HELD_OUT_MICROSECONDS = 168 * 3600 * 10**6


def fit_on_history(spark: SparkSession, data_dir: str) -> FactorModel:
    """Fit an ALS model with default settings on all valid historical ratings."""
    return als_fit(filter_valid_ratings(read_table(spark, data_dir, "ratings")))


def tune_hyperparameters(holdout: Holdout, grid: tuning.Grid) -> DataFrame:
    """Run a grid search on the training set only and report the best model's test error."""
    return tuning.search_report(tuning.grid_search(holdout.train, grid), holdout.test)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the valid ratings 75/25 deterministically and assign the training rows to five folds."""
    return split_ratings(read_table(spark, data_dir, "ratings"))


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test ratings that cannot be scored because their user or movie is not in the training set."""
    holdout = _load_holdout(spark, data_dir)
    return evaluation.cold_starts(holdout.train, holdout.test)


def movie_mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of a baseline that predicts each movie's mean rating."""
    train, test = train_and_test(train_test_split(spark, data_dir))
    return evaluation.prediction_error(evaluation.predict_movie_means(train, test))


def als_train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default model on the training set and compare its test error with the mean-rating baseline."""
    holdout = _load_holdout(spark, data_dir)
    return evaluation.evaluation_report(holdout, als_fit(holdout.train))


def als_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every test rating whose user and movie appear in the training set."""
    holdout = _load_holdout(spark, data_dir)
    return als_fit(holdout.train).predict(holdout.test)


def als_overfitting_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and test error at ranks up to 50."""
    return evaluation.error_by_rank(
        _load_holdout(spark, data_dir), (10, 25, 40, 50), AlsSettings(reg_param=0.05)
    )


def als_tune_full_grid(
    spark: SparkSession, data_dir: str, grid: tuning.Grid = tuning.FULL_GRID
) -> DataFrame:
    """Tune over three ranks and three regularisation values with 5-fold CV, and report the error spread."""
    return tune_hyperparameters(_load_holdout(spark, data_dir), grid)


def als_tune_small_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune over two ranks and two regularisation values with 5-fold CV."""
    return tune_hyperparameters(_load_holdout(spark, data_dir), tuning.SMALL_GRID).drop(
        "grid_mean", "grid_stddev"
    )


def als_tune_rank_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune over three ranks at the default regularisation with 3-fold CV."""
    return tune_hyperparameters(_load_holdout(spark, data_dir), tuning.RANK_GRID).drop(
        "grid_mean", "grid_stddev"
    )


def als_fold_errors(
    spark: SparkSession, data_dir: str, grid: tuning.Grid = tuning.FULL_GRID
) -> DataFrame:
    """Report each parameter combination's per-fold errors and their spread to assess grid search stability."""
    return tuning.fold_errors(_load_holdout(spark, data_dir).train, grid)


def als_ranking_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute per-user precision@10 and recall@10 for ALS and a popularity baseline, and save the means."""
    holdout = _load_holdout(spark, data_dir)
    methods = {
        "als": lambda: recommend.top_movies(als_fit(holdout.train), holdout.train),
        "popular": lambda: materialize(recommend.popular_movies(holdout.train)),
    }
    recommendations = dict(zip(methods, run_concurrently(spark, methods.values())))
    report = materialize(evaluation.ranking_quality(holdout, recommendations))
    means = {
        name: report.agg(
            *(avg(f"{name}_{x}").alias(x) for x in ("precision", "recall"))
        )
        for name in methods
    }
    Outputs(spark, "als_ranking_quality", output_dir).write(
        "means", union_with_label("method", means)
    )
    return report


def als_retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain on history and feed, and promote the new model only if it lowers RMSE on the feed's last week."""
    registry = ModelRegistry(
        spark, Outputs(spark, "als_retrain_and_promote", output_dir).path("registry")
    )
    history = user_item_matrix(
        filter_valid_ratings(read_table(spark, data_dir, "ratings"))
    )
    received_micros = unix_micros("received_at")
    events = filter_valid_ratings(
        read_table(spark, data_dir, "rating_feed")
    ).dropDuplicates(["event_id"])
    events, metrics = materialize_with(events, latest=F.max(received_micros))
    is_held_out = lit(metrics["latest"]) - received_micros < HELD_OUT_MICROSECONDS
    train_events = user_item_matrix(events.filter(~is_held_out))

    versions, n_train = {}, {}
    for name, ratings in (
        ("current", history),
        ("retrained", history.union(train_events)),
    ):
        training_set = TrainingSet.of(ratings)
        versions[name], n_train[name] = (
            registry.add(training_set.fit()),
            training_set.n_rows,
        )
        if name == "current":
            registry.promote(versions[name])

    models = {name: registry.read(version) for name, version in versions.items()}
    report = materialize(evaluation.compare_models(models, events.filter(is_held_out)))
    rmse_by_model = dict(report.select("model", "rmse").fillna(0).collect())
    best_model_name = (
        "retrained"
        if rmse_by_model["retrained"] < rmse_by_model["current"]
        else "current"
    )
    registry.promote(versions[best_model_name])
    train_size = (
        when(col("model") == "current", n_train["current"])
        .otherwise(n_train["retrained"])
        .cast("bigint")
    )
    is_live = col("model") == best_model_name
    return report.select(
        "model",
        train_size.alias("n_train"),
        *report.columns[1:],
        is_live.alias("is_live"),
    )


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latent factors of every user and movie under their original ids."""
    return fit_on_history(spark, data_dir).factor_rows()


def als_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a model on the full history, then use it to score requests for known users and movies."""
    model = _fit_and_save_model(
        spark, data_dir, Outputs(spark, "als_score_requests", output_dir)
    )
    return model.predict(read_table(spark, data_dir, "score_requests"))


def als_top_movies_per_user(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend the ten highest-scoring unrated movies for each user, and save the model factors."""
    model = _fit_and_save_model(
        spark, data_dir, Outputs(spark, "als_top_movies_per_user", output_dir)
    )
    return recommend.top_movies(
        model, filter_valid_ratings(read_table(spark, data_dir, "ratings"))
    )


def als_similar_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find each movie's ten nearest neighbours by cosine similarity of latent factors, and save the factors."""
    return recommend.similar_movies(
        _fit_and_save_model(
            spark, data_dir, Outputs(spark, "als_similar_movies", output_dir)
        )
    )


def als_fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in the feed's new users from their initial ratings, without retraining, and predict those ratings."""
    model = fit_on_history(spark, data_dir)
    events = filter_valid_ratings(read_table(spark, data_dir, "rating_feed")).select(
        "event_id", *CELL_KEY_COLUMNS, "rating"
    )
    new_user_events = balanced_join(
        events, model.users.select("user_id"), "user_id", "left_anti"
    )
    new_user_ratings = materialize(new_user_events.select(events.columns).distinct())
    return recommend.fold_in(model, new_user_ratings).predict(new_user_ratings)


def _load_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    return Holdout.of(read_table(spark, data_dir, "ratings"))


def _fit_and_save_model(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> FactorModel:
    return write_model(fit_on_history(spark, data_dir), outputs.path("model"))
