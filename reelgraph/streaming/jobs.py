"""Streaming jobs that replay the tables in a data directory as several micro-batches.

When rerun with the same `output_dir`, a job resumes from its checkpoint and processes newly added rows. It fails
if previously processed rows or its base table have changed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelgraph.plans.recommender import fit_on_history
from reelgraph.sources.csv_files import read_lines, read_unpacked, unpack_files
from reelgraph.sources.models import read_model, write_model
from reelgraph.sources.outputs import Outputs
from reelgraph.sources.tables import read_table, table_path
from reelgraph.streaming import graphs, ratings
from reelgraph.streaming.runner import batched_reader, stage_new_rows, stream_table


def stream_ingest_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each arriving CSV file exactly once and count its valid, invalid and skipped lines."""
    outputs = Outputs(spark, "stream_ingest_csv", output_dir)
    for index, increment in enumerate(
        stage_new_rows(data_dir, "rating_lines", outputs)
    ):
        outputs.once(f"csv/{index}", partial(unpack_files, increment))
    reader = batched_reader(read_lines(spark.read, outputs.path("csv/*/parts")))
    lines = read_unpacked(spark, reader, outputs.path("csv/*"))
    return ratings.ingest_lines(lines, outputs.folder)


def stream_movie_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each movie's rating count and mean rating from the rating feed."""
    outputs = Outputs(spark, "stream_movie_stats", output_dir)
    return ratings.track_movie_stats(
        _stream_rating_feed(data_dir, outputs), outputs.path("movie_stats")
    )


def stream_user_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each user's rating count by adding feed events to the historical counts."""
    outputs = _outputs_for_base_table(
        "ratings", spark, data_dir, "stream_user_activity", output_dir
    )
    history = read_table(spark, data_dir, "ratings")
    return ratings.track_user_activity(
        history, _stream_rating_feed(data_dir, outputs), outputs.path("user_activity")
    )


def stream_daily_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the daily rating count and mean by event time; a late event updates the day it was rated on."""
    outputs = Outputs(spark, "stream_daily_ratings", output_dir)
    return ratings.track_daily_ratings(
        _stream_rating_feed(data_dir, outputs), outputs.path("daily_ratings")
    )


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest rating for each user and movie by upserting from the feed."""
    outputs = Outputs(spark, "stream_latest_ratings", output_dir)
    return ratings.track_latest_ratings(
        _stream_rating_feed(data_dir, outputs), outputs.path("latest_ratings")
    )


def stream_model_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the daily error and coverage of a model trained once on historical ratings and reused on restart."""
    outputs = _outputs_for_base_table(
        "ratings", spark, data_dir, "stream_model_error", output_dir
    )
    model = read_model(
        spark,
        outputs.once(
            "model", lambda path: write_model(fit_on_history(spark, data_dir), path)
        ),
    )
    return ratings.track_model_error(
        model, _stream_rating_feed(data_dir, outputs), outputs.path("daily_errors")
    )


def stream_corating_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the strong co-rating edges between users from the feed, using the historical weight threshold."""
    outputs = _outputs_for_base_table(
        "ratings", spark, data_dir, "stream_corating_edges", output_dir
    )
    history = read_table(spark, data_dir, "ratings")
    return graphs.track_strong_edges(
        history, _stream_rating_feed(data_dir, outputs), outputs.path("network")
    )


def stream_friend_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the connected components of the social graph as friendships stream in."""
    outputs = _outputs_for_base_table(
        "people", spark, data_dir, "stream_friend_components", output_dir
    )
    links = stream_table(data_dir, "friendships", outputs)
    return graphs.track_components(
        read_table(spark, data_dir, "people"), links, outputs.path("components")
    )


def _outputs_for_base_table(
    table: str, spark: SparkSession, data_dir: str, job: str, output_dir: str | None
) -> Outputs:
    outputs = Outputs(spark, job, output_dir, inputs=[table_path(data_dir, table)])
    outputs.refuse_changed_inputs()
    return outputs


def _stream_rating_feed(data_dir: str, outputs: Outputs) -> DataFrame:
    return stream_table(data_dir, "rating_feed", outputs)
