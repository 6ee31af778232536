"""Input tables and their declared schemas. Each is stored as Parquet at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "rating_lines": "file_name string, line_no bigint, line string",
    "rating_feed": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, rated_at bigint, received_at timestamp"
    ),
    "score_requests": "request_id bigint, user_id bigint, movie_id bigint",
    "people": "id string, name string, age bigint",
    "friendships": "src string, dst string, relationship string",
    "edge_removals": "src string, dst string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
