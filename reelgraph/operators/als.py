"""A non-negative matrix factorisation recommender, trained with MLlib's alternating least squares (ALS)."""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    struct,
)

from reelgraph.functions.hashing import SEED, bucket
from reelgraph.functions.numeric import dot
from reelgraph.kernels.vectors import score_pairs, solve_non_negative
from reelgraph.operators.ratings import CELL_KEY_COLUMNS
from reelgraph.operators.skew import balanced_join, fits_in_one_task, hot_keys
from reelgraph.operators.tables import create_literal_df, union_with_label
from reelgraph.session import MAX_TASKS, run_concurrently, task_count, task_rows
from reelgraph.storage import (
    materialize,
    materialize_with,
    release_shuffles,
    shared_root,
)

# Prime, so that encoded ids are distributed evenly over any number of blocks.
CODE_BUCKETS = 1_021
MIN_ROWS_PER_BLOCK = 40_000
# Lineage since the last checkpoint is deserialised recursively in each task and recomputed after executor loss.
ITERATIONS_PER_CHECKPOINT = 5
# Per-core budget of in-flight shuffle values. Each half-iteration shuffles up to rows * rank values.
SHUFFLED_VALUES_PER_CORE = 16_000_000
# Number of factor values that count as one row towards the per-task row limit.
VALUES_PER_HELD_ROW = 8


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. Regularisation is `reg_param` scaled by each user's or movie's row count.

    MLlib initialises factors randomly per block. Set `n_blocks` for reproducible factors across clusters.
    """

    rank: int = 10
    reg_param: float = 0.1
    max_iter: int = 10
    seed: int = SEED
    n_blocks: int | None = None


DEFAULT_ALS_SETTINGS = AlsSettings()


@dataclass(frozen=True)
class FactorModel:
    """A fitted model: `users (user_id, factors)`, `movies (movie_id, factors)` and the mean training rating."""

    users: DataFrame
    movies: DataFrame
    rank: int
    mean_rating: float | None

    def predict(self, pairs: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add an unclipped `prediction` column.

        Pairs with an unseen user or movie are dropped, or get a null prediction if `keep_unknown` is set.
        """
        if not fits_in_one_task(self.movies):
            scored = self._predict_in_tiles(pairs)
            return (
                scored if keep_unknown else scored.filter(col("prediction").isNotNull())
            )
        scored = pairs
        how = "left" if keep_unknown else "inner"
        for key, factors in zip(CELL_KEY_COLUMNS, (self.users, self.movies)):
            scored = balanced_join(
                scored,
                factors.toDF(key, f"{key}_factors"),
                key,
                how,
                hot_keys(pairs, key),
            )
        return scored.select(
            *pairs.columns,
            dot("user_id_factors", "movie_id_factors", self.rank).alias("prediction"),
        )

    def factor_rows(self) -> DataFrame:
        """Return all factors in long format: `(side, id, position, value)`."""
        sides = {
            "user": self.users.toDF("id", "factors"),
            "movie": self.movies.toDF("id", "factors"),
        }
        return union_with_label("side", sides).select(
            "side", "id", posexplode("factors").alias("position", "value")
        )

    def _predict_in_tiles(self, pairs: DataFrame) -> DataFrame:
        """Score pairs by tile, shuffling each factor vector once per tile that needs it.

        Two joins would instead shuffle a vector with every pair. A tile is one user block by one movie block.
        Its task keeps their vectors in memory and streams the pairs.
        """
        spark = pairs.sparkSession
        n_values = (self.users.count() + self.movies.count()) * self.rank
        n_pairs = pairs.count()
        max_task_values = VALUES_PER_HELD_ROW * task_rows(spark)
        blocks_for_memory = min(
            n_values / max_task_values,
            math.sqrt(2 * n_pairs * self.rank / max_task_values),
        )
        n_blocks = math.ceil(
            max(
                math.sqrt(task_count(spark, n_pairs, MIN_ROWS_PER_BLOCK)),
                blocks_for_memory,
            )
        )
        tile = bucket(n_blocks, "user_id").cast("bigint") * n_blocks + bucket(
            n_blocks, "movie_id"
        )
        # Use empty arrays as placeholders: Arrow writes long runs of them much faster than nulls.
        rows = pairs.select(
            tile.alias("tile"),
            struct(*pairs.columns).alias("pair"),
            array().alias("factors"),
        )
        for side, (key, factors) in enumerate(
            zip(CELL_KEY_COLUMNS, (self.users, self.movies))
        ):
            tiles_by_id = pairs.groupBy(col(key).alias("id")).agg(
                collect_set(tile).alias("tile")
            )
            replicated = (
                factors.toDF("id", "factors")
                .join(tiles_by_id, "id")
                .withColumn("tile", explode("tile"))
            )
            rows = rows.unionByName(
                replicated.withColumn("side", lit(side)), allowMissingColumns=True
            )
        n_tasks = min(n_blocks**2, MAX_TASKS)
        partitioned = rows.repartitionById(n_tasks, (col("tile") % n_tasks).cast("int"))
        vectors_first = partitioned.sortWithinPartitions(
            2 * col("tile") + col("side").isNull().cast("int")
        )
        schema = rows.select(
            "pair.*", lit(None).cast("double").alias("prediction")
        ).schema
        return vectors_first.mapInArrow(
            partial(score_pairs, keys=CELL_KEY_COLUMNS), schema
        )


@dataclass(frozen=True)
class Codes:
    """A mapping from each 64-bit id in column `key` to an index below `span`, since MLlib requires 32-bit ids."""

    key: str
    table: DataFrame
    span: int

    @classmethod
    def of(cls, ratings: DataFrame, key: str) -> "Codes":
        """Build the mapping, numbering ids within hash buckets to avoid a single-partition sort."""
        ids = (
            ratings.select(key)
            .distinct()
            .withColumn("bucket", bucket(CODE_BUCKETS, key))
        )
        index_in_bucket = (
            row_number().over(Window.partitionBy("bucket").orderBy(key)) - 1
        )
        mapping = ids.select(
            key, (index_in_bucket * CODE_BUCKETS + col("bucket")).alias("id")
        )
        table, metrics = materialize_with(mapping, last=F.max("id"))
        return cls(key, table, (metrics["last"] or 0) + 1)

    def encode(self, df: DataFrame, output_col: str, hot_ids: list) -> DataFrame:
        """Replace the ids in `df` with encoded ids in `output_col`. `hot_ids` lists the skewed join keys."""
        return balanced_join(
            df, self.table.toDF(self.key, output_col), self.key, hot=hot_ids
        ).drop(self.key)

    def decode(self, factors: DataFrame) -> DataFrame:
        """Map MLlib's `(id, features)` back to the original ids and materialize the result."""
        joined = self.table.join(factors, "id")
        return materialize(
            joined.select(
                self.key, col("features").cast("array<double>").alias("factors")
            )
        )


@dataclass(frozen=True)
class TrainingSet:
    """Rating `rows` with encoded ids, materialized once for reuse across model fits.

    MLlib processes all rows of an id in one block, so a hot id makes its block a straggler.
    """

    rows: DataFrame
    n_rows: int
    mean_rating: float | None
    users: Codes
    movies: Codes

    @classmethod
    def of(cls, ratings: DataFrame) -> "TrainingSet":
        """Encode the ids of `(user_id, movie_id, rating)` rows. Extra columns, such as a fold, are preserved."""
        jobs = [
            partial(func, ratings, key)
            for func in (Codes.of, hot_keys)
            for key in CELL_KEY_COLUMNS
        ]
        users, movies, hot_users, hot_movies = run_concurrently(
            ratings.sparkSession, jobs
        )
        encoded = movies.encode(
            users.encode(ratings, "user", hot_users), "item", hot_movies
        )
        rows, metrics = materialize_with(encoded, mean_rating=avg("rating"))
        return cls(rows, metrics["n_rows"], metrics["mean_rating"], users, movies)

    def fit(self, settings: AlsSettings = DEFAULT_ALS_SETTINGS) -> FactorModel:
        """Fit a model on all rows. An empty training set produces a model with no factors."""
        spark = self.rows.sparkSession
        if not self.n_rows:
            users, movies = (
                create_literal_df(spark, [], f"{key} bigint, factors array<double>")
                for key in CELL_KEY_COLUMNS
            )
            return FactorModel(users, movies, settings.rank, None)
        als_model = run_als(
            self.rows,
            self.n_rows,
            settings,
            task_count(spark, self.n_rows, MIN_ROWS_PER_BLOCK),
        )
        return self.model_of(
            als_model.userFactors, als_model.itemFactors, settings.rank
        )

    def model_of(
        self, user_factors: DataFrame, movie_factors: DataFrame, rank: int
    ) -> FactorModel:
        """Build a materialized model from encoded `(id, features)` tables, restoring the original ids."""
        decode_jobs = [
            partial(self.users.decode, user_factors),
            partial(self.movies.decode, movie_factors),
        ]
        return FactorModel(
            *run_concurrently(self.rows.sparkSession, decode_jobs),
            rank,
            self.mean_rating,
        )


def max_concurrent_fits(spark: SparkSession, n_rows: int, rank: int) -> int:
    """Return how many fits of this size may run concurrently.

    A large fit already uses all cores, so running a second one only increases disk usage.
    """
    return max(
        1,
        SHUFFLED_VALUES_PER_CORE
        * spark.sparkContext.defaultParallelism
        // max(n_rows * rank, 1),
    )


def run_als(
    encoded_ratings: DataFrame, n_rows: int, settings: AlsSettings, n_blocks: int
) -> ALSModel:
    """Fit non-negative, explicit-feedback ALS on encoded `(user, item, rating)` rows.

    Uses `n_blocks` blocks unless `settings` overrides it. MLlib keeps all shuffle files on disk until the next
    checkpoint, so large fits checkpoint every iteration.
    """
    spark = encoded_ratings.sparkSession
    n_blocks = settings.n_blocks or n_blocks
    is_large = n_rows * settings.rank > SHUFFLED_VALUES_PER_CORE
    if is_large:
        release_shuffles(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(shared_root(spark))
    estimator = ALS(
        rank=settings.rank,
        regParam=settings.reg_param,
        maxIter=settings.max_iter,
        seed=settings.seed,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        checkpointInterval=1 if is_large else ITERATIONS_PER_CHECKPOINT,
        nonnegative=True,
        coldStartStrategy="drop",
    )
    return estimator.fit(encoded_ratings)


def als_fit(
    ratings: DataFrame, settings: AlsSettings = DEFAULT_ALS_SETTINGS
) -> FactorModel:
    """Fit a model on valid `(user_id, movie_id, rating)` rows, without deduplicating them."""
    return TrainingSet.of(ratings.select(*CELL_KEY_COLUMNS, "rating")).fit(settings)


def solve_factors(
    ratings: DataFrame, key: str, fixed: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Solve regularised non-negative least squares for `(key, factors)`, given the other side's `fixed` factors.

    The normal equations are aggregated in Spark, so each id needs one small system regardless of its row count.
    """
    if settings.reg_param <= 0:
        raise ValueError(f"reg_param must be positive, not {settings.reg_param}")
    dims = range(settings.rank)
    upper_triangle = [
        (i, j, settings.reg_param * (i == j)) for i in dims for j in dims[i:]
    ]
    products = [
        expr(f"sum(factors[{i}] * factors[{j}] + {ridge}D) AS a{i}_{j}")
        for i, j, ridge in upper_triangle
    ]
    rhs = array(*(expr(f"sum(factors[{i}] * rating)") for i in dims)).alias("b")
    sums = (
        balanced_join(ratings, fixed, fixed.columns[0])
        .groupBy(col(key).alias("id"))
        .agg(rhs, *products)
    )
    matrix = expr(
        "array({})".format(
            ", ".join(f"a{min(i, j)}_{max(i, j)}" for i in dims for j in dims)
        )
    )
    systems = sums.select("id", matrix.alias("A"), "b")
    return systems.mapInArrow(
        solve_non_negative, "id bigint, factors array<double>"
    ).toDF(key, "factors")
