"""Read and write binary files using Spark's built-in data sources.

This works on any file system Spark supports, and failed or retried tasks leave no partial files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit, substring, substring_index

from reelgraph.llm.batches import limit_batch_bytes


def write_frames(
    frames: DataFrame, path: str, terminator: bytes, frames_per_file: int
) -> None:
    """Concatenate the binary column `frame` into files under `path`, which must not exist yet.

    Every frame must end with the ASCII byte `terminator`. It is stripped here and restored by the text writer as the
    line separator. Other bytes are written verbatim, so the usual `part-*.txt` files contain only the frames.
    """
    limit_batch_bytes(frames.sparkSession)
    body = substring("frame", lit(1), length("frame") - 1).cast("string")
    options = {
        "lineSep": terminator.decode("ascii"),
        "compression": "none",
        "maxRecordsPerFile": frames_per_file,
    }
    frames.select(body).write.options(**options).format("text").save(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Return `(file, content)` for each file directly under `path`. Files are loaded whole, up to 2 GB each."""
    limit_batch_bytes(spark)
    files = spark.read.format("binaryFile").load(path)
    return files.select(substring_index("path", "/", -1).alias("file"), "content")
