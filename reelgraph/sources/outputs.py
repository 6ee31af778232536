"""Output directory management for a job run."""

import copy
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelgraph.storage import (
    new_scratch_path,
    read_text_file,
    path_fingerprint,
    write_text_file,
    write_table,
)

log = logging.getLogger(__name__)


class Outputs:
    """Named output tables under `output_dir`, which defaults to a new directory in shared storage.

    `inputs` are the paths that the run reads. A completed stage is reused only if they are unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        output_dir: str | None = None,
        inputs: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = output_dir or new_scratch_path(spark, job)
        self._origin = "\n".join(
            [job, *(path_fingerprint(spark, path) for path in inputs)]
        )
        log.info("%s keeps its tables in %s", job, self.folder)

    def given(self, settings: object) -> "Outputs":
        """Return a copy that uses the same directory but also rebuilds its stages when `settings` change."""
        outputs = copy.copy(self)
        outputs._origin += f"\n{settings!r}"
        return outputs

    def refuse_changed_inputs(self) -> None:
        """Raise if this directory was built from different inputs. Use for state that cannot be partially rebuilt."""
        marker_path = self.path("_INPUTS")
        if not (saved_fingerprint := read_text_file(self.spark, marker_path)):
            write_text_file(self.spark, marker_path, self._origin)
        elif saved_fingerprint != self._origin:
            raise ValueError(
                f"{self.folder} was built from other inputs and cannot be resumed:\n{saved_fingerprint}"
            )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table and return a DataFrame that reads from it."""
        return write_table(df, self.path(name))

    def once(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Call `write_fn` with the output path unless the output is complete and up to date; return the path."""
        path = self.path(name)
        marker_path = f"{path}/_FINISHED"
        saved_fingerprint = read_text_file(self.spark, marker_path)
        if saved_fingerprint == self._origin:
            log.info("Reusing %s", path)
            return path
        if saved_fingerprint:
            write_text_file(self.spark, marker_path, "")
        write_fn(path)
        write_text_file(self.spark, marker_path, self._origin)
        return path

    def stage(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read a stage of a resumable run, building and writing it first unless it is complete and up to date."""
        return self.spark.read.parquet(
            self.once(name, lambda path: write_table(build_fn(), path))
        )
