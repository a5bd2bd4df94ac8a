"""Shared infrastructure for streaming jobs.

Late data is never dropped, so a watermark could never evict entries from Spark's state store, and each run
would start by loading all of them. The queries are therefore stateless. Jobs keep their state in Parquet
logs instead, and each micro-batch reads only the days it affects.
"""

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lockstep.errors import InputError
from lockstep.sources.feeds import read_table_stream
from lockstep.sources.tables import Table
from lockstep.storage import folders
from lockstep.storage.scratch import resolve_job_folder

DEFAULT_BATCHES = 3


@dataclass(frozen=True)
class StreamJob:
    """A streaming job and the folder that holds its checkpoint and output.

    Restarting the job with the same folder resumes from the checkpoint.
    """

    spark: SparkSession
    folder: str
    batches: int = DEFAULT_BATCHES

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        output_dir: str | None,
        name: str,
        batches: int,
        **options,
    ) -> "StreamJob":
        """Start or resume a job. A checkpoint is valid only for the same `name` and `options`, so a mismatch fails."""
        folder = resolve_job_folder(spark, output_dir, name)
        marker = f"{name}.{hashlib.sha256(json.dumps(options, sort_keys=True).encode()).hexdigest()[:16]}"
        existing_markers = folders.names_in(spark, f"{folder}/_options")
        if not existing_markers:
            folders.create_marker(spark, f"{folder}/_options/{marker}")
        elif marker not in existing_markers:
            raise InputError(
                f"{folder} holds the progress of another job, or of other options; name a new folder"
            )
        return cls(spark, folder, batches)

    def has_progress(self) -> bool:
        """Return whether a checkpoint exists, meaning an earlier run may have consumed input."""
        return folders.exists(self.spark, f"{self.folder}/progress")

    def feed(self, table: Table, data_dir: str, *columns: str) -> DataFrame:
        """Read an input table as a stream, selecting `columns` (all by default)."""
        schema = table.load(self.spark, data_dir).select(*(columns or ["*"])).schema
        return read_table_stream(
            self.spark,
            table.path(data_dir),
            schema,
            f"{self.folder}/feeds/{table.name}",
            self.batches,
        )

    def run(
        self,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, str], object],
        rereads: bool = True,
    ) -> None:
        """Call `batch_handler` on each available micro-batch, with a label that is stable across replays.

        If `rereads` is true, the batch is cached during the call so that its files are read only once.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            try:
                batch_handler(
                    batch.persist() if rereads else batch, f"batch-{batch_id}"
                )
            finally:
                batch.unpersist()

        writer = stream.writeStream.foreachBatch(process_batch).trigger(
            availableNow=True
        )
        writer.start(checkpointLocation=f"{self.folder}/progress").awaitTermination()
