"""Task completion tracking, so that interrupted jobs can resume."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from curbline.sources.storage import Folder


class StatusStore:
    """Stores job progress in one small status file per task."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def is_finished(self, task_id: str) -> bool:
        """Return whether the task's latest attempt completed successfully."""
        return (
            self._folder.has(task_id) and self._folder.read_text(task_id) == "finished"
        )

    @contextmanager
    def working_on(self, task_id: str) -> Iterator[None]:
        """Mark the task as started, then as finished if the block exits without an exception."""
        self._folder.write_text(task_id, "started")
        yield
        self._folder.write_text(task_id, "finished")
