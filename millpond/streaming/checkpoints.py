"""Checkpoint locations for streaming queries."""

from pyspark.sql import SparkSession

from millpond.files import Files


class Checkpoints:
    """Manages one checkpoint per stream, under ``<base_path>/<stream_name>/<generation>``."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._base = base_path.rstrip("/")
        self.files = Files(spark, self._base)

    def folder(self, stream_name: str) -> str:
        """Return the root directory for all of the stream's saved state."""
        return f"{self._base}/{stream_name}"

    def generation(self, stream_name: str) -> int:
        """Return the number of times the checkpoint has been reset."""
        return max(
            (
                int(entry)
                for entry in self.files.names(self.folder(stream_name))
                if entry.isdigit()
            ),
            default=0,
        )

    def location(self, stream_name: str) -> str:
        """Return the stream's current checkpoint directory."""
        return f"{self.folder(stream_name)}/{self.generation(stream_name)}"

    def reset(self, stream_name: str) -> None:
        """Start a new generation so the next run reads the feed from the beginning. The old checkpoint is kept."""
        self.files.make_folder(
            f"{self.folder(stream_name)}/{self.generation(stream_name) + 1}"
        )
