"""Shared storage helpers and reliable checkpoints that survive executor loss."""

import tempfile
import uuid
from contextlib import closing

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="promptmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/promptmill-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in the checkpoint directory so that multiple plans can reuse it."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_and_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``frame`` and count its rows in the same pass."""
    checkpointed, metrics = checkpoint_with_metrics(frame, n_rows=F.count("*"))
    return checkpointed, metrics["n_rows"]


def checkpoint_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``frame`` and compute the named global aggregates in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed, observation.get


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.has(""):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._locate(""))
        ]

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def bytes_in(self, name: str) -> int:
        return self._files.getContentSummary(self._locate(name)).getLength()

    def read_note(self, name: str) -> str:
        """Return the contents of a small text file."""
        with closing(self._files.open(self._locate(name))) as stream:
            return stream.readAllBytes().decode()

    def write_note(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = self._locate(f".{name}.{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path)) as stream:
            stream.write(text.encode())
        if not self._files.rename(temp_path, self._locate(name)):
            raise OSError(f"Could not create {self.path}/{name}")

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
