"""Shared folders for intermediate tables, checkpoints and job outputs.

Jobs that must cut lineage or write intermediate tables put them under the
folder the cluster names in ``spark.checkpoint.dir``, which every executor can
reach. A fresh sub-folder is taken for each use, so runs never collide.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; clickwise needs a shared folder for "
            "checkpoints and intermediate tables"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point Dataset.checkpoint() at the shared folder when the session has none yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared folder."""
    return f"{shared_dir(spark)}/clickwise/{purpose}-{uuid.uuid4().hex}"


_intermediate: ContextVar[list[str] | None] = ContextVar("intermediate", default=None)


def intermediate_path(spark: SparkSession, purpose: str) -> str:
    """A fresh path for a table that only the steps of one job read."""
    path = fresh_path(spark, purpose)
    if (made := _intermediate.get()) is not None:
        made.append(path)
    return path


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables that operators wrote in this block when it ends. Write
    their results within the block, since these are computed from those tables."""
    made: list[str] = []
    before = _intermediate.set(made)
    try:
        yield
    finally:
        _intermediate.reset(before)
        for path in made:
            fs, folder = _file_system(spark, path)
            fs.delete(folder, True)


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the complete version saved at `path`, or None if no save there has finished."""
    fs, pointer = _file_system(spark, f"{path}/CURRENT")
    if not fs.exists(pointer):
        return None
    return f"{path}/{spark.read.text(f'{path}/CURRENT').first()['value']}"


@contextmanager
def new_version(spark: SparkSession, path: str, overwrite: bool = False) -> Iterator[str]:
    """A fresh folder under `path` to write a version to. It becomes the current one when the
    block ends without an error, so readers see a whole version or none. A current version is
    an error unless `overwrite`; it stays beside the new one."""
    if current_version(spark, path) and not overwrite:
        raise FileExistsError(f"a version is already saved at {path}")
    name = f"version-{uuid.uuid4().hex}"
    yield f"{path}/{name}"
    fs, pointer = _file_system(spark, f"{path}/CURRENT")
    out = fs.create(pointer, True)
    out.write(bytearray(name, "ascii"))
    out.close()
