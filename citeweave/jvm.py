"""Wrappers for the few APIs that PySpark exposes only through its JVM gateway."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it exists."""
        self._files.create(self._make_path(self._path, name), False).close()


class ScratchFolder(Folder):
    """A new, uniquely named temporary directory that is deleted when the application exits.

    This is the only place where the library deletes anything, and it deletes only paths that it generated.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/citeweave-{uuid.uuid4().hex}")
        self._issued: set[str] = set()
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def new_path(self, prefix: str) -> str:
        """Allocate a unique path inside the directory."""
        path = f"{self.path}/{prefix}-{uuid.uuid4().hex}"
        self._issued.add(path)
        return path

    def release(self, path: str) -> None:
        """Recursively delete a path allocated by :meth:`new_path`. Any other path raises ``KeyError``."""
        self._issued.remove(path)
        self._files.delete(self._make_path(path), True)


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate without running a job. It overestimates joins and ignores ``explode`` growth."""
    return int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def file_count(df: DataFrame) -> int:
    """Return the number of input files without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def scanned_paths(df: DataFrame) -> set[str]:
    """Return the root paths of all file scans in the query plan."""
    paths = set()
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if (
            leaf.nodeName() == "LogicalRelation"
            and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            paths.update(
                leaf.relation().location().rootPaths().mkString("\n").split("\n")
            )
    return paths


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def generate_seeds(spark: SparkSession, seed: int) -> Iterator[int]:
    """Yield the infinite sequence of seeds that MLlib estimators derive from ``seed``."""
    rng = spark._jvm.java.util.Random(seed)
    while True:
        yield rng.nextLong()


def sample_gamma(
    spark: SparkSession, shape: float, num_samples: int, seed: int
) -> np.ndarray:
    """Sample from a gamma distribution with mean 1, using the same random number generator as MLlib."""
    jvm = spark._jvm
    seed_array = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    # Py4J would pass a small seed as a 32-bit int, which produces a different random sequence.
    seed_array[0], seed_array[1] = (
        np.array([seed >> 32, seed & 0xFFFFFFFF]).astype(np.int32).tolist()
    )
    rng = getattr(jvm, "org.apache.commons.math3.random.MersenneTwister")(seed_array)
    basis = getattr(jvm, "breeze.stats.distributions.RandBasis")(rng)
    gamma = getattr(jvm, "breeze.stats.distributions.Gamma")(shape, 1 / shape, basis)
    buffer = getattr(jvm, "java.nio.ByteBuffer").allocate(8 * num_samples)
    buffer.asDoubleBuffer().put(
        gamma.sample(num_samples).toArray(
            getattr(jvm, "scala.reflect.ClassTag").Double()
        )
    )
    return np.frombuffer(buffer.array(), ">f8").astype(float)
