"""Session-level helpers: where intermediate tables live and how they are cut.

Iterative jobs (region growth, walk steps, hierarchy levels) would grow their
logical plans without bound, so each round is written as a Parquet table under
the shared checkpoint folder the cluster names in ``spark.checkpoint.dir`` and
read back.  A written table survives the loss of any executor and gives the
optimizer exact size statistics for the next round.
"""

from __future__ import annotations

import itertools
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()
_cleanups: dict[str, tuple[int, str | None]] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir`` or from the context's
    checkpoint directory.  Only a local-mode session without either gets a
    fresh private folder; a cluster session without one is an error, because
    a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="graphvec-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; iterative graphvec jobs need a shared folder"
    )


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller wrote itself in this run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries begun in this block remove their shuffle files when they end.

    Spark otherwise keeps them until the driver happens to collect garbage, so a
    job of many rounds would hold the shuffles of all its rounds on disk at once.
    Blocks may overlap in threads; the session's own setting returns with the last.
    """
    session = str(spark._jsparkSession.sessionUUID())
    with _cleanup_lock:
        n, own = _cleanups.get(session) or (0, spark.conf.get(SHUFFLE_CLEANUP, None))
        _cleanups[session] = n + 1, own
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            n, own = _cleanups.pop(session)
            if n > 1:
                _cleanups[session] = n - 1, own
            elif own is None:
                spark.conf.unset(SHUFFLE_CLEANUP)
            else:
                spark.conf.set(SHUFFLE_CLEANUP, own)


class Scratch:
    """A run-private folder under the checkpoint root for materialised rounds."""

    def __init__(self, spark: SparkSession, name: str = "run"):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/graphvec-{name}-{uuid.uuid4().hex[:12]}"
        self._n = itertools.count(1)
        self._written: dict[str, str] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{next(self._n):04d}-{name}"

    def child(self, name: str) -> "Scratch":
        """A sub-folder with its own numbering, for work run in parallel threads."""
        c = Scratch.__new__(Scratch)
        c.spark, c.root, c._n, c._written = self.spark, self.path(name), itertools.count(1), {}
        return c

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return the re-read table (lineage cut)."""
        p = self._written[name] = self.path(name)
        # These tables hold mostly ids, which take up about half the space with zstd.
        with dropping_shuffles(self.spark):
            df.write.mode("overwrite").option("compression", "zstd").parquet(p)
        return self.spark.read.parquet(p)

    def remove(self, name: str) -> None:
        """Remove the table last written as ``name``, which nothing may read any more."""
        remove_folder(self.spark, self._written.pop(name))
