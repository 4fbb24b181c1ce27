"""Session helpers: shared storage location, version ids and recommended settings."""

from __future__ import annotations

import contextlib
import tempfile
import threading
import time
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

# Settings for large runs; callers pass them to ``SparkSession.builder.config``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}

LAKE_CONF = "pricewright.lake.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When it is unset and the session runs in local mode, a fresh local folder
    is set as the checkpoint directory; on a cluster an unset value is an error.
    """
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if sc.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="pricewright-")
        sc.setCheckpointDir(d)
        return d
    raise RuntimeError("spark.checkpoint.dir must name a shared folder")


def lake_root(spark: SparkSession) -> str:
    """Root folder of published tables: ``pricewright.lake.dir``, else a folder
    under the shared checkpoint directory."""
    d = spark.conf.get(LAKE_CONF, None)
    return d.rstrip("/") if d else f"{shared_dir(spark)}/pricewright-lake"


def new_version() -> str:
    """A sortable, unique version id (milliseconds, then a random suffix)."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


class RunLocked(RuntimeError):
    """Another run holds the lock."""


class run_lock:
    """Exclusive lock for one job, held by a marker file on the shared file system.

    A live run renews its marker. One that was not renewed for ``lease`` seconds
    belongs to a run that died: it stays where it is, and the next run takes the lock
    with a marker of the next number. Of runs that try at once, one can create it."""

    def __init__(self, spark: SparkSession, folder: str, name: str, lease: float = 600):
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._folder = self._new_path(f"{folder}/_locks/{name}")
        self._fs = self._folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._lease, self._done = lease, threading.Event()

    def __enter__(self) -> "run_lock":
        self._fs.mkdirs(self._folder)
        markers = {int(s.getPath().getName()): time.time() - s.getModificationTime() / 1000
                   for s in self._fs.listStatus(self._folder)}
        self._path = self._new_path(self._folder, str(max(markers, default=0) + 1))
        if min(markers.values(), default=self._lease) < self._lease or not self._fs.createNewFile(self._path):
            raise RunLocked(f"{self._folder.toString()} is held by another run")
        self._renewal = threading.Thread(target=self._renew, daemon=True)
        self._renewal.start()
        return self

    def _renew(self) -> None:
        while not self._done.wait(self._lease / 4):
            with contextlib.suppress(Py4JError):  # tried again in time
                self._fs.create(self._path, True).close()

    def __exit__(self, *exc) -> None:
        self._done.set()
        self._renewal.join()
        self._fs.delete(self._path, False)
