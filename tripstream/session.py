"""Session helpers: shared working folders and a local session for tools.

Intermediate and output tables go under the shared folder that the cluster
names in ``spark.checkpoint.dir``, so every executor can read them and they
survive the loss of an executor.  Only when that setting is absent (a local
run or a test) is a private folder created and registered.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide checkpoint folder, creating a local one if unset."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    if not path:
        path = tempfile.mkdtemp(prefix="tripstream-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    base = shared_dir(spark)
    return f"{base}/tripstream/{name}/{uuid.uuid4().hex}"


def local_session(app: str = "tripstream", cores: int | None = None,
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI)."""
    master = f"local[{cores}]" if cores else "local[*]"
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", os.environ.get("TRIPSTREAM_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    return spark


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through the cluster file system (local, HDFS, object stores)."""
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Create ``path`` (and parents) on the cluster file system if missing."""
    hpath, fs = _fs(spark, path)
    fs.mkdirs(hpath)
    return path


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it is missing."""
    hpath, fs = _fs(spark, path)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hpath)) if fs.exists(hpath) else []


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within the cluster file system; the target must not exist."""
    hsource, fs = _fs(spark, source)
    if not fs.rename(hsource, _fs(spark, target)[0]):
        raise OSError(f"could not move {source} to {target}")


def put_note(spark: SparkSession, path: str, value) -> None:
    """Store a small value as JSON on the cluster file system; it is there whole or not at all."""
    part = f"{path}.{uuid.uuid4().hex}"
    hpath, fs = _fs(spark, part)
    out = fs.create(hpath)
    out.write(bytearray(json.dumps(value).encode()))
    out.close()
    move(spark, part, path)


def get_note(spark: SparkSession, path: str):
    """Read what :func:`put_note` stored, or None if there is nothing."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    source = fs.open(hpath)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
    finally:
        source.close()


class OwnFolders:
    """The folders that one running job has made, which alone it may remove again."""

    def __init__(self, spark: SparkSession):
        self.spark, self.made = spark, set()

    def new(self, path: str) -> str:
        """Note that the job makes ``path`` now; a folder that is there already isn't its own."""
        if not path_exists(self.spark, path):
            self.made.add(path)
        return path

    def remove(self, path: str) -> None:
        """Remove ``path`` if this job made it, else leave it."""
        if path in self.made:
            self.made.remove(path)
            hpath, fs = _fs(self.spark, path)
            fs.delete(hpath, True)
