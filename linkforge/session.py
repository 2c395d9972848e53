"""Session helpers: a sensible local session and the shared work folder.

Jobs cut lineage with ``DataFrame.checkpoint`` or by writing tables.  Both go to
the folder named by ``spark.checkpoint.dir``, which on a cluster must be shared
storage.  Only a local session without that setting gets a fresh temporary
folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


PACKAGE_PARENT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Python UDFs are pickled by reference to their module, so workers must be
    able to import the package.  The package folder is zipped once and added
    with ``addPyFile``, which Spark copies to every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    pkg = os.path.join(PACKAGE_PARENT, "linkforge")
    fd, path = tempfile.mkstemp(prefix="linkforge-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, PACKAGE_PARENT))
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(app)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "linkforge") -> SparkSession:
    """A local session tuned for small data: AQE on, UI off, UTC, Arrow on."""
    current = os.environ.get("PYTHONPATH", "")
    if PACKAGE_PARENT not in current.split(os.pathsep):
        os.environ["PYTHONPATH"] = PACKAGE_PARENT + (os.pathsep + current if current else "")
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``.  When it is unset and the master is local,
    a new folder under the system temp directory is made and registered; on a
    cluster an unset value is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jsc_dir.isDefined():
        return jsc_dir.get()
    if path:
        spark.sparkContext.setCheckpointDir(path)
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="linkforge-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's intermediate and side outputs, inside the checkpoint folder."""
    base = checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/work/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


def local_path(path: str) -> str | None:
    """The local filesystem form of a path, or None for remote storage."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if path.startswith("/"):
        return path
    return None
