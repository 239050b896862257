"""Session helpers: building a session, the shared checkpoint folder, lineage cuts."""

from __future__ import annotations

import gc
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app: str = "proficio", extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and the UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    # model kernels run one per core: keep each Python worker's linear algebra single-threaded
    for var in ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS", "MKL_NUM_THREADS"):
        builder = builder.config(f"spark.executorEnv.{var}", "1")
    # kernels allocate and free megabyte-sized arrays every step; keep such blocks in the
    # worker's heap instead of mapping and faulting in fresh pages each time
    builder = builder.config("spark.executorEnv.MALLOC_MMAP_THRESHOLD_", str(64 << 20)) \
        .config("spark.executorEnv.MALLOC_TRIM_THRESHOLD_", str(256 << 20))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage by checkpointing there, and streaming
    sinks keep their tables below it.  The folder must be visible to every
    executor.  Only a session whose master is ``local`` may do without the
    setting; it gets a new temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.master.split("[")[0] == "local":
        configured = tempfile.mkdtemp(prefix="proficio-checkpoints-")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


RELEASE_SECONDS = 20
_RELEASED: dict[str, float] = {}


def release(spark: SparkSession) -> bool:
    """Let Spark remove the shuffle files and checkpoints that nothing refers to any more; returns whether it was asked to.

    Spark does so when the driver collects garbage.  A driver with free memory may put that off for half an hour, while a
    job of many steps fills the disks, so long jobs call this after each step; it acts once in ``RELEASE_SECONDS`` at most.
    """
    app, now = spark.sparkContext.applicationId, time.monotonic()
    if now - _RELEASED.setdefault(app, now) < RELEASE_SECONDS:
        return False
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    _RELEASED[app] = time.monotonic()
    return True


def pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    pinned = df.checkpoint(eager=True)
    release(df.sparkSession)
    return pinned


def store_root(spark: SparkSession) -> str:
    """Folder of the tables that outlast the application: prepared data, splits, models and run ledgers.

    ``spark.proficio.store`` names it; by default it lies beside the checkpoints, below the
    folder that ``spark.checkpoint.dir`` names.  A local session without either setting keeps its tables with its checkpoints.
    """
    def setting(name: str) -> str | None:
        return spark.conf.get(name, None) or spark.sparkContext.getConf().get(name, None)
    named, shared = setting("spark.proficio.store"), setting("spark.checkpoint.dir")
    return (named or (f"{shared.rstrip('/')}/proficio-store" if shared else checkpoint_root(spark))).rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the checkpoint folder for tables a job writes."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


_SHIPPED: set[str] = set()


def ensure_importable(spark: SparkSession) -> None:
    """Make sure Python workers can import this package before a kernel runs on them.

    Installed packages (or ``--py-files``) need nothing; otherwise, once per
    application, the package is zipped on the driver and shipped with
    ``addPyFile``.
    """
    import importlib.util
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    found = sc.parallelize([0], 1).map(lambda _: importlib.util.find_spec("proficio") is not None).collect()
    if not all(found):
        package = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="proficio-pkg-"), "proficio.zip")
        with zipfile.ZipFile(archive, "w") as zf:
            for root, _, files in os.walk(package):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(root, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(package)))
        sc.addPyFile(archive)
    _SHIPPED.add(app)
