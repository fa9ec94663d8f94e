"""Session helpers: building a session, finding shared scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on. Adaptive execution re-plans joins from
# measured sizes (broadcast only when the side is really small) and splits
# skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "hublake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is used
    as is. Only a local session without one gets a fresh folder of its own,
    since there the machine's disk is the whole cluster's disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hublake-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(for example on HDFS or object storage) before running hublake jobs")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder.

    Jobs that must write intermediate or demonstration tables put them here,
    so they land on storage every executor can reach.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/hublake-{purpose}-{uuid.uuid4().hex[:12]}"


def write_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new scratch folder and read it back, so its size in bytes is known."""
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows of a few short texts that fit an executor's and the driver's memory with ease.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_few(written: DataFrame) -> DataFrame:
    """Have joins broadcast a written table of few rows, so that the other side isn't shuffled.

    By itself the planner does so only up to a few megabytes. Counting reads no more than
    the ends of the files.
    """
    return F.broadcast(written) if written.count() <= MAX_BROADCAST_ROWS else written


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


_SHIPPED_TO: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per application.

    Steps that run Python inside tasks (reading file headers, writing feed
    files) need the package on the executors. Installations that already
    provide it there (a wheel on every node, ``--py-files``) lose nothing;
    otherwise the package is zipped on the driver and added with
    ``addPyFile``, which Spark copies to every executor.
    """
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED_TO:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="hublake-pyfiles-")) / "hublake.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for source in sorted(package.rglob("*.py")):
            zf.write(source, source.relative_to(package.parent).as_posix())
    sc.addPyFile(str(archive))
    _SHIPPED_TO.add(sc.applicationId)
