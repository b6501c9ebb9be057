"""Session helpers: UTC time, adaptive execution and a shared checkpoint folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "sitecorpus") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE with skew handling, no UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Stored times are UTC instants; render and parse them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir`` as the cluster configures it.  Only a
    local session without that setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sitecorpus-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the checkpoint root for a job's written intermediate tables."""
    import uuid

    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` over all cores: a table of fewer parts than cores is spread by ``key``, others stay as they are.

    Jobs that work hard on each row use it for tables read from few files.
    A large table comes in many parts, so its rows don't move.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if df.rdd.getNumPartitions() < cores else df


#: Keyed state needs RocksDB.  Its logs get no room in advance, which would cost each small partition several megabytes.
KEYED_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Start streams with keyed state inside; they keep these settings, and the session gets its own back."""
    before = {name: spark.conf.get(name, None) for name in KEYED_STATE}
    try:
        for name, value in KEYED_STATE.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


_SHIPPED_ATTR = "_sitecorpus_shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per SparkContext.

    Jobs that run Python on executors (the page parser, the sitemap reader)
    call this.  In local mode it zips the package and adds it with
    ``addPyFile``, the programmatic form of ``--py-files``; on a cluster the
    package must be installed on the executors or submitted with
    ``--py-files``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, _SHIPPED_ATTR, False):
        return
    if not sc.master.startswith("local"):
        # On a cluster the package is installed on the executors or passed
        # with --py-files; nothing is written to a machine-local folder.
        setattr(sc, _SHIPPED_ATTR, True)
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="sitecorpus-pyfiles-")
    archive = os.path.join(out_dir, "sitecorpus.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("sitecorpus", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(archive)
    setattr(sc, _SHIPPED_ATTR, True)
