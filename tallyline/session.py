"""Spark session helpers: building a session and locating shared scratch space.

Jobs that cut lineage (PageRank iterations), keep streaming state or write an
intermediate report need a folder that every executor can reach. That folder
is the cluster's ``spark.checkpoint.dir``. Only when the session has none (a
local run or a test) does the library create one of its own, and it refuses to
invent a machine-local folder for a session that runs on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session gets: wall-clock times must not shift with the host
# zone, and no web UI is started.
COMMON_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state grows with the number of keys; RocksDB keeps it on disk, not in the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Extra settings for a local session only; on a cluster the partition counts
# come from the deployment (sized for the data) and are left alone.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
}


def build_session(master: str = "local[*]", app_name: str = "tallyline", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The session time zone is fixed to UTC: all times in this library are
    wall-clock ``timestamp_ntz`` values and must not shift with the host zone.
    """
    settings = dict(COMMON_SETTINGS)
    if master.startswith("local"):
        settings.update(LOCAL_SETTINGS)
    settings.update(conf)
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder). If
    neither is set and the session runs in local mode, a fresh temporary folder
    is created and registered; on a cluster an unset folder is an error, since
    a machine-local path would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="tallyline-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def reliable_checkpoint(df):
    """``df`` computed now and kept in the shared checkpoint folder, without its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, purpose: str):
    """Write ``df`` to a new work folder and read it back, so that it is computed only once."""
    path = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_without_shuffles(df, purpose: str):
    """:func:`stored`, and the shuffle files of that job go as soon as it is done.

    Otherwise they stay until the driver collects its garbage, and a loop fills the disks.
    """
    spark, cleanup = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup)
    spark.conf.set(cleanup, "true")
    try:
        return stored(df, purpose)
    finally:
        spark.conf.set(cleanup, before)


def partitioned_checkpoint(df):
    """Reliable checkpoint of ``df`` that keeps its hash partitioning.

    With adaptive execution on, a checkpointed plan reports an unknown
    partitioning, so a later join or aggregation on the same key shuffles the
    data again. Checkpointing with adaptive execution switched off for that one
    job keeps the partitioning, and joins on the key then reuse it.
    """
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return reliable_checkpoint(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/tallyline/{purpose}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, given: str | None, purpose: str) -> str:
    """``given``, or else a new work folder named for ``purpose``."""
    return given or new_work_folder(spark, purpose)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def bound_batches(spark: SparkSession, size: str = "4m") -> None:
    """From now on, hand rows to Python in batches of at most about ``size`` bytes; a limit the session has set stays.

    Spark's own limit of 10,000 rows makes batches of long texts large. The executor and each of its
    Python workers hold several copies of a batch and keep most of that memory afterwards.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, size)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the (possibly distributed) file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty if it is missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a directory."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def folder_size(spark: SparkSession, path: str) -> int:
    """Bytes of all files below ``path``."""
    fs, jpath = _fs(spark, path)
    return int(fs.getContentSummary(jpath).getLength())


def make_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file at ``path`` holding ``text`` (overwriting one that exists)."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """The text of a small marker file written by :func:`make_marker`."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
