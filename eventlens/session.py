"""Session settings and shared scratch locations.

All times in this library are UTC instants; the session zone is pinned to UTC so that
``TimestampType`` values render the same on every executor.
"""

from __future__ import annotations

import io
import os
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC rendering, adaptive execution (partition coalescing and
# skew-join splitting at runtime) and Arrow for the few Python steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (windows, join buffers, keyed rules) lives in RocksDB on local disk with
    # changelog checkpoints, not on the JVM heap, so large state does not pressure the executors.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "eventlens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's settings; extra ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs depend on in an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared folder")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's intermediate output."""
    return f"{checkpoint_root(spark)}/eventlens/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and return a frame reading it.

    Used where one intermediate result feeds several branches of a plan (Spark would otherwise
    recompute it per branch). The checkpoint is reliable storage, so losing an executor later
    does not lose the result, and the lineage behind it is cut.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession) + "/eventlens/rdd-checkpoints")
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor (once per context).

    The package is zipped in memory, written under the shared checkpoint folder through Hadoop's
    file system API, and added with ``addPyFile``, so jobs that run Python on the executors do not
    depend on how the executors' Python path is set up.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{checkpoint_root(spark)}/eventlens/package-{uuid.uuid4().hex[:12]}/eventlens.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    stream = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
