"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every ledger job relies on: UTC wall clock, adaptive execution with
# skew splitting, and Arrow for the few Python steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A busy user's rows are split in a join by user even where the next step groups by user.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "ledgerline", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it. A local session
    without the setting gets a fresh temporary folder; a cluster session without
    it is an error, because a machine-local folder would not survive the loss of
    an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ledger jobs")
    folder = tempfile.mkdtemp(prefix="ledgerline-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/ledgerline/{name}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``ledgerline`` importable by the Python workers of this application.

    Steps that run Python on the executors (the posting fold, streaming state
    functions) need the package there. A deployment normally ships it with
    ``--py-files``; when that was not done, the package is zipped once per
    application and added with ``addPyFile``, which serves it to every
    executor. The archive goes to the shared folder when that is a local path,
    and otherwise to a folder of the driver, from where ``addPyFile`` copies it.
    """
    import os
    import zipfile

    import ledgerline

    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(ledgerline.__file__))
    shared = shared_dir(spark)
    if "://" in shared and not shared.startswith("file://"):
        folder = tempfile.mkdtemp(prefix="ledgerline-pkg-")
    else:
        local = shared[len("file:"):] if shared.startswith("file:") else shared
        folder = os.path.join(local, "ledgerline", "package", uuid.uuid4().hex)
        os.makedirs(folder)
    archive = os.path.join(folder, "ledgerline.zip")
    with zipfile.ZipFile(archive, "w") as zipped:
        for dirpath, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zipped.write(full, os.path.relpath(full, os.path.dirname(root)))
    context.addPyFile(archive)
    _SHIPPED.add(context.applicationId)


def checkpointed(df):
    """``df.checkpoint()`` into the shared folder: the lineage is cut and the rows are stored reliably."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
