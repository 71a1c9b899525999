"""Session helpers.

Operators never configure the session they are given; these helpers exist for
command-line runs and tests, and for finding the shared checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Settings applied by ``build_session`` where the caller set none.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Further settings that only suit a single machine.
LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    # In local mode the driver JVM is the only executor.
    "spark.driver.memory": "16g",
}


def submitted_settings() -> set[str]:
    """Names of the settings that ``spark-submit`` or its environment variables already give."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:  # started by spark-submit: its settings are in the JVM
        return {key for key, _ in SparkConf().getAll()}
    arguments = os.environ.get("PYSPARK_SUBMIT_ARGS", "")
    given = {key for key in [*DEFAULT_CONF, *LOCAL_CONF] if f"{key}=" in arguments}
    return given | ({"spark.driver.memory"} if "--driver-memory" in arguments else set())


def build_session(master: str | None = "local[*]", app: str = "moodledger", conf: dict | None = None) -> SparkSession:
    """Create a session with the library's defaults, or return the active one unchanged.

    ``master=None`` leaves the master to ``spark-submit`` or the cluster's
    defaults. A setting given in ``conf`` or at submit wins over the defaults,
    and the number of shuffle partitions is only set in local mode.
    """
    builder = SparkSession.builder.appName(app)
    if master is not None:
        builder = builder.master(master)
    if SparkSession.getActiveSession() is None:
        defaults = DEFAULT_CONF | (LOCAL_CONF if (master or "").startswith("local") else {})
        taken = submitted_settings()
        for key, value in defaults.items():
            if key not in taken:
                builder = builder.config(key, value)
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required, since executors cannot read each
    other's local folders. In local mode a private folder is created if it is absent.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="moodledger-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def checkpointed(df):
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
