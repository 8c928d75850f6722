"""Spark session settings and the shared working folder.

Every job in this package is written against the public DataFrame API and
relies on Catalyst and adaptive query execution (AQE) for join choice,
partition coalescing and skew splitting. ``build_session`` sets the options
those plans assume; a cluster deployment sets the same keys in its own
configuration instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Options every job assumes. Timestamps in the tables are wall-clock values
# without zone, so the session zone only matters for conversions; UTC keeps
# them stable across machines.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Tasks fill the cores; numpy threads inside them would only compete.
    "spark.executorEnv.OMP_NUM_THREADS": "1",
}


def build_session(master: str = "local[*]", app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the options the jobs expect.

    ``shuffle_partitions`` should be sized so one shuffle partition holds a
    few hundred megabytes at the target scale; AQE coalesces them when the
    data is smaller.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and published outputs
    below it so that any executor can read them after a restart. When the
    setting is absent and Spark runs in local mode (one machine, so a local
    folder is shared by every task) a fresh folder is created and recorded
    in the session. On a cluster the setting is required.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="ledgerlens-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def run_folder(spark: SparkSession, label: str) -> str:
    """The path of a new, unique folder below the checkpoint root for one job run.

    Nothing is created here: Spark's writers make the folder on whichever file
    system the root names.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def store_once(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return it read from there.

    Cuts the lineage, survives lost executors, and gives Spark the real size
    of the rows, so that it broadcasts them in a join only when they are small.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Hadoop can reach."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
