"""Session setup and the shared folder where jobs keep intermediate and output tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. On a cluster set spark.sql.shuffle.partitions
# to the data size (about 128-256 MB per partition); AQE coalesces small ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", app_name: str = "roastery", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings above; ``extra`` overrides or adds settings."""
    b = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir`` / the context's checkpoint dir).

    When a local session names none (as in tests), a fresh local folder is made
    and set as the checkpoint directory. A cluster must name one: its machines
    don't see each other's local folders.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="roastery-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def source_folder(spark: SparkSession, label: str, source: str) -> str:
    """The folder under the shared folder that belongs to one source folder, the same for every job."""
    return f"{shared_dir(spark)}/{label}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared folder and return it.

    Used at reuse points (the panel, a candidate set that is ranked several
    times) so later plans start from stored rows instead of repeating the
    whole upstream plan. The checkpoint survives the loss of executors.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_rows(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder under the shared folder and read back.

    A checkpoint keeps the size that was estimated for its plan, which every
    join multiplies. Files have their true size, so Spark broadcasts them in
    later joins only if they are small enough.
    """
    folder = run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
