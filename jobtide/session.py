"""Session settings, scratch space and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the library's plans are written for: adaptive execution (runtime
# coalescing and skew-join splitting), UTC session time, Arrow transfer for
# the few pandas steps, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Largest dimension table that is shipped to every executor as a broadcast hash
# table, measured as JSON text. Anything above falls back to a shuffled join.
BROADCAST_MAX_BYTES = 256 << 20


def build_session(master: str = "local[*]", app: str = "jobtide",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables, stream progress and lineage checkpoints all live below it,
    so every executor sees them and they survive the loss of any one machine.
    Only a local-mode session without the setting gets a private temporary
    folder; a cluster session without it is refused.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for it "
            "before running jobs that write tables")
    root = tempfile.mkdtemp(prefix="jobtide-")
    sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Path of a fresh folder below the checkpoint root, for one run of one job.

    Spark creates the folder with the first table written into it.
    """
    return f"{checkpoint_root(spark)}/jobtide/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the checkpoint root and read it back.

    Later steps read the written table, so its lineage is cut and the loss of an
    executor never runs the steps before it again.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_checked_sizes: dict[tuple, int] = {}


def text_bytes(df: DataFrame) -> int:
    """Size of all rows of ``df`` as JSON text, summed where the rows are.

    The result is remembered for the session under the plan's semantic hash, so
    a dimension that many jobs read is measured once.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash())
    if key not in _checked_sizes:
        size = F.octet_length(F.to_json(F.struct("*"))).cast("long")
        _checked_sizes[key] = df.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    return _checked_sizes[key]


def sized_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark a dimension for broadcast only if it has at most ``max_bytes``.

    Above the bound the plain DataFrame is returned and the planner shuffles both
    sides. Measuring runs the plan of ``df`` once: use it for dimension tables, and
    plain ``F.broadcast`` where a definition bounds the rows.
    """
    return F.broadcast(df) if text_bytes(df) <= max_bytes else df
