"""The append-only run log of the pipelines, and what it tells about them.

Each run appends a ``start`` row and later a ``success`` or ``fail`` row with
its run id, time, configuration (JSON text) and a message. Rows are only ever
appended, so a crashed run simply never closes, and out-of-order rows change
no derived figure.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide import schemas

START, SUCCESS, FAIL, RUNNING = "start", "success", "fail", "running"


def next_run_id(log: DataFrame, pipeline_names: list[str]) -> DataFrame:
    """Next run number per named pipeline: highest run id + 1, or 1 if none.

    Names match exactly. The log is aggregated per pipeline before it meets
    the (small) list of names.
    """
    spark = log.sparkSession
    names = spark.createDataFrame([(n,) for n in pipeline_names], "pipeline_name string")
    highest = log.groupBy("pipeline_name").agg(F.max("run_id").alias("_max"))
    return (names.join(highest, "pipeline_name", "left")
            .select("pipeline_name",
                    (F.coalesce("_max", F.lit(0)) + 1).cast("bigint").alias("next_run_id")))


def run_history(log: DataFrame) -> DataFrame:
    """Per run: start time, end time, final status and number of starts.

    The final status is that of the latest ``success``/``fail`` row, a tie at
    the same time counting as ``fail``; a run with neither is ``running``.
    """
    status = F.col("status")
    is_end = status.isin(SUCCESS, FAIL)
    last_end = F.max(F.when(is_end, F.struct(
        F.col("timestamp").alias("t"), (status == FAIL).alias("is_fail"),
        status.alias("s"))))
    return (log.groupBy("pipeline_name", "run_id")
            .agg(F.min(F.when(status == START, F.col("timestamp"))).alias("started_at"),
                 last_end.alias("_last"),
                 F.count_if(status == START).alias("num_starts"))
            .select("pipeline_name", "run_id", "started_at",
                    F.col("_last.t").alias("ended_at"),
                    F.coalesce(F.col("_last.s"), F.lit(RUNNING)).alias("final_status"),
                    F.col("num_starts").cast("bigint")))


def run_health(history: DataFrame) -> DataFrame:
    """Per pipeline: runs, successes, failures, open runs, failure rate, last success
    and mean duration of successful runs in seconds."""
    ok = F.col("final_status") == SUCCESS
    failed = F.col("final_status") == FAIL
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6
    agg = history.groupBy("pipeline_name").agg(
        F.countDistinct("run_id").alias("runs"),
        F.count_if(ok).alias("succeeded"),
        F.count_if(failed).alias("failed"),
        F.count_if(F.col("final_status") == RUNNING).alias("open"),
        F.max(F.when(ok, F.col("ended_at"))).alias("last_success_at"),
        F.avg(F.when(ok, seconds)).alias("mean_success_seconds"))
    closed = F.col("succeeded") + F.col("failed")
    return agg.select(
        "pipeline_name", F.col("runs").cast("bigint"), F.col("succeeded").cast("bigint"),
        F.col("failed").cast("bigint"), F.col("open").cast("bigint"),
        F.when(closed > 0, F.col("failed") / closed).alias("failure_rate"),
        "last_success_at", F.col("mean_success_seconds").cast("double"))


class RunLog:
    """Appends run events to a Parquet folder and reads them back.

    Appends write new files next to the existing ones (Spark's append mode),
    so earlier rows are never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(schemas.RUN_LOG).parquet(self.path)
        except Exception as exc:  # an absent log reads as empty
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], schemas.RUN_LOG)
            raise

    def seed(self, rows: DataFrame) -> None:
        """Append existing history (for example a landed run log)."""
        rows.select(*schemas.RUN_LOG.fieldNames()).write.mode("append").parquet(self.path)

    def next_run_id(self, pipeline_name: str) -> int:
        row = next_run_id(self.read(), [pipeline_name]).first()
        return int(row["next_run_id"])

    def append(self, pipeline_name: str, run_id: int, status: str, config: dict,
               logs: str | None = None, at: dt.datetime | None = None) -> None:
        """Record one event; ``config`` is stored as JSON text."""
        when = at or dt.datetime.now(dt.timezone.utc)
        row = [(pipeline_name, int(run_id), when, status, json.dumps(config, sort_keys=True),
                logs)]
        self.spark.createDataFrame(row, schemas.RUN_LOG).coalesce(1).write.mode(
            "append").parquet(self.path)

    def start(self, pipeline_name: str, config: dict) -> int:
        """Open a run under the pipeline's next run id and return that id."""
        run_id = self.next_run_id(pipeline_name)
        self.append(pipeline_name, run_id, START, config, "run started")
        return run_id
