"""Monitors over the landing table of a harvest, as Structured Streaming jobs.

The landing table grows while a harvest runs.  Both monitors read it as a
file stream, keep their progress (offsets and aggregation state) in a
checkpoint, and publish a small result table through ``foreachBatch``: a
snapshot rewritten at each micro-batch, so a replayed batch rewrites the
same snapshot and a restart resumes from the checkpoint without counting
any landing twice.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geotally.functions.jsonrecords import json_array_size, json_records
from geotally.operators.harvest import COUNTY_LIST, SUBDIVISIONS
from geotally.session import checkpoint_root


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isFile()


def read_landing_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing table as a stream.

    ``path`` is a folder of Parquet files (new files are picked up as they
    land) or one Parquet file.  The schema is read once from the footers.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_folder(spark: SparkSession, job: str, source: str, out: str | None = None) -> str:
    """Checkpoint and result folder of a monitor for one source.

    The same job over the same source always maps to the same folder, so a
    rerun resumes where the last run stopped.
    """
    if out:
        return out.rstrip("/")
    key = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/streams/{job}/{key}"


def _run(result: DataFrame, folder: str, table: str, until_done: bool,
         shape=None) -> StreamingQuery:
    """Start ``result`` in complete mode, publishing ``shape(batch)`` per batch."""
    target = f"{folder}/{table}"

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete output: the batch is the whole result; rewriting it is
        # idempotent when Spark replays a batch after a failure.
        (shape(batch) if shape else batch).write.mode("overwrite").parquet(target)

    writer = (result.writeStream.outputMode("complete")
              .option("checkpointLocation", f"{folder}/checkpoint")
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if until_done else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def _published(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{table}")
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target):
        return spark.read.parquet(str(target))
    return spark.createDataFrame([], schema)  # nothing landed yet


# ---------------------------------------------------------------------------
# Hourly landing progress.

PROGRESS_SCHEMA = ("window_start timestamp, attempts bigint, failed bigint, empty bigint, "
                   "records bigint")


def landing_progress(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: attempts, failures, empty answers and records per hour.

    Copies of a landing are identical rows, so they are dropped on
    (request_id, landed_at).  The state keeps that pair for every landing, without
    a watermark: a landing counts in the hour of ``landed_at`` however late it
    comes.
    """
    slim = (stream.select("request_id", "landed_at", "error",
                          json_array_size("body").alias("size"))
            .dropDuplicates(["request_id", "landed_at"]))
    agg = slim.groupBy(F.window("landed_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("error").isNotNull(), 1)).cast("bigint").alias("failed"),
        F.count(F.when(F.col("size") == 0, 1)).cast("bigint").alias("empty"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("records"))
    return agg.select(F.col("w.start").alias("window_start"), "attempts", "failed", "empty",
                      "records")


def run_landing_progress(spark: SparkSession, source: str, out: str | None = None,
                         until_done: bool = True,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the hourly progress monitor over ``source`` and return its result.

    With ``until_done`` the stream processes everything landed so far
    (``availableNow``) and stops; otherwise it keeps running every minute
    and the current snapshot is returned.
    """
    folder = stream_folder(spark, "landing_progress_by_hour", source, out)
    stream = read_landing_stream(spark, source, max_files_per_trigger)
    query = _run(landing_progress(stream), folder, "result", until_done)
    if until_done:
        query.awaitTermination()
    return _published(spark, folder, "result", PROGRESS_SCHEMA)


# ---------------------------------------------------------------------------
# Completion per (year, state).

STATUS_SCHEMA = ("year int, state_fips string, counties_listed bigint, "
                 "counties_answered bigint, pending bigint, complete boolean")


def completion_entries(stream: DataFrame) -> DataFrame:
    """Streaming aggregation of the per-request and per-listed-county facts.

    Each landing yields one ``request`` entry keyed by its request (the
    final attempt wins: greatest attempt, latest landing, greatest id) and,
    for a good county list, one ``listed`` entry per county it names.  Both
    kinds share one aggregation keyed by (year, state, kind, key), so state
    grows with requests and counties, never with one hot group.
    """
    size = json_array_size("body")
    key = F.to_json(F.struct("geo_in", "geo_for", "fields"))
    outcome = F.struct(F.col("county_fips").alias("county_fips"),
                       F.col("geo_for").alias("geo_for"),
                       F.col("error").alias("error"), size.alias("size"))
    order = F.struct("attempt", "landed_at", "request_id")
    request = F.struct(F.lit("request").alias("kind"), key.alias("key"),
                       outcome.alias("outcome"), order.alias("order"))
    listed_ok = (F.col("geo_for") == COUNTY_LIST) & F.col("error").isNull()
    listed_codes = F.when(listed_ok, F.transform(
        F.filter(json_records("body"), lambda o: o.isNotNull()), lambda o: o["county"]))
    listed = F.transform(
        F.coalesce(listed_codes, F.array().cast("array<string>")),
        lambda c: F.struct(F.lit("listed").alias("kind"), c.alias("key"),
                           F.lit(None).cast(outcome_type()).alias("outcome"),
                           order.alias("order")))
    entries = stream.select("year", "state_fips",
                            F.inline(F.concat(F.array(request), listed)))
    return entries.groupBy("year", "state_fips", "kind", "key").agg(
        F.max_by("outcome", "order").alias("outcome"))


def outcome_type() -> str:
    return "struct<county_fips:string,geo_for:string,error:string,size:int>"


def completion_status(entries: DataFrame) -> DataFrame:
    """Per (year, state) status from the aggregated entries (a batch DataFrame)."""
    o = F.col("outcome")
    is_request = F.col("kind") == "request"
    good_nonempty = o["error"].isNull() & (o["size"] > 0)
    answered = F.when(is_request & o["geo_for"].startswith(SUBDIVISIONS) & good_nonempty,
                      o["county_fips"])
    pending = is_request & (o["error"].isNotNull() | o["size"].isNull())
    status = entries.groupBy("year", "state_fips").agg(
        F.count(F.when(F.col("kind") == "listed", 1)).cast("bigint").alias("counties_listed"),
        F.count_distinct(answered).alias("counties_answered"),
        F.count(F.when(pending, 1)).cast("bigint").alias("pending"),
        F.count(F.when(is_request, 1)).alias("_requests"))
    return (status.where(F.col("_requests") > 0)
            .select("year", "state_fips", "counties_listed", "counties_answered", "pending",
                    (F.col("pending") == 0).alias("complete")))


def run_completion(spark: SparkSession, source: str, out: str | None = None,
                   until_done: bool = True,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the completion monitor over ``source``; return the status table.

    The streaming aggregation keeps one entry per request and listed
    county in the checkpoint; each micro-batch re-derives the small
    per-(year, state) status table from it and rewrites that table.
    """
    folder = stream_folder(spark, "harvest_completion_stream", source, out)
    stream = read_landing_stream(spark, source, max_files_per_trigger)
    query = _run(completion_entries(stream), folder, "status", until_done,
                 shape=completion_status)
    if until_done:
        query.awaitTermination()
    return _published(spark, folder, "status", STATUS_SCHEMA)


__all__ = ["completion_entries", "completion_status", "landing_progress",
           "read_landing_stream", "run_completion", "run_landing_progress"]
