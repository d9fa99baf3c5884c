"""Incremental jobs on Structured Streaming: the daily filing load over arriving
report pages, and archive acknowledgements over arriving callbacks.

Both read their source as a file stream with a checkpoint and run each
micro-batch through ``foreachBatch``. Every write of a batch goes to a folder
named by the batch id, in overwrite mode, so a batch that is replayed after a
failure replaces its own output instead of adding to it.

* Callbacks: a batch is validated once and written; its rejects and its latest
  acknowledgement per filing are read from there;
  the filings table is the staged one with the latest of all deltas applied.
* Filing pages: a batch writes its rejects and a log of its own changes, the latest copy
  of each of its filings. At intervals, and when the stream stops, the log's new part is
  merged into a new version of the filings table, built from the newest complete version
  before it.

Deltas and winners are merged by an order that travels with the data (arrival for
callbacks, copy order for pages), so batches may arrive in any order, be split in
any way, or be replayed, and the result is the same as the batch job's. Neither
flow needs a watermark: nothing is discarded for being late.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.plans import callbacks as cb
from ferry.plans import filings as fl
from ferry.session import new_run_folder
from ferry.sinks.tables import write_table
from ferry.sources import reports
from ferry.sources.tables import Tables, table_path


def _run_stream(source: DataFrame, per_batch, checkpoint: str) -> None:
    """Run ``per_batch`` over everything the source holds now, then stop."""
    query = source.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _deltas(spark: SparkSession, path: str, schema) -> DataFrame:
    """All deltas written under ``path`` (empty when no batch has run yet)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # the folder does not exist before the first batch


def _file_stream(spark: SparkSession, path: str, schema, max_files: int | None):
    """A Parquet file stream over ``path``: a folder that files arrive in, or a
    table named ``<name>.parquet``. The table name is given as a one-character glob
    so that a single file, not only a folder, can be the source."""
    reader = spark.readStream.schema(schema)
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        path = f"{path[:-1]}[{path[-1]}]"
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


# Callbacks -------------------------------------------------------------------------

LATEST_SCHEMA = "filing_id bigint, arrival bigint, archive_id string"


def stream_callbacks(
    spark: SparkSession, root: str, source: str | None = None, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Apply callbacks arriving under ``source`` (default: the callbacks table) and
    return ``(filing_id, archive_id, updated_at)`` of every filings row.

    ``out`` holds the checkpoint, the per-batch rejects and deltas, and the
    resulting filings table; running again with the same ``out`` resumes.
    """
    t = Tables(spark, root)
    out = out or new_run_folder(spark, "stream_callbacks")
    source = source or table_path(root, "callbacks")
    schema = t.callbacks.schema

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        validated = write_table(cb.validate(batch), f"{out}/validated/batch_id={batch_id}")
        validated.filter(F.col("reject").isNotNull()).write.mode("overwrite").parquet(f"{out}/rejected/batch_id={batch_id}")
        cb.latest_per_filing(validated).write.mode("overwrite").parquet(f"{out}/latest/batch_id={batch_id}")

    _run_stream(_file_stream(spark, source, schema, max_files), per_batch, f"{out}/checkpoint")
    deltas = _deltas(spark, f"{out}/latest", LATEST_SCHEMA)
    latest = deltas.groupBy("filing_id").agg(F.max_by(F.struct("arrival", "archive_id"), "arrival").alias("_l")).select(
        "filing_id", F.col("_l.archive_id").alias("archive_id")
    )
    result = cb.apply_archive_ids(t.filings, latest)
    return write_table(result, f"{out}/filings").select("filing_id", "archive_id", "updated_at")


# Filing pages ----------------------------------------------------------------------

STREAM_COLUMNS = ["filing_id", "case_number", "filing_type", "division", "business_line", "product", "tax_id", "client", "claim_number", "created_at"]


def _committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the versions under ``path`` whose filings table was written in full."""
    return _batches(spark, path, "filings/_SUCCESS")


def _batches(spark: SparkSession, path: str, marker: str) -> list[int]:
    """Batch ids of the folders ``batch_id=<n>`` under ``path`` that hold ``marker``, read
    from the folder listing."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    found = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def apply_filing_batch(staged: DataFrame, decoded: DataFrame, versions: str, batch_id: int, as_of: str = fl.DEFAULT_AS_OF) -> DataFrame:
    """Upsert decoded filing pages, or a part of the log, into the filings table.

    Starts from the newest version under ``versions`` written in full before
    ``batch_id`` (or ``staged`` with no winners), merges the given copies into
    the winning copy per filing, applies the filings whose winner changed, and
    writes both tables as version ``batch_id``. Running it again for the same batch
    rebuilds the same version, so a replayed batch is applied once. Returns the
    version's filings table.
    """
    spark = staged.sparkSession
    earlier = [v for v in _committed_versions(spark, versions) if v < batch_id]
    filings, winners = _version(staged, versions, earlier[-1] if earlier else None)
    prior = winners.withColumn("reason", F.lit(None).cast("string"))
    merged = fl.latest_copies(prior.unionByName(decoded.select(*fl.COPY_COLUMNS, "reason")))
    path = f"{versions}/batch_id={batch_id}"
    merged = write_table(merged.select(*fl.COPY_COLUMNS), f"{path}/winners")
    changed = merged.join(winners.select("filing_id", *fl.COPY_ORDER), ["filing_id", *fl.COPY_ORDER], "left_anti")
    changed = write_table(fl.records_of(changed), f"{path}/changed")
    return write_table(fl.upsert_filings(filings, changed, as_of), f"{path}/filings")


def merge_filing_log(staged: DataFrame, out: str, as_of: str = fl.DEFAULT_AS_OF) -> None:
    """Merge the part of the log under ``out`` that no version of the filings table holds
    yet; the new version is numbered by the last batch it holds."""
    spark, versions, log = staged.sparkSession, f"{out}/versions", f"{out}/log"
    done = _committed_versions(spark, versions)
    logged = [b for b in _batches(spark, log, "_SUCCESS") if not done or b > done[-1]]
    if logged:
        copies = spark.read.parquet(*[f"{log}/batch_id={b}" for b in logged])
        apply_filing_batch(staged, copies.withColumn("reason", F.lit(None).cast("string")), versions, logged[-1], as_of)


def _version(staged: DataFrame, versions: str, batch_id: int | None) -> tuple[DataFrame, DataFrame]:
    spark = staged.sparkSession
    schema = fl.decode_filing_pages(spark.createDataFrame([], _PAGES_SCHEMA)).select(*fl.COPY_COLUMNS).schema
    if batch_id is None:
        return staged, spark.createDataFrame([], schema)
    path = f"{versions}/batch_id={batch_id}"
    return spark.read.parquet(f"{path}/filings"), spark.read.schema(schema).parquet(f"{path}/winners")


_PAGES_SCHEMA = "page_id bigint, report string, run_id bigint, page_no int, fetched_at timestamp_ntz, body string"


def stream_sync_filings(
    spark: SparkSession,
    root: str,
    as_of: str = fl.DEFAULT_AS_OF,
    source: str | None = None,
    out: str | None = None,
    max_files: int | None = None,
    merge_every: int = 50,
) -> DataFrame:
    """The daily filing load over report pages arriving under ``source`` (default:
    the report_pages table), upserting them into the filings table.

    Each batch decodes its pages once and writes only its rejected pages and its own
    changes (``out/log/batch_id=<n>``). After every ``merge_every`` batches, and when the
    stream stops, these are merged into a new version of the filings table under
    ``out/versions`` (:func:`merge_filing_log`). A copy that arrives after a later one
    never overwrites it. The newest version's filings table is the result.
    """
    t = Tables(spark, root)
    out = out or new_run_folder(spark, "stream_sync_filings")
    source = source or table_path(root, "report_pages")
    versions = f"{out}/versions"
    staged = t.filings

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = write_table(fl.decode_filing_pages(batch), f"{out}/decoded/batch_id={batch_id}")
        reports.rejects_of(decoded).write.mode("overwrite").parquet(f"{out}/rejected/batch_id={batch_id}")
        write_table(fl.latest_copies(decoded).select(*fl.COPY_COLUMNS), f"{out}/log/batch_id={batch_id}")
        if (batch_id + 1) % merge_every == 0:
            merge_filing_log(staged, out, as_of)

    _run_stream(_file_stream(spark, source, t.report_pages.schema, max_files), per_batch, f"{out}/checkpoint")
    merge_filing_log(staged, out, as_of)
    done = _committed_versions(spark, versions)
    filings, _ = _version(staged, versions, done[-1] if done else None)
    return filings.select(*STREAM_COLUMNS)
