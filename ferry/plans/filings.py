"""Daily filing load: decode the filing report and keep the staging tables current.

The report lists filings with their case as a child record and their files in an
attachment field. A filing may come back from several runs, pages or fetches of a
page; the copy with the greatest ``(run_id, page_no, position, page_id)`` stands
for it. The load upserts the filings table, queues files first seen in the report
and upserts their names; running it again with the same pages changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.dates import month_first_date, parse_day_first, shifted
from ferry.operators import changes, decode
from ferry.operators.paging import ranked
from ferry.operators.ranking import greatest_row, last_by
from ferry.operators.skew import shared_hot_keys, spread_join
from ferry.session import new_run_folder
from ferry.sinks.tables import write_table
from ferry.sources import reports
from ferry.sources.tables import Tables

REPORT = "filings"

#: Text columns of a decoded filing, in output order (case_id is also decoded).
TEXT_FIELDS = ["case_number", "filing_type", "division", "business_line", "product", "tax_id", "client", "claim_number", "created", "updated"]

#: Columns a load writes over on a staged filing.
SUPPLIED = ["case_number", "filing_type", "division", "business_line", "product", "tax_id", "client", "claim_number"]

#: Order in which copies of one record supersede each other.
COPY_ORDER = ["run_id", "page_no", "position", "page_id"]

DEFAULT_AS_OF = "2025-01-01 00:00:00"

QUEUED_STATUS = "NULL"


def _as_of(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


def decode_filing_pages(pages: DataFrame) -> DataFrame:
    """Every record of the filing report decoded into a flat copy, children merged
    into the parent, and one row per rejected page with its ``reason``.

    Columns: the page meta, ``position``, ``reason``, ``filing_id``, ``case_id``,
    the text fields and ``files`` (the listed ``(file_id, file_name)`` in document
    order). Each page is parsed once; the named fields and their values are
    projected once per record and every column is read from them.
    """
    records = reports.page_records(pages, REPORT)
    named = F.flatten(F.transform(F.col("nodes"), lambda n: reports.named_fields(n["fields"], F.col("names"))))
    step = records.select(*reports.PAGE_COLUMNS, "position", "reason", named.alias("_named"))
    step = step.select(
        *reports.PAGE_COLUMNS,
        "position",
        "reason",
        reports.valued(F.col("_named")).alias("_pairs"),
        decode.listed_files(F.transform(F.col("_named"), lambda t: t["f"])).alias("files"),
    )
    pairs = F.col("_pairs")
    return step.select(
        *reports.PAGE_COLUMNS,
        "position",
        "reason",
        reports.last_value(pairs, "filing_id").try_cast("bigint").alias("filing_id"),
        reports.last_value(pairs, "case_id").try_cast("bigint").alias("case_id"),
        *[F.coalesce(reports.last_value(pairs, c), F.lit("")).alias(c) for c in TEXT_FIELDS],
        "files",
    )


COPY_COLUMNS = [*COPY_ORDER, "filing_id", "case_id", *TEXT_FIELDS, "files"]


def filing_copies(pages: DataFrame) -> DataFrame:
    """Every decoded copy of every filing (records without a filing id dropped).

    Columns: ``filing_id``, ``case_id`` and the text fields, ``files``, and the copy
    order columns.
    """
    decoded = decode_filing_pages(pages).filter(F.col("reason").isNull())
    return decoded.filter(F.col("filing_id").isNotNull()).select(*COPY_COLUMNS)


def latest_copies(decoded: DataFrame) -> DataFrame:
    """One copy per filing of decoded pages: the latest by ``(run_id, page_no,
    position, page_id)``. Rejected pages and records without an id are dropped
    after the aggregation, so the decode is not repeated inside a pushed filter."""
    copies = decoded.filter(F.col("reason").isNull()).select(*COPY_COLUMNS)
    return last_by(copies, "filing_id", COPY_ORDER).filter(F.col("filing_id").isNotNull())


def kept_copies(pages: DataFrame) -> DataFrame:
    """One copy per filing: the latest by ``(run_id, page_no, position, page_id)``."""
    return latest_copies(decode_filing_pages(pages))


def records_of(kept: DataFrame) -> DataFrame:
    return kept.select("filing_id", "case_id", *TEXT_FIELDS)


def files_of(kept: DataFrame) -> DataFrame:
    """One row per listed file of the kept copies; a file listed twice keeps the
    occurrence of the latest copy, then the last in document order."""
    listed = kept.select(*COPY_ORDER, "filing_id", F.posexplode("files").alias("_pos", "file"))
    listed = listed.select(*COPY_ORDER, "_pos", "filing_id", F.col("file.file_id").alias("file_id"), F.col("file.file_name").alias("file_name"))
    listed = listed.filter(F.col("file_id").isNotNull())
    return last_by(listed, "file_id", COPY_ORDER + ["_pos"]).select("file_id", "filing_id", "file_name")


def upsert_filings(filings: DataFrame, records: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Filings with the decoded records applied (update supplied columns, insert new)."""
    return changes.upsert(filings, records, "filing_id", SUPPLIED, on_insert={"created_at": _as_of(as_of)})


def queue_new_files(attachments: DataFrame, files: DataFrame) -> DataFrame:
    """Attachments plus a ``'NULL'``-status row for each listed file it lacks."""
    return changes.add_missing(attachments, files.select("file_id", "filing_id"), "file_id", {"status": F.lit(QUEUED_STATUS)})


def upsert_names(attachment_names: DataFrame, files: DataFrame) -> DataFrame:
    """Attachment names with the listed files' filing and name applied; status kept."""
    return changes.upsert(attachment_names, files, "file_id", ["filing_id", "file_name"])


def summary(rejected: DataFrame, filings: DataFrame, attachments: DataFrame, kept: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """One row of run counts from the rejected pages and kept copies of one load
    (``files``: the kept copies' listed files, when already at hand). The partial
    counts are unioned and folded in one aggregation rather than joined."""
    kinds = changes.change_kind(kept, filings, "filing_id")
    files = files_of(kept) if files is None else files
    queued = files.join(attachments.select("file_id"), "file_id", "left_anti")
    parts = (
        kinds.select(F.when(F.col("change") == "insert", "inserted").otherwise("updated").alias("metric"))
        .unionByName(queued.select(F.lit("queued").alias("metric")))
        .unionByName(rejected.select(F.lit("rejected_pages").alias("metric")))
    )
    return parts.agg(*[F.count_if(F.col("metric") == m).cast("bigint").alias(m) for m in ["inserted", "updated", "queued", "rejected_pages"]])


# Jobs ------------------------------------------------------------------------------


def decoded_pages(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Decode the filing report once and write it under ``out`` (rejected pages
    included), so a job's later steps read the written copy instead of parsing again."""
    return write_table(decode_filing_pages(Tables(spark, root).report_pages), f"{out}/decoded_pages")


def filing_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One decoded record per filing; pages that are not report XML go to a side table."""
    out = out or new_run_folder(spark, "filing_records")
    decoded = decoded_pages(spark, root, out)
    write_table(reports.rejects_of(decoded), f"{out}/rejected_pages")
    return records_of(latest_copies(decoded))


def report_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file listed in the decoded filing records."""
    return files_of(kept_copies(Tables(spark, root).report_pages))


def sync_filings(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """The daily load. Writes the new filings, attachments and attachment_names
    tables, the rejected pages and the run counts under ``out``; returns the new
    filings table as written. The report pages are parsed once, and the listed
    files are deduplicated once and written, since three steps read them."""
    t = Tables(spark, root)
    out = out or new_run_folder(spark, "sync_filings")
    decoded = decoded_pages(spark, root, out)
    kept = write_table(latest_copies(decoded), f"{out}/decoded_filings")
    files = write_table(files_of(kept), f"{out}/report_files")
    rejected = write_table(reports.rejects_of(decoded), f"{out}/rejected_pages")
    write_table(summary(rejected, t.filings, t.attachments, kept, files), f"{out}/run_summary")
    write_table(queue_new_files(t.attachments, files), f"{out}/attachments")
    write_table(upsert_names(t.attachment_names, files), f"{out}/attachment_names")
    return write_table(upsert_filings(t.filings, records_of(kept), as_of), f"{out}/filings")


def load_new_attachments(spark: SparkSession, root: str) -> DataFrame:
    """Attachments after the daily load queues files first seen in the report."""
    t = Tables(spark, root)
    files = write_table(files_of(kept_copies(t.report_pages)), f"{new_run_folder(spark, 'load_new_attachments')}/report_files")
    return queue_new_files(t.attachments, files)


def sync_attachment_names(spark: SparkSession, root: str) -> DataFrame:
    """Attachment names after the daily load applies the report's file names."""
    t = Tables(spark, root)
    files = write_table(files_of(kept_copies(t.report_pages)), f"{new_run_folder(spark, 'sync_attachment_names')}/report_files")
    return upsert_names(t.attachment_names, files)


def filings_run_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Counts of one daily load: inserted, updated, queued and rejected pages."""
    t, out = Tables(spark, root), out or new_run_folder(spark, "filings_run_summary")
    decoded = decoded_pages(spark, root, out)
    kept = write_table(latest_copies(decoded), f"{out}/decoded_filings")
    return summary(reports.rejects_of(decoded), t.filings, t.attachments, kept, write_table(files_of(kept), f"{out}/report_files"))


def classify_filing_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each decoded filing marked ``insert`` or ``update`` against the staged filings."""
    t = Tables(spark, root)
    kept = write_table(kept_copies(t.report_pages).select("filing_id"), f"{new_run_folder(spark, 'classify_filing_changes')}/decoded_filings")
    return changes.change_kind(kept, t.filings, "filing_id")


def backfill_filings(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Filings plus every decoded copy appended, without checking existing keys."""
    t = Tables(spark, root)
    staged = t.filings.select("filing_id", "case_number", "filing_type", "client", "created_at")
    appended = filing_copies(t.report_pages).select("filing_id", "case_number", "filing_type", "client", _as_of(as_of).alias("created_at"))
    return staged.unionByName(appended)


def replace_and_requeue(spark: SparkSession, root: str) -> DataFrame:
    """Older file sync keyed by filing: every attachment row of a listed filing is
    re-pointed to its last listed file and queued again."""
    t = Tables(spark, root)
    kept = kept_copies(t.report_pages)
    listing = files_of(kept).select("filing_id").distinct()
    last = kept.select("filing_id", F.try_element_at(F.filter("files", lambda f: f["file_id"].isNotNull()), F.lit(-1))["file_id"].alias("last_file"))
    last = last.filter(F.col("last_file").isNotNull()).join(listing, "filing_id", "left_semi")
    attachments = t.attachments.select("file_id", "filing_id", "status")
    # every attachments row, re-pointed when its filing is listed; a mass filing's
    # rows are spread over several tasks
    joined = spread_join(attachments, last, "filing_id", "left", spread=["file_id", "status"], hot=shared_hot_keys([attachments], "filing_id"))
    hit = F.col("last_file").isNotNull()
    kept = joined.select(
        F.when(hit, F.col("last_file")).otherwise(F.col("file_id")).alias("file_id"),
        "filing_id",
        F.when(hit, F.lit(QUEUED_STATUS)).otherwise(F.col("status")).alias("status"),
    )
    # listed filings without any attachments row get one queued row
    present = attachments.select("filing_id").distinct()
    added = last.join(present, "filing_id", "left_anti").select(F.col("last_file").alias("file_id"), "filing_id", F.lit(QUEUED_STATUS).alias("status"))
    return kept.unionByName(added)


def report_page(spark: SparkSession, root: str, page: int = 2, size: int = 250) -> DataFrame:
    """One page of decoded filings sorted by filing id, with each row's rank. Only the range
    of ids that holds the page is ranked."""
    out = new_run_folder(spark, "report_page")
    records = write_table(records_of(kept_copies(Tables(spark, root).report_pages)).select("filing_id", "client"), f"{out}/records")
    return ranked(records, "filing_id", f"{out}/by_id", (page - 1) * size + 1, page * size)


def fetch_records(spark: SparkSession, root: str, ids: DataFrame | None = None) -> DataFrame:
    """Decoded filings whose id is in ``ids`` (a one-column DataFrame of filing ids).

    By default the ids are those of staged filings whose id ends in 7.
    """
    t = Tables(spark, root)
    if ids is None:
        ids = t.filings.select("filing_id").filter(F.col("filing_id").cast("string").endswith("7"))
    ids = ids.select(F.col(ids.columns[0]).alias("filing_id")).distinct()
    return records_of(kept_copies(t.report_pages)).join(ids, "filing_id", "left_semi").select("filing_id", "filing_type", "client")


def business_key_map(spark: SparkSession, root: str, prefix: str = "CLM") -> DataFrame:
    """Prefixed claim number to the filing id of the latest record carrying it."""
    kept = kept_copies(Tables(spark, root).report_pages).filter(F.col("claim_number") != "")
    keyed = kept.select(F.concat(F.lit(prefix), F.col("claim_number")).alias("business_key"), "filing_id", *COPY_ORDER)
    return last_by(keyed, "business_key", COPY_ORDER).select("business_key", "filing_id")


DAILY_CLIENTS = ("ORION SEGUROS", "VEGA PREVIDENCIA", "ATLAS AUTO", "NOVA CAPITALIZACAO", "LUMEN SAUDE")


def daily_filter(records: DataFrame, as_of: str, hours: int, clients, include_empty: bool) -> DataFrame:
    """The daily report's conditions on decoded filings."""
    client_ok = F.col("client").isin(*clients)
    if include_empty:
        client_ok = client_ok | (F.col("client") == "")
    updated = parse_day_first(F.col("updated"))
    end = _as_of(as_of)
    start = end - F.make_dt_interval(hours=F.lit(hours))
    return records.filter((F.col("case_number") != "") & client_ok & (F.col("filing_type") != "") & updated.between(start, end))


def filter_daily_filings(
    spark: SparkSession, root: str, as_of: str = "2024-12-31 00:00:00", hours: int = 24, clients=DAILY_CLIENTS, include_empty: bool = False
) -> DataFrame:
    """Decoded filings that the daily report would select."""
    records = records_of(kept_copies(Tables(spark, root).report_pages))
    return daily_filter(records, as_of, hours, clients, include_empty).select("filing_id", "client", "updated")


def report_dates(spark: SparkSession, root: str) -> DataFrame:
    """Creation texts of decoded filings month-first, and shifted by three hours."""
    records = records_of(kept_copies(Tables(spark, root).report_pages))
    return records.select("filing_id", month_first_date(F.col("created")).alias("created_date"), shifted(F.col("created")).alias("created_shifted"))


def greatest_filings(filings: DataFrame) -> DataFrame:
    """One filings row per id (the greatest)."""
    return greatest_row(filings, "filing_id")
