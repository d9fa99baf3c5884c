"""Where the migration stands: per client, per document, and what the archive has lost.

Files are counted or collected per filing first, so that a mass filing is one row for every
mapper when filings, callbacks and tombstones are looked up. Where every document needs its
filing's data, the rows of mass filings are spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.names import file_id_prefix
from ferry.operators.ranking import greatest_row
from ferry.operators.skew import PIECE_ROWS, shared_hot_keys, spread_join
from ferry.plans import callbacks as cb
from ferry.plans.export import PENDING_STATUSES
from ferry.plans.reconcile import MIGRATED, deleted_ids, live_files
from ferry.sources.tables import Tables


def client_progress(attachments: DataFrame, filings: DataFrame, acknowledged: DataFrame, deleted: DataFrame) -> DataFrame:
    """Per client, exactly as stored: its files, how many are migrated, pending or failed, and
    how many of the migrated ones the archive acknowledged or the platform has deleted since.

    ``acknowledged`` and ``deleted`` hold distinct filing ids. Files of filings without a
    client or without a staged row share the row with a null client.
    """
    migrated = F.coalesce(F.col("status") == MIGRATED, F.lit(False))
    pending = F.col("status").isNull() | F.col("status").isin(*PENDING_STATUSES)
    per_filing = attachments.groupBy("filing_id").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(migrated).alias("migrated"), F.count_if(pending).alias("pending")
    )
    clients = greatest_row(filings, "filing_id").select("filing_id", "client")
    rows = per_filing.join(clients, "filing_id", "left")
    for flag, ids in (("_acknowledged", acknowledged), ("_deleted", deleted)):
        rows = rows.join(ids.select("filing_id", F.lit(True).alias(flag)), "filing_id", "left")

    def of_migrated(flag: str) -> Column:
        return F.sum(F.when(F.col(flag), F.col("migrated")).otherwise(0))

    totals = [F.sum("files"), F.sum("migrated"), F.sum("pending"), F.sum(F.col("files") - F.col("migrated") - F.col("pending")), of_migrated("_acknowledged"), of_migrated("_deleted")]
    names = ["files", "migrated", "pending", "failed", "acknowledged", "deleted"]
    return rows.groupBy("client").agg(*[total.alias(name) for total, name in zip(totals, names, strict=True)])


def missing_files(attachments: DataFrame, live: DataFrame, inventory: DataFrame) -> DataFrame:
    """``file_id`` and ``filing_id`` of live migrated files that no inventory row names.

    Ids compare as text, as the archive's names spell them: ``'042_X.pdf'`` does not name
    file 42. Inventory flags do not matter.
    """
    text = F.col("file_id").cast("string")
    named = inventory.select(file_id_prefix(F.col("file_name")).alias("_prefix")).filter(F.col("_prefix").isNotNull())
    lost = live.withColumn("_prefix", text).join(named, "_prefix", "left_anti").select("file_id")
    return attachments.select("file_id", "filing_id").join(lost, "file_id", "left_semi")


def document_register(
    filings: DataFrame, attachments: DataFrame, attachment_names: DataFrame, request_filings: DataFrame, tombstones: DataFrame, piece_rows: int = PIECE_ROWS
) -> DataFrame:
    """Every known document with its case, filing, name, status and the requests it answers,
    and a row without a document for every staged filing that has none."""
    staged = attachments.select("file_id", F.struct("filing_id", "status").alias("_staged"))
    named = attachment_names.select("file_id", F.col("filing_id").alias("_filing_id"), "file_name")
    files = staged.unionByName(named, allowMissingColumns=True).groupBy("file_id")
    files = files.agg(F.max("_staged").alias("_staged"), F.max("_filing_id").alias("_filing_id"), F.max("file_name").alias("file_name"))
    files = files.select(F.coalesce("_staged.filing_id", "_filing_id").alias("filing_id"), "file_id", "file_name", F.col("_staged.status").alias("status"))

    # what is known about each filing, whichever tables name it
    rest = [c for c in filings.columns if c != "filing_id"]
    row = filings.select("filing_id", F.struct(*rest).alias("_row"))
    asked = request_filings.select("filing_id", "request_id")
    gone = deleted_ids(tombstones).select("filing_id", F.lit(True).alias("_deleted"))
    known = row.unionByName(asked, allowMissingColumns=True).unionByName(gone, allowMissingColumns=True).groupBy("filing_id")
    known = known.agg(F.max("_row").alias("_row"), F.array_sort(F.collect_set("request_id")).alias("request_ids"), F.max("_deleted").alias("_deleted"))

    hot = shared_hot_keys([attachments, attachment_names], "filing_id", piece_rows)
    documents = spread_join(files, known, "filing_id", "left", hot=hot)
    empty = known.filter(F.col("_row").isNotNull()).join(files.select("filing_id").distinct(), "filing_id", "left_anti")
    rows = documents.unionByName(empty, allowMissingColumns=True)
    return rows.select(
        F.col("_row.case_id").alias("case_id"),
        F.col("_row.case_number").alias("case_number"),
        "filing_id",
        F.col("_row.filing_type").alias("filing_type"),
        F.col("_row.client").alias("client"),
        "file_id",
        "file_name",
        "status",
        F.coalesce("request_ids", F.array().cast("array<bigint>")).alias("request_ids"),
        F.coalesce("_deleted", F.lit(False)).alias("deleted"),
    )


# Jobs ------------------------------------------------------------------------------


def migration_progress(spark: SparkSession, root: str) -> DataFrame:
    """How far the migration is for every client."""
    t = Tables(spark, root)
    latest = cb.validate(t.callbacks).filter(F.col("reject").isNull() & F.col("archive_id").isNotNull() & F.col("filing_id").isNotNull())
    return client_progress(t.attachments, t.filings, latest.select("filing_id").distinct(), deleted_ids(t.tombstones))


def lost_archive_files(spark: SparkSession, root: str) -> DataFrame:
    """Migrated files that the archive should hold but does not list, to be exported again."""
    t = Tables(spark, root)
    return missing_files(t.attachments, live_files(t.attachments, t.tombstones), t.inventory)


def case_documents(spark: SparkSession, root: str) -> DataFrame:
    """Register of all documents of all cases, so that nobody asks for one that is there."""
    t = Tables(spark, root)
    return document_register(t.filings, t.attachments, t.attachment_names, t.request_filings, t.tombstones)


# Reference queries (DuckDB) ------------------------------------------------------

_GREATEST_FILINGS = """
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY filing_id ORDER BY
        case_id DESC NULLS LAST, case_number DESC NULLS LAST, filing_type DESC NULLS LAST, division DESC NULLS LAST,
        business_line DESC NULLS LAST, product DESC NULLS LAST, tax_id DESC NULLS LAST, client DESC NULLS LAST,
        claim_number DESC NULLS LAST, archive_id DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST) AS n
      FROM filings) WHERE n = 1)
"""

#: Files per client and state.
MIGRATION_PROGRESS_SQL = f"""
WITH {_GREATEST_FILINGS}, v AS ({cb.VALIDATE_CALLBACKS_SQL}),
a AS (SELECT f.client, a.filing_id, coalesce(a.status = 'MIGRADO', false) AS done,
             a.status IS NULL OR a.status IN ('NULL', '', 'INVALID XML CONTENT RECEIVED (NONE)') AS waits
      FROM attachments a LEFT JOIN f USING (filing_id))
SELECT client, count(*) AS files, count(*) FILTER (done) AS migrated, count(*) FILTER (waits) AS pending,
       count(*) FILTER (NOT done AND NOT waits) AS failed,
       count(*) FILTER (done AND filing_id IN (SELECT filing_id FROM v WHERE archive_id IS NOT NULL AND filing_id IS NOT NULL)) AS acknowledged,
       count(*) FILTER (done AND filing_id IN (SELECT filing_id FROM tombstones WHERE filing_id IS NOT NULL)) AS deleted
FROM a GROUP BY client
"""

#: Live migrated files that the inventory does not name.
LOST_ARCHIVE_FILES_SQL = """
SELECT file_id, filing_id FROM attachments
WHERE status = 'MIGRADO' AND filing_id NOT IN (SELECT filing_id FROM tombstones WHERE filing_id IS NOT NULL)
  AND CAST(file_id AS VARCHAR) NOT IN (SELECT split_part(file_name, '_', 1) FROM inventory WHERE file_name IS NOT NULL)
"""

#: Register of documents.
CASE_DOCUMENTS_SQL = f"""
WITH {_GREATEST_FILINGS},
names AS (SELECT file_id, max(filing_id) AS filing_id, max(file_name) AS file_name FROM attachment_names GROUP BY file_id),
files AS (SELECT coalesce(a.filing_id, n.filing_id) AS filing_id, file_id, n.file_name, a.status
          FROM attachments a FULL JOIN names n USING (file_id)),
d AS (SELECT * FROM files UNION ALL
      SELECT filing_id, NULL, NULL, NULL FROM f WHERE filing_id NOT IN (SELECT filing_id FROM files)),
r AS (SELECT filing_id, list_sort(list(DISTINCT request_id)) AS request_ids FROM request_filings GROUP BY filing_id)
SELECT f.case_id, f.case_number, d.filing_id, f.filing_type, f.client, d.file_id, d.file_name, d.status,
       coalesce(r.request_ids, []) AS request_ids,
       d.filing_id IN (SELECT filing_id FROM tombstones WHERE filing_id IS NOT NULL) AS deleted
FROM d LEFT JOIN f ON f.filing_id = d.filing_id LEFT JOIN r ON r.filing_id = d.filing_id
"""
