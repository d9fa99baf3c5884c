"""Reconciliation with the archive: what it must delete and what it should still hold.

A filing deleted on the platform leaves a tombstone. Files of such filings that
were already migrated must be removed from the archive (the deletion manifest),
and the archive's own inventory is flagged against the staging tables in two ways:
rows of files whose filing was deleted, and rows that name no live migrated file.

Tombstone ids are matched through joins against their distinct non-null ids;
Spark broadcasts that side while it is small and shuffles otherwise. A null
tombstone id would make SQL ``NOT IN`` empty the whole result; it is reported as a
reject instead, and the null-aware meaning is available on request.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.dates import after_midnight
from ferry.functions.names import (
    clean_stem,
    file_extension,
    file_id_prefix,
    manifest_name,
    package_name,
    sql_clean_stem,
    sql_extension,
    sql_manifest_name,
    sql_package_name,
)
from ferry.operators.skew import PIECE_ROWS, shared_hot_keys, spread_join
from ferry.session import new_run_folder
from ferry.sinks.tables import write_dated_csv, write_table
from ferry.sources.tables import Tables

MIGRATED = "MIGRADO"

#: Clients whose archived files are listed in the deletion manifest.
MANIFEST_CLIENTS = ("ORION SEGUROS", "VEGA PREVIDENCIA", "NOVA CAPITALIZACAO")


def deleted_ids(tombstones: DataFrame) -> DataFrame:
    """Distinct non-null filing ids of the tombstones."""
    return tombstones.select("filing_id").filter(F.col("filing_id").isNotNull()).distinct()


def null_tombstones(tombstones: DataFrame) -> DataFrame:
    """Tombstones without a filing id, reported as rejects."""
    return tombstones.filter(F.col("filing_id").isNull()).select(
        "filing_id", "created_at", F.lit("NULL_FILING_ID").alias("reason")
    )


def name_forms(attachment_names: DataFrame) -> DataFrame:
    """Extension, cleaned stem, package name and manifest name of every stored name."""
    named = attachment_names.filter(F.col("file_name").isNotNull())
    return named.select(
        "file_id",
        "file_name",
        file_extension(F.col("file_name")).alias("extension"),
        clean_stem(F.col("file_name")).alias("clean_stem"),
        package_name(F.col("file_id"), F.col("file_name")).alias("package_name"),
        manifest_name(F.col("file_id"), F.col("file_name")).alias("manifest_name"),
    )


def manifest_rows(
    filings: DataFrame,
    attachments: DataFrame,
    attachment_names: DataFrame,
    tombstones: DataFrame,
    clients=MANIFEST_CLIENTS,
    piece_rows: int = PIECE_ROWS,
) -> DataFrame:
    """Migrated files of deleted filings, for the archive to remove (no deduplication).

    Attachments and names are joined to filings by filing id with the rows of a
    mass filing spread over several tasks; such filings are found once for both."""
    hot = shared_hot_keys([attachments, attachment_names], "filing_id", piece_rows)
    migrated = spread_join(
        attachments.filter(F.col("status") == MIGRATED).select("file_id", "filing_id"),
        deleted_ids(tombstones),
        "filing_id",
        "left_semi",
        hot=hot,
    ).select("file_id")
    names = attachment_names.select("file_id", "filing_id", "file_name").join(migrated, "file_id")
    client_filings = filings.select("filing_id", "case_number", "client").filter(F.col("client").isin(*clients))
    rows = spread_join(names, client_filings, "filing_id", spread=["file_id", "file_name"], hot=hot)
    return rows.select(
        "case_number",
        "file_id",
        manifest_name(F.col("file_id"), F.col("file_name")).alias("manifest_name"),
        package_name(F.col("file_id"), F.col("file_name")).alias("package_name"),
    )


def migrated_deleted_filings(attachments: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Distinct filings with a migrated file and a tombstone."""
    migrated = attachments.filter(F.col("status") == MIGRATED).select("filing_id").distinct()
    return migrated.join(deleted_ids(tombstones), "filing_id", "left_semi")


def live_files(attachments: DataFrame, tombstones: DataFrame, null_aware: bool = False, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Distinct migrated files whose filing has no tombstone.

    With ``null_aware`` the SQL ``NOT IN`` meaning is kept: one null tombstone id
    empties the result. Whether one exists is decided by a bounded probe
    (``limit 1``), not by scanning into the driver.
    """
    migrated = attachments.filter(F.col("status") == MIGRATED).select("file_id", "filing_id")
    hot = shared_hot_keys([attachments], "filing_id", piece_rows)
    live = spread_join(migrated, deleted_ids(tombstones), "filing_id", "left_anti", hot=hot).select("file_id").distinct()
    if null_aware and tombstones.filter(F.col("filing_id").isNull()).limit(1).count() > 0:
        return live.limit(0)
    return live


def deleted_files(attachments: DataFrame, tombstones: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Distinct files of deleted filings, whatever their status, with their id as text."""
    hot = shared_hot_keys([attachments], "filing_id", piece_rows)
    files = spread_join(attachments.select("file_id", "filing_id"), deleted_ids(tombstones), "filing_id", "left_semi", hot=hot)
    return files.select("file_id").distinct().select("file_id", F.col("file_id").cast("string").alias("file_text"))


def flag_deleted(inventory: DataFrame, deleted: DataFrame) -> DataFrame:
    """Set ``deleted`` where the name's id prefix is, as text, a file of a deleted filing.

    Other rows keep their flag, null included; repeated rows stay. Ids compare as
    text, so ``'042'`` does not match file 42.
    """
    ids = deleted.select(F.col("file_text").alias("_prefix"), F.lit(True).alias("_hit")).distinct()
    joined = inventory.withColumn("_prefix", file_id_prefix(F.col("file_name"))).join(ids, "_prefix", "left")
    return joined.select("file_name", F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("deleted")).alias("deleted"))


def flag_orphans(inventory: DataFrame, live: DataFrame) -> DataFrame:
    """Set ``deleted`` where the name's id prefix is not, as text, a live migrated file.

    A null name keeps its flag. Ids compare as text, so ``'042_X.pdf'`` is flagged
    even when file 42 is live.
    """
    ids = live.select(F.col("file_id").cast("string").alias("_prefix"), F.lit(True).alias("_live")).distinct()
    joined = inventory.withColumn("_prefix", file_id_prefix(F.col("file_name"))).join(ids, "_prefix", "left")
    orphan = F.col("file_name").isNotNull() & F.col("_live").isNull()
    return joined.select("file_name", F.when(orphan, F.lit(True)).otherwise(F.col("deleted")).alias("deleted"))


def purge(filings: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Filings minus those named by a non-null tombstone (repeated rows stay)."""
    return filings.join(deleted_ids(tombstones), "filing_id", "left_anti")


def search_names(attachment_names: DataFrame, needle: str) -> DataFrame:
    """Stored names containing ``needle`` exactly (case, accents and spaces matter)."""
    return attachment_names.filter(F.col("file_name").contains(F.lit(needle))).select("file_id", "file_name")


# Jobs over the tables under a root folder -----------------------------------------


def name_forms_view(spark: SparkSession, root: str) -> DataFrame:
    """Archive name forms of every stored attachment name."""
    return name_forms(Tables(spark, root).attachment_names)


def deleted_since(tombstones: DataFrame, as_of: str, days: int = 0) -> DataFrame:
    """Tombstones created strictly after midnight of ``as_of``'s day minus ``days``."""
    return tombstones.filter(after_midnight(F.col("created_at"), as_of, days))


def deletion_manifest(
    spark: SparkSession,
    root: str,
    clients=MANIFEST_CLIENTS,
    run_date: str | None = None,
    out: str | None = None,
    since_days: int | None = None,
) -> DataFrame:
    """Write the dated deletion manifest (CSV) and return its rows.

    The rows are written once as Parquet under ``out/table/run_date=<date>/`` (a
    fresh run folder under the shared checkpoint folder by default), and the CSV
    for the archive under ``out/csv/run_date=<date>/`` is written from that copy;
    the returned rows are the written table.

    By default every tombstone counts. A daily run that only lists new deletions
    passes ``since_days``: ``0`` keeps tombstones created after midnight of the run
    date, ``7`` those after midnight a week earlier.
    """
    t = Tables(spark, root)
    run_date = run_date or date.today().isoformat()
    tombstones = t.tombstones if since_days is None else deleted_since(t.tombstones, run_date, since_days)
    rows = manifest_rows(t.filings, t.attachments, t.attachment_names, tombstones, clients)
    out = out or new_run_folder(spark, "deletion_manifest")
    written = write_table(rows, f"{out}/table/run_date={run_date}")
    write_dated_csv(written, f"{out}/csv", run_date)
    return written


def migration_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct filings that were migrated and then deleted on the platform."""
    t = Tables(spark, root)
    return migrated_deleted_filings(t.attachments, t.tombstones)


def live_migrated_files(spark: SparkSession, root: str, null_aware: bool = False, out: str | None = None) -> DataFrame:
    """Migrated files the archive should still hold; null tombstones go to a rejects table."""
    t = Tables(spark, root)
    out = out or new_run_folder(spark, "live_migrated_files")
    null_tombstones(t.tombstones).write.mode("overwrite").parquet(f"{out}/rejected_tombstones")
    return live_files(t.attachments, t.tombstones, null_aware)


def files_of_deleted_filings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct files of deleted filings, with their id as text."""
    t = Tables(spark, root)
    return deleted_files(t.attachments, t.tombstones)


def flag_deleted_inventory(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flag inventory rows of files of deleted filings; writes the flagged inventory."""
    t = Tables(spark, root)
    flagged = flag_deleted(t.inventory, deleted_files(t.attachments, t.tombstones))
    return write_table(flagged, f"{out or new_run_folder(spark, 'flag_deleted_inventory')}/inventory")


def flag_orphan_inventory(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flag inventory rows that name no live migrated file; writes the flagged inventory."""
    t = Tables(spark, root)
    flagged = flag_orphans(t.inventory, live_files(t.attachments, t.tombstones))
    return write_table(flagged, f"{out or new_run_folder(spark, 'flag_orphan_inventory')}/inventory")


def purge_deleted_filings(spark: SparkSession, root: str) -> DataFrame:
    """Filings that survive the tombstones."""
    t = Tables(spark, root)
    return purge(t.filings, t.tombstones).select("filing_id", "case_id", "client", "created_at")


def search_names_view(spark: SparkSession, root: str, needle: str = "Laudo") -> DataFrame:
    """Stored attachment names containing a needle."""
    return search_names(Tables(spark, root).attachment_names, needle)


# Reference queries (DuckDB) ------------------------------------------------------

#: Name forms of every stored attachment name.
NAME_FORMS_SQL = f"""
SELECT file_id, file_name, {sql_extension("file_name")} AS extension, {sql_clean_stem("file_name")} AS clean_stem,
       {sql_package_name("file_id", "file_name")} AS package_name,
       {sql_manifest_name("file_id", "file_name")} AS manifest_name
FROM attachment_names WHERE file_name IS NOT NULL
"""

#: Deletion manifest rows.
DELETION_MANIFEST_SQL = f"""
SELECT f.case_number, n.file_id, {sql_manifest_name("n.file_id", "n.file_name")} AS manifest_name,
       {sql_package_name("n.file_id", "n.file_name")} AS package_name
FROM attachment_names n
JOIN attachments a ON a.file_id = n.file_id
JOIN filings f ON f.filing_id = n.filing_id
WHERE a.status = 'MIGRADO'
  AND a.filing_id IN (SELECT filing_id FROM tombstones WHERE filing_id IS NOT NULL)
  AND f.client IN ('ORION SEGUROS', 'VEGA PREVIDENCIA', 'NOVA CAPITALIZACAO')
"""

#: Migrated and deleted filings.
MIGRATION_REPORT_SQL = """
SELECT DISTINCT filing_id FROM attachments
WHERE status = 'MIGRADO' AND filing_id IN (SELECT filing_id FROM tombstones WHERE filing_id IS NOT NULL)
"""

#: Live migrated files (null tombstones ignored).
LIVE_MIGRATED_FILES_SQL = """
SELECT DISTINCT file_id FROM attachments
WHERE status = 'MIGRADO' AND filing_id NOT IN (SELECT filing_id FROM tombstones WHERE filing_id IS NOT NULL)
"""

#: Files of deleted filings.
FILES_OF_DELETED_FILINGS_SQL = """
SELECT DISTINCT file_id, CAST(file_id AS VARCHAR) AS file_text FROM attachments
WHERE filing_id IN (SELECT filing_id FROM tombstones WHERE filing_id IS NOT NULL)
"""

#: Inventory flagged for files of deleted filings.
FLAG_DELETED_INVENTORY_SQL = """
WITH d AS (SELECT DISTINCT CAST(file_id AS VARCHAR) AS t FROM attachments
           WHERE filing_id IN (SELECT filing_id FROM tombstones WHERE filing_id IS NOT NULL))
SELECT i.file_name, CASE WHEN d.t IS NOT NULL THEN true ELSE i.deleted END AS deleted
FROM inventory i LEFT JOIN d ON d.t = split_part(i.file_name, '_', 1)
"""

#: Inventory flagged for rows naming no live migrated file.
FLAG_ORPHAN_INVENTORY_SQL = """
WITH l AS (SELECT DISTINCT CAST(file_id AS VARCHAR) AS t FROM attachments
           WHERE status = 'MIGRADO'
             AND filing_id NOT IN (SELECT filing_id FROM tombstones WHERE filing_id IS NOT NULL))
SELECT i.file_name, CASE WHEN i.file_name IS NOT NULL AND l.t IS NULL THEN true ELSE i.deleted END AS deleted
FROM inventory i LEFT JOIN l ON l.t = split_part(i.file_name, '_', 1)
"""

#: Filings without a tombstone.
PURGE_DELETED_FILINGS_SQL = """
SELECT filing_id, case_id, client, created_at FROM filings
WHERE filing_id NOT IN (SELECT filing_id FROM tombstones WHERE filing_id IS NOT NULL)
"""

#: Stored names containing 'Laudo'.
SEARCH_NAMES_SQL = """
SELECT file_id, file_name FROM attachment_names WHERE contains(file_name, 'Laudo')
"""
