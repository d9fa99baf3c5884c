"""Requests for supporting material: decode the request and case reports, then
upsert requests, their filing links and the clients of staged filings.

A request record holds its case (a level-32 child) and the filings linked to it
(level-33 children). The case report lists filings with their cases as level-12
children; its first case names the filing's client.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions import dates
from ferry.operators import changes
from ferry.operators.ranking import greatest_row, last_by
from ferry.session import new_run_folder
from ferry.sinks.tables import append_table, write_table
from ferry.sources import reports
from ferry.sources.tables import Tables

REQUESTS_REPORT = "requests"
CASES_REPORT = "cases"
CASE_LEVEL = 32
LINKED_FILING_LEVEL = 33
FILING_CASE_LEVEL = 12

COPY_ORDER = ["run_id", "page_no", "position", "page_id"]
DEFAULT_AS_OF = "2025-01-01 00:00:00"


def _as_of(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


def _pairs(node: Column) -> Column:
    return reports.valued(reports.named_fields(node["fields"], F.col("names")))


def _first_value(pairs: Column, name: str) -> Column:
    return F.try_element_at(F.filter(pairs, lambda p: p["name"] == F.lit(name)), F.lit(1))["value"]


def _children(level: int) -> Column:
    """Direct child nodes of a top record at ``level``, in document order."""
    return F.filter(F.col("nodes"), lambda n: (n["depth"] == 2) & (n["level_id"] == level))


def request_copies(pages: DataFrame) -> DataFrame:
    """Every decoded copy of every request, with its first case and linked filings.

    The record's own pairs and its first case are projected once and every column
    is read from them; a copy without a request id keeps a null ``request_id``.
    """
    records = reports.top_records(pages, REQUESTS_REPORT)
    linked = F.transform(_children(LINKED_FILING_LEVEL), lambda n: reports.last_value(_pairs(n), "filing_id").try_cast("bigint"))
    nodes = records.select(
        *COPY_ORDER,
        "names",
        _pairs(F.get(F.col("nodes"), 0)).alias("_own"),
        F.try_element_at(_children(CASE_LEVEL), F.lit(1)).alias("_case"),
        F.filter(linked, lambda i: i.isNotNull()).alias("filing_ids"),
    )
    staged = nodes.select(
        *COPY_ORDER, "_own", F.col("_case").isNotNull().alias("_has_case"), F.when(F.col("_case").isNotNull(), _pairs(F.col("_case"))).alias("_case_pairs"), "filing_ids"
    )
    own, case_pairs, has_case = F.col("_own"), F.col("_case_pairs"), F.col("_has_case")
    return staged.select(
        *COPY_ORDER,
        reports.last_value(own, "request_id").try_cast("bigint").alias("request_id"),
        reports.last_value(own, "sequence").try_cast("int").alias("sequence"),
        F.when(has_case, reports.last_value(case_pairs, "case_id").try_cast("bigint")).alias("case_id"),
        F.coalesce(F.when(has_case, _first_value(case_pairs, "client")), F.lit("")).alias("client"),
        "filing_ids",
    )


def decoded_requests(pages: DataFrame) -> DataFrame:
    """One decoded request per id, from its latest copy (copies without an id are
    dropped after the aggregation, so the decode is not repeated in a pushed filter)."""
    kept = last_by(request_copies(pages), "request_id", COPY_ORDER).filter(F.col("request_id").isNotNull())
    return kept.select("request_id", "sequence", "case_id", "client", "filing_ids")


def upsert_requests(requests: DataFrame, source: DataFrame, as_of: str) -> DataFrame:
    stamp = _as_of(as_of)
    return changes.upsert(
        requests, source, "request_id", ["case_id", "sequence", "client"], on_update={"updated_at": stamp}, on_insert={"created_at": stamp}
    )


def attempt_log(source: DataFrame, requests: DataFrame, run_id: int) -> DataFrame:
    """One audit row per processed request, or one failure row when none was."""
    kinds = changes.change_kind(source, requests, "request_id")
    done = kinds.select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        "request_id",
        F.when(F.col("change") == "insert", "inserted").otherwise("updated").alias("outcome"),
        F.concat(F.lit("request "), F.col("request_id").cast("string"), F.lit(" was "), F.when(F.col("change") == "insert", "inserted").otherwise("updated")).alias("message"),
    )
    nothing = source.agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 0).select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(None).cast("bigint").alias("request_id"),
        F.lit("failed").alias("outcome"),
        F.lit("no request was decoded from the report").alias("message"),
    )
    return done.unionByName(nothing)


def request_links(source: DataFrame) -> DataFrame:
    """``(filing_id, request_id)`` with the highest request listing each filing, and
    the number of distinct requests listing it."""
    links = source.select("request_id", F.explode("filing_ids").alias("filing_id"))
    return links.groupBy("filing_id").agg(F.max("request_id").alias("request_id"), F.count_distinct("request_id").alias("requests"))


def upsert_links(request_filings: DataFrame, links: DataFrame, as_of: str) -> DataFrame:
    stamp = _as_of(as_of)
    return changes.upsert(request_filings, links, "filing_id", ["request_id"], on_update={"updated_at": stamp}, on_insert={"created_at": stamp})


def case_clients(pages: DataFrame) -> DataFrame:
    """Client of each filing of the case report, from its latest copy.

    ``client`` is the first label of the first level-12 child ('' without one);
    ``has_case`` is false when the kept copy has no child record at all.
    """
    records = reports.top_records(pages, CASES_REPORT)
    nodes = records.select(
        *COPY_ORDER, "names", "children", _pairs(F.get(F.col("nodes"), 0)).alias("_own"), F.try_element_at(_children(FILING_CASE_LEVEL), F.lit(1)).alias("_case")
    )
    first_case = F.col("_case")
    copies = nodes.select(
        *COPY_ORDER,
        reports.last_value(F.col("_own"), "filing_id").try_cast("bigint").alias("filing_id"),
        F.coalesce(F.when(first_case.isNotNull(), _first_value(_pairs(first_case), "client")), F.lit("")).alias("client"),
        (F.col("children") > 0).alias("has_case"),
    )
    kept = last_by(copies, "filing_id", COPY_ORDER).filter(F.col("filing_id").isNotNull())
    return kept.select("filing_id", "client", "has_case")


def conflicting_clients(pages: DataFrame) -> DataFrame:
    """Filings of the case report, by their latest copy, whose cases name different clients:
    the distinct ``clients``, and those of the first and the last case."""
    records = reports.top_records(pages, CASES_REPORT)
    named = F.transform(_children(FILING_CASE_LEVEL), lambda case: F.coalesce(_first_value(_pairs(case), "client"), F.lit("")))
    copies = records.select(*COPY_ORDER, reports.last_value(_pairs(F.get(F.col("nodes"), 0)), "filing_id").try_cast("bigint").alias("filing_id"), named.alias("_named"))
    kept = last_by(copies, "filing_id", COPY_ORDER).filter(F.col("filing_id").isNotNull())
    clients = F.array_sort(F.array_remove(F.array_distinct("_named"), ""))
    ends = [F.coalesce(F.try_element_at("_named", F.lit(i)), F.lit("")).alias(name) for i, name in ((1, "first_client"), (-1, "last_client"))]
    return kept.select("filing_id", clients.alias("clients"), *ends).filter(F.size("clients") > 1)


def apply_clients(filings: DataFrame, clients: DataFrame, as_of: str) -> DataFrame:
    """Every filings row, with the report's client and an update stamp where the
    filing has a case in the report. Never inserts."""
    usable = clients.filter("has_case").select("filing_id", F.col("client").alias("_client"), F.lit(True).alias("_hit"))
    joined = filings.join(usable, "filing_id", "left")
    hit = F.col("_hit").isNotNull()
    return joined.select(
        *[
            F.when(hit, F.col("_client")).otherwise(F.col("client")).alias("client")
            if c == "client"
            else F.when(hit, _as_of(as_of)).otherwise(F.col("updated_at")).alias("updated_at")
            if c == "updated_at"
            else F.col(c)
            for c in filings.columns
        ]
    )


# Jobs ------------------------------------------------------------------------------


def request_records(spark: SparkSession, root: str) -> DataFrame:
    """One decoded record per request with its first case, client and linked filings."""
    return decoded_requests(Tables(spark, root).report_pages)


def sync_requests(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, run_id: int = 1, out: str | None = None) -> DataFrame:
    """Upsert the decoded requests; writes the new table and appends the audit rows."""
    t = Tables(spark, root)
    out = out or new_run_folder(spark, "sync_requests")
    source = write_table(decoded_requests(t.report_pages), f"{out}/decoded_requests")
    append_table(attempt_log(source, t.requests, run_id), f"{out}/attempt_log")
    return write_table(upsert_requests(t.requests, source, as_of), f"{out}/requests")


def request_attempt_log(spark: SparkSession, root: str, run_id: int = 1) -> DataFrame:
    """Audit rows of a request sync."""
    t = Tables(spark, root)
    source = write_table(decoded_requests(t.report_pages), f"{new_run_folder(spark, 'request_attempt_log')}/decoded_requests")
    return attempt_log(source, t.requests, run_id)


def sync_request_links(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, run_id: int = 1, out: str | None = None) -> DataFrame:
    """Upsert filing-to-request links; childless requests go to a rejects table."""
    t = Tables(spark, root)
    out = out or new_run_folder(spark, "sync_request_links")
    source = write_table(decoded_requests(t.report_pages), f"{out}/decoded_requests")
    write_table(source.filter(F.size("filing_ids") == 0).select("request_id", F.lit("NO_LINKED_FILING").alias("reason")), f"{out}/rejected_requests")
    links = write_table(request_links(source), f"{out}/decoded_links")
    kinds = changes.change_kind(links, t.request_filings, "filing_id")
    audit = kinds.select(F.lit(run_id).cast("bigint").alias("run_id"), "filing_id", F.col("change").alias("outcome"))
    append_table(audit, f"{out}/attempt_log")
    return write_table(upsert_links(t.request_filings, links.select("filing_id", "request_id"), as_of), f"{out}/request_filings")


def childless_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests of the report that list no filing."""
    return decoded_requests(Tables(spark, root).report_pages).filter(F.size("filing_ids") == 0).select("request_id")


def backfill_clients(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, run_id: int = 1, out: str | None = None) -> DataFrame:
    """Copy the first case's client onto staged filings; audit each filing of the report."""
    t = Tables(spark, root)
    out = out or new_run_folder(spark, "backfill_clients")
    clients = write_table(case_clients(t.report_pages), f"{out}/case_clients")
    staged = t.filings.select("filing_id").distinct().withColumn("_staged", F.lit(True))
    audit = clients.join(staged, "filing_id", "left").select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        "filing_id",
        F.when(~F.col("has_case"), "failed").when(F.col("_staged").isNull(), "failed").otherwise("success").alias("outcome"),
        F.when(~F.col("has_case"), "NO_CASE").when(F.col("_staged").isNull(), "NOT_STAGED").alias("reason"),
    )
    append_table(audit, f"{out}/attempt_log")
    write_table(clients.filter(~F.col("has_case")).select("filing_id", F.lit("NO_CASE").alias("reason")), f"{out}/rejected_records")
    return apply_clients(t.filings, clients, as_of).select("filing_id", "client", "updated_at")


def client_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Filings whose cases disagree on the client, with the client that is staged. The client
    decides the export route, and the loads take it from different cases."""
    t = Tables(spark, root)
    conflicts = write_table(conflicting_clients(t.report_pages), f"{new_run_folder(spark, 'client_conflicts')}/conflicts")
    named = t.filings.join(conflicts.select("filing_id"), "filing_id", "left_semi")
    staged = greatest_row(named, "filing_id").select("filing_id", F.col("client").alias("staged_client"))
    return conflicts.join(staged, "filing_id", "left")


def relate_optional(spark: SparkSession, root: str) -> DataFrame:
    """Requests with their staged linked filings, keeping requests that have none."""
    t = Tables(spark, root)
    source = write_table(decoded_requests(t.report_pages), f"{new_run_folder(spark, 'relate_optional')}/decoded_requests")
    clients = greatest_row(t.filings, "filing_id").select("filing_id", "client")
    links = source.select("request_id", F.explode(F.array_distinct("filing_ids")).alias("filing_id")).join(clients, "filing_id")
    return source.select("request_id").join(links, "request_id", "left").select("request_id", "filing_id", "client")


def relate_required(spark: SparkSession, root: str) -> DataFrame:
    """Requests with a case and at least one staged linked filing, each once."""
    t = Tables(spark, root)
    source = decoded_requests(t.report_pages).filter(F.col("case_id").isNotNull())
    staged = t.filings.select("filing_id").distinct()
    links = source.select("request_id", "case_id", F.explode("filing_ids").alias("filing_id")).join(staged, "filing_id", "left_semi")
    return links.groupBy("request_id", "case_id").agg(F.count_distinct("filing_id").alias("linked"))


def link_subrecords(spark: SparkSession, root: str) -> DataFrame:
    """Existing linked filings of each request, then the newly reported ones."""
    t = Tables(spark, root)
    existing = t.request_filings.groupBy("request_id").agg(F.array_sort(F.collect_set("filing_id")).alias("_existing"))
    reported = decoded_requests(t.report_pages).select("request_id", F.col("filing_ids").alias("_reported"))
    joined = existing.join(reported, "request_id", "full_outer")
    current = F.coalesce(F.col("_existing"), F.array().cast("array<bigint>"))
    new = F.array_except(F.coalesce(F.col("_reported"), F.array().cast("array<bigint>")), current)
    out = joined.select("request_id", F.concat(current, new).alias("filing_ids"))
    return out.filter(F.size("filing_ids") > 0)


def last_request_per_filing(spark: SparkSession, root: str) -> DataFrame:
    """The request each reported filing ends up linked to, and how many list it."""
    return request_links(decoded_requests(Tables(spark, root).report_pages)).select("filing_id", "request_id", F.col("requests").cast("bigint"))


def format_stamps(spark: SparkSession, root: str) -> DataFrame:
    """Creation time of every request as audit columns, run folders and dated files print it."""
    created = F.col("created_at")
    return Tables(spark, root).requests.select(
        "request_id", dates.audit_stamp(created).alias("audit"), dates.folder_stamp(created).alias("folder"), dates.day_stamp(created).alias("day")
    )


FORMAT_STAMPS_SQL = """
SELECT request_id, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS audit,
       strftime(created_at, '%Y-%m-%d_%H-%M-%S') AS folder, strftime(created_at, '%Y_%m_%d') AS day
FROM requests
"""
