"""Export planning: which attachments go to the archive next, under what name and subtype.

Two export routes read the same staging tables:

* route B takes the newest pending files of its clients (filing ``created_at``
  descending, ties by file id), and counts a SQL-null status as pending;
* route A takes pending files of its clients in file-id order and does not treat a
  null status as pending.

The batch is a top-n (``TakeOrderedAndProject``), so no global sort happens, and
every lookup that only decorates the batch (names, subtypes) is joined after the
limit, when the batch has at most ``n`` rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.codes import leading_code, second_label
from ferry.functions.names import package_name, sql_package_name
from ferry.operators.lookups import subtype_by_type
from ferry.operators.ranking import greatest_row
from ferry.operators.skew import PIECE_ROWS, shared_hot_keys, spread_join
from ferry.session import checkpoint_root
from ferry.sources.tables import Tables

#: Statuses that mean "not yet sent" (exact match), as the platform leaves them.
PENDING_STATUSES = ("NULL", "", "INVALID XML CONTENT RECEIVED (NONE)")

#: Reject reasons of a planned file, in the order they are checked.
EMPTY_TYPE = "TIPO_PECA_VAZIO"
BAD_CODE = "BAD_CODE"

BATCH_SIZE = 4000


@dataclass(frozen=True)
class Route:
    """An export route: its clients, whether a null status is pending, and its batch order.

    Clients and statuses are compared exactly. A staging database whose collation
    ignores case or trailing spaces is matched by giving ``collation`` (for example
    ``"UTF8_LCASE_RTRIM"``); both comparisons then use it.
    """

    name: str
    clients: tuple[str, ...]
    null_is_pending: bool
    newest_first: bool
    collation: str | None = None

    def compared(self, text: Column) -> Column:
        """``text`` as this route compares it."""
        return text if self.collation is None else F.collate(text, self.collation)

    def has_client(self, client: Column) -> Column:
        return self.compared(client).isin(*self.clients)


ROUTE_A = Route("A", ("ORION SEGUROS", "VEGA PREVIDENCIA"), null_is_pending=False, newest_first=False)
ROUTE_B = Route("B", ("ATLAS AUTO",), null_is_pending=True, newest_first=True)


def pending_condition(status: Column, route: Route) -> Column:
    cond = route.compared(status).isin(*PENDING_STATUSES)
    if route.null_is_pending:
        cond = cond | status.isNull()
    return cond


def export_candidates(filings: DataFrame, attachments: DataFrame, route: Route, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Pending attachments of the route's clients joined to their filing's greatest row.

    Only filings with a pending file can yield candidates, so filings are first
    semi-joined to the distinct pending filing ids (deduplicated map-side, so a mass
    filing is one id per mapper); when few files are pending that set is small and
    AQE broadcasts it, and the greatest-row aggregation no longer shuffles the whole
    filings table. A mass filing's files are spread over several tasks in the final
    join (:func:`ferry.operators.skew.spread_join`).
    """
    pending = attachments.select("file_id", "filing_id", "status").filter(pending_condition(F.col("status"), route))
    with_pending = filings.join(pending.select("filing_id").distinct(), "filing_id", "left_semi")
    filing_rows = greatest_row(with_pending, "filing_id").filter(route.has_client(F.col("client")))
    hot = shared_hot_keys([attachments], "filing_id", piece_rows)
    return spread_join(pending, filing_rows, "filing_id", spread=["file_id"], hot=hot)


def take_batch(candidates: DataFrame, route: Route, n: int) -> DataFrame:
    """The next ``n`` candidates in the route's order (a bounded top-n, not a sort)."""
    if route.newest_first:
        order = [F.col("created_at").desc_nulls_last(), F.col("file_id").asc()]
    else:
        order = [F.col("file_id").asc()]
    return candidates.orderBy(*order).limit(n)


def greatest_names(attachment_names: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """Greatest stored name of each file of the batch (semi-joined before aggregating)."""
    return (
        attachment_names.select("file_id", "file_name")
        .join(batch_ids, "file_id", "left_semi")
        .groupBy("file_id")
        .agg(F.max("file_name").alias("file_name"))
    )


def plan_export(
    filings: DataFrame,
    attachments: DataFrame,
    attachment_names: DataFrame,
    filing_types: DataFrame,
    subtype_links: DataFrame,
    route: Route = ROUTE_B,
    n: int = BATCH_SIZE,
) -> DataFrame:
    """The next export batch with subtype, package name, codes and reject reason.

    The batch (at most ``n`` rows) is checkpointed once, so the lookups that
    decorate it do not recompute the top-n over the staging tables.
    """
    checkpoint_root(filings.sparkSession)
    batch = take_batch(export_candidates(filings, attachments, route), route, n).checkpoint()
    subtypes = subtype_by_type(filing_types, subtype_links).withColumnRenamed("name", "filing_type")
    names = greatest_names(attachment_names, F.broadcast(batch.select("file_id")))
    planned = batch.join(subtypes, "filing_type", "left").join(names, "file_id", "left")
    subtype = F.coalesce(F.col("subtype"), F.lit(""))
    bl_code = leading_code(F.col("business_line"))
    product_code = leading_code(F.col("product"))
    label = second_label(F.col("product"))
    reject = (
        F.when(subtype == "", F.lit(EMPTY_TYPE))
        .when(bl_code.isNull() | product_code.isNull() | label.isNull(), F.lit(BAD_CODE))
    )
    return planned.select(
        "file_id",
        "filing_id",
        "created_at",
        "client",
        "status",
        "filing_type",
        subtype.alias("subtype"),
        "file_name",
        package_name(F.col("file_id"), F.col("file_name")).alias("package_name"),
        bl_code.alias("business_line_code"),
        product_code.alias("product_code"),
        label.alias("product_label"),
        reject.alias("reject_reason"),
        # carried for the sidecar; dropped by the registered plan views
        "case_number",
        "claim_number",
        "tax_id",
    )


PLAN_COLUMNS = [
    "file_id",
    "filing_id",
    "created_at",
    "client",
    "status",
    "filing_type",
    "subtype",
    "file_name",
    "package_name",
    "business_line_code",
    "product_code",
    "product_label",
    "reject_reason",
]


def export_plan(spark: SparkSession, root: str, route: Route = ROUTE_B, n: int = BATCH_SIZE) -> DataFrame:
    """Next export batch of a route (route B by default) from the tables under ``root``."""
    t = Tables(spark, root)
    plan = plan_export(t.filings, t.attachments, t.attachment_names, t.filing_types, t.subtype_links, route, n)
    return plan.select(*PLAN_COLUMNS)


def export_plan_route_a(spark: SparkSession, root: str, n: int = BATCH_SIZE) -> DataFrame:
    """Export batch of route A: its clients' pending files in file-id order."""
    return export_plan(spark, root, ROUTE_A, n)


def queue_sizes(filings: DataFrame, attachments: DataFrame, routes=(ROUTE_A, ROUTE_B), n: int = BATCH_SIZE) -> DataFrame:
    """Pending files per route before the batch limit, and the batch that follows.

    Attachments are first counted per filing and route (reduced on every mapper, so
    a mass filing is one row per mapper), and only those counts meet the filings:
    each filings row of a filing adds the filing's pending count of every route
    whose clients it names, as a row-level join would count it.
    """
    per_filing = attachments.groupBy("filing_id").agg(
        *[F.count_if(pending_condition(F.col("status"), r)).alias(f"_n{i}") for i, r in enumerate(routes)]
    )
    joined = per_filing.join(filings.select("filing_id", "client"), "filing_id")
    counts = joined.agg(
        *[F.sum(F.when(r.has_client(F.col("client")), F.col(f"_n{i}")).otherwise(F.lit(0))).alias(r.name) for i, r in enumerate(routes)]
    )
    stack = ", ".join(f"'{r.name}', coalesce(`{r.name}`, 0)" for r in routes)
    long = counts.selectExpr(f"stack({len(routes)}, {stack}) as (route, pending)")
    return long.select("route", F.col("pending").cast("bigint"), F.least("pending", F.lit(n)).cast("bigint").alias("batch"))


def route_queue_sizes(spark: SparkSession, root: str, n: int = BATCH_SIZE) -> DataFrame:
    """Number of pending attachments per route before the batch limit."""
    t = Tables(spark, root)
    return queue_sizes(t.filings, t.attachments, n=n)


def subtype_by_type_view(spark: SparkSession, root: str) -> DataFrame:
    """Archive subtype of every filing type name."""
    t = Tables(spark, root)
    return subtype_by_type(t.filing_types, t.subtype_links)


def _plan_sql(clients: tuple[str, ...], null_pending: bool, newest_first: bool, n: int) -> str:
    client_list = ", ".join(f"'{c}'" for c in clients)
    statuses = ", ".join(f"'{s}'" for s in PENDING_STATUSES)
    status_cond = f"(a.status IN ({statuses})" + (" OR a.status IS NULL)" if null_pending else ")")
    order = "f.created_at DESC NULLS LAST, a.file_id" if newest_first else "a.file_id"
    cols = ", ".join(
        f"{c} DESC NULLS LAST"
        for c in ["case_id", "case_number", "filing_type", "division", "business_line", "product", "tax_id",
                  "client", "claim_number", "archive_id", "created_at", "updated_at"]
    )
    bl = "TRY_CAST(trim(split_part(business_line, '-', 1)) AS INTEGER)"
    pc = "TRY_CAST(trim(split_part(product, '-', 1)) AS INTEGER)"
    label = "CASE WHEN strpos(product, '-') > 0 THEN ltrim(split_part(product, '-', 2)) END"
    return f"""
WITH g AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY filing_id ORDER BY {cols}) AS rn FROM filings) WHERE rn = 1
),
st AS (
  SELECT t.name, min({{'a': l.archive_type_id, 's': l.subtype}}) AS best
  FROM filing_types t JOIN subtype_links l ON t.type_id = l.type_id WHERE l.subtype IS NOT NULL GROUP BY t.name
),
batch AS (
  SELECT a.file_id, a.filing_id, f.created_at, f.client, a.status, f.filing_type, f.business_line, f.product
  FROM attachments a JOIN g f ON a.filing_id = f.filing_id
  WHERE f.client IN ({client_list}) AND {status_cond}
  ORDER BY {order} LIMIT {n}
),
nm AS (SELECT file_id, max(file_name) AS file_name FROM attachment_names GROUP BY file_id),
p AS (
  SELECT b.*, coalesce(st.best.s, '') AS subtype, nm.file_name,
         {bl} AS business_line_code, {pc} AS product_code, {label} AS product_label
  FROM batch b LEFT JOIN st ON st.name = b.filing_type LEFT JOIN nm ON nm.file_id = b.file_id
)
SELECT file_id, filing_id, created_at, client, status, filing_type, subtype, file_name,
       {sql_package_name("file_id", "file_name")} AS package_name,
       business_line_code, product_code, product_label,
       CASE WHEN subtype = '' THEN 'TIPO_PECA_VAZIO'
            WHEN business_line_code IS NULL OR product_code IS NULL OR product_label IS NULL THEN 'BAD_CODE' END
         AS reject_reason
FROM p
"""


#: Reference query for the route B batch (DuckDB, over the staging tables as views).
EXPORT_PLAN_SQL = _plan_sql(ROUTE_B.clients, True, True, BATCH_SIZE)

#: Reference query for the route A batch.
EXPORT_PLAN_ROUTE_A_SQL = _plan_sql(ROUTE_A.clients, False, False, BATCH_SIZE)

#: Reference query for the pending counts per route.
ROUTE_QUEUE_SIZES_SQL = f"""
WITH j AS (SELECT a.status, f.client FROM attachments a JOIN filings f ON a.filing_id = f.filing_id),
c AS (
  SELECT 'A' AS route, count(*) FILTER (WHERE client IN ('ORION SEGUROS', 'VEGA PREVIDENCIA')
           AND status IN ('NULL', '', 'INVALID XML CONTENT RECEIVED (NONE)')) AS pending FROM j
  UNION ALL
  SELECT 'B', count(*) FILTER (WHERE client IN ('ATLAS AUTO')
           AND (status IN ('NULL', '', 'INVALID XML CONTENT RECEIVED (NONE)') OR status IS NULL)) FROM j
)
SELECT route, CAST(pending AS BIGINT) AS pending, CAST(least(pending, {BATCH_SIZE}) AS BIGINT) AS batch FROM c
"""

#: Reference query for the subtype of each filing type name.
SUBTYPE_BY_TYPE_SQL = """
WITH st AS (
  SELECT t.name, min({'a': l.archive_type_id, 's': l.subtype}) AS best
  FROM filing_types t JOIN subtype_links l ON t.type_id = l.type_id WHERE l.subtype IS NOT NULL GROUP BY t.name
)
SELECT n.name, coalesce(st.best.s, '') AS subtype FROM (SELECT DISTINCT name FROM filing_types) n
LEFT JOIN st ON st.name = n.name
"""
