"""Views over the staging tables: type ids of filings and each filing's attachment list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferry.operators.lookups import resolve_type_ids
from ferry.operators.ranking import collect_ordered
from ferry.sources.tables import Tables


def filing_type_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every filings row with the lowest type id of its exact type name, or null."""
    t = Tables(spark, root)
    return resolve_type_ids(t.filings, t.filing_types)


def filing_attachment_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each filing's ``(file_id, status)`` pairs sorted by file id.

    The list is the result, so each filing's list is assembled in one task after
    partial lists are merged; a filing with a very large share of the files gives a
    correspondingly large row.
    """
    attachments = Tables(spark, root).attachments
    return collect_ordered(attachments, "filing_id", ["file_id"], ["file_id", "status"], "files")


#: Type id of each filings row.
FILING_TYPE_IDS_SQL = """
SELECT f.filing_id, f.filing_type, t.type_id
FROM filings f LEFT JOIN (SELECT name, min(type_id) AS type_id FROM filing_types GROUP BY name) t
  ON t.name = f.filing_type
"""

#: Attachment list of each filing.
FILING_ATTACHMENT_LISTS_SQL = """
SELECT filing_id, list({'file_id': file_id, 'status': status} ORDER BY file_id) AS files
FROM attachments GROUP BY filing_id
"""
