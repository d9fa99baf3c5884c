"""Dimension lookups: filing type ids and archive subtypes.

Dimensions are joined without a broadcast hint. Spark broadcasts them when their
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (re-checked at run
time by adaptive execution) and falls back to a shuffled join when they grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def subtype_by_type(filing_types: DataFrame, subtype_links: DataFrame) -> DataFrame:
    """Archive subtype of each filing type name.

    Over all type ids sharing the name, the non-null subtype with the lowest
    archive type id (then the smallest subtype); ``''`` when there is none. An
    empty non-null subtype counts, and gives ``''``.
    """
    linked = (
        filing_types.select("type_id", "name")
        .join(subtype_links.filter(F.col("subtype").isNotNull()), "type_id")
        .groupBy("name")
        .agg(F.min(F.struct("archive_type_id", "subtype")).alias("_best"))
        .select("name", F.col("_best.subtype").alias("subtype"))
    )
    names = filing_types.select("name").distinct()
    return names.join(linked, "name", "left").select("name", F.coalesce("subtype", F.lit("")).alias("subtype"))


def type_ids_by_name(filing_types: DataFrame) -> DataFrame:
    """Name to type id, the lowest id winning when a name is used twice."""
    return filing_types.groupBy("name").agg(F.min("type_id").alias("type_id"))


def resolve_type_ids(filings: DataFrame, filing_types: DataFrame) -> DataFrame:
    """Each filings row with the type id of its exact type name, or null."""
    ids = type_ids_by_name(filing_types).withColumnRenamed("name", "filing_type")
    return filings.select("filing_id", "filing_type").join(ids, "filing_type", "left").select(
        "filing_id", "filing_type", "type_id"
    )
