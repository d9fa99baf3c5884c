"""Archive acknowledgements: validate each callback and store the archive id it
assigns to a filing.

A callback is a JSON object naming the filing (``id_registro``) and the archive's
id for the stored document (``id-hcp``). The last arrival for a filing wins;
callbacks for unknown filings are ignored, and late ``received_at`` values do not
matter because ``arrival`` orders them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.json import last_entry, parse_object
from ferry.sources.tables import Tables

#: Keys every callback must carry, checked in this order.
REQUIRED_KEYS = ("dataArmazenanto", "situacao", "id-hcp", "numscpjud", "nomarquivo", "id_registro")

EMPTY = "EMPTY"


def validate(callbacks: DataFrame) -> DataFrame:
    """``arrival``, ``reject`` and, for accepted callbacks, ``filing_id`` and ``archive_id``.

    Every body is parsed once. A key present with a null value counts as present; of a
    repeated key the last value counts.
    """
    parsed = callbacks.select("arrival", F.map_entries(parse_object(F.col("body"), "map<string,string>")).alias("_entries"))
    entries = F.col("_entries")
    reject = F.when(entries.isNull() | (F.size(entries) == 0), F.lit(EMPTY))
    for key in REQUIRED_KEYS:
        reject = reject.when(~F.array_contains(entries["key"], F.lit(key)), F.lit(f"MISSING_{key}"))
    judged = parsed.select("arrival", "_entries", reject.alias("reject"))
    accepted = F.col("reject").isNull()
    return judged.select(
        "arrival",
        "reject",
        F.when(accepted, last_entry(entries, "id_registro").try_cast("bigint")).alias("filing_id"),
        F.when(accepted, last_entry(entries, "id-hcp")).alias("archive_id"),
    )


def latest_per_filing(validated: DataFrame) -> DataFrame:
    """The accepted callback with the highest arrival of each filing."""
    ok = validated.filter(F.col("reject").isNull() & F.col("filing_id").isNotNull())
    return ok.groupBy("filing_id").agg(F.max_by(F.struct("arrival", "archive_id"), "arrival").alias("_last")).select(
        "filing_id", F.col("_last.arrival").alias("arrival"), F.col("_last.archive_id").alias("archive_id")
    )


def apply_archive_ids(filings: DataFrame, latest: DataFrame) -> DataFrame:
    """Filings with the archive id of their latest accepted callback; others unchanged.

    A left join, so unknown filings never add rows and repeated filings rows are
    all updated.
    """
    hits = latest.select("filing_id", F.col("archive_id").alias("_archive_id"), F.lit(True).alias("_hit"))
    joined = filings.join(hits, "filing_id", "left")
    return joined.select(*[F.when(F.col("_hit"), F.col("_archive_id")).otherwise(F.col(c)).alias(c) if c == "archive_id" else F.col(c) for c in filings.columns])


def validate_callbacks(spark: SparkSession, root: str) -> DataFrame:
    """Every callback with its first failure, or the filing and archive ids it carries."""
    return validate(Tables(spark, root).callbacks)


#: Reference query for callback validation (DuckDB).
VALIDATE_CALLBACKS_SQL = """
WITH p AS (
  SELECT arrival, body,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN json_keys(body::JSON) END AS keys
  FROM callbacks
),
r AS (
  SELECT arrival, body,
         CASE WHEN keys IS NULL OR len(keys) = 0 THEN 'EMPTY'
              WHEN NOT list_contains(keys, 'dataArmazenanto') THEN 'MISSING_dataArmazenanto'
              WHEN NOT list_contains(keys, 'situacao') THEN 'MISSING_situacao'
              WHEN NOT list_contains(keys, 'id-hcp') THEN 'MISSING_id-hcp'
              WHEN NOT list_contains(keys, 'numscpjud') THEN 'MISSING_numscpjud'
              WHEN NOT list_contains(keys, 'nomarquivo') THEN 'MISSING_nomarquivo'
              WHEN NOT list_contains(keys, 'id_registro') THEN 'MISSING_id_registro'
         END AS reject
  FROM p
)
SELECT arrival, reject,
       CASE WHEN reject IS NULL THEN TRY_CAST(json_extract_string(body::JSON, '$.id_registro') AS BIGINT) END AS filing_id,
       CASE WHEN reject IS NULL THEN json_extract_string(body::JSON, '$."id-hcp"') END AS archive_id
FROM r
"""

#: Reference query for the filings after every callback is applied: the archive id of
#: each filing's accepted callback with the highest arrival (DuckDB).
APPLIED_CALLBACKS_SQL = f"""
WITH v AS ({VALIDATE_CALLBACKS_SQL}),
l AS (
  SELECT filing_id, arg_max(archive_id, arrival) AS archive_id
  FROM v WHERE reject IS NULL AND filing_id IS NOT NULL GROUP BY filing_id
)
SELECT f.filing_id, CASE WHEN l.filing_id IS NOT NULL THEN l.archive_id ELSE f.archive_id END AS archive_id, f.updated_at
FROM filings f LEFT JOIN l ON l.filing_id = f.filing_id
"""
