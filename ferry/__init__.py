"""ferry: Spark jobs that move legal filings and their attachments from a record
platform's report exports into a document archive, and keep the staging tables,
export batches, acknowledgements and deletion reconciliation current.

Every public function either takes DataFrames and returns a DataFrame (the
operators), or takes a SparkSession and the folder holding the staging tables
(the jobs in :mod:`ferry.plans` and :mod:`ferry.streaming`).
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "sinks"]
