"""Archive packages: one data file and one XML sidecar per migrated attachment.

Files are written by the executors that hold the rows (``mapInPandas``), through
``pyarrow.fs`` so the route root may be a local or mounted folder or any file
system pyarrow can open by URI. A root without a scheme lies on Spark's default file
system, where Spark's own tables go. Tasks can be retried, so every file has a
deterministic name and is written to a temporary name first, then moved into
place; writing the same batch twice gives the same files.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WRITTEN_SCHEMA = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("written", T.BooleanType())])


def _make_writer(root: str):
    # Built in a closure so the function ships to Python workers by value.
    def write_partition(batches):
        import uuid

        from pyarrow import fs as pafs

        if root.startswith("file:"):
            filesystem, base = pafs.LocalFileSystem(), "/" + root[len("file:"):].lstrip("/")
        elif "://" in root:
            # Spark's scheme for S3 has another name here
            filesystem, base = pafs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
        else:
            filesystem, base = pafs.LocalFileSystem(), root
        base = base.rstrip("/")

        def put(path: str, payload: bytes) -> None:
            filesystem.create_dir(path.rpartition("/")[0], recursive=True)  # a name may hold a slash
            temporary = f"{path}.{uuid.uuid4().hex}.tmp"
            with filesystem.open_output_stream(temporary) as stream:
                stream.write(payload)
            filesystem.move(temporary, path)

        for batch in batches:
            written = []
            for row in batch.itertuples(index=False):
                put(f"{base}/DATA/{row.package_name}", bytes(row.content))
                put(f"{base}/METADATA/{row.sidecar_name}", row.sidecar.encode("utf-8"))
                written.append(row.file_id)
            yield pd.DataFrame({"file_id": pd.Series(written, dtype="int64"), "written": True})

    return write_partition


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system on which Spark would write it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toString()


def write_packages(packages: DataFrame, root: str, partitions: int | None = None) -> DataFrame:
    """Write each row's ``content`` to ``DATA/<package_name>`` and its ``sidecar`` to
    ``METADATA/<sidecar_name>`` under ``root``; returns ``(file_id, written)``.

    The rows are spread over ``partitions`` tasks by file id so the writes run in
    parallel; the result must be stored (or counted) once to run the writes.
    """
    rows = packages.select("file_id", "package_name", "content", "sidecar_name", "sidecar")
    if partitions:
        rows = rows.repartition(partitions, "file_id")
    return rows.mapInPandas(_make_writer(qualified(packages.sparkSession, root)), WRITTEN_SCHEMA)
