"""Only a missing folder means that no acknowledgement has been stored yet."""

import pytest
from pyspark.errors import AnalysisException

from ferry.streaming import jobs


def test_missing_folder_is_empty_and_other_errors_are_raised(spark, tmp_path):
    assert jobs._deltas(spark, str(tmp_path / "none"), jobs.LATEST_SCHEMA).isEmpty()
    with pytest.raises(AnalysisException):
        jobs._deltas(spark, str(tmp_path), "a bigint, a bigint").collect()
