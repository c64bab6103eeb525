"""Lake storage rules: an empty result never silently replaces a stored table."""

import uuid

import pytest

from tradelake.sources.lake import Lake, shared_root


def test_empty_result_does_not_replace_a_stored_table(spark):
    lake = Lake(spark, f"{shared_root(spark)}/lake-{uuid.uuid4().hex[:8]}")
    rows = spark.createDataFrame([("a", 1)], "k string, v int")
    lake.replace(rows, "t", allow_empty=False)
    empty = rows.where("v > 1")
    with pytest.raises(ValueError):
        lake.replace(empty, "t", allow_empty=False)
    with pytest.raises(ValueError):
        lake.replace(rows, "t", allow_empty=False, probe=empty)
    assert [tuple(r) for r in lake.read("t").collect()] == [("a", 1)]
    lake.replace(empty, "t", allow_empty=True)
    assert lake.read("t").count() == 0
