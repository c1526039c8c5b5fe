"""Tables of accepted and rejected rows."""

import pytest

from sitelens.storage import read_snapshot, write_checked


@pytest.mark.parametrize("partition_by", [[], ["part"]])
@pytest.mark.parametrize("reasons", [[None, "bad", None], [None], ["bad"], []])
def test_checked_rows_are_read_back_by_outcome(spark, tmp_path, partition_by, reasons):
    rows = [(i, i % 2, reason) for i, reason in enumerate(reasons)]
    path = write_checked(spark.createDataFrame(rows, "id int, part int, reason string"), str(tmp_path), "good", partition_by)
    good, bad = (read_snapshot(spark, f"{tmp_path}/{name}").select("id", "part", "reason").collect() for name in ("good", "quarantine"))
    assert sorted(map(tuple, good)) == [r for r in rows if r[2] is None] == sorted(map(tuple, spark.read.parquet(path).select("id", "part", "reason").collect()))
    assert sorted(map(tuple, bad)) == [r for r in rows if r[2]]
