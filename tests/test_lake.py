"""What stopped writes leave behind is neither read nor in the way."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tidepool.sources.lake import Lake


def _failing(frame):
    return frame.select(F.raise_error(F.lit("stopped on purpose")).cast("bigint").alias("id"))


def test_replace_after_a_failed_replace(spark, scratch):
    lake, rows = Lake(spark, scratch), spark.range(5)
    with pytest.raises(Exception, match="stopped on purpose"):
        lake.replace("s.t", _failing(rows))
    assert not lake.exists("s.t")
    assert lake.create_if_missing("s.t", rows.schema)
    assert lake.replace("s.t", rows).count() == 5
    with pytest.raises(Exception, match="stopped on purpose"):
        lake.replace("s.t", _failing(rows))
    assert lake.read("s.t").count() == 5
    assert lake.replace("s.t", spark.range(7)).count() == 7


def test_append_counts_only_when_committed(spark, scratch):
    lake = Lake(spark, scratch)
    lake.replace("s.t", spark.range(5))
    lake.append("s.t", spark.range(5, 8))
    # Files of an append that moved only some of them before it stopped.
    shutil.copytree(f"{lake.current_path('s.t')}-00000001", f"{lake.current_path('s.t')}-00000002",
                    ignore=lambda _, names: [n for n in names if "_SUCCESS" in n])
    assert lake.read("s.t").count() == 8
    with pytest.raises(Exception, match="stopped on purpose"):
        lake.append("s.t", _failing(spark.range(3)))
    lake.append("s.t", spark.range(8, 10))
    assert sorted(r.id for r in lake.read("s.t").collect()) == list(range(10))
    assert len(os.listdir(f"{scratch}/s/t")) == 5
