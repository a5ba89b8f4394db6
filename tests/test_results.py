"""Tests that overwrite-only results are plain Parquet containing exactly the current rows."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chatlake.errors import UnsafeOutputPathError
from chatlake.sources.results import save
from tests.builders import collect_values


@pytest.fixture
def path(tmp_path):
    return tmp_path / "a result"


def test_overwrite_exposes_only_latest_rows_and_keeps_backup(spark, path):
    save(spark.range(5), path)
    assert (
        collect_values(save(spark.range(2), path), "id")
        == collect_values(spark.read.parquet(str(path)), "id")
        == [0, 1]
    )
    assert sum(pq.read_metadata(file).num_rows for file in path.rglob("*.parquet")) == 2
    (backup_dir,) = path.parent.glob("_a result.replaced-*")
    assert (
        sum(pq.read_metadata(file).num_rows for file in backup_dir.glob("*.parquet"))
        == 5
    )


def test_failed_overwrite_preserves_previous_result(spark, path):
    save(spark.range(5), path)
    with pytest.raises(PySparkException):
        save(
            spark.range(5).select(F.raise_error("disk full").cast("long").alias("id")),
            path,
        )
    assert spark.read.parquet(str(path)).count() == 5


def test_rejects_output_path_overlapping_input(spark, path):
    stored_df = save(spark.range(5), path)
    for overlapping_path in (path, path.parent, path / "inside"):
        with pytest.raises(UnsafeOutputPathError, match="overlaps"):
            save(stored_df, overlapping_path)
    assert save(stored_df, f"{path} 2").count() == 5


def test_rejects_output_dir_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(UnsafeOutputPathError, match="something other"):
        save(spark.range(1), tmp_path)
