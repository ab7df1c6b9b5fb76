"""Tests for table publishing, scratch storage, and retrying and resuming run steps."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from tests.compare import collect_sorted
from tripmart.plans.steps import Run, RunStopped
from tripmart.storage import named_tables
from tripmart.storage.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
)


def test_table_is_visible_only_after_publish(spark, warehouse):
    version = warehouse.write("numbers", spark.range(2))
    with pytest.raises(LookupError, match="numbers"):
        warehouse.read("numbers")
    warehouse.publish([version])
    assert collect_sorted(warehouse.read("numbers")) == [(0,), (1,)]


def test_replace_removes_stale_rows_without_breaking_open_readers(spark, warehouse):
    old_df = warehouse.replace("numbers", spark.range(3))
    warehouse.replace("others", spark.range(1))
    warehouse.replace("numbers", spark.range(7, 8))
    assert collect_sorted(warehouse.read("numbers")) == [(7,)]
    assert collect_sorted(warehouse.read("others")) == [(0,)]
    [retired_dir] = warehouse.retired_folders()
    assert old_df.count() == spark.read.parquet(retired_dir).count() == 3


def test_failed_write_leaves_published_table_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.replace(
            "numbers", spark.range(50).selectExpr("1 DIV (49 - id) AS id")
        )
    assert collect_sorted(warehouse.read("numbers")) == [(0,)]


def test_partitions_can_be_appended_overwritten_and_filtered(spark, warehouse):
    def write_range(start: int, stop: int):
        df = spark.range(start, stop).selectExpr("id", "string(id % 3) AS part")
        return warehouse.write("numbers", df, ["part"])

    earlier = write_range(0, 3)
    later = write_range(4, 5)
    assert collect_sorted(warehouse.load(later.appended_to(earlier)), "id") == [
        (0,),
        (1,),
        (2,),
        (4,),
    ]
    assert collect_sorted(warehouse.load(later.laid_over(earlier))) == [
        (0, "0"),
        (2, "2"),
        (4, "1"),
    ]
    assert collect_sorted(
        warehouse.load(earlier.only(lambda values: values["part"] == "2"))
    ) == [(2, "2")]
    assert warehouse.load(write_range(0, 0)).dtypes == [
        ("id", "bigint"),
        ("part", "string"),
    ]


def test_catalog_tables_switch_releases_atomically(spark, warehouse, monkeypatch):
    def publish(row_id: int) -> None:
        df = spark.range(row_id, row_id + 1).selectExpr("id", "'2024-01' AS part")
        partitioned = warehouse.write("parted", df, ["part"])
        warehouse.publish([warehouse.write("plain", df), partitioned])

    def read_after_each_statement(session, execute, statements) -> None:
        for statement in statements:
            execute(statement)
            joined_df = spark.sql(
                "FROM fixed.plain FULL JOIN fixed.parted USING (id, part)"
            )
            observed_rows.extend(collect_sorted(joined_df))

    publish(1)
    assert warehouse.register("fixed") == ["plain", "parted"]
    observed_rows = []
    monkeypatch.setattr(named_tables, "in_parallel", read_after_each_statement)
    publish(2)
    assert observed_rows == [(1, "2024-01")] * 2 + [(2, "2024-01")] * 3


def test_two_writers_cannot_create_the_same_release(warehouse, out):
    warehouse.files.create_text(f"{out}/release", "first")
    with pytest.raises(FileExistsError):
        warehouse.files.create_text(f"{out}/release", "second")
    assert warehouse.files.read_text(f"{out}/release") == "first"


def test_temporary_folder_cleanup_preserves_sibling_files(warehouse, tmp_path):
    (tmp_path / "kept").touch()
    with warehouse.files.temporary_folder(f"{tmp_path}/") as temp_dir:
        Path(temp_dir, "gone").touch()
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(cluster_session)


def test_failed_step_is_retried_once(warehouse):
    run = Run(warehouse, "job", retry_delay_seconds=0)
    flaky = Mock(side_effect=[OSError, None])
    broken = Mock(side_effect=PySparkException("lost"))
    run.step("flaky", flaky)
    with pytest.raises(PySparkException):
        run.step("broken", broken)
    assert flaky.call_count == broken.call_count == 2


def test_only_unfinished_run_is_resumed(warehouse):
    first_step = Mock(return_value=None)
    second_step = Mock(return_value=None)
    stopped_run = Run(warehouse, "job", stop_before="second")
    stopped_run.step("first", first_step)
    with pytest.raises(RunStopped):
        stopped_run.step("second", second_step)
    assert Run.resume(warehouse, "another_job").run_id != stopped_run.run_id

    resumed_run = Run.resume(warehouse, "job")
    resumed_run.step("first", first_step)
    resumed_run.step("second", second_step)
    resumed_run.publish([])
    assert first_step.call_count == second_step.call_count == 1
    assert Run.resume(warehouse, "job").run_id != stopped_run.run_id
