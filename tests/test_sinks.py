from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from riskloom.session import create_small_df
from riskloom.sources import files
from riskloom.sources.scratch import ScratchTables, materialize, get_checkpoint_dir
from riskloom.sources.sinks import UpsertTable, AppendOnlyTable, RunPartitionedTable


def make_amounts_df(spark, *rows):
    return create_small_df(spark, rows, "run_timestamp string, amount bigint")


def content(df):
    return sorted(map(tuple, df.collect()))


def with_injected_failure(df):
    return df.repartition(2).withColumn(
        "amount",
        when(col("amount") > 0, raise_error("stopped")).otherwise(0).cast("bigint"),
    )


def test_partitioned_table_overwrites_only_written_and_empty_runs(spark, output_dir):
    table = RunPartitionedTable(spark, output_dir)
    table.write(make_amounts_df(spark, ("a", 1), ("b", 2), ("c", 3)))
    table.write(make_amounts_df(spark, ("b", 20)), empty_runs=["c", "never written"])
    assert content(table.read(make_amounts_df(spark).schema)) == [("a", 1), ("b", 20)]


@pytest.mark.parametrize(("renames", "visible"), [(0, 1), (1, 1), (2, 2)])
def test_partition_stays_readable_after_interrupted_swap(
    spark, output_dir, monkeypatch, renames, visible
):
    table = RunPartitionedTable(spark, output_dir)
    remaining_moves = [files.move] * renames
    table.write(make_amounts_df(spark, ("a", 1)))
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(files, "move", lambda *args: remaining_moves.pop()(*args))
        table.write(make_amounts_df(spark, ("a", 2)))
    assert content(table.read(make_amounts_df(spark).schema)) == [("a", visible)]
    table.write(make_amounts_df(spark, ("a", 3)))
    assert content(table.read(make_amounts_df(spark).schema)) == [("a", 3)]


def test_append_only_table_ignores_uncommitted_and_replayed_batches(spark, output_dir):
    table = AppendOnlyTable(spark, output_dir, make_amounts_df(spark).schema)
    table.append(make_amounts_df(spark, ("a", 1)), batch_no=0)
    with pytest.raises(Exception, match="stopped"):
        table.append(
            with_injected_failure(make_amounts_df(spark, ("b", 0), ("b", 2))),
            batch_no=1,
        )
    # Simulate a job that wrote all its data files but failed before writing the commit marker.
    make_amounts_df(spark, ("b", 2)).write.parquet(
        f"{output_dir}/batch=000000000001_unmarked"
    )
    assert content(table.read()) == [("a", 1)]

    for _ in range(2):
        table.append(make_amounts_df(spark, ("b", 2)), batch_no=1)
    table.append_new(make_amounts_df(spark, ("b", 99), ("c", 3)), ["run_timestamp"])
    assert content(table.read()) == [("a", 1), ("b", 2), ("c", 3)]


def test_append_only_table_caches_commit_markers_and_detects_new_commits(
    spark, output_dir, monkeypatch
):
    writer, reader = (
        AppendOnlyTable(spark, output_dir, make_amounts_df(spark).schema)
        for _ in range(2)
    )
    for amount in range(3):
        writer.append(make_amounts_df(spark, ("a", amount)))
    files.write_text(spark, f"{output_dir}/batch=000000000007_slow/_SUCCESS", "")
    assert list(reader.batches()) == [0, 1, 2]

    marker_path = f"{output_dir}/batch=000000000007_slow/_COMMITTED"
    checked_paths = []
    is_file = files.is_file
    files.write_text(spark, marker_path, "")
    monkeypatch.setattr(
        files,
        "is_file",
        lambda session, path: checked_paths.append(path) or is_file(session, path),
    )
    assert list(reader.batches()) == list(reader.batches()) == [0, 1, 2, 7]
    assert checked_paths == [marker_path]


def test_upsert_is_atomic(spark, output_dir):
    table = UpsertTable(
        spark, output_dir, make_amounts_df(spark).schema, ["run_timestamp"]
    )
    table.upsert(make_amounts_df(spark, *[(key, 1) for key in "abcdef"]))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(with_injected_failure(make_amounts_df(spark, ("a", 0), ("b", 5))))
    table.upsert(make_amounts_df(spark, ("b", 2), ("g", 2)))
    assert dict(content(table.read())) == {
        "a": 1,
        "b": 2,
        "c": 1,
        "d": 1,
        "e": 1,
        "f": 1,
        "g": 2,
    }


def test_upsert_table_compacts_when_changes_reach_half_its_size(spark, output_dir):
    table = UpsertTable(
        spark, output_dir, make_amounts_df(spark).schema, ["run_timestamp"]
    )
    table.upsert(make_amounts_df(spark, *[(key, 0) for key in "abcdef"]))
    for amount in range(1, 5):
        table.upsert(make_amounts_df(spark, ("a", amount)))
    assert list(
        AppendOnlyTable(
            spark, f"{output_dir}_snapshots", make_amounts_df(spark).schema
        ).batches()
    ) == [3]
    assert [
        dict(content(table.read(before_batch)))["a"] for before_batch in (1, 3, 4, None)
    ] == [0, 2, 3, 4]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchTables(spark) as scratch:
        table_dir = (
            scratch.table(make_amounts_df(spark, ("a", 1)))
            .inputFiles()[0]
            .rpartition("/")[0]
        )
        assert files.is_directory(spark, table_dir)
    assert not files.is_directory(spark, table_dir)


def test_materialize_writes_to_checkpoint_dir(spark):
    file_path, *_ = materialize(make_amounts_df(spark, ("a", 1))).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
