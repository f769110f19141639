import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tillroll import session
from tillroll.session import create_small_df
from tillroll.sources import tables
from tillroll.sources.tables import Table

SCHEMA = "key int, value string"


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_df(spark, pairs, SCHEMA)


def content(df):
    return sorted(map(tuple, df.collect()))


def test_unwritten_table_is_empty_with_schema_and_raises_without(spark, tmp_path):
    assert Table(spark, str(tmp_path), SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_replace_preserves_earlier_versions_and_unrelated_files(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("not ours")
    Table(spark, str(tmp_path)).replace(rows((1, "old")))
    Table(spark, str(tmp_path)).replace(rows((2, "new")))
    assert content(Table(spark, str(tmp_path)).read()) == [(2, "new")]
    assert content(Table(spark, str(tmp_path)).read(before=2)) == [(1, "old")]
    assert (tmp_path / "notes.txt").exists()


def test_only_versions_older_than_the_previous_one_are_superseded(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path))
    for write in (table.replace, table.append, table.replace):
        write(rows((1, "row")))
        assert table.superseded_paths() == []
    table.append(rows((2, "row")))
    assert [path.rpartition("/")[2][:9] for path in table.superseded_paths()] == [
        "v00000001",
        "v00000002",
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    table.replace(rows((1, "kept")))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(4).select(
                when(col("id") < 3, "x").otherwise(raise_error("stopped"))
            )
        )
    assert content(table.read()) == [(1, "kept")]
    table.append(rows((2, "added")))
    assert content(table.read()) == [(1, "kept"), (2, "added")]


def test_append_is_idempotent_per_version(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    for version in (0, 1, 1):
        table.append(rows((version, "row")), version)
    assert content(table.read()) == [(0, "row"), (1, "row")]
    assert content(table.appended_after(0)) == [(1, "row")]


def get_input_versions(df):
    return {re.search("/(v[0-9_]+)-", path)[1] for path in df.inputFiles()}


def test_upserts_are_compacted(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LIVE_FOLDERS", 2)
    table = Table(spark, str(tmp_path), SCHEMA)
    expected = {}
    for step in range(5):
        changes = {step % 3: f"step {step}", 9: f"step {step}"}
        table.upsert(rows(*changes.items()), ["key"])
        assert content(table.read(before=step + 1)) == sorted(expected.items())
        expected |= changes
        assert content(Table(spark, str(tmp_path)).read()) == sorted(expected.items())
        assert len(get_input_versions(table.read())) <= 2


def test_small_appends_are_compacted_without_rewriting_large_version(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LIVE_FOLDERS", 4)
    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(
        spark.range(-50_000, 0).selectExpr(
            "int(id) AS key", "md5(string(id)) AS value"
        ),
        version=0,
    )
    for version in range(1, 21):
        table.append(rows((version, "row")), version)
        live_folders = get_input_versions(table.read())
        assert len(live_folders) <= 4 and "v00000000" in live_folders
    table.append(rows((20, "row")), 20)
    reopened = Table(spark, str(tmp_path))
    assert content(reopened.read().filter("key > 0")) == [
        (version, "row") for version in range(1, 21)
    ]
    assert content(reopened.appended_after(17)) == [
        (18, "row"),
        (19, "row"),
        (20, "row"),
    ]
    assert not any(
        f"/{folder}-" in path
        for folder in live_folders
        for path in reopened.superseded_paths()
    )


def test_read_prunes_to_partitions_of_given_rows(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, (col("key") % 3).alias("bucket"))
    table.upsert(rows(*[(key, "old") for key in range(6)]), ["key"])
    table.upsert(rows((1, "new"), (2, "new")), ["key"])
    assert content(table.read(near=rows((7, "")))) == [(1, "new"), (4, "old")]
    assert content(table.read(near=rows((9, "")))) == [(0, "old"), (3, "old")]
    assert content(table.read(near=rows())) == []


def test_checkpoints_and_default_output_use_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert session.job_dir(spark, None).startswith(shared_dir)
    assert session.job_dir(spark, None) != session.job_dir(spark, None)
    session.materialize(spark.range(3))
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_dir(cluster_session)


@pytest.mark.parametrize("divided", [False, True])
def test_empty_append_adds_no_rows(spark, tmp_path, divided):
    table = Table(
        spark,
        str(tmp_path),
        partition=lit(None).cast("int").alias("bucket") if divided else None,
    )
    table.append(spark.range(3))
    table.append(spark.range(0))
    assert [table.has_rows_after(version) for version in range(3)] == [
        True,
        False,
        False,
    ]
