"""Test atomic snapshot publishing, upserts and deletes by key, and shared scratch storage."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparison import assert_same_rows
from tillmark.errors import ConfigurationError
from tillmark.operators.reshaping import create_literal_table
from tillmark.sources.scratch import materialize, new_scratch_path
from tillmark.sources.snapshots import DELETED, Snapshot


@pytest.fixture
def current(spark, tmp_path):
    return lambda: Snapshot.current(spark, str(tmp_path))


def test_draft_is_not_visible_to_readers_until_published(spark, current):
    first_draft = current().draft()
    first_draft.replace("t", spark.range(1))
    first_draft.publish()
    old_snapshot = current()
    second_draft = current().draft()
    second_draft.replace("t", spark.range(2))
    assert (current().read("t").count(), second_draft.read("t").count()) == (1, 2)

    second_draft.publish()
    assert (current().read("t").count(), old_snapshot.read("t").count()) == (2, 1)


def test_concurrent_publish_rejects_second_writer(current):
    first_draft = current().draft()
    second_draft = current().draft()
    first_draft.publish(writer="one")
    with pytest.raises(FileExistsError):
        second_draft.publish(writer="other")
    assert current().progress == {"writer": "one"}


def test_superseded_paths_include_only_replaced_and_abandoned_data(
    spark, current, tmp_path
):
    first_draft = current().draft()
    abandoned_draft = current().draft()
    for draft, name in [
        (first_draft, "kept"),
        (first_draft, "replaced"),
        (abandoned_draft, "kept"),
    ]:
        draft.replace(name, spark.range(1))
    second_draft = first_draft.publish().draft()
    second_draft.replace("replaced", spark.range(2))
    second_draft.upsert("kept", spark.range(2), ["id"])
    second_draft.publish().draft().replace("in_progress", spark.range(3))
    (tmp_path / "various-notes/todo").mkdir(parents=True)
    assert set(current().superseded_paths()) == {
        first_draft.new_path("replaced"),
        abandoned_draft.new_path("kept"),
    }


def test_reading_unpublished_table_raises_with_table_name(current):
    with pytest.raises(FileNotFoundError, match="absent"):
        current().read("absent")


def test_replace_partitions_preserves_other_partitions(spark, current):
    for rows, partitions in [
        ([(1, "a"), (2, "a"), (3, "a")], [1, 2, 3]),
        ([(2, "b")], [2, 3]),
    ]:
        draft = current().draft()
        draft.replace_partitions(
            "t", create_literal_table(spark, ["k", "v"], rows), "k", partitions
        )
        draft.publish()
    assert_same_rows(current().read("t").collect(), [(1, "a"), (2, "b")])


@pytest.mark.parametrize(
    "n_initial", [10, 2000], ids=["changes_join_the_table", "changes_are_folded"]
)
def test_compaction_preserves_upserts_and_deletes(spark, current, n_initial):
    rng, expected = random.Random(0), dict.fromkeys(range(n_initial), 0)
    draft = current().draft()
    draft.upsert(
        "t", spark.range(n_initial).selectExpr("int(id) AS k", "0 AS v"), ["k"]
    )
    initial_dirs = draft.publish().tables["t"].folders

    for batch_id in range(1, 20):
        changes = [
            (key, batch_id, rng.random() < 0.3) for key in rng.sample(range(-5, 15), 4)
        ]
        draft = current().draft()
        draft.upsert(
            "t",
            create_literal_table(spark, ["k", "v", DELETED], changes).coalesce(1),
            ["k"],
        )
        draft.publish()
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }

    rows = [(key, value) for key, value in expected.items() if value is not None]
    lookup_keys = spark.range(5).selectExpr("int(id) AS k")
    assert_same_rows(current().read("t").collect(), rows)
    assert_same_rows(
        current().read("t", keys=lookup_keys).collect(),
        [row for row in rows if 0 <= row[0] < 5],
    )
    assert len(current().tables["t"].changes) <= 3
    assert (current().tables["t"].folders == initial_dirs) == (n_initial == 2000)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    materialized = materialize(spark.range(3), "numbers")
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert materialized.count() == 3
    assert all(file.startswith(checkpoint_uri) for file in materialized.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )


def test_hex_ids_compress_below_65_percent_of_raw_size(spark, current, tmp_path):
    ids = spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) AS id")
    draft = current().draft()
    draft.replace("ids", ids)
    assert_same_rows(draft.publish().read("ids").collect(), ids.collect())
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        < 0.65 * 32 * 20_000
    )
