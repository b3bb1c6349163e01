"""Tests for TableStore transactions, partitioning, upserts and compaction."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import substring, upper

from closebook.filesystem import SharedPath
from closebook.sources.store import TableStore
from tests.support.tables import create_df, collect_sorted_rows, unreadable

SCHEMA = {"key": "string", "value": "bigint"}


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that reopens the store as a new process would, at a path that needs URI escaping."""
    return lambda **options: TableStore(
        spark, str(tmp_path / "my 100% store"), **options
    )


def test_failed_transaction_rolls_back_all_changes(spark, reopen):
    store = reopen()
    store.write("first", create_df(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(KeyboardInterrupt), store.transaction():
        store.write("first", create_df(spark, SCHEMA, [("b", 2)]))
        store.write("second", create_df(spark, SCHEMA, [("c", 3)]))
        store.notes["progress"] = 1
        assert "second" not in reopen()
        raise KeyboardInterrupt
    for reader in (store, reopen()):
        assert (
            collect_sorted_rows(reader.read("first")),
            "second" in reader,
            reader.notes,
        ) == ([("a", 1)], False, {})


def test_partition_values_preserve_type_and_nulls(spark, reopen):
    reopen().append("table", create_df(spark, SCHEMA, [("007", 1), (None, 2)]), "key")
    appended_df = reopen().append(
        "table", create_df(spark, SCHEMA, [("007", 3)]), "key"
    )
    assert collect_sorted_rows(appended_df) == [("007", 3)]
    assert collect_sorted_rows(reopen().read("table")) == [
        (None, 2),
        ("007", 1),
        ("007", 3),
    ]


def test_empty_table_preserves_schema(spark, reopen):
    reopen().write("table", create_df(spark, SCHEMA, []), "key")
    assert (reopen().read("table").dtypes, reopen().read("table").count()) == (
        list(SCHEMA.items()),
        0,
    )


def test_upsert_neither_reads_nor_rewrites_other_partitions(spark, reopen):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    store = reopen()
    partition_expr = substring("key", 1, 1)
    other_partitions = "efghijklmnopqrstuvwxyz"
    other_rows = [(f"{letter}1", 0) for letter in other_partitions]
    store.append(
        "table",
        create_df(
            spark, SCHEMA, [("b1", 2), (None, 3), ("b2", 4), ("/1", 1), *other_rows]
        ),
        partition_expr,
    )
    updates_df = create_df(
        spark, SCHEMA, [(None, 10), ("b2", -4), ("/1", -1), ("d1", 5), ("d1", 6)]
    )
    with unreadable(store.read("table", other_partitions)) as untouched_files:
        change = store.upsert(
            "table", updates_df, ["key"], partition_expr, sum_by_key, keep="value > 0"
        )
        assert collect_sorted_rows(change.before) == [(None, 3), ("/1", 1), ("b2", 4)]
        assert collect_sorted_rows(change.after) == [(None, 13), ("d1", 11)]
    result_df = reopen().read("table")
    assert collect_sorted_rows(result_df) == [
        (None, 13),
        ("b1", 2),
        ("d1", 11),
        *other_rows,
    ]
    assert len(untouched_files) == len(other_rows) and untouched_files < set(
        result_df.inputFiles()
    )


def test_repeated_appends_are_compacted_into_sorted_files(spark, reopen):
    store = reopen()
    for value in reversed(range(9)):
        appended_df = store.append(
            "table",
            create_df(spark, SCHEMA, [("a", value)]),
            upper("key"),
            order_by=["value"],
        )
    assert collect_sorted_rows(appended_df) == [("a", 0)]
    compacted_path, _ = store.paths("table")
    assert [row.value for row in spark.read.parquet(compacted_path).collect()] == list(
        range(1, 9)
    )
    assert collect_sorted_rows(reopen().read("table", ["A"])) == [
        ("a", value) for value in range(9)
    ]


@pytest.mark.parametrize("moves_before_stop", [0, 1])
def test_table_path_never_mixes_versions_and_recovers_after_crash(
    spark, reopen, monkeypatch, moves_before_stop
):
    def move_or_interrupt(source, target):
        if (
            str(table_path) in (str(source), str(target))
            and next(allowed_moves, None) is None
        ):
            raise KeyboardInterrupt
        original_move(source, target)

    store = reopen()
    original_move = SharedPath.move_to
    allowed_moves = iter(range(moves_before_stop))
    table_path = store.root / "table"
    store.write("table", create_df(spark, SCHEMA, [("old", 1)]))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SharedPath, "move_to", move_or_interrupt)
        store.write("table", create_df(spark, SCHEMA, [("new", 2)]))
    assert collect_sorted_rows(reopen().read("table")) == [("new", 2)]
    assert (
        not table_path.exists()
        if moves_before_stop
        else collect_sorted_rows(spark.read.parquet(str(table_path))) == [("old", 1)]
    )
    with reopen().transaction():
        assert collect_sorted_rows(spark.read.parquet(str(table_path))) == [("new", 2)]


def test_published_store_hides_unpublished_writes(spark, reopen):
    store = reopen()
    store.write("table", create_df(spark, SCHEMA, [("released", 1)]))
    assert "table" not in reopen(published=True)
    store.publish()
    store.write("table", create_df(spark, SCHEMA, [("draft", 2)]))
    assert collect_sorted_rows(reopen(published=True).read("table")) == [
        ("released", 1)
    ]


def test_compaction_frees_only_unpublished_folders(spark, reopen):
    store = reopen()
    store.append("table", create_df(spark, SCHEMA, [("a", 1)]), "key")
    store.publish()
    store.append("table", create_df(spark, SCHEMA, [("a", 2)]))
    _, unpublished_path = store.paths("table")
    compacted_df = store.compact("table")
    assert (collect_sorted_rows(compacted_df), len(compacted_df.inputFiles())) == (
        [("a", 1), ("a", 2)],
        1,
    )
    assert store.unused_folders("table") == [unpublished_path.removesuffix("/key=a")]


def test_concurrent_writer_cannot_overwrite_commit(spark, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.write("table", create_df(spark, SCHEMA, [("first", 1)]))
    with pytest.raises(FileExistsError):
        second_writer.write("table", create_df(spark, SCHEMA, [("second", 2)]))
    assert collect_sorted_rows(reopen().read("table")) == [("first", 1)]
