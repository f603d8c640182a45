"""Tests for table storage and maintenance jobs."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from candlemill import scratch
from candlemill.errors import ConstraintError
from candlemill.filesystem import exists
from candlemill.jobs import collector, maintenance, publish
from candlemill.operators import fetches, history, reconcile
from tests import builders
from tests.builders import FEB, JAN, MAR, RUN_1, read_closes, data_files
from tests.compare import assert_same_rows


def test_ensure_tables_preserves_existing_rows(store):
    assert store.ensure_tables().prices().isEmpty()
    builders.insert_prices(store, {"A": {JAN: 1}})

    assert read_closes(store.ensure_tables()) == {"A": {JAN: 1}}


def test_ensure_tables_rejects_existing_non_table_directory(store, tmp_path):
    (tmp_path / "store" / "stock_prices").mkdir(parents=True)

    with pytest.raises(FileExistsError):
        store.ensure_tables()


def test_task_failure_during_merge_leaves_table_unchanged(store):
    builders.insert_prices(store, {"A": {JAN: 1, FEB: 2, MAR: 3}})
    original_files = data_files(store.root)
    failing_rule = F.expr("IF(old.close = 3, raise_error('task lost'), new)")

    with pytest.raises(PySparkException, match="task lost"):
        store.price_table.merge(
            store.price_table.read().withColumn("volume", F.lit(0).cast("long")),
            failing_rule,
        )

    assert original_files <= data_files(store.root)
    assert [bar.volume for bar in store.prices().collect()] == [100] * 3


def test_partition_is_recovered_after_writer_crashes_during_swap(spark, store):
    builders.insert_prices(store, {"A": {JAN: 1}, "B": {JAN: 2, FEB: 3}})
    table_dir = Path(store.price_table.path)
    (table_dir / ".spark-staging-killed").mkdir()
    (table_dir / "month=2024-02-01").rename(
        table_dir / ".spark-staging-killed" / "month=2024-02-01"
    )

    collector.load_bars(
        store,
        builders.listings(spark, "A"),
        builders.raw_bars(spark, RUN_1, {"A": [(FEB, 4)]}),
    )

    assert read_closes(store) == {"A": {JAN: 1, FEB: 4}, "B": {JAN: 2, FEB: 3}}


def test_read_during_partition_swap_does_not_modify_files(store):
    builders.insert_prices(store, {"A": {JAN: 1, FEB: 2}})
    table_dir = Path(store.price_table.path)
    (table_dir / ".spark-staging-live").mkdir()
    (table_dir / "month=2024-02-01").rename(
        table_dir / ".spark-staging-live" / "month=2024-02-01"
    )
    original_files = set(Path(store.root).rglob("*"))

    assert (
        store.prices().count()
        == store.table(store.price_table.spec).read().count()
        == 1
    )
    assert store.table(publish.SNAPSHOT).read().isEmpty()

    assert set(Path(store.root).rglob("*")) == original_files


def test_partition_from_incomplete_commit_is_not_published(store):
    builders.insert_prices(store, {"A": {JAN: 1, FEB: 2}})
    table_dir = Path(store.price_table.path)
    (table_dir / ".spark-staging-killed" / "_temporary").mkdir(parents=True)
    (table_dir / "month=2024-02-01").rename(
        table_dir / ".spark-staging-killed" / "month=2024-02-01"
    )

    assert read_closes(store.ensure_tables()) == {"A": {JAN: 1}}


def test_table_is_smaller_on_disk_than_default_parquet(store, tmp_path):
    builders.insert_prices(
        store,
        {
            f"{n:04}": {JAN - timedelta(day): n + day / 4 for day in range(25)}
            for n in range(800)
        },
    )

    store.price_table.read().write.parquet(str(tmp_path / "plain"))

    paths = store.price_table.path, tmp_path / "plain"
    table_bytes, baseline_bytes = (
        sum(file.stat().st_size for file in data_files(path)) for path in paths
    )
    assert table_bytes < 0.7 * baseline_bytes


def test_price_totals_reflect_deletes(spark, store):
    builders.insert_prices(store, {"A": {JAN: 1, FEB: 2}, "B": {JAN: 3}})
    assert store.price_totals() == (3, 3)

    store.price_table.delete(spark.createDataFrame([("A",)], "stock_code string"))

    assert store.price_totals() == (1, 3)


def test_since_filter_prunes_earlier_partitions(store):
    builders.insert_prices(
        store, {"A": {JAN: 1, FEB - timedelta(1): 2, FEB: 3, MAR: 4}}
    )
    # Deliberately corrupt the January partition so that any attempt to read it fails.
    for file in data_files(f"{store.price_table.path}/month=2024-01-01"):
        file.write_bytes(b"not parquet")

    assert sorted(bar.close for bar in store.prices(since=FEB).collect()) == [3, 4]


def test_cascade_delete_clears_fully_matched_partitions_and_skips_unmatched_ones(
    spark, store
):
    builders.insert_prices(store, {"GONE": {JAN: 1, FEB: 2}, "KEPT": {FEB: 3, MAR: 4}})
    expected_rows = sorted(store.prices().filter("stock_code = 'KEPT'").collect())
    march_files = data_files(f"{store.price_table.path}/month=2024-03-01")
    codes_df = spark.createDataFrame(
        [("GONE",), ("GONE",), ("kept",), (None,)], "code string"
    )

    maintenance.cascade_delete(store, codes_df)
    files_after_delete = data_files(store.root)
    maintenance.cascade_delete(store, codes_df)

    assert sorted(store.prices().collect()) == expected_rows
    assert [row.code for row in store.stocks().collect()] == ["KEPT"]
    assert march_files <= files_after_delete == data_files(store.root)


def test_migrate_inserts_missing_rows_and_preserves_existing_rows(spark, store):
    builders.insert_prices(store, {"007": {JAN: 9}})
    source_dfs = builders.stocks(spark, ["007", "B"]), builders.prices(
        spark, {"007": {JAN: 1, FEB: 2}, "B": {JAN: 3}}
    )

    for _ in range(2):
        maintenance.migrate(store, *source_dfs)

    assert read_closes(store) == {"007": {JAN: 9, FEB: 2}, "B": {JAN: 3}}
    assert_same_rows(store.stocks(), source_dfs[0])


def test_migrate_retry_ignores_temporary_files_from_failed_attempt(spark, store):
    source_dfs = builders.stocks(spark, "A"), builders.prices(spark, {"A": {JAN: 1}})
    maintenance.migrate(store, *source_dfs)
    table_dir = Path(store.price_table.path)
    committed_task_dir = (
        table_dir / "_temporary" / "0" / "task_202403010700_0001_m_000000"
    )
    committed_task_dir.mkdir(parents=True)
    (table_dir / "month=2024-01-01").rename(committed_task_dir / "month=2024-01-01")

    maintenance.migrate(store, *source_dfs)

    assert read_closes(store) == {"A": {JAN: 1}}


@pytest.mark.parametrize(
    ("column", "value", "rule"),
    [
        ("id", "1L", "repeated_id"),
        ("date", "DATE '2024-01-01'", "repeated_bar"),
        ("date", "IF(id = 1, NULL, date)", "null_date"),
        ("stock_code", "'B'", "orphan_bar"),
    ],
)
def test_migrate_rejects_key_constraint_violations(spark, store, column, value, rule):
    invalid_df = builders.prices(spark, {"A": [1, 2]}).withColumn(column, F.expr(value))

    with pytest.raises(ConstraintError, match=rule):
        maintenance.migrate(store, builders.stocks(spark, "A"), invalid_df)

    assert not data_files(store.root)


def test_quarantine_deduplicates_rows_and_preserves_raw_values(spark, store):
    raw_df = builders.raw_bars(spark, RUN_1, {"A": [(JAN, -1), (FEB, 1e10)]})

    maintenance.quarantine_invalid_rows(store, raw_df.union(raw_df))
    (quarantined_row,) = maintenance.quarantine_invalid_rows(store, raw_df).collect()

    assert (quarantined_row.close, quarantined_row.rules) == (
        1e10,
        ["bad_open", "bad_high", "bad_low", "bad_close"],
    )


def test_published_snapshot_excludes_deleted_instruments(spark, store):
    builders.insert_prices(store, {code: [1, 2] for code in "ABCDEFGH"})
    assert publish.publish_snapshot(store).count() == 8

    maintenance.cascade_delete(store, builders.stocks(spark, "BCDEFGH"))

    assert [row.code for row in publish.publish_snapshot(store).collect()] == ["A"]


def test_incremental_moving_average_refresh_matches_full_recomputation(spark, store):
    builders.insert_prices(store, {"A": range(1, 29), "B": range(1, 29)})
    listings_df = builders.listings(spark, "ABC")
    raw_df = builders.raw_bars(
        spark, RUN_1, {"A": [(JAN, 50), (MAR, 7)], "B": [(JAN, 1)], "C": [(MAR, 1)]}
    )
    publish.build_moving_averages(store, store.prices())

    changed_df = reconcile.get_changed_histories(
        store.prices(), fetches.get_accepted_bars(raw_df, listings_df)
    )
    refreshed_df = publish.refresh_moving_averages(store, changed_df)

    assert {row.stock_code for row in refreshed_df.collect()} == {"A", "C"}
    collector.load_bars(store, listings_df, raw_df)
    averages_df = store.table(publish.MOVING_AVERAGES).read()
    assert_same_rows(
        averages_df,
        history.with_moving_averages(store.prices()).select(*averages_df.columns),
    )


def test_staged_files_are_deleted_and_materialized_files_remain_in_scratch_dir(spark):
    with scratch.staged(spark.range(3)) as staged_df:
        staged_files = staged_df.inputFiles()
    materialized_files = scratch.freeze(spark.range(3)).inputFiles()

    assert staged_files and not any(exists(spark, file) for file in staged_files)
    assert materialized_files and all(
        exists(spark, file) for file in materialized_files
    )
    assert all(
        scratch.get_scratch_dir(spark).removeprefix("file:") in file
        for file in materialized_files
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(mock_spark)
