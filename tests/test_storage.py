import random
from dataclasses import replace
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest

from clickloom.operators.checks import DataQualityError
from clickloom.runtime import session_settings
from clickloom.storage import Journal, Layout, Warehouse, scratch_folder
from tests.comparing import assert_same_rows
from tests.running import Stopped, stop_before_each_publish

REPLACE_BY_OWNER_LAYOUT = Layout(
    distribute_by="id", sort_by="id", replace_by=["owner"], unique_key="id"
)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, "id long, owner string")


@pytest.fixture
def owners(spark):
    return lambda *names: spark.createDataFrame(
        [(name,) for name in names], "owner string"
    )


@pytest.fixture
def table(warehouse, rows):
    return warehouse.table("things", REPLACE_BY_OWNER_LAYOUT).overwrite(
        rows((1, "a"), (2, "a"), (3, "b"), (4, None)), batch=1
    )


def test_replace_deletes_all_existing_rows_for_keys(table, warehouse, rows, owners):
    table.replace(rows((5, "a")), owners("a", "b"))
    assert_same_rows(table.read(), [(4, None), (5, "a")])
    table.append(rows((3, "b"))).replace(
        rows((6, None), (1, "a")), owners(None, "a")
    ).append(rows((7, "a")))

    reopened = warehouse.table("things")
    assert_same_rows(reopened.read(), [(1, "a"), (3, "b"), (6, None), (7, "a")])
    assert_same_rows(reopened.last_written(), [(7, "a")])
    assert reopened.row_count == 4


def test_upsert_is_idempotent(table, rows):
    for _ in range(2):
        assert_same_rows(
            table.upsert(rows((8, "a"), (9, "c"))).read(),
            [(3, "b"), (4, None), (8, "a"), (9, "c")],
        )


def test_batch_is_written_exactly_once(table, rows, owners):
    table.append(rows((5, "c")), batch=2).append(rows((6, "c")), batch=2)
    table.overwrite(rows(), batch=1).replace(rows(), owners("a"), batch=2)
    assert table.read().count() == 5
    assert table.holds(2) and not table.holds(3)


@pytest.mark.parametrize("added", [(3, "a"), (None, "a")])
def test_write_with_duplicate_or_null_key_is_not_published(
    table, warehouse, rows, owners, added
):
    with pytest.raises(DataQualityError):
        table.replace(rows(added), owners("a"))
    assert warehouse.table("things").read().count() == 4


def test_crash_before_publish_preserves_table_and_leaves_only_orphan_directories(
    table, warehouse, rows
):
    original_rows = table.read().collect()
    for operation in (lambda: table.overwrite(rows((9, "z"))), table.compact):
        with stop_before_each_publish(), pytest.raises(Stopped):
            operation()
    reopened = warehouse.table("things")
    assert_same_rows(reopened.read(), original_rows)
    assert len(reopened.unused_folders()) == 2
    assert not any(
        folder in file
        for folder in reopened.unused_folders()
        for file in reopened.read().inputFiles()
    )


def test_compaction_releases_old_directory_and_is_idempotent(table):
    for _ in range(2):
        table.compact()
        assert len(table.unused_folders()) == 1


def test_reads_have_snapshot_isolation(table, rows):
    snapshot_df = table.read()
    table.overwrite(rows((9, "z"))).compact()
    assert snapshot_df.count() == 4


def test_concurrent_write_is_rejected(table, warehouse, rows):
    warehouse.table("things").append(rows((5, "c")))
    with pytest.raises(FileExistsError):
        table.append(rows((6, "c")))


def test_append_rejects_schema_mismatch(table, owners):
    with pytest.raises(ValueError, match="holds"):
        table.append(owners("a"))


def test_compaction_preserves_rows_last_write_and_metadata(table, rows, owners):
    table.append(rows((5, "c"))).replace(
        rows((6, "a")), owners("a"), batch=2, notes={"mark": 1}
    )
    assert (table.file_count(), 1) == table.compact()
    assert_same_rows(table.read(), [(3, "b"), (4, None), (5, "c"), (6, "a")])
    assert_same_rows(table.last_written(), [(6, "a")])
    assert (
        table.holds(2)
        and table.notes == {"mark": 1}
        and (table.row_count, table.greatest) == (4, "6")
    )


def test_max_value_decreases_when_its_row_is_replaced(table, rows, owners):
    assert (table.greatest, table.replace(rows((0, None)), owners(None)).greatest) == (
        "4",
        "3",
    )


@pytest.mark.parametrize("partition_by", [None, "ascii(owner) % 3"])
def test_interleaved_writes_and_compactions_produce_expected_rows(
    warehouse, rows, owners, partition_by
):
    rng = random.Random(1)
    owner_names = [*"abcdefghij", None]
    expected = [(rng.getrandbits(60), rng.choice(owner_names)) for _ in range(500)]
    table = warehouse.table(
        "things", replace(REPLACE_BY_OWNER_LAYOUT, partition_by=partition_by)
    ).overwrite(rows(*expected))
    for row_id in range(7):
        replaced_owners, new_row = rng.sample(owner_names, 2), (
            row_id,
            rng.choice(owner_names),
        )
        if row_id % 3 == 2:
            table.append(rows(new_row)).compact()
        else:
            table.replace(rows(new_row), owners(*replaced_owners))
            expected = [row for row in expected if row[1] not in replaced_owners]
        expected.append(new_row)
        assert_same_rows(table.read(), expected)
        assert table.row_count == len(expected)


def test_partitions_are_read_and_compacted_independently(
    spark, warehouse, rows, owners
):
    table = warehouse.table(
        "parted", Layout(replace_by=["owner"], partition_by="ascii(owner)")
    )
    table.overwrite(rows((1, "a"), (2, "b"), (3, None))).compact()
    unchanged_files = table.read_around(owners("a", None, "z")).inputFiles()
    table.upsert(rows((4, "b"))).compact()
    assert len(unchanged_files) == 2 and set(unchanged_files) < set(
        table.read().inputFiles()
    )
    assert not any(
        folder in file
        for folder in table.unused_folders()
        for file in table.read().inputFiles()
    )
    assert_same_rows(table.read_around(owners("b")), [(4, "b")])
    warehouse.register("parted")
    assert_same_rows(spark.table("default.parted"), [(1, "a"), (3, None), (4, "b")])


def test_files_are_distributed_sorted_and_compressed(spark, warehouse):
    unsorted_df = spark.range(2_000).selectExpr(
        "id % 50 AS owner", "xxhash64(id) AS time"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table = warehouse.table(
            "things", Layout(distribute_by="owner", sort_by="time")
        ).overwrite(unsorted_df)
    files = [pq.ParquetFile(path) for path in Path(table.path).rglob("*.parquet")]
    contents = [file.read().to_pydict() for file in files]
    assert (
        len(files) > 1 and sum(len(set(content["owner"])) for content in contents) == 50
    )
    assert all(content["time"] == sorted(content["time"]) for content in contents)
    assert files[0].metadata.row_group(0).column(0).compression == "ZSTD"


def test_tables_can_be_queried_by_name(spark, table, warehouse):
    warehouse.create_views()
    assert spark.sql("SELECT count(*) FROM things").first()[0] == 4
    with pytest.raises(FileNotFoundError):
        warehouse.table("missing").read()


def test_catalog_exposes_last_registered_version(spark, tmp_path, rows, owners):
    prod_warehouse = Warehouse.open(spark, str(tmp_path / "it's a lake"), "prod")
    prod_warehouse.store("things", rows((1, "a"), (2, "b")), REPLACE_BY_OWNER_LAYOUT)
    prod_warehouse.register("things")
    prod_warehouse.table("things").replace(rows((3, "a")), owners("a"))
    assert_same_rows(spark.table("staging.things"), [(1, "a"), (2, "b")])
    prod_warehouse.register("things")
    assert_same_rows(spark.table("staging.things"), [(3, "a"), (2, "b")])

    prod_warehouse.store("things", owners("a"), Layout())
    with pytest.raises(ValueError, match="other columns"):
        prod_warehouse.register("things")


@pytest.mark.parametrize(
    ("environment", "namespace"),
    [("prod", "staging"), ("dev", "default"), ("ci", "default")],
)
def test_only_production_writes_to_the_staging_namespace(spark, environment, namespace):
    assert (
        Warehouse.open(spark, "/lake", environment).path("things")
        == f"/lake/{namespace}/things"
    )


def test_reopened_journal_loads_latest_record(spark, tmp_path):
    for record_count in range(10):
        journal = Journal(spark, str(tmp_path / "journal"))
        assert (journal.length, journal.latest) == (
            record_count,
            {"é": record_count} if record_count else None,
        )
        journal.append({"é": record_count + 1})


def make_mock_session(master, checkpoint_dir):
    session = MagicMock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_folder_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs://lake/shared/")
    assert scratch_folder(session, "x").startswith("hdfs://lake/shared/clickloom-")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_mock_session("yarn", None), "x")
