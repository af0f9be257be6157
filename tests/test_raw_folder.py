"""Test file-level backup, swap, restore and release of partitions, regardless of schema."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daymend.errors import BackupExistsError, CopyMismatchError, InvalidArgument
from daymend.operators.partitions import backup_partitions, restore_partitions
from daymend.plans.housekeeping import release_backups, release_restored_backups
from daymend.plans.swap import swap_partitions
from daymend.sources.raw_folder import RawFolder
from daymend.sources.storage import Folder, TemporaryFolder
from tests.support import bag, make_day_table

ONE = "20240101"
TWO = "20240102"
THREE = "20240103"
FOLDER_NAMES = ("live 100%", "staged", "backup")


def read_data_files(folder, *days):
    """Return the bytes of each data file in the given partitions, keyed by day and file name."""
    return {
        (day, path.name): path.read_bytes()
        for day in days
        for path in folder.glob(f"partition_day={day}/[!._]*")
    }


@pytest.fixture
def folders(tmp_path):
    """Create live partitions whose two files have conflicting column types, and staged partitions with other schemas."""
    live, staged, backup = (tmp_path / name for name in FOLDER_NAMES)
    live_files = [
        (live, day, name, rows)
        for day in (ONE, TWO, THREE)
        for name, rows in (("a é", [1, 2]), ("b", [day]))
    ]
    for folder, day, name, values in [
        *live_files,
        (staged, ONE, "c", [1.5]),
        (staged, TWO, "c", [True]),
    ]:
        (folder / f"partition_day={day}").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.table({"counter": values}),
            folder / f"partition_day={day}" / f"{name}.parquet",
        )
    return live, staged, backup


@pytest.fixture
def places(spark, folders):
    return [RawFolder(spark, str(folder)) for folder in folders]


def test_swap_restore_and_release_preserve_file_names_and_bytes(places, folders):
    (live, _, backup), old_files, new_files = (
        places,
        read_data_files(folders[0], ONE, TWO),
        read_data_files(folders[1], ONE, TWO),
    )
    assert bag(swap_partitions(*places, [ONE, TWO])) == bag(
        [(ONE, "promoted", 3, 1), (TWO, "promoted", 3, 1)]
    )
    assert [read_data_files(folder, ONE, TWO) for folder in folders] == [
        new_files,
        new_files,
        old_files,
    ]

    assert restore_partitions(backup, live, [ONE, THREE]) == [ONE]
    assert read_data_files(folders[0], ONE) == read_data_files(folders[2], ONE)
    assert release_restored_backups(live, backup) == [ONE]
    assert (backup.days(), backup.retired_folders()) == ([TWO], [])
    with pytest.raises(BackupExistsError):
        swap_partitions(*places, [ONE, TWO])
    assert swap_partitions(*places, ONE).first().status == "promoted"


def test_files_from_another_run_are_retired_instead_of_deleted(spark, places, folders):
    live, _, backup = places
    backup_partitions(live, backup, ONE)
    reopened_backup = RawFolder(spark, str(folders[2]))
    assert release_restored_backups(live, reopened_backup) == [ONE]
    assert (
        reopened_backup.days() == []
        and len(list(folders[2].glob("_retired/*/*.parquet"))) == 2
    )


def test_copy_with_corrupt_byte_is_not_committed_as_backup(
    places, folders, monkeypatch
):
    original_list_files = RawFolder.files
    old_files = read_data_files(folders[0], ONE, TWO)

    def corrupt_then_list_files(table, days, copy_to=None):
        # Simulate a bit flip outside the Parquet footer.
        for path in folders[2].glob(f"_draft*/partition_day={TWO}/b.parquet"):
            content = bytearray(path.read_bytes())
            content[20] ^= 1
            path.write_bytes(content)
        return original_list_files(table, days, copy_to)

    with monkeypatch.context() as patch, pytest.raises(CopyMismatchError, match=TWO):
        patch.setattr(RawFolder, "files", corrupt_then_list_files)
        swap_partitions(*places, [ONE, TWO])
    assert (read_data_files(folders[0], ONE, TWO), places[2].days()) == (old_files, [])
    swap_partitions(*places, [ONE, TWO], resume=True)
    assert read_data_files(folders[2], ONE, TWO) == old_files


def test_failed_promotion_rolls_back_partition_files(places, folders, monkeypatch):
    original_hand_over = TemporaryFolder.hand_over
    old_files = read_data_files(folders[0], TWO)

    def fail_for_staged_files(temp_folder, name):
        if name.endswith(TWO) and temp_folder.exists(f"{name}/c.parquet"):
            raise OSError("made-up disk fault")
        return original_hand_over(temp_folder, name)

    monkeypatch.setattr(TemporaryFolder, "hand_over", fail_for_staged_files)
    assert [row.status for row in swap_partitions(*places, [ONE, TWO]).collect()] == [
        "promoted",
        "rolled_back",
    ]
    assert (
        read_data_files(folders[0], ONE, TWO)
        == read_data_files(folders[1], ONE) | old_files
    )


def test_swap_interrupted_between_renames_can_resume(
    spark, places, folders, monkeypatch
):
    original_move = Folder.move
    old_files = read_data_files(folders[0], ONE, TWO)
    new_files = read_data_files(folders[1], ONE, TWO)

    def move_until_live_partition_is_missing(folder, name, new_name):
        if not read_data_files(folders[0], TWO):
            raise KeyboardInterrupt
        original_move(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move", move_until_live_partition_is_missing)
        swap_partitions(*places, [ONE, TWO])
    reopened_tables = [RawFolder(spark, str(folder)) for folder in folders]
    assert reopened_tables[0].days() == [ONE, TWO, THREE]
    swap_partitions(*reopened_tables, [ONE, TWO], resume=True)
    assert [read_data_files(folder, ONE, TWO) for folder in folders] == [
        new_files,
        new_files,
        old_files,
    ]


def test_rejects_mixing_file_level_and_row_level_operations(spark, places, tmp_path):
    live, staged, _ = places
    with pytest.raises(InvalidArgument):
        swap_partitions(
            live, staged, make_day_table(spark, "folder", tmp_path / "rows"), ONE
        )
    with pytest.raises(InvalidArgument):
        live.append(staged.read())
    with pytest.raises(InvalidArgument):
        release_backups(live, staged, counters=[])
