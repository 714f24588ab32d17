from pathlib import Path

import pandas as pd
import pytest

from lapcast.operators.inventory import build_file_inventory
from lapcast.schemas import LAPS
from lapcast.sources import files
from lapcast.sources.files import list_files
from lapcast.sources.session_files import read_lap_files
from tests.support import assert_rows_equal

SESSION = {"seasonyear": 2023, "eventname": "São Vale Grand Prix", "session": "Race"}
# Synthetic truncated file: starts with the Parquet magic bytes but has no data or footer.
TRUNCATED_PARQUET_BYTES = b"PAR1 cut off"


def write(path: Path, content: bytes | dict, **options) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    if isinstance(content, bytes):
        path.write_bytes(content)
    else:
        pd.DataFrame(SESSION | content).to_parquet(path, **options)
    return path


@pytest.mark.parametrize("root", ["absent", "unreadable"])
def test_no_readable_files_returns_empty_df_or_raises_if_required(
    spark, tmp_path, root
):
    write(tmp_path / "unreadable/x_laps.parquet", TRUNCATED_PARQUET_BYTES)
    laps_df = read_lap_files(spark, str(tmp_path / root))
    assert (laps_df.schema, laps_df.count()) == (LAPS, 0)
    with pytest.raises(FileNotFoundError):
        read_lap_files(spark, str(tmp_path / root), required=True)


def test_builds_inventory_from_filesystem_listing(spark, tmp_path):
    root = tmp_path / "old lake"
    write(root / "raw/2023/são_vale/race/100% a+b_laps.parquet", b"12345")
    write(root / "raw/2023/são_vale/race/notes.txt", b"1")
    write(root / "transformed/x_laps.parquet", b"1")

    listing_df = list_files(spark, str(root), "raw/", ".parquet")
    assert_rows_equal(
        listing_df.select("path", "size_bytes"),
        [("raw/2023/são_vale/race/100% a+b_laps.parquet", 5)],
    )
    assert_rows_equal(
        build_file_inventory(listing_df).select("seasonyear", "eventname", "kind"),
        [(2023, "São Vale", "laps")],
    )
    assert list_files(spark, str(root), "absent/").isEmpty()


def test_empty_and_hidden_files_are_listed(spark, tmp_path):
    sizes = {
        "_1_gp/a_laps.parquet": 0,
        "_1_gp/.a_laps.parquet.crc": 1,
        ".git/x/_SUCCESS": 0,
        "12:30, line\nbreak": 2,
    }
    for path, size in sizes.items():
        write(tmp_path / path, b"x" * size)
    assert_rows_equal(
        list_files(spark, str(tmp_path)).select("path", "size_bytes"), sizes.items()
    )


def test_large_directory_tree_is_fully_listed_across_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(files.Folder, "walk")
    paths = [f"{n % 7}/{n}" for n in range(21_000)]
    for path in paths:
        write(tmp_path / path, b"")
    assert_rows_equal(
        list_files(spark, str(tmp_path)).select("path"), [(path,) for path in paths]
    )
