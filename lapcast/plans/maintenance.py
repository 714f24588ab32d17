"""Table compaction to maintain read performance."""

from collections.abc import Iterable

from lapcast.sources.table import Table

MAX_LOADS = 1


def compact(tables: Iterable[Table], max_loads: int = MAX_LOADS) -> list[str]:
    """Compact the seasons that span more than ``max_loads`` loads. Not safe with concurrent writers to those seasons.

    Obsolete loads written by this run are deleted. Returns the obsolete folders from other runs, which are left in
    place for active readers.
    """
    obsolete_folders = []
    for table in tables:
        table.compact(max_loads)
        table.discard_own_obsolete_loads()
        obsolete_folders += table.obsolete_folders()
    return obsolete_folders
