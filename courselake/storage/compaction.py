"""Compact the small files produced by frequent appends."""

from dataclasses import dataclass

from courselake.storage.warehouse import Transaction, Warehouse

TARGET_FILE_BYTES = 128 * 2**20


@dataclass(frozen=True)
class CompactionResult:
    """A table's file counts before and after compaction, and its resulting size."""

    table: str
    files_before: int
    files_after: int
    bytes_after: int


def compact_tables(
    warehouse: Warehouse,
    names: list[str] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> list[CompactionResult]:
    """Compact the named tables (default: all unpartitioned tables) in one atomic commit."""
    with warehouse.transaction() as transaction:
        return compact(transaction, names, file_bytes)


def compact(
    transaction: Transaction,
    names: list[str] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> list[CompactionResult]:
    """Merge files smaller than half of ``file_bytes`` until at most one remains per table.

    Larger files are never read, so the cost scales with the appended data, not the table size.
    Partitioned tables are written in whole partitions and need no compaction.
    """
    eligible = [
        name for name in transaction.names() if not transaction.is_partitioned(name)
    ]
    return [
        _compact_table(transaction, name, file_bytes)
        for name in (eligible if names is None else names)
    ]


def _compact_table(
    transaction: Transaction, name: str, file_bytes: int
) -> CompactionResult:
    sizes = transaction.data_files(name)
    files_before = len(sizes)
    # Rows compress better once merged, so the new files may still be below the threshold.
    while (
        len(small := [file for file, size in sizes.items() if 2 * size < file_bytes])
        > 1
    ):
        num_files = max(1, round(sum(map(sizes.get, small)) / file_bytes))
        transaction.replace_files(
            name, small, transaction.read(name, small).repartition(num_files)
        )
        sizes = transaction.data_files(name)
    return CompactionResult(name, files_before, len(sizes), sum(sizes.values()))
