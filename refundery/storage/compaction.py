"""Small-file compaction that keeps append-heavy tables fast to read without changing their data."""

import logging
import math
from typing import NamedTuple

from refundery.storage.versioned import VersionedTable

TARGET_FILE_BYTES = 128 << 20

_log = logging.getLogger(__name__)


class CompactionResult(NamedTuple):
    """Data file counts before and after compaction, and the unreferenced folders left by other runs."""

    files_before: int
    files_after: int
    left_behind: list[str]


def compact(
    table: VersionedTable, file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Atomically compact small files into files of about `file_bytes`. Requires exclusive access to the table.

    Folders whose average file size exceeds 75% of the target are skipped. Afterwards, data written by
    this run that the current version does not reference is deleted, which invalidates earlier versions.
    Unreferenced folders from other runs are only reported, because a run never deletes data it did not create.
    """
    if file_bytes < 1:
        raise ValueError(f"file_bytes must be positive, got {file_bytes}")
    sizes_before = table.file_sizes()
    threshold_bytes = (
        file_bytes
        if sum(map(sum, sizes_before.values())) <= file_bytes
        else 0.75 * file_bytes
    )
    candidates = {
        folder: sizes
        for folder, sizes in sizes_before.items()
        if sum(sizes) <= threshold_bytes * len(sizes)
    }
    if math.ceil(sum(map(sum, candidates.values())) / file_bytes) < _file_count(
        candidates
    ):
        table.merge_folders(candidates, file_bytes)
    table.remove_own_leftovers(keep_versions=1)
    result = CompactionResult(
        _file_count(sizes_before),
        _file_count(table.file_sizes()),
        table.unused_folders(keep_versions=1),
    )
    _log.info(
        "%s went from %d to %d data files",
        table.path,
        result.files_before,
        result.files_after,
    )
    for folder in result.left_behind:
        _log.warning("%s is unused and can be deleted", folder)
    return result


def limit_folders(table: VersionedTable, limit: int) -> None:
    """Merge a table's smallest folders to keep its folder count below `limit`.

    An additional folder is included only if it is no larger than those already selected combined.
    Sizes then double with each merge, so a row is rewritten a logarithmic number of times.
    """
    if len(table.folders()) < limit:
        return
    by_size = sorted(table.file_sizes().items(), key=lambda entry: sum(entry[1]))
    merge_count = len(by_size) - limit + 2
    while merge_count < len(by_size) and sum(by_size[merge_count][1]) <= sum(
        sum(sizes) for _, sizes in by_size[:merge_count]
    ):
        merge_count += 1
    table.merge_folders(dict(by_size[:merge_count]), TARGET_FILE_BYTES)


def _file_count(sizes_by_folder: dict[str, list[int]]) -> int:
    return sum(map(len, sizes_by_folder.values()))
