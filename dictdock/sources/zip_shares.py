"""Split a ZIP archive across tasks using the member metadata in its central directory."""

import copy
import heapq
import io
import zipfile
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise

# Fixed cost of opening a member, added to its size so that the member count per split is also bounded.
_MEMBER_OVERHEAD_BYTES = 512


def plan_archive_splits(
    sizes: Mapping[int, int], group_keys: Sequence[str | None] | None, split_bytes: int
) -> list[list[int]]:
    """Bin-pack members into balanced splits of about ``split_bytes``, each a descending list of member indexes.

    ``sizes`` (uncompressed) and ``group_keys`` are both looked up by member index. Members with the same group key stay
    together. Groups are assigned largest first to the least loaded split, so an oversized group gets its own split.
    """
    groups = defaultdict(list)
    for index in sizes:
        groups[group_keys and group_keys[index] or index].append(index)
    weighted_groups = sorted(
        (
            (sum(sizes[i] + _MEMBER_OVERHEAD_BYTES for i in group), group)
            for group in groups.values()
        ),
        reverse=True,
    )
    num_splits = -(
        -sum(min(weight, split_bytes) for weight, _ in weighted_groups) // split_bytes
    )
    splits = [(0, split_id, []) for split_id in range(num_splits)]
    for weight, group in weighted_groups:
        load, split_id, members = splits[0]
        members.extend(group)
        heapq.heapreplace(splits, (load + weight, split_id, members))
    return [sorted(members, reverse=True) for _, _, members in splits]


def build_sub_archive(
    entries: Sequence[zipfile.ZipInfo], archive: zipfile.ZipFile, archive_bytes: bytes
) -> bytes:
    """Copy the given entries into a new archive without decompressing them, preserving any corruption."""
    starts = sorted({entry.header_offset for entry in archive.infolist()})
    ends = dict(pairwise([*starts, archive.start_dir]))
    buffer = io.BytesIO()
    new_offsets = {}
    for start in sorted({entry.header_offset for entry in entries}):
        new_offsets[start] = buffer.tell()
        # An entry with an out-of-range offset still needs a distinct offset, so it gets a placeholder byte.
        buffer.write(
            memoryview(archive_bytes)[start : ends[start]]
            if 0 <= start < archive.start_dir
            else b"\0"
        )
    with zipfile.ZipFile(buffer, "w") as sub_archive:
        for entry in map(copy.copy, entries):
            entry.header_offset, entry.filename = (
                new_offsets[entry.header_offset],
                entry.orig_filename,
            )
            sub_archive.infolist().append(entry)
    return buffer.getvalue()
