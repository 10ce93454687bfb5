"""Sorting suffixes to a fixed depth by the deep-shallow method.

Multikey quicksort orders the suffixes by their first bytes, eight at a time. Suffixes that still agree
at the shallow depth tend to agree for long, so that further comparing would read the same bytes over
and over; each such group goes into a blind trie, which looks at branching bytes on the way down and
compares a new suffix once, with a single leaf.
"""

from __future__ import annotations

import numpy as np

#: Bytes that quicksort looks at before tries take over.
SHALLOW = 80


def multikey_quicksort(data: bytes, starts: np.ndarray, depth: int, groups: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their first ``depth`` bytes, a multiple of eight; ``groups`` flags where a new group
    begins, if each group is to be ordered by itself.

    Returns the order and the border flags: True where a suffix differs from the one before it. All
    segments are partitioned at once, each by its own pivot; the part that equals the pivot goes on with
    the next eight bytes. ``data`` must go on for ``depth`` bytes after each start.
    """
    words = np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))
    order = np.arange(len(starts))
    border = np.zeros(len(starts), bool) if groups is None else groups.copy()
    border[:1] = True
    passed = np.zeros(len(starts), np.int64)
    cuts = np.append(border, True)
    active = np.flatnonzero(~(cuts[:-1] & cuts[1:]))  # places in the order that are not settled yet
    while len(active):
        first = np.flatnonzero(border[active])
        size = np.diff(np.append(first, len(active)))
        digit = words[starts[order[active]] + passed[active]].astype(np.uint64)
        pivot = np.repeat(digit[first + size // 2], size)
        side = (digit > pivot).astype(np.int64) - (digit < pivot)
        part = 3 * np.repeat(np.arange(len(first)), size) + side
        moved = np.argsort(part, kind="stable")
        part = part[moved]
        order[active], passed[active] = order[active[moved]], passed[active[moved]] + 8 * (side[moved] == 0)
        border[active[1:]] |= part[1:] != part[:-1]
        cuts = np.append(border[active], True)
        alone = cuts[:-1] & cuts[1:]
        active = active[~alone & (passed[active] < depth)]
    return order, border


def blind_trie_sort(suffixes: list[bytes]) -> list[list[int]]:
    """Classes of equal suffixes, all of one length, in order.

    A leaf is a class; an inner node is the depth at which the suffixes below it part, with a child for
    each byte that follows.
    """
    bits = 8 * len(suffixes[0])
    top: list | tuple = [0]
    for number in range(1, len(suffixes)):
        new, node = suffixes[number], top
        while isinstance(node, tuple):  # down to any leaf, by branching bytes alone
            node = node[1].get(new[node[0]]) or next(iter(node[1].values()))
        apart = int.from_bytes(new) ^ int.from_bytes(suffixes[node[0]])
        if not apart:
            node.append(number)
            continue
        depth, above, node = (bits - apart.bit_length()) // 8, None, top
        while isinstance(node, tuple) and node[0] < depth:
            above, node = node, node[1][new[node[0]]]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][new[depth]] = [number]
            continue
        leaf = node
        while isinstance(leaf, tuple):
            leaf = next(iter(leaf[1].values()))
        fork = (depth, {suffixes[leaf[0]][depth]: node, new[depth]: [number]})
        if above is None:
            top = fork
        else:
            above[1][new[above[0]]] = fork
    found, open_ = [], [top]
    while open_:
        node = open_.pop()
        if isinstance(node, tuple):
            open_ += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            found.append(node)
    return found


def sort_suffixes(data: bytes, starts: np.ndarray, depth: int, shallow: int = SHALLOW,
                  groups: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their first ``depth`` bytes, group by group; the flags tell where each class of equal
    ones begins."""
    shallow = min(shallow, depth) // 8 * 8
    order, border = multikey_quicksort(data, starts, shallow, groups)
    first = np.flatnonzero(border)
    size = np.diff(np.append(first, len(order)))
    if shallow < depth:
        at = starts + shallow
        for begin, n in zip(first[size > 1].tolist(), size[size > 1].tolist()):
            members = order[begin:begin + n]
            suffixes = [data[x:x + depth - shallow] for x in at[members].tolist()]
            if n == 2 and suffixes[0] == suffixes[1]:
                continue
            classes = blind_trie_sort(suffixes)
            order[begin:begin + n] = members[[k for c in classes for k in c]]
            border[begin + np.cumsum([len(c) for c in classes[:-1]], dtype=np.int64)] = True
    return order, border
