"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for one bucket of a distributed suffix array.

Multikey quicksort is fast when suffixes differ early, but rescans long common prefixes on every comparison. It
therefore stops at a shallow depth, and any groups that are still tied are sorted with a blind trie, which needs only
one full comparison per suffix.
"""

from collections.abc import Sequence

import numpy as np

SHALLOW_DEPTH = 32

# Number of bytes per multikey quicksort key.
_KEY_BYTES = 8


def common_prefix(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix (LCP) of two byte strings."""
    length = min(len(left), len(right))
    if left == right:
        return length
    difference = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (difference.bit_length() + 7) // 8


def _blind_sort(suffixes: Sequence[bytes], group: list[int]) -> list[int]:
    """Sort a group of suffix indices with a blind trie, which stores only the depths at which it branches.

    An internal node is a ``(depth, children)`` tuple with children keyed by byte; a leaf lists the indices of equal
    suffixes. A blind search reaches the leaf with the longest common prefix, and a single comparison with that leaf
    determines where to insert the new suffix.
    """
    root = {b"": [group[0]]}
    for idx in group[1:]:
        suffix, node = suffixes[idx], root[b""]
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(suffix[depth : depth + 1]) or next(
                iter(children.values())
            )
        closest = suffixes[node[0]]
        if closest == suffix:
            node.append(idx)
            continue
        lcp = common_prefix(suffix, closest)
        parent, byte = root, b""
        while isinstance(node := parent[byte], tuple) and node[0] < lcp:
            parent, byte = node[1], suffix[node[0] : node[0] + 1]
        if not isinstance(node, tuple) or node[0] > lcp:
            node = parent[byte] = (lcp, {closest[lcp : lcp + 1]: node})
        node[1][suffix[lcp : lcp + 1]] = [idx]

    order, stack = [], [root[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            order += node
    return order


def deep_shallow_sort(
    suffixes: Sequence[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> list[int]:
    """Return the indices that sort the suffixes lexicographically."""
    order = []
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            order += group
        elif depth >= shallow_depth:
            order += _blind_sort(suffixes, group)
        else:
            next_depth = depth + _KEY_BYTES
            keys = [suffixes[idx][depth:next_depth] for idx in group]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            less, equal, greater = [], [], []
            for idx, key in zip(group, keys):
                (equal if key == pivot else less if key < pivot else greater).append(
                    idx
                )
            stack += [(greater, depth), (equal, next_depth), (less, depth)]
    return order


def compute_ranks_and_lcp(suffixes: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's rank in the suffix array, and the LCP array.

    ``lcp[i]`` is the common prefix length of the suffixes at ranks ``i - 1`` and ``i``; ``lcp[0]`` is 0.
    """
    order = deep_shallow_sort(suffixes)
    sorted_suffixes = [suffixes[idx] for idx in order]
    return np.argsort(order), np.array(
        [0, *map(common_prefix, sorted_suffixes, sorted_suffixes[1:])]
    )
