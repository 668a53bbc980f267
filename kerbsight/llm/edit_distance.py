"""Levenshtein distance with one bit per table cell (Myers, 1999), for verifying candidate pairs inside tasks."""

import math
from bisect import bisect
from collections.abc import Iterator
from itertools import count, product, starmap

_CHUNK_CHARS = 1000
_ANCHOR_CHARS = 24
_COLUMNS_PER_CHECK = 32

# How many words of either text to pass over in search of words that agree again, fewest first.
_RESYNC_OFFSETS = sorted(
    product(range(4), repeat=2), key=lambda skip: (max(skip), -min(skip))
)[1:]
_MAX_RESYNC_OFFSET = 48


def _dp_edit_distance(left: str, right: str, limit: float = math.inf) -> int:
    shorter, longer = sorted([left, right], key=len)
    places = dict.fromkeys(shorter + longer, 0)
    place = 1
    for character in longer:
        places[character] |= place
        place += place
    # A column of the table is held as the rows where its value rises and the rows where it falls.
    rows = rises = place - 1
    falls, distance = 0, len(longer)
    for first in range(0, len(shorter), _COLUMNS_PER_CHECK):
        end = min(first + _COLUMNS_PER_CHECK, len(shorter))
        for character in shorter[first:end]:
            free = places[character] | falls
            level = (((free & rises) + rises) ^ rises) | free
            gains = (falls | (level | rises) ^ rows) << 1 | 1
            rises = (rises & level) << 1 | (level | gains) ^ rows
            falls = gains & level
        rises, falls = rises & rows, falls & rows
        # Values never fall along the diagonal that ends in the distance.
        above = rows >> (len(shorter) - end)
        distance = end + (rises & above).bit_count() - (falls & above).bit_count()
        if distance > limit:
            break
    return distance


def edit_distance(left: str, right: str, limit: float = math.inf) -> int:
    """The least number of characters to insert, delete or replace in order to turn one text into the other.

    Counting stops at some number over ``limit``.
    """
    for _ in ("prefix", "suffix"):
        shared = bisect(
            range(len(left)),
            False,
            key=lambda last: not right.startswith(left[: last + 1]),
        )
        left, right = left[shared:][::-1], right[shared:][::-1]
    return _dp_edit_distance(left, right, limit)


def _find_resync_point(words: list[str], others: list[str]) -> tuple[int, int]:
    """The earliest places from which both lists have the same three words, or else their ends."""
    places = dict(zip(zip(others, others[1:], others[2:]), count()))
    shared = [
        (place, places[run])
        for place, run in enumerate(zip(words, words[1:], words[2:]))
        if run in places
    ]
    return min(shared, key=max, default=(len(words), len(others)))


def _diff_words(left: str, right: str) -> Iterator[tuple[str, str]]:
    """Runs of words and their replacements that turn one text into the other, found greedily in linear time."""
    words, others = left.split(" "), right.split(" ")
    here = 0
    there = 0
    end = len(words)
    other_end = len(others)
    while True:
        while here < end and there < other_end and words[here] == others[there]:
            here += 1
            there += 1
        if here >= end or there >= other_end:
            yield " ".join(["", *words[here:]]), " ".join(["", *others[there:]])
            return
        for dropped, added in _RESYNC_OFFSETS:
            if (
                words[here + dropped : here + dropped + 2]
                == others[there + added : there + added + 2]
            ):
                break
        else:
            dropped, added = _find_resync_point(
                words[here : here + _MAX_RESYNC_OFFSET],
                others[there : there + _MAX_RESYNC_OFFSET],
            )
        old = " ".join(words[here : here + dropped])
        new = " ".join(others[there : there + added])
        yield (old, new) if dropped and added else (f"{old}{new} ", "")
        here, there = here + dropped, there + added


def _bounded_word_diff(
    left: str, right: str, most_chars: float
) -> tuple[list[tuple[str, str]], float]:
    """The :func:`_changed_words` and the cost of retyping them, which counts as endless over ``most_chars``."""
    changes, retyped = [], 0
    for old, new in _diff_words(left, right):
        changes.append((old, new))
        retyped += max(len(old), len(new))
        if retyped > most_chars:
            return [], math.inf
    return changes, retyped


def _chunked_distance_bound(left: str, right: str, limit: float) -> int:
    """At least the edit distance or over ``limit``, in linear time: the sum over pieces that start alike."""
    total = done = other_done = 0
    for place in range(_CHUNK_CHARS, len(left), _CHUNK_CHARS):
        expected = other_done + place - done
        mark = left[place : place + _ANCHOR_CHARS]
        slack = place - done
        found = (
            expected
            if right.startswith(mark, expected)
            else right.find(mark, expected - slack, expected + slack)
        )
        if found >= 0:
            total += edit_distance(
                left[done:place], right[other_done:found], limit - total
            )
            done, other_done = place, found
    return total + edit_distance(left[done:], right[other_done:], limit - total)


def edit_similar(left: str, right: str, min_similarity: float) -> bool:
    """Whether 1 - distance / length of the longer text reaches ``min_similarity``.

    The whole table is quadratic, so it is computed only if upper bounds leave the answer open.
    """
    allowed = round((1 - min_similarity) * max(len(left), len(right)), 6)
    if abs(len(left) - len(right)) > allowed:
        return False
    changes, retyped = _bounded_word_diff(left, right, 1.25 * allowed)
    if retyped <= allowed:
        return True
    if (
        len(left) > _CHUNK_CHARS
        and _chunked_distance_bound(left, right, allowed) <= allowed
    ):
        return True
    if changes and sum(starmap(_dp_edit_distance, changes)) <= allowed:
        return True
    return edit_distance(left, right, allowed) <= allowed
