"""Packing by bin completion over a histogram of lengths.

Equal lengths are interchangeable, so a packing is a list of fillings, each with the
number of bins filled that way. The work depends on the capacity, not on the number
of items.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator

Filling = tuple[int, ...]


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Best-fit decreasing: each item goes to the fullest bin that has room for it."""
    by_room: dict[int, list[tuple[Filling, int]]] = {capacity: []}
    rooms: list[int] = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_right(rooms, length - 1)
            if at < len(rooms):
                room = rooms[at]
                filling, bins = by_room[room].pop()
                if not by_room[room]:
                    del rooms[at]
            else:
                room, filling, bins = capacity, (), left
            fits = min(room // length, left)
            used = min(bins, left // fits)
            for f, n, r in ((filling + (length,) * fits, used, room - fits * length), (filling, bins - used, room)):
                if n and f:
                    if not by_room.setdefault(r, []):
                        insort(rooms, r)
                    by_room[r].append((f, n))
            left -= used * fits
    return [x for group in by_room.values() for x in group]


def completions(counts: dict[int, int], lengths: list[int], room: int, most: int, tries: int = 400) -> list[Filling]:
    """Up to ``most`` fillings of ``room``, those with the least waste first.

    Larger items are tried first and nothing more fits into a filling. One whose
    items could be swapped for a single larger item is dominated by it, and comes later.
    """
    found: set[tuple[int, int, Filling]] = set()
    left, perfect = tries, 0

    def extend(room: int, top: int, chosen: Filling) -> None:
        nonlocal left, perfect
        at, full = bisect_right(lengths, min(room, top)), True
        while at and left > 0 and perfect < most:
            at -= 1
            length = lengths[at]
            if counts[length] > chosen.count(length):
                left, full = left - 1, False
                extend(room - length, length, (*chosen, length))
        if full:
            perfect += not room
            found.add((room, len(chosen), chosen))

    extend(room, room, ())
    return [f for _, _, f in sorted(found)[:most]]


def pack(counts: dict[int, int], capacity: int, steps: int = 20_000, branches: int = 3) -> list[tuple[Filling, int]]:
    """Fillings and how many bins take each, for ``counts`` items of each length, in as few bins as found.

    Branch and bound: the largest remaining length is completed in the best
    ``branches`` ways in turn. A branch ends when its bins and those that the
    remaining total needs are no fewer than the best packing so far, at first that
    of best fit. The search stops at the lower bound or after ``steps`` steps.
    """
    left = {length: n for length, n in counts.items() if n}
    if not left:
        return []
    if min(left) < 1 or max(left) > capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    total = sum(length * n for length, n in left.items())
    least = max(-(-total // capacity), sum(n for length, n in left.items() if 2 * length > capacity))
    best = best_fit(left, capacity)
    fewest, bins, path = sum(n for _, n in best), 0, []
    lengths = sorted(left)

    def choices() -> Iterator[Filling]:
        top = lengths[-1]
        left[top] -= 1
        options = completions(left, lengths, capacity - top, branches)
        left[top] += 1
        return iter([(top, *f) for f in options])

    def change(filling: Filling, times: int) -> None:
        for length, n in Counter(filling).items():
            before = left.get(length, 0)
            left[length] = before - n * times
            if not left[length]:
                lengths.remove(length)
            elif not before:
                insort(lengths, length)

    options = choices()
    while fewest > least and steps:
        steps -= 1
        filling = next(options, None) if bins + -(-total // capacity) < fewest else None
        if filling is None:
            if not path:
                break
            options, filling, times = path.pop()
            change(filling, -times)
            bins, total = bins - times, total + sum(filling) * times
            continue
        times = min(left[length] // n for length, n in Counter(filling).items())
        change(filling, times)
        path.append((options, filling, times))
        bins, total = bins + times, total - sum(filling) * times
        if lengths:
            options = choices()
        else:
            fewest, best = bins, [(f, n) for _, f, n in path]
            options = iter(())
    return best
