"""Sort the suffixes of a sequence by grouping them by their Lyndon prefixes."""

from __future__ import annotations

from collections.abc import Sequence

_OPEN = -2


def suffix_order(text: Sequence[int]) -> list[int]:
    """Start positions of all suffixes of ``text`` in sorted order, in linear time.

    Suffixes start out grouped by their first symbol. Groups are taken from the
    highest down. Each member points to the nearest earlier suffix of a lower group,
    and that one's group is split: suffixes followed by more members rank higher.
    This leaves groups of suffixes with the same longest Lyndon prefix. A last pass
    from the smallest suffix up puts the members of every group in order.
    """
    n = len(text)
    by_symbol: dict[int, list[int]] = {}
    for i, symbol in enumerate(text):
        by_symbol.setdefault(symbol, []).append(i)
    members = [by_symbol[symbol] for symbol in sorted(by_symbol, reverse=True)]
    # Groups from the highest down, as a linked list that ends with the group None.
    lower: list[int | None] = [*range(1, len(members)), None]
    higher: list[int | None] = [None, *range(len(members) - 1)]
    # One more place than symbols, so that position -1 stops every walk to the left.
    group = [-1] * (n + 1)
    for g, found in enumerate(members):
        for i in found:
            group[i] = g
    smaller = [_OPEN] * (n + 1)

    ranked: list[tuple[int, int]] = []
    g: int | None = 0 if n else None
    while g is not None:
        found = [i for i in members[g] if group[i] == g]
        ranked.append((g, len(found)))
        pointed: dict[int, int] = {}
        for i in found:
            j = i - 1
            while smaller[j] != _OPEN:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        by_times: dict[int, list[int]] = {}
        for j, times in pointed.items():
            by_times.setdefault(times, []).append(j)
        for times in sorted(by_times, reverse=True):
            split: dict[int, int] = {}
            for j in by_times[times]:
                old = group[j]
                new = split.get(old)
                if new is None:
                    new = split[old] = len(members)
                    members.append([])
                    above = higher[old]
                    lower.append(old)
                    higher.append(above)
                    higher[old] = new
                    lower[above] = new
                members[new].append(j)
                group[j] = new
        g = lower[g]

    place = [0] * len(members)
    at = n
    for g, size in ranked:
        at -= size
        place[g] = at
    order = [n] * n
    for k in range(-1, n):
        # All suffixes whose next smaller suffix is this one.
        j = (order[k] if k >= 0 else n) - 1
        while group[j] >= 0:
            g = group[j]
            order[place[g]] = j
            place[g] += 1
            group[j] = -1
            j = smaller[j]
    return order
