"""Text spans ``kind:start:end`` (code points, end exclusive) and their digest."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable

Span = tuple[str, int, int]


def span_list(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode("ascii")).hexdigest()


def overlap_test(spans: list[Span]) -> Callable[[int, int], bool]:
    """A function that tells whether ``start, end`` overlaps any of the spans, by binary search."""
    starts, ends = [], []
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def overlaps(start: int, end: int) -> bool:
        at = bisect_left(starts, end)
        return at > 0 and ends[at - 1] > start

    return overlaps
