"""A sorted vocabulary as a minimal acyclic transducer: from a term to its place in the order."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


class Transducer:
    """Built from different terms in byte order; ``first`` is the ordinal of the first one.

    Equal endings share their states. Each edge carries how many terms come before those that
    go along it, so the sum along a path is the term's ordinal. A state's edges are found by
    one bit per possible byte and the number of bits set before it.
    """

    def __init__(self, terms: Iterable[bytes], first: int = 0):
        self.first = first
        known: dict[tuple, int] = {}
        edges: list[tuple[tuple[int, int], ...]] = []
        final: list[bool] = []

        def state(is_final: bool, out: list[tuple[int, int]]) -> int:
            key = (is_final, *out)
            if key not in known:
                known[key] = len(edges)
                edges.append(tuple(out))
                final.append(is_final)
            return known[key]

        # states on the path of the last term, open for more edges
        path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]
        last = b""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                done = state(*path.pop())
                path[-1][1].append((last[len(path) - 1], done))

        for term in terms:
            same = next((i for i, (a, b) in enumerate(zip(last, term)) if a != b), min(len(last), len(term)))
            close(same)
            path += [(False, []) for _ in range(len(term) - same)]
            path[-1] = (True, path[-1][1])
            last = term
        close(0)
        self.start = state(*path.pop())

        self.final = np.array(final)
        below = [0] * len(edges)  # terms from each state on; parts come before wholes
        self.member = np.zeros((len(edges), 4), np.uint64)
        self.before = np.zeros((len(edges), 4), np.int32)
        label, target, skipped = [], [], []
        for i, out in enumerate(edges):
            masks, smaller = [0] * 4, final[i] + 0
            self.before[i] = len(target)
            for byte, to in out:
                masks[byte >> 6] |= 1 << (byte & 63)
                label.append(byte)
                target.append(to)
                skipped.append(smaller)
                smaller += below[to]
            self.member[i] = masks
            self.before[i, 1:] += np.cumsum([m.bit_count() for m in masks[:3]]).astype(np.int32)
            below[i] = smaller
        self.label, self.target = np.array(label, np.uint8), np.array(target, np.int32)
        self.skipped = np.array(skipped, np.int64)
        self.size = below[self.start]

    def ordinals(self, terms: pa.LargeStringArray) -> np.ndarray:
        """The ordinal of each term, or -1; all terms advance together, byte by byte."""
        offsets = np.frombuffer(terms.buffers()[1], np.int64)[terms.offset:terms.offset + len(terms) + 1]
        found = np.full(len(terms), -1, np.int64)
        if not len(terms):
            return found
        data = np.frombuffer(terms.buffers()[2] or b"", np.uint8)
        row, at, end = np.arange(len(terms)), offsets[:-1], offsets[1:]
        state, total = np.full(len(terms), self.start, np.int32), np.full(len(terms), self.first)
        while len(row):
            over = at == end
            right = over & self.final[state]
            found[row[right]] = total[right]
            row, at, end, state, total = (x[~over] for x in (row, at, end, state, total))
            byte = data[at]
            word, bit = self.member[state, byte >> 6], (byte & 63).astype(np.uint64)
            on = (word >> bit) & np.uint64(1) == 1
            row, at, end, total, word, bit, state, byte = (x[on] for x in (row, at + 1, end, total, word, bit, state, byte))
            edge = self.before[state, byte >> 6] + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            total = total + self.skipped[edge]
            state = self.target[edge]
        return found

    def __iter__(self) -> Iterator[str]:
        """All terms in order."""
        first, label, target = self.before[:, 0].tolist() + [len(self.target)], self.label.tolist(), self.target.tolist()
        ahead = [(self.start, b"")]
        while ahead:
            state, term = ahead.pop()
            if self.final[state]:
                yield term.decode()
            ahead += [(target[e], term + bytes([label[e]])) for e in reversed(range(first[state], first[state + 1]))]
