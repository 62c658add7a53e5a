"""Terms of many texts at once: the longest runs of bytes of a given kind."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fleetrow.llm.textbytes import owners, text_bytes

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Every byte of a character beyond ASCII is at least 128.
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True
LETTERS_AND_DIGITS = LETTERS.copy()
LETTERS_AND_DIGITS[48:58] = True
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end of the longest runs of marked bytes; no run crosses the start of a text."""
    cut = np.zeros(len(inside) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(inside & (cut[:-1] | np.concatenate([[True], ~inside[:-1]])))
    end = np.flatnonzero(inside & (cut[1:] | np.concatenate([~inside[1:], [True]]))) + 1
    return owners(offsets, start), start, end


def terms(texts: pa.Array, kind: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The terms of all texts in order, A-Z in lower case, each with the index of its text."""
    data, offsets = text_bytes(texts)
    inside = kind[data]
    doc, start, end = runs(inside, offsets)
    ends = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)
    return doc, pa.LargeStringArray.from_buffers(len(doc), pa.py_buffer(ends), pa.py_buffer(LOWER[data[inside]]))
