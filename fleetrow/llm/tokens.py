"""Token ids of many texts at once, by a public tokenizer file.

The word-level layout of lower-case BPE vocabularies lets equal words share one
encoding: a slice is cut into words with numpy and only words not met before go
through the BPE model. Texts whose cutting needs more than that (characters beyond
Latin letters, control characters, special tokens) go to the tokenizer itself, so
ids are always exactly the tokenizer's.
"""

from __future__ import annotations

import json
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from fleetrow.llm.textbytes import owners, text_bytes

MAX_CACHED_WORDS = 500_000

# The layout that cutting by words reproduces: how text is normalised and split.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_SPACE, _LETTER, _DIGIT, _OTHER, _ODD = range(5)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[[9, 10, 13, 32]] = _SPACE
_KIND[97:123] = _KIND[65:91] = _LETTER
_KIND[48:58] = _DIGIT
_KIND[[*range(9), 11, 12, *range(14, 32), 127]] = _ODD
_KIND[128:192] = _LETTER           # continuation bytes
_KIND[0xC3:0xC9] = _LETTER         # first bytes of Latin letters up to U+023F
_KIND[192:0xC3] = _KIND[0xC9:] = _ODD


class TextEncoder:
    """Encodes slices of texts; keeps the ids of words it has met."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        layout = json.loads(tokenizer_json)
        self.by_word = (_WORD_PATTERN in json.dumps(layout["pre_tokenizer"]).replace("\\\\", "\\")
                        and "Lowercase" in json.dumps(layout["normalizer"])
                        and layout["model"]["type"] == "BPE")
        self.specials = [t["content"].lower() for t in layout["added_tokens"]]
        self.bytes_as_text = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = array("i"), array("q", [0])

    def _word(self, word: bytes) -> int:
        text = word.decode()
        if not text.isascii():
            text = self.bytes_as_text.pre_tokenize_str(text)[0][0]
        self.ids.extend(t.id for t in self.tokenizer.model.tokenize(text))
        self.ends.append(len(self.ids))
        self.known[word] = number = len(self.ends) - 2
        return number

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (one more than texts)."""
        texts = [t or "" for t in texts.to_pylist()]
        lowered = [t.lower() for t in texts] if self.by_word else texts
        data, offsets = text_bytes(pa.array(lowered, pa.large_string()))
        n = len(texts)
        exact = np.full(n, not self.by_word)
        if self.by_word:
            kinds = _KIND[data]
            odd = kinds == _ODD
            signs = np.flatnonzero(data[:-1] == 0xC3)  # the signs for times and division
            odd[signs] = np.isin(data[signs + 1], [0x97, 0xB7])
            exact[owners(offsets, np.flatnonzero(odd))] = True
            for s in self.specials:
                exact |= np.array([s in t for t in lowered], bool)
        if exact.all():
            return self._joined([self._whole(t) for t in texts])
        kinds[np.repeat(exact, np.diff(offsets))] = _SPACE
        ids, starts = self._by_words(data, offsets, kinds)
        if exact.any():
            return self._joined([self._whole(texts[i]) if exact[i] else ids[starts[i]:starts[i + 1]]
                                 for i in range(n)])
        return ids, starts

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)

    @staticmethod
    def _joined(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return (np.concatenate([np.zeros(0, np.int32), *parts]),
                np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)]))

    def _by_words(self, data: np.ndarray, offsets: np.ndarray,
                  kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _DIGIT)
        cut[offsets] = True
        # 's 't 'm 'd 're 've 'll stay with their apostrophe when it stands alone
        mark = np.flatnonzero((data == 39) & cut[:-1] & cut[1:])
        mark = mark[~np.isin(mark + 1, offsets)]
        after = np.concatenate([data, [0, 0, 0]])
        one, two = after[mark + 1], after[mark + 2]
        inside = ~cut[np.minimum(mark + 2, len(data))]
        long = inside & (((two == 101) & np.isin(one, [114, 118])) | ((one == 108) & (two == 108)))
        size = np.where(np.isin(one, [115, 116, 109, 100]), 1, np.where(long, 2, 0))
        mark, size = mark[size > 0], size[size > 0]
        cut[mark + 1] = False
        cut[mark + 1 + size] = True

        bounds = np.flatnonzero(cut)
        if len(bounds) < 2:
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
        solid = kinds[bounds[:-1]] != _SPACE
        starts, words = bounds[:-1][solid], words.filter(pa.array(solid)).dictionary_encode()
        if len(self.known) > MAX_CACHED_WORDS:
            self._forget()
        known, add = self.known, self._word
        numbers = np.array([known[w] if w in known else add(w) for w in words.dictionary.to_pylist()], np.int64)
        numbers = numbers[words.indices.to_numpy()]
        all_ids, ends = np.array(self.ids, np.int32), np.array(self.ends, np.int64)
        size = ends[numbers + 1] - ends[numbers]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = all_ids[np.repeat(ends[numbers] - total[:-1], size) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]
