"""Token ids of whole texts, encoding each distinct piece of text once per worker.

Byte-pair tokenizers cut a text into words, numbers and punctuation before they
merge anything, so a text may be cut at places where they always cut, and the
ids of its pieces joined.  Most pieces recur, and a worker keeps the ids of those
it has seen.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from barflow.llm.words import text_buffer, unit_hashes

_ASCII = np.arange(256) < 0x80
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)]] = True
# What may stand next to a letter across a cut: not an apostrophe, which begins "'s" or "'ll".
_OTHER = _ASCII & ~_LETTER
_OTHER[0x27] = False


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Where a piece begins: before a space after a visible character, and between a letter and an ASCII non-letter.

    After white space, a letter begins a piece only if that was one character, since
    a tokenizer may cut a run of white space by what follows it.

    Letters are those of ASCII and Latin-1.  Next to any other character beyond
    ASCII nothing is cut, as its class is not looked up.
    """
    letter = _LETTER[data]
    # Latin-1 letters are 0xC3 and one more byte; 0x97 and 0xB7 are the signs for times and divided by.
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    letter[lead] = letter[lead + 1] = True
    other, space = _OTHER[data], data == 0x20
    visible = letter | (_ASCII[data] & ~_SPACE[data])
    ends = other & ~space
    ends[1:] &= ~_SPACE[data[1:]] | visible[:-1]
    cut = np.zeros(len(data), dtype=bool)
    cut[1:] = (space[1:] & visible[:-1]) | (letter[:-1] & other[1:]) | (ends[:-1] & letter[1:])
    return cut


class Encoder:
    """Encodes chunks of texts with a tokenizer file of the tokenizers library.

    The string of a special token in a text becomes that token, as the library has it.
    Pieces are recognised by 64-bit hashes; the table of known ones starts anew at
    ``max_known`` pieces.
    """

    def __init__(self, path: str, max_known: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile(b"|".join(re.escape(t.encode()) for t in added) or rb"(?!)")
        self.max_known = max_known
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.begin = np.zeros(0, dtype=np.int32)
        self.count = np.zeros(0, dtype=np.int32)
        self.ids, self.used = np.zeros(1 << 16, dtype=np.uint32), 0

    def _learn(self, values: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces (``values`` ascending) and add them to the table."""
        counts, ids = [], []
        for k in range(0, len(pieces), 1000):
            part = pieces[k:k + 1000]
            found = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, dtype=np.uint32))
            counts.append(np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(part)))
        ids, counts = np.concatenate(ids), np.concatenate(counts)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(ids)] = ids
        at = np.searchsorted(self.known, values)
        self.begin = np.insert(self.begin, at, self.used + np.cumsum(counts) - counts)
        self.count = np.insert(self.count, at, counts)
        self.known = np.insert(self.known, at, values)
        self.used += len(ids)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after another, and where each text's begin (plus the end).

        ``end_id``, if given, follows every text.  A null text is empty.
        """
        if len(self.known) > self.max_known:
            self._forget()
        data, bounds = text_buffer(texts)
        cut, raw = piece_starts(data), data.tobytes()
        for match in self.special.finditer(raw):  # a piece of its own, whatever it holds
            cut[match.start() + 1:match.end()] = False
            cut[match.start()] = cut[match.end()] = True
        cut[bounds[:-1]] = cut[bounds[1:] - 1] = True  # the added newlines are pieces of their own
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        value = unit_hashes(data, start, end)
        closing = np.searchsorted(start, bounds[1:] - 1)
        value[closing] = 0
        distinct, where, back = np.unique(value, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = at == len(self.known)
        new[~new] = self.known[at[~new]] != distinct[~new]
        new &= distinct != 0
        if new.any():
            self._learn(distinct[new], [raw[a:b].decode() for a, b in zip(start[where[new]], end[where[new]])])
            at = np.searchsorted(self.known, distinct)
        at = np.minimum(at, max(len(self.known) - 1, 0))
        count = np.where(distinct == 0, int(end_id is not None), self.count[at] if len(self.known) else 0)[back].astype(np.int64)
        begin = (self.begin[at] if len(self.known) else np.zeros(len(distinct), dtype=np.int64))[back]
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(begin - total[:-1], count) + np.arange(total[-1])]
        if end_id is not None:
            ids[total[closing]] = end_id
        return ids, np.concatenate([[0], total[closing + 1]])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return Encoder(path)
