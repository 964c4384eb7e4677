"""Token ids of whole texts from a vocabulary file, one lookup per distinct piece.

A text is cut before white space that follows a visible character, and before
common punctuation that follows a letter.  The split patterns of the supported
tokenizers never join characters across such a place, so the ids of a text are
those of its pieces in a row.  Each distinct piece is given to the tokenizers
library once per worker.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np

from staffgauge.llm.text import KeyTable, byte_table, gather, span_hashes, spans_as_text
from staffgauge.llm.text import WHITESPACE

_SPACE = byte_table(WHITESPACE)
_VISIBLE = byte_table(bytes(range(0x21, 0x7F)))
_LETTER = byte_table(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
#: Not the apostrophe of contractions, nor the marks of special tokens.
_PUNCTUATION = byte_table(b',.;:!?"()%*#$&')
#: The first byte of U+00C0 to U+00FF in UTF-8, and the second
#: bytes of the two among them that are no letters.
_ACCENTED, _TIMES, _DIVIDED = 0xC3, 0x97, 0xB7


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names on each machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pieces(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the pieces, and the first piece of each row."""
    accented = np.zeros(len(text), bool)
    accented[2:] = text[:-2] == _ACCENTED
    visible, letter = accented.copy(), accented
    letter[1:] &= (text[:-1] != _TIMES) & (text[:-1] != _DIVIDED)
    visible[1:] |= _VISIBLE[text[:-1]]
    letter[1:] |= _LETTER[text[:-1]]
    cut = (_SPACE[text] & visible) | (_PUNCTUATION[text] & letter)
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(text)), np.searchsorted(starts, offsets)


class PieceTokenizer:
    """Encodes batches of texts; remembers up to ``keep`` distinct pieces."""

    _loaded: dict[str, PieceTokenizer] = {}

    def __init__(self, path: str, keep: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        #: Characters of the longest token at most.
        self.longest = max(map(len, self.library.get_vocab()))
        self.keep = keep
        self._forget()

    @classmethod
    def of(cls, name: str) -> PieceTokenizer:
        """This worker's tokenizer for a file in the tokenizer folder or at a full path."""
        if name not in cls._loaded:
            cls._loaded[name] = cls(name if os.path.isabs(name) else tokenizer_path(name))
        return cls._loaded[name]

    def _forget(self) -> None:
        self.known = KeyTable()
        self.ids = np.empty(1 << 16, np.int32)
        self.firsts = np.zeros(1 << 16, np.int64)

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        encoded = [x.ids for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        n, used = self.known.size, int(self.firsts[self.known.size])
        while len(self.firsts) <= n + len(keys):
            self.firsts = np.concatenate([self.firsts, np.zeros_like(self.firsts)])
        self.firsts[n + 1 : n + len(keys) + 1] = used + np.cumsum(counts)
        total = int(self.firsts[n + len(keys)])
        while len(self.ids) < total:
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[used:total] = np.fromiter(chain.from_iterable(encoded), np.int32, total - used)
        self.known.add(keys)

    def numbers(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each piece in this tokenizer's memory."""
        keys, at, inverse = np.unique(
            span_hashes(text, starts, ends, lower=False), return_index=True, return_inverse=True
        )
        if self.known.size > self.keep:
            self._forget()
        found = self.known.find(keys)
        new = np.flatnonzero(found < 0)
        if len(new):
            n = self.known.size
            self._learn(keys[new], spans_as_text(text, starts[at[new]], ends[at[new]]))
            found[new] = np.arange(n, n + len(new))
        return found[inverse]

    def encode(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all rows in one array, and each row's offset in it."""
        starts, ends, rows = pieces(text, offsets)
        numbers = self.numbers(text, starts, ends)
        counts = self.firsts[numbers + 1] - self.firsts[numbers]
        bounds = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[gather(self.firsts[numbers], counts)], bounds[rows]
