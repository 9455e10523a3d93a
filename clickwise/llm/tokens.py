"""Token ids of whole texts from a tokenizer file, with a cache of words.

For vocabularies that drop white space and never merge across it, the ids of a text are
the ids of its words in order. Each process keeps the ids of the words it has met, so the
tokenizer itself only sees new ones. The memory for that is bounded, however long the words.
"""

from __future__ import annotations

import os

import numpy as np

CACHED_BYTES = 200_000_000  # about a million ordinary words
_ENTRY_BYTES = 150  # what a word takes besides its characters and ids
_tokenizers: dict[str, "WordTokenizer"] = {}


class WordTokenizer:
    """Ids as little-endian unsigned 32-bit integers, without special tokens added."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        self._size = 0

    @classmethod
    def load(cls, path: str) -> "WordTokenizer":
        """The process's own tokenizer for a file, loaded on first use."""
        if path not in _tokenizers:
            _tokenizers[path] = cls(path)
        return _tokenizers[path]

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = list(set().union(*split).difference(self._known)) if split else []
        self._learn(new)
        encoded = [b"".join(map(self._known.__getitem__, words)) for words in split]
        if self._size > CACHED_BYTES:
            self._known, self._size = {}, 0
        return encoded

    def _learn(self, words: list[str]) -> None:
        for a in range(0, len(words), 2000):
            part = words[a:a + 2000]
            encoded = self._tokenizer.encode(" ".join(part), add_special_tokens=False)
            ids = np.array(encoded.ids, dtype="<u4").tobytes()
            begins = np.array([x for x, _ in encoded.offsets], dtype=np.int64)
            ends = np.cumsum([len(w) + 1 for w in part])
            self._size += _ENTRY_BYTES * len(part) + 4 * int(ends[-1]) + len(ids)
            at = 0
            for word, end in zip(part, (np.searchsorted(begins, ends) * 4).tolist()):
                self._known[word] = ids[at:end]
                at = end
