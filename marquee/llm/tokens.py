"""Token ids of whole texts, encoding each different word once.

The tokenizers used here ignore case and split a text at white space and
between letters and punctuation before they look for merges, so the ids of a
text are the ids of its words one after the other. Corpora repeat their words:
each worker keeps the ids of the words it has met and only sends new ones to
the tokenizer.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np

from marquee.llm.words import LETTER_BYTES, LOWER, NOT_SPACE, Texts, span_hash

CACHED_WORDS = 500_000
JOINED_WORDS = 500
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[list(b".,;:!?")] = True
ASCII_LETTERS = LETTER_BYTES.copy()
ASCII_LETTERS[128:] = False
_ENCODERS: dict[str, "WordEncoder"] = {}


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """The path of a tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_bytes(vocabulary: int, end_id: int) -> int:
    """Bytes in which every id fits: 2 if the vocabulary allows it, else 4."""
    return 2 if max(vocabulary, end_id + 1) <= 1 << 16 else 4


class WordEncoder:
    """Encodes words with one tokenizer file and remembers their ids.

    Known words are kept as sorted hashes with offsets into one flat array of
    ids. The memory is emptied when it holds more than ``CACHED_WORDS`` words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix:
            self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each text in one array, and how many each has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(size.sum())), size

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_ids``. Words of ASCII letters go many to a text; the last id of each tells where it ends."""
        plain = np.array([w.isascii() and w.isalpha() for w in words], bool) & self.ends_word.any()
        simple = [w for w, p in zip(words, plain.tolist()) if p]
        joined, _ = self._ids([" ".join(simple[i:i + JOINED_WORDS]) for i in range(0, len(simple), JOINED_WORDS)])
        ends = np.flatnonzero(self.ends_word[joined]) + 1
        other, other_size = self._ids([w for w, p in zip(words, plain.tolist()) if not p])
        size = np.empty(len(words), np.int64)
        size[plain], size[~plain] = np.diff(ends, prepend=0), other_size
        flat = np.empty(int(size.sum()), np.uint32)
        from_joined = np.repeat(plain, size)
        flat[from_joined], flat[~from_joined] = joined, other
        return flat, size

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add words that aren't known yet; ``hashes`` are sorted."""
        flat, size = self._encode_words(words)
        at = len(self.ids) + np.cumsum(size) - size
        place = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, place, hashes)
        self.at = np.insert(self.at, place, at)
        self.size = np.insert(self.size, place, size)
        self.ids = np.concatenate([self.ids, flat])

    def _look_up(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """For every word of the texts its place in the memory; and the words before each row."""
        if b"<|" not in texts.data.tobytes():  # a special token, whose case counts
            texts = Texts(LOWER[texts.data], texts.rows)
        cuts = np.flatnonzero(ASCII_LETTERS[texts.data[:-1]] & PUNCTUATION[texts.data[1:]]) + 1
        start, end, first = texts.runs(NOT_SPACE[texts.data], cuts)
        if not len(start):
            return np.zeros(0, np.int64), first
        hashes, sample, which = np.unique(span_hash(texts.prefix_hash(), start, end),
                                          return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != hashes[inside]
        if new.any():
            if len(self.known) + int(new.sum()) > CACHED_WORDS:
                self._forget()
                new[:] = True
            raw = texts.data.tobytes()
            at = sample[new]
            self._learn(hashes[new], [raw[a:b].decode("utf-8", "replace")
                                      for a, b in zip(start[at].tolist(), end[at].tolist())])
            place = np.searchsorted(self.known, hashes)
        return place[which], first

    def counts(self, texts: Texts) -> np.ndarray:
        """How many ids each text has."""
        place, first = self._look_up(texts)
        total = np.zeros(len(place) + 1, np.int64)
        np.cumsum(self.size[place], out=total[1:])
        return np.diff(total[first])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text's ids start (with the end)."""
        place, first = self._look_up(texts)
        size = self.size[place]
        total = np.zeros(len(place) + 1, np.int64)
        np.cumsum(size, out=total[1:])
        source = np.repeat(self.at[place] - total[:-1], size) + np.arange(total[-1])
        return self.ids[source], total[first]


def encoder(path: str) -> WordEncoder:
    """The encoder of this tokenizer file, one per worker process."""
    if path not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
