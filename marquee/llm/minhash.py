"""ProbMinHash signatures of weighted word shingles.

Every shingle sends a stream of random arrivals, the heavier it is the denser.
Each arrival hits one of the signature's places; the earliest one there stays.
Two texts agree in a place with a probability equal to the probability Jaccard
similarity of their shingle weights. A shingle's stream ends once it is later
than everything kept, so a long text costs little more than reading it once.
"""

from __future__ import annotations

import numpy as np

from marquee.llm.words import LOWER, WORD_BYTES, Texts, mix, powers, span_hash, window_hash

SHINGLE = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (letters and digits, whatever their case) and the words before each text."""
    lower = Texts(LOWER[texts.data], texts.rows)
    start, end, first = lower.runs(WORD_BYTES[lower.data])
    return span_hash(lower.prefix_hash(), start, end), first


def shingles(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every shingle of ``SHINGLE`` words with its text; a shorter text is one shingle."""
    hashes, at = window_hash(words, first, SHINGLE)
    row = np.searchsorted(first, at, "right") - 1
    found, rows = [hashes], [row]
    size = np.diff(first)
    for n in range(1, SHINGLE):
        if (size == n).any():
            hashes, at = window_hash(words, first, n)
            row = np.searchsorted(first, at, "right") - 1
            whole = size[row] == n
            found.append(mix(hashes[whole] + np.uint64(n)))
            rows.append(row[whole])
    return np.concatenate(found), np.concatenate(rows)


def different_shingles(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different shingles in text order: hashes, texts, and how often each occurs."""
    hashes, row = shingles(words, first)
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    return hashes[at], row[at], np.diff(np.append(at, len(hashes)))


def fingerprints(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits, as two numbers, of each text's sequence of words."""
    made = []
    for salted in (words, mix(words + _STEP)):
        total = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(salted * powers(len(words)), out=total[1:])
        back = powers(len(words) + 1, inverse=True)[first[:-1]]
        made.append(mix((total[first[1:]] - total[first[:-1]]) * back).view(np.int64))
    return made[0], made[1]


def signatures(hashes: np.ndarray, row: np.ndarray, weight: np.ndarray, texts: int, places: int) -> np.ndarray:
    """The ProbMinHash signature of each text; texts without shingles keep zeros."""
    earliest = np.full(texts * places, np.inf)
    winner = np.zeros(texts * places, np.uint64)
    time, sent, burst = np.zeros(len(hashes)), 0, 1
    while len(hashes):
        # the next `burst` arrivals of every stream that can still win a place
        number = np.arange(sent + 1, sent + burst + 1, dtype=np.uint64) * _STEP
        draw = mix(hashes[:, None] + number)
        gap = -np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / weight[:, None]
        arrival = time[:, None] + np.cumsum(gap, axis=1)
        place = row[:, None] * places + (mix(draw) % np.uint64(places)).astype(np.int64)
        flat, when = place.ravel(), arrival.ravel()
        early = np.flatnonzero(when < earliest[flat])
        flat, when, by = flat[early], when[early], early // burst
        np.minimum.at(earliest, flat, when)
        won = when == earliest[flat]
        winner[flat[won]] = hashes[by[won]]
        time = arrival[:, -1]
        alive = time < earliest.reshape(texts, places).max(axis=1)[row]
        hashes, row, weight, time = hashes[alive], row[alive], weight[alive], time[alive]
        sent, burst = sent + burst, min(2 * burst, 256)
    return winner.reshape(texts, places)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One key for every ``rows`` places of each signature; equal places at equal positions give equal keys."""
    grouped = signature.reshape(len(signature), -1, rows)
    key = np.broadcast_to(np.arange(1, grouped.shape[1] + 1, dtype=np.uint64) * _STEP, grouped.shape[:2])
    for i in range(rows):
        key = mix(key * np.uint64(31) + grouped[:, :, i])
    return key.view(np.int64)
