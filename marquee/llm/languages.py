"""Language identification with a linear-chain conditional random field.

Every word of a text gets a probability for each language. A word's own score
comes from its letters (starts, endings, n-grams inside) and from the learned
lexicon; learned transitions tie it to the words around it. Documents carry
one language each, so passages of different ones are spliced together for
training: that is where the field learns how often a text switches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import map_texts
from marquee.llm.storage import saved
from marquee.llm.words import LETTER_BYTES, LOWER, Texts, mix, span_hash
from marquee.sources.tables import read_table

BUCKETS = 1 << 17
GRAMS = (2, 3, 4)
CHAIN = 64  # words decoded as one sequence
PIECE = 16  # words taken together from a training text
LONGEST = 48  # bytes in a word; longer runs of letters are cut, as in languages written without spaces
ENDS = np.uint8(32)
ASCII_LETTERS = LETTER_BYTES.copy()
ASCII_LETTERS[128:] = False


def _words(texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray]:
    lower = Texts(LOWER[texts.data], texts.rows)
    letters = LETTER_BYTES[lower.data]
    start, end, first = lower.runs(letters)
    long = end - start > LONGEST
    if not long.any():
        return lower, start, end, first
    cuts = np.concatenate([np.arange(a, b, LONGEST // 2)[1:] for a, b in zip(start[long], end[long])])
    for _ in range(3):  # not inside a character
        cuts = cuts + (lower.data[np.minimum(cuts, len(lower.data) - 1)] & 0xC0 == 0x80)
    return lower, *lower.runs(letters, np.unique(cuts[cuts < len(lower.data)]))


def word_features(data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words in one array, and where each word's begin.

    A word is written between two blanks; its n-grams then include its first
    and last letters as such. The whole word is one more feature.
    """
    size = end - start + 2
    at = np.cumsum(size) - size
    flat = np.full(int(size.sum()), ENDS)
    word = np.repeat(np.arange(len(size)), size)
    inner = np.arange(len(flat)) - at[word]
    body = (inner > 0) & (inner < size[word] - 1)
    flat[body] = data[(start[word] + inner - 1)[body]]
    features, owner = [(hashes % np.uint64(BUCKETS)).astype(np.int64)], [np.arange(len(size))]
    code = flat.astype(np.uint64)
    for n in range(2, max(GRAMS) + 1):
        code = (code[:-1] << np.uint64(8)) | flat[n - 1:]
        if n in GRAMS:
            fits = np.flatnonzero(inner[:len(code)] + n <= size[word[:len(code)]])
            features.append((mix(code[fits] + np.uint64(n << 40)) % np.uint64(BUCKETS)).astype(np.int64))
            owner.append(word[fits])
    order = np.argsort(np.concatenate(owner), kind="stable")
    owner = np.concatenate(owner)[order]
    return np.concatenate(features)[order], np.searchsorted(owner, np.arange(len(size) + 1))


def _posteriors(own: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many sequences at once.

    ``own`` (sequence, word, language) are the words' scores, ``moves`` the
    transition scores. Returns the probabilities of each word's language and
    the expected number of each transition.
    """
    n, length, k = own.shape
    emit = np.exp(own - own.max(axis=2, keepdims=True))
    step = np.exp(moves - moves.max())
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0]
    for t in range(1, length):
        ahead[:, t] = (ahead[:, t - 1] @ step) * emit[:, t]
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        behind[:, t] = (emit[:, t + 1] * behind[:, t + 1]) @ step.T
        behind[:, t] /= behind[:, t].sum(axis=1, keepdims=True)
    both = ahead * behind
    both /= both.sum(axis=2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * step * (emit * behind)[:, 1:, None, :] if length > 1 else np.zeros((n, 0, k, k))
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return both, pairs.sum(axis=(0, 1))


@dataclass
class LanguageField:
    languages: list[str]
    weights: np.ndarray  # feature, language
    moves: np.ndarray  # from language, to language

    def _own_scores(self, texts: Texts, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The scores of every word; each different word is worked out once."""
        hashes, sample, which = np.unique(span_hash(texts.prefix_hash(), start, end),
                                          return_index=True, return_inverse=True)
        features, at = word_features(texts.data, start[sample], end[sample], hashes)
        return np.add.reduceat(self.weights[features], at[:-1], axis=0)[which]

    def label(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The language probabilities of every word, and the words before each text."""
        lower, start, end, first = _words(texts)
        k = len(self.languages)
        if not len(start):
            return np.zeros((0, k)), first
        own = self._own_scores(lower, start, end)
        size = np.diff(first)
        chains = -(-size // CHAIN)
        # full-length chains, and the shorter last one of each text by its length
        text = np.repeat(np.arange(len(size)), chains)
        begin = first[text] + CHAIN * (np.arange(len(text)) - np.repeat(np.cumsum(chains) - chains, chains))
        length = np.minimum(first[text + 1] - begin, CHAIN)
        made = np.empty((len(own), k))
        for n in np.unique(length):
            at = begin[length == n][:, None] + np.arange(n)
            made[at] = _posteriors(own[at], self.moves)[0]
        return made, first

    def documents(self, texts: Texts) -> dict[str, list | np.ndarray]:
        """The language with the largest mean probability over all words of each text."""
        if not self.languages:
            return {"lang_pred": ["und"] * len(texts), "score": np.zeros(len(texts))}
        words, first = self.label(texts)
        total = np.zeros((len(words) + 1, len(self.languages)))
        np.cumsum(words, axis=0, out=total[1:])
        mean = np.diff(total[first], axis=0) / np.maximum(np.diff(first), 1)[:, None]
        letters = texts.per_row(ASCII_LETTERS[texts.data]) > 0
        for row in np.flatnonzero(~letters & (np.diff(first) > 0)):
            letters[row] = any(c.isalpha() for c in texts.text(row).decode("utf-8", "replace"))
        best = mean.argmax(axis=1)
        return {"lang_pred": [self.languages[b] if ok else "und" for b, ok in zip(best, letters)],
                "score": np.where(letters, np.clip(mean.max(axis=1), 0, 1), 0.0)}


def _passages(texts: Texts, pieces: int) -> dict[str, list[list[str]]]:
    """Up to ``pieces`` passages of ``PIECE`` words, evenly spread over each whole text.

    A shorter text is one passage that says its words again until it is full.
    """
    lower, start, end, first = _words(texts)
    raw, made = lower.data.tobytes(), []
    for a, b in zip(first[:-1], first[1:]):
        starts = np.unique(np.linspace(a, max(b - PIECE, a), pieces if b - a > PIECE else 1).astype(int)) if b > a else []
        made.append([" ".join(raw[start[i]:end[i]].decode("utf-8", "replace") for i in a + (np.arange(s, s + PIECE) - a) % (b - a))
                     for s in starts])
    return {"passages": made}


def fit_language_field(docs: DataFrame, texts_each: int = 1500, pieces: int = 6, rounds: int = 4,
                       seed: int = 7) -> LanguageField:
    """Learn from the columns ``doc_id``, ``text`` and ``lang`` of ``docs``.

    At most ``texts_each`` documents of every language are used, with at most
    ``pieces`` passages of each, so training costs the same for any corpus.
    """
    known = docs.where("lang is not null and text is not null").select("text", "lang", F.xxhash64("doc_id", F.lit(seed)).alias("_draw"))
    count = known.groupBy("lang").count()
    # an even draw by hash; twice the wanted share, cut to size below
    drawn = (known.join(F.broadcast(count), "lang")
             .where(F.pmod("_draw", F.lit(1_000_003)) < 1_000_003.0 * 2 * texts_each / F.col("count")))
    rows = (saved(map_texts(drawn, ["lang", "_draw"], lambda t: _passages(t, pieces), "passages array<string>"), "passages")
            .selectExpr("*", "row_number() over (partition by lang order by _draw) as _nth").where(F.col("_nth") <= texts_each)
            .select("lang", F.explode("passages").alias("passage")).toPandas().sort_values(["lang", "passage"], ignore_index=True))
    languages = sorted(rows["lang"].unique())
    k = len(languages)
    field = LanguageField(languages, np.zeros((BUCKETS, k)), np.zeros((k, k)))
    if rows.empty:
        return field
    data = " ".join(rows["passage"]).encode()
    texts, start, end, _ = _words(Texts(np.frombuffer(data, np.uint8), np.array([0, len(data)])))
    hashes, sample, which = np.unique(span_hash(texts.prefix_hash(), start, end), return_index=True, return_inverse=True)
    features, at = word_features(texts.data, start[sample], end[sample], hashes)
    owner = np.repeat(np.arange(len(hashes)), np.diff(at))
    which = which.reshape(-1, PIECE)
    label = np.searchsorted(languages, rows["lang"].to_numpy(str))
    rng = np.random.default_rng(seed)
    # each language is drawn equally often; half of the pieces go on in the language before them
    by_language = [np.flatnonzero(label == i) for i in range(k)]
    sequences = max(len(rows) // 2, 64)
    spoken = rng.integers(k, size=(sequences, CHAIN // PIECE))
    for t in range(1, spoken.shape[1]):
        spoken[:, t] = np.where(rng.random(sequences) < 0.5, spoken[:, t - 1], spoken[:, t])
    piece = np.empty_like(spoken)
    for i in range(k):
        piece[spoken == i] = rng.choice(by_language[i], int((spoken == i).sum()))
    words, truth = which[piece].reshape(sequences, CHAIN), np.repeat(spoken, PIECE, axis=1)
    seen, seen_moves = np.full(field.weights.shape, 1e-6), np.full((k, k), 1e-6)
    for _ in range(rounds):
        for batch in np.array_split(rng.permutation(sequences), max(sequences // 400, 4)):
            used, place = np.unique(words[batch], return_inverse=True)
            inside = np.flatnonzero(np.isin(owner, used))
            mine = np.searchsorted(used, owner[inside])
            own = np.zeros((len(used), k))
            for i in range(k):
                own[:, i] = np.bincount(mine, field.weights[features[inside], i], len(used))
            place = place.reshape(len(batch), CHAIN)
            guess, moved = _posteriors(own[place], field.moves)
            error = np.eye(k)[truth[batch]] - guess
            real = np.zeros((k, k))
            np.add.at(real, (truth[batch][:, :-1], truth[batch][:, 1:]), 1)
            slope = np.empty_like(field.weights)
            for i in range(k):
                by_word = np.bincount(place.ravel(), error[:, :, i].ravel(), len(used))
                slope[:, i] = np.bincount(features[inside], by_word[mine], BUCKETS)
            seen += slope ** 2
            field.weights += 0.3 * slope / np.sqrt(seen)
            seen_moves += (real - moved) ** 2
            field.moves += 0.3 * (real - moved) / np.sqrt(seen_moves)
    return field


def document_languages(docs: DataFrame) -> DataFrame:
    """The language of every document: ``doc_id``, ``held_out``, ``lang_pred``, ``score``.

    A quarter of the documents, told by the checksum of their id, is held out
    of training, so their predictions show how well new texts are recognised.
    Texts that are null or have no letter get ``und`` with score 0; so do all
    texts if no document has a language.
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    field = fit_language_field(docs.where(~F.coalesce(held_out, F.lit(False))).select("doc_id", "text", "lang"))
    named = docs.select("doc_id", "text", held_out.alias("held_out"))
    return map_texts(named, ["doc_id", "held_out"], field.documents, "lang_pred string, score double")


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``document_languages`` for the documents table."""
    return document_languages(read_table(spark, tables_dir, "documents"))
