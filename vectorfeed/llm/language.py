"""Language of texts by a linear-chain conditional random field over their words.

Each word is described by its character trigrams (with the word's ends), its
first and last three characters and its entry in a lexicon of telling words.
Learnt transitions tie neighbouring words together, and the forward-backward
algorithm gives every word's chance of each language, also where a text
switches between languages.  A text's language is the one with the largest
mean chance over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorfeed.llm.words import Words, blocks, mix, split_words
from vectorfeed.session import ship_package

UNDETERMINED = "und"
BUCKETS = 1 << 14
# Words in a stretch that is handled step by step; longer texts are stretches joined exactly.
STRETCH = 64
LEXICON_WORDS = 3000


@dataclass
class Field:
    """Languages, feature weights (bucket by language), lexicon hashes and weights, transition weights."""

    languages: list[str]
    weights: np.ndarray
    lexicon: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets in word order, and where each word's features begin.

    The trigrams of a word run from its first character with the space before
    to its last with the space after; the two affixes follow them.
    """
    data = np.concatenate([[32], words.data, [32, 32]]).astype(np.uint64)
    size = words.end - words.start
    first = np.concatenate([[0], np.cumsum(size + 2)[:-1]]).astype(np.int64)
    out = np.empty(int((size + 2).sum()), np.int64)
    word = np.repeat(np.arange(len(size)), size)
    within = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)
    at = words.start[word] + within
    before = np.where(within == 0, 32, data[at]).astype(np.uint64)
    after = np.where(within == size[word] - 1, 32, data[at + 2]).astype(np.uint64)
    code = before << np.uint64(16) | data[at + 1] << np.uint64(8) | after
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    out[first[word] + within] = mix(code) >> shift
    pick = lambda offset: data[offset + 1]
    head = [np.where(size > i, pick(words.start + np.minimum(i, size - 1)), 0).astype(np.uint64) for i in range(3)]
    tail = [np.where(size > i, pick(words.end - 1 - np.minimum(i, size - 1)), 0).astype(np.uint64) for i in range(3)]
    for place, side, parts in ((size, 1, head), (size + 1, 2, tail)):
        code = np.uint64(side << 24) | parts[0] << np.uint64(16) | parts[1] << np.uint64(8) | parts[2]
        out[first + place] = mix(code) >> shift
    return out, first


def _lexicon_place(lexicon: np.ndarray, words: Words) -> np.ndarray:
    """Each word's place in the lexicon, or the last place, which weighs nothing."""
    at = np.searchsorted(lexicon, words.hash)
    return np.where(lexicon[np.minimum(at, len(lexicon) - 1)] == words.hash, at, len(lexicon)) if len(lexicon) else np.zeros(len(at), int)


def _messages(emission: np.ndarray, live: np.ndarray, step: np.ndarray, previous: np.ndarray) -> np.ndarray:
    """Forward messages of stretches (stretch, word, language), each up to a factor.

    ``previous`` is 1 where a stretch continues the one before it, else -1.
    Dead places pass a message on unchanged.  Messages are rescaled every few
    words, as an emission is at least ``exp(-30)``.
    """
    n, length, k = emission.shape
    whole, opening = live.all(0), live.argmax(1)
    head = previous < 0
    at_start = [np.flatnonzero(head & (opening == t)) for t in range(length)]
    begin = np.full((n, k), 1 / k)
    if not head.all():
        depth = np.arange(n) - np.maximum.accumulate(np.where(head, np.arange(n), 0))
        carry = np.broadcast_to(np.eye(k), (n, k, k)).copy()
        for t in range(length):
            moved = (carry.reshape(-1, k) @ step).reshape(n, k, k)
            if len(at_start[t]):
                moved[at_start[t]] = carry[at_start[t]]
            moved *= emission[:, t, None, :]
            carry = moved if whole[t] else np.where(live[:, t, None, None], moved, carry)
            if t % 8 == 7:
                carry /= carry.max((1, 2), keepdims=True)
        for d in range(1, depth.max() + 1):
            now = np.flatnonzero(depth == d)
            into = np.einsum("nk,nkl->nl", begin[now - 1], carry[now - 1])
            begin[now] = into / into.sum(1, keepdims=True)
    out = np.empty_like(emission)
    for t in range(length):
        moved = begin @ step
        if len(at_start[t]):
            moved[at_start[t]] = begin[at_start[t]]
        moved *= emission[:, t]
        begin = moved if whole[t] else np.where(live[:, t, None], moved, begin)
        if t % 8 == 7:
            begin = begin / begin.max(1, keepdims=True)
        out[:, t] = begin
    return out


def _marginals(emission: np.ndarray, live: np.ndarray, step: np.ndarray, previous: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chance of each language at each place, and the forward and backward messages."""
    forward = _messages(emission, live, step, previous)
    back = np.concatenate([previous[1:], [-1]])
    turned = np.where(back >= 0, 1, -1)[::-1]
    backward = _messages(emission[::-1, ::-1], live[::-1, ::-1], step.T, turned)[::-1, ::-1]
    both = forward * backward / emission
    return both / both.sum(2, keepdims=True), forward, backward


def _emissions(model: Field, words: Words) -> np.ndarray:
    features, first = _features(words)
    score = np.add.reduceat(model.weights[features], first, axis=0) + model.lexicon_weights[_lexicon_place(model.lexicon, words)]
    score -= score.max(1, keepdims=True)
    return np.exp(np.maximum(score, -30))


def word_chances(model: Field, words: Words) -> np.ndarray:
    """Every word's chance of each language, given its whole text."""
    k = len(model.languages)
    if not len(words.hash):
        return np.empty((0, k))
    counts = words.counts()
    counts = counts[counts > 0]
    stretches = -(-counts // STRETCH)
    begin = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(counts)), stretches)
    number = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    start = begin[text] + number * STRETCH
    place = start[:, None] + np.arange(STRETCH)
    live = place < (begin + counts)[text][:, None]
    place = np.minimum(place, len(words.hash) - 1)
    emission = np.where(live[:, :, None], _emissions(model, words)[place], 1.0)
    chance, _, _ = _marginals(emission, live, np.exp(model.transitions), np.where(number > 0, 1, -1))
    return chance[live]


def _lower_words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts))


def fit_field(rows: list, max_words: int = 100_000, steps: int = 40) -> Field:
    """Fit the field to (language, text) rows, on at most ``max_words`` words.

    Training sequences are spliced from runs of words of different texts, so
    that the transitions meet switches; a word's label is its text's language.
    """
    rows = [(label, text) for label, text in rows if text and not text.isspace()]
    languages = sorted({label for label, _ in rows})
    k = max(1, len(languages))
    if not rows:
        return Field([], np.zeros((BUCKETS, k)), np.empty(0, np.uint64), np.zeros((1, k)), np.zeros((k, k)))
    words = _lower_words(pa.array([text for _, text in rows]))
    label = np.array([languages.index(x) for x, _ in rows])[words.doc]

    seen = np.unique(np.stack([words.hash, words.doc.astype(np.uint64)]), axis=1)
    of = np.array([languages.index(x) for x, _ in rows])[seen[1].astype(int)]
    hashes, inverse = np.unique(seen[0], return_inverse=True)
    counts = np.stack([np.bincount(inverse[of == c], minlength=len(hashes)) for c in range(k)], 1)
    telling = np.where(counts.sum(1) >= 3, counts.max(1) / counts.sum(1) * np.log1p(counts.sum(1)), 0)
    chosen = np.argsort(-telling, kind="stable")[:LEXICON_WORDS]
    lexicon = np.sort(hashes[chosen[telling[chosen] > 0]])

    rng = np.random.default_rng(3)
    runs = [np.arange(a, min(a + int(n), b)) for a, b, n in _run_bounds(words, rng)]
    order = np.concatenate([runs[i] for i in rng.permutation(len(runs))])
    order = order[: min(len(order), max_words)]
    pad = -len(order) % STRETCH
    live = np.concatenate([np.ones(len(order), bool), np.zeros(pad, bool)]).reshape(-1, STRETCH)
    place = np.concatenate([order, np.repeat(order[-1:], pad)]).reshape(-1, STRETCH)

    features, first = _features(words)
    size = np.diff(np.append(first, len(features)))[order]
    flat = np.repeat(first[order] - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))
    used, owner = features[flat], np.repeat(np.arange(len(order)), size)
    entry = _lexicon_place(lexicon, words)
    model = Field(languages, np.zeros((BUCKETS, k)), lexicon, np.zeros((len(lexicon) + 1, k)), np.eye(k) * 2.0)
    parameters = [model.weights, model.lexicon_weights, model.transitions]
    squares = [np.full_like(p, 1e-6) for p in parameters]
    truth = np.eye(k)[label[order]]
    pair = live[:, 1:] & live[:, :-1]
    true_pairs = np.zeros((k, k))
    np.add.at(true_pairs, (label[place[:, :-1]][pair], label[place[:, 1:]][pair]), 1)
    alone = np.full(len(live), -1)
    starts = np.cumsum(size) - size
    for _ in range(steps):
        score = np.add.reduceat(model.weights[used], starts, axis=0) + model.lexicon_weights[entry[order]]
        score -= score.max(1, keepdims=True)
        emission = np.ones((live.size, k))
        emission[: len(order)] = np.exp(np.maximum(score, -30))
        emission = emission.reshape(*live.shape, k)
        step = np.exp(model.transitions)
        chance, forward, backward = _marginals(emission, live, step, alone)
        moved = forward[:, :-1, :, None] * step * backward[:, 1:, None, :]
        moved = moved / moved.sum((2, 3), keepdims=True) * pair[:, :, None, None]
        error = truth - chance[live]
        by_feature = np.stack([np.bincount(used, error[owner, c], BUCKETS) for c in range(k)], 1)
        by_entry = np.stack([np.bincount(entry[order], error[:, c], len(lexicon) + 1) for c in range(k)], 1)
        by_entry[-1] = 0
        for p, s, slope in zip(parameters, squares, (by_feature, by_entry, true_pairs - moved.sum((0, 1)))):
            slope = slope / len(order) - 1e-6 * p
            s += slope**2
            p += 0.3 * slope / np.sqrt(s)
    return model


def _run_bounds(words: Words, rng: np.random.Generator) -> Iterator[tuple[int, int, int]]:
    """Runs of 5 to 40 words that cover every text: first word, end of the text, length."""
    counts = words.counts()
    for begin, count in zip(np.cumsum(counts) - counts, counts):
        at = begin
        while at < begin + count:
            size = rng.integers(5, 41)
            yield at, begin + count, size
            at += size


def identify_language(docs: DataFrame, model: Field, text: str = "text", returned: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, and keep the ``returned`` columns (all by default).

    The score is the mean chance of the predicted language over the words
    that may hold letters.  A null text, one without a letter, and every text
    when the model knows no language, is ``und`` with score 0.  Columns named
    like the two new ones are replaced.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in (returned or docs.columns) if c not in ("lang_pred", "score")]
    source = docs.select(F.col(text).alias("text to read"), *kept)
    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text to read"):
                yield pa.RecordBatch.from_arrays([*block.columns[1:], *predict_texts(model, block.column(0))], schema.names)

    return source.mapInArrow(predict, schema)


def predict_texts(model: Field, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Language and score of each text of an Arrow column."""
    n, k = len(texts), len(model.languages)
    lowered = pc.utf8_lower(texts)
    words = split_words(lowered)
    if not k or not len(words.hash):
        return pa.array([UNDETERMINED] * n, pa.string()), pa.array(np.zeros(n))
    letter = (words.data >= 97) & (words.data <= 122) | (words.data >= 0xC2)
    weight = np.logical_or.reduceat(letter, words.start).astype(float)
    total = np.bincount(words.doc, weight, n)
    chance = word_chances(model, words)
    mean = np.stack([np.bincount(words.doc, chance[:, c] * weight, n) for c in range(k)], 1) / np.maximum(total, 1)[:, None]
    best = mean.argmax(1)
    ascii_letter = np.bincount(words.doc, np.logical_or.reduceat((words.data >= 97) & (words.data <= 122), words.start), n) > 0
    known = [bool(ascii_letter[i] or total[i] and any(map(str.isalpha, lowered[i].as_py() or ""))) for i in range(n)]
    names = [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, known)]
    return pa.array(names, pa.string()), pa.array(np.where(known, np.minimum(mean.max(1), 1.0), 0.0))
