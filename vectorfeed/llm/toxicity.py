"""Toxicity of texts: a weighted lexicon matched by an Aho-Corasick automaton.

Letters are folded one by one before matching: case, accents-free lookalikes
of other scripts, and digits or signs that stand for letters.  A match counts
only between characters that are no letters or digits in the text itself.
Phrases in which a term is harmless cancel the term's matches inside them.
The summed weights, also taken relative to the text's length, give the score
through a logistic curve.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vectorfeed.session import ship_package

# Characters that look like, or are typed for, a Latin letter.
LOOKALIKES = {
    "a": "@4αаɑ", "b": "8в", "c": "сϲ", "e": "3еε", "g": "9ɡ", "h": "һн", "i": "1!іιı", "j": "ј", "k": "κк",
    "l": "ӏ", "m": "м", "n": "п", "o": "0οоσ", "p": "ρр", "s": "5$ѕ", "t": "7τт", "u": "υ", "v": "ν", "w": "ω", "x": "хχ", "y": "уγ",
}


def _folding() -> np.ndarray:
    table = np.arange(0x110000, dtype=np.uint32)
    for code in range(0x3000):
        low = chr(code).lower()
        if len(low) == 1:
            table[code] = ord(low)
    for letter, others in LOOKALIKES.items():
        for other in others:
            for form in {other, other.upper()}:
                if len(form) == 1:
                    table[ord(form)] = ord(letter)
    return table


_FOLD: list[np.ndarray] = []


def fold(text: str) -> str:
    """``text`` with every character folded to the letter it stands for; the length stays."""
    if not _FOLD:
        _FOLD.append(_folding())
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _FOLD[0][codes].tobytes().decode("utf-32-le", "surrogatepass")


@dataclass
class Lexicon:
    """Folded terms with weights, folded harmless phrases, and the logistic curve's coefficients."""

    weights: dict[str, float] = field(default_factory=dict)
    harmless: tuple[str, ...] = ()
    curve: tuple[float, float, float] = (-3.0, 1.0, 1.0)

    def automaton(self):
        """The automaton over terms and harmless phrases, or None when there is no term."""
        import ahocorasick

        if not self.weights:
            return None
        out = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            out.add_word(term, (len(term), weight))
        for phrase in self.harmless:
            out.add_word(phrase, (len(phrase), None))
        out.make_automaton()
        return out


def lexicon_weight(text: str, automaton) -> float:
    """Summed weight of the terms in ``text`` outside harmless phrases."""
    if automaton is None or not text:
        return 0.0
    terms, safe = [], []
    for last, (size, weight) in automaton.iter(fold(text)):
        start, end = last - size + 1, last + 1
        if (start and text[start - 1].isalnum()) or text[end : end + 1].isalnum():
            continue
        (safe if weight is None else terms).append((start, end, weight))
    reach, at, total = 0, 0, 0.0
    safe.sort()
    for start, end, weight in sorted(terms):
        while at < len(safe) and safe[at][0] <= start:
            reach = max(reach, safe[at][1])
            at += 1
        if end > reach:
            total += weight
    return total


def _features(weight: float, n_words: int) -> tuple[float, float]:
    """Evidence as such, and per hundred words."""
    return math.log1p(weight), math.log1p(100 * weight / max(n_words, 1))


def _chance(curve: tuple, weight: float, n_words: int) -> float:
    x, y = _features(weight, n_words)
    return 1 / (1 + math.exp(-(curve[0] + curve[1] * x + curve[2] * y)))


def fit_lexicon(rows: list, min_texts: int = 5, min_odds: float = 8.0, max_terms: int = 5000) -> Lexicon:
    """Learn terms, weights, harmless phrases and the curve from (label 0 or 1, text) rows.

    A term has at least ``min_texts`` toxic texts and ``min_odds`` times the
    odds of a clean text; its weight is the logarithm of the odds ratio.
    Texts whose smallest hash of a word pair agrees are most likely copies and
    count once.  A phrase of a term and one neighbour is harmless when three clean
    texts and no toxic one have it.
    """
    seen, texts = set(), []
    for label, text in rows:
        # A sign behind a word is punctuation, not a letter of the word.
        words = re.findall(r"[^\W_]+", fold(re.sub(r"(?<=[^\W_])[^\w\s]+(?!\S)", " ", text)))
        copy = (label, min(map(_text_hash, map(" ".join, zip(words, words[1:]))), default=" ".join(words)))
        if words and copy not in seen:
            seen.add(copy)
            texts.append((int(label), text, words))
    n = Counter(label for label, _, _ in texts)
    if not n[0] or not n[1]:
        return Lexicon()
    found = defaultdict(Counter)
    for label, _, words in texts:
        found[label].update(set(words))
    odds = {}
    for word, hits in found[1].items():
        if hits >= min_texts and len(word) > 2:
            clean = found[0][word]
            ratio = (hits + 0.5) / (n[1] - hits + 0.5) * (n[0] - clean + 0.5) / (clean + 0.5)
            if ratio >= min_odds:
                odds[word] = math.log(ratio)
    weights = dict(sorted(odds.items(), key=lambda x: (-x[1], x[0]))[:max_terms])
    pairs = defaultdict(Counter)
    for label, _, words in texts:
        near = {f"{a} {b}" for a, b in zip(words, words[1:]) if a in weights or b in weights}
        pairs[label].update(near)
    harmless = tuple(sorted(p for p, hits in pairs[0].items() if hits >= 3 and not pairs[1][p]))
    lexicon = Lexicon(weights, harmless)
    automaton = lexicon.automaton()
    x = np.array([(1.0, *_features(lexicon_weight(text, automaton), len(text.split()))) for _, text, _ in texts])
    y = np.array([label for label, _, _ in texts], float)
    beta = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (p - y) + 0.1 * beta
        beta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    lexicon.curve = tuple(float(b) for b in beta)
    return lexicon


def _text_hash(words: str) -> int:
    return zlib.crc32(words.encode("utf-8", "surrogatepass")) * 2654435761 % (1 << 32)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every row; a null or empty text scores as one without terms.

    Repeated rows are scored each; columns other than ``key`` and ``text`` are ignored.
    """
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            scores = []
            for value in batch.column(1):
                words = value.as_py() or ""
                weight = lexicon_weight(words, automaton)
                scores.append(_chance(lexicon.curve, weight, len(words.split()) if weight else 0))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(score, f"key {kind}, score double").withColumnRenamed("key", key)
