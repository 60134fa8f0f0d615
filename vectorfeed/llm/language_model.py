"""Texts scored by a word-pair model kept in Elias-Fano coded tries.

The probability of a word after another is interpolated from how often the
pair and the word occur in the training texts, so that the chances of all words
after any other word add up to 1.  The corpus is dealt into shards by word
pair.  Each shard builds a trie of its words and, under every
word, of the words seen before it: rising numbers in Elias-Fano levels with
8-bit codes of the smoothed probabilities, in memory-mapped files that live
as long as the shard's task.  All texts' pairs of that shard are looked up in
it, and the sums per text come together at the end, so no task ever needs the
whole model.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorfeed.llm.elias_fano import SortedNumbers
from vectorfeed.llm.words import Words, blocks, mix, split_words
from vectorfeed.session import ship_package, work_dir

BEGIN, END = np.uint64(0x1F123BB5159A55E5), np.uint64(0x8B51F9DD3C6E5E5B)
# The commonest words, whose counts every task knows; pairs with them are dealt one by one.
COMMON_WORDS = 1 << 18
_PAIR_KINDS = (np.uint64, np.uint32, np.uint32, bool, np.uint8)
PAIR_SHARE = 0.6
CHUNK_BYTES = 4 << 20
# Words that a shard takes: fewer take less memory, but every shard repeats the texts' numbers.
WORDS_PER_SHARD = 5_000_000
# Keys that wait at least until they are summed with those before.
WAITING_KEYS = 1 << 19


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, token and token before, for every word and the end of every text."""
    counts = words.counts()
    ends = np.cumsum(counts + 1) - 1
    token = np.full(len(words.hash) + words.n_docs, END)
    is_word = np.ones(len(token), bool)
    is_word[ends] = False
    token[is_word] = words.hash
    before = np.concatenate([[BEGIN], token[:-1]])
    before[ends[:-1] + 1] = BEGIN
    return np.repeat(np.arange(words.n_docs), counts + 1), token, before


def _word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` in the texts marked ``train``, summed within tasks first.

    The row without a word counts the words of all texts, marked or not.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, n, total = np.empty(0, np.uint64), np.empty(0, np.int64), 0
        for batch in batches:
            for block in blocks(batch):
                text, token, _ = _tokens(split_words(block.column("text"), lower=True))
                total += len(token)
                token = token[np.asarray(block.column("train"))[text]]
                more, times = np.unique(token, return_counts=True)
                word, place = np.unique(np.concatenate([word, more]), return_inverse=True)
                n = np.bincount(place, np.concatenate([n, times]), len(word)).astype(np.int64)
                if len(word) > 1 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])
                    word, n = word[:0], n[:0]
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.array([total])], ["word", "n"])

    return docs.select("text", "train").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class _Common:
    """Counts of the commonest words, and of the words seen before others, known by half of their hash."""

    def __init__(self, word: np.ndarray, n: np.ndarray, total: int, types: int, texts: int):
        order = np.argsort(word)
        self.word, self.n, self.total, self.types = word[order], n[order], total, types
        self.contexts = _Contexts(np.append(self.word, BEGIN), np.append(self.n, texts))

    def has(self, word: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.word, word), len(self.word) - 1)
        return self.word[at] == word if len(self.word) else np.zeros(len(word), bool)

    def count(self, word: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.word, word), len(self.word) - 1)
        return np.where(self.has(word), self.n[at], otherwise) if len(self.word) else otherwise


class _Contexts:
    """How often words occur in training, looked up by the upper half of their hash; words that share it count together."""

    def __init__(self, word: np.ndarray, n: np.ndarray):
        self.short, place = np.unique(_short(word), return_inverse=True)
        self.n = np.bincount(place, n, len(self.short))

    def count(self, short: np.ndarray) -> np.ndarray:
        if not len(self.short):
            return np.zeros(len(short))
        at = np.minimum(np.searchsorted(self.short, short), len(self.short) - 1)
        return np.where(self.short[at] == short, self.n[at], 0.0)


def _short(word: np.ndarray) -> np.ndarray:
    return (word >> np.uint64(32)).astype(np.uint32)


def _shard_of(token: np.ndarray, before: np.ndarray, common: _Common, shards: int) -> np.ndarray:
    """The shard of each pair: that of its word, or of the pair if the word is common."""
    pair = mix(token ^ mix(_short(before).astype(np.uint64) + np.uint64(1)))
    return (np.where(common.has(token), pair, mix(token)) % np.uint64(shards)).astype(np.int64)


def _rare_contexts(docs: DataFrame, counts: DataFrame, shared: Broadcast, shards: int) -> DataFrame:
    """``shard, word, n``: the training count of every word that a shard's pairs follow, other than the common ones."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        for batch in batches:
            for chunk in blocks(batch, size=CHUNK_BYTES):
                _, token, before = _tokens(split_words(chunk.column("text"), lower=True))
                rare = ~common.has(before) & (before != BEGIN)
                token, before = token[rare], before[rare]
                asked = np.unique(np.stack([_shard_of(token, before, common, shards).astype(np.uint64), before]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(asked[0].astype(np.int32)), pa.array(asked[1].view(np.int64))], ["shard", "word"])

    return docs.select("text").mapInArrow(ask, "shard int, word long").distinct().join(counts, "word").select("shard", "word", "n")


def _dealt_pairs(batch: pa.RecordBatch, common: _Common, shards: int, name: int) -> Iterator[dict]:
    """One row per shard with the chunk's pairs in their order: words, words before, text numbers and repeats.

    The keys of the chunk's texts travel with the first row only.  Of the
    rising text numbers, the steps are kept: mostly ones, they compress well.
    """
    keys = batch.column("key")
    text, token, before = _tokens(split_words(batch.column("text"), lower=True))
    short = _short(before)
    shard = _shard_of(token, before, common, shards)
    order = np.lexsort((text, short, token, shard))
    text, token, short, shard = text[order], token[order], short[order], shard[order]
    new = np.concatenate([[True], (np.diff(text) != 0) | (token[1:] != token[:-1]) | (short[1:] != short[:-1])])
    first = np.flatnonzero(new)
    times = np.diff(np.append(first, len(new)))
    cut = np.searchsorted(shard[first], np.arange(shards + 1))
    for at in range(shards):
        rows = first[cut[at] : cut[at + 1]]
        if len(rows):
            texts, place = np.unique(text[rows], return_inverse=True)
            yield {
                "shard": at,
                "chunk": name,
                "keys": keys,
                "train": np.asarray(batch.column("train"))[texts].tobytes(),
                "number": np.diff(texts, prepend=0).astype(np.int32).tobytes(),
                "text": place.astype(np.uint32 if len(texts) > 65535 else np.uint16).tobytes(),
                "word": token[rows].tobytes(),
                "before": short[rows].tobytes(),
                "times": times[cut[at] : cut[at + 1]].astype(np.uint32).tobytes(),
            }
            keys = keys[:0]


def _runs(word: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal pairs begins, and the run that each pair is in; pairs in order have one run each."""
    new = np.ones(len(word), bool)
    new[1:] = (word[1:] != word[:-1]) | (before[1:] != before[:-1])
    return np.flatnonzero(new), np.cumsum(new) - 1


def _sum_by_key(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all parts (keys, numbers) in their order, and the sum of each one's numbers.

    Parts are summed as soon as they are as long as the result so far, so
    memory follows the distinct keys.
    """
    held, waiting = [(np.empty(0, np.uint64), np.empty(0, np.int64))], 0

    def summed() -> tuple[np.ndarray, np.ndarray]:
        keys, numbers = (np.concatenate(lines) for lines in zip(*held))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        return keys[first], np.add.reduceat(numbers[order], first) if len(first) else numbers

    for keys, numbers in parts:
        held.append((keys, numbers.astype(np.int64)))
        waiting += len(keys)
        if waiting > max(WAITING_KEYS, len(held[0][0])):
            held, waiting = [summed()], 0
    return summed()


class PairTrie:
    """Words of a shard and the words seen before each, with coded probabilities, in mapped files."""

    def __init__(self, folder: str, learnt: Callable[[], Iterator[tuple]], common: _Common, rare: _Contexts):
        """``learnt`` gives the shard's training pairs in parts (words, words before, repeats); it is called twice.

        ``rare`` counts the words before them that aren't common.
        """
        self.words, own = _sum_by_key((word, times) for word, _, times in learnt())
        self.count = common.count(self.words, own)
        self.common, self.rare = common, rare
        place = lambda word: np.searchsorted(self.words, word).astype(np.uint64) << np.uint64(32)
        under, seen = _sum_by_key((place(word) | before, times) for word, before, times in learnt())
        left = (under & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        alone = (1 - PAIR_SHARE) * self._alone(self.count)[(under >> np.uint64(32)).astype(np.int64)]
        chance = np.log10(PAIR_SHARE * seen / self._context(left) + alone)
        self.low, self.step = (chance.min(), max(np.ptp(chance), 1e-9) / 255) if len(chance) else (0.0, 1.0)
        first = SortedNumbers.of(self.words, 1 << 64)
        second = SortedNumbers.of(under, max(1, len(self.words)) << 32)
        levels = {"codes": np.round((chance - self.low) / self.step).astype(np.uint8)}
        levels |= {f"1{k}": v for k, v in first.arrays.items()} | {f"2{k}": v for k, v in second.arrays.items()}
        for name, level in levels.items():
            np.save(os.path.join(folder, name), level)
            levels[name] = np.load(os.path.join(folder, f"{name}.npy"), mmap_mode="r" if level.size else None)
        self.codes = levels["codes"]
        self.first = SortedNumbers({k: levels[f"1{k}"] for k in first.arrays}, first.shift)
        self.second = SortedNumbers({k: levels[f"2{k}"] for k in second.arrays}, second.shift)

    def _alone(self, count: np.ndarray) -> np.ndarray:
        """The probability of words with these counts, whatever comes before."""
        return (count + 1) / (self.common.total + self.common.types + 1)

    def _context(self, before: np.ndarray) -> np.ndarray:
        """How often the words before others occur in training."""
        return self.common.contexts.count(before) + self.rare.count(before)

    def look_up(self, word: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Training count of each word, and log10 of its probability after ``before``."""
        # Pairs come in order, so equal words lie side by side.
        first, place = _runs(word, word)
        at = self.first.find(word[first])
        own = np.where(at >= 0, self.count[np.maximum(at, 0)], 0.0) if len(self.count) else np.zeros(len(at))
        count, at = self.common.count(word[first], own)[place], at[place]
        chance = np.log10(self._alone(count) * np.where(self._context(before) > 0, 1 - PAIR_SHARE, 1.0))
        known = at >= 0
        found = self.second.find(at[known].astype(np.uint64) << np.uint64(32) | before[known])
        rows = np.flatnonzero(known)[found >= 0]
        chance[rows] = self.low + self.step * self.codes[found[found >= 0]]
        return count, chance


def score_texts(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model of the texts where ``train`` holds.

    Returns ``key``, ``train``, ``n_tokens`` (words and one end), ``n_known``
    (those seen in training), ``train_tokens``, ``base_score`` (log10 by
    add-one smoothed word counts) and ``score`` (log10 by the word-pair model).
    A to Z are lower-cased.  A null text is an empty one; repeated rows are
    scored each, and train each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[key].dataType.simpleString()
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    path = f"{work_dir(spark, 'language-model')}/words"
    _word_counts(source).write.parquet(path)
    counts = spark.read.parquet(path).where("word is not null")
    words = spark.read.parquet(path).where("word is null").agg(F.sum("n")).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, math.ceil(words / WORDS_PER_SHARD))
    is_end = F.col("word") == int(END.view(np.int64))
    sums = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count("*").alias("types"), F.coalesce(F.max(F.when(is_end, F.col("n"))), F.lit(0)).alias("texts")
    ).first()
    top = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toPandas()
    common = _Common(top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64), sums.total, sums.types, sums.texts)
    shared = spark.sparkContext.broadcast(common)

    parts = ["number", "train", "text", "word", "before", "times"]
    dealt = pa.schema(
        [("shard", pa.int32()), ("chunk", pa.int64()), ("keys", pa.list_(_arrow_type(source)))] + [(p, pa.binary()) for p in parts]
    )

    summed = pa.schema([("chunk", pa.int64()), dealt.field("keys")] + [(p, pa.binary()) for p in ("number", "train", "sums")])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 32
        for batch in batches:
            for chunk in blocks(batch, size=CHUNK_BYTES):
                for row in _dealt_pairs(chunk, shared.value, shards, name):
                    yield pa.RecordBatch.from_pylist([row | {"keys": row["keys"].to_pylist()}], schema=dealt)
                name += 1

    def score(table: pa.Table, asked: pa.Table) -> pa.Table:
        if not table.num_rows:
            return summed.empty_table()
        rare = _Contexts(asked.column("word").to_numpy().view(np.uint64), asked.column("n").to_numpy())
        columns = [table.column(name) for name in ("word", "before", "times", "train", "text")]

        def pairs() -> Iterator[tuple]:
            """Words, words before, repeats, marks of the texts and each pair's text, chunk by chunk."""
            for values in zip(*columns):
                word, before, times, marks, text = (np.frombuffer(v.as_buffer(), k) for v, k in zip(values, _PAIR_KINDS))
                yield word, before, times, marks, text.view(np.uint32 if len(marks) > 65535 else np.uint16)

        def learnt() -> Iterator[tuple]:
            for word, before, times, marks, text in pairs():
                learn = marks[text]
                word, before, times = word[learn], before[learn], times[learn].astype(np.int64)
                first, _ = _runs(word, before)
                yield word[first], before[first], np.add.reduceat(times, first) if len(first) else times

        parts = []
        with tempfile.TemporaryDirectory() as folder:
            trie = PairTrie(folder, learnt, shared.value, rare)
            for word, before, times, marks, text in pairs():
                first, place = _runs(word, before)
                count, chance = trie.look_up(word[first], before[first])
                values = (np.ones(len(count)), count > 0, np.log10(count + 1), chance)
                totals = np.array([np.bincount(text, line[place] * times, len(marks)) for line in values])
                parts.append(totals[:2].round().astype(np.uint32).tobytes() + totals[2:].tobytes())
            del trie
        return table.select(["chunk", "keys", "number", "train"]).append_column("sums", pa.array(parts, pa.binary()))

    def add(table: pa.Table) -> pa.Table:
        """Sums of a chunk's texts over all shards."""
        numbers = np.concatenate([np.cumsum(np.frombuffer(x.as_buffer(), np.int32)) for x in table.column("number")])
        marks = np.concatenate([np.frombuffer(x.as_buffer(), bool) for x in table.column("train")])
        sums = np.concatenate([_unpacked(x.as_buffer().to_pybytes()) for x in table.column("sums")], axis=1)
        text, first, place = np.unique(numbers, return_index=True, return_inverse=True)
        keys = pa.concat_arrays([chunk.flatten() for chunk in table.column("keys").chunks]).take(pa.array(text))
        tokens, known, logs, score = (np.bincount(place, line) for line in sums)
        columns = [keys, marks[first], tokens.round().astype(np.int64), known.round().astype(np.int64), logs, score]
        return pa.table(columns, names=["key", "train", "n_tokens", "n_known", "logs", "score"])

    layout = f"shard int, chunk long, keys array<{kind}>, " + ", ".join(f"{p} binary" for p in parts)
    partial = f"chunk long, keys array<{kind}>, number binary, train binary, sums binary"
    rare_contexts = _rare_contexts(source, counts, shared, shards)
    scored = source.mapInArrow(deal, layout).groupBy("shard").cogroup(rare_contexts.groupBy("shard")).applyInArrow(score, partial)
    result = f"key {kind}, train boolean, n_tokens long, n_known long, logs double, score double"
    whole = scored.groupBy("chunk").applyInArrow(add, result)
    base = F.col("logs") - F.col("n_tokens") * F.lit(float(np.log10(common.total + common.types + 1)))
    return whole.select(
        F.col("key").alias(key), "train", "n_tokens", "n_known", F.lit(common.total).cast("long").alias("train_tokens"), base.alias("base_score"), "score"
    )


def _unpacked(sums: bytes) -> np.ndarray:
    """Two lines of counts in 4 bytes each and two of logarithms in 8, one column per text."""
    n = len(sums) // 24
    return np.concatenate([np.frombuffer(sums, np.uint32, 2 * n).reshape(2, n), np.frombuffer(sums, float, 2 * n, 8 * n).reshape(2, n)])


def _arrow_type(source: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(source.schema["key"].dataType)
