"""Removal of word windows that an earlier document already has.

Each window of consecutive words is represented by one short phrase in it,
the one with the smallest hash, which is the same wherever the window occurs.
Phrases chosen in several documents are confirmed as recurring.  Documents
are dealt to shards; every shard compiles an Aho-Corasick automaton of the
recurring phrases that its documents may hold and streams them through it.
The windows around the phrases found are then traced to the first document
that has them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorfeed.llm.packing import SHARDS_PER_SPLIT, pack, starts, unpack
from vectorfeed.llm.words import Words, blocks, mix, split_words
from vectorfeed.operators.rows import BROADCAST_MAX_BYTES
from vectorfeed.session import ship_package, work_dir

PHRASE_WORDS = 5
# Words become letters of so many bits, so that a phrase fits one number.
LETTER_BITS = 12
# Letters begin behind the control characters; a last one parts documents.
FIRST_LETTER = 0x100
CHUNK_BYTES = 4 << 20


def _letters(words: Words) -> np.ndarray:
    return words.hash >> np.uint64(64 - LETTER_BITS)


def _phrases(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window's first word, and the phrase that represents it with its place."""
    first, _ = words.runs(size)
    letters = _letters(words)
    n = max(0, len(letters) - PHRASE_WORDS + 1)
    phrase = np.zeros(n, np.uint64)
    for at in range(PHRASE_WORDS if n else 0):
        phrase = phrase << np.uint64(LETTER_BITS) | letters[at : at + n]
    if not len(first):
        return first, np.empty(0, np.uint64), first
    rank = mix(phrase)
    best, place = rank[first], first.copy()
    for at in range(1, size - PHRASE_WORDS + 1):
        other = rank[first + at]
        less = other < best
        best = np.where(less, other, best)
        place = np.where(less, first + at, place)
    return first, phrase[place], place


def _automaton(phrases: np.ndarray):
    """The automaton of phrases, each a string of one letter per word."""
    import ahocorasick

    shifts = np.arange(PHRASE_WORDS - 1, -1, -1, dtype=np.uint64) * np.uint64(LETTER_BITS)
    codes = (phrases[:, None] >> shifts & np.uint64((1 << LETTER_BITS) - 1)).astype(np.uint32) + np.uint32(FIRST_LETTER)
    text = codes.tobytes().decode("utf-32-le")
    out = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for at in range(0, len(text), PHRASE_WORDS):
        out.add_word(text[at : at + PHRASE_WORDS])
    out.make_automaton()
    return out


def _found(automaton, words: Words) -> np.ndarray:
    """Whether a recurring phrase begins at each word."""
    letters = _letters(words).astype(np.uint32) + np.uint32(FIRST_LETTER)
    out = np.zeros(len(letters), bool)
    ends = np.fromiter((end for end, _ in automaton.iter(letters.tobytes().decode("utf-32-le"))), np.int64)
    out[ends - PHRASE_WORDS + 1] = True
    return out


def remove_repeated_passages(docs: DataFrame, size: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_removed``, ``kept`` (text) and ``kept_sha256`` of every row.

    Removed are the words of every window of ``size`` words that also starts
    in a document with a smaller key, judged on the texts as they came in.
    The words that stay are joined by one space.  A null text has no words;
    rows that share a key are never removed for one another.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    shards = max(spark.sparkContext.defaultParallelism, SHARDS_PER_SPLIT * source.rdd.getNumPartitions())
    source = source.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int"))
    dealt = pa.schema([("shard", pa.int32())] + [(c, pa.binary()) for c in ("value", "block")])
    layout = "shard int, value binary, block binary"

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The phrases of each document once, with the document's block."""
        for batch in batches:
            for chunk in blocks(batch, size=CHUNK_BYTES):
                parts = []
                for block in blocks(chunk):
                    words = split_words(block.column("text"))
                    first, phrase, _ = _phrases(words, size)
                    pair = np.stack([words.doc[first].astype(np.uint64), phrase])
                    pair = pair[:, np.lexsort(pair)]
                    pair = pair[:, starts(*pair)] if pair.shape[1] else pair
                    parts.append((pair[1], block.column("block").to_numpy().astype(np.uint32)[pair[0].astype(np.int64)]))
                value, home = (np.concatenate(x) for x in zip(*parts))
                rows = list(pack((mix(value) % np.uint64(shards)).astype(np.int64), shards, {"value": value, "block": home}))
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=dealt)

    def confirm(table: pa.Table) -> pa.Table:
        """Phrases of several documents, dealt to the blocks that have them."""
        value, home = unpack(table, "value", np.uint64), unpack(table, "block", np.uint32)
        order = np.lexsort((home, value))
        value, home = value[order], home[order]
        first = starts(value)
        times = np.diff(np.append(first, len(value)))
        keep = np.repeat(times > 1, times)
        value, home = value[keep], home[keep]
        one = starts(value, home)
        rows = list(pack(home[one].astype(np.int64), shards, {"value": value[one], "block": home[one]}))
        return pa.Table.from_pylist(rows, schema=dealt)

    located = pa.schema([("shard", pa.int32())] + [(c, pa.binary()) for c in ("window", "key", "mark", "place")])
    where = "shard int, window binary, key binary, mark binary, place binary"

    def locate(texts: pa.Table, phrases: pa.Table) -> pa.Table:
        """Windows of the block's documents whose phrase recurs."""
        if not texts.num_rows or not phrases.num_rows:
            return located.empty_table()
        automaton, rows = _automaton(unpack(phrases, "value", np.uint64)), []
        for batch in texts.select(["key", "text", "mark"]).combine_chunks().to_batches():
            for block in blocks(batch):
                words = split_words(block.column("text"))
                first, _, place = _phrases(words, size)
                hit = _found(automaton, words)[place] if len(first) else np.zeros(0, bool)
                _, window = words.runs(size)
                doc = words.doc[first[hit]]
                begin = np.searchsorted(words.doc, np.arange(words.n_docs))
                columns = {
                    "window": window[hit],
                    "key": block.column("key").to_numpy()[doc],
                    "mark": block.column("mark").to_numpy()[doc],
                    "place": (first[hit] - begin[doc]).astype(np.uint32),
                }
                rows += pack((window[hit] % np.uint64(shards)).astype(np.int64), shards, columns)
        return pa.Table.from_pylist(rows, schema=located)

    def trace(table: pa.Table) -> pa.Table:
        """Windows that begin in a document with a smaller key, dealt by document."""
        window, name = unpack(table, "window", np.uint64), unpack(table, "key", np.int64)
        order = np.lexsort((name, window))
        window, sorted_name = window[order], name[order]
        first = starts(window)
        late = order[sorted_name > np.repeat(sorted_name[first], np.diff(np.append(first, len(window))))]
        columns = {"key": name, "mark": unpack(table, "mark", np.int64), "place": unpack(table, "place", np.uint32)}
        late = late[np.lexsort((columns["place"][late], columns["mark"][late], name[late]))]
        home = (mix(name[late].view(np.uint64)) % np.uint64(shards)).astype(np.int64)
        columns = {c: v[late] for c, v in columns.items()}
        return pa.Table.from_pylist([r | {"window": b""} for r in pack(home, shards, columns)], schema=located)

    def merge(table: pa.Table) -> pa.Table:
        """The windows to remove of each document, as the first and last + 1 words of whole stretches."""
        name, mark, place = (unpack(table, c, k) for c, k in (("key", np.int64), ("mark", np.int64), ("place", np.uint32)))
        order = np.lexsort((place, mark, name))
        name, mark, place = name[order], mark[order], place[order].astype(np.int64)
        new = np.zeros(len(name), bool)
        new[starts(name, mark)] = True
        new[1:] |= place[1:] > place[:-1] + size
        begin = np.flatnonzero(new)
        stretch = np.stack([place[begin], place[np.append(begin[1:], len(name)) - 1] + size], 1).astype(np.uint32)
        doc = starts(name[begin], mark[begin])
        cuts = [part.tobytes() for part in np.split(stretch, doc[1:])]
        return pa.table({"key": name[begin][doc], "mark": mark[begin][doc], "cuts": pa.array(cuts, pa.binary())})

    phrases = source.select("text", "block").mapInArrow(choose, layout).groupBy("shard").applyInArrow(confirm, layout)
    marked = source.withColumn("mark", F.xxhash64("text"))
    windows = marked.groupBy("block").cogroup(phrases.groupBy("shard")).applyInArrow(locate, where)
    repeats = windows.groupBy("shard").applyInArrow(trace, where).groupBy("shard").applyInArrow(merge, "key long, mark long, cuts binary")
    path = work_dir(spark, "repeated-passages")
    repeats.write.parquet(path)
    cuts = spark.read.parquet(path)
    held = cuts.agg(F.coalesce(F.sum(F.octet_length("cuts") + 48), F.lit(0))).first()[0]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"key": [], "n_words": [], "n_removed": [], "kept": [], "kept_sha256": []}
            for name, value, stretches in zip(*(batch.column(c) for c in ("key", "text", "cuts"))):
                words = value.as_buffer().to_pybytes().split()
                n = len(words)
                if stretches.is_valid:
                    for begin, end in np.frombuffer(stretches.as_buffer(), np.uint32).reshape(-1, 2)[::-1].tolist():
                        del words[begin:end]
                kept = b" ".join(words)
                for column, item in zip(out.values(), (name.as_py(), n, n - len(words), kept, hashlib.sha256(kept).hexdigest())):
                    column.append(item)
            yield pa.RecordBatch.from_pydict(out | {"kept": pa.array(out["kept"], pa.binary()).cast(pa.string())})

    cuts = F.broadcast(cuts) if held <= BROADCAST_MAX_BYTES else cuts
    joined = marked.join(cuts, ["key", "mark"], "left").select("key", "text", "cuts")
    result = "key long, n_words long, n_removed long, kept string, kept_sha256 string"
    return joined.mapInArrow(cut, result).withColumnRenamed("key", key)
