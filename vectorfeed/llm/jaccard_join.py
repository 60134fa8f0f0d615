"""Documents linked by nearly equal sets of word n-grams, exactly, without comparing all pairs.

Tokens (word n-grams) are ordered from rare to frequent.  Two sets whose
Jaccard similarity reaches the threshold share a token among the first few of
that order, the prefix.  Tokens of one document only come first and need no
index, so ordinary documents, whose prefix holds nothing else, drop out at
once.  The others are indexed by the rare tokens of their prefix, and by
combinations of two frequent tokens, next to each other in the order, of a
longer prefix.  Documents with a common entry form candidate groups, inside
which the sets themselves decide.

Why two frequent tokens suffice: different sets of similarity t >= 0.7 have at
least two more tokens in common than apart, so two of their first common tokens
stand next to each other in both.  In a set of n tokens these lie within the
first 2 * (1 - t) * n + 2.  If the first common token is frequent, so are all
later ones.  Below 0.7 every token is indexed by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorfeed.llm.graph import connected_components
from vectorfeed.llm.packing import SHARDS_PER_SPLIT, pack, starts, unpack
from vectorfeed.llm.words import blocks, mix, split_words
from vectorfeed.operators.rows import BROADCAST_MAX_BYTES
from vectorfeed.session import ship_package, work_dir

# Tokens compared in one task.  Larger groups are split, sharing some anchor documents.
BLOCK_TOKENS = 4_000_000
ANCHORS = 8
# Tokens of more sets than this are frequent: they are indexed in combinations of two.
RARE_SETS = 16
# Text whose tokens are dealt to shards at a time.
CHUNK_BYTES = 4 << 20


def token_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's runs of ``size`` words, sorted, and where each text's begin.

    A shorter text is one run; a text without words has none.
    """
    words = split_words(texts, lower=True)
    first, value = words.runs(size)
    doc = words.doc[first]
    counts = words.counts()
    for n in range(1, size):
        if len(short := np.flatnonzero(counts == n)):
            at, whole = words.runs(n)
            keep = counts[words.doc[at]] == n
            doc, value = np.concatenate([doc, words.doc[at[keep]]]), np.concatenate([value, whole[keep] + np.uint64(n)])
    order = np.lexsort((value, doc))
    doc, value = doc[order], value[order]
    new = starts(doc, value)
    return value[new], np.searchsorted(doc[new], np.arange(len(texts) + 1))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _fingerprints(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return mix(_sums(mix(tokens + np.uint64(1)), bounds)).view(np.int64)


def _reach(tokens: list[np.ndarray], threshold: float) -> np.ndarray:
    """For each set the first set that links lead to from it; sets already reached are not compared again."""
    size = np.array([len(t) for t in tokens])
    all_tokens, owner = np.concatenate(tokens), np.repeat(np.arange(len(tokens)), size)
    order = np.argsort(all_tokens, kind="stable")
    all_tokens, owner = all_tokens[order], owner[order]
    label, left = np.full(len(tokens), -1), np.arange(len(tokens))
    while len(left):
        head, left = left[0], left[1:]
        label[head] = head
        todo = [head]
        while todo and len(left):
            at = todo.pop()
            near = left[(size[left] >= threshold * size[at] - 1e-9) & (size[left] * threshold <= size[at] + 1e-9)]
            if not len(near):
                continue
            own = tokens[at]
            first = np.searchsorted(all_tokens, own)
            times = np.searchsorted(all_tokens, own, "right") - first
            if times.sum() < size[near].sum():
                place = np.repeat(first - (np.cumsum(times) - times), times) + np.arange(times.sum())
                common = np.bincount(owner[place], minlength=len(tokens))[near]
            else:
                flat = np.concatenate([tokens[i] for i in near])
                hit = own[np.minimum(np.searchsorted(own, flat), len(own) - 1)] == flat
                common = np.add.reduceat(hit, np.cumsum(size[near]) - size[near], dtype=np.int64)
            new = near[common >= threshold * (size[at] + size[near] - common) - 1e-9]
            label[new] = head
            todo += new.tolist()
            left = left[label[left] < 0]
    return label


def jaccard_components(docs: DataFrame, threshold: float = 0.8, size: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row.

    Rows are linked when the sets of their runs of ``size`` words (A to Z in
    lower case) have a Jaccard similarity of ``threshold`` or more;
    ``component_id`` is the smallest key that links lead to.  A text shorter
    than ``size`` words is one run; a null text or one without words is
    linked with nothing.  Repeated rows are linked as equal texts are.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "jaccard")
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                tokens, bounds = token_sets(block.column("text"), size)
                yield pa.RecordBatch.from_arrays(
                    [block.column("key"), pa.array(np.diff(bounds)), pa.array(_fingerprints(tokens, bounds))], ["key", "n", "print"]
                )

    shards = max(spark.sparkContext.defaultParallelism, SHARDS_PER_SPLIT * source.rdd.getNumPartitions())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokens by shard, each with its set's fingerprint and size; equal sets of a chunk once."""
        for batch in batches:
            for block in blocks(batch, size=CHUNK_BYTES):
                tokens, bounds = token_sets(block.column("text"), size)
                prints, one = np.unique(_fingerprints(tokens, bounds), return_index=True)
                n = np.diff(bounds)[one]
                place = np.repeat(bounds[one] - (np.cumsum(n) - n), n) + np.arange(n.sum())
                token, owner = tokens[place], np.repeat(np.arange(len(one), dtype=np.uint32), n)
                shard = (token >> np.uint64(20)) % np.uint64(shards)
                for row in pack(shard.astype(np.int64), shards, {"token": token, "owner": owner}):
                    yield pa.RecordBatch.from_pylist([row | {"print": prints.tobytes(), "n": n.astype(np.int32).tobytes()}], schema=dealt)

    def recurring(table: pa.Table) -> pa.Table:
        """Tokens of several sets, with their number of sets, dealt anew by set."""
        sizes = [len(x.as_buffer()) // 4 for x in table.column("n")]
        lengths = [len(x.as_buffer()) // 4 for x in table.column("owner")]
        owner = unpack(table, "owner", np.uint32) + np.repeat(np.cumsum(sizes) - sizes, lengths)
        token, name, n = unpack(table, "token", np.uint64), unpack(table, "print", np.int64)[owner], unpack(table, "n", np.int32)[owner]
        order = np.lexsort((name, token))
        token, name, n = token[order], name[order], n[order]
        one = starts(token, name)
        token, name, n = token[one], name[one], n[one]
        first = starts(token)
        times = np.diff(np.append(first, len(token)))
        often = np.repeat(times, times)
        keep = often > 1
        columns = {"token": token[keep], "print": name[keep], "n": n[keep], "owner": often[keep].astype(np.uint32)}
        rows = list(pack((mix(name[keep].view(np.uint64)) % np.uint64(shards)).astype(np.int64), shards, columns))
        return pa.Table.from_pylist(rows, schema=dealt)

    def prefixes(table: pa.Table) -> pa.Table:
        """Index entries of each set: rare tokens of its prefix, pairs of frequent ones of its longer prefix."""
        token, name, n, often = (unpack(table, c, k) for c, k in (("token", np.uint64), ("print", np.int64), ("n", np.int32), ("owner", np.uint32)))
        order = np.lexsort((token, often, name))
        token, name, n, often = token[order], name[order], n[order], often[order]
        first = starts(name)
        held = np.diff(np.append(first, len(name)))
        # The tokens that no other set has come before these in the order.
        place = np.arange(len(name)) - np.repeat(first, held) + n - np.repeat(held, held)
        often = often if threshold >= 0.7 else np.zeros_like(often)
        rare = (often <= RARE_SETS) & (place < n - np.ceil(threshold * n - 1e-9) + 1)
        pair = np.flatnonzero((often[:-1] > RARE_SETS) & (name[1:] == name[:-1]) & (place[1:] < 2 * (1 - threshold) * n[1:] + 2))
        index = np.concatenate([token[rare], mix(token[pair] * np.uint64(3) + token[pair + 1])])
        return pa.table({"index": index.view(np.int64), "a": np.concatenate([name[rare], name[pair]])})

    source.mapInArrow(describe, "key long, n long, print long").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    dealt = pa.schema([("shard", pa.int32())] + [(c, pa.binary()) for c in ("token", "owner", "print", "n")])
    layout = "shard int, token binary, owner binary, print binary, n binary"
    often = source.mapInArrow(deal, layout).groupBy("shard").applyInArrow(recurring, layout)
    often.groupBy("shard").applyInArrow(prefixes, "index long, a long").write.parquet(f"{folder}/index")
    indexed = spark.read.parquet(f"{folder}/index")
    hubs = indexed.groupBy("index").agg(F.min("a").alias("b"), F.max("a").alias("other")).where("b < other")
    groups = connected_components(indexed.join(hubs, "index").where("a != b").select("a", "b").distinct())

    chosen = sets.groupBy("print").agg(F.min("key").alias("key"), F.first("n").alias("n"))
    members = chosen.join(groups.withColumnRenamed("node", "print"), "print").withColumnRenamed("component", "group")
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    links = _links_in_groups(source, members, threshold, size, f"{folder}/tokens")
    linked = connected_components(links).select(F.col("node").alias("print"), "component")

    whole = sets.join(linked, "print", "left").withColumn("component", F.when(F.col("n") > 0, F.coalesce("component", "print")))
    least = whole.where("n > 0").groupBy("component").agg(F.min("key").alias("component_id"))
    out = whole.join(least, "component", "left")
    return out.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))


def _links_in_groups(source: DataFrame, members: DataFrame, threshold: float, size: int, path: str) -> DataFrame:
    """Links (a, b) between sets of one candidate group that connect all its sets with similar ones."""
    spark = source.sparkSession
    groups = members.groupBy("group").agg(F.ceil(F.sum("n") / BLOCK_TOKENS).cast("int").alias("parts"))
    placed = members.join(groups, "group").select("key", "print", "group", "parts")
    if members.count() * 40 <= BROADCAST_MAX_BYTES:
        placed = F.broadcast(placed)

    def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                tokens, bounds = token_sets(block.column("text"), size)
                values = [tokens[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                out = pa.RecordBatch.from_arrays([*block.columns[1:], pa.array(values, pa.binary())], ["print", "group", "parts", "tokens"])
                # Rows that share a key may hold another text; only the member's own is meant.
                yield out.filter(pa.array(_fingerprints(tokens, bounds) == block.column("print").to_numpy()))

    found = source.join(placed, "key").select("text", "print", "group", "parts")
    layout = "print long, group long, parts int"
    found.mapInArrow(tokens_of, f"{layout}, tokens binary").write.parquet(path)
    rows = spark.read.parquet(path)
    total = rows.agg(F.coalesce(F.sum(F.octet_length("tokens")), F.lit(0)), F.coalesce(F.max("parts"), F.lit(0))).first()
    tasks = max(spark.sparkContext.defaultParallelism, int(total[0] // (BLOCK_TOKENS * 4)) + 1)

    def compare(table: pa.Table) -> pa.Table:
        group, part, name = (table.column(c).to_numpy() for c in ("group", "part", "print"))
        order = np.lexsort((name, part, group))
        cuts = np.flatnonzero((np.diff(group[order]) != 0) | (np.diff(part[order]) != 0)) + 1
        column = table.column("tokens").combine_chunks()
        a, b = [], []
        for rows in np.split(order, cuts):
            label = _reach([np.frombuffer(column[int(i)].as_buffer(), np.uint64) for i in rows], threshold)
            a.append(name[rows])
            b.append(name[rows[label]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    def compared(placed_rows: DataFrame) -> DataFrame:
        task = F.pmod(F.xxhash64("group", "part"), F.lit(tasks)).alias("task")
        return placed_rows.select(task, "group", "part", "print", "tokens").groupBy("task").applyInArrow(compare, "a long, b long").where("a != b")

    own_part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    if total[1] <= 1:
        return compared(rows.withColumn("part", F.lit(0)))
    # Anchors in every part connect what is alike across parts; what then is outside a group's main component meets every part.
    rank = F.row_number().over(Window.partitionBy("group").orderBy("print"))
    anchors = members.join(groups.where("parts > 1"), "group").select("print", rank.alias("rank")).where(F.col("rank") <= ANCHORS)
    spread = rows.join(anchors, "print", "left_semi").withColumn("part", every_part)
    first = compared(rows.join(anchors, "print", "left_anti").withColumn("part", own_part).unionByName(spread)).checkpoint()
    known = connected_components(first).withColumnRenamed("node", "print")
    large = rows.where("parts > 1").join(known, "print", "left").withColumn("component", F.coalesce("component", "print"))
    main = large.groupBy("group", "component").count().groupBy("group").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    large = large.join(main, "group")
    outside = large.where("component != main").withColumn("part", every_part)
    rest = large.where("component = main").withColumn("part", own_part)
    return first.union(compared(outside.unionByName(rest)))
