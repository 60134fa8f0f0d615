"""Benchmark passages inside documents, found with a bounded number of edits.

By the q-gram lemma a region within ``e`` edits of a passage of ``n`` bytes
shares at least ``n - q + 1 - q * e`` of its q-grams, all near one diagonal.
The documents' q-grams are looked up in those of the passages, hits are
counted in overlapping bands of diagonals, and only bands that reach the
bound are aligned.  An excerpt of ``EXCERPT`` bytes from anywhere in a passage
is found the same way, by the hits in any stretch of that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorfeed.llm.words import blocks, byte_runs, text_bytes
from vectorfeed.session import ship_package

Q = 12
# A passage that is longer is looked for in overlapping pieces, so that a part of it is found too.
PIECE, STRIDE = 240, 120
# So many bytes from any place of a longer item are a leak by themselves.
EXCERPT = 80
# Excerpts aligned at a time.
ALIGNED = 2048
# Pairs of equal q-grams compared at a time.  A text with more is searched in stretches; what is found is shorter than OVERLAP.
PAIRS, OVERLAP = 1 << 20, 512
# Benchmark text held by every task at a time; a larger benchmark takes several passes over the documents.
BENCHMARK_BYTES = 8 << 20

# All white space and control characters as spaces.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[:33] = 32


def plain(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes of the texts as they are compared, and the bounds of each.

    A run of white space becomes one space, and one of another byte four at
    most: indentation, rules and leaders tell nothing, and would match each
    other everywhere.
    """
    data, bounds = text_bytes(pc.utf8_lower(texts))
    data = _PLAIN[data]
    again = np.zeros(len(data) + 1, bool)
    again[1:-1] = data[1:] == data[:-1]
    again[bounds] = False
    again = again[:-1]
    dropped = again & (data == 32)
    dropped[3:] |= again[3:] & again[2:-1] & again[1:-2] & again[:-3]
    return data[~dropped], bounds - np.concatenate([[0], np.cumsum(dropped, dtype=np.int32)])[bounds]


@dataclass
class Passages:
    """Pieces of benchmark items with their edit and hit bounds, and the q-grams that lead to them."""

    item: list
    piece: list[bytes]
    edits: np.ndarray
    least: np.ndarray
    gram: np.ndarray
    owner: np.ndarray
    offset: np.ndarray
    present: np.ndarray
    # The text that each piece is from, and where it begins there.
    texts: list[bytes]
    source: np.ndarray
    begin: np.ndarray
    edit_rate: float

    @classmethod
    def of(cls, rows: list[tuple], edit_rate: float) -> Passages:
        items, pieces, texts, source, begin = [], [], [], [], []
        for item, text in rows:
            data = plain(pa.array([text], pa.string()))[0].tobytes().strip()
            texts.append(data)
            starts = range(0, len(data) - STRIDE, STRIDE) if len(data) > PIECE else [0]
            for start in starts:
                piece = data[start:] if start + PIECE + STRIDE > len(data) else data[start : start + PIECE]
                if len(piece) >= Q:
                    items.append(item)
                    pieces.append(piece)
                    source.append(len(texts) - 1)
                    begin.append(start)
                if start + len(piece) == len(data):
                    break
        size = np.array([len(p) for p in pieces], int)
        edits = np.minimum((edit_rate * size).astype(int), np.maximum(0, (size - Q + 1 - 4) // Q))
        data = np.frombuffer(b"".join(pieces), np.uint8)
        owner = np.repeat(np.arange(len(pieces)), size)
        offset = np.arange(len(data)) - np.repeat(np.cumsum(size) - size, size)
        gram = byte_runs(data, Q)
        inside = offset[: len(gram)] <= size[owner[: len(gram)]] - Q
        gram, owner, offset = gram[inside], owner[: len(inside)][inside], offset[: len(inside)][inside]
        order = np.argsort(gram, kind="stable")
        present = np.zeros(1 << 22, bool)
        present[gram >> np.uint64(42)] = True
        index = gram[order], owner[order], offset[order], present
        return cls(items, pieces, edits, size - Q + 1 - Q * edits, *index, texts, np.array(source, int), np.array(begin, int), edit_rate)


def edit_distance(piece: bytes, region: np.ndarray) -> tuple[int, int]:
    """Fewest edits that turn ``piece`` into some part of ``region``, and where that part ends."""
    steps = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, int)
    for letter in piece:
        new = row + 1
        new[1:] = np.minimum(new[1:], row[:-1] + (region != letter))
        row = np.minimum.accumulate(new - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


def edit_distances(parts: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``edit_distance`` of every row of ``parts`` in the same row of ``regions``."""
    steps = np.arange(regions.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(parts), len(steps)), np.int32)
    for letters in parts.T:
        new = row + 1
        new[:, 1:] = np.minimum(new[:, 1:], row[:, :-1] + (regions != letters[:, None]))
        row = np.minimum.accumulate(new - steps, axis=1) + steps
    end = row.argmin(1)
    return row[np.arange(len(row)), end], end


def find_excerpts(
    passages: Passages, data: np.ndarray, bounds: np.ndarray, text: np.ndarray, piece: np.ndarray, at: np.ndarray, offset: np.ndarray, known: set
) -> list[tuple[int, object, int, int, int]]:
    """One excerpt for each text and item that are not ``known``, from the q-gram hits of pieces at ``at``."""
    length = np.array([len(t) for t in passages.texts])
    source, offset = passages.source[piece], offset + passages.begin[piece]
    edits = min(int(passages.edit_rate * EXCERPT), (EXCERPT - Q + 1 - 4) // Q)
    least, width, span, shift = EXCERPT - Q + 1 - Q * edits, 2 * edits + 1, EXCERPT - Q, int(length.max())
    band = (at - offset + shift) // width
    hits = np.stack([np.tile(text, 2), np.tile(source, 2), np.concatenate([band, band - 1]), np.tile(offset, 2)])
    hits = hits[:, length[hits[1]] > EXCERPT]
    if not hits.shape[1]:
        return []
    hits = hits[:, np.lexsort(hits[::-1])]
    hits = hits[:, np.concatenate([[True], (np.diff(hits) != 0).any(0)])]
    # How many hits of its band follow each one within an excerpt's length.
    place = np.cumsum(np.concatenate([[False], (np.diff(hits[:3]) != 0).any(0)])) * (2 * shift + EXCERPT) + hits[3]
    first = np.arange(len(place))
    count = np.searchsorted(place, place + span, "right") - first
    first = first[count >= least]
    if not len(first):
        return []
    item_of = dict(zip(passages.source.tolist(), passages.item))
    found, done = [], set(known)

    def align(rows: np.ndarray, start: np.ndarray) -> None:
        """Try the excerpts that begin at ``start`` in the items of these hits."""
        for cut in range(0, len(rows), ALIGNED):
            todo = [i for i in range(cut, min(cut + ALIGNED, len(rows))) if (int(hits[0, rows[i]]), item_of[int(hits[1, rows[i]])]) not in done]
            if not todo:
                continue
            doc, which, b, _ = hits[:, rows[todo]]
            begin = start[todo]
            parts = np.stack([np.frombuffer(passages.texts[w], np.uint8, EXCERPT, s) for w, s in zip(which, begin)])
            left = b * width - shift + begin - edits
            spots = left[:, None] + np.arange(2 * width + EXCERPT + 2 * edits)
            inside = (spots >= bounds[doc][:, None]) & (spots < bounds[doc + 1][:, None])
            regions = np.where(inside, data[np.clip(spots, 0, len(data) - 1)].astype(np.int16), -1)
            distance, end = edit_distances(parts, regions)
            for i in np.flatnonzero(distance <= edits):
                pair = int(doc[i]), item_of[int(which[i])]
                if pair not in done:
                    done.add(pair)
                    stop = int(left[i] + end[i])
                    found.append((*pair, stop - EXCERPT, stop, int(distance[i])))

    # The fullest stretch of each text and item first; where that fails, all that an excerpt with enough hits can begin at.
    last = length[hits[1]] - EXCERPT
    best = first[np.lexsort((first, -count[first], hits[1, first], hits[0, first]))]
    best = best[np.concatenate([[True], (np.diff(hits[:2, best]) != 0).any(0)])]
    align(best, np.minimum(hits[3, best], last[best]))
    first = np.array([i for i in first if (int(hits[0, i]), item_of[int(hits[1, i])]) not in done], int)
    if len(first):
        low = np.maximum(hits[3, first + least - 1] - span, 0)
        high = np.minimum(hits[3, first], last[first])
        times = np.maximum(high - low + 1, 0)
        rows = np.repeat(first, times)
        start = np.repeat(low - (np.cumsum(times) - times), times) + np.arange(len(rows))
        _, one = np.unique(np.stack([*hits[:3, rows], start]), axis=1, return_index=True)
        align(rows[one], start[one])
    return found


def gram_hits(passages: Passages, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places of q-grams that the passages hold too: text, place, first entry in ``passages.gram``, number of entries."""
    gram = byte_runs(data, Q)
    at = np.flatnonzero(passages.present[gram >> np.uint64(42)])
    first = np.searchsorted(passages.gram, gram[at])
    known = passages.gram[np.minimum(first, len(passages.gram) - 1)] == gram[at]
    at, first = at[known], first[known]
    text = np.searchsorted(bounds, at, "right") - 1
    whole = at + Q <= bounds[text + 1]
    at, first, text = at[whole], first[whole], text[whole]
    return text, at, first, np.searchsorted(passages.gram, gram[at], "right") - first


def stretches(at: np.ndarray, times: np.ndarray) -> Iterator[slice]:
    """Overlapping runs of the places ``at``, each with about ``PAIRS`` pairs at most or of twice the overlap."""
    pairs = np.concatenate([[0], np.cumsum(times)])
    begin = 0
    while begin < len(at):
        end = max(int(np.searchsorted(pairs, pairs[begin] + PAIRS, "right")) - 1, int(np.searchsorted(at, at[begin] + 2 * OVERLAP)))
        yield slice(begin, end)
        if end >= len(at):
            return
        begin = int(np.searchsorted(at, at[end] - OVERLAP))


def find_pieces(
    passages: Passages, data: np.ndarray, bounds: np.ndarray, text: np.ndarray, piece: np.ndarray, at: np.ndarray, offset: np.ndarray
) -> list[tuple[int, object, int, int, int]]:
    """Every piece found, from the q-gram hits of pieces at ``at``."""
    band = (at - offset + PIECE + STRIDE) // (2 * passages.edits[piece] + 1)
    hits = np.stack([np.tile(text, 2), np.tile(piece, 2), np.concatenate([band, band - 1]), np.tile(offset, 2)])
    # An offset counts once in a band, however often its q-gram recurs there.
    hits = hits[:, np.lexsort(hits[::-1])]
    hits = hits[:, np.concatenate([[True], (np.diff(hits) != 0).any(0)])]
    cell = np.flatnonzero(np.concatenate([[True], (np.diff(hits[:3]) != 0).any(0)]))
    count = np.diff(np.append(cell, hits.shape[1]))
    found, done = [], {}
    for i in np.flatnonzero(count >= passages.least[hits[1, cell]]):
        doc, p, b, _ = (int(x) for x in hits[:, cell[i]])
        w, e, size = int(2 * passages.edits[p] + 1), int(passages.edits[p]), len(passages.piece[p])
        start = max(int(bounds[doc]), b * w - PIECE - STRIDE - e)
        end = min(int(bounds[doc + 1]), (b + 2) * w - PIECE - STRIDE + size + e)
        if done.get((doc, p), -1) >= start:
            continue
        region = data[start:end]
        exact = region.tobytes().find(passages.piece[p])
        edits, stop = (0, exact + size) if exact >= 0 else edit_distance(passages.piece[p], region)
        if edits <= e:
            found.append((doc, passages.item[p], start + stop - size, start + stop, edits))
            done[doc, p] = start + stop
    return found


def find_in(passages: Passages, data: np.ndarray, bounds: np.ndarray) -> list[tuple[int, object, int, int, int]]:
    """(text, item, first byte, last byte + 1, edits) of every piece found in the texts, or else of an excerpt."""
    text, at, first, times = gram_hits(passages, data, bounds)

    def pairs(part: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        n = times[part]
        row = np.repeat(np.arange(len(n)), n)
        place = np.repeat(first[part] - (np.cumsum(n) - n), n) + np.arange(len(row))
        return text[part][row], passages.owner[place], at[part][row], passages.offset[place]

    parts = list(stretches(at, times))
    found = list(dict.fromkeys(f for part in parts for f in find_pieces(passages, data, bounds, *pairs(part))))
    known = {(doc, item) for doc, item, *_ in found}
    for part in parts:
        more = find_excerpts(passages, data, bounds, *pairs(part), known)
        known |= {(doc, item) for doc, item, *_ in more}
        found += more
    return found


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.05, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``key``, ``item``, ``n_found`` and ``edits`` for each document with (a part of) a benchmark item.

    A piece counts as found when at most ``edit_rate`` of its bytes are
    edited; case, the kind and amount of white space, and repeats of one sign
    beyond the fourth do not matter.  Where no piece is found, any
    ``EXCERPT`` bytes of an item count as one, with the same rate.  ``edits``
    is the smallest number in a found piece.  Items of under ``Q`` bytes after
    that, null ones included, are never found, nor is anything in a null or
    empty text.
    Repeated documents, and repeated items, give a row for each key and item.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length(item_text)), F.lit(0))).first()[0]
    passes = int(size // BENCHMARK_BYTES) + 1
    kinds = [docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()]
    source, out = docs.select(F.col(key).alias("key"), F.col(text).alias("text")), None
    for at in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64(item_text), F.lit(passes)) == at).select(item, item_text)
        passages = spark.sparkContext.broadcast(Passages.of([tuple(r) for r in part.distinct().collect()], edit_rate))

        def search(batches: Iterator[pa.RecordBatch], passages=passages) -> Iterator[pa.RecordBatch]:
            # Workers serve many tasks, and Arrow keeps the memory that earlier ones used.
            pa.default_memory_pool().release_unused()
            for batch in batches:
                for block in blocks(batch):
                    if passages.value.piece and (found := find_in(passages.value, *plain(block.column("text")))):
                        rows, items, _, _, edits = zip(*found)
                        yield pa.RecordBatch.from_arrays([block.column("key").take(pa.array(rows)), pa.array(items), pa.array(edits, pa.int32())], ["key", "item", "edits"])

        found = source.mapInArrow(search, f"key {kinds[0]}, item {kinds[1]}, edits int")
        out = found if out is None else out.union(found)
    leaks = out.groupBy("key", "item").agg(F.count("*").alias("n_found"), F.min("edits").alias("edits"))
    return leaks.select(F.col("key").alias(key), F.col("item").alias(item), "n_found", "edits")
