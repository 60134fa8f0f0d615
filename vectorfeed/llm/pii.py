"""Personal data in texts: strict finds, plus loose candidates judged by boosted trees.

Strict patterns find e-mail addresses, IPv4 addresses, payment cards and
phone numbers; their valid matches are always reported.  Loose generators
propose further spans that the strict patterns miss (numbers glued to a
neighbour, phone numbers without a plus, masked addresses).  Boosted trees
over yes/no features of a span's form and of the words before it estimate how
likely a proposal is personal data.  They learn from labelled examples, those
in ``EXAMPLES`` unless others are given, as the strict patterns cannot tell
what they miss; a threshold per kind, calibrated on the other half of the
examples, decides.

Everything that touches rows is a column expression.  The trees are fitted on
the counts of each feature pattern, of which there are at most
``4 * 2 ** len(FEATURES)`` whatever the number of examples.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Each begins only where a match can begin, and never gives back what it took,
# so that long runs of one kind of character cost linear time and no stack.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Loose forms by kind, each with a quick test for texts that cannot hold one.
LOOSE = {
    "email": (
        r"(?i)[\[(]\x20?at\x20?[\])]",
        r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++\x20?[\[(]\x20?at\x20?[\])]\x20?[a-z0-9-]++(?:(?:\.|\x20\.\x20|\x20?[\[(]\x20?dot\x20?[\])]\x20?)[a-z0-9-]++)++",
    ),
    "ip": (r"[0-9]\.[0-9]++\.[0-9]", r"(?<![0-9])[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(?![0-9])"),
    "card": (r"[0-9]{4}", r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])"),
    "phone": (r"[0-9]{3}", r"(?<![0-9])(?:(?:(?:00|\+)[1-9][0-9]{0,2}|1)[\x20.-])?\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"),
}

# What every strict or loose match has; most texts have none of it.
ANY = r"@|[0-9][\x20().-]{0,2}[0-9]|[\[(]\x20?[aA][tT]\x20?[\])]"

CUES = {
    "email": "mail|contact|write to",
    "ip": "ip|host|server|address",
    "card": "card|visa|pay|credit",
    "phone": "phone|tel|call|mobile|fax",
}

# Names of other numbers, right before one.
OTHER_NUMBERS = r"\b(?:order|part|item|isbn|serial|model|invoice|ticket|ref|reference|batch|version|article)(?:\x20(?:no|nr|number|code|id))?[\x20.:#]*$"

FEATURES = ("luhn", "octets", "grouped", "brackets", "cue", "after_plus", "after_digit", "repeated", "long", "domain", "other_number")

# Labelled examples by kind: whether it is personal data, texts, and the values that stand in each of them.
# All addresses and numbers are invented or reserved for documentation.
_ANYWHERE = ("{}", "see {} for more", "last week {}, then", "and/or {}", "the old one: {}")
EXAMPLES = {
    "email": (
        (
            True,
            (*_ANYWHERE, "write to {}", "mail: {}", "contact {} today", "in 2020 {}"),
            ("jo [at] site [dot] org", "jo.b (at) mail.example.com", "ann_k[at]example[dot]co[dot]uk", "sam7 [at] example.net", "info(at)example(dot)com"),
        ),
        (False, (*_ANYWHERE, "contact us, {}", "in 2020 {}"), ("open (at) 9.30", "sold [at] 12.50", "doors (at) 10.15.00")),
    ),
    "ip": (
        (True, (*_ANYWHERE, "host {}", "server {}", "ip {}"), ("10.0.0.1", "192.0.2.44", "203.0.113.200", "198.51.100.7")),
        (False, (*_ANYWHERE, "host {}", "server {}"), ("300.1.1.1", "10.20.999.4", "192.0.2.444")),
        (False, ("section 2024.{}", "host 1234.{}", "4711.{}"), ("10.0.0.1", "1.2.3.4", "7.1.12.3")),
    ),
    "card": (
        (
            True,
            (*_ANYWHERE, "card {}", "pay with {}", "12 {}", "7 {}", "order {}"),
            ("4111111111111111", "4111 1111 1111 1111", "5555-5555-5555-4444", "378282246310005", "6011000990139424", "5105 1051 0510 5100"),
        ),
        (
            False,
            (*_ANYWHERE, "card {}", "pay with {}", "12 {}", "7 {}", "order {}"),
            ("4111111111111112", "4111 1111 1111 1113", "1234-5678-9012-3456", "378282246310006", "20240131120000123"),
        ),
    ),
    "phone": (
        (
            True,
            (*_ANYWHERE, "phone {}", "call {}", "fax: {}", "room 12, {}"),
            ("(555) 555-0199", "555-555-0142", "555.555.0107", "555 555 0163", "1-555-555-0118", "1 (555) 555-0121", "0044 (020) 555-0175", "001 555 555 0134"),
        ),
        (
            False,
            ("order {}", "part no. {}", "isbn {}", "serial number: {}", "ref. {}", "12-{}", "in 33 {}", "of 7.{}"),
            ("555-555-0142", "555.555.0107", "555 555 0163", "120 340 5600"),
        ),
        (False, (*_ANYWHERE, "phone {}", "call {}"), ("000-000-0000", "(000) 000-0000", "999 999 9999", "111.111.1111")),
    ),
}

ROUNDS, RATE, SHRINK = 20, 0.5, 1.0
# Characters that are read together when spans are replaced: reading from the start of a long text each time is slow.
BLOCK = 2048


def _matches(text: Column, pattern: str, guard: str | None = None) -> Column:
    """Matches of ``pattern`` from left to right: value, start and end in characters, text before.

    The pieces between the matches give the positions.  They are added up in
    chunks, so that a text with very many matches takes no quadratic time.
    """
    zipped = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )
    items = F.filter(
        F.transform(
            zipped,
            lambda x: F.struct(
                F.length(x["gap"]).alias("gap"), F.right(x["gap"], F.lit(24)).alias("before"), x["value"].alias("value")
            ),
        ),
        lambda x: x["value"].isNotNull(),
    )
    kind = "array<struct<value:string,start:int,end:int,before:string>>"
    empty = F.array().cast(kind)

    def add(at, x):
        start = at + x["gap"]
        end = start + F.length(x["value"])
        one = F.struct(x["value"].alias("value"), start.alias("start"), end.alias("end"), x["before"].alias("before"))
        return end, F.array(one)

    return F.when(text.rlike(guard or pattern), _walk(items, F.lit(0), empty, add)).otherwise(empty)


def _walk(items: Column, at: Column, empty: Column, add: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """What ``add`` returns for each of ``items``, joined; it gets what it noted at the item before, first ``at``.

    ``add`` returns the new note and an array.  Results are gathered in
    chunks, so that very many items take no quadratic time.
    """

    def step(found, x):
        note, more = add(found["at"], x)
        return F.struct(note.alias("at"), F.concat(found["out"], more).alias("out"))

    def add_chunk(chunks, chunk):
        begin = F.struct(F.element_at(chunks, -1)["at"].alias("at"), empty.alias("out"))
        return F.concat(chunks, F.array(F.aggregate(chunk, begin, step)))

    chunks = F.aggregate(_chunked(items), F.array(F.struct(at.alias("at"), empty.alias("out"))), add_chunk)
    return F.flatten(F.transform(chunks, lambda c: c["out"]))


def _chunked(items: Column, size: int = 256) -> Column:
    """``items`` cut into arrays of at most ``size``; evaluated once through a one-element array."""
    return F.flatten(
        F.transform(
            F.array(items),
            lambda all_: F.transform(
                F.sequence(F.lit(0), F.floor(F.size(all_) / size).cast("int")), lambda c: F.slice(all_, c * size + 1, size)
            ),
        )
    )


def _fields(row: Column, *names: str, **more: Column) -> Column:
    """A struct of the named fields of ``row``, and ``more``."""
    return F.struct(*[row[n].alias(n) for n in names], *[c.alias(n) for n, c in more.items()])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _octets_hold(value: Column) -> Column:
    """All dot-separated numbers are at most 255."""
    return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": _octets_hold(value),
        "card": n.between(14, 19) & F.call_function("luhn_check", _digits(value)),
        "phone": n.between(10, 15),
    }[kind]


def _labelled(kind: str, matches: Column) -> Column:
    at = KINDS.index(kind)
    return F.transform(
        matches,
        lambda m: F.struct(
            m["start"].alias("start"), F.lit(at).alias("kind"), m["end"].alias("end"), m["value"].alias("value"), m["before"].alias("before")
        ),
    )


def strict_spans(text: Column) -> Column:
    """Valid strict finds of every kind, by start and then kind."""
    text = F.coalesce(text, F.lit(""))
    valid = lambda kind: F.filter(_labelled(kind, _matches(text, STRICT[kind])), lambda m: _valid(kind, m["value"]))
    parts = map(valid, KINDS)
    found = F.array_sort(F.transform(F.concat(*parts), lambda m: _fields(m, "start", "kind", "end")))
    return F.when(text.rlike(ANY), found).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def proposals(text: Column) -> Column:
    """Loose candidates of every kind with their feature pattern (one bit per name in ``FEATURES``)."""
    text = F.coalesce(text, F.lit(""))

    def described(m):
        value, digits, before = m["value"], _digits(m["value"]), F.lower(m["before"])
        cue = F.lit(False)
        for at, kind in enumerate(KINDS):
            cue = cue | ((m["kind"] == at) & before.rlike(rf"\b(?:{CUES[kind]})"))
        bits = {
            "luhn": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
            "octets": _octets_hold(value),
            "grouped": value.rlike(r"[0-9][\x20-][0-9]"),
            "brackets": value.rlike(r"[\[(]"),
            "cue": cue,
            "after_plus": before.rlike(r"\+[0-9]{0,3}[\x20(]*$"),
            "after_digit": before.rlike(r"[0-9][\x20.-]?$"),
            "repeated": digits.rlike(r"([0-9])\1{6}"),
            "long": F.length(digits) > 12,
            "domain": value.rlike(r"[\x20.)\]][A-Za-z]{2,}$"),
            "other_number": before.rlike(OTHER_NUMBERS),
        }
        pattern = F.lit(0)
        for at, name in enumerate(FEATURES):
            pattern = pattern + F.when(bits[name], 1 << at).otherwise(0)
        return F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end"), pattern.alias("pattern"))

    found = F.transform(F.concat(*[_labelled(k, _matches(text, LOOSE[k][1], LOOSE[k][0])) for k in KINDS]), described)
    return F.when(text.rlike(ANY), found).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int,pattern:int>>"))


def _fit_tree(cells: list[tuple], margin: list[float]) -> tuple:
    """The depth-two tree that lowers the logistic loss most; cells are (pattern, positives, rows)."""
    grad = [n * _chance(m) - y for (_, y, n), m in zip(cells, margin)]
    curve = [max(n * _chance(m) * (1 - _chance(m)), 1e-9) for (_, _, n), m in zip(cells, margin)]

    def split(rows):
        total = lambda r: (sum(grad[i] for i in r), sum(curve[i] for i in r))
        gain = lambda r: total(r)[0] ** 2 / (total(r)[1] + SHRINK)
        leaf = lambda r: -RATE * total(r)[0] / (total(r)[1] + SHRINK)
        best = max(
            (
                (gain(on := [i for i in rows if cells[i][0] >> b & 1]) + gain(off := [i for i in rows if not cells[i][0] >> b & 1]), -b, on, off)
                for b in range(len(FEATURES))
            ),
            key=lambda s: s[:2],
        )
        return -best[1], best[2], best[3], leaf

    bit, on, off, _ = split(range(len(cells)))
    sides = []
    for rows in (on, off):
        second, yes, no, leaf = split(rows)
        sides.append((second, leaf(yes), leaf(no)))
    return (bit, *sides)


def _chance(margin: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, margin))))


def _tree_value(tree: tuple, pattern: int) -> float:
    bit, on, off = tree
    second, yes, no = on if pattern >> bit & 1 else off
    return yes if pattern >> second & 1 else no


def labelled_examples(spark: SparkSession) -> DataFrame:
    """``EXAMPLES`` as rows: ``text``, the ``kind`` of number or address in it, whether it is ``personal`` data."""
    rows = [
        F.struct(F.lit(text.format(value)).alias("text"), F.lit(kind).alias("kind"), F.lit(personal).alias("personal"))
        for kind, groups in EXAMPLES.items()
        for personal, texts, values in groups
        for text in texts
        for value in values
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def fit(examples: DataFrame, precision: float = 0.95) -> dict[int, tuple[list[tuple], float]]:
    """Boosted trees and an accepting margin per kind, from rows like those of ``labelled_examples``.

    Every proposal of a row's kind has the row's label.  Trees learn from half
    of the rows, by a hash of the text; the margin is the lowest at which the
    accepted proposals of the other half are personal in ``precision`` of the
    cases.  A kind without proposals, or that never gets so precise, accepts
    none.
    """
    asked = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")) - 1
    rows = examples.select(
        (F.xxhash64("text") % 2 == 0).alias("learn"), "personal", asked.alias("asked"), F.explode(proposals(F.col("text"))).alias("p")
    ).where("p.kind = asked")
    counts = (
        rows.groupBy("learn", "p.kind", "p.pattern").agg(F.count(F.lit(1)).alias("n"), F.count_if("personal").alias("hits")).collect()
    )
    model = {}
    for kind in range(len(KINDS)):
        cells = sorted((r.pattern, r.hits, r.n) for r in counts if r.kind == kind and r.learn)
        held = [(r.pattern, r.hits, r.n) for r in counts if r.kind == kind and not r.learn]
        if not cells or not held:
            continue
        trees, margin = [], [0.0] * len(cells)
        for _ in range(ROUNDS):
            trees.append(_fit_tree(cells, margin))
            margin = [m + _tree_value(trees[-1], c[0]) for m, c in zip(margin, cells)]
        ranked = sorted(((sum(_tree_value(t, p) for t in trees), y, n) for p, y, n in held), reverse=True)
        hits = seen = 0
        accept = None
        for at, (score, y, n) in enumerate(ranked):
            hits, seen = hits + y, seen + n
            last_of_score = at + 1 == len(ranked) or ranked[at + 1][0] < score
            if last_of_score and hits >= precision * seen:
                accept = score
        if accept is not None:
            model[kind] = (trees, max(accept, 0.0))
    return model


def _accepted(proposal: Column, model: dict) -> Column:
    has = lambda bit: F.getbit(proposal["pattern"], F.lit(bit)) == 1
    out = F.lit(False)
    for kind, (trees, accept) in model.items():
        margin = F.lit(0.0)
        for bit, on, off in trees:
            side = lambda s: F.when(has(s[0]), s[1]).otherwise(s[2])
            margin = margin + F.when(has(bit), side(on)).otherwise(side(off))
        out = out | ((proposal["kind"] == kind) & (margin >= accept - 1e-9))
    return out


def _outside(found: Column, spans: Column) -> Column:
    """The spans of ``found`` that are inside none of ``spans`` of their kind, which do not overlap each other.

    Both are walked once, side by side: only the last one of ``spans`` that begins before a find can hold it.
    """
    empty = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    marked = lambda rows, new: F.transform(rows, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), F.lit(new).alias("new"), s["end"].alias("end")))

    def add(last, x):
        held = (last["kind"] == x["kind"]) & (last["end"] >= x["end"])
        return F.when(x["new"], last).otherwise(_fields(x, "kind", "end")), F.when(x["new"] & ~held, F.array(_fields(x, "start", "kind", "end"))).otherwise(empty)

    both = F.array_sort(F.concat(marked(spans, False), marked(found, True)))
    none = F.struct(F.lit(-1).alias("kind"), F.lit(-1).alias("end"))
    return F.when(F.size(found) > 0, _walk(both, none, empty, add)).otherwise(empty)


def find_personal_data(docs: DataFrame, text: str = "text", model: dict | None = None) -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``: arrays of (start, kind, end), kind indexing ``KINDS``.

    Positions count characters, the end is exclusive.  ``spans`` holds the
    strict finds and the accepted proposals that are not inside one of them.
    Null and empty texts have none; rows are neither dropped nor merged.
    Columns of those two names are replaced.  ``model`` defaults to one fitted on ``EXAMPLES``.
    """
    if model is None:
        model = fit(labelled_examples(docs.sparkSession))
    found = docs.withColumn("base_spans", strict_spans(F.col(text)))
    if not model:
        return found.withColumn("spans", F.col("base_spans"))
    extra = _outside(F.filter(proposals(F.col(text)), lambda p: _accepted(p, model)), F.col("base_spans"))
    return found.withColumn("spans", F.array_sort(F.concat("base_spans", extra)))


def count_of(spans: Column, kind: str) -> Column:
    """How many of ``spans`` are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def redact(found: DataFrame, text: str = "text") -> DataFrame:
    """Put ``[KIND]`` in place of every span, overlapping ones as one; drops the span columns."""
    names = F.array(*map(F.lit, KINDS))

    def replaced(blocks: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            """Characters of the text, read from the blocks they are in."""
            first = F.floor(start / BLOCK).cast("int")
            near = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
            return F.substring(near, start - first * BLOCK + 1, end - start)

        def add(at, s):
            mark = F.concat(F.lit("["), F.upper(F.get(names, s["kind"])), F.lit("]"))
            return F.greatest(at, s["end"]), F.when(s["start"] >= at, F.array(part(at, s["start"]), mark)).otherwise(F.array().cast("array<string>"))

        end = F.struct(F.length(text).alias("start"), F.lit(None).cast("int").alias("kind"), F.length(text).alias("end"))
        # The text's end is a span without a kind, whose mark is null and left out.
        return F.array_join(_walk(F.concat("spans", F.array(end)), F.lit(0), F.array().cast("array<string>"), add), "")

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    clean = F.when(F.size("spans") > 0, F.get(F.transform(F.array(blocks), replaced), F.lit(0))).otherwise(F.col(text))
    return found.withColumn(text, clean).drop("spans", "base_spans")
