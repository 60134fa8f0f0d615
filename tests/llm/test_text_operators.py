"""Text operators against brute force and held-out accuracy, on small made-up rows with odd ones among them."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vectorfeed.llm import decontaminate, jaccard_join, language, language_model, pii
from vectorfeed.llm.decontaminate import Passages, find_in, find_leaks, plain
from vectorfeed.llm.elias_fano import SortedNumbers
from vectorfeed.llm.html_text import extract, extract_main_text
from vectorfeed.llm.language_model import score_texts
from vectorfeed.llm.mixing import fit_domains, mix_to_targets
from vectorfeed.llm.neighbours import _best_in_bin, _bins, nearest_neighbours
from vectorfeed.llm.repeated_passages import remove_repeated_passages
from vectorfeed.llm.sampling import labelled_sample
from vectorfeed.llm.toxicity import fit_lexicon, score_toxicity
from vectorfeed.llm.words import split_words

WORDS = {
    "en": "the of and house water people where light under morning river stone".split(),
    "de": "der und nicht haus wasser menschen wo licht unter morgen fluss stein".split(),
}


def prose(rng, lang="en", n=60):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "er"]) for _ in range(n))


def table(spark, rows, columns="doc_id long, text string"):
    """Rows with a column named like one that operators make."""
    return spark.createDataFrame(rows, columns).withColumn("score", F.lit("own"))


@pytest.fixture(scope="module")
def texts():
    """Prose, copies with few and many changed words, and odd texts."""
    rng = random.Random(5)
    out = [prose(rng, n=rng.randint(1, 150)) for _ in range(60)]
    for i in range(0, 60, 2):
        words = out[i].split()
        for _ in range(rng.choice([0, 1, 1, 2, 9])):
            words[rng.randrange(len(words))] = "changed"
        out.append(" ".join(words))
    long = " ".join(f"{prose(rng, n=40)} w{i}" for i in range(300))
    return list(enumerate([*out, None, "", " \t\n", "one", "One", "two words", "É è", "a b c d", long, long + " end"]))


def test_words_match_a_plain_split():
    values = ["ab c\tD  x", "", None, "a b é", "\n"]
    words = split_words(pa.array(values), lower=True)
    found = [(d, bytes(words.data[a:b])) for d, a, b in zip(words.doc, words.start, words.end)]
    assert found == [(i, w.lower()) for i, v in enumerate(values) for w in (v or "").encode().split()]


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


@pytest.mark.parametrize(
    "block_tokens,rare_sets,size,percent",
    [(4_000_000, 16, 3, 90), (300, 1, 3, 90), (4_000_000, 1, 5, 80), (4_000_000, 1, 1, 70)],
)
def test_near_copies_match_all_pairs(spark, texts, monkeypatch, block_tokens, rare_sets, size, percent):
    monkeypatch.setattr(jaccard_join, "BLOCK_TOKENS", block_tokens)
    monkeypatch.setattr(jaccard_join, "RARE_SETS", rare_sets)
    sets = {i: shingles(t, size) for i, t in texts}
    least = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    found = jaccard_join.jaccard_components(table(spark, texts), percent / 100, size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), least[i]) for i, s in sets.items()}


def test_repeated_passages_match_a_dictionary(spark, texts):
    words = {i: (t or "").encode().split() for i, t in texts}
    first, want = {}, {}
    for i, w in words.items():
        for at in range(len(w) - 12):
            first.setdefault(tuple(w[at : at + 13]), i)
    for i, w in words.items():
        stay = [True] * len(w)
        for at in range(len(w) - 12):
            if first[tuple(w[at : at + 13])] < i:
                stay[at : at + 13] = [False] * 13
        kept = b" ".join(itertools.compress(w, stay))
        want[i] = (len(w), stay.count(False), kept.decode(), hashlib.sha256(kept).hexdigest())
    assert any(removed for _, removed, *_ in want.values())
    assert {r[0]: tuple(r[1:]) for r in remove_repeated_passages(table(spark, texts)).collect()} == want


def test_sorted_numbers_are_found():
    rng = np.random.default_rng(1)
    for bound, n in ((1 << 64, 500), (3000, 2500), (1 << 40, 1), (10, 0)):
        values = np.unique(rng.integers(0, bound, n, dtype=np.uint64))
        asked = np.concatenate([values, rng.integers(0, bound, 500, dtype=np.uint64)])
        found = SortedNumbers.of(values, bound).find(asked)
        assert np.array_equal(found >= 0, np.isin(asked, values))
        assert np.array_equal(values[found[found >= 0]], asked[found >= 0])


def test_text_scores(spark, texts):
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in texts}
    counts = collections.Counter(w for i, ws in tokens.items() if i % 4 for w in ws)
    total = sum(counts.values())
    rows = score_texts(table(spark, texts), F.col("doc_id") % 4 != 0).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[r.doc_id])
        known = sum(w in counts for w in tokens[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), known, total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_text_scores_do_not_depend_on_the_number_of_shards(spark, texts, monkeypatch):
    """The words of the texts, not the files they lie in, decide how many shards there are."""
    some = table(spark, texts[:60])
    scores = lambda: {r.doc_id: r for r in score_texts(some, F.col("doc_id") % 4 != 0).collect()}
    few = scores()
    monkeypatch.setattr(language_model, "WORDS_PER_SHARD", 200)
    monkeypatch.setattr(language_model, "WAITING_KEYS", 10)
    for doc_id, r in scores().items():
        assert r[:5] == few[doc_id][:5] and r.base_score == pytest.approx(few[doc_id].base_score)
        assert r.score == pytest.approx(few[doc_id].score, abs=0.024 * r.n_tokens)


@pytest.mark.parametrize("common", [1 << 18, 5, 0])
def test_text_probability_matches_plain_counts(spark, texts, monkeypatch, common):
    """The chances of all words after any word add up to 1, and scores are their products, however few words are common."""
    monkeypatch.setattr(language_model, "COMMON_WORDS", common)
    tokens = {i: ["<s>", *(t or "").encode().lower().split(), "</s>"] for i, t in texts if len(t or "") < 2000}
    train = [words for i, words in tokens.items() if i % 4]
    pairs = collections.Counter(p for words in train for p in zip(words, words[1:]))
    single = collections.Counter(w for words in train for w in words[1:])
    context = collections.Counter(w for words in train for w in words[:-1])
    share, size = language_model.PAIR_SHARE, single.total() + len(single) + 1

    def chance(before, word):
        alone = (single[word] + 1) / size
        return share * pairs[before, word] / context[before] + (1 - share) * alone if context[before] else alone

    for before in ("<s>", b"the", b"unseen", *list(context)[:20]):
        assert sum(chance(before, word) for word in [*single, "unseen"]) == pytest.approx(1)
    rows = score_texts(table(spark, [(i, t) for i, t in texts if i in tokens]), F.col("doc_id") % 4 != 0).collect()
    for r in rows:
        words = tokens[r.doc_id]
        # Probabilities are kept in 8 bits.
        assert r.score == pytest.approx(sum(math.log10(chance(*p)) for p in zip(words, words[1:])), abs=0.012 * len(words))


def test_language_of_switching_text(spark):
    rng = random.Random(2)
    rows = [(lang, prose(rng, lang)) for lang in WORDS for _ in range(40)]
    model = language.fit_field(rows)
    asked = [(i, prose(rng, lang), lang) for i, lang in enumerate(["en", "de"] * 10)] + [(90, None, "und"), (91, "12 €", "und")]
    docs = table(spark, asked, "doc_id long, text string, lang string")
    found = language.identify_language(docs, model).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found) and len(found) == 22
    mixed = split_words(pa.array([prose(rng, "en", 100) + " " + prose(rng, "de", 100)]))
    best = language.word_chances(model, mixed).argmax(1)
    assert (best == np.repeat([1, 0], 100)).mean() > 0.95
    few = split_words(pa.array(["the und house"]))
    emission, step = language._emissions(model, few), np.exp(model.transitions)
    chance = np.zeros((3, 2))
    for path in itertools.product(range(2), repeat=3):
        weight = np.prod([emission[i, c] * (step[path[i - 1], c] if i else 1) for i, c in enumerate(path)])
        for i, c in enumerate(path):
            chance[i, c] += weight
    assert np.allclose(language.word_chances(model, few), chance / chance.sum(1, keepdims=True))


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_personal_data(spark):
    # Invented addresses and numbers.
    rows = [
        "write to jo.b@mail.example.com or 10.0.0.1, not 300.1.1.1 or 1.2.3.4.5.6.7.8",
        "card 4111 1111 1111 1111 é +1 (555) 555-0199 x@y z@q.org_k@l.m",
        "7536784127813050 4111111111111111", None, "", "a" * 50_000 + "@", "9" * 50_000, " ".join(["u@v.w"] * 700),
    ]
    found = pii.find_personal_data(table(spark, list(enumerate(rows))))
    got = {r.doc_id: r for r in found.select("doc_id", pii.span_list(F.col("base_spans")).alias("spans")).collect()}
    for i, text in enumerate(rows):
        spans = []
        for kind, pattern in PLAIN.items():
            for m in re.finditer(pattern, text or ""):
                digits = re.sub("[^0-9]", "", m.group())
                luhn = sum(int(c) * (1 + k % 2) - 9 * (int(c) * (1 + k % 2) > 9) for k, c in enumerate(digits[::-1])) % 10 == 0
                good = {"email": True, "ip": all(int(p) < 256 for p in m.group().split(".")) if kind == "ip" else 0,
                        "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]
                if good:
                    spans.append((m.start(), list(PLAIN).index(kind), f"{kind}:{m.start()}:{m.end()}"))
        assert got[i].spans == ",".join(s for *_, s in sorted(spans)), text and text[:80]
    clean = {r.doc_id: r.text for r in pii.redact(found).collect()}
    assert clean[0].startswith("write to [EMAIL] or [IP], not 300.1.1.1 or [IP]") and clean[3] is None and clean[6] == rows[6]


def test_personal_data_that_strict_patterns_miss(spark):
    # Invented addresses and numbers.
    rows = {
        "ask jo.k [at] site [dot] org. Thanks": "ask [EMAIL]. Thanks",
        "Lee(at)mail.example.com wrote": "[EMAIL] wrote",
        "tel. (555) 555-0199 or 555-555-0123.": "tel. [PHONE] or [PHONE].",
        "from 1-555-555-0145, and +1 (555) 555-0100": "from [PHONE], and [PHONE]",
        "12 4111 1111 1111 1111": "12 [CARD]",
        "we open (at) 9.30, order no. 555-555-0123": None,
        "the shop (at) noon. Then 1234 5678 9012 3456": None,
    }
    found = pii.redact(pii.find_personal_data(table(spark, list(enumerate(rows)))))
    assert {r.doc_id: r.text for r in found.collect()} == {i: clean or text for i, (text, clean) in enumerate(rows.items())}
    model = pii.fit(pii.labelled_examples(spark))
    judged = pii.labelled_examples(spark).select("text", "personal", F.explode(pii.proposals(F.col("text"))).alias("p"), "kind")
    judged = judged.where(F.get(F.array(*map(F.lit, pii.KINDS)), F.col("p.kind")) == F.col("kind"))
    wrong = judged.where(pii._accepted(F.col("p"), model) != F.col("personal")).select("text", "kind", "personal", "p.pattern")
    assert judged.count() == pii.labelled_examples(spark).count() and wrong.collect() == []


def test_personal_data_in_a_text_full_of_it(spark):
    # Invented addresses and numbers, some of them masked, between letters of several bytes.
    forms = ["é jo{}@example.org", "ü jo{} [at] site [dot] org", "日本 555-555-0142"]
    parts = [forms[i % 3].format(i) for i in range(60_000)]
    docs = table(spark, [(1, "; ".join(parts)), (2, "")])
    found = pii.find_personal_data(docs)
    clean = {r.doc_id: r.text for r in pii.redact(found).collect()}
    assert clean == {1: "; ".join(["é [EMAIL]", "ü [EMAIL]", "日本 [PHONE]"] * 20_000), 2: ""}


def test_toxicity_on_new_texts(spark):
    rng = random.Random(4)
    bad = ["grumblefool", "snarkwit"]  # invented insults
    rows = [(i % 2, prose(rng) + (f" {rng.choice(bad)} " if i % 2 else " ") + prose(rng)) for i in range(200)]
    asked = [(0, "you GRUMBLEF00L"), (1, prose(rng)), (2, None), (3, ""), (4, "grumblefools"), (5, "a snаrkwit!!!")]
    score = {r.doc_id: r.score for r in score_toxicity(table(spark, asked), fit_lexicon(rows)).collect()}
    assert min(score[0], score[5]) > 0.5 > max(score[i] for i in (1, 2, 3, 4))
    assert fit_lexicon([]).weights == {}


def test_toxicity_learns_words_before_punctuation():
    rng = random.Random(4)
    rows = [(i % 2, prose(rng) + (" grumblefool! " if i % 2 else " really! ") + prose(rng)) for i in range(200)]
    assert set(fit_lexicon(rows).weights) == {"grumblefool"}


def test_sample_with_labels_of_their_own_table(spark):
    docs = table(spark, [*((i, f"text {i}") for i in range(300)), (7, "text 7"), (400, None), (None, "x")])
    labels = table(spark, [*((i, i % 2) for i in range(0, 350)), (400, 1), (None, 1)], "doc_id long, toxic int")
    apart = labelled_sample(docs, "toxic", per_label=20, labels=labels)
    assert apart == labelled_sample(docs.select("doc_id", "text").join(labels, "doc_id"), "toxic", per_label=20)
    assert 20 < len(apart) <= 40 and {(r.label, int(r.text.split()[1]) % 2) for r in apart} == {(0, 0), (1, 1)}


def test_main_text(spark):
    page = (
        '<body><nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies</div><article><h1>Title</h1><p>First &amp;\n one'
        "<p>Second, with <a>a link</a>.<script>x</script></article><aside>More</aside><div id=comments><p>Nice text!</div></body>"
    )
    pages = table(spark, [(1, page), (2, None), (3, ""), (4, "<nav>x</nav>")], "page_id long, html string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == {1: "Title\nFirst & one\nSecond, with a link.", 2: "", 3: "", 4: ""}
    assert extract("<div>" * 3000 + "deep") == "deep"


def test_main_text_keeps_parts_named_after_their_headlines():
    words = "words of the article " * 20
    parts = "".join(f'<h2 id="{name}">About {name}</h2><p>{words}</p>' for name in ("pagination", "cookies", "search", "comments"))
    section = f'<section id="navigation"><h2>Finding the way</h2><p>{words}</p></section>'
    formula = "<p>Energy is <math><mi>E</mi><mo>=</mo><mi>m</mi><annotation>E=m</annotation></math>.</p>"
    menus = '<div id="navigation"><a href=x>Next page</a></div><div id="comments"><p>Nice text!</div><div id="cookie-notice">We use cookies</div>'
    lines = extract(f"<article><h1>Title</h1>{parts}{section}{formula}{menus}</article>").split("\n")
    assert [line for line in lines if line != words.strip()] == [
        "Title", "About pagination", "About cookies", "About search", "About comments", "Finding the way", "Energy is E=m.",
    ]


def test_main_text_keeps_short_blocks_beside_long_ones():
    long = "".join(f"<p>{n} {'words of a long section ' * 12}</p>" for n in range(10))
    short = "<h1>A short headline</h1><p>First paragraph.</p>"
    section = "<div><h2>Next</h2><p>Brief.</p><p>Also brief.</p></div>"
    for tag in ("article", "main", "div"):
        lines = extract(f"<ul><li><a href=x>Home</a></ul><{tag}>{short}<div>{long}</div>{section}</{tag}><div>Imprint</div>").split("\n")
        assert lines[:2] == ["A short headline", "First paragraph."] and lines[12:] == ["Next", "Brief.", "Also brief."]
    assert extract(f"<main><h1>Title</h1><article><div>{long}</div></article></main>").startswith("Title\n0 words")


def test_main_text_inside_layouts_named_like_menus():
    text = f"<h1>Title</h1><p>{'words of the page ' * 20}</p><h2 id=related-work>Related work</h2><p>More words.</p>"
    want = extract(f"<article>{text}</article>")
    assert want.startswith("Title\nwords") and want.endswith("Related work\nMore words.")
    side = "<div class='sidebar left'><p>Beside the text</p></div><div class=related-posts><article><p>Teaser</article></div>"
    for name in ("layout has-sidebar", "no-sidebar", "widget", "main-menu"):
        for tag in ("article", "main", "div"):
            assert extract(f'<div class="{name}"><{tag}>{text}</{tag}>{side}</div>') == want, (name, tag)
    assert extract(f"<form id=page><div>{text}</div></form>") == want
    comments = f"<div id=comments><article class=comment-body><p>{'I disagree. ' * 200}</p></article></div>"
    assert extract(f"<article>{text}</article>{comments}") == extract(f"<div>{text}</div>{comments}") == want


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 8)).astype(np.float32)
    vectors[100:160] = vectors[7]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    found = nearest_neighbours(table(spark, rows, "vec_id long, embedding array<float>"), lambda i: i % 20 == 0, k=5).toPandas()
    hits = 0
    for q in range(0, 400, 20):
        score = (vectors.astype(float) * vectors[q]).sum(1)
        score[q] = -np.inf
        own = found[found.query_id == q].sort_values("rank")
        assert list(own["rank"]) == [1, 2, 3, 4, 5]
        hits += len(set(np.lexsort((np.arange(400), -score))[:5]) & set(own.vec_id))
    assert hits >= 90 and found.query_id.nunique() == 20
    assert nearest_neighbours(table(spark, odd, "vec_id long, embedding array<float>").limit(2), lambda i: i % 20 == 0).count() == 0


def test_leaks_with_edits(spark):
    rng = random.Random(8)
    items = [(i, prose(rng, n=30) + f" item{i}") for i in range(6)] + [(6, None), (7, "short")]
    edited = items[1][1].replace("item1", "itm1").upper()
    docs = [(0, f"{prose(rng)} {items[0][1]} {prose(rng)}"), (1, f"x {edited}\n"), (2, prose(rng, "de", 400)), (3, None), (4, "short")]
    found = find_leaks(table(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 0), (1, 1)}


@pytest.mark.parametrize("pairs", [1 << 20, 50])
def test_leaks_of_excerpts_from_any_place(monkeypatch, pairs):
    monkeypatch.setattr(decontaminate, "PAIRS", pairs)
    rng = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyz "
    items = [(i, "".join(rng.choices(letters, k=n)).replace(" ", "x")) for i, n in enumerate((300, 359, 700, 100))]
    passages = Passages.of(items, 0.05)
    texts, want = [], set()
    for i, item in items:
        for size in (80, 90, 240, 300):
            for start in range(0, len(item) - size + 1, 7):
                part = list(item[start : start + size])
                for at in rng.sample(range(size), rng.choice([0, size // 27])):
                    part[at] = rng.choice(["", "#"])
                want.add((len(texts), i))
                texts.append("".join(rng.choices(letters, k=50)) + "".join(part) + "".join(rng.choices(letters, k=50)))
        texts.append(f"{item[:60]} and then {item[-30:]}")
    found = {(doc, item) for doc, item, *_ in find_in(passages, *plain(pa.array(texts)))}
    assert found == want


def plain_edits(part, text):
    """Fewest edits that turn ``part`` into some part of ``text``, one cell at a time."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(part, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (letter != other)))
        row = new
    return min(row)


@pytest.mark.parametrize("pairs", [1 << 20, 50])
def test_leaks_match_alignment_with_every_item(monkeypatch, pairs):
    monkeypatch.setattr(decontaminate, "PAIRS", pairs)
    rng = random.Random(12)
    items = [(i, " ".join(rng.choices(["0,", "1,", "ab", "[0,", "x"], k=28))) for i in range(8)]
    texts = []
    for i in range(60):
        part = list(items[i % 8][1])
        for at in rng.sample(range(len(part)), i // 8):
            part[at] = rng.choice(["", "#", "0"])
        texts.append("0, 0, 0, " * rng.randrange(40) + "".join(part) + " 0, 0, 1," * rng.randrange(9))
    passages = Passages.of(items, 0.05)
    # Only whole items are looked for here; excerpts have a test of their own.
    monkeypatch.setattr(decontaminate, "find_excerpts", lambda *_: [])
    found = {(doc, item) for doc, item, *_ in find_in(passages, *plain(pa.array(texts)))}
    limits = dict(zip(passages.item, passages.edits))
    assert found == {(d, i) for d, text in enumerate(texts) for i, item in items if plain_edits(item, text) <= limits[i]}


def test_leaks_in_long_runs_of_one_sign():
    code = [(i, f"def f{i}(values):\n" + "".join(f"{' ' * 4 * d}for v{d} in values[{i * d}]:\n" for d in range(1, 12)) + "-" * 300) for i in range(40)]
    passages = Passages.of(code, 0.05)
    reindented = code[7][1].replace("    ", "\t  \t  ")
    texts = [" " * 1_000_000, "-" * 1_000_000 + reindented + "\n" * 1_000_000, "(\n" + " " * 40 + ")\n" * 9]
    data, bounds = plain(pa.array(texts))
    assert len(data) < 3000
    assert {(doc, item) for doc, item, *_ in find_in(passages, data, bounds)} >= {(1, 7)}
    assert not [f for f in find_in(passages, data, bounds) if f[0] != 1]


def test_mixing_reaches_targets(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, lang, 50), lang) for i, lang in enumerate(["en"] * 90 + ["de"] * 30)] + [(900, None, None), (901, "", "en")]
    docs = table(spark, rows, "doc_id long, text string, lang string")
    model = fit_domains([(lang, text) for _, text, lang in rows if text])
    mixed = mix_to_targets(docs, model, {"en": 1, "de": 3}).toPandas()
    assert len(mixed) == 122 and (mixed.rate >= 0).all()
    tokens = sum(n * r * np.array(c) for n, r, c in zip(mixed.n_tokens, mixed.rate, mixed.chances))
    assert tokens == pytest.approx([4500, 1500], rel=1e-2)
    assert mix_to_targets(docs.limit(0), model).count() == 0


def test_query_meets_the_leaves_of_a_bin_at_once():
    """A query comes to a bin once, sees only the leaves it visits there, and leaves with its best vectors alone."""
    assert _bins({0: 5, 1: 4, 3: 2, 4: 30, 7: 1}, most=10) == {0: 0, 1: 0, 3: 1, 4: 2, 7: 3}
    held = pd.DataFrame({"id": range(1, 7), "v": [np.array([float(x), 1.0]) for x in (1, 9, 5, 7, 7, 8)], "leaf": [0, 0, 1, 1, 1, 2]})
    asking = pd.DataFrame({"query_id": [20, 5], "v": [np.array([1.0, 0.0])] * 2, "leaves": [[0, 1], [1, 2]]})
    found = _best_in_bin(asking, held, k=2)
    assert sorted(zip(found.query_id, found.vec_id, found.score)) == [(5, 4, 7.0), (5, 6, 8.0), (20, 2, 9.0), (20, 4, 7.0)]
