"""The corpus pipeline and each of its stages on small made-up documents, odd ones among them."""

from __future__ import annotations

import collections
import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, balanced_languages, known_language, one_of_each, without_benchmark, without_personal_data

WORDS = {
    "en": "the of and house water people where light under morning river stone with from they".split(),
    "de": "der und nicht haus wasser menschen wo licht unter morgen fluss stein mit von sie".split(),
    "fr": "le et pas maison eau gens lumiere sous matin riviere pierre avec dans elle nous".split(),
}
# The last columns are named like those that the operators add.
COLUMNS = "doc_id long, text string, lang string, n_chars int, spans string, base_spans int, rate string, copy string, n_tokens string, score int, lang_pred string, `a.b` int"
EXTRA = ("s", 1, "r", "c", "n", 5, "p", 9)


def prose(rng, lang, n=80):
    return " ".join(rng.choices(WORDS[lang], k=n))


def row(doc_id, text, lang=None):
    return (doc_id, text, lang, None if text is None else len(text), *EXTRA)


@pytest.fixture(scope="module")
def corpus():
    """Rows by what is special about them."""
    rng = random.Random(21)
    item = "a question about " + " ".join(f"{w}{i}" for i, w in enumerate(rng.choices(WORDS["en"], k=40)))
    plain = [row(i, prose(rng, lang), lang) for i, lang in enumerate(["en"] * 30 + ["de"] * 12 + ["fr"] * 12)]
    return {
        "item": item,
        "plain": plain,
        "mixed": [row(100, " ".join(prose(rng, lang, 30) for lang in WORDS), "en")],
        "copy": [row(101, plain[3][1] + " end", "en")],
        "repeated": [row(102, prose(rng, "de"), "de")] * 2,
        "leak": [row(103, f"{prose(rng, 'en')} {item} {prose(rng, 'en')}", "en")],
        "personal": [row(104, prose(rng, "en") + " write to jo@example.org now", "en")],
        "odd": [row(105, None), row(106, "", "en"), row(107, "12 34 ... 56")],
    }


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [r for name, part in corpus.items() if name != "item" for r in part]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, corpus["item"]), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(found):
    return collections.Counter(r.doc_id for r in found.collect())


def test_language_stage_keeps_switching_texts(spark, docs, folder):
    kept = known_language(spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(kept) == ids(docs.where("doc_id < 105"))
    assert tuple(kept.where("doc_id = 100").first())[4:] == EXTRA


def test_copies_stage(spark, docs, folder):
    left = ids(one_of_each(spark, docs, folder))
    assert left == {i: 1 for i in ids(docs) if i != 101}


def test_benchmark_stage(spark, docs, folder):
    assert ids(without_benchmark(spark, docs, folder)) == ids(docs.where("doc_id != 103"))


def test_personal_data_stage(spark, docs, folder):
    before = {tuple(r) for r in docs.collect()}
    after = {tuple(r) for r in without_personal_data(spark, docs, folder).collect()}
    (old,), (new,) = before - after, after - before
    assert new[1] == old[1].replace("jo@example.org", "[EMAIL]") and new[3] == len(new[1]) and new[4:] == EXTRA


def test_mixing_stage_evens_out_languages(spark, docs, folder):
    mixed = balanced_languages(spark, docs, folder)
    assert mixed.columns == docs.columns
    tokens = collections.Counter()
    for r in mixed.where("doc_id < 100").collect():
        tokens[r.lang] += len(r.text.split())
    assert max(tokens.values()) < 1.7 * min(tokens.values())
    fewer = docs.drop("rate", "copy", "n_tokens")
    assert balanced_languages(spark, fewer, folder).columns == [*fewer.columns, "n_tokens", "rate", "copy"]


@pytest.mark.parametrize("stage", [function for _, function in STAGES])
def test_stages_take_empty_tables(spark, docs, folder, stage):
    found = stage(spark, docs.limit(0), folder)
    assert found.columns == docs.columns and found.count() == 0


def test_whole_pipeline(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    texts = {r.doc_id: r.text for r in found.collect()}
    assert not set(texts) & {101, 103, 105, 106, 107}
    assert "[EMAIL]" in texts.get(104, "[EMAIL]")
