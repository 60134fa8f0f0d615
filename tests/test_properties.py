"""Property tests: native column rules against plain Python statements of the same rules.

The generated URLs and texts are made up for the tests.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vectorfeed.functions.json import is_json_object
from vectorfeed.operators.answers import extract_questions

WHITE = set(" \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0                　")


def decode(value: str):
    out, i, raw = bytearray(), 0, value.encode("utf-8")
    while i < len(raw):
        c = raw[i : i + 1]
        if c == b"%":
            h = raw[i + 1 : i + 3]
            if len(h) < 2 or not all(ch in b"0123456789abcdefABCDEF" for ch in h):
                return None
            out.append(int(h, 16))
            i += 3
        else:
            out += b" " if c == b"+" else c
            i += 1
    try:
        return out.decode("utf-8")
    except UnicodeDecodeError:
        return None


def question(url: str):
    if "?" not in url:
        return None
    path, rest = url.split("?", 1)
    if path != "/query":
        return None
    for item in rest.split("#", 1)[0].split("&"):
        name, _, value = item.partition("=")
        if name != "question":
            continue
        text = decode(value)
        if text is not None and all(ch in WHITE for ch in text):
            continue
        return text
    return None


PIECES = st.sampled_from(
    ["question=", "question", "q=", "&", "#", "=", "+", "%20", "%2", "%C3%AB", "%C3", "%E2%80%A8", "%0A", "%", "a", "Zoë", " ", "　", "?", "%EF%BF%BD", "x=1"]
)
URLS = st.builds(lambda p, parts: p + "".join(parts), st.sampled_from(["/query?", "/query", "/Query?", "/get?", "/query?question="]), st.lists(PIECES, max_size=8))


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(URLS, min_size=150, max_size=150))
def test_extract_questions_matches_python(spark, urls):
    log = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "query_id long, url string")
    got = {r["query_id"]: r["question"] for r in extract_questions(log).collect()}
    for i, url in enumerate(urls):
        assert got[i] == question(url), url


def python_is_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


JSON_PIECES = st.sampled_from(['{', '}', '[', ']', '"a"', ':', ',', '1', '1.5', 'true', 'null', ' ', '"x\\"y"', 'junk', '{"a":1}', '\n'])


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(JSON_PIECES, max_size=9).map("".join), min_size=300, max_size=300))
def test_is_json_object_matches_python(spark, texts):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = {r["i"]: r["ok"] for r in df.select("i", is_json_object(F.col("t")).alias("ok")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == python_is_object(text), text
