"""Questions from URLs, contexts, chat requests, streamed responses and answers.

All URLs, questions and response bodies here are made up for the tests.
"""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle
from vectorfeed.operators import answers as ans

URL_CASES = [
    ("/query?question=who+is%20Zo%C3%AB", "who is Zoë"),
    ("/query?question=first&question=second", "first"),
    ("/query?question=&question=second", "second"),
    ("/query?x=1&question=R%26D", "R&D"),
    ("/query?question=R&D", "R"),
    ("/query?question=", None),
    ("/query?question=100%", None),
    ("/other?question=x", None),
    ("/query?question=%E&question=ok", None),
    ("/query?question=%C3%28", None),
    ("/query?question=+%20+&question=%20%20who%20%20", "  who  "),
    ("/query?q=x", None),
    ("/Query?question=x", None),
    ("/query?question=a%2Bb#frag&question=z", "a+b"),
    ("/query?question", None),
    ("/query", None),
    ("/query?question=%EF%BF%BD", "�"),
    ("/query?question=line%0Afeed", "line\nfeed"),
]


def test_extract_questions(spark):
    log = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(URL_CASES)], "query_id long, url string")
    got = {r["query_id"]: r["question"] for r in ans.extract_questions(log).collect()}
    for i, (url, want) in enumerate(URL_CASES):
        assert got[i] == want, url


def test_lookup_path_and_parameter(spark):
    log = spark.createDataFrame([(1, "/get?query=a+b"), (2, "/query?query=x")], "query_id long, url string")
    got = {r["query_id"]: r["question"] for r in ans.extract_questions(log, "/get", "query").collect()}
    assert got == {1: "a b", 2: None}


BODIES = [
    (
        'data: {"choices":[{"delta":{"role":"assistant"}}]}\n\ndata: {"choices":[{"delta":{"content":"Two "}}]}\n\n'
        'data: {"choices":[{"delta":{"content":"rows"}}]}\n\ndata: [DONE]\n',
        "Two rows",
    ),
    ('{"choices":[{"delta":{"content":"a"}}]}\r\n{"choices":[{"delta":{"content":"b"}}]}\r\n', "ab"),
    ('data: {"choices":[{"delta":{"content":"y"}},{},{"delta":{"content":"x"}}]}', "yx"),
    ('data: [DONE]\n: ping\ndata: {"choices":[{"delta":{"content":"late"}}]}', "late"),
    ('data:{"choices":[{"delta":{"content":"lost"}}]}', ""),
    ('data: {"choices":[{"delta":{"content":"cut"}}]', ""),
    ('data: {"choices":[{"delta":{"content":"tail"}}]} junk', ""),
    ('{"error":"no model"}', ""),
    ("", ""),
    ('data: {"choices":[{"delta":{"content":null}}]}', ""),
    ('data: {"choices":[{"delta":{"content":5}},{"delta":{"content":"ok"}}]}', "ok"),
    (None, ""),
]


def responses(spark, bodies):
    rows = [(i, 1, 200, b, None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "query_id long, attempt int, status int, body string, error string")


def test_assemble_answers_cases(spark):
    got = {r["query_id"]: r["answer"] for r in ans.assemble_answers(responses(spark, [b for b, _ in BODIES])).collect()}
    for i, (_, want) in enumerate(BODIES):
        assert got[i] == want, BODIES[i][0]


def test_explode_numbers_lines_and_choices(spark):
    rows = ans.explode_completion_chunks(responses(spark, [BODIES[0][0], BODIES[2][0], None])).collect()
    got = sorted((r["query_id"], r["line_no"], r["choice_no"], r["content"]) for r in rows)
    assert got == [(0, 0, 0, ""), (0, 2, 0, "Two "), (0, 4, 0, "rows"), (1, 0, 0, "y"), (1, 0, 1, ""), (1, 0, 2, "x")]


def test_final_answers_prefers_last_success(spark):
    rows = [
        (1, 1, 500, "{}", "server"),
        (1, 2, 200, 'data: {"choices":[{"delta":{"content":"ok"}}]}', None),
        (1, 3, None, None, "timeout"),
        (2, 1, 503, "x", "busy"),
        (2, 2, 429, "y", "slow"),
        (2, 2, 429, "y", "slow"),
    ]
    df = spark.createDataFrame(rows, "query_id long, attempt int, status int, body string, error string")
    got = {r["query_id"]: tuple(r) for r in ans.final_answers(ans.assemble_answers(df)).collect()}
    assert got[1] == (1, 2, 3, "ok", 200, None)
    assert got[2] == (2, 2, 2, "", 429, "slow")


def test_context_rendering_and_requests(spark):
    texts = ['say "hi"\n', "Zoë\\", "\x01"]
    df = spark.createDataFrame([(1, "q?", texts, None), (2, "empty", [], "no_hits")], "query_id long, question string, texts array<string>, error string")
    rendered = {r["query_id"]: r for r in ans.render_context(df).collect()}
    assert rendered[1]["context"] == json.dumps(texts, ensure_ascii=False, separators=(",", ":"))
    assert rendered[1]["n_chars"] == len(rendered[1]["context"])
    assert rendered[2]["context"] == "[]"
    req = ans.build_chat_requests(ans.render_context(df)).where("query_id = 1").first()
    assert [(m["role"], m["content"]) for m in req["messages"]] == [("system", ans.INSTRUCTION + rendered[1]["context"]), ("user", "q?")]
    assert (req["temperature"], req["max_tokens"], req["stream"]) == (0.5, -1, True)


# The client below runs inside Python workers, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def as_event_stream(text: str, piece: int, line_break: str) -> str:
    """An event-stream body carrying ``text`` in chunks of ``piece`` characters."""
    lines = ['data: {"choices":[{"index":0,"delta":{"role":"assistant"}}]}']
    for start in range(0, len(text), piece):
        chunk = {"choices": [{"index": 0, "delta": {"content": text[start : start + piece]}}]}
        lines.append("data: " + json.dumps(chunk, ensure_ascii=start % 2 == 0))
    lines += ['data: {"choices":[{"index":0,"delta":{},"finish_reason":"stop"}]}', "data: [DONE]"]
    return (line_break * 2).join(lines) + line_break


def test_assistant_turns_survive_chunking(spark, small_dir):
    import os

    turns = (
        spark.read.parquet(os.path.join(small_dir, "conversations.parquet"))
        .where("role = 'assistant' AND text IS NOT NULL")
        .select("conv_id", "turn", "text")
        .collect()
    )
    assert turns
    rows, want = [], {}
    for i, turn in enumerate(turns):
        body = as_event_stream(turn["text"], piece=1 + i % 13, line_break=["\n", "\r\n", "\r"][i % 3])
        rows.append((i, 1, 200, body, None))
        want[i] = turn["text"]
    df = spark.createDataFrame(rows, "query_id long, attempt int, status int, body string, error string")
    got = {r["query_id"]: r["answer"] for r in ans.assemble_answers(df).collect()}
    assert got == want
