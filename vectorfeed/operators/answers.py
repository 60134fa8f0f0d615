"""Question and answer operators: from request URLs to contexts, chat requests and answers.

A streamed chat response is event-stream text: lines of ``data: {json}``
whose ``choices[].delta.content`` pieces make up the answer.  Parsing a body
is a per-row expression (split into lines, check, explode choices), so
assembling an answer needs no shuffle: the pieces are joined inside the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorfeed.functions.json import is_one_json_value, mark_strings
from vectorfeed.functions.url import query_param
from vectorfeed.functions.vectors import vector_problem
from vectorfeed.operators.rows import keep_where
from vectorfeed.schemas import EMBEDDING_DIM

# Defaults of the question service: request path, parameter, chat model and prompt.
QUESTION_PATH = "/query"
QUESTION_PARAM = "question"
LOOKUP_PATH = "/get"
LOOKUP_PARAM = "query"
CHAT_MODEL = "LM Studio Community/Meta-Llama-3-8B-Instruct-GGUF"
INSTRUCTION = "Given the following context, perform query and reply with results: "
TEMPERATURE = 0.5
MAX_TOKENS = -1

LINE_BREAK = r"\r\n|\r|\n"
EVENT_PREFIX = "data: "


def extract_questions(log: DataFrame, path: str = QUESTION_PATH, param: str = QUESTION_PARAM) -> DataFrame:
    """``(query_id, question)`` per distinct query_id; NULL when the URL has no usable question."""
    return log.dropDuplicates(["query_id"]).select("query_id", query_param(F.col("url"), path, param).alias("question"))


def retrieval_error(embedding: Column, has_vector: Column, n_hits: Column, dim: int = EMBEDDING_DIM) -> Column:
    """Why a question has no hits: ``no_vector``, ``bad_vector``, ``no_hits``, or NULL."""
    return (
        F.when(~has_vector | embedding.isNull(), F.lit("no_vector"))
        .when(vector_problem(embedding, dim).isNotNull(), F.lit("bad_vector"))
        .when(F.coalesce(n_hits, F.lit(0)) == 0, F.lit("no_hits"))
    )


def default_empty_context(
    questions: DataFrame,
    question_vectors: DataFrame,
    hit_texts: DataFrame,
    dim: int = EMBEDDING_DIM,
) -> DataFrame:
    """Every asked question with its hit texts (empty when none) and the reason for none.

    ``questions``: ``query_id, question`` (NULL questions are dropped);
    ``hit_texts``: ``query_id, texts, n_hits`` from ``collect_hit_texts``.
    """
    asked = keep_where(questions, F.col("question").isNotNull())
    vectors = question_vectors.select("query_id", "embedding", F.lit(True).alias("_has_vector"))
    joined = asked.join(vectors, "query_id", "left").join(hit_texts, "query_id", "left")
    return joined.select(
        "query_id",
        "question",
        F.coalesce(F.col("texts"), F.array().cast("array<string>")).alias("texts"),
        retrieval_error(F.col("embedding"), F.coalesce(F.col("_has_vector"), F.lit(False)), F.col("n_hits"), dim).alias(
            "error"
        ),
    )


def render_context(contexts: DataFrame) -> DataFrame:
    """Add ``context`` (compact JSON array of the texts) and ``n_chars`` (its code points)."""
    return contexts.withColumn("context", F.to_json(F.col("texts"))).withColumn(
        "n_chars", F.char_length("context").cast("int")
    )


def build_chat_requests(
    contexts: DataFrame,
    model: str = CHAT_MODEL,
    instruction: str = INSTRUCTION,
    temperature: float = TEMPERATURE,
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """One streaming chat request per question: system = instruction + context, user = question."""
    messages = F.array(
        F.struct(F.lit("system").alias("role"), F.concat(F.lit(instruction), F.col("context")).alias("content")),
        F.struct(F.lit("user").alias("role"), F.col("question").alias("content")),
    )
    return contexts.select(
        "query_id",
        F.lit(model).alias("model"),
        messages.alias("messages"),
        F.lit(float(temperature)).cast("double").alias("temperature"),
        F.lit(int(max_tokens)).cast("int").alias("max_tokens"),
        F.lit(True).alias("stream"),
    )


def request_json(requests: DataFrame) -> Column:
    """The request body as JSON text, the way it is posted to the chat endpoint."""
    return F.to_json(F.struct("model", "messages", "temperature", "max_tokens", "stream"))


def _line_chunks(line: Column, line_no: Column) -> Column:
    """Chunks of one line: ``ARRAY<STRUCT<line_no, choice_no, content>>`` (empty when skipped)."""
    text = F.when(line.startswith(EVENT_PREFIX), F.substr(line, F.lit(len(EVENT_PREFIX) + 1))).otherwise(line)
    parsed = F.try_parse_json(text)
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), text.rlike(r"^\s*\{"))
    usable = (text != F.lit("")) & is_one_json_value(text) & is_object

    def content_of(choice: Column) -> Column:
        content = F.variant_get(choice, "$.delta.content", "variant")
        is_text = F.schema_of_variant(content) == F.lit("STRING")
        return F.when(is_text, F.variant_get(choice, "$.delta.content", "string")).otherwise(F.lit(""))

    contents = F.when(
        parsed.isNotNull(), F.transform(F.try_variant_get(parsed, "$.choices", "array<variant>"), content_of)
    ).otherwise(_contents_with_repeated_names(text))
    numbered = F.transform(
        contents, lambda c, i: F.struct(line_no.alias("line_no"), i.alias("choice_no"), c.alias("content"))
    )
    return F.when(usable & contents.isNotNull(), numbered).otherwise(
        F.array().cast("array<struct<line_no:int,choice_no:int,content:string>>")
    )


def _contents_with_repeated_names(text: Column) -> Column:
    """The content of every choice where a field name repeats, which no variant can hold: the last value counts."""
    choices = F.from_json(text, "choices ARRAY<STRING>")["choices"]
    marked = F.from_json(mark_strings(text), "schoices ARRAY<STRING>")["schoices"]

    def content_of(choice: Column, marked_choice: Column) -> Column:
        content = F.from_json(choice, "delta STRUCT<content: STRING>")["delta"]["content"]
        mark = F.from_json(marked_choice, "sdelta STRUCT<scontent: STRING>")["sdelta"]["scontent"]
        return F.coalesce(F.when(mark.startswith("s"), content), F.lit(""))

    return F.zip_with(choices, marked, content_of)


def completion_chunks(body: Column) -> Column:
    """All chunks of a streamed body in line and choice order (empty for NULL or no chunks).

    Lines split on CRLF, LF or CR and are numbered from 0; one leading
    ``data: `` is removed; a line is used only when it is one complete JSON
    object with an array ``choices``; a choice's content is its
    ``delta.content`` when that is a string, else ''.
    """
    lines = F.split(body, LINE_BREAK, -1)
    per_line = F.transform(lines, lambda line, i: _line_chunks(line, i))
    return F.coalesce(F.flatten(per_line), F.array().cast("array<struct<line_no:int,choice_no:int,content:string>>"))


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per (query_id, attempt); repeated rows are copies."""
    return responses.dropDuplicates(["query_id", "attempt"])


def explode_completion_chunks(responses: DataFrame) -> DataFrame:
    """One row per choice of each valid chunk line of each distinct response."""
    return (
        distinct_responses(responses)
        .where(F.col("body").isNotNull())
        .select("query_id", "attempt", F.inline(completion_chunks(F.col("body"))))
        .select("query_id", "attempt", "line_no", "choice_no", "content")
    )


def assemble_answers(responses: DataFrame) -> DataFrame:
    """The answer text of each distinct response, with its status and error beside it.

    The pieces are joined in line then choice order with nothing between
    them; a body without chunks (empty, NULL or an error) gives ''.
    """
    answer = F.array_join(F.transform(completion_chunks(F.col("body")), lambda c: c["content"]), "")
    return distinct_responses(responses).select(
        "query_id", "attempt", F.coalesce(answer, F.lit("")).alias("answer"), "status", "error"
    )


def final_answers(answers: DataFrame) -> DataFrame:
    """One answer per question: its last attempt with status 200, else its last attempt."""
    preference = F.struct(F.coalesce(F.col("status") == 200, F.lit(False)), F.col("attempt"))
    chosen = answers.groupBy("query_id").agg(
        F.max_by(F.struct("attempt", "answer", "status", "error"), preference).alias("_pick"),
        F.countDistinct("attempt").cast("int").alias("attempts"),
    )
    return chosen.select(
        "query_id",
        F.col("_pick.attempt").alias("attempt"),
        "attempts",
        F.col("_pick.answer").alias("answer"),
        F.col("_pick.status").alias("status"),
        F.col("_pick.error").alias("error"),
    )


def attempts_report(responses: DataFrame) -> DataFrame:
    """Chat calls per attempt number and HTTP status: ``attempt, status, n, n_error, n_empty_answer``.

    Counts distinct (query_id, attempt) responses; ``n_error`` have a client
    error, ``n_empty_answer`` assemble to ''.  It shows how often the model
    endpoint fails, times out (NULL status) or answers with an empty stream.
    """
    answers = assemble_answers(responses)
    return answers.groupBy("attempt", "status").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("error").alias("n_error"),
        F.count(F.when(F.col("answer") == F.lit(""), F.lit(1))).alias("n_empty_answer"),
    )
