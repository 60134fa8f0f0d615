"""Retrieval: question text -> vector -> nearest stored texts -> one context string."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorfeed.functions.text import flatten_newlines
from vectorfeed.models.calls import embed_column
from vectorfeed.operators.answers import (
    LOOKUP_PARAM,
    LOOKUP_PATH,
    default_empty_context,
    extract_questions,
    render_context,
)
from vectorfeed.operators.ivf import DEFAULT_NPROBE
from vectorfeed.operators.lasting_index import LastingIndex
from vectorfeed.operators.rows import keep_where
from vectorfeed.operators.search import collect_hit_texts, fetch_output_fields, search_exact
from vectorfeed.operators.store import check_rows, distinct_ids
from vectorfeed.schemas import DEFAULT_TOP_K, EMBEDDING_DIM, MAX_TEXT_LENGTH


def accepted_rows(rows: DataFrame, dim: int = EMBEDDING_DIM, max_length: int = MAX_TEXT_LENGTH, also: tuple = ()) -> DataFrame:
    """The rows a store accepts from a table of embedded texts, one per distinct id, with the columns ``also``."""
    checked = check_rows(distinct_ids(rows), dim, max_length)
    return keep_where(checked, F.col("status") == "stored").select("id", "batch_id", "text", "embedding", *also)


def hits_with_texts(
    question_vectors: DataFrame, stored: DataFrame, k: int = DEFAULT_TOP_K, hits: DataFrame | None = None, texts: DataFrame | None = None
) -> DataFrame:
    """Ranked hits with their stored text (exact search unless ``hits`` are given).

    ``texts`` (``id, text``) is where the texts are, if not in ``stored``.
    """
    if hits is None:
        hits = search_exact(question_vectors, stored.select("id", "embedding"), k)
    return fetch_output_fields(hits, stored if texts is None else texts, ["text"])


def search_lasting_index(
    index: LastingIndex, question_vectors: DataFrame, stored: DataFrame, texts: DataFrame, k: int = DEFAULT_TOP_K, nprobe: int = DEFAULT_NPROBE
) -> DataFrame:
    """Ranked hits with their text (``query_id, rank, id, score, text``) through the index kept with a collection.

    ``stored``: the collection's ``id, batch_id, embedding``; ``texts``: its
    ``id, text``, read for hits alone.  The search trains an index only where
    there is none yet, and otherwise leaves it as it is: rows stored since its
    last update are scored exactly.  An empty collection gives no hits.
    """
    if index.note() is None:
        index.update(stored)
    if index.note() is None:
        return hits_with_texts(question_vectors, stored, k, texts=texts)
    return fetch_output_fields(index.search(question_vectors, stored, k, nprobe), texts, ["text"])


def contexts(questions: DataFrame, question_vectors: DataFrame, hits: DataFrame) -> DataFrame:
    """``query_id, question, texts, error, context, n_chars`` for every asked question."""
    texts = collect_hit_texts(hits)
    return render_context(default_empty_context(questions, question_vectors, texts))


def retrieve(
    log: DataFrame,
    question_vectors: DataFrame,
    stored: DataFrame,
    k: int = DEFAULT_TOP_K,
    hits: DataFrame | None = None,
    texts: DataFrame | None = None,
) -> DataFrame:
    """``query_id, question, context, n_chars, error`` for every logged question.

    The vectors are embedded once per distinct question upstream; texts are
    fetched only after ranking.
    """
    questions = extract_questions(log)
    ranked = hits_with_texts(question_vectors, stored, k, hits, texts)
    return contexts(questions, question_vectors, ranked).select("query_id", "question", "context", "n_chars", "error")


def embed_questions(questions: DataFrame, embedder) -> DataFrame:
    """``query_id, question, embedding, error``; each distinct question text is embedded once.

    The model input is the question with line feeds turned into spaces,
    with no prefix and no trimming.  Equal questions share one result.
    """
    asked = keep_where(questions, F.col("question").isNotNull())
    distinct = asked.select("question").distinct().withColumn("model_input", flatten_newlines(F.col("question")))
    embedded = embed_column(distinct, embedder).select("question", "embedding", "error")
    return asked.join(embedded, "question", "left").select("query_id", "question", "embedding", "error")


def live_question_vectors(log: DataFrame, known: DataFrame | None, embedder, work_path: str) -> DataFrame:
    """``query_id, embedding`` for the questions of ``log`` alone.

    Vectors in ``known`` are taken as they are.  With an ``embedder``, the
    questions that have none are embedded, each distinct one once; the result
    is written to ``work_path``, which the caller owns, before it is used.
    """
    spark = log.sparkSession
    questions = keep_where(extract_questions(log), F.col("question").isNotNull())
    if known is None:
        known = spark.createDataFrame([], "query_id long, embedding array<float>")
    found = known.select("query_id", "embedding").join(questions, "query_id", "left_semi")
    if embedder is not None:
        usable = keep_where(found, F.col("embedding").isNotNull())
        new = embed_questions(questions.join(usable, "query_id", "left_anti"), embedder)
        found = usable.unionByName(new.select("query_id", "embedding"))
    found.write.mode("overwrite").parquet(work_path)
    return spark.read.parquet(work_path)


def retrieve_get_requests(
    log: DataFrame, lookup_vectors: DataFrame, stored: DataFrame, k: int = DEFAULT_TOP_K, texts: DataFrame | None = None
) -> DataFrame:
    """The store's lookup for logged ``/get?query=`` requests: ``query_id, query, reply, error``.

    ``lookup_vectors``: ``query_id, embedding``, from the model that embedded
    the stored texts (``embed_questions`` makes them).
    """
    queries = extract_questions(log, LOOKUP_PATH, LOOKUP_PARAM)
    found = contexts(queries, lookup_vectors, hits_with_texts(lookup_vectors, stored, k, texts=texts))
    return found.select("query_id", F.col("question").alias("query"), F.col("context").alias("reply"), "error")
