"""Jobs over a folder of named tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

The tables are ``change_records`` (broker records of the change feed),
``people_current`` (the collection as read at the end of the feed),
``embedded_texts`` (embedder output waiting to be stored), ``query_log``
(requests to the question service), ``question_vectors`` (question
embeddings) and ``completions`` (streamed chat responses).

Jobs that must write something (quarantine tables, the collection, the
index, model responses, stream checkpoints) write under a new folder inside
the session's ``spark.checkpoint.dir`` and return what they wrote, read back.
Model-dependent jobs use the offline hashing embedder and stub chat client;
pass other clients to the functions in ``plans`` and ``streaming`` to use real
models.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorfeed.models.calls import embed_column
from vectorfeed.models.chat import StubChatClient
from vectorfeed.models.embedders import HashingEmbedder
from vectorfeed.operators import answers as ans
from vectorfeed.operators import changes as ch
from vectorfeed.operators import fields, history, ivf
from vectorfeed.operators import search as srch
from vectorfeed.operators import store as st
from vectorfeed.operators.lasting_index import LastingIndex
from vectorfeed.operators.sequence import with_dense_sequence
from vectorfeed.plans import answering, documents, ingest, retrieval, tracing
from vectorfeed.plans.documents import merge_document_state
from vectorfeed.session import ship_package, work_dir
from vectorfeed.sources.change_stream import read_change_stream as change_stream
from vectorfeed.sources.collection import VectorCollection
from vectorfeed.sources.tables import read_table, stream_place
from vectorfeed.streaming.answers import start_answer_stream, start_live_service
from vectorfeed.streaming.ingest import start_ingest_stream


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_records", spread_rows=True)


def _record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    source, pattern = stream_place(spark, data_dir, "change_records")
    return change_stream(spark, source, file_pattern=pattern)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people_current", spread_rows=True)


def _stored(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``columns`` of what a store of ``embedded_texts`` holds: its accepted rows, written once and read back.

    Searches read the vectors several times (block sizes, scans); reading
    written ones keeps the deduplication and checks from running again each
    time, and cuts the lineage.  Searches take the texts of their hits from
    ``_texts``, so that texts are not copied.
    """
    path = work_dir(spark, "stored")
    rows = retrieval.accepted_rows(read_table(spark, data_dir, "embedded_texts", spread_rows=True))
    rows.select(*(columns or ("id", "batch_id", "embedding"))).write.parquet(path)
    return spark.read.parquet(path)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embedded_texts").select("id", "text")


# ---------------------------------------------------------------- change feed


def decode_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's value bytes as UTF-8 text, with partition and offset."""
    return ch.decode_value(_records(spark, data_dir))


def extract_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's envelope payload, NULL when the envelope is missing or malformed."""
    return ch.extract_payload(_records(spark, data_dir))


def parse_full_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's operation and full document as a name-to-text map."""
    return ch.parse_full_document(_records(spark, data_dir))


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome per distinct record; rejected records are written to a quarantine table.

    The outcomes are written once, split into ``outcome=good`` and
    ``outcome=rejected``; the second folder is the quarantine table.
    """
    path = work_dir(spark, "quarantine")
    outcomes = ch.quarantine_bad_records(_records(spark, data_dir))
    labelled = outcomes.withColumn("outcome", F.when(F.col("reason").isNull(), "good").otherwise("rejected"))
    labelled.write.partitionBy("outcome").parquet(path)
    return spark.read.parquet(path).select("partition", "offset", "reason", "doc", "raw_value")


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records per topic and outcome (NULL reason = good)."""
    return ch.quarantine_report(_records(spark, data_dir))


def render_document_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted compact JSON text of each good record's document."""
    return ch.render_document_text(_records(spark, data_dir))


def render_document_repr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Python-literal text of each good record's document, as the store keeps it."""
    return ch.render_document_repr(_records(spark, data_dir))


def lookup_full_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each update event with the current document text of its oid (NULL if gone)."""
    updates = ch.update_events(_records(spark, data_dir))
    return ch.lookup_full_document(updates, _current(spark, data_dir), work_dir(spark, "updates"))


def snapshot_as_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One insert event per document of the current collection."""
    return ch.snapshot_as_inserts(_current(spark, data_dir))


def scope_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the source namespace with the topic they are routed to."""
    return ch.scope_change_feed(_records(spark, data_dir))


def encode_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot events encoded as broker records, also written with the broker schema.

    The written records are numbered 0.. in oid order on partition 0 and
    stamped with the time the collection was read.
    """
    current = _current(spark, data_dir)
    encoded = ch.encode_change_records(ch.snapshot_as_inserts(current))
    stamped = encoded.join(current.select("oid", F.col("read_at").alias("timestamp")), "oid")
    numbered = with_dense_sequence(stamped, [F.col("oid")])
    numbered.select(
        "key",
        "value",
        "topic",
        F.lit(0).cast("int").alias("partition"),
        (F.col("seq") - 1).alias("offset"),
        "timestamp",
        F.lit(0).cast("int").alias("timestampType"),
    ).write.parquet(work_dir(spark, "encoded_records"))
    return encoded


def copy_existing_then_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capture as configured: existing documents as inserts, then in-scope changes, numbered."""
    parts = ch.copy_existing_changes(
        _current(spark, data_dir), _records(spark, data_dir), work_path=work_dir(spark, "changes")
    )
    numbered = with_dense_sequence(parts, ch.sequence_order())
    return numbered.select("seq", "source", "partition", "offset", "operation", "oid", "doc")


def drop_redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records with copies and redeliveries removed, all columns unchanged."""
    return ch.drop_redelivered_records(_records(spark, data_dir))


def latest_document_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row per document after merging the feed into a state table keyed by oid."""
    return merge_document_state(_records(spark, data_dir), work_dir(spark, "document_state"))


def document_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each document with the period in which it held."""
    return history.document_history(_records(spark, data_dir))


def reconcile_feed_with_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's state by the feed against the source collection, to see whether the feed lost changes."""
    return history.reconcile_documents(latest_document_state(spark, data_dir), _current(spark, data_dir))


def document_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields of the current documents: value types, how often, and how many different values."""
    return fields.document_field_profile(_current(spark, data_dir))


def documents_as_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current documents as one typed table, with the fields that do not fit their column."""
    return fields.documents_as_table(_current(spark, data_dir))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 64-bit id per distinct (partition, offset)."""
    return ch.assign_ids(_records(spark, data_dir))


def read_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change records from the first one into a Parquet sink, and read it back."""
    base = work_dir(spark, "change_stream")
    records = _record_stream(spark, data_dir)
    query = (
        records.writeStream.format("parquet")
        .option("path", os.path.join(base, "records"))
        .option("checkpointLocation", os.path.join(base, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(records.schema).parquet(os.path.join(base, "records"))


# ---------------------------------------------------------------- storage


def pack_dynamic_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undeclared columns of each stored row as a name-to-text map."""
    rows = st.distinct_ids(read_table(spark, data_dir, "embedded_texts"))
    return st.pack_dynamic_fields(rows).select("id", "extra")


def flatten_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored text and the embedder input made from it (line feeds as spaces)."""
    rows = st.distinct_ids(read_table(spark, data_dir, "embedded_texts"))
    return st.model_input(rows).select("id", "text", "model_input")


def validate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome per distinct id; refused rows are written to a rejects table."""
    rows = st.check_rows(st.distinct_ids(read_table(spark, data_dir, "embedded_texts")))
    path = work_dir(spark, "validated")
    rows.write.partitionBy("status").parquet(path)
    rows = spark.read.parquet(path)
    return rows.select("id", "status", "reason", "n_bytes")


def _filled_collection(spark: SparkSession, data_dir: str) -> VectorCollection:
    collection = VectorCollection(spark, work_dir(spark, "collection")).create()
    collection.append(retrieval.accepted_rows(read_table(spark, data_dir, "embedded_texts", spread_rows=True)))
    return collection


def append_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection after appending the accepted rows by batch."""
    return _filled_collection(spark, data_dir).read().select("id", "batch_id", "text", "embedding")


def load_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored collection, scanned and cached for repeated searches."""
    return _filled_collection(spark, data_dir).load()


def store_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check and store the embedded texts; one outcome per distinct id."""
    collection = VectorCollection(spark, work_dir(spark, "collection"))
    return ingest.store_texts(read_table(spark, data_dir, "embedded_texts"), collection)


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and refused rows per batch and reason."""
    return st.ingest_report(store_texts(spark, data_dir))


def embed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One embedding per stored text (line feeds as spaces), with an error column."""
    rows = st.distinct_ids(read_table(spark, data_dir, "embedded_texts")).where(F.col("text").isNotNull())
    rows = st.model_input(rows.select("id", "text")).repartition(spark.sparkContext.defaultParallelism)
    return embed_column(rows, HashingEmbedder()).select("id", "embedding", "error")


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ingest over every change record as one batch; the resulting collection."""
    collection = VectorCollection(spark, work_dir(spark, "collection"))
    return ingest.ingest_backfill(_records(spark, data_dir), collection, HashingEmbedder())


def store_plain_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, embed and store the texts of ``documents``; one outcome per document."""
    texts = read_table(spark, data_dir, "documents", spread_rows=True)
    rows = texts.select(F.col("doc_id").cast("long").alias("id"), F.lit(0).cast("long").alias("batch_id"), "text")
    collection = VectorCollection(spark, work_dir(spark, "collection"))
    outcomes = ingest.embed_and_store_texts(rows, collection, HashingEmbedder(), work_dir(spark, "embedded"))
    return outcomes.select("id", "n_bytes", "embedded", "status", "reason")


def store_texts_in_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the texts of ``documents`` whatever their length, cut into pieces that the collection takes."""
    texts = read_table(spark, data_dir, "documents", spread_rows=True).select("doc_id", "text")
    collection = VectorCollection(spark, work_dir(spark, "collection"))
    return ingest.store_texts_in_pieces(texts, collection, HashingEmbedder(), work_dir(spark, "pieces"))


def purge_outdated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingested collection with only the text of each document's current version."""
    collection = VectorCollection(spark, work_dir(spark, "collection"))
    ingest.ingest_backfill(_records(spark, data_dir), collection, HashingEmbedder())
    target = VectorCollection(spark, work_dir(spark, "purged"))
    return documents.purge_outdated_texts(collection, latest_document_state(spark, data_dir), target)


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the change records as a stream until all are processed; the resulting collection."""
    base = work_dir(spark, "ingest_stream")
    collection = VectorCollection(spark, os.path.join(base, "collection"))
    records = _record_stream(spark, data_dir)
    query = start_ingest_stream(records, collection, HashingEmbedder(), os.path.join(base, "checkpoint"), available_now=True)
    query.awaitTermination()
    return collection.read().select("id", "batch_id", "text", "embedding")


# ---------------------------------------------------------------- search


def cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine of every (question, stored vector) pair retrieval returns, recomputed per pair.

    The pairs are each question's hits (k = 400) from exact search; the
    score here is computed per pair (Arrow-batched NumPy), so the search
    kernel and the pairwise formula check each other.
    """
    ship_package(spark)
    stored = _stored(spark, data_dir).select("id", "embedding")
    questions = read_table(spark, data_dir, "question_vectors")

    def scored_hits(distinct: DataFrame) -> DataFrame:
        hits = srch.search_exact(distinct, stored).select("query_id", "rank", "id")
        return srch.pair_scores(hits, distinct, stored)

    pairs = srch.for_distinct_vectors(questions.select("query_id", "embedding"), scored_hits)
    return pairs.select("query_id", "id", F.round("score", 6).alias("score"))


def search_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 400 stored vectors per question vector by cosine."""
    stored = _stored(spark, data_dir).select("id", "embedding")
    return srch.search_exact(read_table(spark, data_dir, "question_vectors"), stored)


def fetch_output_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact hits with their stored text."""
    questions = read_table(spark, data_dir, "question_vectors")
    return retrieval.hits_with_texts(questions, _stored(spark, data_dir), texts=_texts(spark, data_dir))


def collect_hit_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's hit texts, best first."""
    return srch.collect_hit_texts(fetch_output_fields(spark, data_dir))


def _contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    questions = ans.extract_questions(read_table(spark, data_dir, "query_log"))
    qv = read_table(spark, data_dir, "question_vectors")
    return retrieval.contexts(questions, qv, fetch_output_fields(spark, data_dir))


def default_empty_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every asked question with its hit texts (empty when none) and why none."""
    return _contexts(spark, data_dir).select("query_id", "texts", "error")


def render_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asked question's context string and its length in characters."""
    return _contexts(spark, data_dir).select("query_id", "context", "n_chars")


def build_chat_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One streaming chat request per asked question."""
    return ans.build_chat_requests(_contexts(spark, data_dir))


def generate_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw chat responses per request and attempt (offline stub model), written before use."""
    requests = ans.build_chat_requests(_contexts(spark, data_dir))
    return answering.generate_completions(requests, StubChatClient(), work_dir(spark, "responses"))


def explode_completion_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per choice of each valid chunk line of each response."""
    return ans.explode_completion_chunks(read_table(spark, data_dir, "completions", spread_rows=True))


def assemble_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer text of each response, with status and error."""
    return ans.assemble_answers(read_table(spark, data_dir, "completions", spread_rows=True))


def final_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One answer per question from its attempts."""
    return ans.final_answers(ans.assemble_answers(read_table(spark, data_dir, "completions", spread_rows=True)))


def trace_answer_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored texts that each past answer could rest on, as the collection stood when the question came."""
    path = work_dir(spark, "traced")
    rows = read_table(spark, data_dir, "embedded_texts", spread_rows=True)
    retrieval.accepted_rows(rows, also=("embedded_at",)).select("id", "embedding", "embedded_at").write.parquet(f"{path}/stored")
    final_answers(spark, data_dir).write.parquet(f"{path}/answers")
    stored, answers = (spark.read.parquet(f"{path}/{name}") for name in ("stored", "answers"))
    log, vectors = (read_table(spark, data_dir, name) for name in ("query_log", "question_vectors"))
    return tracing.trace_answer_sources(answers, log, vectors, stored)


def extract_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The question of each logged request."""
    return ans.extract_questions(read_table(spark, data_dir, "query_log"))


def embed_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A vector for every logged question, each distinct question embedded once."""
    questions = ans.extract_questions(read_table(spark, data_dir, "query_log"))
    return retrieval.embed_questions(questions, HashingEmbedder())


def retrieve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question text to context for every logged question, by exact search."""
    log, vectors = (read_table(spark, data_dir, name) for name in ("query_log", "question_vectors"))
    return retrieval.retrieve(log, vectors, _stored(spark, data_dir), texts=_texts(spark, data_dir))


def retrieve_get_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's similar-text lookup for every logged /get request."""
    log, vectors = (read_table(spark, data_dir, name) for name in ("query_log", "lookup_vectors"))
    return retrieval.retrieve_get_requests(log, vectors, _stored(spark, data_dir), texts=_texts(spark, data_dir))


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every logged question: retrieve, prompt the (stub) model, assemble the reply."""
    contexts = retrieve(spark, data_dir)
    return answering.answer_contexts(contexts, StubChatClient(), work_dir(spark, "answers"))


def _request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = read_table(spark, data_dir, "query_log").schema
    source, pattern = stream_place(spark, data_dir, "query_log")
    return spark.readStream.schema(schema).parquet(source, pathGlobFilter=pattern)


def answer_question_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the request log read as a stream, one micro-batch at a time."""
    base = work_dir(spark, "answer_stream")
    query = start_answer_stream(
        _request_stream(spark, data_dir),
        read_table(spark, data_dir, "question_vectors"),
        _stored(spark, data_dir, "id", "text", "embedding"),
        StubChatClient(),
        base,
        os.path.join(base, "checkpoint"),
        available_now=True,
    )
    query.awaitTermination()
    answers = spark.read.parquet(os.path.join(base, "answers"))
    return answers.select("query_id", "question", "context", "retrieval_error", "answer", "status", "error")


def answer_from_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole service on its raw inputs: store the change feed and answer the logged questions meanwhile."""
    base = work_dir(spark, "live_service")
    ingest_query, answer_query = start_live_service(
        _record_stream(spark, data_dir),
        _request_stream(spark, data_dir),
        VectorCollection(spark, os.path.join(base, "collection")),
        HashingEmbedder(),
        StubChatClient(),
        base,
        read_feed_first=True,
        available_now=True,
    )
    try:
        answer_query.awaitTermination()
    finally:
        ingest_query.stop()
    answers = spark.read.parquet(os.path.join(base, "answers"))
    return answers.select("query_id", "question", "collection_rows", "context", "answer", "status", "error")


# ---------------------------------------------------------------- inverted-file index


def train_ivf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 128 cosine centroids of the stored vectors."""
    return ivf.train_ivf(_stored(spark, data_dir).select("id", "embedding"))


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored vector's most similar trained centroid."""
    stored = _stored(spark, data_dir).select("id", "embedding")
    return ivf.assign_cells(stored, ivf.train_ivf(stored))


def _built_index(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> ivf.IvfIndex:
    index = ivf.IvfIndex(spark, work_dir(spark, "ivf_index"))
    index.build(_stored(spark, data_dir) if rows is None else rows)
    return index


def build_ivf_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, file every stored vector under its cell, record the coverage; ``id, cell``."""
    return _built_index(spark, data_dir).cells().select("id", "cell")


def search_ivf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 400 per question from the 8 nearest cells of the index."""
    index = _built_index(spark, data_dir)
    return index.search(read_table(spark, data_dir, "question_vectors"))


def ivf_recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of the index search against exact top 10, at 8, 32 and 128 probes."""
    stored = _stored(spark, data_dir)
    questions = read_table(spark, data_dir, "question_vectors")
    index = _built_index(spark, data_dir, stored)
    exact_path = work_dir(spark, "exact_top10")
    srch.search_exact(questions, stored.select("id", "embedding"), k=10).write.parquet(exact_path)
    exact = spark.read.parquet(exact_path)
    rows = []
    for nprobe in (8, 32, 128):
        approx = index.search(questions, k=10, nprobe=nprobe)
        rows.append(ivf.ivf_recall(exact, approx).select(F.lit(nprobe).alias("nprobe"), "questions", "recall"))
    result = rows[0]
    for more in rows[1:]:
        result = result.unionByName(more)
    return result


def _split_batch(stored: DataFrame) -> int:
    """The batch up to which the index is built: the median stored batch."""
    return int(stored.agg(F.percentile_approx("batch_id", 0.5)).first()[0])


def index_new_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index built on the older half of the batches; the newer rows filed under its centroids."""
    stored = _stored(spark, data_dir)
    last = _split_batch(stored)
    index = _built_index(spark, data_dir, stored.where(F.col("batch_id") <= last))
    return index.add_batches(stored)


def maintain_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection's lasting index after all its batches, trained anew whenever the rows had doubled."""
    index = LastingIndex(spark, work_dir(spark, "lasting_index"))
    index.update(_stored(spark, data_dir))
    return index.rows()


def search_lasting_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 400 per question, with texts, through the index that is kept with the collection."""
    index = LastingIndex(spark, work_dir(spark, "lasting_index"))
    questions = read_table(spark, data_dir, "question_vectors")
    hits = retrieval.search_lasting_index(index, questions, _stored(spark, data_dir), _texts(spark, data_dir))
    return hits.select("query_id", "rank", "id", "score", "text")


def search_with_fresh_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index search over the older batches plus exact scoring of the newer ones."""
    stored = _stored(spark, data_dir)
    last = _split_batch(stored)
    index = _built_index(spark, data_dir, stored.where(F.col("batch_id") <= last))
    fresh = stored.where(F.col("batch_id") > last).select("id", "embedding")
    return index.search(read_table(spark, data_dir, "question_vectors"), fresh=fresh)


def retrieve_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question text to context through the index instead of exact search."""
    stored = _stored(spark, data_dir)
    qv = read_table(spark, data_dir, "question_vectors")
    hits = _built_index(spark, data_dir, stored).search(qv)
    result = retrieval.retrieve(read_table(spark, data_dir, "query_log"), qv, stored, hits=hits, texts=_texts(spark, data_dir))
    return result.select("query_id", "question", "context", "n_chars")


# ---------------------------------------------------------------- reports


def stored_text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts the store holds under more than one id."""
    return st.stored_text_duplicates(_stored(spark, data_dir, "id", "batch_id", "text"))


def document_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change events per document of the source namespace, by operation."""
    return ch.document_change_counts(_records(spark, data_dir))


def attempts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat calls per attempt and status, with error and empty-answer counts."""
    return ans.attempts_report(read_table(spark, data_dir, "completions", spread_rows=True))


def retrieval_hit_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question, how many of its exact top-400 hits repeat a text already ranked above."""
    return srch.hit_overlap(fetch_output_fields(spark, data_dir))


def index_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection, the stored rows and batches that its index does not cover yet."""
    stored = retrieval.accepted_rows(read_table(spark, data_dir, "embedded_texts"))
    batches, runs = (read_table(spark, data_dir, name) for name in ("collection_batches", "index_runs"))
    return st.index_staleness(stored, batches, runs)
