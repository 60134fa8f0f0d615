"""Checking, packing and reporting rows on their way into the vector collection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorfeed.functions.text import flatten_newlines, utc_timestamp_text
from vectorfeed.functions.vectors import vector_problem
from vectorfeed.schemas import EMBEDDING_DIM, MAX_TEXT_LENGTH

# Reasons a row is refused, in the order they are tested (text checks first).
STORE_REASONS = ("null_text", "text_too_long", "bad_dimension", "bad_vector")

DECLARED_FIELDS = ("id", "batch_id", "text", "embedding")


def distinct_ids(rows: DataFrame) -> DataFrame:
    """One row per id; rows sharing an id are copies of one retried write."""
    return rows.dropDuplicates(["id"])


def text_length(text, unit: str = "bytes"):
    if unit == "bytes":
        return F.octet_length(text)
    if unit == "chars":
        return F.char_length(text)
    raise ValueError(f"unit must be 'bytes' or 'chars', not {unit!r}")


def check_rows(
    rows: DataFrame,
    dim: int = EMBEDDING_DIM,
    max_length: int = MAX_TEXT_LENGTH,
    unit: str = "bytes",
) -> DataFrame:
    """Add ``status``, ``reason`` and ``n_bytes``; a refused row is never truncated.

    Text checks come before vector checks: ``null_text``, ``text_too_long``,
    then ``bad_dimension`` (NULL or wrong width) and ``bad_vector`` (NULL,
    NaN or infinite element, or all zeros).  An empty text is accepted.
    """
    reason = (
        F.when(F.col("text").isNull(), F.lit("null_text"))
        .when(text_length(F.col("text"), unit) > max_length, F.lit("text_too_long"))
        .otherwise(vector_problem(F.col("embedding"), dim))
    )
    return (
        rows.withColumn("reason", reason)
        .withColumn("status", F.when(F.col("reason").isNull(), F.lit("stored")).otherwise(F.lit("rejected")))
        .withColumn("n_bytes", F.octet_length("text").cast("int"))
    )


def validate_vectors(
    rows: DataFrame,
    dim: int = EMBEDDING_DIM,
    max_length: int = MAX_TEXT_LENGTH,
    unit: str = "bytes",
) -> DataFrame:
    """Outcome per distinct id: ``id, status, reason, n_bytes``."""
    return check_rows(distinct_ids(rows), dim, max_length, unit).select("id", "status", "reason", "n_bytes")


def pack_dynamic_fields(rows: DataFrame, declared=DECLARED_FIELDS) -> DataFrame:
    """Add ``extra``: every undeclared column as name -> text (timestamps as UTC text)."""
    entries = []
    for field in rows.schema.fields:
        if field.name in declared or field.name == "extra":
            continue
        value = F.col(field.name)
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            text = utc_timestamp_text(value)
        elif isinstance(field.dataType, (T.StringType,)):
            text = value
        else:
            text = value.cast("string")
        entries += [F.lit(field.name), text]
    extra = F.create_map(*entries) if entries else F.create_map().cast("map<string,string>")
    return rows.withColumn("extra", extra)


def model_input(rows: DataFrame) -> DataFrame:
    """The embedder's input: the stored text with each line feed turned into a space."""
    return rows.withColumn("model_input", flatten_newlines(F.col("text")))


def ingest_report(outcomes: DataFrame) -> DataFrame:
    """Rows per (batch_id, status, reason); NULL reason (stored) is its own group."""
    return outcomes.groupBy("batch_id", "status", "reason").agg(F.count(F.lit(1)).alias("n"))


def stored_text_duplicates(stored: DataFrame) -> DataFrame:
    """Texts stored under more than one id: ``text_sha256, n_ids, first_id, last_id, first_batch, last_batch``.

    The store never deduplicates, so a document ingested again (or an update
    that changes nothing) costs another row and another vector.  Groups are
    keyed by the text's SHA-256 and aggregated partially before the shuffle,
    so a text stored very many times stays one row per task.
    """
    keyed = stored.where(F.col("text").isNotNull()).withColumn("text_sha256", F.sha2(F.col("text"), 256))
    grouped = keyed.groupBy("text_sha256").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
    )
    return grouped.where(F.col("n_ids") > 1)


def index_staleness(stored: DataFrame, batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows and batches newer than each collection's index, to decide when to file or retrain.

    ``stored`` has ``batch_id``; ``batches`` names the collection of a batch;
    ``runs`` are index runs, of which the successful ones count.  Rows are
    counted per batch before any join.  Without a run, everything is newer.
    """
    done = runs.where(F.col("status") == "ok").groupBy("collection").agg(
        F.max("last_batch_id").alias("last_indexed_batch"),
        F.max(F.when(F.col("kind") == "train", F.col("last_batch_id"))).alias("last_trained_batch"),
    )
    counts = stored.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    rows = batches.join(counts, "batch_id", "left").join(done, "collection", "left")
    after = lambda bound: F.col("n").isNotNull() & (F.col(bound).isNull() | (F.col("batch_id") > F.col(bound)))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return rows.groupBy("collection", "last_indexed_batch", "last_trained_batch").agg(
        total(F.lit(True)).alias("stored_rows"),
        total(after("last_indexed_batch")).alias("new_rows"),
        F.count_if(after("last_indexed_batch")).alias("new_batches"),
        total(after("last_trained_batch")).alias("rows_since_training"),
    )
