"""Change-feed operators: from broker records to documents, texts and state.

A broker record's ``value`` is a JSON envelope whose ``payload`` holds the
change event (as a JSON string, or sometimes as an object).  The event names
its operation, namespace, document key and, except for deletes, the full
document.  Documents are schemaless, so a document is kept as a map of field
name to text: strings as they are, other JSON values as their JSON text.

Everything here is a projection, filter, aggregation or join that Catalyst
plans; nothing leaves the JVM except the Python-literal renderer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vectorfeed.functions.json import has_repeated_keys, is_json_object, mark_strings, unescape_map_values
from vectorfeed.functions.pyliteral import python_literal
from vectorfeed.functions.text import utf8_text
from vectorfeed.operators.rows import join_with_hot_keys, keep_where
from vectorfeed.schemas import CHANGE_EVENT_DDL
from vectorfeed.session import ship_package

# Defaults of the capture configuration: source namespace and topic prefix.
SOURCE_DB = "people_db"
SOURCE_COLL = "people_coll"
TOPIC_PREFIX = "mongo-topic-"

# Reasons a record is refused, in the order they are tested.
REJECT_REASONS = ("null_value", "bad_envelope", "bad_payload", "no_document", "duplicate_key")

OPERATIONS = ("insert", "update", "replace", "delete")


def topic_name(prefix: str = TOPIC_PREFIX, db: str = SOURCE_DB, coll: str = SOURCE_COLL) -> str:
    """The topic one namespace is routed to: ``prefix.db.coll``."""
    return f"{prefix}.{db}.{coll}"


def payload_of(json_str: Column) -> Column:
    """The envelope's payload text; NULL unless the envelope is one complete JSON object."""
    return F.when(is_json_object(json_str), F.from_json(json_str, "payload STRING").getField("payload"))


def document_map(text: Column) -> Column:
    """A JSON object's top-level fields as a name-to-text map.

    NULL when the text is not one JSON object or a field name repeats.
    """
    raw = F.from_json(text, "MAP<STRING, STRING>")
    marked = F.from_json(mark_strings(text), "MAP<STRING, STRING>")
    return F.when(is_json_object(text) & ~has_repeated_keys(F.map_keys(raw)), unescape_map_values(raw, marked))


def parse_records(records: DataFrame) -> DataFrame:
    """Add the parsed view of each record; the record's own columns are kept.

    Added columns: ``json_str`` (value as UTF-8), ``payload``, ``event_ok``
    (payload is one JSON object), ``operation``, ``oid``, ``ns_db``,
    ``ns_coll``, ``cluster_t``, ``cluster_i``, ``doc_present``, ``doc``
    (NULL unless usable) and ``reason`` (NULL for a good record).
    """
    json_str = utf8_text(F.col("value"))
    parsed = records.withColumn("json_str", json_str).withColumn("payload", payload_of(F.col("json_str")))
    parsed = parsed.withColumn("event_ok", F.coalesce(is_json_object(F.col("payload")), F.lit(False)))
    event = F.when(F.col("event_ok"), F.from_json(F.col("payload"), CHANGE_EVENT_DDL))
    parsed = parsed.withColumn("_event", event)
    raw_doc = F.col("_event.fullDocument")
    marked_doc = F.from_json(mark_strings(F.col("payload")), "sfullDocument MAP<STRING, STRING>").getField("sfullDocument")
    repeated = F.coalesce(has_repeated_keys(F.map_keys(raw_doc)), F.lit(False))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("payload").isNull(), F.lit("bad_envelope"))
        .when(~F.col("event_ok"), F.lit("bad_payload"))
        .when(raw_doc.isNull(), F.lit("no_document"))
        .when(repeated, F.lit("duplicate_key"))
    )
    return (
        parsed.withColumn("operation", F.col("_event.operationType"))
        .withColumn("oid", F.col("_event.documentKey._id.$oid"))
        .withColumn("ns_db", F.col("_event.ns.db"))
        .withColumn("ns_coll", F.col("_event.ns.coll"))
        .withColumn("has_cluster_time", F.col("_event.clusterTime").isNotNull())
        .withColumn("cluster_t", F.col("_event.clusterTime.$timestamp.t"))
        .withColumn("cluster_i", F.col("_event.clusterTime.$timestamp.i"))
        .withColumn("doc_present", raw_doc.isNotNull())
        .withColumn("doc", F.when(raw_doc.isNotNull() & ~repeated, unescape_map_values(raw_doc, marked_doc)))
        .withColumn("reason", reason)
        .drop("_event")
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (partition, offset); repeated deliveries of a row are copies.

    Jobs that need few columns parse first, so that no record value is shuffled.
    """
    return records.dropDuplicates(["partition", "offset"])


def decode_value(records: DataFrame) -> DataFrame:
    """Each record's value as UTF-8 text, with its partition and offset (repeats kept)."""
    return records.select("partition", "offset", utf8_text(F.col("value")).alias("json_str"))


def extract_payload(records: DataFrame) -> DataFrame:
    """Each record's payload text, NULL for a missing or malformed envelope (repeats kept)."""
    return records.select("partition", "offset", payload_of(utf8_text(F.col("value"))).alias("payload"))


def parse_full_document(records: DataFrame) -> DataFrame:
    """Each record's operation and full document as a field-name to text map (repeats kept)."""
    return parse_records(records).select("partition", "offset", "operation", "doc")


def quarantine_bad_records(records: DataFrame) -> DataFrame:
    """Outcome per distinct (partition, offset): the first reject reason, or NULL for a good record.

    ``doc`` is kept for good records only; ``raw_value`` is the value as text,
    so a rejected record can be inspected and replayed.
    """
    return (
        parse_records(distinct_records(records))
        .select(
            "partition",
            "offset",
            "reason",
            F.when(F.col("reason").isNull(), F.col("doc")).alias("doc"),
            F.col("json_str").alias("raw_value"),
        )
    )


def quarantine_report(records: DataFrame) -> DataFrame:
    """Distinct records per topic and outcome (NULL reason = good)."""
    outcomes = distinct_records(parse_records(records).select("partition", "offset", "topic", "reason"))
    return outcomes.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("n"))


def sorted_document_json(doc: Column) -> Column:
    """``{"fullDocument":{...}}`` with keys in code-point order, compact, non-ASCII kept."""
    ordered = F.map_from_entries(F.array_sort(F.map_entries(doc)))
    return F.to_json(F.struct(ordered.alias("fullDocument")))


def render_document_text(records: DataFrame) -> DataFrame:
    """Deterministic JSON text of every good record's document."""
    good = keep_where(quarantine_bad_records(records), F.col("reason").isNull(), ["partition", "offset", "doc"])
    return good.select("partition", "offset", sorted_document_json(F.col("doc")).alias("text"))


def render_document_repr(records: DataFrame) -> DataFrame:
    """The Python dictionary literal the store holds for every good record's document."""
    ship_package(records.sparkSession)
    good = keep_where(quarantine_bad_records(records), F.col("reason").isNull(), ["partition", "offset", "doc"])
    return good.select("partition", "offset", python_literal(F.map_entries(F.col("doc"))).alias("text"))


def scope_change_feed(
    records: DataFrame,
    db: str = SOURCE_DB,
    coll: str = SOURCE_COLL,
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Events of namespace ``db.coll`` only, with the topic they are routed to (repeats kept)."""
    parsed = parse_records(records)
    in_scope = F.col("event_ok") & (F.col("ns_db") == F.lit(db)) & (F.col("ns_coll") == F.lit(coll))
    return keep_where(parsed, in_scope, ["partition", "offset", "operation"]).select(
        "partition", "offset", "operation", F.lit(topic_name(prefix, db, coll)).alias("target_topic")
    )


def record_id(partition: Column, offset: Column) -> Column:
    """Repeatable 64-bit id: partition * 2^48 + offset."""
    return F.shiftleft(partition.cast("long"), 48) + offset.cast("long")


def assign_ids(records: DataFrame) -> DataFrame:
    """One id per distinct (partition, offset), the same on every run."""
    return (
        records.select("partition", "offset")
        .distinct()
        .select("partition", "offset", record_id(F.col("partition"), F.col("offset")).alias("id"))
    )


def drop_redelivered_records(records: DataFrame) -> DataFrame:
    """Keep one row per record and drop redeliveries of the same bytes under a later offset.

    Every row gets a content key: SHA-256 of key and of value (with their
    lengths), or, when either is NULL, its own offset.  One window over
    (topic, partition, content key), ordered by offset, keeps the first row
    of each group: the earliest delivery of those bytes, and one of the
    identical copies of a record.  The table is read once and shuffled once;
    a content group is only as large as its redeliveries, so a document with
    many distinct events spreads over many groups.
    """
    digest = F.concat_ws(
        ":",
        F.length("key").cast("string"),
        F.sha2(F.col("key"), 256),
        F.length("value").cast("string"),
        F.sha2(F.col("value"), 256),
    )
    content = F.when(F.col("key").isNotNull() & F.col("value").isNotNull(), digest).otherwise(
        F.concat(F.lit("offset:"), F.col("offset").cast("string"))
    )
    first = Window.partitionBy("topic", "partition", "_content").orderBy("offset")
    return (
        records.withColumn("_content", content)
        .withColumn("_rank", F.row_number().over(first))
        .where(F.col("_rank") == 1)
        .select(records.columns)
    )


def is_snapshot_copy(key: Column) -> Column:
    """True for a record written while copying existing documents (key ``_id.copyingData``)."""
    flag = F.get_json_object(utf8_text(key), "$._id.copyingData")
    return F.coalesce(flag == F.lit("true"), F.lit(False))


def update_events(records: DataFrame) -> DataFrame:
    """``partition, offset, oid`` of every distinct update event whose payload parses."""
    is_update = F.col("event_ok") & (F.col("operation") == F.lit("update"))
    return distinct_records(keep_where(parse_records(records), is_update, ["partition", "offset", "oid"]))


def lookup_full_document(updates: DataFrame, current: DataFrame, work_path: str | None = None) -> DataFrame:
    """Every update event (``update_events``) with the document as the current collection holds it.

    The lookup is against the collection as read, not as of the event, so all
    updates of one document get the same text; a document that is gone gives
    NULL.  One document may carry a large share of the updates: a small
    collection is broadcast whole; a large one gets the hot-key split of
    ``join_with_hot_keys`` (the updates are written to ``work_path`` first).
    """
    joined = join_with_hot_keys(updates, current.select("oid", "doc"), "oid", "left", work_path)
    return joined.select("partition", "offset", "oid", "doc")


def snapshot_as_inserts(current: DataFrame, db: str = SOURCE_DB, coll: str = SOURCE_COLL) -> DataFrame:
    """One insert event per document already in the collection, as a copy-existing start makes."""
    return current.select(
        "oid",
        F.lit("insert").alias("operation"),
        F.lit(db).alias("db"),
        F.lit(coll).alias("coll"),
        F.lit(True).alias("copying"),
        document_map(F.col("doc")).alias("doc"),
    )


def encode_change_records(events: DataFrame, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Broker key and value bytes for change events (``oid, operation, db, coll, doc``).

    The key is ``{"_id":{"$oid":oid}}``.  The value is the JSON envelope with
    a string payload holding the event; document values go out as JSON
    strings or null, so parsing them back gives the same map.
    """
    doc_key = F.struct(F.struct(F.col("oid").alias("$oid")).alias("_id"))
    event = F.struct(
        F.col("operation").alias("operationType"),
        F.struct(F.col("db").alias("db"), F.col("coll").alias("coll")).alias("ns"),
        doc_key.alias("documentKey"),
        F.col("doc").alias("fullDocument"),
    )
    envelope = F.struct(
        F.struct(F.lit("string").alias("type"), F.lit(False).alias("optional")).alias("schema"),
        F.to_json(event).alias("payload"),
    )
    topic = F.concat_ws(".", F.lit(prefix), F.col("db"), F.col("coll"))
    return keep_where(events, F.col("doc").isNotNull(), ["oid", "operation", "db", "coll", "doc"]).select(
        "oid",
        topic.alias("topic"),
        F.to_json(F.struct(F.struct(F.col("oid").alias("$oid")).alias("_id"))).cast("binary").alias("key"),
        F.to_json(envelope).cast("binary").alias("value"),
    )


def latest_state_events(records: DataFrame, db: str = SOURCE_DB, coll: str = SOURCE_COLL) -> DataFrame:
    """Events that can change the current state, with their ordering columns.

    Kept: distinct in-scope records whose payload parses, with an oid, of a
    known operation; updates need a full document; non-deletes need a usable
    document.
    """
    parsed = parse_records(distinct_records(records))
    usable = (
        F.col("event_ok")
        & (F.col("ns_db") == F.lit(db))
        & (F.col("ns_coll") == F.lit(coll))
        & F.col("oid").isNotNull()
        & F.col("operation").isin(*OPERATIONS)
        & ((F.col("operation") == F.lit("delete")) | F.col("doc").isNotNull())
    )
    kept = ["oid", "doc", "operation", "partition", "offset", "has_cluster_time", "cluster_t", "cluster_i"]
    return keep_where(parsed, usable, kept).select(
        "oid",
        F.when(F.col("operation") != F.lit("delete"), F.col("doc")).alias("doc"),
        "operation",
        "partition",
        "offset",
        "has_cluster_time",
        "cluster_t",
        "cluster_i",
    )


def _event_order() -> Column:
    return F.struct("has_cluster_time", "cluster_t", "cluster_i", "partition", "offset")


def merge_latest(events: DataFrame) -> DataFrame:
    """Last event per oid (deletes kept as tombstones), by cluster time then position.

    ``max_by`` aggregates partially on the map side, so a document with a
    large share of all events costs one row per task before the shuffle.
    """
    last = events.groupBy("oid").agg(
        F.max_by(
            F.struct("doc", "operation", "partition", "offset", "has_cluster_time", "cluster_t", "cluster_i"),
            _event_order(),
        ).alias("_last")
    )
    return last.select("oid", "_last.*")


def current_documents(state: DataFrame) -> DataFrame:
    """Rows of a merged state whose last event is not a delete."""
    return state.where(F.col("operation") != F.lit("delete")).select("oid", "doc", "operation", "partition", "offset")


def latest_document_state(records: DataFrame, db: str = SOURCE_DB, coll: str = SOURCE_COLL) -> DataFrame:
    """One current row per document after replaying the feed; deleted documents are absent."""
    return current_documents(merge_latest(latest_state_events(records, db, coll)))


def copy_existing_changes(
    current: DataFrame,
    records: DataFrame,
    db: str = SOURCE_DB,
    coll: str = SOURCE_COLL,
    work_path: str | None = None,
) -> DataFrame:
    """The two parts of a copy-existing capture, before they are numbered.

    Snapshot rows come from the collection as read; change rows are the
    distinct in-scope records that are not snapshot copies themselves.
    Updates carry the looked-up current document, deletes none, the others
    their own document.  The lookup is the hot-key-safe join of
    ``lookup_full_document``.
    """
    snapshot = snapshot_as_inserts(current, db, coll).select(
        F.lit(0).alias("_part_order"),
        F.lit("snapshot").alias("source"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        "operation",
        "oid",
        "doc",
    )
    parsed = parse_records(distinct_records(records))
    in_scope = (
        F.col("event_ok")
        & (F.col("ns_db") == F.lit(db))
        & (F.col("ns_coll") == F.lit(coll))
        & ~is_snapshot_copy(F.col("key"))
    )
    changes = keep_where(parsed, in_scope, ["partition", "offset", "operation", "oid", "doc"]).withColumnRenamed(
        "doc", "event_doc"
    )
    looked_up = current.select("oid", document_map(F.col("doc")).alias("current_doc"))
    raw = current.select("oid", "doc")
    changes = join_with_hot_keys(changes, looked_up, "oid", "left", work_path, size_of=raw).select(
        F.lit(1).alias("_part_order"),
        F.lit("change").alias("source"),
        "partition",
        "offset",
        "operation",
        "oid",
        F.when(F.col("operation") == F.lit("update"), F.col("current_doc"))
        .when(F.col("operation") == F.lit("delete"), F.lit(None))
        .otherwise(F.col("event_doc"))
        .alias("doc"),
    )
    return snapshot.unionByName(changes)


def sequence_order() -> list[Column]:
    """Snapshot rows first by oid, then change rows by partition and offset."""
    snapshot_oid = F.when(F.col("_part_order") == 0, F.col("oid"))
    return [F.col("_part_order"), snapshot_oid.asc_nulls_first(), F.col("partition").asc_nulls_first(), F.col("offset").asc_nulls_first()]


def document_change_counts(records: DataFrame, db: str = SOURCE_DB, coll: str = SOURCE_COLL) -> DataFrame:
    """Events per document of the source namespace, by operation, busiest first in meaning.

    ``oid, events, inserts, updates, replaces, deletes`` over distinct
    records whose payload parses.  One document can carry a large share of
    the feed; the counts aggregate on the map side, so it costs one row per
    task before the shuffle, and they show which keys need skew handling.
    """
    in_scope = (
        F.col("event_ok") & (F.col("ns_db") == F.lit(db)) & (F.col("ns_coll") == F.lit(coll)) & F.col("oid").isNotNull()
    )
    events = distinct_records(keep_where(parse_records(records), in_scope, ["partition", "offset", "oid", "operation"]))

    def count_of(op: str):
        return F.count(F.when(F.col("operation") == F.lit(op), F.lit(1)))

    return events.groupBy("oid").agg(
        F.count(F.lit(1)).alias("events"),
        count_of("insert").alias("inserts"),
        count_of("update").alias("updates"),
        count_of("replace").alias("replaces"),
        count_of("delete").alias("deletes"),
    )
