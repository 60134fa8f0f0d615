"""From raw documents to a training corpus, in five stages.

Each stage takes the documents that the stage before it left, as a table, and
applies one operator of ``vectorfeed.llm`` to all of them.  Documents may have
any further columns, also ones named like those that the operators add; they
stay as they are.  An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorfeed.llm.decontaminate import find_leaks
from vectorfeed.llm.jaccard_join import jaccard_components
from vectorfeed.llm.language import UNDETERMINED, fit_field, identify_language
from vectorfeed.llm.mixing import fit_domains, mix_to_targets
from vectorfeed.llm.pii import find_personal_data, redact
from vectorfeed.llm.sampling import labelled_sample
from vectorfeed.operators.rows import BROADCAST_MAX_BYTES
from vectorfeed.session import work_dir
from vectorfeed.sources.tables import read_table


def _carried(docs: DataFrame, *used: str) -> DataFrame:
    """``used`` columns of ``docs``, and all others in one column, so that no operator can replace them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*others).alias("carried columns"))


def _columns(docs: DataFrame, *used: str) -> list[Column]:
    """The columns of ``docs``, in their order, taken from what ``_carried`` made of them."""
    return [F.col(c) if c in used else F.col("carried columns").getField(c).alias(c) for c in docs.columns]


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` except those whose ``doc_id`` is in ``dropped``, which is broadcast while it is small."""
    path = work_dir(docs.sparkSession, "dropped")
    dropped.select("doc_id").distinct().write.parquet(path)
    ids = docs.sparkSession.read.parquet(path)
    return docs.join(F.broadcast(ids) if ids.count() * 16 <= BROADCAST_MAX_BYTES else ids, "doc_id", "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in a language, or in several; their ``lang`` stays as it is.

    Null and empty texts, and those without a letter, are in none and go.
    """
    model = fit_field(labelled_sample(docs, "lang", per_label=100))
    named = identify_language(_carried(docs, "text"), model)
    return named.where(F.col("lang_pred") != UNDETERMINED).select(*_columns(docs, "text"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies: the one with the smallest id.

    Of rows that repeat both id and text one stays.  Texts without words are near copies of nothing.
    """
    path = work_dir(spark, "near-copies")
    jaccard_components(docs).write.parquet(path)
    groups = spark.read.parquet(path)
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = _without(docs, groups.where("doc_id != component_id"))
    if repeated.isEmpty():
        return kept
    return _without(kept, repeated).unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item; null and empty texts hold none."""
    return _without(docs, find_leaks(docs, read_table(spark, data_dir, "benchmark")))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the new text (null for a null text)."""
    clean = redact(find_personal_data(_carried(docs, "text", "n_chars")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*_columns(docs, "text", "n_chars"))


def balanced_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The corpus with the same share of tokens for every language: each document as often as its rate says.

    ``n_tokens``, ``rate`` and ``copy`` (from 1) tell how; where documents
    have a column of such a name already, theirs stays instead.  Null and
    empty texts add no tokens.
    """
    model = fit_domains(labelled_sample(docs, "lang", per_label=500))
    mixed = mix_to_targets(_carried(docs, "doc_id", "text"), model)
    copies = F.explode(F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies")).otherwise(F.array().cast("array<int>")))
    taken = {c.lower() for c in docs.columns}
    added = [c for c in ("n_tokens", "rate", "copy") if c not in taken]
    repeated = mixed.withColumn("copy", copies)
    return repeated.select(*_columns(docs, "doc_id", "text"), *added)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("mixing", balanced_languages),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each one's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
