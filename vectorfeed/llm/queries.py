"""The operators applied to the tables of a data folder, each over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorfeed.llm import pii
from vectorfeed.llm.decontaminate import find_leaks
from vectorfeed.llm.exact_copies import mark_copies
from vectorfeed.llm.html_text import extract_main_text
from vectorfeed.llm.jaccard_join import jaccard_components
from vectorfeed.llm.language import fit_field, identify_language
from vectorfeed.llm.language_model import score_texts
from vectorfeed.llm.lexical_search import rank_documents
from vectorfeed.llm.mixing import fit_domains, mix_to_targets
from vectorfeed.llm.neighbours import nearest_neighbours
from vectorfeed.llm.repeated_passages import remove_repeated_passages
from vectorfeed.llm.resampling import draw_like_target
from vectorfeed.llm.sampling import labelled_sample
from vectorfeed.llm.toxicity import fit_lexicon, score_toxicity
from vectorfeed.sources.tables import read_table


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the strict finds, all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs)
    counts = [pii.count_of(F.col("base_spans"), kind).alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(pii.span_list(F.col("base_spans")), 256).alias("base_sha256"), pii.span_list(F.col("spans")).alias("spans")
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learnt from labelled documents outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lexicon = fit_lexicon(labelled_sample(docs.where(~held_out), "toxic", per_label=4000, labels=labels))
    scored = score_toxicity(docs, lexicon)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, lambda vec_id: vec_id % 20 == 0, k=20)


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from documents outside the held-out third."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_field(labelled_sample(docs.where(~held_out), "lang", per_label=100))
    found = identify_language(docs, model, returned=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def text_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, by a model learnt from all but a held-out seventh."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose sets of three-word runs have a Jaccard similarity of 0.9 or more, as components."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return jaccard_components(docs, threshold=0.9, size=3)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates that give every language the same share of the tokens, and what each document adds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_domains(labelled_sample(docs, "lang", per_label=500))
    return mix_to_targets(docs.select("doc_id", "text"), model).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the runs of 13 words that an earlier document has, as a digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, size=13).drop("kept")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of its equal texts and whether it is the one to keep."""
    return mark_copies(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by its words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return rank_documents(docs, read_table(spark, data_dir, "benchmark").select("item_id", "text"), k=50)


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return draw_like_target(docs, read_table(spark, data_dir, "benchmark").select("text"), percent=10, min_words=20)
