"""A bounded, repeatable sample of labelled texts for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Longer texts are left out of training samples, so that a sample has a size bound; they are still predicted whole.
MAX_TRAINING_CHARS = 100_000


def labelled_sample(
    rows: DataFrame, label: str, key: str = "doc_id", text: str = "text", per_label: int = 1000, labels: DataFrame | None = None
) -> list:
    """At most ``per_label`` rows (label, text) of each value of ``label``, collected.

    A label's rows are dealt by a hash of ``key`` to ``per_label`` buckets
    and the row with the smallest second hash stays in each, so the sample is
    the same on every run, and every task reduces its rows before a shuffle.
    Rows with a null label, a null or empty text or one of over
    ``MAX_TRAINING_CHARS`` characters are left out.  The result is in the
    order of label and key.  The labels may come from a table of their own,
    ``labels``, which has a column named ``key`` too: only keys are joined
    with it, and texts are read for the chosen rows alone.
    """
    usable = rows.where(F.length(text).between(1, MAX_TRAINING_CHARS))
    if labels is not None:
        texts = usable.select(F.col(key).alias("key"), F.col(text).alias("text"))
        named = labels.where(F.col(label).isNotNull()).select(F.col(label).alias("label"), F.col(key).alias("key"))
        found = texts.join(F.broadcast(_choose(texts.select("key").join(named, "key"), per_label)), "key")
        return found.dropDuplicates(["label", "key"]).orderBy("label", "key").select("label", "text").collect()
    usable = usable.where(F.col(label).isNotNull())
    usable = usable.select(F.col(label).alias("label"), F.col(key).alias("key"), F.col(text).alias("text"))
    found = usable.join(F.broadcast(_choose(usable, per_label)), ["label", "key"], "left_semi")
    return found.dropDuplicates(["label", "key"]).orderBy("label", "key").select("label", "text").collect()


def _choose(usable: DataFrame, per_label: int) -> DataFrame:
    """The label and key of at most ``per_label`` rows of each label."""
    bucket = F.pmod(F.xxhash64("key"), F.lit(per_label)).alias("bucket")
    return usable.groupBy("label", bucket).agg(F.min_by("key", F.xxhash64("key", F.lit(1))).alias("key")).select("label", "key")
