"""Labelled documents for the classifiers: a bounded training sample that leaves a held-out fold alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier learns from at most.
SAMPLE = 20_000


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that no classifier learns from; a null id does."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def training_texts(docs: DataFrame, labels: DataFrame, label: str, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, text, label) of up to about ``sample`` labelled documents outside the held-out fold, drawn by a hash of their id."""
    labels = labels.where(~held_out(F.col("doc_id")) & F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
    rate = min(1.0, sample / max(labels.count(), 1))
    labels = labels.where(F.expr(f"pmod(xxhash64(doc_id), 1000000) < {rate * 1_000_000}")).dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")  # bounded by ``sample``
