"""The corpus jobs: each function takes the session and the folder that holds the tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotel.llm import (contamination, jaccard_join, licences, manifest, mixing, perplexity_rules, personal_data, quality_classifier,
                          sharding, toxicity, url_rules, vector_codes, web_archive)
from heliotel.sources.tables import read_table

N_SHARDS = 16

#: Target weights by domain, language and source; a name that is missing weighs 1.
MIX_WEIGHTS = {("crawl",): 0.4, ("curated",): 0.6,
               ("crawl", "en"): 5, ("crawl", "de"): 2, ("crawl", "fr"): 2, ("crawl", "es"): 1,
               ("curated", "en"): 5, ("curated", "de"): 2, ("curated", "fr"): 2, ("curated", "es"): 1}
CRAWL_SOURCES = ("src0",)


#: Host, start of the path, and what happens to pages there.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.licence_report(read_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Chance of good quality for every document."""
    return quality_classifier.quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Chance of being toxic for every document, with the nearest labelled examples."""
    return toxicity.toxicity_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule and verdict for every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(read_table(spark, root, "pages").select("page_id", "url"), rules).drop("url")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(read_table(spark, root, "documents"))


def mix_levels() -> list[Column]:
    """Domain (open crawl or curated collection), language and source."""
    return [F.when(F.col("source").isin(*CRAWL_SOURCES), "crawl").otherwise("curated"), F.col("lang"), F.col("source")]


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn to the target weights, as many tokens as the corpus has, each at most twice."""
    docs = read_table(spark, root, "documents")
    return mixing.mix(docs, mix_levels(), MIX_WEIGHTS, epochs=2).select("doc_id", "lang", "source", "n_chars", "epoch")


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with shards of near equal bytes."""
    return sharding.shard_report(read_table(spark, root, "documents"), N_SHARDS)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Test items found in every document."""
    return contamination.leak_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.near_duplicates(read_table(spark, root, "documents"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of the quality rules for each document."""
    return perplexity_rules.quality_report(read_table(spark, root, "documents"))


def dataset_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Proof of every document against the dataset's digest, and whether changed character counts are noticed.

    The counts of one document in seven, drawn by a checksum of its id, are raised by one for the check.
    """
    docs = read_table(spark, root, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = F.expr("n_chars + if(crc32(cast(doc_id as string)) % 7 = 0, 1, 0)")
    return manifest.prove(docs, "lang", "doc_id", fields, fields[:3] + [changed] + fields[4:])


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte code of every embedding, with its error."""
    return vector_codes.code_report(read_table(spark, root, "embeddings"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as read back from web archives in which shared payloads lie once."""
    return web_archive.archive_report(read_table(spark, root, "pages"))
