"""From raw documents to training shards: rules, near copies, benchmark leaks, source mix, shards.

Each stage reads what the one before it wrote, so a failed run can go on from the last folder.
"""

from pyspark.sql import DataFrame, SparkSession

from heliotel.llm import contamination, jaccard_join, jobs, mixing, perplexity_rules, sharding
from heliotel.session import run_dir
from heliotel.sources.tables import read_table

SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80
#: Tokens that the mix takes, as a part of what the stages before it kept.
MIX_SHARE = 0.9


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the plain rules or their language's perplexity band."""
    return perplexity_rules.keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.keep_one_of_each(docs, SHINGLE_WORDS, SIMILAR_PERCENT)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    return contamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents to the target weights, none twice."""
    return mixing.mix(docs, jobs.mix_levels(), jobs.MIX_WEIGHTS, share=MIX_SHARE, epochs=1).select(*docs.columns)


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in shards of near equal size."""
    return sharding.shard(docs, jobs.N_SHARDS)


STAGES = [("quality rules", quality_rules), ("near copies", near_copies), ("benchmark leaks", benchmark_leaks),
          ("source mix", source_mix), ("shards", shards)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the sharded documents."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
