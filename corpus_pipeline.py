"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before left, and its result is
written and read again before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm.decontaminate import find_leaks
from talentlake.llm.fuzzy_lines import remove_repeated_lines
from talentlake.llm.near_dedup import near_duplicates
from talentlake.llm.quality_rules import judge
from talentlake.llm.scratch import Scratch
from talentlake.llm.source_mix import mixed_texts


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; those labelled as good are the texts to resemble."""
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    scratch = Scratch(spark, "quality-rules")
    # Written before it is filtered: Spark would else repeat all the rules' steps inside the filter.
    judged = scratch.keep("judged", judge(docs, trusted, scratch).select(*docs.columns, F.col("kept").alias("_kept")))
    return judged.where("_kept").drop("_kept")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that repeat exactly or nearly."""
    left = remove_repeated_lines(docs, Scratch(spark, "fuzzy-lines"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    groups = near_duplicates(docs, Scratch(spark, "near-dedup"))
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of all sources: by ``slot``, the pieces of documents that stand there, repeated as the mix repeats them."""
    return mixed_texts(docs, Scratch(spark, "source-mix")).withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the table of documents."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.keep(name.replace(" ", "-"), stage(spark, docs, sf_dir))
    return docs
