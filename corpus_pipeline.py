"""Prepares documents for training: rejects toxic ones, strips boilerplate, removes near-duplicates
and benchmark copies, and encodes what is left as tokens.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before it kept, and the folder of
the tables. All but the last return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgaze.llm import boilerplate, bpe, decontamination, near_duplicates, toxicity
from roadgaze.session import new_run_dir
from roadgaze.sources.sinks import write_table

#: Executors still hold memory of the stages before, so blocks are small.
TOKEN_BLOCK_CHARS = 2_000_000


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every page without the lines that its source repeats.

    Near-duplicates count as one page, so that edited copies keep the text that the next stage compares.
    """
    return boilerplate.drop_boilerplate(docs, versions=near_duplicates.text_versions(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to.

    Tokens are stored before they are decoded, so that no task does both at once.
    """
    ranks = bpe.read_ranks(bpe.default_vocabulary())
    tokens = write_table(bpe.encode(docs, ranks, block_chars=TOKEN_BLOCK_CHARS), new_run_dir(spark, "tokens"))
    return bpe.decode(tokens, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", strip_boilerplate),
    ("near-duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_copies),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each result is stored and read again by the next stage."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
