"""From raw documents to token ids: filter, drop near copies, mix sources, encode.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written before the next stage reads it.
All stages but the last return rows of documents as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import jobs, mixing, near_duplicates, quality, repetition, tokens
from daybook.tables import new_run_dir, read

MIXED_SHARE = 0.9  # of the words that reach the mixing stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the rule ensemble, learnt from the folder's labels, does not reject.

    Null and empty texts are scored like others; without labels nothing is rejected.
    """
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    rows = docs.select("text", F.struct(*docs.columns).alias("document"))
    return quality.score_quality(rows, quality.learn_rules(docs, labels)).where("predicted = 1").select("document.*")


def keep_unrepetitive(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of enough words that repeat little; null and empty texts go."""
    measured = repetition.repetition(docs, carry=True)
    return measured.where(~repetition.fails_base_rules() & repetition.repeats_little()).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies; documents without id stay."""
    found = near_duplicates.near_duplicates(docs, new_run_dir(spark, "near_duplicates"))
    return docs.join(found.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def draw_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn so that domains, languages and sources come near their weights, none twice."""
    rows = jobs.with_domain(docs.select("doc_id", "text", "lang", "source", F.struct(*docs.columns).alias("document")))
    return mixing.mix(rows, new_run_dir(spark, "mixing"), jobs.MIX_WEIGHTS, share=MIXED_SHARE).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_tokens, packed ids, and a digest of the text that the ids decode to."""
    ranks = jobs.tokenizer_file("byte_bpe_50k.tiktoken")
    return tokens.round_trip(docs, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_unrepetitive),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", draw_to_weights),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    run_dir = new_run_dir(spark, "corpus_pipeline")
    docs = read(spark, folder, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{run_dir}/stage={k}")
        docs = spark.read.parquet(f"{run_dir}/stage={k}")
    return docs
