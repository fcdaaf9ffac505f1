"""Named jobs over a folder of tables: each takes (spark, folder) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import (
    chat_windows,
    filter_audit,
    language_id,
    language_model,
    mixing,
    near_duplicates,
    quality,
    repetition,
    source_divergence,
    token_files,
    tokens,
    top_k,
    url_filter,
    word_contexts,
)
from daybook.tables import new_run_dir, read


# Verdicts on hosts (with their subdomains) and starts of paths.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
# Sources that are not named here belong to the domain "curated".
DOMAINS = {"src0": "crawl"}
# Weights among siblings, by path; the others weigh 1.
MIX_WEIGHTS = {
    ("crawl",): 1.0,
    ("curated",): 3.0,
    ("crawl", "en"): 2.0,
    ("curated", "en"): 2.0,
}
# A page whose visible text has at least this share of symbols and exclamation marks counts as a bad outcome of its host.
BAD_PAGE_SYMBOLS = 0.03


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(column: str, folds: int) -> Column:
    """A fold number from 0 on, from the checksum of an id written as text."""
    return F.crc32(F.col(column).cast("string")) % folds


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary, decode it again, and give digests of both.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian 32-bit integers), decoded_sha256.
    """
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return tokens.round_trip(read(spark, folder, "documents"), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as Arrow token files in the shared folder, then read every document back from them.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the end id), ids_crc32.
    """
    run_dir = new_run_dir(spark, "token_files")
    written = token_files.write_token_files(
        read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), f"{run_dir}/tokens")
    written.write.parquet(f"{run_dir}/files")
    return token_files.read_documents(spark.read.parquet(f"{run_dir}/files"), f"{run_dir}/tokens")


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition figures of every document, and whether it passes the base rules and the limits on repeated spans.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_long_repeat_words,
    longest_repeat, base_failed, kept.
    """
    return (repetition.repetition(read(spark, folder, "documents"))
            .withColumn("base_failed", repetition.fails_base_rules())
            .withColumn("kept", ~F.col("base_failed") & repetition.repeats_little()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones.

    Returns doc_id, held_out (true for the third that is not learnt from), lang_pred, score.
    """
    docs = read(spark, folder, "documents")
    trees = language_id.learn_languages(docs.where(fold("doc_id", 3) != 1))
    return language_id.identify(docs, trees).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of four fifths of them, beside that of independent words.

    Returns doc_id, held_out (true for the fifth that is not learnt from), n_tokens, n_known, train_tokens,
    base_score, score, and perplexity per token.
    """
    docs, run_dir = read(spark, folder, "documents"), new_run_dir(spark, "language_model")
    words, model, contexts = word_contexts.learn(docs.where(fold("doc_id", 5) != 1), run_dir)
    scored = language_model.score_texts(docs, words, model, contexts)
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal documents: doc_id, n_shingles, component_id, and kept for one document of each group."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"), new_run_dir(spark, "near_duplicates"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others: query_id, rank, vec_id, score."""
    return top_k.top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones.

    Returns doc_id, held_out (true for the fifth that is not learnt from), score (0 to 1), predicted (0 or 1).
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").where(fold("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))
    return quality.score_quality(docs, quality.learn_rules(docs, labels)).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by URL_RULES, else by how many pages of its host hold mostly symbols.

    Returns page_id, host, path, rule, verdict, bad_share, bad_share_low.
    """
    visible = F.regexp_replace("html", "<[^>]*>|&[a-z]+;", " ")
    symbols = F.regexp_count(visible, F.lit(r"[#*$%|!]")) / F.greatest(F.length(visible), F.lit(1))
    return url_filter.judge_urls(read(spark, folder, "pages"), URL_RULES, bad=symbols >= BAD_PAGE_SYMBOLS)


def with_domain(docs: DataFrame) -> DataFrame:
    """docs with the domain of their source."""
    named = F.create_map(*(F.lit(text) for pair in DOMAINS.items() for text in pair))
    return docs.withColumn("domain", F.coalesce(F.try_element_at(named, F.col("source")), F.lit("curated")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn to MIX_WEIGHTS, as many words as there are, each up to three times.

    Returns doc_id, domain, lang, source, epoch.
    """
    docs = with_domain(read(spark, folder, "documents"))
    return mixing.mix(docs, new_run_dir(spark, "mixing"), MIX_WEIGHTS, epochs=3).select("doc_id", "domain", "lang", "source", "epoch")


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from every source, at every step of every order of the filters.

    Returns part (the source; null: empty), filter_order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost, shapley.
    """
    labels = read(spark, folder, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    failed = filter_audit.failed_filters(read(spark, folder, "documents")).join(labels, "doc_id", "left")
    return filter_audit.audit_orders(failed.withColumn("part", F.coalesce("source", F.lit(""))))


def source_divergence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's vocabulary lies from the other sources of its language, and the terms that set it apart.

    Returns lang, source, part ('pair' or 'term'), item (another source or a term), value, rank.
    """
    return source_divergence.divergence(read(spark, folder, "documents"), new_run_dir(spark, "source_divergence"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations as training windows, read the windows back, and give digests of what they hold.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break for each turn), loss_chars and loss_sha256
    (of all texts to learn), formatted_chars (of all windows), n_windows. A digest needs its conversation's whole text in one row.
    """
    windows = chat_windows.format_windows(conversations)
    turns = chat_windows.read_turns(F.col("text"), F.col("n_repeated"))
    read_back = windows.select(
        "conv_id", "stretch", "window", F.length("text").alias("chars"), F.size(turns).alias("n_turns"),
        F.array_join(F.transform(turns, lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "").alias("turns"),
        F.array_join(chat_windows.read_targets(F.col("text"), F.col("targets")), "").alias("loss"))

    def whole(column: str) -> Column:
        return F.array_join(F.transform("windows", lambda window: window[column]), "")

    return (read_back.groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("stretch", "window", "turns", "loss"))).alias("windows"),
                 F.sum("n_turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"))
            .select("conv_id", "n_turns", F.sha2(whole("turns"), 256).alias("turns_sha256"),
                    F.length(whole("loss")).cast("bigint").alias("loss_chars"), F.sha2(whole("loss"), 256).alias("loss_sha256"),
                    "formatted_chars", F.size("windows").alias("n_windows")))
