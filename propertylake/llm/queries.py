"""The text operators applied to whole tables, one job per operator, with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propertylake.llm import (
    decontamination,
    filter_audit,
    licenses,
    mixing,
    personal_data,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    source_divergence,
    suffix_tree,
    token_counts,
    url_filter,
    word_scores,
)
from propertylake.llm.url_filter import ALLOW, BLOCK, UrlRule
from propertylake.session import shared_dir
from propertylake.sources.tables import read_table

SHINGLE_WORDS, MAX_DISTANCE = 3, 3
MIX_WEIGHTS, MIX_SHARE = [3, 1, 2], 1.5
GOOD_FROM = 0.3
SHARDS = 24
TOKENIZER, MAX_TOKENS = "piece_bpe_32k.model", 4096
URL_RULES = [
    UrlRule("org", "/", ALLOW),
    UrlRule("example.org", "/es/", BLOCK),
    UrlRule("example.org", "/en/1", BLOCK),
    UrlRule("com", "/fr/", ALLOW),
    UrlRule("com", "/de/", BLOCK),
]


def held_out(key: str, folds: int) -> Column:
    """Whether a row is kept from learning: one in ``folds`` by its key's CRC-32."""
    return F.crc32(F.col(key).cast("string")) % folds == 0


def count_words(text: str) -> Column:
    """Runs between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the smallest ``doc_id`` among its near duplicates, itself included."""
    shared_dir(spark)
    docs = read_table(spark, folder, "documents")
    printed = docs.select("doc_id", simhash.fingerprint(F.col("text"), SHINGLE_WORDS).alias("fingerprint")).checkpoint()
    groups = simhash.near_duplicate_groups(printed, MAX_DISTANCE)
    firsts = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    firsts = firsts.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    components = firsts.join(least, "root").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return printed.join(components, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", count_words("text").alias("words"))
    mixed = mixing.mix(docs, F.col("words"), MIX_WEIGHTS, MIX_SHARE)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")


def fitted_quality(spark: SparkSession, docs: DataFrame, folder: str) -> quality_classifier.QualityNetwork:
    """The quality network, fitted on labelled documents that are not held out."""
    return quality_classifier.fit_quality(docs.where(~held_out("doc_id", 5)), read_table(spark, folder, "labels"))


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality, learned from labelled documents outside the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    score = quality_classifier.quality_score(F.col("text"), fitted_quality(spark, docs, folder))
    scored = docs.select("doc_id", held_out("doc_id", 5).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", licenses.license_notices(F.col("text")).alias("found")).select("doc_id", "found.*")


def run_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, and the items they come from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = decontamination.mark_contamination(docs, read_table(spark, folder, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def run_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform random shuffle of all documents into shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents")
    docs = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.shuffle_into_shards(docs, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The measures behind the quality rules, and the cascade's verdict, for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    measured = docs.select("doc_id", quality_rules.measured(F.col("text"), quality_rules.cascade(docs)).alias("found"))
    found = measured.select("doc_id", "found.*")
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.withColumn("base_failed", base_failed).withColumn("kept", F.col("kept") & ~F.col("base_failed"))


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the strict finds, and the places of all finds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    looks = personal_data.learn_looks(docs)
    found = docs.select("doc_id", personal_data.personal_spans(F.col("text"), looks).alias("found")).select("doc_id", "found.*")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")

    every = F.concat("strict", "added")
    # By kind in their usual order, then by start.
    ordered = F.flatten(F.array(*(F.sort_array(F.filter(every, lambda s: s.kind == kind)) for kind in personal_data.KINDS)))
    counts = [F.size(F.filter("strict", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(places(F.col("strict")), 256).alias("base_sha256"), places(ordered).alias("spans"))


def run_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a language model learned from nine tenths of the documents finds each of them, beside word frequencies."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held_out("doc_id", 10).alias("held_out"))
    tree = suffix_tree.fit_suffix_tree(docs.where("not held_out"))
    scored = word_scores.score_texts(docs.withColumn("learn", ~F.col("held_out")), tree)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def run_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a model's context.

    ``tokenizers`` is the folder of tokenizer files, by default the one that ``TOKENIZER_DIR`` names.
    """
    model = Path(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER).read_bytes()
    counted = token_counts.count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), model)
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def run_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words typical of each."""
    return source_divergence.source_divergence(read_table(spark, folder, "documents"))


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each language in every order they may run in, and which good and toxic documents go."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
