"""The operators applied to whole tables of a folder: functions of (spark, tables_dir)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwatch.llm import (decontamination, language_kernel, periodic_runs, permutation_index, personal_data,
                           repeated_passages, sharding, simhash, toxicity_grammar, unigram_pieces, url_filter,
                           vector_codes)
from parkwatch.llm.common import documents, prepare, stored
from parkwatch.llm.url_filter import Rule
from parkwatch.operators.joins import join_small
from parkwatch.sources.tables import read_table

SHARDS = 24

# Which addresses are allowed or blocked whatever their words are.
URL_RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
             Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def tokenizer_file() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: by a checksum of its id, alike on every run."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = decontamination.find_passages(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    hits = F.size("found.hit").cast("long")
    return found.select("doc_id", "found.n_words", hits.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
                        (hits > 0).alias("contaminated"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The piece numbers of each document, their count, and whether they restore its text."""
    prepare(spark)
    pieces = unigram_pieces.load_pieces(tokenizer_file())
    return (documents(spark, tables_dir).select("doc_id", unigram_pieces.encoded(F.col("text"), pieces).alias("e"))
            .select("doc_id", F.coalesce(F.size("e.ids"), F.lit(0)).cast("long").alias("n_pieces"), "e.exact", "e.ids"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicate_groups(documents(spark, tables_dir))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document, and its shard once one more is added."""
    return (sharding.assign_shards(documents(spark, tables_dir), "doc_id", "text", SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages that earlier ones have."""
    return repeated_passages.remove_repeats(documents(spark, tables_dir))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of each document, with stems learned from two thirds of the labels."""
    docs = documents(spark, tables_dir)
    stems = toxicity_grammar.learn_stems(docs, read_table(spark, tables_dir, "labels").where(~held_out(3, 1)))
    return (docs.select("doc_id", held_out(3, 1).alias("held_out"),
                        toxicity_grammar.toxicity(F.col("text"), stems).alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity_grammar.TOXIC).cast("int")))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of those that state it."""
    docs = documents(spark, tables_dir)
    model = language_kernel.train(docs.where(~held_out(4, 2)), "doc_id", "text", "lang")
    return (language_kernel.identify_languages(docs, model)
            .select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in each document."""
    prepare(spark)
    found = documents(spark, tables_dir).select(
        "doc_id", personal_data.personal_spans(F.col("text")).alias("found"))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    base = of_kinds(*personal_data.BASE_KINDS)
    return found.select(
        "doc_id",
        *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS],
        F.sha2(personal_data.span_list(base).cast("binary"), 256).alias("base_sha256"),
        personal_data.span_list(F.col("found")).alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return permutation_index.nearest(read_table(spark, tables_dir, "embeddings"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the address of each page is allowed or blocked, and by which rule."""
    pages = read_table(spark, tables_dir, "pages")
    return url_filter.judge_urls(pages, stored(url_filter.count_words(pages), "page-words"), URL_RULES)


def run_digests(docs: DataFrame) -> DataFrame:
    """The runs of repeated words in each document, the one with most periods, and what is left without repetitions."""
    prepare(docs.sparkSession)
    found = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("f")).select("doc_id", "f.*")
    # More periods first: a/p > b/q if a*q > b*p; equal ones stay in order of start, then period.
    best = F.try_element_at(F.array_sort("runs", lambda a, b: F.coalesce(
        F.nullif(F.signum(b["length"] * a["period"] - a["length"] * b["period"]).cast("int"), F.lit(0)),
        F.nullif(F.signum(a["start"] - b["start"]).cast("int"), F.lit(0)),
        F.signum(a["period"] - b["period"]).cast("int"))), F.lit(1))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of each vector, its error and that of all vectors with its label."""
    coded, codebooks = vector_codes.compress(read_table(spark, tables_dir, "embeddings"), keep=["label"])
    coded = stored(coded, "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (join_small(coded, labels, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
