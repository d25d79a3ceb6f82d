"""From raw documents to token sequences for training, in five stages.

Each stage takes (spark, docs, tables_dir) and works on everything the stage
before it kept.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwatch.llm import decontamination, personal_data, simhash, toxicity_grammar, unigram_pieces
from parkwatch.llm.common import documents, prepare, stored
from parkwatch.llm.jobs import tokenizer_file
from parkwatch.sources.tables import read_table


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with another text, its length and otherwise the same columns."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit; null and empty texts stay."""
    stems = toxicity_grammar.learn_stems(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity_grammar.toxicity(F.col("text"), stems) < toxicity_grammar.TOXIC)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Of rows with the same id and text one stays; rows without an id all stay.
    Null and empty texts are near duplicates of each other.
    """
    told_apart = docs.withColumn("_text", F.xxhash64("text"))
    groups = simhash.near_duplicate_groups(told_apart, keep=["_text"])
    kept = groups.where("doc_id = component_id").groupBy("component_id").agg(
        F.min(F.struct("doc_id", "_text")).alias("one")).select("one.*")
    return (told_apart.join(kept, ["doc_id", "_text"], "left_semi").dropDuplicates(["doc_id", "_text"])
            .select(docs.columns).unionAll(docs.where("doc_id IS NULL")))


def cut_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages they share with the benchmark; null and empty texts stay as they are."""
    found = decontamination.find_passages(docs, read_table(spark, tables_dir, "benchmark"), found="_found")
    text = decontamination.without_passages(F.col("text"), F.col("_found.hit"))
    return _with_text(found, text).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with each piece of personal data replaced by its kind; null and empty texts stay as they are."""
    prepare(spark)
    return _with_text(docs, personal_data.masked(F.col("text")))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as piece numbers: doc_id, lang, source, n_pieces, ids, and exact if they restore the text.

    A null text has null ids, an empty one none.
    """
    prepare(spark)
    pieces = unigram_pieces.load_pieces(tokenizer_file())
    return (docs.select("doc_id", "lang", "source", unigram_pieces.encoded(F.col("text"), pieces).alias("_e"))
            .select("doc_id", "lang", "source", F.coalesce(F.size("_e.ids"), F.lit(0)).alias("n_pieces"),
                    "_e.ids", "_e.exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", cut_benchmark),
    ("personal_data", mask_personal_data),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each is written before the next one starts."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
