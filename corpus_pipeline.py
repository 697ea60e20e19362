"""From raw documents to token ids: language, repeated lines, near-duplicates, mixture, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm import jobs, language_profiles, line_dedup, mixing, prefix_bpe, simhash
from tabsight.session import scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label each document with the language of its text; documents without one go.

    Profiles are learned from the labels that the documents bring along.
    Without any label, nothing can be judged and all documents stay.
    """
    profiles = language_profiles.learn_profiles(docs)
    if not profiles:
        return docs
    judged = language_profiles.identify_languages(docs, profiles, keep=tuple(docs.columns))
    return judged.where(F.col("lang_pred") != language_profiles.UNKNOWN).withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that come earlier in the corpus; documents that consist of nothing else go."""
    left = line_dedup.dedup_lines(docs).where("n_removed = 0 or n_removed < n_lines")
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Of rows that repeat an id and text, such as redelivered ones, one stays. Rows
    without an id are documents by their text and come after those with one: they
    stay unless their group has another document.
    """
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(2 ** 62)
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), by_text))
    groups = simhash.near_duplicates(keyed, shingle_words=4, max_bits=4, id_column="_key")
    kept = keyed.join(groups.where("component_id = _key").select("_key"), "_key", "left_semi")
    return kept.dropDuplicates(["_key", "text"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their wanted shares of all tokens."""
    topics = docs.withColumn("topic", mixing.topic_of(F.col("text")))
    return mixing.mix(topics, jobs.MIX_TARGETS).where("drawn").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its byte-level BPE ids."""
    ranks = prefix_bpe.read_ranks(jobs.tokenizer_file(jobs.BYTE_RANKS))
    return prefix_bpe.encode_texts(docs, ranks, keep=("doc_id", "lang", "source"))


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("byte-level encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of a folder through all stages; each stage's result is written before the next one starts."""
    docs = jobs.read_raw(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        path = scratch_path(spark, stage.__name__)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
