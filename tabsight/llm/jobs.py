"""Ready-to-run training-data jobs over a folder of Parquet tables, with production settings.

Each takes (spark, folder). Tokenizer files are looked up in the folder that
``TOKENIZER_DIR`` names unless another one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm import chat_windows, fill_middle, language_profiles, line_dedup, line_quality, mixing, packed_tokens, page_text, pii, prefix_bpe, simhash, vector_join
from tabsight.session import checkpoint_root, scratch_path
from tabsight.sources.tables import table_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2

# Wanted shares of all tokens: equal ones for the twenty sources, fixed ones for the languages, little legal text.
MIX_TARGETS = {
    "source": {f"src{i}": 0.05 for i in range(20)},
    "lang": {"en": 0.55, "de": 0.17, "fr": 0.16, "es": 0.12},
    "topic": {"law": 0.01},
}


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document or line has, one edit aside."""
    return line_dedup.dedup_lines(read_raw(spark, folder, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_raw(spark, folder, "documents"), shingle_words=4, max_bits=4)


def check_round_trips(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of what they decode to."""
    return prefix_bpe.round_trips(read_raw(spark, folder, "documents"), prefix_bpe.read_ranks(tokenizer_file(BYTE_RANKS, tokenizers)))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers, disguised ones included."""
    return pii.find_personal_data(read_raw(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, its text without bad lines, and whether enough of it is left."""
    return line_quality.clean_documents(read_raw(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to train on so that sources, languages and topics have their wanted shares."""
    docs = read_raw(spark, folder, "documents").withColumn("topic", mixing.topic_of(F.col("text")))
    return mixing.mix(docs, MIX_TARGETS).select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "drawn")


def pack_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's ids as bit-packed blocks, and return where each lies, read back from them."""
    with open(tokenizer_file(WORD_TOKENIZER, tokenizers), encoding="utf-8") as file:
        tokenizer = file.read()
    path = scratch_path(spark, "packed-tokens")
    packed_tokens.write_packed(read_raw(spark, folder, "documents"), path, tokenizer, END_ID)
    return packed_tokens.read_packed(spark, path)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language by its text; a third of the documents, chosen by id, is held out from learning."""
    docs = read_raw(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    profiles = language_profiles.learn_profiles(docs.where(~held_out))
    return language_profiles.identify_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many others each embedding is close to, and its group of near-duplicates."""
    return vector_join.near_vectors(read_raw(spark, folder, "embeddings"), min_cosine=0.9)


def digest_chats(turns: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Format chats as training windows, write them, and return digests of what they hold."""
    ranks = turns.sparkSession.sparkContext.broadcast(prefix_bpe.read_ranks(tokenizer_file(BYTE_RANKS, tokenizers)))

    def count_tokens():
        encoder = prefix_bpe.worker_encoder(frozenset(ranks.value.items()))
        return lambda text: len(encoder.encode(text))

    path = scratch_path(turns.sparkSession, "chat-windows")
    chat_windows.format_chats(turns, count_tokens, budget=2048, history=512).write.parquet(path)
    return chat_windows.chat_digests(turns.sparkSession.read.parquet(path))


def move_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle texts of half the documents, as digests of each text and of what is restored from it."""
    moved = fill_middle.restore_texts(fill_middle.move_middles(read_raw(spark, folder, "documents")))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2("restored", 256).alias("restored_sha256"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_raw(spark, folder, "pages")
    return page_text.extract_texts(pages, page_text.learn_trees(pages))
