"""Corpus jobs: each applies one operation to the tables of a folder, whole texts and all rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from betaweave.llm import (
    decontamination,
    exact_dedup,
    language_id,
    mixing,
    near_duplicates,
    pieces,
    quality,
    repeated_passages,
    token_files,
    url_reputation,
)
from betaweave.llm.url_reputation import Rule
from betaweave.sources.tables import read_any

# Vocabulary files, in the folder that TOKENIZER_DIR names on the driver and all executors.
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Sites and sections that are decided by hand.
URL_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another one's text, white space aside, and which of them stays."""
    return exact_dedup.duplicate_groups(read_any(spark, tables_dir, "documents"))


def filtered_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages a crawl may keep, by hand-made rules and by how readable the other pages of their hosts are."""
    return url_reputation.filter_urls(read_any(spark, tables_dir, "pages"), URL_RULES, good=url_reputation.readable(F.col("html")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    drawn, _ = mixing.draw(read_any(spark, tables_dir, "documents"))
    size = mixing.word_count("row.text")
    return drawn.select(
        "row.doc_id", size.alias("size"), "source_size", "target", (size * F.size("shards")).alias("taken"), "shards")

# Documents with at least this chance of being good are kept.
LEAST_QUALITY = 0.3


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the checksum of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus to token files, read them back and give each document's place and checksum."""
    files = token_files.write_token_files(read_any(spark, tables_dir, "documents"), tokenizer_file(BYTE_TOKENIZER))
    read = token_files.read_token_files(files)
    return read.select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document in SentencePiece ids, decode them again and give digests of both."""
    model = tokenizer_file(PIECE_MODEL)
    docs = read_any(spark, tables_dir, "documents").select("doc_id", "text")
    read = pieces.decode_pieces(pieces.encode_pieces(docs, model, keep_text=False), model)
    return read.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The classifier, fitted on labelled documents outside the held-out fifth."""
    return quality.fit_quality(docs, labels.filter(~in_fold(5, 0)))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good text, by a model that never saw the labels of a fifth of them."""
    docs = read_any(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(docs, read_any(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by dictionaries that leave out a quarter of the labels."""
    docs = read_any(spark, tables_dir, "documents")
    dictionaries = language_id.learn_dictionaries(docs.filter(~in_fold(4, 2)))
    found = language_id.identify_language(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score", "rejected")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents share nine tenths of their three-word shingles, directly or over others."""
    return near_duplicates.near_duplicates(read_any(spark, tables_dir, "documents"), near_duplicates.Similarity(words=3, percent=90))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what remains."""
    cut = repeated_passages.remove_repeats(read_any(spark, tables_dir, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat passages of benchmark items, how many of their words, and a digest of the items' ids."""
    docs, items = (read_any(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = decontamination.contaminated_words(docs, items)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
