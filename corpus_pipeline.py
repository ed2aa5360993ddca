"""From raw documents to token ids for training: each stage is written and read again by the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from betaweave.llm import exact_dedup, jobs, mixing, near_duplicates, pieces, quality
from betaweave.llm.shared import written
from betaweave.sources.tables import read_any


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = jobs.quality_model(docs, read_any(spark, sf_dir, "labels"))
    return quality.score_quality(docs, model, "quality_score").filter(f"quality_score >= {jobs.LEAST_QUALITY}").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its weight."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into token ids, in the order of the mix."""
    docs = docs.select("doc_id", "lang", "source", "text")
    return pieces.encode_pieces(docs, jobs.tokenizer_file(jobs.PIECE_MODEL), keep_text=False)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_any(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
