"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. Its
result is stored as Parquet and read again as the next stage's ``docs``, so a
stopped run can go on from the last finished stage. All stages but the last
return documents, with all columns as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.llm import language, mixing, packing, quality, queries, text_dedup
from talkshelf.llm.tables import set_aside, stored, taken_back, word_count
from talkshelf.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any letter, or mostly in scripts that no labelled language uses.

    No language can be told for the first, and only a wrong one for the others.
    If no document with text has a ``lang``, there is no language to learn, and
    all documents with letters stay.
    """
    model = language.trained(docs)
    if not model.languages:
        return docs.where(language.has_letter(F.col("text")))
    known = docs.where(~language.in_unknown_script(F.col("text"), model))
    found = language.with_language(set_aside(known, "text"), model)
    return taken_back(found.where("lang_pred != 'und'"), docs, "text")


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from the labels, takes for bad."""
    found = quality.with_quality(set_aside(docs, "text"), queries.quality_model(spark, docs, tables_dir))
    return taken_back(found.where("predicted = 1"), docs, "text")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    found = text_dedup.with_components(set_aside(docs, "doc_id", "text"))
    return taken_back(found.where("kept"), docs, "doc_id", "text")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and sample documents so that sources have their share of all words."""
    return mixing.mixed(docs, word_count(F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and place the pieces in sequences of 2,048 tokens."""
    return packing.packed_documents(docs, queries.tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
