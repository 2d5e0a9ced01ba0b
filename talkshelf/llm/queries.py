"""Ready-made corpus jobs: each applies one operator to a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.llm import language, mixing, packing, page_text, quality, sharding, text_dedup, url_filter, vector_dedup, vector_search, warc
from talkshelf.llm.tables import stored, word_count
from talkshelf.sources.storage import run_folder
from talkshelf.sources.tables import read_table

#: Rules of the URL job: host, path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def id_part(parts: int) -> Column:
    """The part, of so many, that a document belongs to by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def tokenizer_file() -> str:
    """The vocabulary file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources, weighted 5, 2, 1 in turn."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "source", "text"])
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    taken = mixing.with_copies(sizes, F.col("size"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    model = language.trained(docs.where(id_part(4) != 2))
    found = language.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (id_part(4) == 2).alias("held_out"), "lang_pred", "score", "spans")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shuffled shard and slot of every document, in 16 shards of equal row counts."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.sharded(rows, ["doc_id", "text_crc32", "size"], 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = read_table(spark, tables_dir, "pages", ["page_id", "url"])
    rules = spark.createDataFrame([(host, path, verdict) for host, path, verdict in URL_RULES], "host string, path string, verdict string")
    return url_filter.judged(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, give every record its own gzip member, and read them back."""
    pages = read_table(spark, tables_dir, "pages", ["page_id", "url", "html"])
    folder = run_folder(spark, "web-archives")
    warc.write_monolithic(pages, f"{folder}/whole")
    records = warc.read_records(warc.normalise(spark, f"{folder}/whole", f"{folder}/records"))
    page = lambda column: F.nullif(F.regexp_extract(column, "<urn:page:(.*)>", 1), F.lit("")).cast(pages.schema["page_id"].dataType)
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2,048."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    pieces = packing.token_pieces(docs, tokenizer_file()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    placed = packing.packed(stored(pieces, "piece-lengths"), ["doc_id", "start", "ids_crc32"])
    return placed.select("doc_id", "start", F.col("length").cast("long"), "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = quality.with_quality(docs, quality_model(spark, docs, tables_dir))
    return found.select("doc_id", (id_part(5) == 0).alias("held_out"), "score", "predicted")


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality.QualityModel:
    """The quality model of the documents' labels; a document labelled twice counts by its mean label."""
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality"]).where(id_part(5) != 0)
    labels = labels.groupBy("doc_id").agg(F.round(F.avg("quality")).alias("label"))
    return quality.trained(docs.select("doc_id", "text").join(labels, "doc_id"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, by sets of four-word shingles."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return text_dedup.with_components(docs, width=4).select("doc_id", "n_shingles", "component_id", "kept")


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more, whatever their labels."""
    vectors = read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"])
    return vector_dedup.with_links(vectors).select("vec_id", "n_links", "component_id", "kept")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other embeddings, by inner product, of every twentieth."""
    vectors = read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"])
    return vector_search.nearest(vectors, F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts and whatever else surrounds it."""
    pages = read_table(spark, tables_dir, "pages", ["page_id", "url", "html"])
    labeller = page_text.trained(page_text.sample_texts(pages, "page_id"))
    return page_text.with_main_text(pages, labeller).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
