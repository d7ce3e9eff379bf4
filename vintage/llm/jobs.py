"""Jobs over the tables of a folder: ``job(spark, data_dir) -> DataFrame``.

Each job applies one operation of this package to a whole table and returns a compact report
per document: counts, flags, and hashes of long results.
"""

from __future__ import annotations

import os
import posixpath
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.llm import (
    bpe,
    decontaminate,
    exact_dedup,
    personal_data,
    quality,
    repeated_lines,
    repeated_passages,
    search,
    simhash,
    token_alignment,
    token_counts,
    warc,
    web_text,
)
from vintage.session import ship_package
from vintage.sources.tables import shared_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def train_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.CompressionModel:
    """The quality model of a folder, fitted to its labels outside the held-out fifth."""
    labels = _table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    return quality.train(docs, labels)


#: Scores from here on count as good.
GOOD_SCORE = 0.3


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is good text, and the decision taken on it."""
    ship_package(spark)
    docs = _table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        quality.quality_score(F.col("text"), train_quality(spark, docs, data_dir)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where.

    Spans are written ``kind:start:end``, joined by commas.
    """
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in (*personal_data.PATTERNS, "term")],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of exact copies, with a hash of the normalised text."""
    marked = exact_dedup.mark_copies(_table(spark, data_dir, "documents"), with_hash=True)
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("text_hash")).alias("text_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones (as a hash of their ids)."""
    docs, benchmark = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    return decontaminate.contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def byte_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The byte-level vocabulary in ``tokenizer_dir``, by default the folder named by TOKENIZER_DIR."""
    return bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def byte_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of each document, with hashes of its token ids and of the text decoded from them."""
    ship_package(spark)
    encoded = bpe.encode(_table(spark, data_dir, "documents"), byte_ranks(tokenizer_dir), with_decoded=True)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near copies it belongs to."""
    ship_package(spark)
    found = simhash.near_copies(_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one's, with a hash of the words kept."""
    ship_package(spark)
    left = repeated_passages.remove_repeats(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    ship_package(spark)
    pages = _table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", web_text.extract_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document repeat earlier groups of lines, with a hash of the text left."""
    left = repeated_lines.remove_repeated_lines(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def piece_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many vocabulary pieces each document takes, by greedy longest match."""
    ship_package(spark)
    docs = _table(spark, data_dir, "documents")
    return docs.select("doc_id", token_counts.count_pieces(F.col("text"), byte_ranks(tokenizer_dir)).alias("n_tokens"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page as it reads back from WARC archives written to the shared folder."""
    ship_package(spark)
    folder = posixpath.join(shared_dir(spark), "vintage", "archives", uuid4().hex)
    pages = _table(spark, data_dir, "pages")
    warc.write_archive(pages, folder)
    id_type = pages.schema["page_id"].dataType
    return warc.captures(warc.read_records(spark, folder)).select(
        warc.page_id(F.col("record_id")).cast(id_type).alias("page_id"),
        F.col("payload_bytes").cast("long").alias("payload_bytes"),
        "payload_digest",
        F.col("type").alias("record_type"),
        warc.page_id(F.col("refers_to")).cast(id_type).alias("refers_to"),
        F.size("concurrent").alias("n_concurrent"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    ship_package(spark)
    return search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, with a hash of the groups."""
    ship_package(spark)
    docs = _table(spark, data_dir, "documents")
    found = token_alignment.align(docs, token_alignment.read_tokenizers(tokenizer_dir)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        F.when(F.col("aligned"), F.sha2("groups", 256)).otherwise("").alias("groups_sha256"),
        "pairs",
        "times",
    )
    counted = token_alignment.with_link_counts(found)
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
