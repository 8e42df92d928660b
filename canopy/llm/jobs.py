"""Whole jobs over the tables of a data folder: ``job(spark, data_dir)``.

Each job runs one operator over its whole table and returns a row for each
document, piece, page or match.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import language, mixture, packing, page_text, quality, quality_rules, secrets, simhash, substring_dedup, vector_search


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The vocabulary used for packing, in ``folder`` or ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _remainder(parts: int):
    """Remainder by which documents are set apart for testing; null without an id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is never trained on."""
    docs, labels = (_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = quality.fit_quality(docs, labels.where(_remainder(3) != 1))
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    return (quality.score_quality(docs, model, ["doc_id"])
            .select("row.doc_id", "score", "predicted").select("doc_id", held_out.alias("held_out"), "score", "predicted"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, as counts and spans."""
    return secrets.scan_secrets(_table(spark, data_dir, "documents"), ["doc_id"]).select("row.doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it is in."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the ids is never trained on."""
    docs = _table(spark, data_dir, "documents")
    fitted = language.fit_languages(docs.where(_remainder(5) != 0))
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    return (language.identify(docs, fitted, ["doc_id"]).select("row.doc_id", "lang_pred", "score", "accepted")
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of the sources by weight takes."""
    return mixture.mix(_table(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, and a checksum of its ids."""
    return packing.pack(_table(spark, data_dir, "documents"), tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best matches by inner product of every twentieth embedding."""
    return vector_search.top_matches(_table(spark, data_dir, "embeddings"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return quality_rules.judge(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(_table(spark, data_dir, "pages"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the corpus repeats, and a checksum of what is left."""
    found = substring_dedup.remove_repeats(_table(spark, data_dir, "documents"))
    n_bytes = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    return found.select("row.doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
