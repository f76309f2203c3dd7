"""Jobs over the corpus tables of a folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bpe import round_trip_digests
from .chat import rotate_perspectives
from .embedding_dedup import near_vectors
from .fingerprints import compare_edits
from .jaccard_join import similar_documents
from .language_id import identify_languages
from .line_dedup import dedup_lines
from .packing import pack_documents
from .pages import read_pages
from .phrases import mine_phrases
from .secret_scan import secret_digests
from .sequence_files import read_sequences, write_sequences
from .sharding import shard_documents
from .tables import stored


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def vocabulary(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names; by default the byte-level BPE one."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(documents(spark, base_dir), width=3, same=90, of=100)


def documents_without_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one has."""
    return dedup_lines(documents(spark, base_dir)).select("doc_id", "lines_cut", "text")


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every web page, from its visible text, the language its markup declares and its address."""
    pages = read_pages(spark.read.parquet(f"{base_dir}/pages.parquet")).select("page_id", "text", "lang", "url")
    return identify_languages(stored(pages, "pages"), id_col="page_id", address_col="url")


def near_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return near_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """24 shards of nearly equal bytes, tokens and rows. ``law`` names the measure that is promised;
    ``grown_shard`` is null, as shards are balanced anew when their number changes."""
    return shard_documents(documents(spark, base_dir), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "tokens")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with that of an edited version and of the next document."""
    return compare_edits(documents(spark, base_dir))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return round_trip_digests(documents(spark, base_dir), vocabulary())


def conversation_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation from the view of each participant."""
    return rotate_perspectives(spark.read.parquet(f"{base_dir}/conversations.parquet"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return secret_digests(documents(spark, base_dir))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, sources mixed evenly."""
    return pack_documents(documents(spark, base_dir), vocabulary(), keep_ids=False).drop("ids")


def sequence_file_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of all documents to files of equal-length sequences, and read every document back from them."""
    files = write_sequences(documents(spark, base_dir), vocabulary("word_bpe_49k.json"))
    return read_sequences(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return mine_phrases(documents(spark, base_dir))
