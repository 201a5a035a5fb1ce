"""Complete jobs over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from busdensity.llm import (benchmarks, byte_runs, chat, languages, licences, manifest, packing, passages, phrases, records,
                            set_join, shards, vectors)
from busdensity.llm.tokens import read_vocabulary
from busdensity.session import new_run_folder

#: The vocabulary file in the folder that the environment variable TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"


def training_vocabulary() -> str:
    """The vocabulary that documents and conversations are measured and packed with."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of texts that share nine tenths of their three-word shingles."""
    return set_join.near_duplicate_groups(_table(spark, folder, "documents"), words_per_shingle=3, num=9, den=10)


def _words_digest(text: str) -> Column:
    """SHA-256 of a text's words joined by single spaces."""
    joined = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(F.btrim(joined, F.lit(" ")), 256)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once windows of twenty words seen earlier are removed."""
    left = passages.remove_repeated_passages(_table(spark, folder, "documents"), length=20)
    return left.select("doc_id", "n_words", "n_removed", _words_digest("text").alias("kept_sha256"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.scan_licences(_table(spark, folder, "documents"))


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight contiguous shards of near equal bytes; ``law`` names what the shards keep equal."""
    dealt = shards.assign_shards(_table(spark, folder, "documents"), shards=8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found inside a document."""
    return benchmarks.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    found = languages.identify_languages(docs, languages.fit(docs.where(~languages.held_out())))
    return found.select("doc_id", languages.held_out().alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), training_vocabulary())


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations in windows, and return what is read back from them for each."""
    return chat.read_windows(chat.chat_windows(turns, training_vocabulary()), chat.Digest.SCHEMA, chat.Digest)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings of one label at a cosine of 0.93 or more."""
    return vectors.link_vectors(_table(spark, folder, "embeddings"), least=0.93)


def without_earlier_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once strings of fifty bytes seen in earlier ones are removed."""
    left = byte_runs.remove_earlier_bytes(_table(spark, folder, "documents"), length=50)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def characteristic_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return phrases.characteristic_phrases(_table(spark, folder, "documents"))


def checked_copies(docs: DataFrame) -> DataFrame:
    """A manifest of documents, checked against the text in the column ``received``."""
    return manifest.documents_with_proofs(docs, "received")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as files of token records, and what is read back from these."""
    out = new_run_folder(spark, "token-records")
    index = records.write_records(_table(spark, folder, "documents"), training_vocabulary(), out)
    return records.read_records(index, out, zlib.crc32).withColumnRenamed("ids", "ids_crc32")
