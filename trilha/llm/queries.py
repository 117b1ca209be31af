"""The operators of this package over whole tables of a folder, with production settings.

Each function takes the session and a folder that holds documents.parquet, pages.parquet,
labels.parquet and embeddings.parquet, and returns the operator's results as narrow rows: ids, sizes, checksums.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import hashlib
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trilha.llm import block_naming, centroid_clusters, class_lm, filter_audit, licence_scan, near_dedup, packing, quality, sharding, toxicity, warc
from trilha.session import fresh_dir

SEQUENCE_TOKENS = 4096
SHARDS = 16
TOXIC_FROM = 0.3
GOOD_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(column: str, folds: int) -> Column:
    """A fixed fold, 0 to folds - 1, from the CRC-32 of an id written as text."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(folds))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and which one stays."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under a class model learnt from six of seven folds."""
    docs = _table(spark, folder, "documents")
    model = class_lm.train(docs.where(fold("doc_id", 7) != 2))
    return class_lm.score(docs, model).withColumn("held_out", fold("doc_id", 7) == 2)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read the archives back, and describe what they hold."""
    files = warc.write_warc(_table(spark, folder, "pages"), fresh_dir(spark, "archived-pages"))
    return warc.read_warc(files).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of SEQUENCE_TOKENS tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, _tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS).withColumnRenamed("id", "doc_id")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt to SHARDS shards of near-equal bytes, equal texts next to each other."""
    placed = sharding.place_by_bytes(_table(spark, folder, "documents"), SHARDS, F.xxhash64(F.coalesce("text", F.lit(""))))
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = _table(spark, folder, "documents")
    return licence_scan.find_licences(docs, licence_scan.train(licence_scan.ordinary_paragraphs(docs)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, by a model that learns from three of four folds."""
    docs, held_out = _table(spark, folder, "documents").select("doc_id", "text"), fold("doc_id", 4) == 2
    model = toxicity.train(docs, _table(spark, folder, "labels"), ~held_out)
    return toxicity.with_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The copies of each document's text, and which one stays."""
    return block_naming.exact_duplicates(_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of all documents and the texts decoded from them, as checksums."""
    path = _tokenizer_file("byte_bpe_multi_50k.tiktoken")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from trilha.llm.byte_bpe import codec

        own = codec(path)
        for batch in batches:
            counts, ids_sums, text_sums = [], [], []
            for text in batch["text"]:
                ids = own.encode(text.as_py() or "")
                decoded = hashlib.sha256()
                for part in own.decode(np.split(np.frombuffer(ids, "<u4"), range(65536, len(ids) // 4, 65536))):
                    decoded.update(part.encode())
                counts.append(len(ids) // 4)
                ids_sums.append(hashlib.sha256(ids).hexdigest())
                text_sums.append(decoded.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_sums, pa.string()), pa.array(text_sums, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return docs.mapInArrow(encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, by a model that learns from four of five folds."""
    docs, held_out = _table(spark, folder, "documents"), fold("doc_id", 5) == 0
    model = quality.train(docs, _table(spark, folder, "labels"), ~held_out)
    return quality.quality_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def filter_interaction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each filter removes from each language, at every step of every order of five filters."""
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    failed = filter_audit.failed_filters(_table(spark, folder, "documents"), F.col("lang")).join(labels, "doc_id", "left")
    losses = {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}
    return filter_audit.filter_interactions(failed, "ABCDE", losses)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding vector, around eight centroids."""
    return centroid_clusters.centroid_clusters(_table(spark, folder, "embeddings"))
