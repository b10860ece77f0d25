"""The text jobs: each takes a session and the folder with the input tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm.backoff_scores import backoff_scores
from chatlake.llm.exact_copies import exact_copies
from chatlake.llm.filter_audit import audit_filters
from chatlake.llm.ngram_join import linked_texts
from chatlake.llm.pattern_packing import pack_documents
from chatlake.llm.payload_archive import read_archive, write_archive
from chatlake.llm.phrase_mining import collocations
from chatlake.llm.quality import fit_quality, quality_scores
from chatlake.llm.source_mixing import mix_sources, token_counts
from chatlake.llm.token_files import token_file_round_trip
from chatlake.llm.vector_caps import linked_vectors
from chatlake.session import new_location


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str, folder: str | None) -> str:
    """A tokenizer file in `folder`, or else in the folder that TOKENIZER_DIR names; every node has it."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, each distinct payload once, and list the records as read back from the archive."""
    archive = new_location(spark, "web-archive")
    write_archive(_table(spark, folder, "pages"), archive)
    page = lambda c: F.expr(f"try_cast({c} AS long)")
    return read_archive(spark, archive).select(
        page("record_page").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "intact"
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where each document's tokens go in training sequences of 2048, with a checksum of the ids."""
    vocabulary = _vocabulary("byte_bpe_50k.json", tokenizer_folder)
    return pack_documents(_table(spark, folder, "documents"), vocabulary, end_id=0, outputs={"ids_crc32": F.crc32("ids")}).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def token_file_contents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write all documents to token files and list what the files hold, with a checksum of the ids."""
    vocabulary = _vocabulary("word_bpe_49k.json", tokenizer_folder)
    found = token_file_round_trip(_table(spark, folder, "documents"), vocabulary, end_id=2)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the copy of its text that stays, to store or train on each text once."""
    documents = _table(spark, folder, "documents")
    return exact_copies(documents, describe={"text_sha256": F.sha2("folded", 256)}).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


#: Labels whose id has this remainder by its CRC-32 are held out from training, to measure the model.
HELD_OUT, FOLDS = 1, 3


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learned from the labels of two folds out of three."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT
    trees = fit_quality(documents, labels.where(~held_out))
    return quality_scores(documents, trees).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


#: While the largest source is passed once, no other is passed more often than this.
MAX_REPEATS = 4.0


def source_mixture(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every use of a document in a mixture that evens out the sources as far as repetition allows."""
    counted = token_counts(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json", tokenizer_folder))
    return mix_sources(counted, max_repeats=MAX_REPEATS).withColumnRenamed("id", "doc_id")


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 % alike."""
    return linked_texts(_table(spark, folder, "documents"), words=3, percent=90)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How usual each document's words are, after the two before them, among all other documents."""
    return backoff_scores(_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in every order of applying them, to see which ones are redundant or cost good documents."""
    return audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label that are so close that one of each is enough."""
    return linked_vectors(_table(spark, folder, "embeddings"), cosine=0.93)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words belong together, such as names and set expressions."""
    return collocations(_table(spark, folder, "documents"))
