"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), works on all documents that the stage
before it kept, and returns the documents that go on; the last one returns the
packed pieces. `run` writes each stage's result to the cluster's shared folder and
reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm.exact_copies import exact_copies
from chatlake.llm.jobs import MAX_REPEATS
from chatlake.llm.ngram_join import linked_texts
from chatlake.llm.pattern_packing import pack_documents
from chatlake.llm.quality import fit_quality, quality_scores
from chatlake.llm.source_mixing import mix_sources, token_counts
from chatlake.llm.staging import rows_without, staged

SEQUENCE_TOKENS, END_ID = 2048, 0


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _places(docs: DataFrame) -> dict[str, str]:
    """A plain name for each column while a stage works, so that its own columns clash with none."""
    return {name: f"c{i}" for i, name in enumerate(docs.columns)}


def _named(rows: DataFrame, docs: DataFrame, inside: str = "") -> DataFrame:
    """The columns of `docs` under their own names again."""
    return rows.select(*(F.col(inside + place).alias(name) for name, place in _places(docs).items()))


def _numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """A stored copy with a number for each `row`, as ids may be missing or repeated. Stored, so that the numbers stay the same each time they are read."""
    at = _places(docs)
    return staged(docs.toDF(*at.values()).withColumn("row", F.monotonically_increasing_id()), "numbered-rows"), at


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted to the labelled ones, takes for bad. Missing and empty texts are scored, too."""
    trees = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    whole = F.struct(*(F.col(f"`{name}`").alias(place) for name, place in _places(docs).items()))
    scored = quality_scores(docs.select(whole.alias("whole"), "text"), trees, id_col="whole")
    return _named(scored.where("score >= 0.5"), docs, "whole.")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each text, that with the largest id. A missing text is not the same as an empty one."""
    rows, at = _numbered(docs)
    key, text = F.struct(F.col(at["doc_id"]).alias("id"), "row").alias("key"), F.col(at["text"]).alias("text")
    copies = exact_copies(rows.select(key, text).where("text IS NOT NULL"), id_col="key").where("NOT kept").select("key.row")
    absent = rows.select(key, text).where("text IS NULL").select("key")
    last = absent.agg(F.max("key").alias("last")).select(F.col("last.row").alias("last"))
    absent = absent.select("key.row").join(F.broadcast(last), F.col("row") != F.col("last")).select("row")
    return _named(rows_without(rows, copies.union(absent), "row"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the row with the smallest id of each group of near duplicates (five-word shingles, 80 % alike); one without an id only if all are."""
    rows, at = _numbered(docs)
    own = F.col(at["doc_id"])
    key = F.struct(own.isNull().alias("unnamed"), own.alias("id"), "row")
    linked = linked_texts(rows.select(key.alias("key"), F.col(at["text"]).alias("text")), id_col="key")
    return _named(rows_without(rows, linked.where("key.row <> component_id.row").select("key.row"), "row"), docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, so that sources weigh more evenly. Every document stays, also one without a text."""
    rows, at = _numbered(docs)
    uses = mix_sources(token_counts(rows, _vocabulary(), id_col="row", source_col=at["source"], text_col=at["text"]), max_repeats=MAX_REPEATS)
    times = uses.groupBy(F.col("id").alias("row")).agg(F.count("*").cast("int").alias("times")).where("times > 1")
    repeated = F.explode(F.sequence(F.lit(1), F.coalesce("times", F.lit(1))))
    return _named(rows.join(times, "row", "left").withColumn("use", repeated), docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences; a missing or empty text is one end token."""
    return pack_documents(docs, _vocabulary(), END_ID, SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in a folder; each stage's result is stored."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), "corpus-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
