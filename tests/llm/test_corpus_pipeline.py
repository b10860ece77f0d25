"""The pipeline keeps good documents once, and packs them."""

import os

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    kept, columns = [docs], docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept.append(corpus_pipeline.staged(stage(spark, kept[-1], folder), "pipeline-test"))
        assert kept[-1].columns == columns
    good = labels.where("quality = 1").join(docs, "doc_id")
    assert kept[1].join(good, "doc_id", "left_semi").count() >= 0.97 * good.count()
    assert kept[1].join(labels.where("quality = 0"), "doc_id", "left_semi").count() <= 0.1 * labels.where("quality = 0").count()
    text = F.lower("text")
    assert kept[2].count() == kept[1].select(text).distinct().count()
    assert kept[3].count() <= kept[2].count()
    assert kept[4].select("doc_id").distinct().count() == kept[3].count() <= kept[4].count()
    assert corpus_pipeline.pack(spark, kept[4], folder).select("doc_id").distinct().count() == kept[3].count()


def test_odd_rows(spark, tmp_path):
    rows = [(1, "A b c d e f", "en", None, 1), (1, "A b c d e f", "en", None, 1), (2, "a b c d e f", None, "x", None), (None, None, None, None, None), (3, "", "en", "y", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for n, data in enumerate((rows, [])):
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{tmp_path}/{n}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{n}/labels.parquet")
        found = corpus_pipeline.run(spark, f"{tmp_path}/{n}").collect()
        assert {r.doc_id for r in found} == ({2, None, 3} if data else set())


def test_rows_count_one_by_one_whatever_their_ids(spark):
    # Texts made up for the test; the last two are near copies of each other.
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(1, "x"), (1, "y"), (2, "x"), (3, "twice"), (3, "twice"), (None, "unnamed"), (None, "unnamed"), (None, f"{long} a"), (4, f"{long} b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    once = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert sorted(map(tuple, once.where("doc_id IS NOT NULL").collect())) == [(1, "y"), (2, "x"), (3, "twice"), (4, f"{long} b")]
    assert sorted(r.text for r in once.where("doc_id IS NULL").collect()) == ["unnamed", f"{long} a"]
    far = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(r.text for r in far) == ["twice", "unnamed", f"{long} b", "x", "y"]


def test_bad_texts_without_an_id_are_dropped(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    bad = docs.join(spark.read.parquet(f"{folder}/labels.parquet").where("quality = 0"), "doc_id", "left_semi")
    unnamed = bad.withColumn("doc_id", F.lit(None).cast("long"))
    kept = corpus_pipeline.keep_good_quality(spark, docs.unionByName(unnamed), folder)
    assert kept.where("doc_id IS NULL").count() <= 0.1 * bad.count()


def test_small_sources_are_repeated_without_ids_too(spark):
    # Made up: 200 documents of a large source, 20 of a small one.
    rows = [(i, "five words of some text", "large") for i in range(200)] + [(None, "five words of some text", "small")] * 20
    uses = corpus_pipeline.mix(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").groupBy("source").count()
    found = {r.source: r["count"] for r in uses.collect()}
    assert found["large"] == 200 and found["small"] == 80


def test_columns_of_any_name_come_through(spark):
    # Made up: names that the stages might use for themselves.
    rows = [(i, f"five words of text {i % 7}", "large" if i % 9 else "small", i, -i, f"x{i}", i * 2.0) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, times long, use long, _row string, `a row.` double")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        assert set(map(tuple, found.collect())) <= set(rows)
