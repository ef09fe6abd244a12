"""Stages of the corpus pipeline on made-up documents that share ids or have none."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.test_text_jobs import sentence

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(9)
    return [sentence(rng, 60) for _ in range(6)]


def stored(spark, rows, path):
    spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], COLUMNS).repartition(3).write.parquet(str(path))
    return spark.read.parquet(str(path))


def test_one_of_each_group_stays_whatever_its_id(spark, tmp_path, texts):
    a, b, c, d, *_ = texts
    docs = stored(spark, [(1, a), (1, b), (2, a), (None, a + " x"), (None, c), (None, c), (3, d), (3, d), (4, ""), (4, None)], tmp_path / "d")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    kept = [r.text.removesuffix(" x") if r.text else r.text for r in left.collect()]
    assert sorted(kept, key=str) == sorted([a, b, c, d, "", None], key=str)


def test_benchmark_copies_go_whatever_their_id(spark, tmp_path, texts):
    item, b, c, d, *_ = texts
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = stored(spark, [(1, f"{b} {item} {c}"), (1, b), (None, item), (None, c), (2, None)], tmp_path / "d")
    left = corpus_pipeline.drop_benchmark_copies(spark, docs, str(tmp_path)).collect()
    assert sorted((r.text for r in left), key=str) == sorted([b, c, None], key=str)


def test_languages_secrets_and_packing(spark, tmp_path, texts):
    docs = stored(spark, [(k, t) for k, t in enumerate(texts)] + [(None, texts[0]), (9, "?? 12"), (10, None), (11, "my secret = abcdefgh12345678")], tmp_path / "d")
    left = corpus_pipeline.identify_language(spark, docs, "")
    assert {r.text for r in left.collect()} >= {*texts} and left.where("text is null or text = '?? 12'").count() == 0
    masked = corpus_pipeline.mask_secrets(spark, docs, "")
    assert masked.count() == docs.count() and masked.where("text like '%abcdefgh12345678%'").count() == 0
    assert {r.text for r in masked.collect()} >= {*texts, None}
    pieces = corpus_pipeline.pack_sequences(spark, docs, "")
    assert pieces.groupBy("doc_id").agg({"length": "sum"}).count() == docs.select("doc_id").distinct().count()


def test_empty_documents_pass_all_stages(spark, tmp_path):
    spark.createDataFrame([(1, "some item")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = stored(spark, [], tmp_path / "d")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0


def test_long_texts_reach_python_in_small_batches(spark, tmp_path):
    spark.createDataFrame([(1, "some item")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = stored(spark, [(1, "a word")], tmp_path / "d")
    long_texts = spark.range(0, 400, 1, 1).selectExpr("repeat('word ', 20000) AS text")

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], names=["n"])

    for _, stage in corpus_pipeline.STAGES:
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
        stage(spark, docs, str(tmp_path))
        found = [r.n for r in long_texts.mapInArrow(sizes, "n long").collect()]
        assert sum(found) >= 400 * 100_000 and max(found) < 4 << 20
