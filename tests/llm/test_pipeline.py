import os

import pytest

import corpus_pipeline
from furlong.llm import mixing


def test_stages_keep_the_columns_and_reduce_the_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    mix = corpus_pipeline.run(spark, tables)
    assert mix.columns == [*docs.columns, "taken"]
    assert 0 < mix.count() < docs.count() and mix.filter("taken <= 0").count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_accept_an_empty_table(spark, name, stage):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    empty = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    out = stage(spark, empty, tables)
    assert out.count() == 0 and set(empty.columns) <= set(out.columns)


def test_the_mix_keeps_rows_with_missing_or_repeated_ids(spark):
    rows = [([None, 7, i][i % 3], "word " * (1 + i % 11), "ab"[i % 2]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = corpus_pipeline.mix_to_weights(spark, docs, "").collect()
    for r in mixing.mix_sources(docs).select("source", "target").distinct().collect():
        assert abs(sum(g.taken for g in got if g.source == r.source) - r.target) <= 1
    assert all(g.taken % len(g.text.split()) == 0 for g in got) and {None, 7} < {g.doc_id for g in got}


def test_texts_that_share_an_id_are_judged_alone(spark, prose, tmp_path):
    item = prose(70, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    copy, own, leak, lost = prose(71), prose(72), f"{prose(73)} {item} {prose(74)}", prose(75)
    rows = [(1, copy), (5, copy), (5, own), (5, leak), (None, lost), (None, lost), (None, None), *[(10 + i, prose(80 + i)) for i in range(30)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each_text(spark, docs, "").collect()]
    assert (1, copy) in kept and (5, copy) not in kept and {(5, own), (5, leak), (None, lost), (None, None)} < set(kept)
    left = [(r.doc_id, r.text) for r in corpus_pipeline.remove_benchmark_leaks(spark, docs, str(tmp_path)).collect()]
    assert sorted(map(str, left)) == sorted(str(r) for r in rows if r[1] != leak)
