"""Stages of the corpus pipeline on small invented tables."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("labels", [[], [(99, 1)], [(1, 1)], [(1, 0)]])
def test_all_documents_stay_without_quality_rules(spark, tmp_path, labels):
    docs = spark.createDataFrame([(1, "some text"), (2, "other words"), (3, None)], "doc_id long, text string")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.good_documents(spark, docs, str(tmp_path)).collect()) == [1, 2, 3]


def test_short_benchmark_items_alone_drop_no_document(spark, tmp_path):
    question = "Which river, naïve reader, flows through the old town of Exampleton?"  # 11 words, invented
    spark.createDataFrame([(1, "Paris"), (2, question), (3, None), (4, "one - two - three - four - five - six")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["We went to Paris.", f"{question} Paris", question.upper().replace("Ï", "ï"), "one two three four five six", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.clean_documents(spark, docs, str(tmp_path)).collect()) == [0, 3, 4]


def test_a_near_copy_takes_no_other_row_of_its_id_along(spark):
    text = lambda name, n=60: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, text("a")), (2, text("a", 59)), (2, text("b")), (3, text("c")), (3, text("c", 58)), (None, text("a", 58)), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.dissimilar_documents(spark, docs, "").collect()]
    assert len(kept) == 5 and {rows[0], rows[2], rows[5], rows[6]} < set(kept) and len({rows[3], rows[4]} & set(kept)) == 1
