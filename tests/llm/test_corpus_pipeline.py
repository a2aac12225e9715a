from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import advert, article

# A made-up exam question and a made-up footer.
QUESTION = "which of the four rivers in this region reaches the northern sea after the second lock near town"
FOOTER = "This page was brought to you by the volunteers of the village library"


def test_each_stage_takes_out_what_it_is_for(spark, tmp_path):
    rows = [(i, advert(i) if i % 2 else article(i)) for i in range(100, 300)]
    texts = dict(rows)
    rows += [(400, texts[100].replace("\n", " ")),  # a copy in one line
             (401, texts[102]),  # a copy as it is
             (402, f"{article(402)}\n{QUESTION}\n{article(403)}"),
             (404, f"{article(404)}\n{FOOTER}"), (406, f"{article(406)}\n{FOOTER}"), (407, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'en' as lang", "'web' as source")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2) for i in range(100, 300)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")

    out = corpus_pipeline.run(spark, str(tmp_path))
    assert set(docs.columns) <= set(out.columns)
    kept = {r["doc_id"]: r["text"] for r in out.collect()}
    assert not {400, 401, 402, 407} & set(kept)
    assert FOOTER in kept[404] and FOOTER not in kept[406]
    good = [i for i in range(100, 300, 2) if i in kept]
    bad = [i for i in range(101, 300, 2) if i in kept]
    assert len(good) >= 95 and len(bad) <= 5
    assert all(kept[i] == texts[i] for i in good)


def test_empty_tables_give_an_empty_corpus(spark, tmp_path):
    made = {"documents": "doc_id long, text string, lang string, source string, epoch int",
            "labels": "doc_id long, quality int", "benchmark": "item_id long, text string"}
    for name, columns in made.items():
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
