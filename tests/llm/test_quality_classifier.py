from __future__ import annotations

import pytest

from shoplens.llm.quality_classifier import fit_quality_model, keep_good, quality_scores
from tests.llm.conftest import ODD_ROWS, article, advert


@pytest.fixture(scope="module")
def labelled(spark, documents):
    """Made-up articles (even ids) and adverts (odd ids); ids below 200 are labelled."""
    docs = documents([(i, advert(i) if i % 2 else article(i)) for i in range(100, 300)] + ODD_ROWS)
    labels = spark.createDataFrame(
        [(i, 1 - i % 2) for i in range(100, 200)] + [(None, 1), (250, None), (999, 1)],
        "doc_id long, quality int")
    return docs, labels


def test_unseen_texts_are_told_apart(labelled):
    docs, labels = labelled
    scores = quality_scores(docs, fit_quality_model(docs, labels), threshold=0.5).collect()
    assert len(scores) == docs.count() and all(0 <= r["score"] <= 1 for r in scores)
    unseen = [r for r in scores if r["doc_id"] is not None and r["doc_id"] >= 200]
    right = sum(r["predicted"] == 1 - r["doc_id"] % 2 for r in unseen)
    assert right >= 0.95 * len(unseen)


def test_accepted_rows_keep_their_columns(labelled):
    docs, labels = labelled
    kept = keep_good(docs, fit_quality_model(docs, labels), threshold=0.5)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.where("doc_id >= 200").select("doc_id").collect()}
    assert len(ids ^ set(range(200, 300, 2))) <= 5


def test_one_class_is_not_enough(labelled):
    docs, labels = labelled
    with pytest.raises(ValueError):
        fit_quality_model(docs, labels.where("quality = 1"))


def test_without_labelled_texts_all_score_the_same(labelled, documents):
    docs, labels = labelled
    for known, marks in ((documents([]), labels), (docs, labels.limit(0)), (documents([(100, None)]), labels)):
        scores = quality_scores(docs, fit_quality_model(known, marks)).collect()
        assert len(scores) == docs.count() and {r["score"] for r in scores} == {0.5}
