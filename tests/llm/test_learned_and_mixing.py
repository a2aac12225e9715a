from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.llm import decontamination, source_mixing
from tests.llm.conftest import ODD_ROWS

# A made-up exam question.
QUESTION = "which of the four rivers in this region reaches the northern sea after the second lock near town"


def test_benchmark_items_are_found_and_clean_texts_stay(spark, documents):
    docs = documents(ODD_ROWS + [(20, f"Before it. {QUESTION.upper()}? After it."), (21, "clean words " * 30),
                                 (22, QUESTION.replace("town", "village"))])
    items = spark.createDataFrame([(1, QUESTION), (2, None), (3, "")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.leaks(docs, items).collect()}
    assert set(found) == {20, 22} and found[20]["first_word"] == 2 and found[20]["similarity"] == 1
    kept = decontamination.drop_leaking(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2


def test_mix_reaches_target_shares(documents):
    docs = documents([(i, "w " * 10) for i in range(400)] + ODD_ROWS[:3]).withColumn(
        "lang", F.when(F.col("doc_id") % 4 == 0, "de").otherwise("en"))
    out = source_mixing.mix_sources(docs, {"lang": F.col("lang")}, {"lang": {"de": 0.5, "en": 0.5}},
                                    epoch_column="round")
    taken = {r["lang"]: r["count"] for r in out.groupBy("lang").count().collect()}
    assert taken == {"de": 200, "en": 200}
    assert source_mixing.mix_sources(documents([]), {"lang": F.col("lang")}, {}, epoch_column="round").count() == 0


def test_whole_epochs_of_a_single_leaf_stay(documents):
    docs = documents([(1, "w " * 51), (2, "w " * 51)]).withColumn("domain", F.lit("article"))
    levels = {c: F.col(c) for c in ("domain", "lang", "source")}
    weights = {"domain": {"article": 0.65}, "lang": {"en": 0.55}}
    out = source_mixing.mix_sources(docs, levels, weights, epoch_column="round").collect()
    assert sorted((r["doc_id"], r["round"]) for r in out) == [(1, 0), (2, 0)]


def test_values_without_a_weight_count_as_the_lightest(documents):
    languages = F.element_at(F.array(*map(F.lit, ("en", "de", "it", None))), (F.col("doc_id") % 4 + 1).cast("int"))
    docs = documents([(i, "w " * 10) for i in range(400)]).withColumn("lang", languages)
    out = source_mixing.mix_sources(docs, {"lang": F.col("lang")}, {"lang": {"en": 0.55, "de": 0.15}})
    assert out.columns == [*docs.columns, "epoch_"]  # docs has a column named epoch
    taken = {r["lang"]: r["count"] for r in out.groupBy("lang").count().collect()}
    assert taken == {"en": 220, "de": 60, "it": 60, None: 60}


def plain_budgets(tree, weights, capacity, budget):
    """Shares a budget out over nested dicts in small steps of handing leftovers on, level by level."""
    def held(node):
        return sum(map(held, node.values())) if isinstance(node, dict) else node * capacity

    shares, open_ = dict.fromkeys(tree, 0.0), set(tree)
    left = min(budget, held(tree))
    while left > 1e-9 and open_:
        total = sum(weights.get(k, 1) for k in open_)
        given = {k: min(left * weights.get(k, 1) / total, held(tree[k]) - shares[k]) for k in open_}
        for k, more in given.items():
            shares[k] += more
        left -= sum(given.values())
        open_ = {k for k in open_ if held(tree[k]) - shares[k] > 1e-9}
    out = {}
    for k, node in tree.items():
        if isinstance(node, dict):
            out |= {(k, *path): b for path, b in plain_budgets(node, weights, capacity, shares[k]).items()}
        else:
            out[(k,)] = shares[k]
    return out


def test_budgets_equal_brute_force(spark):
    tree = {"news": {"en": {"a": 10, "b": 500}, "de": {"a": 3}}, "web": {"en": {"a": 40, "c": 41}, "fr": {"d": 2000}},
            "books": {"en": {"e": 1}}}
    weights = {"domain": {"news": 5, "web": 2, "books": 3}, "lang": {"en": 4, "de": 2, "fr": 1}}
    flat = weights["domain"] | weights["lang"]
    rows = [(d, la, s, n) for d, x in tree.items() for la, y in x.items() for s, n in y.items()]
    leaves = spark.createDataFrame(rows, "domain string, lang string, source string, tokens long")
    for budget in (100, 1500, 4000, 99999):
        got = {(r["domain"], r["lang"], r["source"]): r["budget"] for r in source_mixing.leaf_budgets(
            leaves, ("domain", "lang", "source"), weights, budget, max_epochs=2).collect()}
        expected = plain_budgets(tree, flat, 2, budget)
        assert got.keys() == expected.keys()
        assert all(abs(got[k] - expected[k]) < 1e-5 for k in got), budget
