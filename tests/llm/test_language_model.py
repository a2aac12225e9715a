from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm.common import LOWER, UPPER
from shoplens.llm.language_model import STEP_TOKENS, contexts, score_texts, steps
from tests.llm.conftest import ODD_ROWS


def tokens(text):
    lower = (text or "").translate(str.maketrans(UPPER, LOWER))
    return [w for w in re.split(r"[ \t-\r]+", lower) if w] + ["<end>"]


def trains(doc_id):
    return doc_id is not None and doc_id % 7 != 2


def test_counts_and_base_scores_match_brute_force(documents):
    rows = ODD_ROWS + [(i, "Common words " * (i % 5) + f"rare{i}") for i in range(20, 50)]
    counts = Counter(t for i, text in rows if trains(i) for t in tokens(text))
    total = sum(counts.values())
    expected = []
    for i, text in set(rows):
        known = [counts[t] for t in tokens(text)]
        expected.append((str(i), len(known), sum(c > 0 for c in known), sum(
            math.log10((c + 1) / (total + len(counts) + 1)) for c in known)))
    out = score_texts(documents(rows), F.col("doc_id") % 7 != 2).collect()
    for r in out:
        assert r["train_tokens"] == total and r["held_out"] == (not trains(r["doc_id"]))
        assert math.isfinite(r["score"]) and r["score"] < 0
    found = [(str(r["doc_id"]), r["n_tokens"], r["n_known"], r["base_score"]) for r in out]
    assert len(found) == len(expected)
    for got, want in zip(sorted(found), sorted(expected)):
        assert got[:3] == want[:3] and got[3] == pytest.approx(want[3])


def test_context_helps_on_held_out_texts(documents):
    # Made-up texts in which a word mostly tells the next one.
    draw = random.Random(5)
    words = [f"w{i}" for i in range(40)]

    def text():
        at, out = draw.randrange(40), []
        for _ in range(300):
            at = (at + 1) % 40 if draw.random() < 0.9 else draw.randrange(40)
            out.append(words[at])
        return " ".join(out)
    docs = documents([(i, text()) for i in range(420)])
    held_out = score_texts(docs, F.col("doc_id") % 7 != 2).where("held_out")
    score, base = held_out.agg(F.avg("score"), F.avg("base_score")).first()
    assert score > 0.8 * base


def test_nothing_to_learn_from(documents):
    assert score_texts(documents([]), F.lit(True)).count() == 0
    out = score_texts(documents([(1, "two words")]), F.lit(False)).collect()
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"]) for r in out] == [(3, 0, 0)]


def test_contexts_are_the_same_in_parts_of_bounded_size():
    draw = np.random.default_rng(1)
    size = 3 * STEP_TOKENS + 5
    tokens = draw.integers(-1 << 62, 1 << 62, size)
    edges = [0, STEP_TOKENS - 1, STEP_TOKENS, 2 * STEP_TOKENS - 2, 3 * STEP_TOKENS + 1, size - 1]
    starts = np.unique(np.concatenate([edges, draw.integers(0, size, 500)]))
    parts = [buckets for _, buckets in steps(tokens, starts)]
    assert max(p.shape[1] for p in parts) == STEP_TOKENS
    assert (np.concatenate(parts, axis=1) == contexts(tokens, starts)).all()
