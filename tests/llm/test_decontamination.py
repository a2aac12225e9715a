"""Leaks of benchmark items compared with trying every window that has a run of words in common."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from shoplens.llm import decontamination
from tests.llm.conftest import ODD_ROWS


def shingles(words: list[str]) -> Counter:
    return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1)))


def plain_leaks(docs, items) -> dict:
    """(doc, item): the highest similarity of any window that is as long as the item and starts
    where the item would, judging by a run of words that both hold: five, or as many as a shorter item has."""
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    out, runs = {}, {min(5, len(split(text))) for _, text in items} - {0}
    for item, text in items:
        wanted = split(text)
        for doc, whole in docs if wanted else ():
            words = split(whole)
            starts = {max(p - a, 0) for k in runs for p in range(len(words) - k + 1) for a in range(len(wanted) - k + 1)
                      if words[p:p + k] == wanted[a:a + k]}
            for start in starts:
                a, b = shingles(words[start:start + len(wanted)]), shingles(wanted)
                alike = sum((a & b).values()) / sum((a | b).values())
                if alike >= 0.8:
                    out[doc, item] = max(alike, out.get((doc, item), 0))
    return out


def test_leaks_equal_brute_force(spark, documents):
    # Made-up items, some of them alike, and texts that hold them with up to five words changed.
    draw = random.Random(11)
    vocabulary = [f"word{i}" for i in range(300)]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.choice((3, 12, 40, 90))))) for i in range(12)]
    items += [(20, items[2][1] + " more"), (21, "again and " * 20), (22, None), (23, "")]

    def edited(text: str, edits: int) -> str:
        words = text.split()
        for _ in range(edits):
            at = draw.randrange(len(words))
            words[at:at + 1] = draw.choice(([], ["new"], [words[at], "put-in"]))
            words = words or ["new"]
        return " ".join(words)

    docs = [(100 + i, " ".join([*draw.choices(vocabulary, k=draw.randrange(30)), edited(draw.choice(items[:14])[1], i % 6),
                                *draw.choices(vocabulary, k=draw.randrange(30))])) for i in range(80)]
    docs += [row for row in ODD_ROWS if row[0] is not None and row[0] != 6]
    found = decontamination.leaks(documents(docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = plain_leaks(docs, items)
    assert len(found) == len(expected) > 20
    assert {(r["doc_id"], r["item_id"]): r["similarity"] for r in found} == pytest.approx(expected)
