from __future__ import annotations

import pytest

from shoplens.llm import line_templates
from tests.llm.conftest import ODD_ROWS


def recurring(docs) -> list[tuple[int, int]]:
    return sorted(map(tuple, line_templates.recurring_lines(docs).collect()))


@pytest.mark.parametrize(("lines", "gone"), [
    # Made-up lines of documents 1, 2, ...; the documents whose line goes.
    (["Copyright 2024 Acme Inc"] * 3, [2, 3]),
    (["Page 3 of 10", "Page 4 of 10", "Page 11 of 12"], [2, 3]),
    (["12 34 x", "12 35 x", "12 34 x"], [3]),
    (["2024-01-02", "2024-01-03"], []),
    (["Call us at 555-1234 on any day", "Call us at 555-9999 on any day", "Call us at 555-1234 to hear more now"], [2]),
    (["Posted by ann", "Posted by bob"], []),
    (["Dear reader of this text", "Dear reader of that text"], []),
    (["The old ship left the harbour at dawn with all of its men", "The old ship had never been so far from any known coast"], []),
    (["Read more", "  Read more\t", "read more"], [2]),
])
def test_lines_that_recur(documents, lines, gone):
    rows = [(i, f"own words {'abcdefghij'[i]}\n{line}") for i, line in enumerate(lines, 1)]
    assert recurring(documents(rows)) == [(i, 1) for i in gone]


def test_word_fields_stay_fields_with_more_documents(documents):
    # Made-up forum footers; each name stands in several documents.
    pairs = [("alice", "paris"), ("bob", "rome"), ("alice", "rome"), ("bob", "paris")]
    rows = [(i, f"Posted in forum by {who} from {where} and shared with all members today")
            for i, (who, where) in enumerate(pairs, 1)]
    for n in (2, 3, 4):
        assert recurring(documents(rows[:n])) == [(i, 0) for i in range(2, n + 1)]


def test_many_lines_of_one_template_among_others(documents):
    # Made-up footers with three names, and lines that share their beginning and their end only.
    rows = [(i, f"Posted in forum by {'xyz'[i % 3]}{'ab' * (i % 41)} from city{'q' * (i % 37)} and shared with {'uvw' * (i % 29)}! members today")
            for i in range(6000)]
    words = ["sun", "moon", "star", "sea", "hill", "road", "tree"]
    other = [(10000 + i, "Posted in forum " + " ".join(words[(i // 7 ** k) % 7] for k in range(8)) + " shared with members today")
             for i in range(3)]
    assert recurring(documents(rows + other)) == [(i, 0) for i in range(1, 6000)] + [(10001, 0), (10002, 0)]


def test_rare_template_below_a_busy_node(documents):
    # Made-up lines below one node: two templates, one of them much rarer.
    rows = [(i, f"All rights in {'abcdefg'[i % 7]} belong to the first house of print") for i in range(70)]
    rows += [(100 + i, f"All rights in {'abc'[i]} were sold last year for no money at") for i in range(3)]
    assert recurring(documents(rows)) == [(i, 0) for i in range(1, 70)] + [(101, 0), (102, 0)]


def test_odd_rows_and_dropping(documents):
    rows = ODD_ROWS + [
        (10, "own words of ten\nCall us at 555-1234 on any day of the week please"),
        (11, "own words of eleven\nCall us at 555-9999 on any day of the week please"),
        (13, "Read more\nRead more"), (14, "Read more\n\nlast line")]
    docs = documents(rows)
    out = line_templates.drop_recurring_lines(docs, count_column="removed")
    assert out.columns == [*docs.columns, "removed"]
    texts = {r["doc_id"]: (r["text"], r["removed"]) for r in out.collect()}
    assert texts[10] == (rows[len(ODD_ROWS)][1], 0)
    assert texts[11] == ("own words of eleven", 1)
    assert texts[13] == ("Read more\nRead more", 0) and texts[14] == ("\nlast line", 1)
    assert texts[1] == (None, 0)
    assert line_templates.drop_recurring_lines(documents([])).count() == 0


def test_finds_few_like_lines_among_many_unlike_ones(spark):
    # Made-up lines: all share five words at the start, and only two of each pair are alike.
    def line(name, last):
        return " ".join(["please", "note", "that", "our", "shop"] + [
            f"{last if i % 2 else name}{chr(97 + i)}" for i in range(10)])
    letters = "bcdfghjklmnpqrstvwxz"
    alone = [line(a + b, a + b) for a in letters for b in letters[:10]]
    pairs = [line(f"u{a}", last + a) for a in letters[:6] for last in ("X", "Y")]
    docs = spark.createDataFrame(list(enumerate(alone + pairs)), "doc_id long, text string")
    found = line_templates.recurring_lines(docs, field_share=0.42).collect()
    assert sorted(r["doc_id"] for r in found) == [len(alone) + i for i in range(1, 12, 2)]


def test_long_lines_may_have_many_fields(documents):
    # Made-up notices of 33 words, of which twelve are names; two in five of the later words may differ.
    def notice(name, fields):
        return "This notice says " + " ".join(f"{name}{chr(97 + i)}" if i < fields else f"word{chr(97 + i)}" for i in range(30))
    rows = [(1, notice("ann", 12)), (2, notice("bob", 12)), (3, notice("eve", 13))]
    assert recurring(documents(rows)) == [(2, 0)]
