from __future__ import annotations

import re

from shoplens.llm import license_scan
from tests.llm.conftest import ODD_ROWS

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def plain_scan(text: str | None) -> tuple:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    hits = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
            if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in hits]
    return (len(words), len(hits), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in hits})))


def scanned(docs) -> list[tuple]:
    return sorted((str(r["doc_id"]), r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"])
                  for r in license_scan.scan_licenses(docs).collect())


def test_phrases_equal_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    expected = sorted((str(r["doc_id"]), *plain_scan(r["text"])) for r in docs.collect())
    assert scanned(docs) == expected
    assert any(r[2] for r in expected)


def test_odd_rows(documents):
    rows = ODD_ROWS + [(7, "CC-BY cc by cc.by. General Public License! All rights\nreserved"), (8, "by cc")]
    assert scanned(documents(rows)) == sorted((str(i), *plain_scan(t)) for i, t in rows)
    assert scanned(documents([])) == []


def test_notices_with_changed_words(documents):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(documents([
        (1, f"x y {notice} and associated documentation files z"),
        (2, f"x y {notice} and the associated documentation files z"),  # a word put in
        (3, "permission is hereby granted to the person next to you"),
    ])).collect()}
    assert [got[i]["labels"] for i in (1, 2, 3)] == ["mit", "mit", ""]
    assert got[1]["score"] == 1 and 0.75 <= got[2]["score"] <= 1 and got[3]["score"] == 0
    spans = {r["doc_id"]: (r["first_word"], r["last_word"])
             for r in license_scan.license_spans(documents([(1, f"x y {notice} and associated documentation files z")]))
             .collect()}
    assert spans == {1: (2, 21)}


# Made-up sentences that declare well-known licenses, and the labels that they mean beside the base phrases.
DECLARED = {
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by-4.0",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa-4.0",
    "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License":
        "cc-by-nc-nd-4.0",
    "Licensed under a Creative Commons Attribution 3.0 Unported License": "cc-by-3.0",
    "licensed under cc by-nc 4.0": "cc-by,cc-by-nc-4.0",
    "licensed under cc by-nc-nd 4.0": "cc-by,cc-by-nc-nd-4.0",
    "licensed under cc by-nc 2.0": "cc-by",
    "licensed under the GNU General Public License, version 2": "gpl,gpl-2.0",
    "licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "licensed under the GNU General Public License, version 7": "gpl",
    "licensed under the GNU Lesser General Public License, version 3": "gpl,lgpl-3.0",
    "The Apache Software License, Version 1.1": "apache-1.1",
    "Licensed under the Apache License, Version 1.1": "",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
    "version 2 of the License, or (at your option) any later version": "gpl,gpl-2.0,gpl-notice",
}


def test_one_word_or_number_makes_another_license(documents):
    texts = list(enumerate(DECLARED))
    texts += [(100 + i, f"Some words before 12 it.\n{text}\nAnd 34 words after it") for i, text in texts]
    got = {r["doc_id"]: r["labels"] for r in license_scan.scan_licenses(documents(texts)).collect()}
    for i, (text, labels) in enumerate(DECLARED.items()):
        assert (got[i], got[100 + i]) == (labels, labels), text
