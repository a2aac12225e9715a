"""Finding license phrases and notices in documents by diagonal voting."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import computed, hash_of_run, lower_ascii, split_words

#: Everything but ASCII letters, digits and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A text to look for. Phrases must occur word for word, notices nearly so."""

    label: str
    text: str
    exact: bool = False


PHRASES = (
    Template("cc-by", "cc by", exact=True),
    Template("gpl", "general public license", exact=True),
    Template("reserved", "all rights reserved", exact=True),
)
#: What the short codes of Creative Commons licenses stand for.
CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nc": "Attribution-NonCommercial",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
#: The GNU licenses: label, the word that its name begins with, versions.
GNU = (("gpl", "", ("2", "3")), ("lgpl", "Lesser ", ("2.1", "3")), ("agpl", "Affero ", ("3",)))


def _creative_commons_notices() -> Iterator[Template]:
    for code, name in CREATIVE_COMMONS.items():
        for version, kind in (("3.0", "Unported"), ("4.0", "International")):
            label = f"cc-{code}-{version}"
            yield Template(label, f"Licensed under a Creative Commons {name} {version} {kind} License")
            yield Template(label, f"Licensed under CC {code} {version}")


def _gnu_notices() -> Iterator[Template]:
    for label, kind, versions in GNU:
        terms = (f"under the terms of the GNU {kind}General Public License as published by the Free "
                 "Software Foundation")
        yield Template(f"{label}-notice", terms)
        for version in versions:
            full = version if "." in version else f"{version}.0"
            yield Template(f"{label}-{full}", f"{terms}, either version {version} of the License")
            for said in (f"version {version}", f"v{version}"):
                yield Template(f"{label}-{full}", f"licensed under the GNU {kind}General Public License, {said}")


#: Notices by which common licenses are declared.
NOTICES = (
    Template("apache-1.1", "The Apache Software License, Version 1.1"),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without "
             "modification, are permitted provided that the following conditions are met"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
             "this software and associated documentation files"),
    Template("mpl-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
             "v. 2.0"),
    *_creative_commons_notices(),
    *_gnu_notices(),
)
#: Words that tell a license from its relatives, as numbers do. A notice must have exactly those of its template.
TELLING = ("affero", "lesser", "library", "nc", "nd", "noncommercial", "noderivatives", "noderivs", "sa", "sharealike")
#: Words in a hashed run: phrases are short, and in notices longer runs meet fewer chance matches.
PHRASE_RUN, NOTICE_RUN = 2, 4


def _words(text: Column) -> Column:
    return split_words(lower_ascii(text), SEPARATORS)


def _telling(words: Column) -> Column:
    """Those of the words that say which license of a family, or which version, is meant."""
    return F.filter(words, lambda w: w.isin(*TELLING) | w.rlike("[0-9]"))


def _template_runs(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """The hashed word runs of the templates: template, label, exact, size, telling, at, run."""
    rows = F.array(*(F.struct(
        F.lit(i).alias("template"), F.lit(t.label).alias("label"), F.lit(t.exact).alias("exact"),
        F.lit(t.text).alias("text")) for i, t in enumerate(templates)))
    words = spark.range(1).select(F.inline(rows)).select(
        "template", "label", "exact", _words(F.col("text")).alias("words"))
    return words.select("*", F.size("words").alias("size"), _telling(F.col("words")).alias("telling"),
                        F.posexplode("words").alias("at", "_w")).select(
        "template", "label", "exact", "size", "telling", "at",
        F.when(F.col("exact"), hash_of_run(F.col("words"), F.col("at"), PHRASE_RUN))
        .otherwise(hash_of_run(F.col("words"), F.col("at"), NOTICE_RUN)).alias("run")).where(
        "run is not null")


def license_spans(docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES,
                  coverage: float = 0.75, slack: int = 3, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Places where documents hold a template's text.

    The hashes of all runs of words in the documents are joined with those of the
    templates. Each match votes for a diagonal, the word at which the template would
    start. An exact template counts where all its runs vote for one diagonal. For
    other templates, diagonals up to ``slack`` words apart are merged, as words may
    have been put in or left out between them, and the span counts if the matched
    runs cover at least ``coverage`` of the template's words. Where the template then
    stretches to in the document, the words that tell licenses apart (:data:`TELLING`
    and numbers) must be the template's own, in order: one word or number makes
    another license.

    Returns the id, text_key (xxhash64 of the text), label, exact, first_word,
    last_word and coverage, a row for each place. Null and empty texts have none;
    repeated rows are reported once. The templates are sent to every task: they are
    a parameter, not data.
    """
    places = (computed(docs, F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_key"),
                       _words(F.col(text_column)).alias("words"))
              .select("*", F.posexplode_outer("words").alias("pos", "_w"))
              .select("doc_id", "text_key", "words", "pos", F.explode(F.array(
                  *(hash_of_run(F.col("words"), F.col("pos"), k) for k in (PHRASE_RUN, NOTICE_RUN))))
                  .alias("run")))
    runs = F.broadcast(_template_runs(docs.sparkSession, templates))
    doc, template = ["doc_id", "text_key"], ["template", "label", "exact", "size", "telling"]
    diagonal = F.col("pos") - F.col("at")
    # The document's words where the template would lie; a notice can be cut off at the text's start.
    stretch = F.when(~F.col("exact"), F.slice("words", F.greatest(diagonal, F.lit(0)) + 1,
                                              F.col("size") + F.least(diagonal, F.lit(0))))
    diagonals = (places.join(runs, "run")
                 .select(*doc, *template, "at", diagonal.alias("diagonal"), stretch.alias("stretch"))
                 .groupBy(*doc, *template, "diagonal")
                 .agg(F.collect_set("at").alias("votes"), F.first("stretch").alias("stretch")))
    order = Window.partitionBy(*doc, "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order)
    begin = F.greatest("diagonal", F.lit(0)).alias("begin")
    merged = (diagonals.where(~F.col("exact") | (F.size("votes") == F.col("size") - PHRASE_RUN + 1))
              .withColumn("new", F.when(F.col("exact") | apart.isNull() | (apart > slack), 1).otherwise(0))
              .withColumn("place", F.sum("new").over(order))
              .groupBy(*doc, *template, "place")
              .agg(F.array_distinct(F.flatten(F.collect_list("votes"))).alias("votes"),
                   F.min(F.struct(F.array_min("votes").alias("at"), begin, "stretch")).alias("head"),
                   F.max(F.struct(F.array_max("votes").alias("at"), begin, "stretch")).alias("tail"),
                   F.min(F.col("diagonal") + F.array_min("votes")).alias("first_word"),
                   F.max(F.col("diagonal") + F.array_max("votes")).alias("last_run")))
    # From where the template's first match puts its start to where its last match puts its end.
    shift = F.col("tail.begin") - F.col("head.begin")
    span = F.when(shift >= 0, F.concat(F.slice("head.stretch", 1, F.greatest(shift, F.lit(0))), "tail.stretch")).otherwise(
        F.slice("tail.stretch", F.greatest(-shift, F.lit(0)) + 1, F.col("size")))
    merged = merged.where(F.col("exact") | (_telling(span) == F.col("telling")))
    length = F.when(F.col("exact"), PHRASE_RUN).otherwise(NOTICE_RUN)
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "votes", lambda at: F.sequence(at, at + length - 1)))))
    return (merged.withColumn("coverage", covered / F.col("size")).where(F.col("coverage") >= coverage)
            .select(F.col("doc_id").alias(id_column), "text_key", "label", "exact",
                    F.col("first_word").cast("long").alias("first_word"),
                    (F.col("last_run") + length - 1).cast("long").alias("last_word"), "coverage"))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  **options) -> DataFrame:
    """What each document says about its license, one row for each row of ``docs``.

    Returns the id, n_words, n_base (places of the phrases), first_word and last_word
    (the smallest and largest start of a phrase), base_labels and labels (those of the
    phrases, and of all templates; distinct, sorted, joined by commas) and score, the
    best coverage of any template, 0 without one.
    """
    spans = license_spans(docs, id_column=id_column, text_column=text_column, **options)
    exact = F.col("exact")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    found = spans.groupBy(F.col(id_column).alias("_id"), F.col("text_key").alias("_key")).agg(
        F.count(F.when(exact, 1)).alias("n_base"),
        F.min(F.when(exact, F.col("first_word"))).alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).alias("last_word"),
        joined(F.when(exact, F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"),
        F.max("coverage").alias("score"))
    all_docs = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("key"),
                           F.size(split_words(F.col(text_column), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
                           .cast("long").alias("n_words"))
    none = {"n_base": F.lit(0), "base_labels": F.lit(""), "labels": F.lit(""), "score": F.lit(0.0)}
    return all_docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")),
                         "left").select(
        F.col("doc_id").alias(id_column), "n_words",
        *(F.coalesce(c, none[c]).alias(c) if c in none else F.col(c) for c in (
            "n_base", "first_word", "last_word", "base_labels", "labels", "score")))
