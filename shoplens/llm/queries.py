"""The text operators applied to a folder of tables, with the parameters used in production."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm import (decontamination, language_model, license_scan, line_templates, minhash_dedup, prefix_trie,
                          quality_classifier, reply_trees, simhash_dedup, source_mixing, spelling_variants, substring_dedup, vector_search)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def share(ids: str, parts: int) -> Column:
    """The part, from 0, that an id belongs to: CRC-32 of its text modulo ``parts``."""
    return F.crc32(F.col(ids).cast("string").cast("binary")) % parts


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """What every document says about its license."""
    return license_scan.scan_licenses(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return vector_search.top_products(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as chat texts, and what can be read back from them.

    Each turn replies to the one before it, so a conversation is a tree with one branch.
    Digests are SHA-256 in hex: of role, line feed, text, line feed for every turn, and
    of the text to learn from.
    """
    at = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    rows = conversations.select("conv_id", "role", "text", at.alias("at"))
    name = [F.concat_ws(":", "conv_id", F.col("at") - back) for back in (0, 1)]
    nodes = rows.select(name[0].alias("node"), F.when(F.col("at") > 1, name[1]).alias("parent"),
                        "role", "text", F.lit(0.0).alias("score"))
    made = reply_trees.format_trees(nodes)
    said = F.array_join(F.transform(reply_trees.turns(F.col("formatted")), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    # Names of turns without a conv_id have no colon.
    conv_id = F.when(F.col("root").contains(":"), F.substring_index("root", ":", 1).cast("long"))
    return made.select(
        conv_id.alias("conv_id"), "formatted",
        F.size(reply_trees.turns(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        reply_trees.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).select(
        "conv_id", "n_turns", "turns_sha256", F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "formatted")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 50-word passages of earlier ones, as a digest."""
    kept = substring_dedup.drop_repeated_passages(table(spark, folder, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and group of near-duplicates."""
    groups = simhash_dedup.near_duplicates(table(spark, folder, "documents"), shingle_words=3,
                                           max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_model(spark: SparkSession, folder: str) -> quality_classifier.QualityModel:
    """Learned from the labelled documents outside the held-out fifth."""
    labels = table(spark, folder, "labels").where(share("doc_id", 5) != 0)
    return quality_classifier.fit_quality_model(table(spark, folder, "documents"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; held_out marks those whose labels weren't used."""
    scores = quality_classifier.quality_scores(table(spark, folder, "documents"),
                                               quality_model(spark, folder), threshold=0.3)
    return scores.select("doc_id", (share("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which benchmark items, and where."""
    return decontamination.leaks(table(spark, folder, "documents"),
                                 table(spark, folder, "benchmark")).drop("text_key")


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that recur across documents."""
    return line_templates.drop_recurring_lines(
        table(spark, folder, "documents").select("doc_id", "text"), count_column="n_lines_removed").select(
        "doc_id", "n_lines_removed", "text")


def text_length_domain(text: Column) -> Column:
    """Short notes, articles and long-form texts."""
    tokens = source_mixing.count_tokens(text)
    return F.when(tokens < 100, "short").when(tokens < 2000, "article").otherwise("long-form")


def mix(docs: DataFrame) -> DataFrame:
    """As many tokens as ``docs`` has, in the shares of the training mix."""
    return source_mixing.mix_sources(
        docs, {"domain": text_length_domain(F.col("text")), "lang": F.col("lang"),
               "source": F.col("source")},
        {"domain": {"short": 0.05, "article": 0.65, "long-form": 0.3},
         "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}})


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the training mix, once for each epoch that takes them."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    return mix(docs).select("doc_id", "lang", "source", "epoch", "text")


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability, learned from all but the held-out seventh."""
    return language_model.score_texts(table(spark, folder, "documents"), share("doc_id", 7) != 2)


def minhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of those that share four fifths of their word pairs."""
    groups = minhash_dedup.near_duplicates(table(spark, folder, "documents"), similarity=0.8, shingle_words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def corpus_spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of all ``docs`` with six letters or more that occur five times, and what they are variants of."""
    return spelling_variants.spelling_variants(spelling_variants.word_counts(docs, min_length=6, min_count=5))


def list_digests(lists: DataFrame) -> DataFrame:
    """SHA-256 in hex of each comma-joined end list: sequence, ends_sha256.

    Parts of a list pass one after the other, so no list is held as a whole.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for at, ids in zip(batch["sequence"], batch["conv_ids"]):
                if at != sequence:
                    if sequence is not None:
                        done.append((sequence, state.hexdigest()))
                    sequence, state = at, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(map(str, ids)).encode())
            yield pd.DataFrame(done, columns=["sequence", "ends_sha256"])
        if sequence is not None:
            yield pd.DataFrame({"sequence": [sequence], "ends_sha256": [state.hexdigest()]})

    return lists.repartition("sequence").sortWithinPartitions("sequence", "part").select(
        "sequence", "conv_ids").mapInPandas(digest, "sequence long, ends_sha256 string")


def conversation_prefixes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """The nodes of the prefix trie of conversations, with a digest of who ends at each."""
    collapsed = prefix_trie.collapse(turns, ids)
    nodes = prefix_trie.weighted_prefixes(turns, collapsed)
    digests = list_digests(prefix_trie.end_lists(collapsed))
    return nodes.join(digests, "sequence", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
