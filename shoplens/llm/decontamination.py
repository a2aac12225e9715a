"""Finding benchmark items that leaked into documents, word for word or nearly so."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import (computed, hash_of_run, lower_ascii, maybe_broadcast, saved, split_words)

#: Everything but ASCII letters, digits and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE_WORDS = 5
#: Two counters of 32 bits fit into a long: that of bit b and that of bit b + 32.
TWO_COUNTERS = 0x0000000100000001
#: Benchmark shingles up to which they are sent to every task (about 50 MB).
BROADCAST_ROWS = 1_000_000


def _shingles(words: Column) -> Column:
    """Hashes of all runs of five words, or of the whole text if it has fewer."""
    run = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))),
                      lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS))))
    return F.array_sort(run)


def _numbered(shingles: Column) -> Column:
    """The shingles with repeats told apart, so that sets of them compare as weights do."""
    return F.transform(shingles, lambda h, i: F.xxhash64(h, i - F.array_position(shingles, h)))


def _with_simhash(rows: DataFrame) -> DataFrame:
    """Adds fp, the 64-bit SimHash of the array column shingles: a bit is 1 if it is set in
    more than half of them. Equal rows become one."""
    bit = [F.shiftrightunsigned("_h", b).bitwiseAND(F.lit(TWO_COUNTERS)) for b in range(32)]
    keys = rows.columns
    summed = rows.select("*", F.explode("shingles").alias("_h")).groupBy(*keys).agg(
        F.count("*").alias("_n"), *(F.sum(c).alias(f"_b{b}") for b, c in enumerate(bit)))
    # Equal rows add up to a multiple of their counts, which changes no majority.
    set_bits = [F.when(2 * F.shiftrightunsigned(f"_b{b}", 32 * high).bitwiseAND(F.lit(0xFFFFFFFF))
                       > F.col("_n"), F.shiftleft(F.lit(1).cast("long"), b + 32 * high))
                .otherwise(F.lit(0).cast("long")) for b in range(32) for high in (0, 1)]
    return computed(summed, *map(F.col, keys), reduce(lambda x, y: x.bitwiseOR(y), set_bits).alias("fp"))


def _blocks(max_bits: int) -> Column:
    """The fingerprint cut into max_bits + 1 blocks, one of which must agree between any two
    fingerprints that differ in at most max_bits bits."""
    cuts = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    return F.array(*(F.shiftrightunsigned("fp", a).bitwiseAND(F.lit((1 << (b - a)) - 1).cast("long"))
                     for a, b in zip(cuts, cuts[1:])))


def leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, max_bits: int = 19,
          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Benchmark items that documents contain: one row for each document and item.

    ``benchmark`` has item_id and text. A document is read in windows of as many
    words as an item has, each starting where the item would, judging by a shingle (five
    words) that both hold; all others have little or nothing in common with any item.
    Windows get a SimHash. An index
    over blocks of the fingerprint's bits finds every item of that length within
    ``max_bits`` bits, and the pair counts if the weighted shares of their
    shingles, sum of minima over sum of maxima, reach ``similarity``. (Two texts
    that share 0.8 of their shingles differ in about 10 of the 64 bits, 3 more or
    less; 19 bits lose about one in a thousand of those just at the limit.)

    Returns the id, text_key (xxhash64 of the text, for rows without an id or with
    a repeated one), item_id, first_word and last_word (from 0) of the most similar
    window, and its similarity. Case of A-Z and punctuation don't matter. Null and
    empty texts and items match nothing; repeated rows and items count once.
    """
    words = split_words(lower_ascii(F.col("text")), SEPARATORS)
    items = saved(benchmark.select("item_id", words.alias("words")).where(F.size("words") > 0)
                  .distinct())
    sizes = [r[0] for r in items.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("k"))
             .distinct().collect()]  # five values at most
    if not sizes:
        sizes = [SHINGLE_WORDS]

    def runs(at: Column) -> Column:
        return F.array(*(hash_of_run(F.col("words"), at, k) for k in sorted(sizes)))

    item_runs = maybe_broadcast(
        items.select("words", F.size("words").alias("n"), F.posexplode("words").alias("at", "_w"))
        .select("n", "at", F.explode(runs(F.col("at"))).alias("run")).where("run is not null")
        .distinct(), BROADCAST_ROWS)
    places = (computed(docs, F.col(id_column).alias("doc_id"),
                       F.xxhash64(text_column).alias("text_key"),
                       split_words(lower_ascii(F.col(text_column)), SEPARATORS).alias("words"))
              .select("*", F.posexplode_outer("words").alias("pos", "_w"))
              .select("doc_id", "text_key", "words", "pos",
                      runs(F.col("pos"))[0].alias("run") if len(sizes) == 1
                      else F.explode(runs(F.col("pos"))).alias("run")))
    start = F.greatest(F.col("pos") - F.col("at"), F.lit(0))
    windows = (places.join(item_runs, "run")
               .select("doc_id", "text_key", "n", start.alias("start"),
                       F.slice("words", start + 1, F.col("n")).alias("window")).distinct()
               .transform(computed, F.col("doc_id"), F.col("text_key"), F.col("n"), F.col("start"),
                          F.size("window").alias("size"),
                          _shingles(F.col("window")).alias("shingles")))
    items = computed(items, F.col("item_id"), F.size("words").alias("n"),
                     _shingles(F.col("words")).alias("shingles"))
    index = maybe_broadcast(saved(_with_simhash(items).select(
        "item_id", "n", F.col("fp").alias("item_fp"), _numbered(F.col("shingles")).alias("item_set"),
        F.posexplode(_blocks(max_bits)).alias("block", "bits"))), BROADCAST_ROWS // 50)
    found = (_with_simhash(windows)
             .select("doc_id", "text_key", "n", "start", "size", "fp",
                     _numbered(F.col("shingles")).alias("set"),
                     F.posexplode(_blocks(max_bits)).alias("block", "bits"))
             .join(index, ["n", "block", "bits"])
             .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= max_bits))
    both = F.size(F.array_intersect("set", "item_set"))
    alike = both / (F.size("set") + F.size("item_set") - both)
    return (found.withColumn("similarity", alike).where(F.col("similarity") >= similarity)
            .groupBy("doc_id", "text_key", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), "size")).alias("best"))
            .select(F.col("doc_id").alias(id_column), "text_key", "item_id",
                    (-F.col("best.back")).cast("long").alias("first_word"),
                    (F.col("best.size") - F.col("best.back") - 1).cast("long").alias("last_word"),
                    F.col("best.similarity").alias("similarity")))


def drop_leaking(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, max_bits: int = 19,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item."""
    found = leaks(docs, benchmark, similarity, max_bits, id_column, text_column).select(
        F.col(id_column).alias("_id"), F.col("text_key").alias("_key")).distinct()
    return docs.join(found, docs[id_column].eqNullSafe(found["_id"])
                     & (F.xxhash64(docs[text_column]) == found["_key"]), "left_anti")
