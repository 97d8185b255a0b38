"""Removal of passages that repeat across documents, found by winnowing word hashes.

Every run of ``min_words`` words is a window.  Words with a fitting hash are anchors, and of the
anchors in a window the one that begins the short run of words with the least hash is its fingerprint; in a
window without anchors all words count.  So all copies of a passage select the same fingerprints, wherever
in a line they begin or end.  Only windows around a fingerprint that was selected elsewhere
too are compared further, by a hash of all their words.  The first window with given
words stays and the words of later ones go, which removes exactly the repeated words.

Everything here is a DataFrame expression, so the texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplink.llm.groups import written
from snaplink.llm.source_mixing import stream_starts

WHITE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
GRAM_WORDS = 8  # words in a run that can be a fingerprint
ANCHOR = 8  # one word in so many is an anchor
THINNINGS = 6


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _word_hashes(text: Column | str) -> Column:
    return F.transform(F.array_remove(F.split(text, WHITE + "+"), ""), lambda word: F.xxhash64(word))


def _thinned(runs: Column, width: int) -> Column:
    """Leave out runs between two lesser ones that are so near that every window with the run holds one of them."""
    def needed(r: Column) -> Column:
        def stays(run: Column, i: Column) -> Column:
            left, right = F.get(r, i - 1), F.get(r, i + 1)
            return ~F.coalesce((left["hash"] < run["hash"]) & (right["hash"] < run["hash"]) & (right["at"] - left["at"] <= width), F.lit(False))

        return F.filter(r, stays)

    return _let(runs, needed)


def _fingerprints(hashes: Column, min_words: int) -> Column:
    """Place and hash of the least short run in each window, and of few others.  Hashes at anchors are below 0, so they come first."""
    gram = min(GRAM_WORDS, min_words)
    width, last = min_words - gram + 1, F.size(hashes) - gram
    anchors = F.array_compact(F.transform(F.slice(hashes, 1, last + 1), lambda h, i: F.when(h.bitwiseAND(F.lit(ANCHOR - 1)) == 0, i)))

    def chosen(at: Column) -> Column:
        ends = F.concat(F.array(F.lit(-1)), at, F.array(last + 1))
        gaps = _let(ends, lambda e: F.filter(F.transform(e, lambda x, i: F.struct(x.alias("low"), F.get(e, i + 1).alias("high"))),
                                             lambda g: g["high"] - g["low"] > width))
        between = F.flatten(F.transform(gaps, lambda g: F.sequence(g["low"] + 1, g["high"] - 1)))
        top = F.lit(-1 << 63)

        def runs(places: Column, anchor: bool) -> Column:
            def run(i: Column) -> Column:
                code = F.xxhash64(F.slice(hashes, i + 1, gram))
                return F.struct(i.alias("at"), (code.bitwiseOR(top) if anchor else code.bitwiseAND(F.lit((1 << 63) - 1))).alias("hash"))

            return F.transform(places, run)

        return F.when(F.size(between) == 0, runs(at, True)).otherwise(F.array_sort(F.concat(runs(at, True), runs(between, False))))

    found = _let(anchors, chosen)
    for _ in range(THINNINGS):
        found = _thinned(found, width)
    return found


def _merged(starts: Column, min_words: int) -> Column:
    """Runs of words (``low`` up to before ``high``) that windows at the sorted ``starts`` cover."""
    def apart(s: Column, i: Column) -> Column:
        return F.get(s, i) - F.get(s, i - 1) > min_words

    return _let(starts, lambda s: F.arrays_zip(
        F.filter(s, lambda _, i: (i == 0) | apart(s, i)).alias("low"),
        F.transform(F.filter(s, lambda _, i: (i == F.size(s) - 1) | apart(s, i + 1)), lambda x: x + min_words).alias("high")))


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Runs of at least ``min_words`` words that occur earlier: ``doc_key, runs``, an array of (low, high) in order.

    ``docs`` has doc_id, doc_key and text.  Earlier means in a document with a smaller id
    (NULL last), then key, or further up in the same text.  Runs of a document don't touch.
    """
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "doc_key")
    parsed = docs.select("doc_id", "doc_key", F.xxhash64("text").alias("content"), _let(_word_hashes("text"), lambda h: F.struct(
        F.size(h).alias("n"), F.when(F.size(h) >= min_words, _fingerprints(h, min_words)).alias("prints"))).alias("p"))
    prints = written(parsed.select("doc_id", "doc_key", "content", "p.n", "p.prints.at", "p.prints.hash").where(F.col("n") >= min_words), "prints")
    # A copy of a whole text repeats in full, so only the first one is compared with others.
    heads = prints.groupBy("content").agg(F.min(order).alias("head"), F.max(order).alias("last")).where("head < last").select("content", "head")
    copies = written(
        prints.select(order.alias("doc"), "content", "n").join(heads, "content").where("doc > head")
        .select("doc.doc_key", F.array(F.struct(F.lit(0).alias("low"), F.col("n").alias("high"))).alias("runs")).distinct(), "copies")

    chosen = prints.select("doc_key", "at", "hash").join(copies.select("doc_key"), "doc_key", "left_anti")
    chosen = written(chosen.select("doc_key", F.inline(F.arrays_zip("at", "hash"))), "chosen")
    shared = chosen.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").select("hash")
    near = chosen.join(shared, "hash").groupBy("doc_key").agg(F.sort_array(F.collect_set("at")).alias("places"))
    # The words before a document in the corpus, so that one number tells which of two windows comes first.
    starts = stream_starts(prints.select(F.lit("").alias("source"), F.col("doc_id").isNull().alias("none"), "doc_id", "doc_key",
                                         F.col("n").cast("bigint").alias("size")).distinct(), ["none"])
    near = written(near.join(starts.select("doc_key", "start", "size"), "doc_key"), "near")

    before = min_words - min(GRAM_WORDS, min_words)
    places = F.array_distinct(F.flatten(F.transform("places", lambda at: F.sequence(
        F.greatest(at - before, F.lit(0)), F.least(at, F.col("size").cast("int") - min_words)))))
    windows = written(
        docs.join(near, "doc_key").select("start", F.explode(_let(_word_hashes("text"), lambda h: F.transform(
            places, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(h, i + 1, min_words)).alias("words"))))).alias("w"))
        .select("start", "w.at", "w.words"), "windows")
    place = F.col("start") + F.col("at")
    firsts = windows.groupBy("words").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").drop("last")
    later = windows.join(firsts, "words").where(place > F.col("first"))
    found = later.groupBy("start").agg(F.sort_array(F.collect_set("at")).alias("found")).join(near.select("doc_key", "start"), "start")
    return found.select("doc_key", _merged(F.col("found"), min_words).alias("runs")).union(copies)


def _kept_text(text: Column, runs: Column) -> Column:
    """``text`` without the words of ``runs``.  White space before a run stays, and a line break if there is one on either side."""
    def kept(words: Column) -> Column:
        def piece(run: Column, i: Column) -> Column:
            start = F.when(i > 0, F.get(runs, i - 1)["high"]).otherwise(0)
            gap = F.get(words, F.get(runs, i - 1)["low"] - 1)
            broken = (i > 0) & ~gap.contains("\n") & F.get(words, start - 1).contains("\n")
            return F.concat(F.when(broken, "\n").otherwise(""), F.array_join(F.slice(words, start + 1, run["low"] - start), ""))

        end = F.array(F.struct(F.size(words).alias("low"), F.size(words).alias("high")))
        return F.array_join(F.transform(F.concat(runs, end), piece), "")

    lead = F.when(F.get(runs, F.lit(0))["low"] > 0, F.regexp_extract(text, f"^{WHITE}*", 0)).otherwise("")
    return F.concat(lead, _let(F.regexp_extract_all(text, F.lit(f"{WORD}{WHITE}*"), F.lit(0)), kept))


def drop_repeated_lines(docs: DataFrame, min_words: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Delete every passage of at least ``min_words`` words that occurred before, whole lines or not.

    All rows and columns stay, with ``text`` shortened, and ``n_lines`` and ``n_dropped_lines``
    (lines that are gone altogether) are added, replacing columns of these names.  Words are compared, not the white space
    between them.  A document that was a copy ends up empty; a NULL text stays NULL.  Shorter repeats
    stay.  Rows equal in id and text are one document and get equal results.
    """
    names = {"n_lines", "n_dropped_lines"}
    kept = [c for c in docs.columns if c.lower() not in names]
    keyed = docs.select(*[F.col(f"`{c}`") for c in kept], F.xxhash64(doc_id, text).alias("_key"))
    runs = repeated_runs(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("doc_key"), F.col(f"`{text}`").alias("text"))
                         .where("text IS NOT NULL"), min_words)
    joined = keyed.join(runs.select(F.col("doc_key").alias("_key"), F.col("runs").alias("_runs")), "_key", "left")
    cut = joined.withColumn("_text", F.when(F.col("_runs").isNull(), F.col(f"`{text}`")).otherwise(_kept_text(F.col(f"`{text}`"), F.col("_runs"))))
    lines = F.coalesce(F.regexp_count(text, F.lit("\n")) + 1, F.lit(0))
    left = F.when(F.col("_text") == "", 0).otherwise(F.regexp_count("_text", F.lit("\n")) + 1)
    return cut.select(
        *[F.col("_text").alias(c) if c == text else F.col(f"`{c}`") for c in kept],
        lines.alias("n_lines"),
        F.when(F.col("_runs").isNull(), 0).otherwise(lines - left).alias("n_dropped_lines"),
    )
