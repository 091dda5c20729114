"""Find benchmark passages in documents, also with other numbers, names or units filled in.

Texts become templates: numbers, names and units turn into typed placeholders.  Windows of
template words are matched by hash.  The values behind the placeholders must then agree:
one value of the benchmark item always stands for the same value in the document, as in a
question that was asked anew with other figures.  All steps are built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.frames import need, stored

#: Words in a window, and how many of them must be no placeholders.
WINDOW, LEAST_PLAIN = 8, 5
#: The share of an item's windows that a document must hold.
COVERAGE = 0.5
#: Benchmark windows are sent to every executor up to this number (24 bytes each), else joined by shuffle.
BROADCAST_WINDOWS = 2_000_000

#: Letters that mark a name, a number and a unit; they sort before all others.
NAME, NUMBER, UNIT = "\u0001", "\u0002", "\u0003"
UNITS = ("km|cm|mm|kg|mg|ml|kwh|mph|kb|mb|gb|tb|usd|eur|lbs?|oz|ft|kilometers?|meters?|metres?|miles?|grams?|kilograms?|pounds?|liters?|litres?|"
         "seconds?|minutes?|hours?|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent|degrees?|m|g|l|s|h")


def marked_words(text: Column) -> Column:
    """The words of a text in lower case, numbers, units after numbers and names with their mark in front.

    A name is a capitalised word after a word in lower case.  Punctuation and symbols part words.
    """
    numbers = F.regexp_replace(F.regexp_replace(text, rf"(?i)(?<=\d) ?({UNITS})\b", f" {UNIT}$1"), r"\d+", f" {NUMBER}$0 ")
    marked = F.when(text.rlike(r"\d"), numbers).otherwise(text)
    named = F.regexp_replace(marked, r" (?=\p{Lu}\p{Ll})(?<=\p{Ll},? )", f" {NAME}")
    clean = F.regexp_replace(F.lower(named), rf"[^a-z\p{{L}}\p{{M}}\p{{N}}{NAME}-{UNIT}]+", " ")
    return F.filter(F.split(clean, " "), lambda w: w != "")


def template(words: Column) -> Column:
    """Words with placeholders instead of names, numbers and units."""
    return F.transform(words, lambda w: F.when(w < F.lit("\u0004"), F.substring(w, 1, 1)).otherwise(w))


def window_hashes(words: Column, width: Column) -> Column:
    """The place and hash of each run of ``width`` template words; none if there are fewer.

    ``words`` must be a plain column: each window reads it anew.
    """
    last = F.size(words) - width
    return F.when((last >= 0) & (width > 0), F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.struct(
        i.alias("at"), F.xxhash64(F.slice(words, i + 1, width)).alias("window")))).otherwise(F.array().cast("array<struct<at:int,window:bigint>>"))


def first_places(windows: DataFrame, owner: str, at: str, *more: str) -> DataFrame:
    """Each distinct ``window`` of an owner once, at its first place, so that texts which repeat
    themselves do not multiply when they meet."""
    return windows.groupBy(owner, "window", *more).agg(F.min(at).alias(at))


def benchmark_windows(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """The windows of all items: ``item``, ``item_at``, ``window``, ``width``, ``item_windows`` and the item's ``item_words``.

    An item shorter than a window is one window of its own width.
    """
    words = benchmark.select(F.col(item).alias("item"), marked_words(F.col(text)).alias("item_words")) \
        .withColumn("template", template(F.col("item_words"))).withColumn("width", F.least(F.size("item_words"), F.lit(WINDOW)))
    parts = words.select("item", "item_words", "width", F.inline(window_hashes(F.col("template"), F.col("width"))).alias("item_at", "window"))
    plain = F.size(F.filter(F.slice("item_words", F.col("item_at") + 1, F.col("width")), lambda w: w >= F.lit("\u0004")))
    telling = first_places(parts.where(WINDOW * plain >= LEAST_PLAIN * F.col("width")), "item", "item_at", "item_words", "width")
    sizes = telling.groupBy("item").agg(F.count("*").alias("item_windows"))
    return telling.join(sizes, telling["item"].eqNullSafe(sizes["item"])).drop(sizes["item"])


def agreeing(pairs: Column) -> Column:
    """Whether each value of the item (``ours``) always stands for one value of the document (``theirs``).

    Two values of the item may well stand for the same one, as when 3 and 5 are both asked anew as 4."""
    return F.size(F.array_distinct(pairs)) == F.size(F.array_distinct(F.transform(pairs, lambda p: p["ours"])))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                    item_text: str = "text", coverage: float = COVERAGE) -> DataFrame:
    """The benchmark items that documents contain: one row per document and item.

    Returns ``key``, ``item``, ``coverage`` (the share of the item's distinct windows found, with
    agreeing values) and ``same_values`` (whether passages with unchanged numbers, names and units suffice).
    Every window of a document is searched.  Items shorter than a window match as a whole, however
    short they are.  Items of little but numbers and names match nothing, as do NULL and empty
    texts.  Repeated rows count once.  A NULL key is a key like any other.
    """
    need(docs, key, text)
    need(benchmark, item, item_text)
    known = stored(benchmark_windows(benchmark.distinct(), item, item_text), "benchmark_windows")
    places = known.select("item", "item_at", "window", "item_windows")
    if places.count() <= BROADCAST_WINDOWS:
        places = F.broadcast(places)
    widths = [r.width for r in known.select("width").distinct().collect()]  # at most one for each word of a window
    windows_of = lambda words: F.concat(*(window_hashes(words, F.lit(w)) for w in widths or [WINDOW]))
    templates = docs.select(F.col(key).alias("doc"), template(marked_words(F.col(text))).alias("template"))
    touched = templates.select("doc", F.inline(windows_of(F.col("template"))).alias("at", "window")).join(places, "window", "left_semi")
    touched = stored(touched.select(F.col("doc").alias("d")).distinct(), "touched_documents")
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).join(touched, F.col("doc").eqNullSafe(F.col("d")), "left_semi")
    texts = stored(texts.select("doc", marked_words(F.col("text")).alias("doc_words")), "touched_words")
    templates = texts.select("doc", template(F.col("doc_words")).alias("template"))
    windows = templates.select("doc", F.inline(windows_of(F.col("template"))).alias("doc_at", "window"))
    # a text may hold an item's template several times with other values, so each shift between the two is a copy of its own
    copies = windows.join(places, "window").groupBy("doc", "item", "item_windows", (F.col("doc_at") - F.col("item_at")).alias("shift")).agg(F.collect_set("item_at").alias("at"))
    hits = copies.groupBy("doc", "item", "item_windows").agg(F.collect_list(F.struct("shift", "at")).alias("copies"))
    covered = F.size(F.array_distinct(F.flatten("copies.at")))
    likely = stored(hits.where(covered >= F.lit(coverage) * F.col("item_windows")), "likely_leaks")

    items = known.select(F.col("item").alias("i"), "item_words", "width").distinct()
    met = likely.join(texts.withColumnRenamed("doc", "d"), F.col("doc").eqNullSafe(F.col("d"))).join(items, F.col("item").eqNullSafe(F.col("i")))
    values = lambda copy: F.array_distinct(F.flatten(F.transform(copy["at"], lambda at: F.filter(
        F.zip_with(F.slice("item_words", at + 1, F.col("width")), F.slice("doc_words", at + copy["shift"] + 1, F.col("width")),
                   lambda a, b: F.struct(a.alias("ours"), b.alias("theirs"))), lambda v: v["ours"] < F.lit("\u0004")))))
    compared = met.select("doc", "item", "item_windows", F.transform("copies", lambda c: F.struct(c["at"].alias("at"), values(c).alias("values"))).alias("copies"))
    agreed = compared.withColumn("copies", F.filter("copies", lambda c: agreeing(c["values"])))
    same = F.filter("copies", lambda c: F.forall(c["values"], lambda v: v["ours"] == v["theirs"]))
    places_in = lambda copies: F.size(F.array_distinct(F.flatten(F.transform(copies, lambda c: c["at"]))))
    agreed = agreed.groupBy("doc", "item", "item_windows").agg(
        F.max(places_in(F.col("copies"))).alias("found"), F.max(places_in(same) >= F.lit(coverage) * F.col("item_windows")).alias("same_values"))
    share = F.col("found") / F.col("item_windows")
    return agreed.where(share >= coverage).select(F.col("doc").alias(key), F.col("item").alias(item), share.alias("coverage"), "same_values")
