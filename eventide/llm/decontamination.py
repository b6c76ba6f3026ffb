"""Finds benchmark questions in documents, also when their numbers, names or units have changed.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of the benchmark's templates are hash-joined to those of the documents.
Matching windows then show what stands in each slot: in a re-parameterised
question one benchmark value always becomes the same new value.  Items made mostly
of placeholders, and short ones, are also searched for word by word.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import stored
from eventide.llm.words import bound, window_hashes

# Units that count as such after a number.
UNITS = ("mm|cm|m|km|miles?|feet|foot|inch(?:es)?|g|kg|mg|tons?|pounds?|lbs?|l|ml|litres?|liters?|seconds?|minutes?|"
         "hours?|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent|degrees?|watts?|volts?|mph|kmh")
SLOTS = ("slotnumber", "slotname", "slotunit")


def spaced(text: Column) -> Column:
    """The text with blanks around numbers, so that each is a token of its own."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"(\d+(?:[.,]\d+)*)", " $1 ")


def tokens(text: Column) -> Column:
    """Lower-case tokens of letters and digits; marks inside numbers stay."""
    marks = r"(?:(?!(?<=\d)[.,]\d)[^\p{L}\p{M}\p{N}])+"
    return F.split(F.trim(F.lower(F.regexp_replace(text, marks, " "))), " ")


def templates(text: Column) -> Column:
    """``text`` with placeholders.  Names are capitalised words within a sentence."""
    named = F.regexp_replace(text, r"(?<=[\p{Ll},;] )\p{Lu}[\p{L}\p{M}]*", SLOTS[1])
    with_units = F.regexp_replace(named, rf"(?<=\d  ?)(?i:{UNITS})(?![\p{{L}}\p{{M}}\p{{N}}])", SLOTS[2])
    return F.regexp_replace(with_units, r"\d+(?:[.,]\d+)*", SLOTS[0])


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """(``item_id``, ``reading``, ``item_at``, ``hash``): the windows that items are searched by.

    Reading 0 has the template windows with more words than placeholders.  Where
    these are less than half of an item's windows, all windows of its own tokens
    are added; their reading is their size, that of the whole item if it is shorter.
    """
    slots = lambda tokens: F.size(F.filter(tokens, lambda x: x.isin(*SLOTS)))
    width = F.least(F.size("template"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("template") - width + 1)
    usable = F.filter(starts, lambda i: (F.size("template") >= window)
                      & (slots(F.slice("template", i, window)) * 2 < window))
    items = items.select("*", width.alias("width"), starts.alias("starts"), usable.alias("usable"))

    def hashed(rows: DataFrame, reading: Column, places: str, tokens: str) -> DataFrame:
        return rows.select("item_id", reading.alias("reading"), F.inline(F.transform(places, lambda i: F.struct(
            (i - 1).alias("item_at"), F.xxhash64(F.slice(tokens, i, F.col("width"))).alias("hash")))))

    return hashed(items, F.lit(0), "usable", "template").unionByName(
        hashed(items.where(F.size("usable") * 2 < F.size("starts")), F.col("width"), "starts", "values"))


def passages(hits: Column) -> Column:
    """The sets of ``hits`` (``item_at``, ``at``) that may be one copy of the item.

    These are hits at one distance from the item's own places, hits that run
    through the item in order (a copy with words added or left out), and the
    first hit of every window (a copy in another order).
    """
    def pieces(found: Column, opens: Callable[[Column, Column], Column]) -> Column:
        """``found`` cut before each hit that ``opens`` a piece after the hit before it."""
        starts = lambda h: F.filter(F.sequence(F.lit(1), F.size(h)),
                                    lambda i: F.coalesce(opens(F.get(h, i - 2), F.get(h, i - 1)), F.lit(True)))
        return bound(found, lambda h: bound(starts(h), lambda s: F.transform(s, lambda start, k: F.slice(
            h, start, F.coalesce(F.get(s, k + 1), F.size(h) + 1) - start))))

    def ordered(*by: Callable[[Column], Column]) -> Column:
        keyed = F.array_sort(F.transform(hits, lambda x: F.struct(
            *(f(x).alias(f"by{i}") for i, f in enumerate(by)), x.item_at.alias("item_at"), x.at.alias("at"))))
        return F.transform(keyed, lambda x: F.struct(x.item_at.alias("item_at"), x.at.alias("at")))

    aligned = pieces(ordered(lambda x: x.at - x.item_at), lambda a, b: a.at - a.item_at != b.at - b.item_at)
    running = pieces(ordered(lambda x: x.at), lambda a, b: b.item_at <= a.item_at)
    first = F.transform(pieces(ordered(), lambda a, b: a.item_at != b.item_at), lambda same: F.get(same, F.lit(0)))
    return F.concat(aligned, running, F.array(first))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 8, least_share: float = 0.5,
               key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``item_id``, ``share``, ``changed_slots``): documents that hold a benchmark item.

    ``share`` is the part of the item's windows found in one passage, at least
    ``least_share``; ``changed_slots`` counts slots with a new value.  A passage
    doesn't count when one benchmark value stands for several new ones in it.
    Items with few windows of more words than placeholders are also found by their
    own tokens, and those shorter than ``window`` only as a whole, word for word.
    Null and empty texts match nothing.  Repeated documents and items count once.
    Either table may be empty.
    """
    prepared = benchmark.select("item_id", spaced(F.col("text")).alias("text")).distinct()
    items = prepared.select("item_id", tokens(templates(F.col("text"))).alias("template"),
                            tokens(F.col("text")).alias("values")).where(F.get("values", F.lit(0)) != "")
    windows = stored(item_windows(items, window), "benchmark-windows")  # its known size decides whether it is broadcast
    texts = docs.select(key, F.xxhash64(text).alias("text_id"), spaced(F.col(text)).alias("text"))
    # Windows are joined first, texts are read again only for documents that match.
    places = lambda reading: texts.select(key, "text_id", F.posexplode(
        window_hashes(tokens(F.col("text")), reading) if reading else
        window_hashes(tokens(templates(F.col("text"))), window)).alias("at", "hash"))
    readings = sorted({0} | {r.reading for r in windows.select("reading").distinct().collect()})
    hits = reduce(DataFrame.unionByName, (
        places(r).join(windows.where(F.col("reading") == r), "hash") for r in readings))
    total = windows.groupBy("item_id", "reading").agg(F.count_distinct("item_at").alias("windows"))
    share = lambda found: F.size(F.array_distinct(F.transform(found, lambda x: x.item_at))) / F.col("windows")
    found = stored(
        hits.groupBy(key, "text_id", "item_id", "reading").agg(F.collect_set(F.struct("item_at", "at")).alias("hits"))
        .join(total, ["item_id", "reading"]).where(share("hits") >= least_share)
        .select(key, "text_id", "item_id", "reading", "windows", F.explode(passages(F.col("hits"))).alias("found"))
        .withColumn("share", share("found")).where(F.col("share") >= least_share), "benchmark-matches")
    pairs = (texts.join(found.select("text_id").distinct(), "text_id", "left_semi")
             .select("text_id", tokens(F.col("text")).alias("doc_values")).dropDuplicates(["text_id"])
             .join(found, "text_id").join(items.dropDuplicates(["item_id"]), "item_id"))
    width = F.when(F.col("reading") == 0, window).otherwise(F.col("reading"))

    def changes(template: Column, old: Column, new: Column) -> Column:
        """(old value, new value) of every slot in the matched windows."""
        one = lambda hit: F.filter(
            F.transform(F.sequence(F.lit(1), width), lambda i: F.struct(
                F.element_at(template, hit.item_at + i).alias("slot"), F.element_at(old, hit.item_at + i).alias("old"),
                F.element_at(new, hit.at + i).alias("new"))), lambda x: x.slot.isin(*SLOTS))
        return F.array_distinct(F.flatten(F.transform("found", one)))

    checked = pairs.withColumn("slots", changes(F.col("template"), F.col("values"), F.col("doc_values")))
    old = F.transform("slots", lambda x: F.struct(x.slot, x.old))
    return (checked.where(F.size(F.array_distinct(old)) == F.size("slots"))
            .groupBy(key, "item_id").agg(
                F.max("share").alias("share"),
                F.min(F.size(F.filter("slots", lambda x: x.old != x.new))).alias("changed_slots")))
