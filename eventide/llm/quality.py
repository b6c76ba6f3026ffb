"""Quality rules for documents, with lines that recur across the documents of a host.

Navigation, notices and other boilerplate recur on many pages of one host.  Each
line is normalised (letter case, digits and outer blanks don't count) and hashed
with its host, and the different texts of the host that hold it are counted.
Lines in more than ``most_texts`` of them are removed, and a document that loses
more than half of its words with them is rejected.  Simple counts reject texts that
are short or repeat themselves.

Exact copies count as one text, so copying a document doesn't turn its lines into
boilerplate.  A null text is an empty one, and null hosts are one host.  Each row gets
its own verdict, also when ids repeat.  Everything runs on column expressions: lines
travel as hashes, and one line or text that is very frequent is counted in part before
each shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import bound

BLANKS = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
WINDOW = 3
LEAST_WORDS = 50
PLACE_BITS = 31  # arrays have fewer places than 2 to this power


def _bare(text: Column) -> Column:
    return F.btrim(text, F.lit(BLANKS))


def _split_words(text: Column) -> Column:
    return bound(_bare(text), lambda t: F.when(t != "", F.split(t, f"[{BLANKS}]+")).otherwise(F.array()))


def _neighbours_agree(ordered: Column, part) -> Column:
    """The elements of a sorted array that agree in ``part`` with the one before or after."""
    return F.filter(ordered, lambda x, i: (part(F.get(ordered, i - 1)) == part(x))
                    | (part(F.get(ordered, i + 1)) == part(x)))


def repeated_words(found: Column) -> Column:
    """How many words lie in a window of three that the array of words holds twice or more.

    Windows are sorted as single numbers, some bits of the window's hash above its place.
    Those that agree in these bits are then compared by their whole hashes.
    """
    def window(w: Column, at: Column) -> Column:
        return F.xxhash64(*[F.get(w, at + k) for k in range(WINDOW)])

    def count(w: Column) -> Column:
        packed = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i:
                              window(w, i).bitwiseAND(F.lit(-2 ** PLACE_BITS)).bitwiseOR(i.cast("long"))))
        likely = bound(packed, lambda p: _neighbours_agree(p, lambda x: F.shiftright(x, PLACE_BITS)))
        places = F.transform(likely, lambda x: x.bitwiseAND(F.lit(2 ** PLACE_BITS - 1)).cast("int"))
        exact = F.sort_array(F.transform(places, lambda i: F.struct(window(w, i).alias("hash"), i.alias("at"))))
        again = bound(exact, lambda e: _neighbours_agree(e, lambda x: x["hash"]))
        return F.size(F.array_distinct(F.flatten(
            F.transform(again, lambda x: F.array(*[x["at"] + k for k in range(WINDOW)])))))

    return F.when(F.size(found) > WINDOW, count(found)).otherwise(0).cast("long")


def hashed_lines(text: Column, host: Column) -> Column:
    """The hash on its host and the number of words of every line, zero words for blank ones."""
    plain = F.regexp_replace(F.lower(text), "[0-9]", "0")
    return F.transform(F.split(plain, "\n"), lambda line: bound(_bare(line), lambda x: F.struct(
        F.xxhash64(host, x).alias("line"), F.size(_split_words(x)).alias("words"))))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules read: words, symbols and repetitions."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: _bare(line) != "")
    counted = docs.withColumn("_quality_words", _split_words(text)).withColumns({
        "n_words": F.size("_quality_words").cast("long"),
        "word_chars": F.length(F.array_join("_quality_words", "")).cast("long"),
        "n_symbols": (F.size(F.split(text, f"[{SYMBOLS}]")) - 1).cast("long"),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_quality_words"))})
    return counted.drop("_quality_words")


def apply_rules(docs: DataFrame, most_texts: int = 20, least_share: float = 0.5) -> DataFrame:
    """``docs`` with their counts, the text without frequent lines, and the verdict ``kept``.

    ``docs`` needs ``text`` and ``source``, the host.  ``clean_text`` lacks the lines that
    more than ``most_texts`` different texts of the host have; ``removed_words`` counts their
    words.  ``kept`` is false for documents that ``base_failed`` the simple counts and for
    those that keep less than ``least_share`` of their words.  Columns of ``docs`` with the
    names of these results are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = hashed_lines(text, F.col("source"))
    # Two hashes name a text on a host: rows that agree in both share their lines.
    name = {"_quality_text": F.xxhash64("source", text), "_quality_check": F.xxhash64(text, F.lit(1))}
    each = (docs.select(*[c.alias(n) for n, c in name.items()], lines.alias("_lines"))
            .groupBy(*name).agg(F.any_value("_lines").alias("_lines"))
            .select(*name, F.explode("_lines").alias("_at")).where("_at.words > 0")
            .groupBy(*name, F.col("_at.line").alias("line")).agg(F.sum("_at.words").alias("words")))
    frequent = each.groupBy("line").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") > most_texts)
    lost = (each.join(frequent.select("line"), "line").groupBy(*name)
            .agg(F.sum("words").alias("removed_words"), F.collect_list("line").alias("_removed")))

    found = measure(docs.drop("removed_words")).withColumns(name).join(lost, list(name), "left")
    kept_lines = F.transform(
        F.filter(F.arrays_zip(F.split(text, "\n").alias("as_written"), lines.alias("at")),
                 lambda x: ~F.array_contains("_removed", x["at"]["line"])),
        lambda x: x["as_written"])
    removed = F.coalesce("removed_words", F.lit(0))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (found.withColumns({
        "clean_text": F.when(F.col("_removed").isNull(), text).otherwise(F.array_join(kept_lines, "\n")),
        "removed_words": removed, "base_failed": failed,
        "kept": ~failed & (F.col("n_words") - removed >= least_share * F.col("n_words"))})
        .drop(*name, "_removed"))
