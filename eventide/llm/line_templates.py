"""Drops lines that recur across documents, found with a log-template tree.

The tree has a fixed depth: token count, then the leading tokens.  Tokens with
digits are variable fields from the start.  In each leaf, further fields that
vary between otherwise equal lines become variable as well.  A leaf can hold many
templates: its lines are grouped by the other tokens that they share.  A template that
recurs in enough different texts is boilerplate: it stays where it occurs first
and is dropped elsewhere, so that the corpus loses no content altogether.  Lines
with few words beside their fields, such as rows of numbers, recur only as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import broadcast_small, stored

FIELD = "*"


def groupings(leading: int, least_agreement: float) -> Column:
    """Groups for a line with ``size`` ``tokens`` in a ``leaf``: those equal in a half or in a part.

    The places are dealt into one part more than may differ, so lines of a template are
    equal in some part, and lines that differ in one place are equal in a half.
    """
    last, free = F.col("size") - 1, F.floor(F.col("size") * (1 - least_agreement) + 1e-9).cast("int")
    middle = F.floor((F.col("size") + leading) / 2).cast("int")
    halves = [F.xxhash64("leaf", F.lit("first half"), F.slice("tokens", leading + 1, middle - leading)),
              F.xxhash64("leaf", F.lit("last half"), F.slice("tokens", middle + 1, F.col("size") - middle))]
    parts = F.transform(F.sequence(F.lit(0), F.least(free, last - leading)), lambda k: F.xxhash64(
        "leaf", k, F.transform(F.sequence(k + leading, last, free + 1), lambda i: F.get("tokens", i))))
    return F.concat(F.array(*halves), parts)


def leaf_templates(lines: DataFrame, leading: int, min_constant: int, least_agreement: float) -> DataFrame:
    """(``id``, ``template``) of the lines that agree with others in their leaf.

    ``lines`` has ``id``, ``leaf`` and the masked ``line``.  In a group of a leaf's
    lines, a token that most lines have in its place is constant.  Lines that agree
    with the constant tokens in ``least_agreement`` of all places, ``min_constant``
    words among them, share the group's template.  A line in several such groups
    has the template of the largest.
    """
    # A line has company when its leaf holds other lines from other texts.
    crowded = stored(lines.groupBy("leaf").agg(
        F.min("id").alias("a"), F.max("id").alias("b"), F.min("text_id").alias("c"), F.max("text_id").alias("d"))
        .where("a != b and c != d").select("leaf"), "crowded-leaves")
    # A token is a hash of word and place; its last bit tells words from variable fields.
    token = lambda w, i: F.shiftleft(F.hash(w, i), 1).bitwiseOR((w != FIELD).cast("int"))
    near = stored(lines.select("leaf", "id", "line").join(broadcast_small(crowded), "leaf")
                  .groupBy("leaf", "id").agg(F.first("line").alias("line"))
                  .select("leaf", "id", F.transform(F.split("line", " "), token).alias("tokens"))
                  .withColumn("size", F.size("tokens")).where(F.col("size") > leading), "crowded-lines")
    found = stored(near.select("id", F.explode(groupings(leading, least_agreement)).alias("group")), "line-groups")
    # Of groups with the same lines, one is enough.
    several = found.groupBy("group").agg(F.count("*").alias("lines"), F.bit_xor("id").alias("ids")).where("lines > 1")
    shared = stored(found.join(several.groupBy("ids", "lines").agg(F.min("group").alias("group")).drop("ids"), "group"),
                    "shared-groups")
    constant = (shared.join(near.select("id", "tokens", "size"), "id").select("group", "lines", "size", F.explode("tokens").alias("token"))
                .groupBy("group", "token").agg(F.count("*").alias("having"), F.first("lines").alias("most"), F.first("size").alias("size"))
                .where("having * 2 > most").groupBy("group").agg(F.collect_list("token").alias("constant"), F.first("size").alias("size"))
                # With fewer constant tokens, no line can agree in enough places.
                .where(F.size("constant") >= F.col("size") * least_agreement).select("group", "constant"))
    equal = F.array_intersect("tokens", "constant")
    agreeing = (shared.join(stored(constant, "constant-tokens"), "group").join(near.select("id", "tokens", "size"), "id")
                .where((F.size(equal) >= F.col("size") * least_agreement)
                       & (F.size(F.filter(equal, lambda x: x.bitwiseAND(F.lit(1)) == 1)) >= min_constant)))
    members = stored(agreeing.select("id", "group"), "template-members")
    return (members.join(members.groupBy("group").agg(F.count("*").alias("lines")), "group")
            .groupBy("id").agg(F.max(F.struct("lines", "group")).alias("best")).select("id", F.col("best.group").alias("template")))


def drop_recurring_lines(docs: DataFrame, min_texts: int = 3, min_words: int = 6, long_words: int = 50,
                         leading: int = 3, min_constant: int = 3, least_agreement: float = 0.7, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with recurring lines removed from ``text``; ``dropped_lines`` counts them.

    A template recurs when lines of it, ``min_words`` or longer, occur in
    ``min_texts`` different texts, or in two if they have ``long_words``; exact
    copies of a text count once.  Shorter lines recur only as they are, and as short
    phrases also meet by chance, each word less doubles the number of texts.  A line
    with less than ``min_constant`` tokens without digits is its own template.  The row
    with the least ``key`` keeps its lines.  Null and empty texts
    and all rows and other columns pass unchanged; a column named
    ``dropped_lines`` is replaced.
    """
    docs = docs.drop("dropped_lines")
    this = F.xxhash64(F.col(text))
    masked = F.when(F.col("line").rlike(r"\d"), F.regexp_replace("line", r"(?<!\S)[^\s\d]*+\d\S*+", FIELD)
                    ).otherwise(F.col("line"))
    tokens = F.array_remove(F.split(masked, r"\s+"), "")
    own = F.array_remove(F.split("line", r"\s+"), "")
    templated = (F.size("tokens") >= min_words) & (F.size(F.array_remove("tokens", FIELD)) >= min_constant)
    enough = (F.when(F.col("size") >= long_words, min(2, min_texts)).when(F.col("size") >= min_words, min_texts)
              .otherwise(min_texts * F.pow(F.lit(2), min_words - F.col("size"))))
    lines = stored(
        docs.where(F.col(text).isNotNull())
        .select(F.col(key).alias("key"), this.alias("text_id"), F.posexplode(F.split(text, "\n")).alias("place", "line"))
        .select("key", "text_id", "place", "line", F.explode(F.array(tokens)).alias("tokens"))
        .where(F.size("tokens") > 0)
        .select("key", "text_id", "place", F.size("tokens").alias("size"), F.when(templated, F.array_join("tokens", " ")).alias("line"),
                F.when(templated, F.xxhash64("tokens")).otherwise(F.xxhash64(F.lit("as it is"), own)).alias("id"),
                F.when(templated, F.xxhash64(F.size("tokens"), F.slice("tokens", 1, leading))).alias("leaf")),
        "masked-lines")
    # Copies of a text, and repeats within it, fold into one row before texts are counted.
    once = lines.groupBy("text_id", "id").agg(F.min("key").alias("key"), F.first("size").alias("size"),
                                                F.collect_set("place").alias("places"))
    named = stored(once.join(leaf_templates(lines.where("leaf is not null"), leading, min_constant, least_agreement), "id", "left")
                   .select("text_id", "key", "size", "places", F.coalesce("template", "id").alias("template")), "line-templates")
    recurring = stored(named.groupBy("template")
                       .agg(F.count_distinct("text_id").alias("texts"), F.min(F.struct("key", "text_id")).alias("first"),
                            F.first("size").alias("size"))
                       .where(F.col("texts") >= enough).select("template", F.col("first.text_id").alias("keeper")),
                       "recurring-templates")
    dropped = stored(named.join(broadcast_small(recurring), "template").where("text_id != keeper")
                     .select("text_id", F.explode("places").alias("place")).groupBy("text_id")
                     .agg(F.collect_set("place").alias("_places")), "dropped-lines")
    # The caller's columns travel in one struct, so that no name can clash.
    whole = docs.select(this.alias("text_id"), F.struct(*docs.columns).alias("row")).join(broadcast_small(dropped), "text_id", "left")
    kept = F.array_join(F.filter(F.split(F.col("row")[text], "\n"), lambda _, i: ~F.array_contains("_places", i)), "\n")
    return whole.select(*(F.when(F.col("_places").isNull(), F.col("row")[c]).otherwise(kept).alias(c) if c == text
                          else F.col("row")[c].alias(c) for c in docs.columns),
                        F.coalesce(F.size("_places"), F.lit(0)).alias("dropped_lines"))
