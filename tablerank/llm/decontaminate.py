"""Find benchmark questions in texts, also when their numbers, names or units were changed.

Numbers, names and units become typed placeholders.  Windows of the resulting
template words are hashed and joined.  Where they agree, the values behind the
placeholders are compared: a question that was given new values replaces each
old value by the same new one everywhere.  Windows where a changed value
disagrees with that don't count.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablerank.session import checkpoint_dir

WINDOW_WORDS = 8
#: Part of a question's windows that must be found in one stretch of the text.
MIN_SHARE = 0.4
#: Stretches whose shifts differ by at most so many words are parts of one copy.
NEAR_WORDS = 8
#: Windows with fewer words outside slots match only with equal values.
FIXED_WORDS = 4
#: Windows of the benchmark that are broadcast at once (about 100 MB); more are looked for in several passes.
BROADCAST_WINDOWS = 1_000_000
#: Documents with a matching window are marked by a broadcast up to this number, and by a shuffle beyond it.
BROADCAST_IDS = 1_000_000

# Marks in front of words whose value is a slot; numbers show by their first digit.
_NAME, _UNIT, _AFTER = "\ue001", "\ue002", "\ue003"
_UNITS = (
    "km|cm|mm|m|miles?|feet|ft|inch(?:es)?|kg|mg|g|lbs?|pounds?|tons?|litres?|liters?|ml|l|"
    "seconds?|minutes?|min|hours?|h|days?|weeks?|months?|years?|percent|dollars?|euros?|cents?|usd|eur"
)


def _words(text: str) -> Column:
    """Lower-case words; capitalised words, which may be names, and units after a number carry a mark."""
    # What an expression looks back at comes last in it, so that few places need the look.
    named = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?=\p{Lu}\p{Ll})(?<![\p{L}\p{N}])", _NAME)
    named = F.regexp_replace(named, rf" {_NAME}(?<={_NAME}\p{{L}}{{1,40}} {_NAME})", _NAME)  # a whole name is one word
    joined = F.regexp_replace(named, r"[.,](?=[0-9])(?<=[0-9].)", "")
    marked = F.regexp_replace(joined, rf"(?i)(?<=[0-9]) ?(?=(?:{_UNITS})(?![\p{{L}}\p{{N}}]))", f" {_UNIT}")
    return F.array_remove(F.split(F.lower(marked), rf"[^\p{{L}}\p{{N}}{_NAME}{_UNIT}]+"), "")


def _is_number(word: Column) -> Column:
    return word < ":"  # only digits sort before it


def _is_marked(word: Column) -> Column:
    return (word >= _NAME) & (word < _AFTER)


def _template(words: str | Column) -> Column:
    """A hash for each word, the same one for all values of a slot."""
    return F.transform(
        words,
        lambda w: F.xxhash64(F.when(_is_number(w), "0").when(_is_marked(w), F.substring(w, 1, 1)).otherwise(w)),
    )


def _places(words: str, length: int, window: Callable[[Column], Column]) -> Column:
    """``window`` of every place where a window of ``length`` words starts."""
    last = F.size(words) - length
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window))


def _template_hash(words: str, i: Column, length: int) -> Column:
    # Words are taken by their place: cutting an array would copy all of it for every window.
    return F.xxhash64(*(F.get(words, i + k) for k in range(length)))


def _windows(rows: DataFrame, key: str, length: int) -> DataFrame:
    """``key``, ``position``, ``template`` (hash) and ``slots`` of every window of ``length`` words."""
    split = rows.select(key, _words("text").alias("words"))
    slots = F.transform("words", lambda w: F.when(_is_number(w) | _is_marked(w), w))
    # One struct that later steps refer to more than once, so it is computed once per text.
    typed = split.select(key, F.struct(_template("words").alias("template"), slots.alias("slots")).alias("w"))

    def window(i: Column) -> Column:
        return F.struct(
            i.alias("position"),
            _template_hash("w.template", i, length).alias("template"),
            F.concat_ws(" ", *(F.get("w.slots", i + k) for k in range(length))).alias("slots"),
        )

    windows = typed.select(key, F.explode(_places("w.template", length, window)).alias("window"))
    return windows.select(key, "window.*")


def _sharing(docs: DataFrame, items: list[DataFrame], length: int) -> DataFrame:
    """The documents that have a template of ``items`` in common, before any slot is looked at."""
    typed = docs.select("doc_id", F.struct(_template(_words("text")).alias("template")).alias("w"))
    hashes = _places("w.template", length, lambda i: _template_hash("w.template", i, length))
    templates = typed.select("doc_id", F.explode(hashes).alias("template"))
    found = [templates.join(F.broadcast(part.select("template").distinct()), "template", "left_semi") for part in items]
    ids = reduce(DataFrame.union, found).select("doc_id").distinct().checkpoint()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, "doc_id", "left_semi")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs of a row of ``docs`` (``doc_id``, ``text``) and a ``benchmark`` item (``item_id``, ``text``) found in it.

    Returns ``doc_id``, ``item_id``, ``windows`` (matching windows in the best
    copy), ``share`` (their part of the item's windows, at least
    ``min_share``) and ``changed_slots`` (slot values that differ).  Items
    shorter than a window are looked for whole and with their own values.

    Null and empty texts, on either side, match nothing.  Rows that share an id
    are one document, items that share an id and a place likewise; repeated
    rows don't repeat results.
    """
    checkpoint_dir(docs.sparkSession)
    named = benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
    # Lower-case items find copies that write the names in another case.
    has_name = F.exists(_words("text"), lambda w: w.startswith(_NAME))
    named = named.select(F.struct("item_id", F.lit(True).alias("names")).alias("item"), "text").unionByName(
        named.filter(has_name).select(F.struct("item_id", F.lit(False).alias("names")).alias("item"), F.lower("text").alias("text"))
    )
    # At most WINDOW_WORDS values: the lengths of short items, and the full window.
    size = F.least(F.size(_words("text")), F.lit(WINDOW_WORDS))
    lengths = sorted(r[0] for r in named.select(size).distinct().collect() if r[0] > 0)
    found = None
    for length in lengths:
        item_words = F.size(_words("text"))
        fitting = named.filter(item_words >= length if length == WINDOW_WORDS else item_words == length)
        items = _windows(fitting, "item", length).select(
            "item", F.col("position").alias("item_position"), "template", F.col("slots").alias("item_slots")
        )
        fixed = length - F.when(F.col("item_slots") == "", 0).otherwise(F.size(F.split("item_slots", " ")))
        literal = F.lit(True) if length < WINDOW_WORDS else fixed < FIXED_WORDS
        items = items.withColumn("literal", literal).checkpoint()
        passes = 1 + items.count() // BROADCAST_WINDOWS
        parts = [items.filter(F.pmod("template", F.lit(passes)) == i) for i in range(passes)]
        near = _windows(_sharing(docs.select("doc_id", "text"), parts, length), "doc_id", length)
        matches = reduce(DataFrame.union, (near.join(F.broadcast(part), "template") for part in parts))
        matches = matches.filter(~F.col("literal") | (F.col("slots") == F.col("item_slots"))).drop("literal")
        found = matches if found is None else found.unionByName(matches)
    if found is None:
        key = {f.name: f.dataType.simpleString() for f in [*docs.schema, *benchmark.schema]}
        schema = f"doc_id {key['doc_id']}, item_id {key['item_id']}, windows long, share double, changed_slots int"
        return docs.sparkSession.createDataFrame([], schema)
    # One stretch: windows whose places differ by the same number.
    values = F.arrays_zip(
        F.split("slots", " ").alias("new"),
        F.split("item_slots", " ").alias("old"),
    )
    stretches = found.groupBy("doc_id", "item", (F.col("position") - F.col("item_position")).alias("shift")).agg(
        F.collect_set(F.struct("item_position", values.alias("values"))).alias("hits")
    )
    # An old value with several new ones is a chance match there: only windows with such a change are left out.
    pairs = F.array_distinct(F.flatten("hits.values"))
    stretches = stretches.withColumn("pairs", pairs).withColumn(
        "doubtful",
        F.filter(
            "pairs",
            lambda v: (v["new"] != v["old"])
            & F.exists("pairs", lambda other: (other["old"] == v["old"]) & (other["new"] != v["new"])),
        ),
    )
    stretches = stretches.withColumn(
        "hits", F.filter("hits", lambda hit: ~F.arrays_overlap(hit["values"], F.col("doubtful")))
    ).select(
        "doc_id",
        "item",
        "shift",
        F.array_distinct("hits.item_position").alias("places"),
        F.array_distinct(F.flatten("hits.values")).alias("values"),
    )
    # Words put in or left out move the rest of a question, so neighbouring stretches count together.
    by_shift = Window.partitionBy("doc_id", "item").orderBy("shift")
    apart = F.coalesce(F.col("shift") - F.lag("shift").over(by_shift) > NEAR_WORDS, F.lit(False))
    stretches = (
        stretches.filter(F.size("places") > 0)
        .withColumn("apart", apart.cast("long"))
        .withColumn("copy", F.sum("apart").over(by_shift))
        .groupBy("doc_id", "item", "copy")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
            F.array_distinct(F.flatten(F.collect_list("values"))).alias("values"),
        )
    )
    item_windows = named.groupBy("item").agg(
        F.max(F.greatest(F.size(_words("text")) - WINDOW_WORDS + 1, F.lit(1))).alias("item_windows")
    )
    changed = F.size(F.filter("values", lambda v: v["new"] != v["old"]))
    return (
        stretches.join(item_windows, "item")
        .select(
            "doc_id",
            "item.item_id",
            F.struct(
                (F.size("places") / F.col("item_windows")).alias("share"),
                F.size("places").cast("long").alias("windows"),
                (-changed).alias("same"),
            ).alias("match"),
        )
        .groupBy("doc_id", "item_id")
        .agg(F.max("match").alias("best"))
        .select("doc_id", "item_id", "best.windows", "best.share", (-F.col("best.same")).alias("changed_slots"))
        .filter(F.col("share") >= min_share)
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which no benchmark item was found."""
    leaks = benchmark_leaks(docs, benchmark, min_share).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")
