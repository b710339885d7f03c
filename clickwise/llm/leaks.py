"""Find benchmark items in a corpus, also with other numbers, names or units.

Texts are brought into a template form: numbers, capitalised words and units
become typed slots, other words are taken in lower case.  Windows of the form are
joined by hash, which finds an item whatever stands in its slots.  Capitals do not
tell names in a text written in one case, so windows are also joined with names
taken as words in lower case.  Each hit is
then laid over the whole item to count the agreeing words, and its slots must be
filled consistently: the same value of the item always stands for the same value
of the document, and different ones for different ones.  Words put in or left out
split a copy into stretches at neighbouring places, which are counted together;
chance slots outside the stretches then do not matter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.corpus import kept, sent_if_small, table, with_ids

WINDOW = 8
# Windows with fewer words outside slots say too little to be looked for.
LEAST_WORDS = 5
# Words and slots of an item that a document must share, or the whole item if it is shorter.
LEAST_SHARED = 12
# Words put in or left out beside a hit, up to which the rest of the item is found without a hit of its own.
SHIFT = 3

WORD = r"\p{L}+|[0-9]+(?:[.,:/][0-9]+)*"
UNITS = ("mm", "cm", "m", "km", "g", "kg", "ml", "l", "inches", "feet", "miles", "pounds", "ounces", "seconds", "minutes", "hours", "days",
         "weeks", "months", "years", "cents", "dollars", "euros", "percent", "degrees", "kmh", "mph")
NUMBER, NAME, UNIT = 1, 2, 3


def _is_name(word: Column) -> Column:
    first = F.substring(word, 1, 1)
    return first != F.lower(first)


def _plain(word: Column) -> Column:
    """The type of a number or unit, or a hash of the word in lower case."""
    low = F.lower(word)
    return (
        F.when(F.substring(word, 1, 1).between("0", "9"), F.lit(NUMBER)).when(low.isin(*UNITS), F.lit(UNIT)).otherwise(F.xxhash64(low)).cast("long")
    )


def _template(word: Column) -> Column:
    """A slot's type, or a hash of the word in lower case."""
    return F.when(_is_name(word), F.lit(NAME).cast("long")).otherwise(_plain(word))


def _is_slot(token: Column) -> Column:
    return token.between(NUMBER, UNIT)


def _forms(texts: DataFrame, key: str) -> DataFrame:
    """(key, form, plain, starts): each text with names as slots and with names as words, and the starts of its windows."""
    words = texts.select(key, F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words")).where(F.size("words") >= WINDOW)
    forms = words.select(key, "words", F.transform("words", _plain).alias("plain")).select(
        key, "plain", F.zip_with("words", "plain", lambda w, p: F.when(_is_name(w), F.lit(NAME).cast("long")).otherwise(p)).alias("form")
    )
    return forms.withColumn("starts", F.sequence(F.lit(0), F.size("form") - WINDOW))


def _hash(form: str, at: Column) -> Column:
    return F.xxhash64(*[F.get(form, at + i) for i in range(WINDOW)])


def _hashes(form: str) -> Column:
    return F.transform("starts", lambda start: _hash(form, start)).alias(form)


def _windows(docs: DataFrame) -> DataFrame:
    """(doc_id, at, window): every window with names as slots, and those with a name also with names as words."""
    hashes = _forms(docs, "doc_id").select("doc_id", _hashes("form"), _hashes("plain"))
    named = F.zip_with("form", "plain", lambda f, p: F.when(f != p, p))
    found = hashes.select("doc_id", F.size("form").alias("n"), F.posexplode(F.concat("form", named)).alias("at", "window"))
    return found.select("doc_id", (F.col("at") % F.col("n")).alias("at"), "window")


def _token(word: Column) -> Column:
    return F.struct(F.lower(word).alias("low"), _template(word).alias("form"))


def _pairs(k: Column, counts: Callable[[Column, Column], Column]) -> Column:
    """Agreeing words of the item and the document, the item moved by ``k - SHIFT`` words, where ``counts`` holds."""

    def pair(a: Column, i: Column) -> Column:
        b = F.get("own", i + k)
        slot = _is_slot(a["form"]) & (a["form"] == b["form"])
        return F.struct(i.alias("i"), (F.col("at") + k - SHIFT).alias("at"), a["low"].alias("a"), b["low"].alias("b"), slot.alias("slot"))

    return F.filter(F.transform("item", pair), lambda p: F.get(F.get("same", k), p["i"]) & counts(p, k))


def _in_stretch(pair: Column, k: Column) -> Column:
    """Whether the words beside a pair agree too, or the pair is the same word at the place of the hit."""
    beside = lambda step: F.coalesce(F.get(F.get("same", k), pair["i"] + step), F.lit(True))
    return (beside(-1) & beside(1)) | ((k == SHIFT) & (pair["a"] == pair["b"]))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, at, shared, changed): documents that hold an item, and where.

    ``at`` is the place of the item's first word among the document's words
    (negative if the beginning is cut off), ``shared`` the number of agreeing words
    and slots, ``changed`` the number of slots filled otherwise than in the item.
    One row per document and item, the best if it occurs more than once.  Texts or
    items that are null or shorter than a window have no rows, nor do rows without
    an id.  Repeated rows count once.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    items = items.select("item_id", F.col("text").cast("string")).where("item_id is not null").distinct()
    told = lambda form: F.size(F.filter(F.slice(form, F.col("start") + 1, WINDOW), lambda t: ~_is_slot(t)))
    starts = _forms(items, "item_id").select("item_id", "form", "plain", F.explode("starts").alias("start"))
    both = F.array(*[F.when(told(f) >= LEAST_WORDS, _hash(f, F.col("start"))) for f in ("form", "plain")])
    wanted = kept(starts.select("item_id", "start", F.explode(F.array_distinct(both)).alias("window")).where("window is not null"), "items")
    hits = _windows(docs).join(sent_if_small(wanted), "window")
    places = kept(hits.select("doc_id", "item_id", (F.col("at") - F.col("start")).alias("at")).distinct(), "places")

    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    found = with_ids(docs, places.select("doc_id").distinct()).select("doc_id", words.alias("words"))
    around = lambda j: F.get("words", F.col("at") - SHIFT + j)
    laid = places.join(items.select("item_id", words.alias("item")), "item_id").join(found, "doc_id").select(
        "doc_id", "item_id", "at", F.transform("item", _token).alias("item"),
        F.transform(F.sequence(F.lit(0), F.size("item") + 2 * SHIFT - 1), lambda j: _token(around(j))).alias("own"),
    )
    same = lambda a, b: F.coalesce((a["form"] == b["form"]) | (a["low"] == b["low"]), F.lit(False))
    shifts = F.sequence(F.lit(0), F.lit(2 * SHIFT))
    laid = laid.withColumn("same", F.transform(shifts, lambda k: F.transform("item", lambda a, i: same(a, F.get("own", i + k)))))
    parts = kept(
        laid.select("doc_id", "item_id", "at", F.size("item").alias("size"), _pairs(F.lit(SHIFT), lambda pair, k: F.lit(True)).alias("whole"),
                    F.flatten(F.transform(shifts, lambda k: _pairs(k, _in_stretch))).alias("stretches")),
        "parts",
    )

    # Alignments less than an item apart belong to one copy with words put in or left out.
    order = Window.partitionBy("doc_id", "item_id").orderBy("at")
    begins = F.coalesce(F.col("at") - F.lag("at").over(order) >= F.col("size"), F.lit(True)).cast("int")
    copies = parts.withColumn("begins", begins).withColumn("copy", F.sum("begins").over(order))
    joined = copies.select("doc_id", "item_id", "size", "copy", F.explode("stretches").alias("pair")).groupBy("doc_id", "item_id", "size", "copy")
    columns = ("doc_id", "item_id", "size")
    ways = (
        parts.select(*columns, F.lit(2).alias("way"), F.col("whole").alias("pairs"))
        .union(parts.select(*columns, F.lit(1), "stretches"))
        .union(joined.agg(F.collect_set("pair").alias("pairs")).select(*columns, F.lit(0), "pairs"))
    )
    slots = F.array_distinct(F.transform(F.filter("pairs", lambda p: p["slot"]), lambda p: F.struct(p["a"].alias("a"), p["b"].alias("b"))))
    checked = ways.where(F.size("pairs") > 0).select(
        *columns, "way", F.array_min("pairs")["at"].alias("at"), F.size(F.array_distinct("pairs.i")).alias("shared"), slots.alias("slots")
    )
    distinct = lambda side: F.size(F.array_distinct(F.transform("slots", lambda s: s[side])))
    best = F.struct(F.col("shared"), -F.col("changed"), F.col("way"), -F.col("at"))
    return (
        checked.where((distinct("a") == F.size("slots")) & (distinct("b") == F.size("slots")))
        .where(F.col("shared") >= F.least(F.lit(LEAST_SHARED), F.col("size")))
        .withColumn("changed", F.size(F.filter("slots", lambda s: s["a"] != s["b"])))
        .groupBy("doc_id", "item_id").agg(F.max_by(F.struct("at", "shared", "changed"), best).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark, as it is or with other slot values."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
