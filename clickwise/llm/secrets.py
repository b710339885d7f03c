"""Find credentials in texts, and weak parts of them that only count together.

Some strings are credentials by themselves: assignments to a password-like name,
access identifiers, long hexadecimal strings.  Others, such as a bare 40-character
key or a host, are usually harmless.  They are reported only when the parts that
complete them occur in the same scope: a key near an access identifier, and an
endpoint near both an access identifier and a secret.

Everything is one row-wise expression over built-in functions, so texts are read
once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.corpus import table

# Code points between parts that still belong together.
SCOPE = 400

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}"
KEY = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"(?i:https?://|wss?://|[a-z]{2,9}sql://)?(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,12}(?::[0-9]{2,5}|/[A-Za-z0-9_./-]+)"

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "key", "endpoint")
_SPAN = "array<struct<start:int,kind:int,end:int>>"
# Matches added to a list at a time: adding each by itself would copy the list for every match.
BLOCK = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(pattern: str, kind: int, needs: Column | None = None, value: int = 0, least: int = 1) -> Column:
    """Spans of the leftmost non-overlapping matches whose group ``value`` has ``least`` characters.

    A text cut at its matches gives the lengths between them, and with the
    matches' own lengths their places.
    """
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(
        F.transform(F.split("text", pattern, -1), F.length).alias("gap"),
        F.transform(found, F.length).alias("size"),
        F.transform(F.regexp_extract_all("text", F.lit(pattern), F.lit(value)), F.length).alias("value"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(done: Column, part: Column) -> Column:
        at = done["at"] + part["gap"]
        end = at + F.coalesce(part["size"], F.lit(0))
        span = F.struct(at.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(
            end.alias("at"), F.when(part["value"] >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans")
        )

    def add_block(done: Column, block: Column) -> Column:
        own = F.aggregate(block, F.struct(done["at"].alias("at"), F.array().cast(_SPAN).alias("spans")), add)
        return _with(own, lambda b: F.struct(b["at"].alias("at"), F.concat(done["spans"], b["spans"]).alias("spans")))

    blocks = _with(parts, lambda p: F.transform(F.sequence(F.lit(1), F.size(p), F.lit(BLOCK)), lambda i: F.slice(p, i, BLOCK)))
    there = F.col("text").rlike(pattern)
    return F.when(there if needs is None else needs & there, F.aggregate(blocks, start, add_block, lambda done: done["spans"])).otherwise(
        F.array().cast(_SPAN)
    )


def _near(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] - span["end"] <= SCOPE) & (span["start"] - o["end"] <= SCOPE))


def _apart(span: Column, others: Column) -> Column:
    return ~F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``base`` and ``linked``: spans (start, kind, end) in code points, the end exclusive.

    ``kind`` counts in ``KINDS``.  ``base`` has the credentials found alone, ``linked``
    the weak parts that others complete; both are in order of start and kind.  A
    null or empty text has none.  Rows are judged one by one, so repeated rows and
    ids change nothing; columns named base or linked are replaced.
    """
    docs = docs.drop("base", "linked").withColumn("text", F.col("text").cast("string"))
    alone = docs.select("*", _matches(ASSIGN, 0, value=2, least=8).alias("_assign"), _matches(ACCESS, 1, least=16).alias("_access"),
                        _matches(HEX, 2).alias("_hex"))
    weak = alone.select("*", F.array_sort(F.concat("_assign", "_access", "_hex")).alias("base"),
                        _matches(KEY, 3, F.size("_access") > 0).alias("_key"), _matches(ENDPOINT, 4, F.size("_access") > 0).alias("_endpoint"))
    keys = weak.withColumn("_key", F.filter("_key", lambda s: _near(s, F.col("_access")) & _apart(s, F.col("base"))))
    secrets = F.concat("_assign", "_hex", "_key")
    ends = keys.withColumn(
        "_endpoint",
        F.filter("_endpoint", lambda s: _near(s, F.col("_access")) & _near(s, secrets) & _apart(s, F.concat("base", "_key"))),
    )
    return ends.select(*docs.columns, "base", F.array_sort(F.concat("_key", "_endpoint")).alias("linked"))


def redacted(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every span found in a text replaced by ``mark``."""
    found = find_secrets(docs)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def hide(done: Column, span: Column) -> Column:
        before = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] >= done["at"], F.struct(span["end"].alias("at"), F.concat(done["text"], before, F.lit(mark)).alias("text"))).otherwise(
            F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["text"].alias("text"))
        )

    spans = F.array_sort(F.concat("base", "linked"))
    rest = lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text")))
    text = F.when(F.size(spans) > 0, F.aggregate(spans, start, hide, rest)).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*docs.columns)


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many credentials of each kind, where they are, and a digest of the places."""
    found = find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{BASE_KINDS[kind]}")
    return found.select(
        "doc_id", count(0), count(1), count(2), F.sha2(written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("base", "linked"))).alias("spans"),
    )
