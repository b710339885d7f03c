"""Parse raw JSON Lines from the collectors into typed impressions.

Each line is parsed once, JVM-side, with a fixed schema.  A line is accepted only
when its text, ignoring surrounding white space, is exactly one JSON object;
everything else (empty lines, ``null``, HTML error pages, truncated objects,
trailing commas, arrays) goes to quarantine with its provenance.  Of a key that is
repeated in an object the last value counts.

Coercions, field by field (names match exactly, case included):

* ``timestamp``: a JSON integer, or a string of digits with optional leading
  minus, as bigint; anything else null;
* ``bidfloor``: a JSON number, or a string holding a decimal number, as double;
* ``label``: JSON true/false, or the strings 'true'/'false' in any case;
* ``size``: an array of integers (null elements kept);
* ``interests``: a string as it is, or an array of strings joined with ',';
* every other field: a string as it is (escapes decoded), an integer as its
  digits, another number as its double value's text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.schema import IMPRESSION_COLUMNS

_SENTINEL = "\u0001end-of-line"
_DIGITS = r"^-?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_ARRAYS = ("size", "interests")
_PARSED = ", ".join(f"`{n}` {'variant' if n in _ARRAYS else 'string'}" for n in IMPRESSION_COLUMNS) + ", `_malformed` string"
_STRICT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

PROVENANCE = ["file_name", "line_no", "arrived_at"]


def _complete(c: Column) -> Column:
    """The text holds one JSON value and nothing after it.

    The JSON parser stops after the first value, so the line is read as the
    first element of an array whose second element is a sentinel: any text
    after the value breaks the array before the sentinel is reached.
    """
    wrapped = F.concat(F.lit("["), c, F.lit(',"' + _SENTINEL + '"]'))
    return F.get_json_object(wrapped, "$[1]") == F.lit(_SENTINEL)


def parsed_object(line: Column) -> Column:
    """The line's fields as text, arrays as VARIANT, and ``_malformed`` if it does not start with a JSON object."""
    return F.from_json(line, _PARSED, _STRICT)


def _is_object(line: Column, parsed: Column) -> Column:
    """The line starts with an object and ends with it.

    If the line's first closing brace is its last character, nothing can follow the
    object; only other lines are parsed again to find out.
    """
    ends = F.octet_length(F.substring_index(line, "}", 1)) == F.octet_length(line) - 1
    return F.coalesce(parsed["_malformed"].isNull() & (ends | _complete(line)), F.lit(False))


def is_json_object(line: str | Column = "line") -> Column:
    """True when the text is exactly one complete JSON object (white space around allowed)."""
    c = F.col(line) if isinstance(line, str) else line
    return _is_object(c, parsed_object(c))


def _in_doubt(value: Column) -> Column:
    """Whether a string and another JSON value can both give this text."""
    return value.isNotNull() & (value.startswith("[") | value.startswith("{") | value.isin("true", "false"))


def _is_string(line: Column, name: str) -> Column:
    """Whether a field holds a JSON string; this parses the line again, so it is asked only in doubt."""
    return F.get_json_object(F.concat(F.lit("["), line, F.lit("]")), f"$[*].{name}").startswith('"')


def field_columns(parsed: Column, line: Column) -> dict[str, Column]:
    """The 15 typed impression fields of a line, from its parsed object."""
    out: dict[str, Column] = {}
    for name in IMPRESSION_COLUMNS:
        value = parsed[name]
        if name == "timestamp":
            out[name] = F.when(value.rlike(_DIGITS), value.try_cast("bigint"))
        elif name == "bidfloor":
            out[name] = F.when(value.rlike(_DECIMAL), value.try_cast("double"))
        elif name == "label":
            # Most values need no change of case, which takes long.
            out[name] = F.when(value == "true", True).when(value == "false", False).when(
                F.lower(value) == "true", True).when(F.lower(value) == "false", False)
        elif name == "size":
            kind = F.schema_of_variant(value)
            out[name] = F.when(kind.isin("ARRAY<BIGINT>", "ARRAY<VOID>"), F.try_variant_get(value, "$", "array<bigint>"))
        elif name == "interests":
            kind = F.schema_of_variant(value)
            strings = F.try_variant_get(value, "$", "array<string>")
            out[name] = F.when(kind == "STRING", F.try_variant_get(value, "$", "string")).when(
                kind.isin("ARRAY<STRING>", "ARRAY<VOID>") & F.forall(strings, lambda s: s.isNotNull()), F.array_join(strings, ","))
        else:
            out[name] = F.when(~_in_doubt(value) | _is_string(line, name), value)
    return out


def parse_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed impressions with provenance (file_name, line_no, arrived_at)."""
    # As a generated column the object is parsed once; a plain one would be parsed again in the filter.
    parsed = lines.select(*PROVENANCE, "line", F.explode(F.array(parsed_object(F.col("line")))).alias("_parsed"))
    fields = field_columns(F.col("_parsed"), F.col("line"))
    return parsed.where(_is_object(F.col("line"), F.col("_parsed"))).select(
        *PROVENANCE, *[fields[n].alias(n) for n in IMPRESSION_COLUMNS]
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not exactly one JSON object, unchanged, with provenance."""
    return lines.where(~is_json_object("line")).select(*PROVENANCE, "line")


def lines_without_impid(lines: DataFrame) -> DataFrame:
    """Lines that give no impression with an impid, malformed ones included, unchanged, with provenance."""
    parsed = lines.select(*PROVENANCE, "line", F.explode(F.array(parsed_object(F.col("line")))).alias("_parsed"))
    impid = field_columns(F.col("_parsed"), F.col("line"))["impid"]
    return parsed.where(impid.isNull() | ~_is_object(F.col("line"), F.col("_parsed"))).select(*PROVENANCE, "line")


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed, quarantined): every input line lands in exactly one of the two."""
    return parse_lines(lines), quarantine_lines(lines)


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of JSON Lines files with their file; files tell no line numbers or arrival times."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("long").alias("line_no"),
        F.lit(None).cast("timestamp").alias("arrived_at"), F.col("value").alias("line"))
