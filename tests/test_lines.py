"""Raw-line parsing against Python's own strict JSON parser."""

import json
import re

from pyspark.sql import functions as F

from clickwise.schema import LINE_SCHEMA
from clickwise.sources.lines import is_json_object, parse_lines, quarantine_lines
from clickwise.sources.tables import read_lines


def _reference(line):
    """Expected typed fields of one line, or None when it is not one JSON object."""
    try:
        o = json.loads(line)
    except ValueError:
        return None
    if not isinstance(o, dict):
        return None

    def num(x):
        return isinstance(x, (int, float)) and not isinstance(x, bool)

    ts = o.get("timestamp")
    if isinstance(ts, int) and not isinstance(ts, bool):
        ts = ts if -2**63 <= ts < 2**63 else None
    elif isinstance(ts, str) and re.fullmatch(r"-?[0-9]+", ts) and -2**63 <= int(ts) < 2**63:
        ts = int(ts)
    else:
        ts = None
    b = o.get("bidfloor")
    if num(b):
        b = float(b)
    elif isinstance(b, str) and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", b):
        b = float(b)
    else:
        b = None
    lab = o.get("label")
    if not isinstance(lab, bool):
        lab = (lab.lower() == "true") if isinstance(lab, str) and lab.lower() in ("true", "false") else None
    size = o.get("size")
    if not (isinstance(size, list) and all(e is None or (isinstance(e, int) and not isinstance(e, bool)) for e in size)):
        size = None
    i = o.get("interests")
    if isinstance(i, list) and all(isinstance(e, str) for e in i):
        i = ",".join(i)
    elif not isinstance(i, str):
        i = None
    out = {"timestamp": ts, "bidfloor": b, "label": lab, "size": size, "interests": i}
    for k in ["impid", "os", "appOrSite", "exchange", "media", "type", "publisher", "network", "city", "user"]:
        x = o.get(k)
        out[k] = x if isinstance(x, str) else (str(x) if isinstance(x, int) and not isinstance(x, bool) else None)
    return out


def test_odd_lines_match_python_parser(spark, data_dir):
    lines = read_lines(spark, data_dir + "/odd")
    raw = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    parsed = {(r.file_name, r.line_no): r for r in parse_lines(lines).collect()}
    quarantined = {(r.file_name, r.line_no) for r in quarantine_lines(lines).collect()}
    expected = {k: _reference(v) for k, v in raw.items()}
    assert set(parsed) == {k for k, v in expected.items() if v is not None}
    assert quarantined == {k for k, v in expected.items() if v is None}
    for k, row in parsed.items():
        for f, v in expected[k].items():
            assert row[f] == v, (k, f, raw[k])


def test_strict_object_check(spark):
    # Made-up delivery dirt: trailing comma, truncation, arrays, HTML, bare null.
    cases = {
        '{"a":1}': True, ' {"a":1}  ': True, '{"a":1},': False, '{"a":1}}': False, '{"a":1} {"b":2}': False,
        '[{"a":1}]': False, "null": False, "": False, "<html><body>502</body></html>": False,
        '{"impid":"x","os":"Andr': False, '{"x":"}"}': True,
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.ok for r in df.select("line", is_json_object("line").alias("ok")).collect()}
    assert got == cases


def test_every_line_lands_once(spark, data_dir):
    lines = read_lines(spark, data_dir + "/sf0.001")
    assert parse_lines(lines).count() + quarantine_lines(lines).count() == lines.count()
    assert parse_lines(lines).where(F.col("file_name").isNull()).count() == 0


def test_inferred_schema_keeps_fields_and_malformed_lines(spark, data_dir):
    from clickwise.plans.lines import infer_line_schema

    folder = data_dir + "/odd"
    df = infer_line_schema(spark, folder)
    fields = set(df.columns)
    assert {"impid", "timestamp", "bidfloor", "os", "size", "label"} <= fields
    assert "_corrupt_record" in fields
    lines = read_lines(spark, folder)
    # The JSON reader skips lines that are empty or white space only.
    assert df.count() == lines.where(F.trim("line") != "").count()


def test_numbers_keep_their_digits_and_repeated_keys_their_last_value(spark):
    # Made-up lines.
    digits = "1234567890" * 4 + "12"
    texts = {
        "2.0": "2.0", "1.50": "1.5", "0.1234567890123456789": "0.12345678901234568", digits: digits, '"1.50"': "1.50", "true": None,
        '"true"': "true", "[1]": None, '"[1]"': "[1]", '{"a": 1}': None, '"{x"': "{x", "null": None, "-7": "-7",
    }
    lines = [f'{{"city": {value}}}' for value in texts] + ['{"city": "a", "os": "b", "city": "c"}']
    rows = parse_lines(spark.createDataFrame([("f", i, None, t) for i, t in enumerate(lines)], LINE_SCHEMA)).orderBy("line_no").collect()
    assert [r.city for r in rows] == [*texts.values(), "c"] and rows[-1].os == "b"


def test_json_files_keep_malformed_lines_apart(spark, tmp_path):
    from clickwise.sources.tables import malformed_lines, read_impressions

    # Made-up deliveries, some of them damaged on purpose.
    (tmp_path / "x.jsonl").write_text('{"impid": "a", "timestamp": "17", "interests": ["x", "y"]}\n<html>\n{"impid": "b"\nnull\n')
    rows = read_impressions(spark, str(tmp_path / "x.jsonl")).collect()
    assert [(r.impid, r.timestamp, r.interests) for r in rows] == [("a", 17, "x,y")]
    assert sorted(r.line for r in malformed_lines(spark, str(tmp_path / "x.jsonl")).collect()) == ["<html>", "null", '{"impid": "b"']


def test_each_line_is_parsed_once(spark, capsys):
    # Made-up lines: what follows an object is seen with and without braces inside it.
    good = ['{"os":"a"}', ' {"os":"a"} \t', '{"os":"}"}', '{"os":{"a":1}}', '{"os":null}']
    bad = ['{"os":"a"}}', '{"os":"a"}{"os":"b"}', '{"os":"a"} x', '{"os":"a"', "}", "", "{'os':'a'}", '["}"]']
    rows = [("f", i, None, line) for i, line in enumerate(good + bad)]
    parsed = parse_lines(spark.createDataFrame(rows, "file_name string, line_no long, arrived_at timestamp, line string"))
    assert sorted(r.line_no for r in parsed.collect()) == list(range(len(good)))
    parsed.explain()
    assert capsys.readouterr().out.count("from_json(") == 1
