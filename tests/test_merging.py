"""Merging lines into a table of impressions: one whole row per id, whatever the order."""

import pytest

from clickwise.plans import merging
from clickwise.plans.merging import latest_versions, merge_lines, merged_impressions
from clickwise.schema import IMPRESSION_COLUMNS, LINE_SCHEMA
from clickwise.session import read_if_there, written
from clickwise.sources.lines import PROVENANCE
from clickwise.models.folders import folder_in_use
from tests.helpers import impressions, multiset


def lines(spark, *texts):
    return spark.createDataFrame([("a", i, None, t) for i, t in enumerate(texts)], LINE_SCHEMA)


def short(df):
    return sorted(map(tuple, df.select("impid", "label", "timestamp", "os").collect()), key=repr)


def test_the_latest_row_is_taken_whole(spark):
    rows = [dict(impid="a", timestamp=5, os="x"), dict(impid="a", timestamp=None, label=True, os="y"), dict(impid="a", timestamp=5, label=False),
            dict(impid="A", timestamp=-1, label=True), dict(impid="A", label=True, os="z"), dict(impid="", os="q"), dict(impid="", label=False, os="r")]
    assert short(latest_versions(impressions(spark, rows))) == sorted(
        [("a", False, 5, None), ("A", True, -1, None), ("", False, None, "r")], key=repr)


def test_order_and_repeats_of_merges_change_nothing(spark, tmp_path):
    # Lines made up for the test: two deliveries, one malformed, one without an id.
    first = lines(spark, '{"impid": "a", "timestamp": 7, "os": "new"}', "<html>", '{"os": "nobody"}')
    second = lines(spark, '{"impid": "a", "timestamp": 6, "os": "old"}', '{"impid": "b", "timestamp": 1}')
    start = impressions(spark, [dict(impid="b", timestamp=1, label=True), dict(impid="c")])
    tables = []
    for i, order in enumerate([(first, second), (second, first), (first, second, first, second)]):
        table = str(tmp_path / f"t{i}")
        for part in order:
            merge_lines(part, table, start)
        tables.append(multiset(merged_impressions(spark, table).collect()))
    assert tables[0] == tables[1] == tables[2] and len(tables[0]) == 3
    assert short(merged_impressions(spark, table)) == [("a", None, 7, "new"), ("b", True, 1, None), ("c", None, None, None)]


def test_only_lines_to_set_aside_are_copied(spark, tmp_path, monkeypatch):
    # Lines made up for the test: good ones, some without an id, and malformed ones, of which one begins like an impression.
    texts = ['{"impid": "a", "os": "x"}', '{"os": "y"}', '{"impid": null, "os": "z"}', '{"impid": "b"} {}', "", None, "[1]", '{"impid": ""}', '{"impid": [1]}']
    copies = []
    monkeypatch.setattr(merging, "written", lambda df, name: copies.append(written(df, name)) or copies[-1])
    table, raw = str(tmp_path / "t"), lines(spark, *texts)
    assert sorted(r.impid for r in merge_lines(raw, table).collect()) == ["", "a"]
    assert sorted(r.line_no for copy in copies for r in copy.collect()) == [1, 2, 3, 4, 5, 6, 8]
    folder = folder_in_use(spark, table)
    refused, nobody = (read_if_there(spark, f"{folder}/{name}.parquet") for name in ("quarantine", "without_impid"))
    assert refused.columns == raw.columns and sorted((r.line_no, r.line) for r in refused.collect()) == [(i, texts[i]) for i in (3, 4, 5, 6)]
    assert nobody.columns == [*PROVENANCE, *IMPRESSION_COLUMNS] and sorted((r.line_no, r.os) for r in nobody.collect()) == [(1, "y"), (2, "z"), (8, None)]


def test_a_merge_that_stops_leaves_the_old_table(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "t")
    merge_lines(lines(spark, '{"impid": "a"}', "{", '{"os": "x"}'), table)
    folder = folder_in_use(spark, table)
    assert [r.line for r in read_if_there(spark, folder + "/quarantine.parquet").collect()] == ["{"]
    assert [r.os for r in read_if_there(spark, folder + "/without_impid.parquet").collect()] == ["x"]
    with monkeypatch.context() as m:
        m.setattr("clickwise.plans.merging.put_in_use", lambda *a: 1 / 0)  # a stop before the end
        with pytest.raises(ZeroDivisionError):
            merge_lines(lines(spark, '{"impid": "b"}'), table)
    assert [r.impid for r in merged_impressions(spark, table).collect()] == ["a"]
