"""Edge cases of the column functions, on small rows built in the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.functions import casts, cleaning
from tidewater.functions import json as J
from tidewater.functions.properties import PropertyIndex, decode


def one(spark, expr, text=None):
    df = spark.createDataFrame([(text,)], "s string")
    return df.select(expr(F.col("s")).alias("v")).first()["v"]


def values(spark, expr, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    return [r["v"] for r in df.select("i", expr(F.col("s")).alias("v")).orderBy("i").collect()]


def test_json_text_shapes(spark):
    doc = '{"a": null, "b": "null", "c": false, "d": [], "e": {"x": 1}, "f": 12345678.90}'
    got = [one(spark, lambda s, k=k: J.json_text(J.parse(s), k), doc) for k in "abcdef"]
    assert got == [None, "null", "false", "[]", '{"x":1}', "12345678.9"]
    assert one(spark, lambda s: J.json_text(J.parse(s), "missing"), doc) is None


def test_json_array_guard(spark):
    texts = ['{"a": [1, 2]}', '{"a": {"x": 1}}', '{"a": "[]"}', "{}"]
    got = values(spark, lambda s: F.size(J.json_array(J.parse(s), "a")), texts)
    assert got == [2, 0, 0, 0]


def test_pluck_or_empty_and_or_null(spark):
    texts = ['{"a": [{"k": "x"}, {"j": 1}]}', '{"a": []}', "{}", '{"a": "no"}']
    empty = values(spark, lambda s: J.pluck_or_empty(J.parse(s), "a", "k"), texts)
    null = values(spark, lambda s: J.pluck_or_null(J.parse(s), "a", "k"), texts)
    assert empty == [["x", None], [], [], []]
    assert null == [["x", None], None, None, None]


def test_python_style_repair(spark):
    texts = ["[{'ID': '1'}]", "None", '{"a": "it\'s"}', ""]
    got = values(spark, lambda s: F.to_json(J.repair_python_json(s)), texts)
    assert got == ['[{"ID":"1"}]', None, '{"a":"it\'s"}', None]


def test_python_style_repair_fails_on_garbage(spark):
    # Deliberately malformed text, made up for the test.
    with pytest.raises(Exception):
        one(spark, lambda s: F.to_json(J.repair_python_json(s)), "{'a': [}")


def test_scrub_and_placeholders(spark):
    scrub = cleaning.scrub("false", "#N/A", "[]")
    assert values(spark, scrub, ["false", "#N/A", "falsehood", "Acme falsetto", "[]", None]) == [
        None, None, "hood", "Acme tto", None, None,
    ]
    assert values(spark, cleaning.EMPTY_OR_LIST, ["", "[]", "x"]) == [None, None, "x"]


def test_stage_suffix(spark):
    assert values(spark, cleaning.stage_suffix, ["C1:WON", "WON", "C1:", "a:b:c"]) == ["WON", "WON", "C1:", "b"]


def test_bracket_trim(spark):
    assert values(spark, cleaning.bracket_trim, ["[2024-10-31T11:37:50-03:00]", "x"]) == [
        "2024-10-31T11:37:50-03:00", "x",
    ]


def test_full_name_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("Ana", None), ("Ana", "Lima")], "a string, b string")
    got = [r[0] for r in df.select(cleaning.full_name(F.col("a"), F.col("b"))).collect()]
    assert got == [None, "Ana Lima"]


def test_strict_integer_cast(spark):
    for bad in ["1.5", ""]:
        with pytest.raises(Exception):
            one(spark, lambda s: casts.to_type(s, "int"), bad)
    assert one(spark, lambda s: casts.round_to_int(F.try_variant_get(J.parse(s), "$.n", "decimal(38,9)")), '{"n": 2.5}') == 3


def test_boolean_spellings(spark):
    assert values(spark, lambda s: casts.to_type(s, "boolean"), ["Y", "N", "t", "f", "true", "1"]) == [
        True, False, True, False, True, True,
    ]


def test_offsets_and_wall_clock(spark):
    text = "2024-05-01T10:00:00+03:00"
    assert one(spark, lambda s: s.cast("timestamp_ntz"), text) == dt.datetime(2024, 5, 1, 10, 0)
    assert one(spark, lambda s: s.cast("timestamp"), text) == dt.datetime(2024, 5, 1, 7, 0)


def test_database_array_text(spark):
    texts = ['{a,"b,c",NULL,"NULL",""}', "{}", None, '{"x\\"y",z}', "{null}"]
    assert values(spark, casts.text_array, texts) == [
        ["a", "b,c", None, "NULL", ""], [], None, ['x"y', "z"], [None],
    ]
    assert values(spark, casts.int_array, ["{3,1}", "{}"]) == [[3, 1], []]


def test_database_array_text_rejects_nesting(spark):
    with pytest.raises(Exception):
        one(spark, casts.text_array, "{{1,2},{3,4}}")


def test_numeric_zero_is_not_the_string_zero(spark):
    texts = ['{"ID": 0}', '{"ID": "0"}', '{"ID": 0.0}', '{"ID": 10}']
    got = values(spark, lambda s: J.is_numeric_zero(F.try_variant_get(J.parse(s), "$.ID", "variant")), texts)
    assert got == [True, False, True, False]


PAGE = """{"properties": {
  "Estimate (h)": {"id": "es%3Ft", "type": "number", "number": 2.5},
  "Owner": {"id": "ow%3An", "type": "people", "people": [{"id": "u1"}, {"id": "u2"}]},
  "Name": {"id": "title", "type": "title", "title": [{"text": {"content": "First"}}, {"text": {"content": "x"}}]}
}}"""


def test_property_lookup_by_inner_id(spark):
    def get(pid, kind):
        return lambda s: decode(PropertyIndex.of(J.parse(s)), pid, kind)

    assert one(spark, get("es%3Ft", "number"), PAGE) == 3
    assert one(spark, get("ow%3An", "people"), PAGE) == ["u1", "u2"]
    assert one(spark, get("title", "title"), PAGE) == "First"
    assert one(spark, get("absent", "people"), PAGE) == []
    assert one(spark, get("absent", "select"), PAGE) is None


RANGE_PAGE = """{"properties": {
  "Window": {"id": "fw", "type": "formula", "formula": {"type": "date", "date": {"start": "2025-01-01", "end": null}}},
  "Labels": {"id": "rl", "type": "rollup", "rollup": {"type": "array", "array": [{"formula": {"string": "a"}}, {"formula": {}}]}},
  "Check": {"id": "vf", "type": "verification", "verification": {"state": "verified", "verified_by": null,
            "date": {"start": "2025-01-01T00:00:00.000+03:00", "end": "2025-02-01T00:00:00.000Z"}}}
}}"""


def test_range_rollup_and_verification_kinds(spark):
    def get(pid, kind):
        return lambda s: decode(PropertyIndex.of(J.parse(s)), pid, kind)

    assert one(spark, get("fw", "formula_date"), RANGE_PAGE) == [dt.datetime(2025, 1, 1), None]
    assert one(spark, get("rl", "rollup_strings"), RANGE_PAGE) == ["a", None]
    assert one(spark, get("vf", "verification_state"), RANGE_PAGE) == "verified"
    assert one(spark, get("vf", "verification_start"), RANGE_PAGE) == dt.datetime(2024, 12, 31, 21, 0)
    assert one(spark, get("vf", "verification_end"), RANGE_PAGE) == dt.datetime(2025, 2, 1, 0, 0)
    assert one(spark, get("vf", "verification_by"), RANGE_PAGE) is None


def test_text_behind_a_document_fails(spark):
    for broken in ('{"a":1} x', "{'a': 1}]", '{"a":1}{"b":2}'):
        for read in (J.reparse, lambda s: F.to_json(J.repair_python_json(s)), lambda s: F.to_json(J.whole(s))):
            with pytest.raises(Exception, match="not one JSON document"):
                one(spark, read, broken)
    assert [one(spark, J.reparse, text) for text in (" {\"a\": null} ", "null", "[]")] == ['{"a":null}', "null", "[]"]
