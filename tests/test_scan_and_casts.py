"""Scanning lines and casting text to contract types."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import rows
from tributary.contract import PLAYS
from tributary.functions.casts import to_int, to_long, to_timestamp
from tributary.sources.drops import is_json_object, parse_lines


def _lines(spark, texts):
    return spark.createDataFrame(
        [("f.json", i + 1, dt.date(2026, 3, 1), t) for i, t in enumerate(texts)],
        "file_name string, line_no int, drop_date date, line string",
    )


def test_scan_keeps_text_and_flags_corrupt_lines(spark):
    texts = [
        '{"play_id":"1","ms_played":180000,"device_id":{"id":"9"},"user_id":"\\u00e9","extra":1}',
        '{"play_id":"2","ms_played":null}',
        '{"play_id":"3",}',  # trailing comma
        '{"play_id":"4"',  # truncated
        '[{"play_id":"5"}]',  # not an object
        '{"play_id":"6"} tail',  # text after the object
        "   ",  # blank: not a row
        "",
    ]
    out = {r["line_no"]: r for r in parse_lines(_lines(spark, texts), PLAYS).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6]
    assert out[1]["ms_played"] == "180000"
    assert out[1]["device_id"] == '{"id":"9"}'
    assert out[1]["user_id"] == "é"
    assert out[1]["_corrupt_record"] is None
    assert out[2]["ms_played"] is None and out[2]["_corrupt_record"] is None
    for n in (3, 4, 5, 6):
        assert out[n]["play_id"] is None
        assert out[n]["_corrupt_record"] == texts[n - 1]


def test_json_object_check(spark):
    df = spark.createDataFrame([('{"a":1}',), ('{"a":1',), ("[1]",), ('{"a":1,}',)], "line string")
    got = [r[0] for r in df.select(is_json_object(F.col("line"))).collect()]
    assert got == [True, False, False, False]


def test_integer_text(spark):
    vals = [" 12 ", "+5", "007", "-0", "1.0", "1e3", "", "NaN", "4294967296", "-7", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(to_int(F.col("v"))).collect()]
    assert got == [12, 5, 7, 0, None, None, None, None, None, -7, None]
    big = spark.createDataFrame([("4294967296",), ("123.0",)], "v string")
    assert [r[0] for r in big.select(to_long(F.col("v"))).collect()] == [4294967296, None]


def test_timestamp_text(spark):
    vals = [
        "2026-03-01T10:00:00",
        "2026-03-01 10:00:00.250",
        "2026-03-01T10:00:00Z",
        "2026-03-01T10:00:00+02:00",
        "2026-03-01",
        "12:00:00",
        "T12:00",
        "03/01/2026 10:00",
        "not-a-time",
        "0000-00-00 00:00:00",
    ]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(to_timestamp(F.col("v"))).collect()]
    assert got[:5] == [
        dt.datetime(2026, 3, 1, 10, 0),
        dt.datetime(2026, 3, 1, 10, 0, 0, 250000),
        dt.datetime(2026, 3, 1, 10, 0),
        dt.datetime(2026, 3, 1, 8, 0),
        dt.datetime(2026, 3, 1, 0, 0),
    ]
    assert got[5:] == [None] * 5


def test_scan_has_one_row_per_non_blank_line(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/play_lines.parquet")
    scanned = parse_lines(lines, PLAYS)
    blank = lines.where(F.col("line").rlike(r"^\s*$")).count()
    assert scanned.count() == lines.count() - blank
    assert rows(scanned.select("file_name", "line_no")) == rows(
        lines.where(~F.col("line").rlike(r"^\s*$")).select("file_name", "line_no")
    )


def test_only_one_whole_json_object_is_accepted(spark):
    # Damaged lines made up for the test.
    bad = ['{"play_id":"1"}{"play_id":"2"}', '{"play_id":"1"} junk}', "{'play_id':'1'}", '{"play_id":NaN}',
           '{"play_id":"1"},{"play_id":"2"}', '{"play_id":"1"}] [', "null", '"text"', '{"play_id":"1"},']
    good = ['{"play_id":"1"}', ' {"play_id":"1"} ', '{"play_id":"1","other":{"a":[1,"]"]}}']
    df = spark.createDataFrame([(i, x) for i, x in enumerate(bad + good)], "line_no int, line string")
    out = {r.line_no: r for r in parse_lines(df, PLAYS, keep=["line_no"]).collect()}
    for i, x in enumerate(bad):
        assert (out[i].play_id, out[i]._corrupt_record) == (None, x)
    for i in range(len(bad), len(bad + good)):
        assert (out[i].play_id, out[i]._corrupt_record) == ("1", None)
    flags = [r[0] for r in df.orderBy("line_no").select(is_json_object(F.col("line"))).collect()]
    assert flags == [False] * len(bad) + [True] * len(good)


def test_numbers_keep_their_text(spark):
    line = '{"play_id":1.10,"user_id":183.4e3,"content_id":-0,"ms_played":"1.10","device_id":true}'
    row = parse_lines(spark.createDataFrame([(line,)], "line string"), PLAYS, keep=[]).first()
    assert (row.play_id, row.user_id, row.content_id, row.ms_played, row.device_id) == ("1.10", "183.4e3", "-0", "1.10", "true")


def test_unusual_numbers_keep_their_text_at_the_top_level_only(spark):
    lines = {
        '{"x":{"ms_played":1.50},"ms_played":1.5}': ("1.5", None),
        '{"ms_played":1e400,"device_id":-1E400}': ("1e400", "-1E400"),
        '{"ms_played" : -0 , "device_id":{"a":1.5,"b":[2,"3.50"]}}': ("-0", '{"a":1.5,"b":[2,"3.50"]}'),
        r'{"a\\":"\":1.5","ms_played":"a \": -1.50 b","device_id":7.0}': ('a ": -1.50 b', "7.0"),
        '{"ms_played":0.0,"device_id":"{1.0}"} x5': (None, None),
        '{"z":1.0,"ms_played":null,"device_id":[1.0]}': (None, "[1.0]"),
    }
    many = '{"z":["' + '\\"5' * 200000 + '"' + ',"a"' * 200000 + '],"ms_played":1.50}'
    lines[many] = ("1.50", None)
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.line: (r.ms_played, r.device_id) for r in parse_lines(df, PLAYS, keep=["line"]).collect()}
    assert got == lines


def test_timestamps_outside_the_form_are_invalid(spark):
    bad = ["12026-03-01", "-2026-01-01", "2026-03-01 10", "\x0112:00", "12:00", "T12:00", "2026-03-01T"]
    df = spark.createDataFrame([(v,) for v in bad], "v string")
    assert [r[0] for r in df.select(to_timestamp(F.col("v"))).collect()] == [None] * len(bad)
