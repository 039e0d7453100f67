from pyspark.sql import functions as F

from tapline.functions.coordinates import coordinate_state, parse_coordinate
from tapline.functions.json_text import is_blank, is_json_object, is_single_json_value
from tapline.functions.text import blank_to_null, collapse_spaces, digits_only


def test_json_line_shapes(spark):
    cases = {
        '{"id":"a"}': (True, True),
        '  {"id":"b"}  ': (True, True),
        '{"id":"a"},': (False, False),
        '{"id":"a"} x': (False, False),
        '{"id":"a","name":': (False, False),
        '"message"': (True, False),
        "123": (True, False),
        "{'id':'a'}": (False, False),
        """{"id": 'a'}""": (False, False),
        """['a']""": (False, False),
        """{"id":"a, 'b'","name":"O'Brien: \\", 'x'"}""": (True, True),
        '{"id":"' + "a'\\u00e9" * 20_000 + """, 'b'"}""": (True, True),
        "[": (False, False),
        "]": (False, False),
        "[]": (True, False),
        '{"a":1}{"b":2}': (False, False),
        '{"a":1},{"b":2}': (False, False),
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {
        r.t: (r.one, r.obj)
        for r in df.select("t", is_single_json_value(F.col("t")).alias("one"), is_json_object(F.col("t")).alias("obj"))
        .collect()
    }
    assert got == cases


def test_blank_lines(spark):
    df = spark.createDataFrame([("",), ("   ",), ("\t \t",), (" x ",), (None,)], "t string")
    got = [r.b for r in df.select(is_blank(F.col("t")).alias("b")).collect()]
    assert got == [True, True, True, False, True]


def test_coordinate_parsing(spark):
    cases = {
        "46.5": 46.5,
        " 46.5 ": 46.5,
        "1.425e1": 14.25,
        "95": 95.0,
        "-121.31": -121.31,
        "+3": 3.0,
        "n/a": None,
        "": None,
        "unknown": None,
        "45.5,": None,
        "1.5d": None,
        "NaN": None,
        "1_000": None,
        ".5": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.v for r in df.select("t", parse_coordinate(F.col("t")).alias("v")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_coordinate_states(spark):
    df = spark.createDataFrame([(None,), ("x",), ("90",), ("-90.0001",), ("12.5",), ("1e999",)], "t string")
    got = [r.s for r in df.select(coordinate_state(F.col("t"), 90.0).alias("s")).collect()]
    assert got == ["missing", "unparseable", "valid", "out_of_range", "valid", "out_of_range"]


def test_text_helpers(spark):
    df = spark.createDataFrame([("  Oak  St ", " (541) 555-0100 ")], "a string, p string")
    row = df.select(
        blank_to_null(F.col("a")).alias("b"), collapse_spaces(F.col("a")).alias("c"), digits_only(F.col("p")).alias("d")
    ).first()
    assert row.b == "Oak  St"
    assert row.c == " oak st "
    assert row.d == "5415550100"
    assert df.select(blank_to_null(F.lit("   ")).alias("x")).first().x is None


def test_only_whole_single_values_count_as_json(spark):
    texts = ['{"id":"a"}', ' {"id":"a"} ', '[1,2]', '{"id":"a"}]', '{"id":"a"}]garbage', '[{"id":"a"}]]', '{"id":"a"},', '{"id":', None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: r.single for r in frame.select("i", is_single_json_value(F.col("text")).alias("single")).collect()}
    assert [got[i] for i in range(len(texts))] == [True, True, True] + [False] * 6
