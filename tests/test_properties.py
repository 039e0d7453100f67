"""Seeded random lines through the typed scan and coordinate parsing, against strict Python parsing."""

import datetime as dt
import json
import random
import re

from pyspark.sql import functions as F

from tapline.functions.coordinates import parse_coordinate
from tapline.sources.bronze import json_scan
from tapline.spec import BREWERIES

FIELDS = BREWERIES.fields
UNDECLARED = ["rating", "tags", "social", "Name", "opening_year"]
WORDS = ["Oak", "Kärnten", "Ñulsel", "São", "  padded ", "", "x\"q", "back\\slash", "tab\there", "Øst"]


def random_text(rng):
    return " ".join(rng.choice(WORDS) for _ in range(rng.randint(0, 3)))


def random_number_text(rng):
    whole = str(rng.randint(0, 180)) if rng.random() < 0.9 else "0"
    text = ("-" if rng.random() < 0.4 else "") + whole
    if rng.random() < 0.7:
        text += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 8)))
    if rng.random() < 0.15:
        text += rng.choice(["e", "E"]) + rng.choice(["", "+", "-"]) + str(rng.randint(0, 3))
    return text


def random_record(rng):
    """(line text, expected declared values or None when the line is not one object)."""
    parts, expected = [], {}
    for key in rng.sample(list(FIELDS), rng.randint(0, len(FIELDS))):
        roll = rng.random()
        if key in ("latitude", "longitude") and roll < 0.4:
            number = random_number_text(rng)
            parts.append(f'"{key}":{number}')
            expected[key] = number
        elif roll < 0.15:
            parts.append(f'"{key}":null')
            expected[key] = None
        else:
            value = random_text(rng)
            encoded = json.dumps(value, ensure_ascii=rng.random() < 0.3)
            parts.append(f'"{key}":{encoded}')
            expected[key] = value
    for key in rng.sample(UNDECLARED, rng.randint(0, 2)):
        parts.append(f'"{key}":' + json.dumps(rng.choice([4.5, [1, "a"], {"x": 1}, None, "v"])))
    rng.shuffle(parts)
    sep = rng.choice([",", ", ", " ,\n "])
    line = (rng.choice(["", " ", "\t"]) + "{" + sep.join(parts) + "}" + rng.choice(["", " ", "  "]))
    shape = rng.random()
    if shape < 0.05:
        return line.rstrip() + ",", None
    if shape < 0.10:
        return line[: max(1, len(line) // 2)], None
    if shape < 0.13:
        return "[" + line + "]", None
    if shape < 0.15:
        return json.dumps(random_text(rng)), None
    return line, {k: expected.get(k) for k in FIELDS}


def test_typed_scan_matches_strict_parsing(spark):
    rng = random.Random(20260108)
    cases = [random_record(rng) for _ in range(400)]
    day, at = dt.date(2026, 1, 8), dt.datetime(2026, 1, 8, 3, 0)
    rows = [(day, "s", 1, i + 1, line, at) for i, (line, _) in enumerate(cases)]
    schema = "run_date date, feed string, fetch_id bigint, line_no bigint, record string, landed_at timestamp_ntz"
    got = {r.line_no: r for r in json_scan(spark.createDataFrame(rows, schema)).collect()}
    for i, (line, expected) in enumerate(cases):
        row = got[i + 1]
        if expected is None:
            assert all(row[c] is None for c in FIELDS), line
        else:
            assert {c: row[c] for c in FIELDS} == expected, line


def test_coordinate_parsing_matches_python(spark):
    rng = random.Random(7)
    texts = []
    for _ in range(300):
        text = random_number_text(rng)
        roll = rng.random()
        if roll < 0.2:
            text = rng.choice([" ", "\t", "  "]) + text + rng.choice(["", " ", "\n"])
        elif roll < 0.3:
            text = text + rng.choice([",", "x", "d", "%"])
        elif roll < 0.35:
            text = rng.choice(["n/a", "", "unknown", "NaN", "+", "-", ".5", "1_000", "1.", "Infinity"])
        texts.append(text)
    numeral = re.compile(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0b\f\r]*")
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.v for r in df.select("t", parse_coordinate(F.col("t")).alias("v")).collect()}
    for text in texts:
        match = numeral.fullmatch(text)
        assert got[text] == (float(match.group(1)) if match else None), repr(text)
