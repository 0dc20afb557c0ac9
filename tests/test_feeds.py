"""Feed parsing against independent Python parsers of the same lines."""

import csv
import datetime as dt
import io
import json
import re

import pytest
from brewlake.sources import delimited as D

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")


def instant(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def as_int(value, bits, allow_text=False):
    if isinstance(value, bool):
        return None
    if isinstance(value, str) and allow_text and re.fullmatch(r"\s*[+-]?\d+\s*", value):
        value = int(value.strip())
    if not isinstance(value, int):
        return None
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value)


def parsed(lines):
    for line_id, line in lines:
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if isinstance(obj, dict):
            yield line_id, obj


def feed(spark, data_dir, name):
    rows = spark.read.parquet(f"{data_dir}/json_lines.parquet").where(f"feed = '{name}'").collect()
    return [(r.lineId, r.line) for r in rows]


def parse_product(line):
    fields = next(csv.reader(io.StringIO(line), skipinitialspace=True))
    name = fields[0] if fields else None
    roast = fields[1].strip() if len(fields) > 1 else ""
    try:
        value = float(roast) if roast else None
    except ValueError:
        value = None
    return name if name != "" else None, value


def test_roasts_that_are_no_numbers_are_null(spark):
    # Made-up delivery lines for the test.
    texts = ["7d", "7f", "nan", "Infinity", "0x1p3", " 7.50 ", "7", ".5", "-1e1", ""]
    lines = spark.createDataFrame([("a.txt", i, f"x, {t}") for i, t in enumerate(texts)], "fileName string, lineNo int, line string")
    got = {r.lineNo: r.roast for r in D.parse_product_lines(lines, header=False).collect()}
    assert got == {0: None, 1: None, 2: None, 3: None, 4: None, 5: 7.5, 6: 7.0, 7: 0.5, 8: -10.0, 9: None}
