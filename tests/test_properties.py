"""Property tests: the built-in expressions against plain Python on generated inputs, odd ones included."""

from __future__ import annotations

import csv
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from procurelens.functions import cells as C
from procurelens.functions import text as T

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))

cell_text = st.text(alphabet=st.sampled_from(list('ab ,"Ñ\t1.')), max_size=8)


def to_csv_line(cells):
    out = []
    for c in cells:
        if any(ch in c for ch in ',"') or c == "":
            out.append('"' + c.replace('"', '""') + '"' if c else "")
        else:
            out.append(c)
    return ",".join(out)


@SETTINGS
@given(st.lists(st.lists(cell_text, min_size=1, max_size=6), min_size=2, max_size=20))
def test_csv_fields_match_python(spark, records):
    lines = [x for x in (to_csv_line(r) for r in records) if x.strip(" ") != ""]  # blank lines are not records
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", C.csv_fields("line").alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == next(csv.reader([line])), line


number_text = st.one_of(
    st.decimals(allow_nan=False, allow_infinity=False, places=3, min_value=-10 ** 14, max_value=10 ** 14).map(str),
    st.text(alphabet=st.sampled_from(list("0123456789.,e- +")), max_size=10),
    st.sampled_from(["nan", "inf", "", "abc", "S/ 10", "1d", "1_000"]))


def py_clean(cell):
    t = cell.replace(",", "").replace(" ", "")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    try:
        d = Decimal(t).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < 10 ** 13 else None


@SETTINGS
@given(st.lists(number_text, min_size=1, max_size=30))
def test_clean_numeric_matches_decimal(spark, cells):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = {r.i: r.v for r in df.select("i", C.clean_numeric("c").alias("v")).collect()}
    for i, c in enumerate(cells):
        assert got[i] == py_clean(c), c


line_text = st.text(alphabet=st.sampled_from(list("aB É\t\n\r\x0c\x1c  x.")), max_size=15)


@SETTINGS
@given(st.lists(line_text, min_size=1, max_size=20))
def test_tokenizers_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: (list(r.freq), list(r.cnt)) for r in df.select(
        "i", F.transform(T.tokenize_spaces("v"), T.lowercase).alias("freq"), T.tokenize_whitespace("v").alias("cnt")
    ).collect()}
    for i, v in enumerate(values):
        freq = [w.lower() for w in v.split(" ") if w.strip() != ""]
        cnt = [w for w in re.split(r"[ \t\n\r\f]+", v) if w != ""]
        assert got[i] == (freq, cnt), repr(v)


amounts = st.lists(st.one_of(st.none(), st.integers(-10 ** 9, 10 ** 11).map(lambda c: c / 100),
                             st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)), min_size=1, max_size=60)


@SETTINGS
@given(amounts)
def test_exact_sum_does_not_depend_on_partitioning(spark, values):
    from procurelens.functions.money import exact_sum
    df = spark.createDataFrame([(i % 3, v) for i, v in enumerate(values)], "k int, v double")
    one = {r.k: r.s for r in df.coalesce(1).groupBy("k").agg(exact_sum("v").alias("s")).collect()}
    many = {r.k: r.s for r in df.repartition(7).groupBy("k").agg(exact_sum("v").alias("s")).collect()}
    assert one == many
    for k, s in one.items():
        group = [Decimal(repr(v)) for i, v in enumerate(values) if i % 3 == k and v is not None]
        if not group:
            assert s is None
        elif all(d == d.quantize(Decimal("0.01")) for d in group):
            assert s == float(sum(group))
