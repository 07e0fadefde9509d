"""Period parsing against a plain Python reading of the rule on random text."""

import re
from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hromada.functions.periods import parse_period

VALID = re.compile(r"(0?[1-9]|1[0-2])\.([0-9]{4})")


def reference(text):
    if text is None:
        return None
    m = VALID.fullmatch(text.strip(" \t\n\r\x0b\x0c 　"))
    if not m or int(m.group(2)) == 0:
        return None
    return date(int(m.group(2)), int(m.group(1)), 1)


pieces = st.sampled_from(["0", "1", "2", "5", "9", "12", "13", "00", "2023", "2O23", ".", " ", "\t",
                          " ", "-", "+", "a", "05", "2024", "1999"])
texts = st.one_of(st.none(), st.lists(pieces, min_size=0, max_size=5).map("".join))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=80))
def test_parse_period_matches_reference(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, p string")
    got = {r.i: r.d for r in df.select("i", parse_period(F.col("p")).alias("d")).collect()}
    assert got == {i: reference(v) for i, v in enumerate(values)}
