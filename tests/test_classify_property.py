"""The CASE-expression classifier against a brute-force lookup on random rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hromada.operators.classify import Rule, RuleBook, classify_lines


def brute_label(rules, code):
    """First rule (ascending break_end, then rule_id) whose range (previous end, end] holds code."""
    if code is None or code <= 0:
        return None
    prev = 0
    for r in sorted(rules, key=lambda r: (r.break_end, r.rule_id)):
        if prev < code <= r.break_end:
            return r.name_type
        prev = max(prev, r.break_end)
    return None


rule_sets = st.lists(
    st.tuples(st.integers(1, 500), st.sampled_from(["a", "b", "c", "a, with comma"])),
    min_size=1, max_size=12,
)
codes = st.lists(st.one_of(st.none(), st.integers(-5, 520)), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rule_sets, codes)
def test_classifier_matches_brute_force(spark, raw_rules, raw_codes):
    rules = [Rule(i + 1, 1, "EXP", label, end) for i, (end, label) in enumerate(raw_rules)]
    book = RuleBook(rules)
    df = spark.createDataFrame([(i, "EXP", c) for i, c in enumerate(raw_codes)], "i int, side string, code int")
    got = {r.i: r.label_l1 for r in classify_lines(df, book, (1,)).collect()}
    assert got == {i: brute_label(rules, c) for i, c in enumerate(raw_codes)}
