"""The bucketed similarity join against a brute-force nested loop, and its edge cases."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snaplink.operators.linkage import classify_links, mark_known_flagged, similarity_join


def _frames(spark, left, right):
    lschema = "id bigint, stored_value double"
    return spark.createDataFrame(list(enumerate(left)), lschema), spark.createDataFrame(list(enumerate(right)), lschema)


def _brute(left, right, t):
    out = set()
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            if a is None or b is None or not math.isfinite(a) or not math.isfinite(b):
                continue
            if 1.0 - abs(b - a) > t:
                out.add((i, j))
    return out


values = st.one_of(
    st.floats(min_value=-3, max_value=3, allow_nan=False),
    st.sampled_from([0.0, 0.001, -0.0002, 0.0002, 0.0005, float("nan"), float("inf"), None, 1e300]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(values, min_size=0, max_size=12), st.lists(values, min_size=0, max_size=12),
       st.sampled_from([0.999, 0.99, 0.9, 0.0, -2.5, 1.0]))
def test_bucketed_join_equals_nested_loop(spark, left, right, t):
    lf, rf = _frames(spark, left, right)
    got = {(r["id"], r["match_id"]) for r in similarity_join(lf, rf, t).collect()}
    assert got == _brute(left, right, t)


@pytest.mark.parametrize(
    "a,b,t,match",
    [
        (0.01, 0.01, 0.999, True),
        (0.0, 0.0005, 0.999, True),
        (0.0, 0.001, 0.999, False),  # the score equals the threshold
        (-0.0002, 0.0002, 0.999, True),  # crosses a bucket boundary
        (0.5, 0.5, 1.0, False),  # strict comparison
        (0.0, 3.0, -2.5, True),  # the score is not clamped
        (1e300, 1e300, 0.999, True),  # the bucket must not overflow
        (float("nan"), 0.5, 0.999, False),
        (float("inf"), float("inf"), 0.999, False),
    ],
)
def test_edge_cases(spark, a, b, t, match):
    lf, rf = _frames(spark, [a], [b])
    assert (similarity_join(lf, rf, t).count() == 1) == match


# The five outcome cases of the original program: every node holds 0.01, so each visit has at most
# one match, and the flagged set is supplied separately from the match's own flag.
CASES = [
    ((1, False), [(1, False)], [2], "not_flagged"),
    ((1, True), [(1, True)], [1], "confirmed"),
    ((1, True), [(1, True)], [2], "unconfirmed"),
    ((1, True), [], [2], "no_match"),
]


@pytest.mark.parametrize("visited,matches,flagged,want", CASES)
def test_outcome_cases(spark, visited, matches, flagged, want):
    from snaplink.operators.linkage import match_index, pick_matches

    v = spark.createDataFrame([(visited[0], 0.01, visited[1])], "id bigint, stored_value double, valuable_data boolean")
    base = spark.createDataFrame([(i, 0.01, f) for i, f in matches] or [], "id bigint, stored_value double, valuable_data boolean")
    flagged_set = spark.createDataFrame([(i, 0.01) for i in flagged], "id bigint, stored_value double")
    pairs = similarity_join(v, base, 0.999)
    picked = pick_matches(v.select("id", "valuable_data"), match_index(pairs), 42, step_col=None)
    out = classify_links(mark_known_flagged(picked, flagged_set)).collect()
    assert [r["outcome"] for r in out] == [want]


def test_no_rows_from_empty_tables(spark):
    empty = spark.createDataFrame([], "id bigint, stored_value double")
    assert similarity_join(empty, empty, 0.999).count() == 0
