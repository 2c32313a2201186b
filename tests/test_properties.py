"""Property tests: verdict resolution, gap bridging and suppression against
small sequential models, on generated tables with few distinct payloads."""

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from helpers import assert_same_rows

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
# Made-up payloads: a few distinct byte strings, so repeats and cache hits are common.
POOL = [bytes([i]) * 3 for i in range(1, 6)]


def odd_first_byte(payload: bytes) -> bool:
    return payload[0] % 2 == 1


frames_st = st.dictionaries(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 430)), st.sampled_from(POOL), min_size=1, max_size=60)
cache_st = st.dictionaries(st.sampled_from(POOL), st.booleans(), max_size=3)


box_st = st.tuples(st.integers(0, 60), st.integers(0, 60), st.integers(-5, 40), st.integers(-5, 40),
                   st.sampled_from([0.1, 0.3, 0.5, 0.5, 0.9]))


@SETTINGS
@given(boxes=st.lists(st.tuples(st.integers(1, 3), box_st), min_size=1, max_size=30),
       threshold=st.sampled_from([0.0, 0.3, 0.5]))
def test_suppression_matches_greedy_pass(spark, boxes, threshold):
    from framesift.operators.ranking import suppress_overlaps
    rows = [(img, det, float(s), float(x), float(y), float(x + w), float(y + h))
            for det, (img, (x, y, w, h, s)) in enumerate(boxes)]
    df = spark.createDataFrame(rows, "image_id long, det_id int, score float, x1 double, y1 double, x2 double, "
                                     "y2 double")
    got = suppress_overlaps(df, threshold).select("image_id", "x1", "y1", "x2", "y2").collect()
    per = {}
    for img, det, s, x1, y1, x2, y2 in rows:
        per.setdefault(img, []).append((s, det, (x1, y1, x2, y2)))
    expected = [(img, *c) for img, bs in per.items() for c in brute.greedy_keep(bs, threshold)]
    assert_same_rows(got, expected)


@SETTINGS
@given(a=st.lists(st.tuples(st.integers(1, 2), box_st), min_size=1, max_size=15),
       b=st.lists(st.tuples(st.integers(1, 2), box_st), min_size=1, max_size=15))
def test_two_table_spatial_joins_match_brute_force(spark, a, b):
    from framesift.operators.spatial import containment_join, overlap_join

    def table(items, offset):
        return [(img, offset + k, float(x), float(y), float(x + w), float(y + h))
                for k, (img, (x, y, w, h, _)) in enumerate(items)]
    ra, rb = table(a, 0), table(b, 100)
    schema = "image_id long, det_id int, x1 double, y1 double, x2 double, y2 double"
    da, db = spark.createDataFrame(ra, schema), spark.createDataFrame(rb, schema)
    pairs = overlap_join(da, 0.2, other=db).select("image_id", "det_a", "det_b").collect()
    want = [(p[0], p[1], q[1]) for p in ra for q in rb if p[0] == q[0]
            and (v := brute._iou(p[2:], q[2:])) is not None and v > 0.2]
    assert_same_rows(pairs, want)
    inside = lambda p, q: p[2] >= q[2] and p[3] >= q[3] and p[4] <= q[4] and p[5] <= q[5]
    want_in = {(p[0], p[1], q[1]) for p in ra for q in rb if p[0] == q[0] and inside(p, q)}
    assert_same_rows(containment_join(da, outer=db).collect(), list(want_in))
    semi = {(r.image_id, r.det_id) for r in containment_join(da, outer=db, how="semi").collect()}
    anti = {(r.image_id, r.det_id) for r in containment_join(da, outer=db, how="anti").collect()}
    assert semi == {(i, d) for i, d, _ in want_in}
    assert anti == {(p[0], p[1]) for p in ra} - semi
