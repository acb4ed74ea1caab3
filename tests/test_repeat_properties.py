"""Random request logs: every path of the lifetime fold equals a brute-force fold."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadwatch.operators import repeats

TTL_MS = 300_000

# Made-up request logs: up to three keys, times on a coarse grid so that equal times,
# exact lifetime boundaries and long quiet gaps all occur.
requests = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(min_value=0, max_value=40).map(lambda t: t * 50_000)),
    min_size=1, max_size=40)


def brute_force(rows):
    out, by_key = {}, {}
    for seq, (key, ts) in enumerate(rows):
        by_key.setdefault(key, []).append((ts, seq))
    for items in by_key.values():
        open_ = None
        for ts, seq in sorted(items):
            if open_ is None or ts >= open_ + TTL_MS:
                open_, out[seq] = ts, False
            else:
                out[seq] = True
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=requests)
def test_fold_equals_brute_force(spark, rows):
    df = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(rows)], "clave string, ts_ms long, seq long")
    got = {r.seq: r.repeat for r in repeats.flag_repeats(df, ttl_ms=TTL_MS).collect()}
    assert got == brute_force(rows)
