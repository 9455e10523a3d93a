"""Reports on interest codes and on the click model's convergence."""

from __future__ import annotations

from collections import defaultdict

import pytest

from clickwise import jobs
from clickwise.functions.taxonomy import vocabulary


def test_interest_codes_beside_their_flags(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/impressions.parquet").select("interests", "label").collect()
    codes, sent = vocabulary("legacy"), defaultdict(list)
    for r in rows:
        for token in {t.strip() for t in (r.interests or "").split(",")} - {""}:
            sent[token].append(bool(r.label))
    got = {r.code: r for r in jobs.ctr_by_interest_code(spark, small_dir).collect()}
    assert set(got) == set(sent)
    for code, clicks in sent.items():
        r = got[code]
        assert (r.rows, r.clicks, r.ctr) == (len(clicks), sum(clicks), pytest.approx(sum(clicks) / len(clicks)))
        assert r.slots == [i for i, c in enumerate(codes) if c in code]
        flagged = [bool(x.label) for x in rows if code in (x.interests or "")] if code in codes else None
        assert (r.flag_rows, r.flag_clicks) == ((None, None) if flagged is None else (len(flagged), sum(flagged)))


def test_click_model_converges(spark, small_dir):
    rows = jobs.logistic_convergence(spark, small_dir).orderBy("iteration").collect()
    assert [r.iteration for r in rows] == list(range(len(rows)))
    assert all(b.objective <= a.objective * (1 + 1e-9) for a, b in zip(rows, rows[1:]))
    assert rows[-1].gradient_norm <= 1e-3 and all(r.gradient_norm is None for r in rows[:-1])
