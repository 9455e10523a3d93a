"""User history, daily caps, out-of-fold rates and spellings against plain scans."""

from __future__ import annotations

import hashlib
import unicodedata
from collections import Counter, defaultdict

import pytest

from clickwise import jobs, tables
from clickwise.operators.history import attach_user_history, frequency_cap_report
from clickwise.operators.spellings import NAME_COLUMNS, category_spellings, unify_spellings
from clickwise.schema import CATEGORY_COLUMNS, CORRUPT_COLUMN, IMPRESSION_SCHEMA

# Made-up log: repeated rows, ties within a second, a late click on an earlier impression.
DAY = 86_400
LOG = [("u", "a", 10, True), ("u", "a", 10, True), ("u", "b", 10, False), ("u", "b", 50, True), ("u", "c", DAY + 5, None),
       ("u", "a", 2 * DAY, False), ("v", "d", 20, False), (None, "e", 5, True)]


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return tables.impressions(spark, small_dir).collect()


def log(spark):
    rows = [(*[None] * 14, u) for u, *_ in LOG]
    rows = [(i, *r[1:6], clicked, *r[7:12], at, r[13], u) for r, (u, i, at, clicked) in zip(rows, LOG)]
    return spark.createDataFrame(rows, IMPRESSION_SCHEMA)


def history(landed, impressions):
    own = defaultdict(list)
    for r in impressions:
        if r.user is not None:
            own[r.user].append(r)
    for r in landed:
        past = [x for x in own[r.user] if r.user is not None and r.timestamp is not None and x.timestamp < r.timestamp]
        last = max((x.timestamp for x in past), default=None)
        yield (r.source_file, r.line_no, r.impid, r.user, r.timestamp, len({x.impid for x in past}),
               len({x.impid for x in past if x.label}), last, any(x.label for x in past if x.timestamp == last) if past else None)


def test_history_of_landed_lines(spark, small_dir, raw):
    landed = [r for r in jobs.read_impressions(spark, small_dir).collect() if r[CORRUPT_COLUMN] is None]
    expected = Counter(history(landed, raw))
    assert Counter(map(tuple, jobs.attach_user_history(spark, small_dir).collect())) == expected
    assert any(r[5] > 1 for r in expected)

    moments = [("u", t) for t in (10, 11, 50, 51, DAY, DAY + 5, DAY + 6, 3 * DAY)] * 2 + [("v", 20), ("w", 99), (None, 9), ("u", None)]
    rows = spark.createDataFrame([("f", k, "x", *m) for k, m in enumerate(moments)],
                                 "source_file string, line_no long, impid string, user string, timestamp long")
    got = attach_user_history(rows, log(spark)).collect()
    assert Counter(map(tuple, got)) == Counter(history(rows.collect(), log(spark).collect()))


def capped(impressions):
    exposures = defaultdict(list)
    for r in impressions:
        if r.user is not None:
            exposures[r.user, r.timestamp // DAY, r.impid].append(r)
    days = defaultdict(list)
    for (user, day, impid), own in exposures.items():
        days[user, day].append((min(r.timestamp for r in own), impid, any(r.label for r in own)))
    shown, clicked = Counter(), Counter()
    for own in days.values():
        for n, (_, _, click) in enumerate(sorted(own), 1):
            shown[n] += 1
            clicked[n] += click
    for n in sorted(shown):
        kept = [sum(c[k] for k in range(1, n + 1)) / c.total() if c.total() else None for c in (shown, clicked)]
        yield n, shown[n], clicked[n], clicked[n] / shown[n], *kept


def test_daily_caps(spark, small_dir, raw):
    assert sorted(map(tuple, jobs.frequency_cap_report(spark, small_dir).collect())) == [pytest.approx(r) for r in capped(raw)]
    assert sorted(map(tuple, frequency_cap_report(log(spark)).collect())) == [pytest.approx(r) for r in capped(log(spark).collect())]
    (only,) = frequency_cap_report(log(spark).where("impid = 'd'")).collect()
    assert tuple(only) == (1, 1, 0, 0.0, 1.0, None)


def test_click_rates_leave_out_the_own_fold(spark, small_dir):
    clean = jobs.clean_impressions(spark, small_dir).collect()
    fold = lambda r: int(hashlib.md5(f"1234:{r.impid}".encode()).hexdigest()[:8], 16) * 3 >> 32
    rows, clicks = Counter(), Counter()
    for r in clean:
        for c in ("", *CATEGORY_COLUMNS):
            own = (fold(r), c, r[c] if c else None)
            rows[own] += 1
            clicks[own] += r.label

    def rate(r, c):
        n, k, all_n, all_k = (sum(count[f, name, value] for f in range(3) if f != fold(r))
                              for name, value in ((c, r[c]), ("", None)) for count in (rows, clicks))
        return (k + 20 * all_k / all_n) / (n + 20)

    got = sorted(map(tuple, jobs.out_of_fold_click_rates(spark, small_dir).collect()))
    expected = sorted((r.impid, r.label, fold(r), *[rate(r, c) for c in CATEGORY_COLUMNS]) for r in clean)
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert a[:3] == b[:3] and a[3:] == pytest.approx(b[3:])


def test_spellings_of_category_names(spark, small_dir, raw):
    cities = ["Straße", "STRASSE", "strasse ", "É", "é", "\u3000É", "e", "a b", "a  b", "ß\x1c", None, "É"]
    rows = [tuple(city if f == "city" else None for f in IMPRESSION_SCHEMA.names) for city in cities]
    odd = spark.createDataFrame(rows, IMPRESSION_SCHEMA)
    names = {r.value: (r.name, r.spellings, r.rows) for r in category_spellings(odd).collect()}
    assert names == {"Straße": ("STRASSE", 3, 1), "STRASSE": ("STRASSE", 3, 1), "strasse ": ("STRASSE", 3, 1),
                     "É": ("É", 3, 2), "é": ("É", 3, 1), "\u3000É": ("É", 3, 1), "e": ("e", 1, 1),
                     "a b": ("a b", 1, 1), "a  b": ("a  b", 1, 1), "ß\x1c": ("ß\x1c", 1, 1)}
    unified = [r.city for r in unify_spellings(odd, category_spellings(odd)).collect()]
    assert Counter(unified) == Counter(names[c][0] if c else None for c in cities)

    form = lambda v: unicodedata.normalize("NFD", unicodedata.normalize("NFD", v.strip()).casefold())
    counts = Counter((c, r[c]) for r in raw for c in NAME_COLUMNS if r[c] is not None)
    same = defaultdict(list)
    for (c, v), n in counts.items():
        same[c, form(v)].append((-n, v))
    assert {tuple(r) for r in jobs.unify_category_spellings(spark, small_dir).collect()} == {
        (c, v, min(same[c, form(v)])[1], len(same[c, form(v)]), n) for (c, v), n in counts.items()}
