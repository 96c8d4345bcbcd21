"""Approximate jobs against exact answers computed by DuckDB."""

import math

import pytest

from quarry.plans import load_sql
from quarry.plans.ratings import jobs as ratings
from quarry.plans.weblogs import jobs as weblogs
from tests.oracle import duckdb_rows


def valid_sql(body: str) -> str:
    base = load_sql("quarry.plans.weblogs", "access_log_ingest")
    return base.rsplit("SELECT * FROM valid", 1)[0] + body


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_distinct_ips_within_five_percent(spark, data, request):
    d = request.getfixturevalue(data)
    _, exact = duckdb_rows(d, valid_sql("""SELECT CAST(try_strptime(date_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS day,
        count(DISTINCT ip) FROM valid WHERE regexp_full_match(date_time,
        '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') GROUP BY 1 HAVING day IS NOT NULL"""))
    got = {r.day: r.est_distinct_ips for r in weblogs.approx_distinct_ips_per_day(spark, d).collect()}
    assert set(got) == {day for day, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n


def test_distinct_raters_within_five_percent(spark, sf001):
    _, exact = duckdb_rows(sf001, "SELECT item_id, count(DISTINCT user_id) FROM user_ratings GROUP BY 1")
    got = {r.item_id: r.est_raters for r in ratings.approx_distinct_raters_per_item(spark, sf001).collect()}
    assert len(got) == len(exact)
    for item, n in exact:
        assert abs(got[item] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf001):
    _, rows = duckdb_rows(sf001, valid_sql("SELECT response_code, list(bytes ORDER BY bytes) FROM valid GROUP BY 1"))
    got = {r.response_code: (r.p50, r.p95, r.p99)
           for r in weblogs.approx_bytes_quantiles(spark, sf001).collect()}
    for code, values in rows:
        n = len(values)
        for q, v in zip((0.5, 0.95, 0.99), got[code]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (code, q, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_heavy_hitters_bounds(spark, sf001):
    _, rows = duckdb_rows(sf001, valid_sql("SELECT url, count(*) FROM valid GROUP BY url"))
    n = sum(c for _, c in rows)
    got = {r.url: r.est_hits for r in weblogs.heavy_hitter_urls(spark, sf001).collect()}
    hits = dict(rows)
    for url, c in rows:
        if c > 0.01 * n:
            assert url in got
        if c < 0.009 * n:
            assert url not in got
    for url, est in got.items():
        assert abs(est - hits[url]) <= 0.001 * n
