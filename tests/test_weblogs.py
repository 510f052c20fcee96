from __future__ import annotations


import pytest

from tessera.operators import weblogs as ops
from tessera.plans import weblogs as plans
from tests.oracle import assert_same

ORACLE_CASES = [
    (plans.top_domains, plans.TOP_DOMAINS_SQL, True),
    (plans.top_extensions, plans.TOP_EXTENSIONS_SQL, True),
    (plans.status_by_hour, plans.STATUS_BY_HOUR_SQL, False),
    (plans.top_platforms, plans.TOP_PLATFORMS_SQL, True),
    (plans.bot_share_by_name, plans.BOT_SHARE_BY_NAME_SQL, False),
    (plans.bot_share_by_volume, plans.BOT_SHARE_BY_VOLUME_SQL, False),
    (plans.bot_share_compare, plans.BOT_SHARE_COMPARE_SQL, False),
    (plans.distinct_ips, plans.DISTINCT_IPS_SQL, False),
    (plans.heavy_clients, plans.HEAVY_CLIENTS_SQL, False),
    (plans.geolocate, plans.GEOLOCATE_SQL, False),
    (plans.parse_requests, plans.PARSE_REQUESTS_SQL, False),
    (plans.parse_quarantine, plans.PARSE_QUARANTINE_SQL, False),
    (plans.status_by_utc_hour, plans.STATUS_BY_UTC_HOUR_SQL, False),
    (plans.visits, plans.VISITS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_log_jobs_match_sql(spark, request, job, sql, ordered, which):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), sql, tables, ordered=ordered)


# Hand-written log lines, made up for the test.
LINES = [
    '10.0.0.1 - - [01/Nov/2024:10:15:00 +0100] "GET /a/pic.png?v=2 HTTP/1.1" 200 123 "https://x.b.co.test/p?u=http://inner.example.org/z" "Mozilla/5.0 (X11; Linux x86_64) Chrome/120.0.1 Safari/537.36"',
    '10.0.0.1 - - [01/Nov/2024:10:20:00 +0100] "PUT /steps/x.JPG HTTP/1.1" 201 - "-" "curl/8.0 Googlebot/2.1"',
    '256.1.1.1 - - [02/Nov/2024:23:59:59 -0500] "DELETE /x.tiffs HTTP/2.0" 404 5 "-" "agent (no digits here)"',
    '#Fields: date time s-ip',
    '',
    '10.0.0.2 - - [01/Nov/2024:10:15:00 +0100] "GET /doc.pdf HTTP/1.1" 200 12 "-" "Mozilla/5.0 (Windows NT 10.0; Win64) bingbot"',
    '10.0.0.3 - - [03/Nov/2024:01:02:03 +0000] "GET /truncated',
]


def _log(spark):
    return spark.createDataFrame([(v,) for v in LINES], "value string")


def test_parse_splits_every_line_once(spark):
    parsed, quarantine = ops.log_parse_requests(_log(spark))
    p = parsed.collect()
    q = [r.raw_line for r in quarantine.collect()]
    assert len(p) + len(q) == len(LINES)
    assert sorted(q) == sorted(["#Fields: date time s-ip", "", LINES[-1]])
    put = [r for r in p if r.method == "PUT"][0]
    assert put.bytes is None and put.referrer is None and put.status == 201
    first = [r for r in p if r.path == "/a/pic.png?v=2"][0]
    assert first.ts.isoformat() == "2024-11-01T09:15:00"


def test_domains_count_inner_urls(spark):
    got = {r.domain: r["count"] for r in ops.log_top_domains(_log(spark), exclude="nothing").collect()}
    assert got == {"co.test": 1, "example.org": 1}


def test_extensions_need_dot_and_boundary(spark):
    got = {r.extension: r["count"] for r in ops.log_top_extensions(_log(spark)).collect()}
    assert got == {"png": 1, "pdf": 1}


def test_clients_and_bots(spark):
    ips = {r.ip: r.requests for r in ops.log_distinct_ips(_log(spark)).collect()}
    assert ips == {"10.0.0.1": 2, "10.0.0.2": 1, "10.0.0.3": 1}
    share = ops.log_bot_share_by_name(_log(spark)).first()
    assert (share.bot_lines, share.total_lines) == (1, len(LINES))
    vol = ops.log_bot_share_by_volume(_log(spark), limit=1).first()
    assert (vol.heavy_clients, vol.heavy_lines, vol.total_lines) == (1, 2, len(LINES))
    cmp = ops.log_bot_share_compare(_log(spark), limit=1).first()
    assert (cmp.name_lines, cmp.volume_lines, cmp.both_lines) == (1, 2, 1)


def test_platform_fragments(spark):
    got = {r.platform: r["count"] for r in ops.log_top_platforms(_log(spark)).collect()}
    assert got == {"X11; Linux x86_64": 1, "Windows NT 10.0; Win64": 1}


def test_empty_log_shares_are_null(spark):
    empty = spark.createDataFrame([], "value string")
    row = ops.log_bot_share_by_name(empty).first()
    assert row.total_lines == 0 and row.bot_share_pct is None
    row = ops.log_bot_share_by_volume(empty).first()
    assert row.total_lines == 0 and row.share_pct is None


def test_parse_job_writes_both_outputs(spark, tmp_path):
    log = tmp_path / "log.txt"
    log.write_text("\n".join(LINES) + "\n", encoding="utf-8")
    out = str(tmp_path / "out")
    parsed = plans.parse_requests_job(spark, str(log), out)
    assert parsed.count() == 4
    assert plans.quarantined_lines(spark, out).count() == 3


def test_volume_share_anywhere_counts_every_quad(spark):
    row = ops.log_bot_share_by_volume(_log(spark), limit=1, anywhere=True).first()
    # 10.0.0.1 leads two lines; no other quad appears more than once.
    assert (row.heavy_clients, row.heavy_lines, row.total_lines) == (1, 2, len(LINES))
    many = spark.createDataFrame([("1.2.3.4 x 1.2.3.4 y 1.2.3.4",)] * 2, "value string")
    row = ops.log_bot_share_by_volume(many, limit=1, anywhere=True).first()
    assert (row.heavy_lines, row.total_lines, row.share_pct) == (6, 2, 300.0)


def test_status_by_hour_takes_any_method_and_skips_malformed(spark):
    # Made-up lines: an unusual method, a binary request, and two broken lines.
    lines = spark.createDataFrame(
        [
            ('1.1.1.1 - - [05/Nov/2024:07:01:02 +0100] "PROPFIND / HTTP/1.1" 207 1 "-" "a"',),
            ('1.1.1.1 - - [05/Dec/2024:07:59:59 -0500] "\\x16\\x03" 400 1 "-" "-"',),
            ('1.1.1.1 - - [xx/Nov/2024:07:01:02 +0100] "GET / HTTP/1.1" 200 1 "-" "a"',),
            ('1.1.1.1 - - [05/Nov/2024:07:01:02 +0100] "GET / HTTP/1.1',),
        ],
        "value string",
    )
    got = sorted(tuple(r) for r in ops.log_status_by_hour(lines).collect())
    assert got == [(5, 7, 207, 1), (5, 7, 400, 1)]


def test_patterns_on_hand_written_lines(spark):
    def lines(*values):
        return spark.createDataFrame([(v,) for v in values], "value string")

    urls = lines("http://https://a.example.org/p", 'see https://b.c.test:80 and "http://one" ')
    assert {(r.domain, r["count"]) for r in ops.log_top_domains(urls).collect()} == {
        ("https", 1), ("example.org", 1), ("c.test", 1), ("one", 1)}
    agents = lines("(5)", "(X11; v10; en) (none) (/a (b 7) 8)", ") 4 (")
    assert {r.platform for r in ops.log_top_platforms(agents).collect()} == {"5", "X11; v10", "a (b 7"}
    clients = lines("10.0.0.255 - x", "10.0.0.256 - x", "10.0.0.01 - x", "10.0.0.1", "1.2.3.4.5 -", " 1.2.3.4 -", None)
    assert [r.ip for r in ops.log_distinct_ips(clients).collect()] == ["10.0.0.255"]
    head = '1.2.3.4 - - [14/Nov/2024:10:00:00 +0100] "GET /p HTTP/1.1" 200 5'
    entries = lines(f'{head} "r" "a"', f'{head} "r" "a" "b"', f'{head} "r" "say \\"hi\\""', f'{head} "r" "a"b"')
    parsed, quarantine = ops.log_parse_requests(entries)
    assert sorted(r.user_agent for r in parsed.collect()) == ["a", 'say \\"hi\\"']
    assert quarantine.count() == 2


def test_visits_end_after_more_than_half_an_hour(spark):
    # Requests made up for the test: (client, time, path, bytes).
    requests = [
        ("1.1.1.1", "23:50:00", "/b", "5"), ("1.1.1.1", "23:20:00", "/z", "-"), ("1.1.1.1", "23:20:00", "/a", "7"),
        ("1.1.1.1", "23:50:00", "/c", "1"), ("1.1.1.1", "22:49:59", "/x", "2"), ("2.2.2.2", "23:20:00", "/y", "-"),
    ]
    lines = spark.createDataFrame(
        [(f'{ip} - - [14/Nov/2024:{at} +0000] "GET {path} HTTP/1.1" 200 {size} "-" "a"',) for ip, at, path, size in requests],
        "value string",
    )
    got = sorted(
        (r.client_ip, f"{r.visit_start:%H:%M:%S}", f"{r.visit_end:%H:%M:%S}", r.requests, r.bytes, r.entry_path, r.exit_path)
        for r in ops.log_visits(lines).collect()
    )
    assert got == [
        ("1.1.1.1", "22:49:59", "22:49:59", 1, 2, "/x", "/x"),
        ("1.1.1.1", "23:20:00", "23:50:00", 4, 13, "/a", "/b"),
        ("2.2.2.2", "23:20:00", "23:20:00", 1, 0, "/y", "/y"),
    ]


def test_odd_lines_never_end_the_job(spark):
    """Made-up lines: very many escapes, and a carriage return behind the entry."""
    entry = '10.0.0.1 - - [01/Nov/2024:10:15:00 +0100] "GET / HTTP/1.1" 200 1 "-" "{}"'
    escapes = entry.format('\\"' * 200_000)
    lines = [escapes, entry.format("a") + "\r", entry.format("a"), escapes[:-1]]
    parsed, quarantine = ops.log_parse_requests(spark.createDataFrame([(v,) for v in lines], "value string"))
    assert sorted(len(r.user_agent) for r in parsed.collect()) == [1, 400_000]
    assert {r.raw_line for r in quarantine.collect()} == {lines[1], lines[3]}


def test_addresses_with_leading_zeros_are_not_clients(spark):
    lines = spark.createDataFrame([("010.1.1.1 - -",), ("10.1.1.1 - -",)], "value string")
    assert [r.ip for r in ops.log_distinct_ips(lines).collect()] == ["10.1.1.1"]


def test_platforms_need_a_closing_bracket(spark):
    lines = spark.createDataFrame([("a (X11; 64) (open 7",), ("(no end 5",), (None,)], "value string")
    assert [r.platform for r in ops.log_top_platforms(lines).collect()] == ["X11; 64"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_retention_matches_sql_and_counts_each_client_once(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(plans.retention(spark, tables), plans.RETENTION_SQL, tables)
    first = plans.retention(spark, tables).where("days_later = 0")
    clients = plans.parse_requests(spark, tables).select("client_ip").distinct().count()
    assert first.agg({"clients": "sum"}).first()[0] == clients and first.where("share_pct <> 100").count() == 0
