import datetime as dt

from mergelens.llm import url_lists

ENTRIES = [("bad.example", "spam", "add", 10), ("bad.example", "spam", "remove", 20), ("Bad.example.", "spam", "add", 30),
           ("bad.example", "spam", "add", 31), ("a.bad.example", "ads", "add", 15), ("tie.example", "x", "add", 5),
           ("tie.example", "x", "remove", 5), (None, "x", "add", 1), ("off.example", "x", "remove", 1),
           ("late.example", None, "add", None), ("null.example", None, "add", 2)]
URLS = ["http://bad.example/", "https://u:p@www.A.bad.example.:80/x", "http://notbad.example", "ftp://tie.example?q",
        "bad.example", None, "", "http://off.example", "http://null.example#x", "http://late.example"]


def day(n):
    return None if n is None else dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def plain(host, at):
    best = None
    for domain, category in {((e[0] or "").lower().rstrip("."), e[1]) for e in ENTRIES if e[0]}:
        if at is None or host is None or not f".{host}".endswith(f".{domain}"):
            continue
        dated = [(e[3], e[2] == "add") for e in ENTRIES if e[0] and e[3] is not None and e[3] <= at
                 and (e[0].lower().rstrip("."), e[1]) == (domain, category)]
        if dated and max(dated)[1]:
            best = max(best or "", domain, key=len)
    return best


def test_each_capture_meets_the_entries_of_its_time(spark):
    hosts = ["bad.example", "www.a.bad.example", "notbad.example", "tie.example", None, None, None, "off.example",
             "null.example", "late.example"]
    rows = [(u, day(n), h, n, "old") for u, h in zip(URLS, hosts) for n in (0, 5, 10, 15, 19, 20, 30, 40, None)]
    captures = spark.createDataFrame(rows + rows[:3], "url string, fetched_at timestamp, host string, n int, Category string")
    entries = spark.createDataFrame([(*e[:3], day(e[3])) for e in ENTRIES],
                                    "domain string, category string, action string, listed_at timestamp")
    got = url_lists.judge_captures(captures, entries).collect()
    assert len(got) == len(rows) + 3
    for r in got:
        assert r.blocked_domain == plain(r.host, r.n), r
        assert r.allowed == (r.blocked_domain is None)
    since = {r.listed_since for r in got if r.url == URLS[0] and r.n == 40}
    assert since == {day(30)}
    assert url_lists.judge_captures(captures.limit(0), entries).collect() == []
    assert all(r.allowed for r in url_lists.judge_captures(captures, entries.limit(0)).collect())
