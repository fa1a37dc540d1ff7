"""URL rules against SQL and plain Python; reply order of quoted conversations."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tabletext.llm.quoted_chats import build_conversations, reply_order
from tabletext.llm.url_rules import URL_VERDICTS_SQL, judge_urls, pages_url_verdicts
from tests.compare import diff, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_url_verdicts_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    sql = URL_VERDICTS_SQL.replace("FROM pages", f"FROM read_parquet('{data_dir}/pages.parquet')")
    assert diff(pages_url_verdicts(spark, data_dir), duckdb_rows(data_dir, sql)) is None


def test_url_rules_nest_and_handle_odd_urls(spark):
    rng = random.Random(1)
    hosts = ["a", "b.a", "c.b.a", "ab", "b.ab", "", "x.c.b.a"]
    paths = ["", "/", "/p", "/p/q", "/pq", "/P"]
    rules = sorted({(rng.choice(hosts[:5]), rng.choice(paths), rng.choice(["allow", "block"])) for _ in range(12)})
    best = {}
    for host, path, verdict in rules:
        best[host, path] = max(verdict, best.get((host, path), ""))
    urls = [f"{s}{h}{p}{e}" for s in ("http://", "x") for h in hosts for p in paths for e in ("", "?p=/p", "#/")]
    rows = [(k, u) for k, u in enumerate([*urls, None, "http://B.A/p?http://c.b.a/", "http://a/" + "p" * 100_000])]
    rows += rows[:2] + [(None, "http://a/p")] * 2

    def judge(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        rest = rest.split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + p), len(h), h + p, v) for (h, p), v in best.items()
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, max(fits)[2], max(fits)[3]) if fits else (host, path, None, "allow")

    table = spark.createDataFrame(rows, "page_id long, url string").withColumnRenamed("x", "key")
    result = judge_urls(table, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert sorted(map(str, map(tuple, result.collect()))) == sorted(str((i, *judge(u))) for i, u in rows)
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r.verdict for r in judge_urls(table, none).collect()} == {"allow"}
    assert judge_urls(table.limit(0), none).collect() == []


def test_replies_follow_what_they_quote(spark):
    # An invented conversation.
    talk = [
        (1, 0, "user", "Where is the station?\nI am late."),
        (1, 1, "assistant", "> where is  the station?\nBehind the park."),
        (1, 2, "user", "> I am late.\nStill late."),
        (1, 3, "assistant", ">> Where is the station?\n> Behind the park.\n\nOr take the bus."),
        (1, 4, None, None), (1, 4, None, None),
        (1, 5, "user", "> said by nobody\nHm."),
        (2, 0, "user", "> Where is the station?"),
        (None, 0, "user", "Alone"), (None, 1, "user", "> alone\nNot alone"),
    ]
    rows = spark.createDataFrame(talk, "conv_id long, turn int, role string, text string")
    got = {(r.conv_id, r.turn): (r.thread, r.depth, r.reply_to, r.text) for r in reply_order(rows).collect()}
    assert got == {
        (1, 0): (0, 0, None, "Where is the station?\nI am late."), (1, 1): (0, 1, 0, "Behind the park."),
        (1, 2): (0, 1, 0, "Still late."), (1, 3): (0, 2, 1, "Or take the bus."), (1, 4): (4, 0, None, ""),
        (1, 5): (5, 0, None, "Hm."), (2, 0): (0, 0, None, ""), (None, 0): (0, 0, None, "Alone"),
        (None, 1): (0, 1, 0, "Not alone")}
    assert reply_order(rows.limit(0)).collect() == []


def test_long_reply_chains(spark):
    talk = [(9, k, "user", f"line {k}" if k == 0 else f"> line {k - 1}\nline {k}") for k in range(70)]
    got = reply_order(spark.createDataFrame(talk, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r.turn, r.depth, r.thread) for r in got) == [(k, k, 0) for k in range(70)]


def test_conversations_keep_branches_together_and_marks_apart(spark):
    rng = random.Random(5)
    # Made-up talks: each message quotes a random earlier one, or none.
    talk, parents = [], {}
    for conv in (1, 2):
        for turn in range(40):
            up = parents[conv, turn] = rng.choice([None, *range(turn)]) if turn else None
            talk.append((conv, turn, "a b|>" if turn == 3 else "user",
                         ("" if up is None else f"> said {up}\n") + f"said {turn}\n<|end|>" + r" <\|x"))

    def walk(conv, turn):
        return [turn] + [t for k in range(40) if parents[conv, k] == turn for t in walk(conv, k)]

    rows = spark.createDataFrame(talk, "conv_id long, turn int, role string, text string").withColumns(
        {name: F.lit("mine") for name in ("thread", "position", "message", "part")})
    want = {(conv, turn): walk(conv, turn) for (conv, turn), up in parents.items() if up is None}
    got = build_conversations(rows).collect()
    assert {(r.conv_id, r.thread): r.turns for r in got} == want and {r.part for r in got} == {0}
    for r in got:
        assert r.text == "\n".join(f"<|{'a_b__' if t == 3 else 'user'}|>\nsaid {t}\n<\\|end|>" + r" <\\|x" + "\n<|end|>"
                                   for t in r.turns)
    parts = build_conversations(rows, most_messages=7).collect()
    joined = {}
    for r in sorted(parts, key=lambda r: r.part):
        assert len(r.turns) <= 7
        joined.setdefault((r.conv_id, r.thread), []).extend(r.turns)
    assert joined == want
    assert build_conversations(rows.limit(0)).collect() == []
