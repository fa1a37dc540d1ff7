"""Exact duplicates, near duplicates and repeated lines against plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tabletext.llm.components import connected_components
from tabletext.llm.exact_dedup import EXACT_DUPLICATES_SQL, documents_exact_duplicates, exact_duplicates
from tabletext.llm.line_dedup import REPEATED_LINES_SQL, documents_repeated_lines, drop_repeated_lines
from tabletext.llm.minhash import near_duplicates
from tests.compare import diff, duckdb_rows


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def groups(links, nodes):
    top = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(top[a], top[b])
            changed |= top[a] != low or top[b] != low
            top[a] = top[b] = low
    return top


def near_by_hand(rows):
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets
             if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0]
    top = groups(links, sets)
    return sorted((i, len(sets[i]), top[i], top[i] == i) for i in sets)


def test_near_duplicates_match_all_pairs(make_docs, odd_texts):
    rng = random.Random(5)
    rows = list(enumerate(odd_texts))
    for base in range(6):
        words = [f"w{rng.randint(0, 500)}" for _ in range(rng.choice([8, 40, 200]))]
        for copy in range(12):  # copies that drift apart, so that some links lead only through others
            words = [w if rng.random() > 0.02 else f"v{rng.randint(0, 99)}" for w in words]
            rows.append((100 * (base + 1) + copy, " ".join(words)))
    got = sorted(map(tuple, near_duplicates(make_docs(rows)).collect()))
    assert got == near_by_hand(rows)


def test_near_duplicates_split_large_clusters(make_docs, monkeypatch):
    monkeypatch.setattr("tabletext.llm.minhash.BLOCK_TEXTS", 5)
    rng = random.Random(6)
    start = [f"w{k}" for k in range(60)]
    rows = []
    for i in range(40):
        words = list(start)
        for _ in range(2):
            words[rng.randrange(60)] = f"new{i}"
        rows.append((i, " ".join(words)))
    got = sorted(map(tuple, near_duplicates(make_docs(rows)).collect()))
    assert got == near_by_hand(rows)


def test_near_duplicates_behind_longer_texts_with_smaller_ids(make_docs, monkeypatch):
    monkeypatch.setattr("tabletext.llm.minhash.BLOCK_TEXTS", 50)
    rows = []
    for group in (3, 4, 9, 13):  # a passage in many long texts, and in two short texts that are little else
        passage = [f"p{group}x{k}" for k in range(64)]
        for i in range(202):
            own = [f"o{group}x{i}x{k}" for k in range(9 if i >= 200 else 66)]
            rows.append((1000 * group + i, " ".join(passage + own)))
    got = sorted(map(tuple, near_duplicates(make_docs(rows)).collect()))
    assert [i for i, *_, kept in got if not kept] == [3201, 4201, 9201, 13201]
    assert got == near_by_hand(rows)


def test_near_duplicates_of_nothing_and_without_ids(make_docs):
    assert near_duplicates(make_docs([])).collect() == []
    rows = near_duplicates(make_docs([(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f")])).collect()
    assert sorted((r.doc_id is None, r.n_shingles, r.component_id, r.kept) for r in rows) == [
        (False, 2, 7, True), (False, 2, 7, True), (True, 2, None, True)]


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(0, 200)] + [(500, 400), (500, 450), (7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {k: 0 for k in range(201)} | {400: 400, 450: 400, 500: 400}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(documents_exact_duplicates, EXACT_DUPLICATES_SQL),
                                       (documents_repeated_lines, REPEATED_LINES_SQL)])
def test_matches_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    sql = sql.replace("FROM documents", f"FROM read_parquet('{data_dir}/documents.parquet')")
    assert diff(query(spark, data_dir), duckdb_rows(data_dir, sql)) is None


def test_exact_duplicates_of_odd_rows(make_docs, odd_texts):
    rows = [(i, t) for i, t in enumerate(odd_texts)] + [(None, "word"), (3, "word")]
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in rows]
    want = []
    for (i, _), text in zip(rows, plain):
        ids = [j for (j, _), other in zip(rows, plain) if other == text]
        keep = min(j for j in ids if j is not None)
        want.append((i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()))
    got = [tuple(r) for r in exact_duplicates(make_docs(rows)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert exact_duplicates(make_docs([])).collect() == []


def test_repeated_lines_of_odd_rows(make_docs, odd_texts):
    rows = [(i, t) for i, t in enumerate(odd_texts)] + [(None, " SHARED\nown"), (50, "shared \n\n"), (50, "shared \n\n")]
    docs = make_docs(rows)
    result = drop_repeated_lines(docs, min_documents=3)
    assert set(result.columns) == set(docs.columns)
    got = {(r.doc_id, r.text, r.line_counts.total, r.line_counts.dropped, r.node) for r in result.collect()}
    assert {(None, "own", 2, 1, "mine"), (50, "\n", 3, 1, "mine"), (0, "", 1, 0, "mine")} <= got
    assert result.count() == len(rows)
    assert (8, odd_texts[8], 1, 0, "mine") in got
    assert drop_repeated_lines(make_docs([])).collect() == []
