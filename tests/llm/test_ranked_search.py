"""Ranked search against scoring every document. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabletext.llm.ranked_search import (RANKED_SEARCH_SQL, TermList, benchmark_ranked_documents, best_documents, packed,
                                         search_documents, unpacked)
from tests.compare import diff, duckdb_rows


def term_list(docs, scores, block=16):
    parts = [slice(k, k + block) for k in range(0, len(docs), block)]
    blocks = [packed(np.stack([np.diff(docs[p], prepend=0), scores[p]], axis=1).ravel())[0].tobytes() for p in parts]
    return TermList([int(docs[p][-1]) for p in parts], [int(scores[p].max()) for p in parts], blocks)


def test_values_survive_packing():
    values = np.array([0, 1, 127, 128, 16_383, 16_384, 10**6, 2**40, 2**62])
    data, ends = packed(values)
    assert (unpacked(data.tobytes()) == values).all() and ends[-1] == len(data)


def test_best_documents_equal_those_of_all_scores():
    rng = np.random.default_rng(13)
    skipped = 0
    for _ in range(300):
        size, most = int(rng.integers(1, 600)), int(rng.integers(1, 12))
        total, lists = np.zeros(size, np.int64), []
        for _ in range(rng.integers(1, 9)):
            docs = np.flatnonzero(rng.random(size) < rng.choice([0.01, 0.1, 0.9]))
            if len(docs) == 0:
                continue
            weight, scores = int(rng.integers(0, 50)), rng.integers(1, rng.choice([3, 1000]), len(docs))
            total[docs] += weight * scores
            lists.append((weight, term_list(docs, scores)))
        if not lists:
            continue
        order = np.lexsort((np.arange(size), -total))[:most]
        order = order[total[order] > 0]
        docs, scores = best_documents(lists, size, most)
        assert docs.tolist() == order.tolist() and scores.tolist() == total[order].tolist()
        skipped += sum(len(terms.blocks) - len(terms.known) for _, terms in lists)
    assert skipped > 500  # blocks that never had to be unpacked


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_benchmark_items_equal_sql(spark, data_root, table):
    data_dir = f"{data_root}/{table}"
    assert diff(benchmark_ranked_documents(spark, data_dir), duckdb_rows(data_dir, RANKED_SEARCH_SQL)) is None


def test_odd_rows(spark, make_docs, odd_texts):
    docs = make_docs(list(enumerate(odd_texts)) + [(None, "seven")] + [(50, "tie seven")] * 2)
    items = spark.createDataFrame([("a", "SEVEN seven!"), ("a", "SEVEN seven!"), ("b", None), ("c", "..."), ("d", "nowhere"),
                                   (None, "word"), ("e", "τρία")], "item_id string, text string").withColumn("rank", F.lit("mine"))
    got = {}
    for row in search_documents(docs, items, most=4).orderBy("rank").collect():
        got.setdefault(row.item_id, []).append((row["rank"], row.doc_id))
    assert got == {"a": [(1, None), (2, 10), (3, 11), (4, 50)], None: [(1, 3), (2, 4)], "e": [(1, 6)]}
    assert search_documents(make_docs([]), items).collect() == []
    assert search_documents(docs, items.limit(0)).collect() == []
