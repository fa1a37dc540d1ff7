"""Token sequences, benchmark texts in documents, and the whole corpus pipeline."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from tabletext.llm.decontamination import find_benchmark_texts, tile
from tabletext.llm.packing import TOKENIZER_FILE, pack_by_powers, piece_lengths


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def test_packed_ids_are_the_documents_ids(make_docs, odd_texts, tokenizer_path):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_path)
    texts = [*odd_texts, "It's DON'T they'll x²  naïve ﬁne <|endoftext|> Ὀδυσσεύς ΣΑΣ é"]
    rows = pack_by_powers(make_docs(list(enumerate(texts))), tokenizer_path).collect()
    assert len({r.sequence_id for r in rows}) == len(rows) and {r.offset for r in rows} == {0}
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces])
        assert list(ids) == [*whole.encode(text or "", add_special_tokens=False).ids, 1], text[:50]
        assert [r.length for r in pieces] == piece_lengths(len(ids), 2048)
        assert all(r.length & (r.length - 1) == 0 and r.length <= 2048 for r in pieces)
    assert pack_by_powers(make_docs([]), tokenizer_path).collect() == []


def test_tiles_do_not_overlap_and_take_the_longest_first():
    text, item = list("abcdefghijXklmnopq"), list("klmnopqabcdefghij")
    starts = [(a, b) for a in range(len(text) - 4) for b in range(len(item) - 4) if text[a:a + 5] == item[b:b + 5]]
    assert tile(*map(np.array, zip(*starts))) == [(0, 7, 10), (11, 0, 7)]
    run = np.array([(a, b) for a in range(8) for b in range(8)])  # one word over and over
    tiles = tile(run[:, 0], run[:, 1])
    assert sum(n for _, _, n in tiles) == 12


def test_benchmark_texts_are_found_reordered(spark, make_docs, odd_texts):
    words = [f"q{k}" for k in range(40)]
    item = " ".join(words)
    moved = " ".join(["before", *words[20:], "between", *words[:20], "after"])
    texts = [*odd_texts, item.upper() + "!", moved, " ".join(words[:25]), f"{moved} {moved}"]
    docs = make_docs(list(enumerate(texts)))
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "one two"), (5, item)], "item_id int, text string")
    for block_chars in (10**6, 100):  # one block and several
        found = find_benchmark_texts(docs, items, block_chars=block_chars).collect()
        got = {r.doc_id: sorted((m.item_id, m.coverage, m.tiles) for m in r.benchmark_matches)
               for r in found if r.benchmark_matches}
        assert got == {13: [(1, 1.0, 1), (5, 1.0, 1)], 14: [(1, 1.0, 2), (5, 1.0, 2)], 16: [(1, 1.0, 2), (5, 1.0, 2)]}
    assert all(not r.benchmark_matches for r in find_benchmark_texts(docs, items.limit(0)).collect())
    assert find_benchmark_texts(make_docs([]), items).collect() == []


def test_pipeline_steps_keep_columns_and_clean_documents(spark, sf_tiny):
    docs = first = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    for name, step in corpus_pipeline.STAGES[:-1]:
        left = step(spark, docs, sf_tiny)
        assert left.columns == first.columns, name
        assert 0.5 * docs.count() < left.count() <= docs.count(), name
        docs = left
    packed = corpus_pipeline.run(spark, sf_tiny)
    assert packed.select("doc_id").distinct().count() == docs.count()
