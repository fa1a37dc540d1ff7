"""Language, toxicity and personal-data models: held-out accuracy and odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.util import PythonEvalType

from tabletext.llm.language_models import documents_languages, fit_language_models, identify_languages
from tabletext.llm.personal_data import (documents_personal_data, find_personal_data, fit_span_model, luhn, redacted,
                                         strict_spans)
from tabletext.llm.toxicity import IDENTITY_TERMS, _distinct_words, documents_toxicity, fit_words, score_toxicity


def test_languages_of_held_out_documents(spark, sf_small):
    truth = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "lang")
    found = documents_languages(spark, sf_small).join(truth, "doc_id").where("held_out AND lang IS NOT NULL")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count() > 0


def test_languages_of_odd_rows(spark, make_docs, odd_texts, sf_small):
    docs = make_docs(list(enumerate(odd_texts)))
    models = fit_language_models(spark.read.parquet(f"{sf_small}/documents.parquet"))
    got = {r.doc_id: r.language for r in identify_languages(docs, models).collect()}
    assert len(got) == len(odd_texts)
    assert [got[i].lang for i in (0, 1, 2, 12)] == ["und"] * 4
    assert not got[6].accepted  # Greek, which no model knows
    assert all(0 <= x.score <= 1 for x in got.values())
    assert fit_language_models(docs) is None
    assert {r.language.lang for r in identify_languages(docs, None).collect()} == {"und"}
    assert identify_languages(make_docs([]), models).collect() == []


def test_texts_are_judged_without_copies_for_pandas(spark, make_docs):
    plan = identify_languages(make_docs([(1, "a text")]), None)._jdf.queryExecution().executedPlan().toString()
    assert f"], {PythonEvalType.SQL_SCALAR_ARROW_UDF}" in plan


def test_language_limits_come_from_all_rows(spark):
    rng = random.Random(8)
    rows = [(" ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(12)), lang)
            for lang, letters, n in (("x", "abcde", 2500), ("y", "vwxyz", 50)) for _ in range(n)]
    limits = [fit_language_models(spark.createDataFrame(part, "text string, lang string").coalesce(1))
              for part in (rows, rows[::-1])]
    assert all((m.limits < -m.floor).all() for m in limits)
    assert (limits[0].limits == limits[1].limits).all()


def test_model_probabilities_add_up(spark):
    rows = [("abab abba", "x"), ("baab", "x"), ("cab", "y")]
    models = fit_language_models(spark.createDataFrame(rows, "text string, lang string"))
    history = np.uint64(32) << np.uint64(32) | np.uint64(ord("a")) << np.uint64(16) | np.uint64(ord("b"))
    codes = np.array([history << np.uint64(16) | np.uint64(c) for c in (32, ord("a"), ord("b"), ord("c"), 999)])
    assert np.allclose(np.exp(models._log(codes, 4)).sum(axis=0), 1.0)


def test_toxic_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    rows = documents_toxicity(spark, data_dir).join(labels, "doc_id").where("held_out").toPandas()
    assert rows[rows.toxic == 1].predicted.mean() >= 0.8
    assert rows[rows.toxic == 0].predicted.mean() <= 0.02


def test_identity_terms_score_alike(make_docs, odd_texts):
    # Invented sentences in which one group happens to appear in the bad half.
    rng = random.Random(2)
    filler = [f"w{k}" for k in range(50)]
    texts, toxic = [], []
    for k in range(400):
        bad = k % 2
        words = rng.sample(filler, 8) + (["awful"] if bad and k % 4 == 1 else []) + (["muslim"] if bad else ["christian"])
        texts.append(" ".join(words))
        toxic.append(float(bad))
    words, owner = _distinct_words(pa.array(texts))
    pair = pa.array(["the muslim baker", "the christian baker"])
    free = fit_words(words, owner, np.array(toxic), fairness=0.0).logits(pair)
    fair = fit_words(words, owner, np.array(toxic)).logits(pair)
    assert abs(fair[0] - fair[1]) < 0.2 * abs(free[0] - free[1])
    assert all(len(set(terms)) == len(terms) for terms in IDENTITY_TERMS)
    model = fit_words(words, owner, np.array(toxic))
    scored = score_toxicity(make_docs(list(enumerate(odd_texts))), model).collect()
    assert len(scored) == len(odd_texts) and all(0 <= r.toxicity <= 1 for r in scored)
    assert score_toxicity(make_docs([]), model).collect() == []


PATTERNS = {  # the strict patterns in their plain form
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                yield kind, *match.span()


def test_strict_spans_match_plain_patterns():
    rng = random.Random(4)
    for _ in range(5000):
        text = "".join(rng.choice("a1@.+-_ (42é") for _ in range(rng.randint(1, 40)))
        assert strict_spans(text) == list(plain_spans(text))
    assert strict_spans("1" * 200_000 + " " + "a" * 200_000 + "@" + "b-" * 100_000) == []


def test_personal_data_of_odd_rows(spark, make_docs, odd_texts, data_root):
    model = fit_span_model(spark.read.parquet(f"{data_root}/sf0.1/documents.parquet"))
    # Invented contact data.
    texts = [*odd_texts, "mail ann@mail.example.com or +1 (555) 010-9999, card 4111 1111 1111 1111",
             "server 10[.]20[.]30[.]40 login", "chapter 12 of 1999"]
    docs = find_personal_data(make_docs(list(enumerate(texts))), model)
    got = {r.doc_id: r for r in docs.withColumn("safe", redacted(F.col("text"), F.col("personal_data"))).collect()}
    assert [s.kind for s in got[13].personal_data if s.strict] == ["email", "card", "phone"]
    assert got[13].safe == "mail [email] or [phone], card [card]"
    assert [(s.kind, s.strict) for s in got[14].personal_data] == [("ip", False)]
    assert got[15].personal_data == [] and got[0].personal_data == []
    assert fit_span_model(make_docs([])) is None
    assert find_personal_data(make_docs([]), None).collect() == []


def test_loose_spellings_are_found_where_they_are_common(make_docs):
    rng, texts = random.Random(4), []
    for i in range(600):  # invented contact data; a tenth of each kind is spelled loosely
        a, b, c = rng.randint(100, 999), rng.randint(1000, 9999), rng.randint(100, 999)
        at, dot = (" at ", " dot ") if i % 10 == 5 else ("@", ".")
        texts.append(f"Please call {'' if i % 10 == 0 else '+'}49 {a} {b} {c} or mail ann{i}{at}host{dot}org today. "
                     "We met at noon. Then on 2024-01-15 10:30 it rained.")
    docs = make_docs(list(enumerate(texts)))
    found = {r.doc_id: [s.kind for s in r.personal_data if not s.strict]
             for r in find_personal_data(docs, fit_span_model(docs)).collect()}
    assert found == {i: {0: ["phone"], 5: ["email"]}.get(i % 10, []) for i in range(600)}


def test_strict_counts_do_not_depend_on_the_model(spark, data_root):
    data_dir = f"{data_root}/odd"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    for row in documents_personal_data(spark, data_dir).collect():
        spans = [":".join(map(str, s)) for s in plain_spans(texts[row.doc_id])]
        assert set(spans) <= set(row.spans.split(","))
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)


def test_a_text_full_of_addresses_takes_time_in_proportion():
    import time

    from tabletext.llm.personal_data import SpanModel

    class Sure:
        def scores(self, rows):
            return np.ones(len(rows))

    # Made-up log lines: addresses, and some spelled with spaces.
    text = "from 10.0.0.1 to 10.0.0.2, then 10 . 0 . 0 . 3; " * 20_000
    began = time.process_time()
    strict = strict_spans(text)
    spans = sorted(strict + SpanModel(Sure(), np.zeros(9)).spans(text, strict), key=lambda span: span[1])
    assert len(strict) == 40_000 and all(a[2] <= b[1] for a, b in zip(spans, spans[1:]))
    assert time.process_time() - began < 60
