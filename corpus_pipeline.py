"""From raw documents to training sequences in five steps.

Each step takes the session, the documents that the step before it left, and
the data folder, and returns a DataFrame. All but the last keep the columns of
``documents``. ``run`` writes each step's result to the cluster's shared folder
before the next one reads it, so a lost executor never sets the job back by
more than a step.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.llm.decontamination import find_benchmark_texts
from tabletext.llm.language_models import fit_language_models, identify_languages
from tabletext.llm.line_dedup import drop_repeated_lines
from tabletext.llm.minhash import near_duplicates
from tabletext.llm.packing import TOKENIZER_FILE, pack_by_powers
from tabletext.llm.stored import stored
from tabletext.sources.tables import table_path


COLUMNS = {"doc_id", "text", "lang", "source", "n_chars"}


def _renamed(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with further columns renamed, so that no operator's own columns
    replace them, and the columns that give them their names back."""
    names = [name if name in COLUMNS else f"further_{k}" for k, name in enumerate(docs.columns)]
    return docs.toDF(*names), [F.col(new).alias(old) for new, old in zip(names, docs.columns)]


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without texts that no language model accepts, null and empty ones included;
    a missing ``lang`` is filled in.

    All documents stay if none has a language and a text to learn from. Repeated
    rows are judged alike.
    """
    models = fit_language_models(docs)
    if models is None:
        return docs
    docs, columns = _renamed(docs)
    judged = identify_languages(docs, models).where("language.accepted")
    return judged.withColumn("lang", F.coalesce("lang", "language.lang")).select(columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the lines that many documents share.

    Every document stays, also one that is left with an empty text; null texts become empty.
    """
    docs, columns = _renamed(docs)
    return (drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(columns))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents that hold most of a benchmark item."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    docs, columns = _renamed(docs)
    return find_benchmark_texts(docs, benchmark).where(F.size("benchmark_matches") == 0).select(columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of power-of-two length."""
    return pack_by_powers(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("known_languages", known_languages),
    ("without_repeated_lines", without_repeated_lines),
    ("one_of_near_duplicates", one_of_near_duplicates),
    ("without_benchmark_texts", without_benchmark_texts),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All steps over the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, step in STAGES:
        docs = stored(step(spark, docs, data_dir), f"corpus/{name}")
    return docs
