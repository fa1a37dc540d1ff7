"""Toxicity scores from a word model that is held to treat groups of people alike."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.llm.shingles import byte_codes, slices, word_hashes
from tabletext.llm.stored import sampled, stored, with_package
from tabletext.sources.tables import table_path

# Neutral names for groups of people, by the sense in which they may replace each other.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"],
    ["woman", "man", "girl", "boy"],
    ["black", "white", "asian", "latino", "african", "european"],
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist"],
    ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["immigrants", "refugees", "natives", "foreigners"],
    ["old", "young", "disabled", "blind", "deaf"],
]
TRAINING_DOCUMENTS = 10_000
MIN_TEXTS = 3
FAIRNESS = 10.0

# Words are runs of letters: everything in ASCII but letters separates.
_CODES = byte_codes(bytes(b for b in range(128) if not chr(b).isalpha()))


STEM_BYTES = 6


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's words and of their first bytes, which join
    the forms of a word, and the text each belongs to."""
    words, at = word_hashes(texts, _CODES)
    stems, _ = word_hashes(texts, _CODES, STEM_BYTES)
    owner = np.tile(np.repeat(np.arange(len(texts)), np.diff(at)), 2)
    words = np.concatenate([words, stems ^ np.uint64(1)])
    order = np.lexsort((words, owner))
    words, owner = words[order], owner[order]
    first = np.append(True, (words[1:] != words[:-1]) | (owner[1:] != owner[:-1]))[:len(words)]
    return words[first], owner[first]


@dataclass
class ToxicityModel:
    """A logistic model over distinct words: sorted word hashes, their weights and the bias."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def logits(self, texts: pa.Array) -> np.ndarray:
        words, owner = _distinct_words(texts)
        if len(self.words) == 0 or len(words) == 0:
            return np.full(len(texts), self.bias)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        weight = np.where(self.words[place] == words, self.weights[place], 0.0)
        return self.bias + np.bincount(owner, weight, len(texts))

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(texts), -500, 500)))


def _swaps(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of identity terms (as hashed words, and as their first bytes): one that
    a text uses, and one put in its place."""
    found, other = [], []
    used = np.unique(words)
    for terms in IDENTITY_TERMS:
        terms = pa.array(terms)
        for hashes in (word_hashes(terms, _CODES)[0], word_hashes(terms, _CODES, STEM_BYTES)[0] ^ np.uint64(1)):
            for k in np.flatnonzero(np.isin(hashes, used)):
                found += [hashes[k]] * (len(hashes) - 1)
                other += list(np.delete(hashes, k))
    return np.array(found, np.uint64), np.array(other, np.uint64)


def fit_words(words: np.ndarray, owner: np.ndarray, toxic: np.ndarray, fairness: float = FAIRNESS,
              steps: int = 300, rate: float = 0.3, sparsity: float = 2e-4) -> ToxicityModel:
    """Fit the model to labelled texts given as (word, text) pairs.

    Each word enters with the log ratio of its rates in toxic and other texts,
    so that rare words found in one kind alone count for more than common ones.

    The loss is the mean log loss, plus ``sparsity`` for each unit of weight,
    plus ``fairness`` times the squared change in a text's logit when one of
    its identity terms is replaced by another of the same kind. Words in fewer
    than ``MIN_TEXTS`` texts get no weight.
    """
    share = min(max(toxic.mean(), 1e-3), 1 - 1e-3) if len(toxic) else 1e-3
    bias = float(np.log(share / (1 - share)))
    vocabulary, word, counts = np.unique(words, return_inverse=True, return_counts=True)
    used, other = _swaps(words)
    keep = (counts >= MIN_TEXTS) | np.isin(vocabulary, np.append(used, other))
    # A term that only ever replaces another has to carry a weight as well.
    new = np.setdiff1d(other, vocabulary[keep])
    kept = np.sort(np.append(vocabulary[keep], new))
    if len(toxic) == 0 or toxic.min() == toxic.max() or len(kept) == 0:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), bias)
    inside = keep[word]
    feature, owner = np.searchsorted(kept, words[inside]).astype(np.int32), owner[inside].astype(np.int32)
    a, b = np.searchsorted(kept, used), np.searchsorted(kept, other)
    weights, speed, n = np.zeros(len(kept)), np.full(len(kept), 1e-8), len(toxic)
    bad = np.bincount(feature, toxic[owner], len(kept)) + 0.5
    good = np.bincount(feature, 1 - toxic[owner], len(kept)) + 0.5
    scale = np.log(bad / (toxic.sum() + 1)) - np.log(good / (n - toxic.sum() + 1))
    bias_speed = 1e-8
    for _ in range(steps):
        logits = bias + np.bincount(owner, (scale * weights)[feature], n)
        error = (1 / (1 + np.exp(-np.clip(logits, -500, 500))) - toxic) / n
        slope = scale * np.bincount(feature, error[owner], len(kept))
        if len(a):
            change = 2 * fairness * ((scale * weights)[a] - (scale * weights)[b]) / len(a)
            slope += scale * (np.bincount(a, change, len(kept)) - np.bincount(b, change, len(kept)))
        speed += slope ** 2
        bias_speed += error.sum() ** 2
        pace = rate / np.sqrt(speed)
        weights -= pace * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * sparsity, 0)
        bias -= rate / np.sqrt(bias_speed) * error.sum()
    used = weights != 0
    return ToxicityModel(kept[used], (scale * weights)[used], bias)


def fit_toxicity(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit to about ``most`` rows of ``labelled`` (``doc_id``, ``text``, ``toxic``).

    Rows without a label are left out. Words in fewer than ``MIN_TEXTS`` of the
    texts never reach the driver; identity terms always do.
    """
    rows = sampled(with_package(labelled).where("toxic IS NOT NULL"), most)
    terms = pa.array([term for terms in IDENTITY_TERMS for term in terms])
    terms = np.unique(_distinct_words(terms)[0]).view(np.int64).tolist()

    def split(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words, owner = _distinct_words(part.column("text"))
                at = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic"), pa.ListArray.from_arrays(pa.array(at), pa.array(words.view(np.int64)))],
                    ["toxic", "words"])

    texts = stored(rows.select(F.col("toxic").cast("double").alias("toxic"), "text")
                   .mapInArrow(split, "toxic double, words array<long>")
                   .withColumn("row", F.monotonically_increasing_id()), "labelled_words")
    pairs = texts.select("row", F.explode("words").alias("word"))
    common = pairs.groupBy("word").count().where((F.col("count") >= MIN_TEXTS) | F.col("word").isin(terms))
    labels = texts.select("row", "toxic").toArrow()
    found = pairs.join(common.select("word"), "word").toArrow()
    order = np.argsort(ids := labels.column("row").to_numpy())
    owner = np.searchsorted(ids[order], found.column("row").to_numpy())
    return fit_words(found.column("word").to_numpy().view(np.uint64), owner, labels.column("toxic").to_numpy()[order])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All rows and columns of ``docs`` with ``toxicity`` appended (replacing one of
    that name): the model's score from 0 to 1 over the distinct words of the
    whole text. Null and empty texts get the score of a text without known words."""
    docs = with_package(docs).drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        rows = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], ["text"])
        parts = [shared.value.scores(part.column("text")) for part in slices(rows, "text")]
        return pd.Series(np.concatenate([np.zeros(0), *parts]))

    return docs.withColumn("toxicity", score("text"))


def documents_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learnt from ``labels``.

    Rows whose CRC-32 of ``doc_id`` is divisible by 5 are held out.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out).select("doc_id", "toxic")
    scored = score_toxicity(docs.withColumn("held_out", held_out), fit_toxicity(docs.join(labels, "doc_id")))
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
