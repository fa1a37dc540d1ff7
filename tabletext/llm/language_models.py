"""Language identification with one character language model per language."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.llm.shingles import slices
from tabletext.llm.stored import hash_bound, judged_once, with_package
from tabletext.sources.tables import table_path

ORDER = 4  # characters per n-gram; four of 16 bits fill one code
TYPICAL_SHARE = 0.999  # of a language's texts; the rest may be mislabelled or garbled
MIN_LETTERS = 20
ROWS_PER_LANGUAGE = 20_000  # labelled texts that a language's model is fitted on
LEFT_OUT = 5  # one in so many of them sets the limits instead
UNKNOWN = "und"
SPACE = 32

_BITS = np.uint64(16)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: 0 unless it is a letter, else its lower case in 16 bits."""
    table = np.zeros(0x110000, np.uint64)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            table[point] = (ord(char.lower()[0]) & 0xFFFF) or 1
    return table


def _codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """n-gram codes of every character of all texts, their offsets per text,
    and the number of letters per text.

    A text is its lower-cased letters, with one space for each run of other
    characters and one at either end. Each code holds a character in its low
    bits and the characters before it above.
    """
    texts = [text or "" for text in texts.to_pylist()]
    chars = _letters()[np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "replace"), np.uint32)]
    at = np.append(0, np.cumsum([len(text) + 1 for text in texts]))
    letter = chars != 0
    stay = letter | np.append(True, letter[:-1])  # the first other character after a letter
    stay[at[:-1]] |= ~letter[at[:-1]]
    stay[at[1:] - 1] = True
    counts = np.append(0, np.cumsum(letter))[at]
    chars = np.where(letter, chars, np.uint64(SPACE))[stay]
    at = np.append(0, np.cumsum(stay))[at]
    codes = chars.copy()
    for back in range(1, ORDER):
        before = np.append(np.full(min(back, len(chars)), SPACE, np.uint64), chars[:-back])
        for k in range(back):  # nothing from the text before
            edge = at[:-1] + k
            before[edge[edge < at[1:]]] = SPACE
        codes |= before << np.uint64(16 * back)
    return codes, at, np.diff(counts)


@dataclass
class LanguageModels:
    """Interpolated Kneser-Ney models of all languages in shared sorted arrays.

    ``grams[n]`` holds the sorted codes of the known runs of ``n`` characters,
    ``logs[n]`` their log probability in each language. ``histories[n]`` holds
    the characters before them, and ``backoff[n]`` the log weight of the next
    shorter history for a character not seen after these. ``floor`` is the log
    probability of any unseen letter.
    """

    languages: list[str]
    grams: dict[int, np.ndarray]
    logs: dict[int, np.ndarray]
    histories: dict[int, np.ndarray]
    backoff: dict[int, np.ndarray]
    floor: float
    limits: np.ndarray | None = None

    @classmethod
    def fit(cls, languages: list[str], language: np.ndarray, codes: np.ndarray, counts: np.ndarray,
            discount: float = 0.75) -> LanguageModels:
        """From the count of each ``ORDER``-gram in each language."""
        size = len(languages)
        tables = {ORDER: (language, codes, counts.astype(float))}
        for n in range(ORDER - 1, 0, -1):  # shorter runs count the characters seen before them
            language, codes, _ = tables[n + 1]
            low = codes & np.uint64((1 << 16 * n) - 1)
            pairs, places = np.unique(np.rec.fromarrays([language, low]), return_inverse=True)
            tables[n] = (pairs.f0, pairs.f1, np.bincount(places).astype(float))
        alphabet = len(np.unique(tables[1][1]))
        models = cls(languages, {}, {}, {}, {}, -float(np.log(alphabet + 1)))
        lower = np.full((1, size), 1.0 / (alphabet + 1))
        for n in range(1, ORDER + 1):
            language, codes, counts = tables[n]
            grams, gram = np.unique(codes, return_inverse=True)
            histories, history = np.unique(grams >> _BITS, return_inverse=True)
            seen = np.zeros((len(grams), size))
            seen[gram, language] = counts
            total, kinds = np.zeros((len(histories), size)), np.zeros((len(histories), size))
            np.add.at(total, history, seen)
            np.add.at(kinds, history, seen > 0)
            weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            if n > 1:
                shorter = np.searchsorted(models.grams[n - 1], grams & np.uint64((1 << 16 * (n - 1)) - 1))
                lower = np.exp(models.logs[n - 1][shorter])
            chance = np.maximum(seen - discount, 0) / np.maximum(total, 1)[history] + weight[history] * lower
            models.grams[n], models.logs[n] = grams, np.log(chance)
            models.histories[n], models.backoff[n] = histories, np.log(weight)
        return models

    def _log(self, codes: np.ndarray, n: int) -> np.ndarray:
        """Log probability in each language of each code's last character after ``n - 1`` others."""
        if n == 0:
            return np.full((len(codes), len(self.languages)), self.floor)
        place = np.minimum(np.searchsorted(self.grams[n], codes), len(self.grams[n]) - 1)
        out = self.logs[n][place]
        new = np.flatnonzero(self.grams[n][place] != codes)
        if len(new):
            history = codes[new] >> _BITS
            place = np.minimum(np.searchsorted(self.histories[n], history), len(self.histories[n]) - 1)
            weight = np.where((self.histories[n][place] == history)[:, None], self.backoff[n][place], 0.0)
            out[new] = weight + self._log(codes[new] & np.uint64((1 << 16 * (n - 1)) - 1), n - 1)
        return out

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text in each language, and each text's letters."""
        codes, at, letters = _codes(texts)
        logs = self._log(codes, ORDER)
        return -np.add.reduceat(logs, at[:-1], axis=0) / np.diff(at)[:, None], letters

    def calibrate(self, language: np.ndarray, entropies: np.ndarray, counts: np.ndarray) -> None:
        """Set each language's limit halfway between its least typical texts and text of
        random letters, from how many texts (``counts``) have which entropy."""
        self.limits = np.full(len(self.languages), -self.floor)
        for k in np.unique(language).astype(int):
            order = np.flatnonzero(language == k)
            order = order[np.argsort(entropies[order])]
            reached = np.cumsum(counts[order])
            top = entropies[order[np.searchsorted(reached, TYPICAL_SHARE * reached[-1])]]
            self.limits[k] = (max(top, 0) + max(-self.floor, top)) / 2


def fit_language_models(labelled: DataFrame, most_rows: int = ROWS_PER_LANGUAGE) -> LanguageModels | None:
    """Models of every language in ``labelled`` (``text``, ``lang``, perhaps ``doc_id``), null without any.

    Each language is learned from about ``most_rows`` rows picked by their
    hashed id and text, or from all if it has fewer. That bounds what reaches
    the driver: one row per language and distinct n-gram of those texts. One
    in ``LEFT_OUT`` of the rows is not learned from but sets the limits for
    rejection, so that they suit texts the models haven't seen.
    """
    labelled = with_package(labelled).where("text IS NOT NULL AND lang IS NOT NULL")
    row = [c for c in ("doc_id", "text") if c in labelled.columns]
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    large = [(F.col("lang") == lang) & (F.xxhash64(*row) >= hash_bound(most_rows, rows))
             for lang, rows in sizes.items() if rows > most_rows]
    if large:
        labelled = labelled.where(~reduce(or_, large))
    left_out = F.pmod(F.xxhash64(*row, F.lit("limits")), F.lit(LEFT_OUT)) == 0
    # Languages with few rows need them all for their models; their limits stay wide.
    few = F.col("lang").isin([lang for lang, rows in sizes.items() if rows < 10 * LEFT_OUT])

    def count(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                codes, at, _ = _codes(part.column("text"))
                names, index = np.unique(np.array(part.column("lang").to_pylist(), object), return_inverse=True)
                owner = np.repeat(index, np.diff(at))
                for k, name in enumerate(names):
                    grams, counts = np.unique(codes[owner == k], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)],
                        ["lang", "gram", "n"])

    found = (labelled.where(few | ~left_out).select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    if found.num_rows == 0:
        return None
    names = sorted(set(found.column("lang").to_pylist()))
    order = np.argsort(found.column("gram").to_numpy(), kind="stable")
    language = np.searchsorted(names, found.column("lang").to_numpy().astype(str))[order]
    models = LanguageModels.fit(names, language, found.column("gram").to_numpy()[order].view(np.uint64),
                                found.column("n").to_numpy()[order])
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def judge(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                entropies, letters = shared.value.entropies(part.column("text"))
                entropies = entropies[letters >= MIN_LETTERS]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.argmin(entropies, axis=1)), pa.array(np.ceil(100 * entropies.min(axis=1)).astype(np.int64))],
                    ["language", "hundredths"])

    judged = (labelled.where(~few & left_out).select("text").mapInArrow(judge, "language long, hundredths long")
              .groupBy("language", "hundredths").count().toArrow())
    models.calibrate(*(judged.column(k).to_numpy() / d for k, d in (("language", 1), ("hundredths", 100), ("count", 1))))
    return models


def identify_languages(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """All rows and columns of ``docs`` with a column ``language`` appended
    (replacing one of that name): a struct of ``lang``, ``score`` and ``accepted``.

    ``lang`` is the language with the lowest cross-entropy per character over
    the whole text, the first by name on a tie; ``score`` its share of the
    evidence from 0 to 1. ``accepted`` is false where even that model finds
    the text too unusual (texts under ``MIN_LETTERS`` letters are not judged).
    Texts that are null or hold no letter, and all texts when there is no
    model, are ``und``, 0 and not accepted.
    """
    docs = with_package(docs).drop("language")
    shared = docs.sparkSession.sparkContext.broadcast(models)

    # Texts stay in Arrow's memory: as Python objects for pandas, each worker would hold them twice more.
    @F.arrow_udf("lang string, score double, accepted boolean")
    def judge(texts: pa.Array) -> pa.Array:
        models = shared.value
        lang, score, accepted = (np.full(len(texts), value, kind)
                                 for value, kind in ((UNKNOWN, object), (0.0, float), (False, bool)))
        place = 0
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text") if models else ():
            entropies, letters = models.entropies(part.column("text"))
            best = np.argmin(entropies, axis=1)
            least = entropies[np.arange(len(best)), best]
            gaps = (entropies - least[:, None]) * np.minimum(letters, 100)[:, None]
            fine = (least <= models.limits[best]) | (letters < MIN_LETTERS)
            known = letters > 0
            rows = place + np.flatnonzero(known)
            lang[rows] = np.array(models.languages, object)[best[known]]
            score[rows] = (1 / np.exp(-gaps).sum(axis=1))[known]
            accepted[rows] = fine[known]
            place += part.num_rows
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score), pa.array(accepted)],
                                          ["lang", "score", "accepted"])

    return docs.withColumn("language", judged_once(judge)("text"))


def documents_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the ``documents`` table from models of three quarters of it.

    Rows whose CRC-32 of ``doc_id`` leaves 2 when divided by 4 are held out.
    """
    docs = (spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang")
            .withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2))
    models = fit_language_models(docs.where("NOT held_out"))
    return (identify_languages(docs.select("doc_id", "text", "held_out"), models)
            .select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", "language.accepted"))
