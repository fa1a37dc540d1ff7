"""Personal data in texts: strict patterns, plus looser spellings that boosted trees accept."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.llm.boosting import BoostedTrees, fit_trees
from tabletext.llm.stored import sampled, with_package
from tabletext.sources.tables import table_path

KINDS = ["email", "ip", "card", "phone"]
TRAINING_DOCUMENTS = 20_000
PRECISION = 0.99
CONTEXT = 24  # characters on either side

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits either opens an address at its first digit or not at all.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Looser spellings, each with bounded repeats so that a search stays linear. No phone number starts with a date.
_DATE = r"(?:19|20)\d\d([-./])\d\d?\1\d\d?\b|\d\d?([-./])\d\d?\2(?:19|20)\d\d\b"
_LOOSE = {
    "email": re.compile(r"\b[\w.+-]{1,40} ?(?:@|\(at\)|\[at\]| at ) ?[\w-]{1,40}"
                        r"(?: ?(?:\.|\(dot\)|\[dot\]| dot ) ?[\w-]{2,20}){1,3}\b", re.A),
    "ip": re.compile(r"\b\d{1,3}(?: ?(?:\.|\(dot\)|\[dot\]|\[\.\]) ?\d{1,3}){3}\b", re.A),
    "card": re.compile(r"\b\d{4}(?:[ ._/-]{0,3}\d{4}){2}[ ._/-]{0,3}\d{1,7}\b", re.A),
    "phone": re.compile(rf"(?:\+|\b00)? ?\(?\b(?!{_DATE})\d{{1,4}}\)?(?:[ ./()-]{{1,3}}\d{{2,5}}){{2,5}}\b", re.A),
}
# Separators written out as no sentence has them; a mere "at" before a word is common.
_SPELLED = re.compile(r"\bdot\b|[(\[]at[)\]]")
_CUES = {
    "email": re.compile(r"mail|contact|write|kontakt|correo", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|login", re.I),
    "card": re.compile(r"card|visa|credit|pay|karte|tarjeta|carte", re.I),
    "phone": re.compile(r"tel|phone|call|mobile|fax|cell", re.I),
}


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        begin = free + len(text[free:at].rstrip(_LOCAL))
        free = at + 1
        match = _DOMAIN.match(text, at + 1) if begin < at else None
        if match:
            found.append((begin, match.end()))
            free = match.end()
        at = text.find("@", free)
    return found


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of everything the strict patterns find, by kind and start."""
    spans = [("email", a, b) for a, b in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(_small(p) for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *match.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def loose_spans(text: str) -> list[tuple[str, int, int]]:
    """Everything that might be personal data; spans of different kinds may overlap."""
    return [(kind, *m.span()) for kind, pattern in _LOOSE.items() for m in pattern.finditer(text)]


def features(text: str, kind: str, begin: int, end: int) -> list[float]:
    """What a span looks like and what stands around it."""
    span, before, after = text[begin:end], text[max(0, begin - CONTEXT):begin], text[end:end + CONTEXT]
    digits = "".join(c for c in span if c in string.digits)
    groups = re.findall(r"[0-9]+", span)
    near = before + after
    return [
        KINDS.index(kind), len(span), len(digits), len(groups), max(map(len, groups), default=0),
        sum(not c.isalnum() for c in span), len(set(digits)), bool(digits) and luhn(digits),
        max((int(g[:6]) for g in groups), default=0) <= 255, "@" in span, bool(_SPELLED.search(span)),
        span[:1] in ("+", "("), bool(_CUES[kind].search(near)), before[-1:].isalnum(), after[:1].isalnum(),
        sum(c in string.digits for c in near) / (len(near) or 1),
    ]


def _respelled(kind: str, span: str) -> str:
    """A found span in a spelling that the strict patterns miss."""
    if kind == "email":
        name, host = span.split("@", 1)
        return f"{name} at {host.replace('.', ' dot ')}"
    if kind == "ip":
        return span.replace(".", "[.]")
    if kind == "card":
        digits = span.replace(" ", "").replace("-", "")
        return ".".join(digits[k:k + 4] for k in range(0, len(digits), 4))
    return span[1:].lstrip()


def _spoilt(kind: str, span: str) -> str:
    """A span with the same shape that is no personal data: its check digit, range, number of digits or end is wrong."""
    if kind == "card":
        return span[:-1] + str((int(span[-1]) + 5) % 10)
    if kind == "ip":
        return "9" + span if len(span.split(".")[0]) == 3 else "999" + span[span.index("."):]
    if kind == "email":
        name, host = span.split("@", 1)
        return f"{name} at {host.replace('.', '. ', 1)}"
    return span[1:[m.end() for m in re.finditer("[0-9]", span)][7]].lstrip()


def _wrong(kind: str, span: str) -> bool:
    """Whether a loose candidate is certainly no personal data. Of all others nobody knows."""
    if kind == "email":  # a sentence ends in it
        return "@" not in span and not _SPELLED.search(span) and ". " in span
    if kind == "ip":
        return not all(_small(part) for part in re.findall("[0-9]+", span))
    digits = "".join(re.findall("[0-9]+", span))
    return not (13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15)


class Covered:
    """The characters of a text that spans cover."""

    def __init__(self, length: int, spans: list[tuple[str, int, int]] = ()):
        self.marks = bytearray(length)
        for _, begin, end in spans:
            self.add(begin, end)

    def add(self, begin: int, end: int) -> None:
        self.marks[begin:end] = b"\1" * (end - begin)

    def overlaps(self, begin: int, end: int) -> bool:
        return self.marks.find(1, begin, end) >= 0


def training_rows(text: str) -> list[tuple[bool, list[float]]]:
    """Labelled candidates of one text: strict finds as they are and respelled (yes),
    the same spoilt, and loose candidates that are certainly wrong (no). Other loose
    candidates may be real and have no label."""
    strict, rows = strict_spans(text), []
    found = Covered(len(text), strict)
    for kind, begin, end in strict:
        for yes, span in ((True, text[begin:end]), (True, _respelled(kind, text[begin:end])),
                          (False, _spoilt(kind, text[begin:end]))):
            around = text[max(0, begin - CONTEXT):begin] + span + text[end:end + CONTEXT]
            begins = min(begin, CONTEXT)
            rows.append((yes, features(around, kind, begins, begins + len(span))))
    rows += [(False, features(text, *c)) for c in loose_spans(text)
             if _wrong(c[0], text[c[1]:c[2]]) and not found.overlaps(*c[1:])]
    return rows


@dataclass
class SpanModel:
    """Trees that judge loose candidates, and the score each kind needs."""

    trees: BoostedTrees
    needed: np.ndarray

    def spans(self, text: str, strict: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """Accepted candidates, the best first, that overlap neither each other nor ``strict``."""
        found = Covered(len(text), strict)
        loose = [c for c in loose_spans(text) if not _wrong(c[0], text[c[1]:c[2]]) and not found.overlaps(*c[1:])]
        if not loose:
            return []
        rows = np.array([features(text, *c) for c in loose], float)
        scores, taken = self.trees.scores(rows), []
        for k in np.argsort(-scores, kind="stable"):
            kind, begin, end = loose[k]
            if scores[k] >= self.needed[KINDS.index(kind)] and not found.overlaps(begin, end):
                taken.append(loose[k])
                found.add(begin, end)
        return taken


def fit_span_model(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> SpanModel | None:
    """Learn from about ``most`` texts; null if they hold nothing to learn from.

    Half of the candidates grow the trees. On the other half each kind gets the
    lowest score from which on at least ``PRECISION`` of its candidates are right.
    """
    def label(batches):
        for batch in batches:
            rows = [r for text in batch.column("text").to_pylist() for r in training_rows(text)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.bool_()),
                 pa.array([list(map(float, r[1])) for r in rows], pa.list_(pa.float64()))], ["yes", "features"])

    sample = sampled(with_package(docs).where("text IS NOT NULL"), most).select("text")
    found = sample.mapInArrow(label, "yes boolean, features array<double>").toArrow()
    yes = np.array(found.column("yes").to_pylist(), float)
    if len(yes) < 20 or yes.min() == yes.max():
        return None
    rows = np.array(found.column("features").to_pylist(), float)
    order = np.lexsort((*rows.T, yes))  # the same halves whatever order the rows came in
    rows, yes = rows[order], yes[order]
    trees = fit_trees(rows[::2], yes[::2])
    scores, kinds, right = trees.scores(rows[1::2]), rows[1::2, 0], yes[1::2]
    needed = np.full(len(KINDS), 2.0)
    for k in range(len(KINDS)):
        falling = np.argsort(-scores[kinds == k], kind="stable")
        own, hits = scores[kinds == k][falling], np.cumsum(right[kinds == k][falling])
        last = np.append(own[1:] < own[:-1], True)[:len(own)]
        good = last & (hits >= PRECISION * np.arange(1, len(own) + 1))
        if good.any():
            needed[k] = max(own[np.flatnonzero(good)[-1]], 0.5)
    return SpanModel(trees, needed)


_SPANS = "array<struct<kind:string,begin:int,end:int,strict:boolean>>"


def find_personal_data(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """All rows and columns of ``docs`` with ``personal_data`` appended (replacing one
    of that name): every span by kind (in the order of :data:`KINDS`) and start.

    Positions count characters, ends are exclusive. ``strict`` spans come from
    the patterns and always stay; the others are what ``model`` accepts beside
    them. Null and empty texts have no spans.
    """
    docs = with_package(docs).drop("personal_data")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())]))

    def search(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            strict = strict_spans(text or "")
            more = shared.value.spans(text, strict) if text and shared.value else []
            spans = [(*s, True) for s in strict] + [(*s, False) for s in more]
            spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
            found.append([dict(zip(("kind", "begin", "end", "strict"), s)) for s in spans])
        return pa.array(found, kind)

    return docs.withColumn("personal_data", F.arrow_udf(search, _SPANS)("text"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each of ``spans`` replaced by its kind in brackets."""
    last = F.array_sort(spans, lambda a, b: b["begin"] - a["begin"])
    start = F.struct(text.alias("text"), F.length(text).alias("free"))
    return F.aggregate(last, start, lambda done, s: F.struct(
        F.overlay(done["text"], F.concat(F.lit("["), s["kind"], F.lit("]")), s["begin"] + 1,
                  F.least(s["end"], done["free"]) - s["begin"]).alias("text"), s["begin"].alias("free")))["text"]


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every row of ``documents``: strict finds by kind, a checksum of them, and all spans."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = find_personal_data(docs, fit_span_model(docs))
    strict = F.filter("personal_data", lambda s: s["strict"])
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(strict), 256).alias("base_sha256"),
                        _listed(F.col("personal_data")).alias("spans"))
