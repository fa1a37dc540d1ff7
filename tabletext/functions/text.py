"""Tokenizers and text predicates as JVM-side column expressions.

Both tokenizers are built-in regular-expression functions, so tokenizing stays
inside whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word of the ASCII tokenizer: a maximal run of ASCII letters. Everything
# else (digits, accented letters, apostrophes, underscores) separates words.
ASCII_WORD_PATTERN = "[A-Za-z]+"

# White space as the Unicode tokenizer sees it: ASCII white space, Unicode
# space separators, U+001C..U+001F and U+0085.
WHITE_SPACE_CLASS = r"\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}"
# The Unicode tokenizer deletes every character that is not a letter, a
# number, an underscore or white space, then takes maximal runs of letters,
# numbers and underscores as words.
UNICODE_DELETE_PATTERN = r"[^\p{L}\p{N}_" + WHITE_SPACE_CLASS + "]"
UNICODE_WORD_PATTERN = r"[\p{L}\p{N}_]+"
BLANK_LINE_PATTERN = "^[" + WHITE_SPACE_CLASS + "]+$"

TOKENIZERS = ("ascii", "unicode")


def ascii_tokens(text: Column) -> Column:
    """Array of the maximal ASCII-letter runs of ``text``, case kept."""
    return F.regexp_extract_all(text, F.lit(ASCII_WORD_PATTERN), 0)


def ascii_words(text: Column) -> Column:
    """Array of lower-cased maximal ASCII-letter runs of ``text``.

    Case is folded after extraction, so a non-ASCII letter that lower-cases
    to an ASCII one (the Kelvin sign) still separates words. Jobs that
    explode the words fold case after the explode instead (see
    ``explode_words``), which keeps it inside generated code.
    """
    return F.transform(ascii_tokens(text), F.lower)


def unicode_words(text: Column) -> Column:
    """Array of words of ``text`` under the Unicode tokenizer.

    Lower-cases the text, deletes punctuation and symbols and keeps runs of
    letters, numbers and underscores: ``It's well-known_x 42`` gives
    ``its``, ``wellknown_x``, ``42``.
    """
    cleaned = F.regexp_replace(F.lower(text), UNICODE_DELETE_PATTERN, "")
    return F.regexp_extract_all(cleaned, F.lit(UNICODE_WORD_PATTERN), 0)


def words(text: Column, tokenizer: str, fold_ascii_case: bool = True) -> Column:
    """Array of words of ``text`` under tokenizer ``"ascii"`` or ``"unicode"``.

    ``fold_ascii_case=False`` leaves ASCII words in their case, for callers
    that lower-case each word after exploding (or only count words).
    """
    if tokenizer == "ascii":
        return ascii_words(text) if fold_ascii_case else ascii_tokens(text)
    if tokenizer == "unicode":
        return unicode_words(text)
    raise ValueError(f"unknown tokenizer {tokenizer!r}")


def row_text(columns: list[str]) -> Column:
    """All ``columns`` of a row as text joined by spaces; null becomes empty."""
    return F.concat_ws(" ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def is_blank(text: Column) -> Column:
    """True for non-empty text made only of white space (tokenizer's sense)."""
    return F.regexp_like(text, F.lit(BLANK_LINE_PATTERN))


def word_length(word: Column) -> Column:
    """Length of a word in Unicode code points."""
    return F.length(word).cast("int")


def drop_empty(words_array: Column) -> Column:
    """The array without empty strings (split-based tokenizers leave them;
    the regular-expression tokenizers here never produce one)."""
    return F.array_remove(words_array, "")
