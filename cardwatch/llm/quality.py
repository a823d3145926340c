"""Quality filter: a short-circuit cascade of rules, cheapest rejections first.

A document is dropped as soon as one rule rejects it. Rules differ in price
and in how much they reject, so both are measured on a small sample and the
rules run in the order of rejections per second. The order changes the time a
run takes, never which documents it keeps.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.tables import read_documents
from cardwatch.llm.words import TextSlice, over_texts, slices

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_LOWER = np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))
_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def word_count(part: TextSlice) -> np.ndarray:
    return np.diff(part.word_offsets)


def word_characters(part: TextSlice) -> np.ndarray:
    """Code points inside words."""
    blank = np.isin(part.data, [0x20, *range(0x09, 0x0E)])
    return part.counts(_CHARACTER[part.data] & ~blank)


def symbol_count(part: TextSlice) -> np.ndarray:
    return part.counts(_SYMBOL[part.data])


def _lines(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hash, and index of the text, of every line that holds a word."""
    starts, ends = part.runs(part.data != 0x0A)
    words = part.words[0]
    full = np.searchsorted(words, starts) < np.searchsorted(words, ends)
    starts, ends = starts[full], ends[full]
    return part.hashes(starts, ends), part.text_of(starts)


def repeated_lines(part: TextSlice) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    line, text = _lines(part)
    order = np.lexsort((line, text))
    line, text = line[order], text[order]
    again = (line[1:] == line[:-1]) & (text[1:] == text[:-1])
    return np.bincount(text[1:][again], minlength=part.n_texts)


def repeated_words(part: TextSlice) -> np.ndarray:
    """Words inside a window of three words that their text holds twice or more."""
    word, text = part.word_hashes, part.word_text
    if len(word) < 3:
        return np.zeros(part.n_texts, np.int64)
    at = np.flatnonzero(text[2:] == text[:-2])
    odd = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
    window = word[at] + word[at + 1] * odd[0] + word[at + 2] * odd[1] + text[at].astype(np.uint64) * odd[2]
    order = np.argsort(window)
    window = window[order]
    same = window[1:] == window[:-1]
    twice = np.zeros(len(at), bool)
    twice[1:] |= same
    twice[:-1] |= same
    first = at[order[twice]]
    covered = np.zeros(len(word), bool)
    for k in range(3):
        covered[first + k] = True
    return np.bincount(text[covered], minlength=part.n_texts)


def too_few_words(part: TextSlice) -> np.ndarray:
    return word_count(part) < 50


def mostly_repeated(part: TextSlice) -> np.ndarray:
    return 100 * repeated_words(part) > 50 * word_count(part)


def many_symbols(part: TextSlice) -> np.ndarray:
    """More than one markup or currency symbol for every four words."""
    return 4 * symbol_count(part) > word_count(part)


def shouting(part: TextSlice) -> np.ndarray:
    """More capital than small ASCII letters."""
    return part.counts(_UPPER[part.data]) > part.counts(_LOWER[part.data])


def duplicated_lines(part: TextSlice) -> np.ndarray:
    """More than half of the lines repeat an earlier one."""
    lines = np.bincount(_lines(part)[1], minlength=part.n_texts)
    return 2 * repeated_lines(part) > lines


def odd_word_length(part: TextSlice) -> np.ndarray:
    """Words of under 2 or over 15 characters on average."""
    words, characters = word_count(part), word_characters(part)
    return (characters < 2 * words) | (characters > 15 * words)


Rule = Callable[[TextSlice], np.ndarray]
BASE_RULES: tuple[Rule, ...] = (too_few_words, mostly_repeated)
RULES: tuple[Rule, ...] = (*BASE_RULES, many_symbols, shouting, duplicated_lines, odd_word_length)


def _subset(part: TextSlice, rows: np.ndarray) -> TextSlice:
    """The given texts of a slice; the slice itself if those are all."""
    if len(rows) == part.n_texts:
        return part
    low, end = part.offsets[rows], part.offsets[rows + 1]
    data = [part.data[a:b] for a, b in zip(low, end, strict=True)]
    offsets = np.concatenate([[0], np.cumsum(end - low)]).astype(np.int64)
    return TextSlice(np.concatenate(data) if data else part.data[:0], offsets)


def first_rejection(part: TextSlice, rules: tuple[Rule, ...]) -> np.ndarray:
    """Index of the rule that rejects each text, or -1. A rule sees only the
    texts that all rules before it let pass."""
    verdict = np.full(part.n_texts, -1)
    left, rest = np.arange(part.n_texts), part
    for k, rule in enumerate(rules):
        rejected = rule(rest)
        verdict[left[rejected]] = k
        if rejected.any():
            left, rest = left[~rejected], _subset(rest, np.flatnonzero(~rejected))
    return verdict


def order_rules(texts: list[str | None], rules: tuple[Rule, ...] = RULES) -> tuple[Rule, ...]:
    """Rules by texts rejected per second on a sample, most first. Without a
    sample the given order stays."""
    if not texts:
        return rules
    gain = {}
    for rule in rules:
        rejected, seconds = 0, 1e-9
        for _, _, part in slices(pa.array(texts, pa.string())):  # a new slice, so that no rule profits from another's work
            began = time.perf_counter()
            rejected += int(rule(part).sum())
            seconds += time.perf_counter() - began
        gain[rule] = rejected / seconds
    return tuple(sorted(rules, key=gain.__getitem__, reverse=True))


def sample_texts(docs: DataFrame, text: str = "text", at_most: int = 500) -> list[str | None]:
    """A few texts to measure rules on; never more than ``at_most`` rows."""
    return [r[0] for r in docs.select(text).sample(fraction=0.02, seed=7).limit(at_most).collect()]


def quality_cascade(docs: DataFrame, keep: list[str], text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``keep`` columns of every document, ``rejected_by`` (name of the rule
    that rejected it, null if kept) and the counts the base rules rest on.

    A null text counts as empty and has no words, so ``too_few_words`` or an
    earlier rule rejects it. Repeated rows are judged one by one, an empty
    table gives an empty result and other columns are ignored."""
    ordered = order_rules(sample_texts(docs, text), rules)
    names = pa.array([r.__name__ for r in ordered], pa.string())

    def measure(part: TextSlice) -> list:
        verdict = first_rejection(part, ordered)
        by = names.take(pa.array(verdict, mask=verdict < 0))
        counts = (word_count, word_characters, symbol_count, repeated_lines, repeated_words)
        return [*(f(part) for f in counts), by]

    fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, rejected_by string"
    return over_texts(docs, keep, fields, measure, text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, whether the two
    base rules reject it, and whether the whole cascade keeps it."""
    measured = quality_cascade(read_documents(spark, data_dir), ["doc_id"])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"), "rejected_by",
    )
