"""Language identification for texts that may switch language.

A word's script narrows down which languages it can belong to. Each word gets
a score per language from letter trigrams, and the Viterbi path over a text's
words, where every change of language costs a penalty, labels its spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.tables import learning_fold, read_documents
from cardwatch.llm.words import TextSlice, over_texts, slices

BUCKETS = 1 << 16
UNKNOWN = "und"

#: Rows of first byte, last byte and script, by the first byte of a UTF-8 letter: ASCII and Latin, Greek,
#: Cyrillic, Hebrew, Arabic, Indic and South-East Asian, Kana, Han, Hangul.
_SCRIPT_RANGES = (
    (0x41, 0x5A, 1), (0x61, 0x7A, 1), (0xC3, 0xCA, 1), (0xCD, 0xCF, 2), (0xD0, 0xD4, 3),
    (0xD6, 0xD7, 4), (0xD8, 0xDC, 5), (0xE0, 0xE1, 6), (0xE3, 0xE3, 7), (0xE4, 0xE9, 8), (0xEA, 0xED, 9),
)
SCRIPTS = 10
_SCRIPT = np.zeros(256, np.int16)
for _first, _last, _script in _SCRIPT_RANGES:
    _SCRIPT[_first : _last + 1] = _script

#: Small ASCII letters stay, capitals become small, other ASCII becomes a blank.
_PLAIN = np.full(256, 0x20, np.uint8)
_PLAIN[0x80:] = np.arange(0x80, 0x100)
_PLAIN[0x61:0x7B] = np.arange(0x61, 0x7B)
_PLAIN[0x41:0x5B] = np.arange(0x61, 0x7B)


def _trigrams(part: TextSlice) -> np.ndarray:
    """Bucket of the three letter bytes around each byte, case ignored."""
    plain = _PLAIN[part.data]
    capital = np.flatnonzero((plain[:-1] == 0xC3) & (plain[1:] >= 0x80) & (plain[1:] <= 0x9E)) + 1
    plain[capital] += 0x20  # accented Latin capitals
    padded = np.full(len(plain) + 2, 0x20, np.uint32)
    padded[1:-1] = plain
    gram = padded[:-2] | padded[1:-1] << np.uint32(8) | padded[2:] << np.uint32(16)
    return (gram * np.uint32(0x9E3779B1)) >> np.uint32(16)


class LanguageModel:
    """Trigram log-probabilities and used scripts of each language."""

    def __init__(self, languages: list[str], trigrams: np.ndarray, scripts: np.ndarray, switch: float = 12.0):
        self.languages, self.switch = languages, switch
        smooth = trigrams + 0.05
        scores = np.log(smooth / smooth.sum(1, keepdims=True))
        self.scores = np.ascontiguousarray((scores - scores.mean(0)).T.astype(np.float32))
        share = scripts / np.maximum(scripts.sum(1, keepdims=True), 1)
        self.allowed = (share > 0.01).T
        self.allowed[~self.allowed.any(1)] = True

    def word_scores(self, part: TextSlice) -> np.ndarray:
        """Score of every word for every language; words without letters get 0."""
        starts, ends = part.words
        letters = _SCRIPT[part.data]
        gram = np.where(letters > 0, _trigrams(part), BUCKETS)
        table = np.vstack([self.scores, np.zeros((1, len(self.languages)), np.float32)])
        out = np.empty((len(starts), len(self.languages)), np.float32)
        if not len(starts):
            return out
        script = np.maximum.reduceat(letters, starts)
        for k in range(len(self.languages)):
            sums = np.zeros(len(gram) + 1)
            np.cumsum(table[gram, k], out=sums[1:])
            out[:, k] = sums[ends] - sums[starts]
        out[~self.allowed[script]] -= 1e3
        out[script == 0] = 0
        return out

    def paths(self, score: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Best language of every word along each text, all texts in step."""
        length = np.diff(offsets)
        order = np.argsort(-length, kind="stable")
        begin, length = offsets[:-1][order], length[order]
        longest = int(length[0]) if len(length) else 0
        running = np.searchsorted(-length, -np.arange(1, longest + 1), side="right")
        origin = np.empty(score.shape, np.int16)
        own = np.arange(score.shape[1], dtype=np.int16)
        best = np.zeros((len(order), score.shape[1]), np.float32)
        label = np.empty(len(score), np.int16)
        for step in range(longest):
            n = running[step]
            at, now = begin[:n] + step, best[:n]
            top = now.argmax(1).astype(np.int16)
            change = now[np.arange(n), top] - self.switch
            moved = change[:, None] > now
            origin[at] = np.where(moved, top[:, None], own)
            now = np.where(moved, change[:, None], now) + score[at]
            best[:n] = now - now.max(1, keepdims=True)
        state = best.argmax(1).astype(np.int16)
        for step in range(longest - 1, -1, -1):
            n = running[step]
            at = begin[:n] + step
            label[at] = state[:n]
            state[:n] = origin[at, state[:n]]
        return label

    def identify(self, part: TextSlice) -> list:
        """Main language of each text, its share of the letters, and the spans."""
        starts, ends = part.words
        label, offsets, text = self.paths(self.word_scores(part), part.word_offsets), part.word_offsets, part.word_text
        letters = np.concatenate([[0], np.cumsum(_SCRIPT[part.data] > 0)])
        size = letters[ends] - letters[starts]
        k = len(self.languages)
        held = np.bincount(text * k + label, weights=size, minlength=part.n_texts * k).reshape(-1, k)
        main, total = held.argmax(1), held.sum(1)
        plain = part.counts((_PLAIN[part.data] > 0x20) & (part.data < 0x80))
        for row in np.flatnonzero(plain == 0):  # other scripts: first bytes alone don't tell letters from signs
            whole = part.data[part.offsets[row] : part.offsets[row + 1]].tobytes().decode("utf-8", "replace")
            total[row] = max(total[row], 1) if any(c.isalpha() for c in whole) else 0
        name = pa.array(self.languages, pa.string()).take(pa.array(main)).to_pylist()
        language = pa.array([x if n else UNKNOWN for x, n in zip(name, total, strict=True)], pa.string())
        sure = np.where(total > 0, held.max(1) / np.maximum(total, 1), 0.0)
        change = np.ones(len(label), bool)
        change[1:] = (label[1:] != label[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(change)
        spans = pa.StructArray.from_arrays(
            [
                pa.array((first - offsets[text[first]]).astype(np.int32)),
                pa.array((np.append(first[1:], len(label))[: len(first)] - offsets[text[first]]).astype(np.int32)),
                pa.array(self.languages, pa.string()).take(pa.array(label[first])),
            ],
            names=["first_word", "end_word", "lang"],
        )
        return [language, sure, pa.ListArray.from_arrays(pa.array(np.searchsorted(first, offsets).astype(np.int32)), spans)]


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", switch: float = 12.0) -> LanguageModel | None:
    """Count letter trigrams and scripts per language over all rows of ``docs``
    that have both; None if there are no such rows. What reaches the driver is
    a table of fixed size per language."""
    docs = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(text, lang)
    languages = sorted(r[0] for r in docs.select(lang).distinct().collect())
    if not languages:
        return None
    width = BUCKETS + SCRIPTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(languages) * width, np.int64)
        for batch in batches:
            code = np.searchsorted(languages, batch.column(1).to_pylist()) if batch.num_rows else np.zeros(0, int)
            for low, end, part in slices(batch.column(0)):
                base = np.repeat(code[low:end] * width, np.diff(part.offsets))
                script = _SCRIPT[part.data]
                letter = script > 0
                total += np.bincount((base + _trigrams(part))[letter], minlength=len(total))
                total += np.bincount((base + BUCKETS + script)[letter], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["cell", "n"])

    cells = docs.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(len(languages) * width)
    table[cells["cell"].to_numpy(np.int64)] = cells["n"]
    table = table.reshape(len(languages), width)
    return LanguageModel(languages, table[:, :BUCKETS], table[:, BUCKETS:], switch)


def identify_languages(docs: DataFrame, keep: list[str], model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``keep`` columns of every document with lang_pred, score (share of the
    letters in that language) and spans (word ranges per language).

    Texts that are null or hold no letter, and all texts when nothing could be
    learned, are ``und`` with score 0."""
    fields = "lang_pred string, score double, spans array<struct<first_word:int,end_word:int,lang:string>>"
    if model is None:
        return docs.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.array().cast("array<struct<first_word:int,end_word:int,lang:string>>").alias("spans"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return over_texts(docs, keep, fields, lambda part: shared.value.identify(part), text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_documents(spark, data_dir).withColumn("held_out", ~learning_fold("doc_id", 4, 2))
    return identify_languages(docs, ["doc_id", "held_out"], learn_languages(docs.where("NOT held_out")))
