"""Toxicity scores from a subsequence string-kernel SVM with Nyström landmarks.

Insults are often disguised with inserted characters ("i.d.i--o.t", "i d i o t")
or carry unseen endings. The kernel compares words by the letter sequences they share,
gaps allowed: each subsequence of three or four letters counts less the more it
is stretched. Training words come from labelled documents. The SVM works on
their similarities to a few landmark words (Nyström), and because the kernel
is an inner product, the trained machine folds into one weight per
subsequence, which scores a word without visiting the landmarks. A text is as
toxic as its most toxic word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.tables import LABELS, learning_fold, read_corpus_table, read_documents, stored
from cardwatch.llm.words import TextSlice, fresh_name, over_texts, slices

FEATURES = 1 << 20
DECAY = 0.6

#: Letter codes: a-z from 1, digits from 27, second bytes of other letters from
#: 37; everything else is 0 and skipped, however much of it stands between letters.
_CODE = np.zeros(256, np.uint32)
_CODE[0x61:0x7B] = _CODE[0x41:0x5B] = np.arange(1, 27)
_CODE[0x30:0x3A] = np.arange(27, 37)
_CODE[0x80:0xC0] = 37 + np.arange(64) % 27

#: Distances of the later letters from the first, for three and four letters.
SHAPES = [c for n, reach in ((2, 4), (3, 5)) for c in combinations(range(1, reach + 1), n)]


def _subsequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """For each shape: word and feature of every subsequence in the given
    spans of ``data``, and the shape's weight."""
    length = ends - starts
    word = np.repeat(np.arange(len(starts), dtype=np.int32), length)
    first = np.cumsum(length) - length
    code = _CODE[data[np.arange(len(word)) - np.repeat(first - starts, length)]]
    letter = code > 0
    n = int(letter.sum())
    code = np.concatenate([code[letter], np.zeros(8, np.uint32)])
    word = np.concatenate([word[letter], np.full(8, -1, np.int32)])
    for shape in SHAPES:
        feature = code[:n].copy()
        for step in shape:
            feature = (feature << np.uint32(6)) | code[step : n + step]
        found = np.flatnonzero(word[:n] == word[shape[-1] : n + shape[-1]])
        hashed = (feature[found] + np.uint32(len(shape))) * np.uint32(0x9E3779B1) >> np.uint32(12)
        yield word[found], hashed, DECAY ** (shape[-1] - len(shape))


def _spelled_words(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end of every run of three or more words of one letter each."""
    (starts, ends), text = part.words, part.word_text
    letters = np.concatenate([[0], np.cumsum(_CODE[part.data] > 0)])
    single = np.flatnonzero(letters[ends] - letters[starts] == 1)
    if not len(single):
        return single, single, single
    new = np.flatnonzero(np.append(True, (np.diff(single) > 1) | (np.diff(text[single]) > 0)))
    size = np.diff(np.append(new, len(single)))
    first, size = single[new[size > 2]], size[size > 2]
    return text[first], starts[first], ends[first + size - 1]


@dataclass
class ToxicityModel:
    """One weight per subsequence, and the logistic curve over the highest word."""

    weights: np.ndarray
    bias: float
    slope: float = 4.0
    cut: float = 0.0

    def word_margins(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total, norm = np.zeros(len(starts)), np.full(len(starts), 1e-9)
        for word, feature, weight in _subsequences(data, starts, ends):
            total += np.bincount(word, self.weights[feature] * weight, len(starts))
            norm += np.bincount(word, minlength=len(starts)) * weight**2
        return total / np.sqrt(norm) + self.bias

    def text_margins(self, part: TextSlice) -> np.ndarray:
        """Margin of the most toxic word of each text, -2 without words. Three or
        more single letters in a row are also read as one word."""
        starts, ends, code = part.distinct_words()
        out = np.full(part.n_texts, -2.0)
        np.maximum.at(out, part.word_text, self.word_margins(part.data, starts, ends)[code])
        text, starts, ends = _spelled_words(part)
        np.maximum.at(out, text, self.word_margins(part.data, starts, ends))
        return out

    def scores(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (margins - self.cut), -30, 30)))


def _features(words: list[str]):
    """Normalised subsequence vectors of a few thousand words as (row, column, value)."""
    part = next(slices(pa.array(words, pa.string()), 1 << 40))[2]
    starts, ends = part.offsets[:-1], part.offsets[1:]
    found = [(w, f, np.full(len(w), x)) for w, f, x in _subsequences(part.data, starts, ends)]
    row, column, value = (np.concatenate(x) for x in zip(*found, strict=True))
    norm = np.sqrt(np.bincount(row, value**2, len(words)) + 1e-9)
    return row, column, value / norm[row]


def _similarities(words: list[str], landmarks: list[str]) -> np.ndarray:
    mark, of, size = _features(landmarks)
    used, place = np.unique(of, return_inverse=True)
    marks = np.zeros((len(used), len(landmarks)))
    np.add.at(marks, (place, mark), size)
    row, column, value = _features(words)
    shared = np.isin(column, used)
    row, column, value = row[shared], np.searchsorted(used, column[shared]), value[shared]
    return np.column_stack([np.bincount(row, value * marks[column, k], len(words)) for k in range(len(landmarks))])


def train_machine(words: list[str], evidence: np.ndarray, landmarks: list[str], penalty: float = 0.005) -> ToxicityModel:
    """Linear SVM (squared hinge, Newton steps) on Nyström features.

    ``evidence`` is a toxic word's weight among the toxic ones, 0 for others."""
    among = _similarities(landmarks, landmarks)
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    good = values > 1e-6 * values.max()
    whiten = vectors[:, good] / np.sqrt(values[good])
    x = np.column_stack([_similarities(words, landmarks) @ whiten, np.ones(len(words))])
    toxic = evidence > 0
    y = np.where(toxic, 1.0, -1.0)
    weight = np.where(toxic, evidence / evidence.sum(), 1 / max((~toxic).sum(), 1)) * len(y) / 2
    ridge = penalty * np.diag(np.append(np.ones(x.shape[1] - 1), 1e-6))
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        active = (y * (x @ beta) < 1) * weight
        step = np.linalg.solve((x * active[:, None]).T @ x + ridge * len(y) / 100, (x * active[:, None]).T @ y)
        if np.allclose(step, beta, atol=1e-6):
            break
        beta = step
    mark, column, value = _features(landmarks)
    folded = np.bincount(column, value * (whiten @ beta[:-1])[mark], FEATURES)
    return ToxicityModel(folded.astype(np.float32), float(beta[-1]))


def _word_evidence(texts: DataFrame) -> DataFrame:
    """In how many toxic and other texts each word occurs; copies count once."""
    return (
        texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
        .select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}]+"), F.lit(0)))).alias("word"))
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other"))
        .where("length(word) BETWEEN 3 AND 40")
    )


def learn_toxicity(labelled: DataFrame, landmarks: int = 120) -> ToxicityModel | None:
    """Fit on ``labelled`` (text, toxic 0/1), a sample of bounded size such as
    ``labelled_texts`` gives; None if no word sets toxic texts apart.

    Words that occur in toxic texts far more often than chance allows, and by at
    least a twentieth of the clearest word's evidence, are the positive examples. Negative ones are common words, and in a second
    round those that the machine wrongly finds most toxic."""
    sample = stored(labelled.where("text IS NOT NULL AND toxic IS NOT NULL"), "toxicity-sample")
    n = sample.agg(F.avg("toxic"), F.count("*")).first()
    if not n[1] or not 0 < n[0] < 1:
        return None
    words = stored(_word_evidence(sample), "toxicity-words")
    rate, total = n[0], F.col("toxic") + F.col("other")
    surprise = F.col("toxic") * F.log(F.col("toxic") / (total * rate)) + F.when(
        F.col("other") > 0, F.col("other") * F.log(F.col("other") / (total * (1 - rate)))
    ).otherwise(0.0)
    chance = math.log(words.where(total > 1).count() + 2)
    marked = words.withColumn("surprise", F.when(F.col("toxic") > total * rate, surprise).otherwise(0.0))
    top = marked.agg(F.max("surprise")).first()[0]
    found = marked.where(F.col("surprise") > max(chance, top / 20)).orderBy(F.desc("surprise"), "word").limit(3000).collect()
    found = [r for r in found if r["toxic"] > r["other"]]
    positive = [r["word"] for r in found]
    if not positive:
        return None
    clean = marked.where((F.col("surprise") < chance / 2) & (F.col("other") > 0)).select("word")
    negative = [r[0] for r in marked.where("other > 0").where(F.col("surprise") < chance / 2).orderBy(F.desc("other"), "word").limit(3000).collect()]

    def fit() -> ToxicityModel:
        step = max(1, len(positive) * 2 // landmarks)
        marks = list(dict.fromkeys([*positive[: landmarks // 4], *positive[::step], *negative[-landmarks // 2 :]]))
        evidence = np.array([r["toxic"] for r in found] + [0] * len(negative), float)
        return train_machine([*positive, *negative], evidence, marks)

    first = fit()
    scored = over_texts(clean, ["word"], "margin double", lambda part: [first.text_margins(part)], "word")
    hard = scored.where("margin > -0.7").orderBy(F.desc("margin"), "word").limit(3000).collect()
    negative = list(dict.fromkeys([*negative, *(r[0] for r in hard)]))
    model = fit()
    seen = over_texts(sample, ["toxic"], "margin double", lambda part: [model.text_margins(part)]).toPandas()
    return _calibrated(model, seen["margin"].to_numpy(), seen["toxic"].to_numpy() == 1)


def _calibrated(model: ToxicityModel, margin: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Put a score of 0.5 where the fewest sample texts are misjudged, in the
    middle of the widest such gap."""
    order = np.argsort(margin)
    m, y = margin[order], toxic[order]
    wrong = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([[0], np.cumsum(~y[::-1])])[::-1]
    edges = np.concatenate([[m[0] - 1], m, [m[-1] + 1]])
    gaps = np.diff(edges)
    best = np.flatnonzero(wrong == wrong[gaps > 0].min())
    at = best[np.argmax(gaps[best])]
    model.cut = float((edges[at] + edges[at + 1]) / 2)
    return model


def score_toxicity(docs: DataFrame, keep: list[str], model: ToxicityModel | None, text: str = "text", score: str = "score") -> DataFrame:
    """``keep`` columns of every document with its toxicity from 0 to 1.

    Null and empty texts get the low score of a text without words; without a
    model every score is 0."""
    if model is None:
        return docs.select(*keep, F.lit(0.0).alias(score))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return over_texts(docs, keep, f"`{score}` double", lambda p: [shared.value.scores(shared.value.text_margins(p))], text)


def labelled_texts(spark: SparkSession, data_dir: str, docs: DataFrame, at_most: int = 20_000) -> DataFrame:
    """Text and label of documents in the learning fold, in an order that does
    not depend on their content; at most ``at_most`` labels are used."""
    labels = read_corpus_table(spark, data_dir, "labels", LABELS).where("toxic IS NOT NULL").where(learning_fold("doc_id", 5, 0))
    chosen = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(at_most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs = read_documents(spark, data_dir)
    model = learn_toxicity(labelled_texts(spark, data_dir, docs))
    scored = score_toxicity(docs.withColumn("held_out", ~learning_fold("doc_id", 5, 0)), ["doc_id", "held_out"], model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those that score 0.5 or more."""
    model = learn_toxicity(labelled_texts(spark, data_dir, read_documents(spark, data_dir)))
    score = fresh_name(docs.columns, "toxicity")
    return score_toxicity(docs, docs.columns, model, score=score).where(F.col(score) < 0.5).drop(score)
