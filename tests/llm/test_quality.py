from __future__ import annotations

import re
from collections import Counter

from cardwatch.llm import quality
from tests.llm.helpers import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    """The same counts, word by word."""
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_counts_equal_a_word_by_word_count(spark):
    texts = [*ODD_TEXTS, prose(1, 900, 12), "a b c a b c a b", "x\ny\nx\n\n\nx \nx", prose(2, 60) + "\n" + prose(2, 60), "a#b $c <d>"]
    rows = quality.quality_cascade(documents(spark, texts), ["doc_id"]).collect()
    assert {r[0]: tuple(r[1:6]) for r in rows} == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_rule_order_changes_cost_not_result(spark):
    texts = [prose(1, 400), "BIG " * 80, "w ### " * 60, prose(3, 20), None, "the same line\n" * 40]
    judged = []
    for rules in (quality.RULES, quality.RULES[::-1]):
        part = next(quality.slices(quality.pa.array(texts, quality.pa.string())))[2]
        judged.append([v < 0 for v in quality.first_rejection(part, rules)])
    assert judged[0] == judged[1] == [True, False, False, False, False, False]
    assert set(quality.order_rules(texts)) == set(quality.RULES)


def test_empty_table(spark):
    assert quality.quality_cascade(documents(spark, []), ["doc_id"]).count() == 0
