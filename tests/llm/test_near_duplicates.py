"""Classes of near duplicates against a comparison of all pairs."""

import re
from collections import Counter
from itertools import combinations

import numpy as np

from alertwise.llm import near_duplicates
from tests.llm.test_corpus import prose


def plain(rows):
    """The classes, by comparing every text with every other."""
    bags = {}
    for i, text in rows:
        w = re.findall(r"[a-z0-9]+", text.lower())
        bags[i] = Counter(tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1)))
    least = {i: i for i in bags}

    def find(i):
        while least[i] != i:
            i = least[i]
        return i

    for a, b in combinations(sorted(bags), 2):
        shared = (bags[a] & bags[b]).total()
        if 10 * shared >= 8 * (bags[a].total() + bags[b].total() - shared):
            x, y = sorted((find(a), find(b)))
            least[y] = x
    return {i: find(i) for i in bags}


def test_pairs_on_a_crowded_template_are_all_linked(spark):
    # Made up: texts with 300 words in common, similar to 0.74, in pairs that also share 19 words, which makes 0.8 or little more.
    rows = [(i, f"{prose(1, 300)} {prose(5000 + i // 2, 19)} {prose(100 + i, 36)}") for i in range(300)]
    # Repeated runs of words count as often as they occur, and the order of equal runs doesn't matter.
    rows += [(1000 + i, " ".join([prose(7, 20)] * n + [prose(8, 20)] * m)) for i, (n, m) in enumerate([(8, 8), (8, 7), (12, 2), (11, 2), (2, 12)])]
    expected = plain(rows)
    assert len(set(expected.values())) > 150 > sum(expected[i] == i for i in range(1, 300, 2)) + 100
    assert dict(near_duplicates.classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()) == expected


def test_occurrences_are_as_similar_as_the_weights():
    weight = np.array([3.0, 1.0, 2.0, 4.0])
    h, text = near_duplicates.occurrences(np.array([5, 9, 5, 9], np.uint64), weight, np.array([0, 0, 1, 1]))
    assert text.tolist() == [0] * 4 + [1] * 6 and len(set(h[:4].tolist()) & set(h[4:].tolist())) == 2 + 1
