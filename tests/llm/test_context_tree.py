"""The byte model against context-tree weighting written out in plain Python, on words made up for this test."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from crawlens.llm import context_tree
from crawlens.llm.context_tree import DEPTH, END

TEXTS = ["the cat sat on the mat", "the theme of the cats", "été the 9", "", None, "a aa aaa aaaaaaaaaaaa"]


def events(word):
    """Each byte of a word and its closing space, after the bytes before it."""
    flat = bytes(DEPTH - 1) + b" " + word + b" "
    return [(flat[i - DEPTH:i], flat[i]) for i in range(DEPTH, len(flat))]


def choices(byte):
    """The eight binary choices that make up a byte: the bits before each, and the bit."""
    return [((1 << k | byte >> (8 - k)), byte >> (7 - k) & 1) for k in range(8)]


class PlainTree:
    def __init__(self, texts):
        self.counts, self.longer = defaultdict(lambda: [0, 0]), defaultdict(set)
        for text in texts:
            words = (text or "").encode().split()
            for context, byte in [*(e for w in words for e in events(w)), (events(b"")[0][0], END[0])]:
                for depth in range(DEPTH + 1):
                    short = context[DEPTH - depth:]
                    if depth:
                        self.longer[short[1:]].add(short)
                    for node, bit in choices(byte):
                        self.counts[short, node][bit] += 1

    def kt(self, context, node):
        """The Krichevsky-Trofimov estimate, one symbol after the other."""
        zeros, ones = self.counts[context, node]
        steps = [(i + 0.5) / (i + 1) for i in range(zeros)] + [(i + 0.5) / (zeros + i + 1) for i in range(ones)]
        return math.prod(steps)

    def mixed(self, context, node):
        if len(context) == DEPTH:
            return self.kt(context, node)
        return (self.kt(context, node) + math.prod(self.mixed(c, node) for c in self.longer[context])) / 2

    def chance_of_one(self, context, node):
        total, left = 0.0, 1.0
        for depth in range(DEPTH + 1):
            short = context[DEPTH - depth:]
            zeros, ones = self.counts[short, node]
            estimate = (ones + 0.5) / (zeros + ones + 1)
            if depth == DEPTH or context[DEPTH - depth - 1:] not in self.longer[short]:
                return total + left * estimate  # a context never seen predicts as the longest seen one
            weight = self.kt(short, node) / 2 / self.mixed(short, node)
            total, left = total + left * weight * estimate, left * (1 - weight)

    def score(self, word):
        chances = [(self.chance_of_one(context, node), bit) for context, byte in events(word) for node, bit in choices(byte)]
        return sum(math.log10(one if bit else 1 - one) for one, bit in chances)


def test_scores_equal_plain_context_tree_weighting(spark):
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string").repartition(2)
    tree, plain = context_tree.fit(docs), PlainTree(TEXTS)
    words = [b"the", b"cat", b"mats", b"aaaaa", "ét".encode(), b"zebra", b"9", b"themecat"]
    for word, score in zip(words, tree.score_words(words)):
        assert math.isclose(score, plain.score(word), rel_tol=1e-5), word


def test_rare_contexts_count_in_full(spark, monkeypatch):
    """Scores are the same whether every context is in the tree, a few are, or none but the empty one."""
    rows = [(i, text, False) for i, text in enumerate(TEXTS)]
    rows += [(10, "the cats mat themes", True), (11, "zebra aaaaa themecat ét", True), (12, "xy" * 200, True)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean").repartition(3)

    def scores(rarest):
        monkeypatch.setattr(context_tree, "RAREST", rarest)
        return {r.doc_id: r.score for r in context_tree.score(docs, F.col("held_out")).collect()}
    whole = scores(0.0)
    for rarest in (0.04, 2.0):
        assert all(math.isclose(score, whole[i], rel_tol=1e-5) for i, score in scores(rarest).items())
