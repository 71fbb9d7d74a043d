"""Byte-pair encoding, token alignment and phrase mining against their libraries or plain Python, on invented texts."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crawlens.llm import alignment, bytepairs, phrases, queries
from crawlens.llm.frequent import split_frequent

SCHEMA = "doc_id bigint, text string, lang string, ids string, pairs string, n int"
LETTERS = "aAbİßΣσ é́̀ñ   \x1c\x85\xa0\t\n\r 12٣½'s't'll,.!-你好한글🙂👍🏽‍"


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(11)
    texts = ["".join(rnd.choice(LETTERS) for _ in range(rnd.randint(0, 60))) for _ in range(400)]
    texts += [None, "", " ", "  ", "x ", " x", "a" * 50_000, "ab1" * 20_000, "=- " * 3000 + "-=" * 5000, "你好" * 20_000,
              "in<|endoftext|>side<|startoftext|>", "<|ENDOFTEXT|>", "</s><s><unk><0x41>", "has ▁ in it", "nul \0 byte"]
    rows = [(i, t, None, "clash", "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:3], SCHEMA).repartition(3).cache()


def test_word_pairs_equal_the_library(docs):
    path = queries.vocabulary_path("word_bpe_49k")
    library = Tokenizer.from_file(path)
    rows = bytepairs.decode(bytepairs.encode(docs, path), path).collect()
    assert len(rows) == docs.count() and set(rows[0].asDict()) == {*docs.columns, "decoded"}
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids, row.text[:40]
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def plain_alignment(text, a, b, a_bytes, b_bytes):
    """Groups between common token ends, and how often each pair of ids shares one."""
    a_ids, b_ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
    raw = (" " + text).encode() if text else b""
    if any(b"".join(names[i] for i in ids) != raw for names, ids in ((a_bytes, a_ids), (b_bytes, b_ids))):
        return [], {}
    ends = []
    for names, ids in ((a_bytes, a_ids), (b_bytes, b_ids)):
        at, seen = 0, []
        for i in ids:
            at += len(names[i])
            seen.append(at)
        ends.append(seen)
    groups, links, low = [], Counter(), 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        group = [[i for i, end in zip(ids, seen) if low < end <= cut] for ids, seen in zip((a_ids, b_ids), ends)] if len(raw) < 500 else None
        groups.append(group)
        for x in group[0] if group else ():
            links.update((x, y) for y in group[1])
        low = cut
    return groups, links


def test_alignment_equals_a_plain_version(docs):
    paths = queries.vocabulary_path("byte_bpe_50k"), queries.model_path()
    short = docs.where("text is null or length(text) < 100")
    rows = alignment.count_links(alignment.align(short, *paths)).collect()
    assert len(rows) == short.count()
    tokenizers = alignment.Tokenizers(*(open(path, "rb").read() for path in paths))
    library = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    expected = [plain_alignment(row.text, tokenizers.a, library, tokenizers.a_bytes, tokenizers.b_bytes) for row in rows]
    counts = Counter(pair for _, links in expected for pair in links)
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    for row, (groups, links) in zip(rows, expected):
        assert row.groups == ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        assert (row.n_a, row.n_b) == tuple(sum(len(group[k]) for group in groups) for k in (0, 1))
        assert (row.n_groups, row.n_links) == (len(groups), sum(links.values()))
        assert row.n_best == sum(n for pair, n in links.items() if counts[pair] == highest[pair[0]])
        assert row.count_sum == sum(n * counts[pair] for pair, n in links.items())
    assert any(not groups and row.text for row, (groups, _) in zip(rows, expected))


def test_long_texts_align_in_bounded_groups(docs):
    long = docs.where("length(text) > 10000")
    rows = alignment.align(long, queries.vocabulary_path("byte_bpe_50k"), queries.model_path()).collect()
    assert len(rows) == 4 and all(row.n_links >= row.n_groups > 0 and sum(row.links) == row.n_links for row in rows)


def test_frequent_part_is_bounded_and_complete(spark):
    counts = spark.range(1000).select("id", (F.lit(100_000) / (F.col("id") + 1)).cast("bigint").alias("n"))
    common, rest = split_frequent(counts, "n", 50)
    assert 0 < common.count() <= 50 and common.union(rest).distinct().count() == 1000
    assert common.agg(F.min("n")).first()[0] > rest.agg(F.max("n")).first()[0]


def plain_phrases(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, seen in counts.items():
        candidates = {p: a for p, a in seen.items() if a >= least and len(p) > 1}
        longer = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i:i + size]] = max(longer[p[i:i + size]], a)
        ranked = []
        for p, a in candidates.items():
            if 100 * longer[p] < 80 * a:
                score, cut = min((2_000_000 * a // (seen[p[:k]] + seen[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), seen[p[:cut]], seen[p[cut:]]))
        out += [(lang, rank, p.decode(), -a, left, right, words[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def made_up_prose(seed):
    rnd = random.Random(seed)
    vocabulary = ["the", "The", "of", "new", "york", "é", "x\x1cy", "\xa0", *(f"w{i}" for i in range(30))]
    ends = [" "] * 12 + [". ", ",", "\n", "\t", "  ", "\r\n", "!"]
    weights = [30, 10, 20, 10, 10, 5, 3, 2, *[2] * 30]
    texts = ["".join(w + rnd.choice(ends) for w in rnd.choices(vocabulary, weights, k=rnd.randint(1, 300))) for _ in range(150)]
    texts += ["a b " * 200, "the new york times\n" * 60, None, "", " .\n"]
    return [(text, rnd.choice(["en", "en", "de", None, "und"])) for text in texts]


def test_collocations_equal_a_plain_version(spark):
    rows = made_up_prose(3)
    df = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, n int, phrase string").repartition(4)
    assert sorted(map(tuple, phrases.collocations(df, top=40).collect())) == plain_phrases(rows, 30, 40)
    assert phrases.collocations(df.where("text = ''")).count() == 0
    assert phrases.collocations(df.limit(0)).count() == 0


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_a_small_trie_bursts_spills_and_counts_the_same(monkeypatch, length):
    for name, value in {"BURST": 8, "HELD": 100, "STEP": 500}.items():
        monkeypatch.setattr(phrases, name, value)
    rows = made_up_prose(5)
    counter, found, runs = phrases.Counter(length, b"" if length == 1 else None), Counter(), 0
    monkeypatch.setattr(counter, "_is_frequent", lambda codes: codes == codes)
    batches = [*counter.count([(t or "").encode() for t, _ in rows], [lang or "und" for _, lang in rows]), *counter.rest()]
    for batch in batches:
        for _, lang, run, counts in zip(*(column.to_pylist() for column in batch.columns)):
            for phrase, n in zip(run.split("\n"), counts, strict=True):
                found[lang, phrase] += n
    expected = Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            expected.update((lang or "und", " ".join(words[i:i + length])) for i in range(len(words) - length + 1))
    assert found == expected and (length == 1 or len(batches) > 2)
