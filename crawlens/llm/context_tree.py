"""Language-model scores by context-tree weighting over the bytes of words.

Texts are read as words, each closed by a space, and an end.  A byte is eight
binary choices, each predicted after the bytes before it in its word.  Every
context length from none to ``DEPTH`` bytes has a Krichevsky-Trofimov estimate
for each choice, and the weights of context-tree weighting mix them all: a
longer context counts as far as it has predicted the training texts better.

Every context of the training texts has a node of its own.  Those that make up
``RAREST`` of all training bytes are few, whatever the corpus: they form a tree
that every task holds, with its mixture finished as a table of states.  Below it
stand the rarer contexts.  They grow with the corpus, so they stay in shuffles,
where each of their subtrees is mixed as a whole: once to weigh the tree above
it, and once to predict the bytes that texts have in such contexts.

Two longer contexts are no part of this mixture: the whole word, and the word after
the one before it.  Each predicts as often as it was seen in training and leaves
the rest to the next shorter one.  Their counts grow with the corpus, so they
stay in shuffles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlens.llm import shelves
from crawlens.llm.words import byte_grams, coded_words, gram_counts, sums, weighted_unique
from crawlens.session import durable, ensure_python_package

DEPTH = 6
RAREST = 2.0 ** -13  # at most 8,192 contexts of each length are in every task
GRAMS_A_TASK = 500_000
END = b"\n"  # never part of a word
PIECE = 64  # bytes of a long word that are scored in one go
# After a word seen n times, the shorter contexts count as PRIOR * n ** GROWTH
# cases: new successors of a word turn up about as fast as that.
PRIOR, GROWTH = 4.0, 0.8
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a sequence with these counts under the Krichevsky-Trofimov estimator."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """By Stirling's series for x + 8, and the recurrence back to x > 0."""
    shift = np.zeros_like(x)
    for k in range(8):
        shift += np.log(x + k)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - shift


LISTED = 4096
HALVES, WHOLES = _log_gamma(np.arange(LISTED) + 0.5), _log_gamma(np.arange(LISTED) + 1.0) + math.log(math.pi)


def _log_kt_of_few(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """``_log_kt`` of whole numbers, most of them below ``LISTED``."""
    both = zeros + ones
    many = np.flatnonzero(both >= LISTED)
    if not len(many):
        return HALVES[zeros] + HALVES[ones] - WHOLES[both]
    found = HALVES[np.minimum(zeros, LISTED - 1)] + HALVES[np.minimum(ones, LISTED - 1)] - WHOLES[np.minimum(both, LISTED - 1)]
    found[many] = _log_kt(zeros[many].astype(float), ones[many].astype(float))
    return found


def _turned(grams: np.ndarray) -> np.ndarray:
    """Grams with the bytes before the last one in reverse, so that those after the same bytes sort together; and back."""
    return ((grams >> 8).byteswap() >> 8) & ~0xFF | grams & 0xFF


class Contexts:
    """The frequent contexts, numbered by depth and then by value: the states."""

    def __init__(self, depths: np.ndarray, contexts: np.ndarray):
        self.depths, self.contexts = depths, contexts
        self.limits = np.searchsorted(depths, np.arange(DEPTH + 2))

    def states(self, contexts: np.ndarray, longest: np.ndarray | int = DEPTH) -> np.ndarray:
        """The longest frequent context, of ``longest`` bytes or fewer, that each of ``contexts`` ends with."""
        found = np.zeros(len(contexts), np.int64)
        for depth in range(1, DEPTH + 1):
            level = self.contexts[self.limits[depth]:self.limits[depth + 1]]
            if len(level):
                wanted = contexts & ((1 << 8 * depth) - 1)
                at = np.minimum(np.searchsorted(level, wanted), len(level) - 1)
                hit = (level[at] == wanted) & (longest >= depth)
                found[hit] = at[hit] + self.limits[depth]
        return found

    def roots(self, keys: np.ndarray, states: np.ndarray) -> np.ndarray:
        """A hash of the shortest rare context of each turned gram: the root of its subtree."""
        depths = self.depths[states]
        return ((keys >> 8 * (DEPTH - depths)) << 3 | depths).astype(np.uint64) * FACTOR


class RareContexts:
    """Whole subtrees of rare contexts, from distinct turned grams in order and how often training has each."""

    def __init__(self, tree: Contexts, keys: np.ndarray, counts: np.ndarray):
        self.states = states = tree.states(_turned(keys) >> 8)
        self.levels = []  # from the longest contexts: keys, counts, states, and each row's row among the next shorter ones
        for depth in range(DEPTH, 0, -1):
            if not len(keys):
                break
            inner = np.flatnonzero(tree.depths[states] < depth - 1)
            shorter, first, up = np.unique(keys[inner] >> 16 << 8 | keys[inner] & 0xFF, return_index=True, return_inverse=True)
            above = np.full(len(keys), -1)
            above[inner] = up
            self.levels.append((keys, counts, states, above))
            keys, states = shorter, states[inner][first]
            counts = np.bincount(up, counts[inner], len(shorter)).astype(np.int64)

    def mixed(self, choice: int):
        """For one of the eight choices and each level: first rows of its nodes, each row's node, weights, estimates, log probabilities."""
        below = None
        for keys, counts, _, above in self.levels:
            node = keys >> (8 - choice)
            new = np.concatenate([[True], node[1:] != node[:-1]])
            first, which = np.flatnonzero(new), np.cumsum(new) - 1
            both = np.add.reduceat(counts, first)
            ones = np.add.reduceat(counts * (keys >> (7 - choice) & 1), first)
            mixed, weight = _log_kt_of_few(both - ones, ones), np.ones(len(first))
            if below is not None:
                rows, longer = below
                inner = rows >= 0
                own = mixed - math.log(2)
                mixed = np.logaddexp(own, np.bincount(which[rows[inner]], longer[inner], len(first)) - math.log(2))
                weight = np.exp(own - mixed)
            below = above[first], mixed
            yield first, which, weight, (ones + 0.5) / (both + 1), mixed

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        """What the subtrees add to the frequent contexts above them: cells (state * 256 + node) and log probabilities."""
        cells, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
        for choice in range(8):
            for (keys, _, states, above), (first, _, _, _, mixed) in zip(self.levels, self.mixed(choice)):
                root = above[first] < 0
                rows = first[root]
                cells.append(states[rows] * 256 + (1 << choice | (keys[rows] & 0xFF) >> (8 - choice)))
                sums.append(mixed[root])
        return weighted_unique(np.concatenate(cells), np.concatenate(sums))

    def scores(self, tree: ContextTree) -> np.ndarray:
        """Log10 probability of the last byte of each gram; a context never seen predicts as the longest seen one."""
        if not self.levels:
            return np.zeros(0, np.float32)
        keys = self.levels[0][0]
        total, row, seen = np.zeros(len(keys)), np.arange(len(keys)), []
        for level, counts, _, above in self.levels:
            new = np.concatenate([[True], level[1:] >> 8 != level[:-1] >> 8])
            known = (np.add.reduceat(counts, np.flatnonzero(new)) > 0)[np.cumsum(new) - 1]
            grams = np.flatnonzero((row >= 0) & known[row])
            seen.append((grams, row[grams]))
            row = np.where(row >= 0, above[row], -1)
        for choice in range(8):
            node = self.states, (1 << choice | (keys & 0xFF) >> (8 - choice)) - 1
            one, left, last = tree.sure[node], tree.left[node], tree.estimate[node]
            for (grams, rows), (_, which, weight, estimate, _) in reversed([*zip(seen, self.mixed(choice))]):
                at = which[rows]
                last[grams] = estimate[at]
                one[grams] += left[grams] * weight[at] * last[grams]
                left[grams] *= 1 - weight[at]
            one = np.clip(one + left * last, 1e-12, 1 - 1e-12)
            total += np.log10(np.where(keys >> (7 - choice) & 1, one, 1 - one))
        return total.astype(np.float32)


class ContextTree(Contexts):
    """States with the log10 probability of each next byte if no longer context was seen, and the state it leads to."""

    def __init__(self, places: Contexts, counts: np.ndarray, rare: np.ndarray):
        """``counts[i]``: how often each byte followed context i; ``rare[i]``: log probabilities of the rare contexts right below it."""
        super().__init__(places.depths, places.contexts)
        depths, contexts = self.depths, self.contexts
        size = len(depths)
        tree = np.zeros((size, 512))
        tree[:, 256:] = counts
        for node in range(255, 0, -1):
            tree[:, node] = tree[:, 2 * node] + tree[:, 2 * node + 1]
        parent = self.states(contexts, np.maximum(depths - 1, 0))
        zeros, ones = tree[:, 2::2], tree[:, 3::2]
        own = _log_kt(zeros, ones)
        mixed, children, weight = own.copy(), rare.copy(), np.ones_like(own)
        for depth in range(DEPTH, -1, -1):
            level = slice(self.limits[depth], self.limits[depth + 1])
            if depth < DEPTH:
                mixed[level] = np.logaddexp(own[level], children[level]) - math.log(2)
                weight[level] = np.exp(own[level] - math.log(2) - mixed[level])
            if depth:
                np.add.at(children, parent[level], mixed[level])
        # The chance of a one: ``sure`` from contexts up to this one, and ``left`` to share among longer ones.
        self.estimate = (ones + 0.5) / (zeros + ones + 1)
        self.sure, self.left = weight * self.estimate, 1 - weight
        for depth in range(1, DEPTH + 1):
            level = slice(self.limits[depth], self.limits[depth + 1])
            up = parent[level]
            self.sure[level] = self.sure[up] + self.left[up] * self.sure[level]
            self.left[level] *= self.left[up]
        one = np.clip(self.sure + self.left * self.estimate, 1e-12, 1 - 1e-12)
        choice = np.zeros((size, 512))
        choice[:, 2::2], choice[:, 3::2] = np.log10(1 - one), np.log10(one)
        for node in range(2, 512):
            choice[:, node] += choice[:, node // 2] if node > 3 else 0
        self.scores = choice[:, 256:].astype(np.float32)
        following = (contexts[:, None] << 8 | np.arange(256)) & ((1 << 8 * DEPTH) - 1)
        reach = np.minimum(depths + 1, DEPTH)[:, None] + np.zeros(256, np.int64)
        self.next = self.states(following.ravel(), reach.ravel()).reshape(size, 256).astype(np.int32)
        self.start = int(self.states(np.array([0x20]))[0])

    def read(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The grams of all words, each closed by a space, and of an end; their states; and how many each word has.

        Long words are read in pieces side by side; each piece first reads the
        bytes before it, which settle its state.
        """
        grams, sizes = byte_grams(words, DEPTH + 1)
        states = np.full(len(grams) + 1, self.start, np.int32)
        if words:
            flat = grams & 0xFF
            pieces = -(-sizes // PIECE)
            word = np.repeat(np.arange(len(words)), pieces)
            nth = np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = (np.cumsum(sizes) - sizes)[word] + nth * PIECE
            stop = np.minimum(begin + PIECE, np.cumsum(sizes)[word])
            read = np.where(nth > 0, begin - DEPTH, begin)
            order = np.argsort(read - stop, kind="stable")  # longest first
            begin, stop, read = begin[order], stop[order], read[order]
            state = np.where(nth[order] > 0, 0, self.start)
            lengths = stop - read
            live = len(word) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
            for step, n in enumerate(live):
                at = read[:n] + step
                own = at >= begin[:n]
                states[at[own]] = state[:n][own]
                state[:n] = self.next.ravel()[state[:n] * 256 + flat[at]]
        return np.append(grams, 0x20 << 8 | END[0]), states, np.append(sizes, 1)

    def rare_grams(self, grams: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Which grams have a context that is not in the tree; the distinct ones by subtree: hashes of the roots, turned grams; each one's place."""
        rare = np.flatnonzero(self.depths[states] < DEPTH)
        keys, first, which = np.unique(_turned(grams[rare]), return_index=True, return_inverse=True)
        roots = self.roots(keys, states[rare][first])
        order = np.argsort(roots, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return rare, roots[order], keys[order], place[which]

    def score_words(self, words: list[bytes], rare: np.ndarray | None = None) -> np.ndarray:
        """Log10 probability of each word with its closing space, and of an end.

        ``rare`` holds the scores of ``rare_grams``; without it they are predicted by the tree alone.
        """
        grams, states, sizes = self.read(words)
        each = self.scores[states, grams & 0xFF].astype(float)
        if rare is not None:
            at, _, _, place = self.rare_grams(grams, states)
            each[at] = rare[place]
        return np.add.reduceat(each, np.cumsum(sizes) - sizes)


def _log10_sum(counts: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """log10(counts + 10^rest), also where 10^rest is too small for a float."""
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(counts), rest * math.log(10)) / math.log(10)


def fit(docs: DataFrame, text: str = "text") -> ContextTree:
    """Build the tree from all words of ``docs``, lower-cased; each text ends once."""
    grams = durable(gram_counts(docs, text, DEPTH + 1, lower=True)
                    .union(docs.agg(F.lit(0x20 << 8 | END[0]).cast("bigint"), F.count(F.lit(1)))))
    total, distinct = grams.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    cut = F.transform(F.sequence(F.lit(0), F.lit(DEPTH)), lambda d: F.struct(
        d.alias("depth"), F.col("gram").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), 8 * (d + 1)) - 1).alias("gram")))
    contexts = (grams.select(F.explode(cut).alias("x"), "n").groupBy("x").agg(F.sum("n").alias("n"))
                .groupBy(F.col("x.depth").alias("depth"), F.shiftright("x.gram", 8).alias("context"))
                .agg(F.sum("n").alias("all"), F.collect_list(F.struct(F.col("x.gram").bitwiseAND(F.lit(255)).alias("byte"), "n")).alias("next"))
                .where((F.col("all") >= total * RAREST) | (F.col("depth") == 0))  # 256 entries in a list at most
                .select("depth", "context", "next").collect())
    contexts = sorted(contexts, key=lambda row: (row["depth"], row["context"]))
    counts = np.zeros((max(len(contexts), 1), 256))
    for i, row in enumerate(contexts):
        for byte, n in row["next"]:
            counts[i, byte] = n
    places = Contexts(*(np.array([r[c] for r in contexts] or [0], np.int64) for c in ("depth", "context")))
    tasks = distinct // GRAMS_A_TASK + 1

    def by_subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = batch["gram"].to_numpy()
            states = places.states(grams >> 8)
            rare = np.flatnonzero(places.depths[states] < DEPTH)
            keys = _turned(grams[rare])
            part = (places.roots(keys, states[rare]) >> np.uint64(32)) % np.uint64(tasks)
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int64)), pa.array(keys), batch["n"].take(pa.array(rare))],
                                             ["part", "key", "n"])

    def mixed(rows: pa.Table) -> pa.Table:
        keys, n = (rows[c].to_numpy() for c in ("key", "n"))
        order = np.argsort(keys)
        return pa.table(dict(zip(("cell", "mixed"), RareContexts(places, keys[order], n[order]).sums())))

    below = (grams.mapInArrow(by_subtree, "part bigint, key bigint, n bigint").groupBy("part").applyInArrow(mixed, "cell bigint, mixed double")
             .groupBy("cell").agg(F.sum("mixed").alias("mixed")).toArrow())  # 255 cells for a frequent context at most
    rare = np.zeros((len(counts), 256))
    rare.ravel()[below["cell"].to_numpy()] = below["mixed"].to_numpy()
    return ContextTree(places, counts, rare[:, 1:])


def score(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every row of ``docs``, learned from those where ``held_out`` is false.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens that
    training has), train_tokens, base_score (log10 probability under word counts
    with one added), score (under all contexts) and bits_per_byte.  A null
    text is empty; a null ``held_out`` counts as false.
    """
    ensure_python_package(docs.sparkSession)
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    tree = docs.sparkSession.sparkContext.broadcast(fit(rows.where(~F.col("held_out"))))
    shelved = shelves.put_on_shelves(rows)

    def tokens(table: pa.Table):
        offsets, codes, words = coded_words(table["text"], lower=True)
        words = [*words.cast(pa.binary()).to_pylist(), END]
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        return offsets, codes, words, hashes, np.argsort(hashes)

    def question(table: pa.Table, _) -> tuple[np.ndarray, np.ndarray]:
        offsets, codes, words, hashes, order = tokens(table)
        return hashes[order], in_training(table, offsets, codes, words)[order]

    def in_training(table: pa.Table, offsets: np.ndarray, codes: np.ndarray, words: list[bytes]) -> np.ndarray:
        """How often the shelf's training texts have each token."""
        training = ~table["held_out"].to_numpy()
        counts = np.bincount(codes[np.repeat(training, np.diff(offsets))], minlength=len(words))
        counts[-1] = training.sum()
        return counts

    def gram_question(table: pa.Table, _) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        offsets, codes, words = coded_words(table["text"], lower=True)
        words = [*words.cast(pa.binary()).to_pylist(), END]
        grams, states, sizes = tree.value.read(words[:-1])
        rare, roots, keys, place = tree.value.rare_grams(grams, states)
        counts = np.repeat(in_training(table, offsets, codes, words), sizes)[rare]
        return roots, np.bincount(place, counts, len(keys)).astype(np.uint32), keys

    def gram_scores(counts: np.ndarray, starts: np.ndarray, keys: np.ndarray):
        if not len(starts):
            return np.zeros(0, np.float32), 0, 0
        found = RareContexts(tree.value, keys.astype(np.int64), np.add.reduceat(counts, starts, dtype=np.int64))
        return shelves.spread(starts, len(counts), found.scores(tree.value)), 0, 0

    def pairs(offsets: np.ndarray, codes: np.ndarray, hashes: np.ndarray):
        """All tokens with the ends of texts, each one's predecessor, the distinct pairs and each token's pair."""
        token = np.insert(codes.astype(np.int64), offsets[1:], len(hashes) - 1)
        before = np.append(len(hashes) - 1, token[:-1])  # a text begins after the end of another
        distinct, which = np.unique((hashes[before] ^ (hashes[before] >> np.uint64(32))) * FACTOR + hashes[token], return_inverse=True)
        return token, before, distinct, which

    def pair_question(table: pa.Table, _) -> tuple[np.ndarray, np.ndarray]:
        offsets, codes, _, hashes, _ = tokens(table)
        _, _, distinct, which = pairs(offsets, codes, hashes)
        training = np.repeat(~table["held_out"].to_numpy(), np.diff(offsets) + 1)
        return distinct, np.bincount(which[training], minlength=len(distinct)).astype(np.uint32)

    def pair_totals(counts: np.ndarray, starts: np.ndarray):
        if not len(starts):
            return counts.astype(np.int64), 0, 0
        return shelves.spread(starts, len(counts), np.add.reduceat(counts, starts, dtype=np.int64)), 0, 0

    def totals(counts: np.ndarray, starts: np.ndarray):
        """Each token's count in training; the bucket's tokens and distinct tokens."""
        if not len(starts):
            return counts, 0, 0
        each = np.add.reduceat(counts, starts)
        return shelves.spread(starts, len(counts), each), each.sum(), (each > 0).sum()

    def scored(table: pa.Table, replies: pa.Table) -> pa.Table:
        offsets, codes, words, hashes, order = tokens(table)
        counts = np.zeros(len(words), np.int64)
        counts[order] = shelves.answers(replies, 0, "i8")
        # Every bucket reports to every shelf, so these cover the corpus.
        all_tokens, distinct = (int(np.sum(replies[c].to_numpy())) for c in ("one", "two"))
        spelled = tree.value.score_words(words[:-1], shelves.answers(replies, 2, "f4"))
        word = _log10_sum(counts, spelled + math.log10(max(distinct, 1))) - math.log10(all_tokens + max(distinct, 1))
        token, before, _, which = pairs(offsets, codes, hashes)
        after = shelves.answers(replies, 1, "i8")[which]
        prior = PRIOR * np.maximum(counts[before], 1) ** GROWTH
        each = _log10_sum(after, word[token] + np.log10(prior)) - np.log10(counts[before] + prior)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        n_tokens = np.diff(offsets) + 1
        base = sums(np.log10(counts[codes] + 1.0), offsets) + math.log10(counts[-1] + 1)
        score = sums(each, offsets + np.arange(len(offsets)))
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": n_tokens,
            "n_known": sums((counts[codes] > 0).astype(np.int64), offsets) + int(counts[-1] > 0),
            "train_tokens": np.full(len(n_tokens), all_tokens), "score": score,
            "base_score": base - n_tokens * math.log10(all_tokens + distinct + 1),
            "bits_per_byte": -score / math.log10(2) / (sums(sizes[codes], offsets) + 1)})

    known = shelves.settle(shelves.ask(shelved, question, None), "i8", totals).union(
        shelves.settle(shelves.ask(shelved, pair_question, None, width=4), "u4", pair_totals, width=4, topic=1)).union(
        shelves.settle(shelves.ask(shelved, gram_question, None), "u4", gram_scores, topic=2, named=True))
    return shelved.docs.groupBy("shelf").cogroup(known.groupBy("shelf")).applyInArrow(
        scored, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                "score double, base_score double, bits_per_byte double")
