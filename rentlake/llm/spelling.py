"""Group spelling variants of words by a walk over a trie of letter counts.

Every word is described by how often letters of each of 16 groups occur in it.
One inserted letter raises one of these counts by one (a surplus), one deleted
letter lowers one (a deficit), and a replaced letter does at most one of each.
The words of a text collection therefore form a trie by their successive
counts, in which the words next to a given one lie on paths that stray from its
own by a surplus of one and a deficit of one at most. A depth-first walk spends
this budget, and the words at the leaves it reaches are compared letter by
letter.

Spark deals words out by the first few counts. A word also goes where a word
near to it may be at home, so that each task finds all near words of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.sinks.scratch import cut_lineage

#: What a word consists of: letters of Latin-1.
LETTERS = re.compile(r"[A-Za-zÀ-ÿ]+")
#: Groups of letters, the most telling first; any other letter counts as the last.
GROUPS = ("e", "a", "i", "n", "r", "o", "s", "t", "l", "u", "d", "c", "m", "p", "bfghv")
LEVELS = len(GROUPS) + 1
#: Most words that one path of the trie's upper part may hold, unless it is whole.
NODE_WORDS = 50_000
#: Words at home in one task, on average.
TASK_WORDS = 10_000
#: Node pairs and word pairs held at a time; more are worked through in parts.
FRONTIER = 1 << 18
#: Distinct words of a partition held before they are passed on.
HELD_WORDS = 200_000


def lower_ascii(text: str) -> str:
    """Lower-case A-Z and nothing else."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3, text_col: str = "text") -> DataFrame:
    """``word, n``: the words of at least ``min_length`` letters in all texts
    and how often each occurs, from ``min_count`` on.

    Words are the longest runs of Latin-1 letters, A-Z lower-cased. Null texts
    have none. Repeated rows count each time.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()

        def passed_on() -> pd.DataFrame:
            found = {w: n for w, n in held.items() if len(w) >= min_length}
            return pd.DataFrame({"word": pd.Series(list(found), dtype=object), "n": pd.Series(list(found.values()), dtype="int64")})

        for batch in batches:
            for text in batch["text"]:
                held.update(LETTERS.findall(lower_ascii(text)))
                if len(held) > HELD_WORDS:
                    yield passed_on()
                    held.clear()
        yield passed_on()

    rows = docs.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    return (rows.mapInPandas(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def letter_counts(word: Column) -> list[Column]:
    """How many letters of each group a word has."""
    counts = [F.length(word) - F.length(F.translate(word, group, "")) for group in GROUPS]
    return [*counts, F.length(word) - reduce(Column.__add__, counts)]


class Trie:
    """Words sorted by their letter counts. A node of level k is a range of
    words that agree in the first k counts; nodes of a level are numbered."""

    def __init__(self, words: np.ndarray):
        sizes = np.array([len(w) for w in words], np.int64)
        letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        group = np.full(256, LEVELS - 1)
        for i, members in enumerate(GROUPS):
            group[list(members.encode("latin-1"))] = i
        counts = np.bincount(np.repeat(np.arange(len(words)), sizes) * LEVELS + group[letters],
                             minlength=len(words) * LEVELS).reshape(-1, LEVELS).astype(np.int32)
        self.order = np.lexsort(counts.T[::-1])
        counts = counts[self.order]
        self.letters, self.sizes = letters, sizes[self.order]
        self.starts = (np.cumsum(sizes) - sizes)[self.order]
        # for each level: of each node, the node above and its count there
        self.above, self.count = [], []
        node = np.zeros(len(words), np.int64)
        for level in range(LEVELS):
            new = np.r_[True, (np.diff(node) != 0) | (np.diff(counts[:, level]) != 0)]
            self.above.append(node[new])
            self.count.append(counts[new, level])
            node = np.cumsum(new) - 1
        self.first = np.flatnonzero(new)
        self.last = np.r_[self.first[1:], len(words)]


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places start, start + 1, ... of each span, one span after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def close_leaves(own: Trie, every: Trie) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of leaves whose letter counts differ by a surplus of one and a
    deficit of one at most."""
    stack = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1, np.int8), np.zeros(1, np.int8))]
    while stack:
        level, a, b, surplus, deficit = stack.pop()
        if level == LEVELS:
            yield a, b
            continue
        if len(a) > FRONTIER:
            half = len(a) // 2
            stack += [(level, *(x[:half] for x in (a, b, surplus, deficit))), (level, *(x[half:] for x in (a, b, surplus, deficit)))]
            continue
        above = own.above[level]
        low = np.searchsorted(above, a)
        below = np.searchsorted(above, a, "right") - low
        child, pair = spans(low, below), np.repeat(np.arange(len(a)), below)
        scale = max(own.count[level].max(), every.count[level].max()) + 3
        known = every.above[level] * scale + every.count[level] + 1
        found = []
        for step in (0, 1, -1):
            left = np.flatnonzero((surplus[pair] == 0) if step == 1 else (deficit[pair] == 0)) if step else slice(None)
            p, c = pair[left], child[left]
            wanted = b[p] * scale + own.count[level][c] + 1 + step
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            hit = known[at] == wanted
            p = p[hit]
            found.append((c[hit], at[hit], surplus[p] + (step == 1), deficit[p] + (step == -1)))
        stack.append((level + 1, *(np.concatenate(x) for x in zip(*found))))


def shared_ends(own: Trie, every: Trie, i: np.ndarray, j: np.ndarray, step: int) -> np.ndarray:
    """How many letters word i and word j have in common from the start
    (``step`` 1) or from the end (-1)."""
    shorter = np.minimum(own.sizes[i], every.sizes[j])
    a = own.starts[i] + (own.sizes[i] - 1 if step < 0 else 0)
    b = every.starts[j] + (every.sizes[j] - 1 if step < 0 else 0)
    same, open_ = np.zeros(len(i), np.int64), np.arange(len(i))
    while len(open_):
        k = same[open_]
        open_ = open_[k < shorter[open_]]
        k = same[open_] * step
        open_ = open_[own.letters[a[open_] + k] == every.letters[b[open_] + k]]
        same[open_] += 1
    return same


def near_words(own: Trie, every: Trie) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of words, by their places in both tries, that differ by exactly
    one inserted, deleted or replaced letter. Words have two letters or more."""
    def ends(t: Trie, at: int) -> np.ndarray:
        first = t.starts + (t.sizes - 2) * at
        return t.letters[first].astype(np.uint16) << 8 | t.letters[first + 1]

    own_start, own_end, start, end = ends(own, 0), ends(own, 1), ends(every, 0), ends(every, 1)
    for a, b in close_leaves(own, every):
        width = own.last[a] - own.first[a]
        word, leaf = spans(own.first[a], width), np.repeat(b, width)
        sizes = every.last[leaf] - every.first[leaf]
        parts = np.flatnonzero(np.diff(np.cumsum(sizes) // FRONTIER)) + 1
        for w, f, n in zip(np.split(word, parts), np.split(every.first[leaf], parts), np.split(sizes, parts)):
            i, j = np.repeat(w, n), spans(f, n)
            # one change leaves the first two letters alone or the last two
            alike = (own_start[i] == start[j]) | (own_end[i] == end[j])
            i, j = i[alike], j[alike]
            longer = np.maximum(own.sizes[i], every.sizes[j])
            before = shared_ends(own, every, i, j, 1)
            fits = (before < longer) & (np.abs(own.sizes[i] - every.sizes[j]) < 2)
            i, j, longer, before = i[fits], j[fits], longer[fits], before[fits]
            near = before + shared_ends(own, every, i, j, -1) >= longer - 1
            yield i[near], j[near]


def _describe(group: pd.DataFrame) -> pd.DataFrame:
    """Number of near words and the most frequent one of each word at home."""
    words, n = group["word"].to_numpy(object), group["n"].to_numpy()
    home = np.flatnonzero(group["home"].to_numpy())
    if not len(home):
        return pd.DataFrame()
    own, every = Trie(words[home]), Trie(words)
    pairs = [(own.order[i], every.order[j]) for i, j in near_words(own, every)]
    i, j = (np.concatenate([p[k] for p in pairs] or [np.zeros(0, np.int64)]) for k in (0, 1))
    near = (pd.DataFrame({"at": i, "near": words[j], "near_n": n[j]})
            .sort_values(["at", "near_n", "near"], ascending=[True, False, True]).drop_duplicates("at").set_index("at"))
    found = pd.DataFrame({"word": words[home], "n": n[home], "n_near": np.bincount(i, minlength=len(home))}).join(near)
    return found.astype({"word": object, "near": object, "near_n": "Int64"})


def add_near_words(words: DataFrame) -> DataFrame:
    """For each row of ``word, n``: ``n_near``, the number of other words that
    differ by exactly one letter, and ``near, near_n``, the most frequent of
    them (of several the first in code-point order). Words are distinct, of
    Latin-1 letters and at least five long."""
    words = cut_lineage(words.select("word", "n", F.array(*letter_counts(F.col("word"))).alias("counts")))
    counts = [F.col("counts")[i] for i in range(LEVELS)]
    total, depth = words.count(), 2
    while depth < LEVELS:
        largest = words.groupBy(*[c.alias(f"c{i}") for i, c in enumerate(counts[:depth])]).count().agg(F.max("count")).first()[0]
        if (largest or 0) <= NODE_WORDS:
            break
        depth += 1
    tasks = max(1, total // TASK_WORDS)
    one = lambda *signs: [dict(zip(at, signs)) for at in permutations(range(depth), len(signs))]
    strays = [{}, *one(1), *one(-1), *one(1, -1)]
    task = lambda s: F.pmod(F.xxhash64(*[counts[i] + s.get(i, 0) for i in range(depth)]), F.lit(tasks)).cast("int")
    # no word has fewer than no letters of a group
    visits = [F.when(F.least(F.lit(0), *[counts[i] + x for i, x in s.items()]) == 0, task(s)) for s in strays[1:]]
    dealt = (words.select("word", "n", F.array_distinct(F.array_compact(F.array(task({}), *visits))).alias("tasks"))
             .select("word", "n", F.posexplode("tasks").alias("place", "task"))
             .select("task", "word", "n", (F.col("place") == 0).alias("home")))
    return dealt.groupBy("task").applyInPandas(_describe, "word string, n bigint, n_near bigint, near string, near_n bigint")


def group_variants(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """Lead each word of ``word, n`` back to the spelling it is a variant of:
    ``word, form, root, n, n_near, form_n``.

    A word's form is its most frequent near word, if that is at least ``ratio``
    times as frequent (more than once, so that forms cannot go in circles), else
    null. The root is reached from the word over forms; a word without a form
    is its own. An empty table gives an empty one.
    """
    if ratio <= 1:
        raise ValueError("ratio must be more than 1")
    words = cut_lineage(words)
    is_form = F.col("near_n") >= ratio * F.col("n")
    found = cut_lineage(add_near_words(words).select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", "n_near", F.when(is_form, F.col("near_n")).alias("form_n")))
    # paths to the root double in length each time
    paths = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    before = None
    while True:
        paths = cut_lineage(paths)
        state = paths.agg(F.bit_xor(F.xxhash64("word", "root"))).first()
        if state == before:
            break
        before = state
        further = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        paths = paths.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return (found.join(paths, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
