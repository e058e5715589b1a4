"""Spelling variants, vector search and token alignment against plain versions."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlake.llm import pseudonyms, spelling, token_alignment, vector_search

TOKENIZERS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def near(a, b):
    """Whether exactly one letter differs."""
    if len(a) < len(b):
        a, b = b, a
    cuts = {a[:i] + a[i + 1:] for i in range(len(a))}
    return a != b and (b in cuts if len(a) > len(b) else len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)


def test_spelling_variants(spark, monkeypatch):
    rng = random.Random(5)
    words = {"".join(rng.choices("abeéßz", k=rng.randrange(5, 9))) for _ in range(300)} | {"a" * 3000, "a" * 2999 + "b", "a" * 2999}
    counts = {w: rng.choice([3, 5, 9, 40, 41, 900]) for w in sorted(words)}
    monkeypatch.setattr(spelling, "NODE_WORDS", 50)
    monkeypatch.setattr(spelling, "TASK_WORDS", 6)
    monkeypatch.setattr(spelling, "FRONTIER", 64)
    got = {r.word: r for r in spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()}
    forms = {}
    for w, n in counts.items():
        close = sorted((x for x in counts if near(w, x)), key=lambda x: (-counts[x], x))
        forms[w] = close[0] if close and counts[close[0]] >= 2 * n else None
        assert (got[w].n, got[w].n_near, got[w].form, got[w].form_n) == (n, len(close), forms[w], counts.get(forms[w]))
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        assert got[w].root == root
    assert len(got) == len(counts)


def test_words_of_odd_texts(spark):
    # made up: two case rules, a null, an empty text and letters outside Latin-1
    texts = ["Straße STRASSE ÉTUDES études", "straße, études!", None, "", "ételstraße études 'Études' ŁÓDŹ", "straße strasse"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    assert {tuple(r) for r in spelling.count_words(docs, min_count=1).collect()} == {
        ("straße", 3), ("strasse", 2), ("études", 3), ("Études", 2), ("ételstraße", 1)}
    assert spelling.group_variants(spelling.count_words(docs.limit(0))).count() == 0


def test_vector_search(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 9, (900, 4)).astype(float)
    vectors[100:400] = vectors[7]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    # odd rows take no part; of a repeated id the greater vector counts; short vectors end in zeros
    rows += [(1000, None), (1001, [1.0, None, 0.0, 0.0]), (1002, [math.inf, 0.0, 0.0, 0.0]), (1003, [math.nan] * 4), (None, [99.0] * 4)]
    rows += [(5, [-99.0] * 4), (7, vectors[7].tolist()), (1004, [3.0])]
    monkeypatch.setattr(vector_search, "LEAF", 16)
    monkeypatch.setattr(vector_search, "LEAST_ROWS", 100)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 10)
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_inner_products(df, F.col("vec_id") % 20 == 7, 5).collect()}
    known = {i: v for i, v in enumerate(vectors)} | {1004: np.array([3.0, 0, 0, 0])}
    want = {}
    for q in (i for i in known if i % 20 == 7):
        best = sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:5]
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(best)}
    assert got == want
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id bigint, embedding array<double>")
    assert [tuple(r) for r in vector_search.top_inner_products(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2)]
    assert vector_search.top_inner_products(few.limit(0), F.col("vec_id") == 0).count() == 0


def plain_alignment(text, aligner):
    """Tokens of the whole text, walked through together."""
    tokens = [(aligner.first.encode(" " + text, add_special_tokens=False).ids, aligner.a), (aligner.second.encode(text), aligner.b)]
    if not text or any(b"".join(side.spellings[i] for i in ids) != (" " + text).encode() for ids, side in tokens):
        return "", Counter()
    (a, side_a), (b, side_b) = tokens
    groups, links, i, j, at_a, at_b = [([], [])], Counter(), 0, 0, len(side_a.spellings[a[0]]), len(side_b.spellings[b[0]])
    while True:
        links[a[i], b[j]] += 1
        one, two = at_a <= at_b, at_b <= at_a
        if one:
            groups[-1][0].append(str(a[i]))
            i += 1
        if two:
            groups[-1][1].append(str(b[j]))
            j += 1
        if i == len(a):
            return ";".join("|".join(map(",".join, g)) for g in groups), links
        if one and two:
            groups.append(([], []))
        at_a += len(side_a.spellings[a[i]]) if one else 0
        at_b += len(side_b.spellings[b[j]]) if two else 0


def test_token_alignment(spark):
    with open(TOKENIZERS[0], encoding="utf-8") as f, open(TOKENIZERS[1], "rb") as g:
        aligner = token_alignment.Aligner(f.read(), g.read())
    texts = ["a  b\n c ", "日本 <s> <|endoftext|> 😀x 😀", " lead", "trail ", " ", "\n", "x▁y", "tab\tq  ", "é", "a \u0085b", "\x00 a", None, "",
             "same words, same words", "same words, same words", "word " * 3000, "x" * 5000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, pairs string")
    aligned = token_alignment.align_tokens(docs, *TOKENIZERS).cache()
    want = {i: plain_alignment(t or "", aligner) for i, t in enumerate(texts)}
    for r in aligned.collect():
        groups, links = want[r.doc_id]
        assert r.groups == groups
        assert {(p >> 32, p & 0xFFFFFFFF): n for p, n in zip(r.pairs, r.times)} == links
        assert (r.n_links, r.n_groups) == (links.total(), len(groups.split(";")) if groups else 0)
    documents = Counter(p for _, links in want.values() for p in links)
    most = {a: max(n for (x, _), n in documents.items() if x == a) for a, _ in documents}
    for limit in (token_alignment.BROADCAST_PAIRS, 0):
        with pytest.MonkeyPatch.context() as m:
            m.setattr(token_alignment, "BROADCAST_PAIRS", limit)
            rated = token_alignment.rate_links(aligned).collect()
        assert {r.doc_id: (r.n_best, r.count_sum) for r in rated} == {
            i: (sum(n for p, n in links.items() if documents[p] == most[p[0]]), sum(n * documents[p] for p, n in links.items()))
            for i, (_, links) in want.items()}
    assert token_alignment.rate_links(token_alignment.align_tokens(docs.limit(0), *TOKENIZERS)).count() == 0


def test_pseudonyms_bear_long_hosts(spark):
    # made up: an address whose host has very many parts
    text = "write to a@b" + ".a.bb" * 50_000 + " today"
    out = pseudonyms.pseudonymise(spark.createDataFrame([(1, text)], "doc_id int, text string"), "key").first()
    assert len(out.text) > 100_000 and out.text.startswith("write to ") and out.text.endswith(" today")
