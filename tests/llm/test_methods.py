"""Each method against a brute-force version, a round trip or held-out rows."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rentlake.llm import (language_id, license_scan, mixing, order_minhash, pseudonyms, quality, sampling, sharding,
                          simhash, url_filter)

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
DOCS = "doc_id bigint, text string, lang string, source string"


def prose(rng, words, count):
    return " ".join(rng.choice(words) for _ in range(count))


def documents(spark, scale="sf0.01"):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "documents.parquet"))


def test_languages_of_held_out_documents(spark):
    docs = documents(spark).where("text is not null and lang is not null")
    profiles = language_id.train_profiles(docs.where("doc_id % 4 <> 2"))
    out = language_id.identify_language(docs.where("doc_id % 4 = 2 and length(text) > 50"), profiles)
    right = out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97
    empty = language_id.identify_language(spark.createDataFrame([(1, "12 !"), (2, None)], "doc_id int, text string"), profiles)
    assert [(r.lang_pred, r.score) for r in empty.collect()] == [("und", 0.0)] * 2


def test_licences_whole_changed_and_absent(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(500)]
    notice = license_scan.NOTICES["BSD"]
    changed = notice.replace("Redistribution", "Distribution")  # breaks one shingle
    broken = " ".join(w if i % 3 else "other" for i, w in enumerate(notice.split()))
    texts = {i: f"{prose(rng, words, i * 7)} {notice.upper() if i % 2 else changed} {prose(rng, words, 90)}" for i in range(1, 60)}
    texts |= {100: broken, 101: prose(rng, words, 300), 102: "Released\nunder the MIT License."}
    out = license_scan.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id int, text string")).collect()
    assert {(r.doc_id, r.license) for r in out} == {(i, "BSD") for i in range(1, 60)} | {(102, "MIT")}
    with pytest.raises(ValueError):
        license_scan.scan_licenses(documents(spark), {"short": "All rights reserved."})


def test_licences_equal_exact_containment_in_all_windows(spark):
    rng = random.Random(7)
    notices = license_scan.NOTICES
    words = [w for n in notices.values() for w in n.split()]
    # made up: each notice alone, versions without a template, and mixtures
    texts = [*notices.values(), "licensed under the GNU General Public License, version 1.", "Licensed under CC BY 2.0."]
    texts += [" ".join([prose(rng, words, 60), rng.choice(list(notices.values())), prose(rng, words, 9), rng.choice(list(notices.values()))])
              for _ in range(60)]

    def runs(text):
        w = re.findall(r"[^\W_]+", text.lower())
        return [tuple(w[i:i + 5]) for i in range(len(w) - 4)]

    want = {}
    for i, text in enumerate(texts):
        found = runs(text)
        for name, notice in notices.items():
            wanted = set(runs(notice))
            for start in range(0, len(found), len(wanted)):
                window = set(found[start:start + 2 * len(wanted)])
                share = len(wanted & window) / len(wanted)
                if share >= 0.8 and all(s in window for s in wanted if re.search(r"\d", "".join(s))):
                    key = i, name.split(" ")[0]
                    want[key] = max(want.get(key, 0), share)
    out = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {(r.doc_id, r.license): r.containment for r in out} == want
    assert all((i, name.split(" ")[0]) in want for i, name in enumerate(notices))
    versions = {"GPL-2.0", "GPL-3.0", "CC-BY-3.0", "CC-BY-4.0", "CC-BY-SA-3.0", "CC-BY-SA-4.0"}
    assert all(len(versions & {n for j, n in want if j == i}) < 2 for i in range(len(notices) + 2))


def test_url_rules_and_spread(spark):
    def page(host, path, *links):
        return f"http://{host}{path}", "".join(f'<a href="https://{x}/">x</a>' for x in links)
    pages = [page("A.com", "/x"), page("www.example.com", "/en/1"), page("example.com", "/en/1?q"),
             page("bad.net", "/es/1"), page("bad.net", "/es/2"), page("bad.net", "/de/1"), page("good.net", "/de/1"),
             *[page("fan.org", f"/{i}", "bad.net") for i in range(1)], page("a.com", "/", "friend.org"), page("friend.org", "/1")]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id int, url string, html string")
    rules = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"))
    out = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.filter_urls(df, rules).collect()}
    assert out[0] == ("a.com", "com/", "allow")
    assert out[1] == ("www.example.com", "www.example.com/en/", "allow")
    assert out[2] == ("example.com", "example.com/en/", "block")
    assert out[5] == ("bad.net", None, "block")  # two of the host's three pages are blocked
    assert out[6] == ("good.net", None, "allow")
    assert out[7] == ("fan.org", None, "block")  # links to a blocked host
    assert out[9] == ("friend.org", None, "allow")


def test_hosts_that_link_to_blocked_ones(spark):
    links = {"farm.org": ["bad.net"], "second.org": ["farm.org"], "news.org": ["bad.net", "a.org", "b.org"], "a.org": [], "bad.net": []}
    pages = [(f"http://{host}/{'es' if host == 'bad.net' else 'de'}/{i}", "".join(f'<a href="http://{x}/">x</a>' for x in to))
             for host, to in links.items() for i in range(3 if host == "bad.net" else 40)]
    out = url_filter.filter_urls(spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id int, url string, html string"),
                                 [("net", "/es/", "block")])
    assert {(r.host, r.verdict) for r in out.collect()} == {
        ("bad.net", "block"), ("farm.org", "block"), ("second.org", "block"), ("news.org", "allow"), ("a.org", "allow")}


def test_distrust_counts_pages_and_equals_a_dense_solution(spark):
    # pages of each host by the host they link to; made up
    pages = {"bad.net": {None: 3}, "farm.org": {"bad.net": 40}, "second.org": {"farm.org": 5}, "large.org": {"bad.net": 1, None: 499},
             "fan.org": {"large.org": 1}, "mixed.org": {"bad.net": 21, "large.org": 9}, "few.org": {"bad.net": 10, None: 10}}
    rows = [(f"http://{host}/{'es' if host == 'bad.net' else 'de'}/", f'<a href="https://{to}/">x</a>' if to else "")
            for host, links in pages.items() for to, n in links.items() for _ in range(n)]
    out = url_filter.filter_urls(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id int, url string, html string"),
                                 [("net", "/es/", "block")])
    hosts = list(pages)
    share = np.array([[pages[a].get(b, 0) / sum(pages[a].values()) for b in hosts] for a in hosts])
    distrust = np.linalg.solve(np.eye(len(hosts)) - 0.85 * share, np.array([h == "bad.net" for h in hosts], float))
    verdicts = {(r.host, r.verdict) for r in out.collect()}
    assert verdicts == {(h, "block" if d > 0.5 else "allow") for h, d in zip(hosts, distrust)}
    assert {h for h, v in verdicts if v == "block"} == {"bad.net", "farm.org", "second.org", "mixed.org"}


def test_spread_equals_dense_power_iteration(spark):
    rng = np.random.default_rng(3)
    edges = {(int(a), int(b)): float(w) for a, b, w in rng.integers(1, 9, (25, 3)) if a != b}
    share = {(a, b): w / sum(x for (c, _), x in edges.items() if c == a) for (a, b), w in edges.items()}
    seeds = {1: 5.0, 4: 1.0}
    df = spark.createDataFrame([("t", str(a), str(b), w) for (a, b), w in share.items()], "kind string, src string, dst string, share double")
    got = url_filter.spread(spark.createDataFrame([("t", str(h), m) for h, m in seeds.items()], "kind string, host string, mass double"),
                            df, tolerance=1e-9)
    matrix = np.zeros((10, 10))
    for (a, b), w in share.items():
        matrix[b, a] = w
    start = np.array([seeds.get(i, 0) for i in range(10)])
    want = np.linalg.solve(np.eye(10) - 0.85 * matrix, start)
    found = {int(r.host): r.mass for r in got.collect()}
    assert all(abs(found.get(i, 0) - want[i]) < 1e-5 for i in range(10))


def test_order_fingerprints(spark):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in "bcdfg" for b in ("alo", "iru", "eta", "omi")]
    text = prose(rng, words, 600)
    print_of = order_minhash.signature
    small = order_minhash.likeness(print_of(text), print_of(text[:900] + "#" + text[900:]))
    half = order_minhash.likeness(print_of(text), print_of(text[:1500] + prose(rng, words, 300)))
    assert small > 0.9 > half > 0
    # the same pieces in another order
    blocks = [text[i:i + 60] for i in range(0, len(text), 60)]
    assert order_minhash.likeness(print_of(text), print_of("".join(blocks[::-1]))) < small
    # neighbours across partitions, against a plain loop
    texts = {i: prose(rng, words, rng.randrange(0, 60)) for i in range(0, 90, 3)}
    out = order_minhash.compare_with_neighbours(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5))
    ids = sorted(texts)
    want = {}
    for i, after in zip(ids, ids[1:] + ids[:1]):
        n = len(texts[i]) // 2
        edited = texts[i][:len(texts[i]) - n] + texts[after][:n]
        want[i] = (len(texts[i]), hashlib.sha256(edited.encode()).hexdigest(), order_minhash.as_text(print_of(edited)),
                   order_minhash.likeness(print_of(texts[i]), print_of(texts[after])))
    assert {r.doc_id: (r.n_chars, r.edited_sha256, r.edited_fingerprint, r.near_next) for r in out.collect()} == want


def plain_order_minhash(text):
    """Slots by a search over all numbered pieces for each slot."""
    seen, pieces = {}, []
    for i in range(max(1, len(text) - order_minhash.K + 1)):
        piece = text[i:i + order_minhash.K]
        seen[piece] = seen.get(piece, 0) + 1
        pieces.append((piece, seen[piece]))
    slots = []
    for slot in range(order_minhash.SLOTS):
        rank = [hashlib.sha1(repr((slot, p)).encode()).digest() for p in pieces]
        least = sorted(range(len(pieces)), key=rank.__getitem__)[:order_minhash.PIECES]
        slots.append(tuple(pieces[i] for i in sorted(least)))
    return slots


def test_order_likeness_follows_a_plain_version():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(3, 9))) for _ in range(300)]
    got, want = [], []
    for length in [12] * 40 + [60] * 40:
        text = prose(rng, words, length)
        half = len(text) // 2
        # short texts keep their order too: swapped halves are clearly less alike
        swapped = text[half:] + text[:half]
        for other in (text, swapped, text[:half] + prose(rng, words, length // 2)):
            a, b = plain_order_minhash(text), plain_order_minhash(other)
            got.append(order_minhash.likeness(order_minhash.signature(text), order_minhash.signature(other)))
            want.append(sum(x == y for x, y in zip(a, b)) / len(a))
    for kind in range(3):
        mean = [sum(x[kind::3]) / len(x[kind::3]) for x in (got, want)]
        assert abs(mean[0] - mean[1]) < 0.03
    assert set(got[::3]) == {1.0} and max(got[1::3]) < 0.8


def test_sampling_keys_spread_over_bins(spark):
    # made up: a source of low quality, whose keys are large
    docs = spark.range(50000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"),
                                     F.concat(F.lit("##### 12345 ab "), F.col("id")).alias("text"))
    measured = mixing.measure(docs)
    largest = measured.groupBy(mixing._bin(F.col("key"))).count().agg(F.max("count")).first()[0]
    assert largest < 0.01 * 50000
    # columns with the names of inner steps stay as they are
    named = measured.withColumns({c: F.lit(7) for c in ("_bin", "passes", "_last", "_source")})
    out = mixing.mix_sources(named, share=0.5)
    assert out.where("_bin = 7 and passes = 7 and _last = 7 and _source = 7").count() == 50000
    taken, target = out.agg(F.sum("taken"), F.max("target")).first()
    assert abs(taken - target) <= 4


def test_targets_equal_repeated_sharing(spark):
    sizes = {"a": 100, "b": 1000, "c": 50, None: 400, "d": 0}
    out = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint"), (5, 2, 1), 1.5, 2.0)
    got = {r.source: r.target for r in out.collect()}
    order = sorted(s for s in sizes if s is not None) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    want, free, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 2 * sizes[s]}
        if not over:
            want |= share
            break
        want |= {s: 2.0 * sizes[s] for s in over}
        free, left = free - over, left - sum(2 * sizes[s] for s in over)
    assert got == pytest.approx(want)


def test_mix_reaches_targets(spark):
    out = mixing.mix_sources(mixing.measure(documents(spark)))
    for r in out.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                       F.max("size").alias("largest"), F.max("copies").alias("copies")).collect():
        assert abs(r.taken - r.target) <= r.largest and r.copies <= 2


def test_jump_hash_equals_the_published_loop(spark):
    def jump(key, buckets):
        b, j = -1, 0
        while j < buckets:
            b, key = j, (key * 2862933555777941757 + 1) % (1 << 64)
            j = int((b + 1) * (float(1 << 31) / float((key >> 33) + 1)))
        return b
    keys = [0, 1, -1, 2**63 - 1, -2**63, *[r.getrandbits(63) - 2**62 for r in [random.Random(5)] for _ in range(200)]]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    for n in (1, 2, 24, 1000):
        got = [r[0] for r in df.select(sharding.jump_hash(F.col("k"), n)).collect()]
        assert got == [jump(k % (1 << 64), n) for k in keys]


def test_slots_have_no_gaps_and_growth_moves_into_the_new_shard(spark):
    df = spark.range(5000).withColumn("id", F.when(F.col("id") < 2000, 7).otherwise(F.col("id"))).repartition(7)
    rows = sharding.assign_shards(df, 6, "id", grown_out="grown").collect()
    for shard in range(6):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    assert all(r.grown in (r.shard, 6) for r in rows) and any(r.grown == 6 for r in rows)


def test_sampled_pieces_decode_and_repeat(spark):
    # made-up texts with what vocabularies tend to lack
    texts = ["", "a", "  two  spaces ", "▁ \u0000 😀 ñandú\r\n\tx", "x" * 3000, "日本語" * 50, "word " * 400]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    cut = sampling.encode(df, MODEL, F.col("doc_id"), lossless_out="same")
    first = {r.doc_id: r for r in sampling.decode(cut, MODEL).collect()}
    assert all(r.same and r.decoded == texts[i] for i, r in first.items())
    again = {r.doc_id: r.pieces for r in sampling.encode(df.repartition(4), MODEL, F.col("doc_id")).collect()}
    assert again == {i: r.pieces for i, r in first.items()}


def test_sampled_cuts_follow_their_probabilities():
    v = sampling.Vocabulary(open(MODEL, "rb").read(), 0.5)
    chance = {int(i): c for i, c in zip(v.ids, v.chances)}
    piece = {v.spelling[s:s + n].tobytes().decode(): i for i, (s, n) in enumerate(zip(v.starts, v.sizes)) if i in chance}
    text = " other"

    def every(rest):
        if not rest:
            yield (), 1.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in piece:
                for ids, c in every(rest[n:]):
                    yield (piece[rest[:n]], *ids), c * chance[piece[rest[:n]]]
    want = dict(every(text))
    cuts = sampling.sample_cuts([text[1:]] * 20_000, np.arange(20_000, dtype=np.uint64) * np.uint64(7919), v)
    counts = {}
    for c in cuts:
        counts[tuple(c.tolist())] = counts.get(tuple(c.tolist()), 0) + 1
    assert set(counts) <= set(want)
    total = sum(want.values())
    for ids, c in want.items():
        assert abs(counts.get(ids, 0) / 20_000 - c / total) < 0.015


def test_pseudonyms_keep_format_and_links(spark):
    # invented numbers and addresses
    private = ["und.34@mail7.example.com", "+1 (017) 555-7713", "233.254.104.120", "4111 1111 1111 1111", "1980-02-29",
               "31.12.1999", "123-45-6789", 'token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"']
    clean = ["version 4.0. of 1.2.3.4.5", "4111111111111112", "31/02/2001", "999.1.1.1", "in 2019 and 2020", "CC BY-NC 4.0"]
    text = " and ".join(private)
    df = spark.createDataFrame([(1, text), (2, "again " + text), (3, "; ".join(clean)), (4, "4111111111111111")], "doc_id int, text string")
    out = {r.doc_id: r for r in pseudonyms.pseudonymise(df, "key").collect()}
    assert out[1].replaced == len(private) and not any(p in out[1].text for p in private)
    assert out[2].text == "again " + out[1].text
    assert (out[3].text, out[3].replaced) == ("; ".join(clean), 0)
    assert re.sub(r"\d", "9", out[1].text.split(" and ")[3]) == "9999 9999 9999 9999"
    assert out[4].text == out[1].text.split(" and ")[3].replace(" ", "")
    assert out[1].text != {r.doc_id: r for r in pseudonyms.pseudonymise(df, "other").collect()}[1].text


def test_permutation_is_one_to_one(spark):
    df = spark.range(9000).select(pseudonyms.permute(F.array((F.col("id") / 100).cast("int"), (F.col("id") % 100).cast("int")),
                                                     F.array(F.lit(90), F.lit(100)), "key", "test").alias("p"))
    found = {tuple(r.p) for r in df.collect()}
    assert len(found) == 9000 and all(0 <= a < 90 and 0 <= b < 100 for a, b in found)


def test_simhash_groups_equal_brute_force(spark):
    def slow(text, k):
        words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), text.encode()))
        parts = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    rng = random.Random(4)
    words = [f"w{i}É" for i in range(300)]
    texts = [None, "", "One", "one two"]
    for _ in range(25):
        base = prose(rng, words, 250).split(" ")
        for _ in range(4):
            texts.append(" ".join(base))
            base[rng.randrange(250)] = "Changed"
    df = spark.createDataFrame(list(enumerate(texts, 10)), "doc_id bigint, text string")
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(df, 3, 3).collect()}
    prints = {i: slow(t or "", 3) for i, t in enumerate(texts, 10)}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert got == {i: (prints[i], group[i]) for i in prints}


def test_large_trie_nodes_are_cut_into_blocks(spark, monkeypatch):
    rng = random.Random(6)
    prints = {rng.getrandbits(40) for _ in range(300)}  # all in one node of the upper levels
    prints |= {p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in list(prints)[:200]}
    monkeypatch.setattr(simhash, "BLOCK", 64)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.hamming_links(spark.createDataFrame(signed, "fingerprint bigint"), 3).collect()
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for r in links:
        a, b = r.a % (1 << 64), r.b % (1 << 64)
        assert a in root and b in root
        root[find(a)] = find(b)
    near = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3]
    assert near and all(find(a) == find(b) for a, b in near)


def test_quality_counts_equal_brute_force(spark):
    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
    rng = random.Random(8)
    texts = ["", " \n ", "a b", "x " * 30, "#a é\n#a é\n\n b"]
    for _ in range(30):
        part = prose(rng, "abcdefgh", 12)
        texts.append("\n".join(rng.choice([part, prose(rng, "abcdefgh*|", 9)]) for _ in range(6)))
    df = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality.judge_quality(df).collect()}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def test_unusual_documents_are_dropped(spark):
    rng = random.Random(9)
    words = [f"word{i}" for i in range(2000)]
    rows = [(i, prose(rng, words, 100), "en", "s") for i in range(300)]
    rows += [(i, " ".join(w + "###" for w in prose(rng, words, 100).split()), "en", "s") for i in range(300, 310)]
    kept = {r.doc_id for r in quality.judge_quality(spark.createDataFrame(rows, DOCS)).collect() if r.kept}
    assert kept == set(range(300))
