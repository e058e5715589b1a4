"""Line up the tokens that two tokenizers cut the same text into.

The first is a byte-level BPE of the ``tokenizers`` library, the second a
SentencePiece model. Both tell which span of the text each token covers. These
spans are the coarse cuts. They are not enough where a character has several
bytes, which byte-level tokens and byte pieces can share; there, the tokens'
own bytes tell where each one ends.

Neither vocabulary joins a character to a space that follows it, so texts are
cut before single spaces, and a word that was met before is not tokenized again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, pre_tokenizers

from rentlake.sinks.scratch import scratch_dir

#: Characters of the texts worked on at a time.
BLOCK_CHARS = 4_000_000
#: Different words that a task remembers, so as not to cut them again.
KNOWN_WORDS = 400_000
#: Words that are tokenized in one call.
LINE_WORDS = 200
#: Up to so many id pairs are sent to every task; more are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000

SPACES = re.compile(r"\s\s")
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """What each id of a byte-level tokenizer stands for. Its entries are
    written in 256 printable characters, one for each byte: those that are
    printable in Latin-1 stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    value = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}
    assert set(value) == set(pre_tokenizers.ByteLevel.alphabet())
    entries = tokenizer.get_vocab(with_added_tokens=True)
    found = [b""] * (max(entries.values()) + 1)
    for entry, i in entries.items():
        found[i] = bytes(value[c] for c in entry) if set(entry) <= set(value) else entry.encode()
    return found


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each piece stands for; U+2581 is a space, ``<0x41>`` the byte 0x41."""
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i in range(model.get_piece_size()) for piece in [model.id_to_piece(i)]]


class Side:
    """One tokenizer: its ids, the bytes of each, and how it cuts lines."""

    def __init__(self, spellings: list[bytes]):
        self.spellings = np.array(spellings, object)
        self.sizes = np.array([len(s) for s in spellings])
        self.names = np.array([str(i) for i in range(len(spellings))], object)

    def ends(self, ids: np.ndarray, span_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        """Where each token of a line ends, in bytes: where its span does, or
        after its own bytes if these don't fill the span."""
        sizes = self.sizes[ids]
        return np.where(sizes == span_ends - span_starts, span_ends, np.cumsum(sizes))


class Numbers(dict):
    """Numbers its keys from 0 in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Aligner:
    """Both tokenizers of a task."""

    def __init__(self, tokenizer: str, model: bytes):
        self.first = Tokenizer.from_str(tokenizer)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a, self.b = Side(token_bytes(self.first)), Side(piece_bytes(self.second))
        self.forget()

    def forget(self) -> None:
        self.words = Numbers()
        self.known = self.align([])

    def look_up(self, texts: list[str]) -> tuple[list[list[int]], dict]:
        """The numbers of each text's words, and what ``align`` says of all
        words by number. Words stay known until there are too many."""
        if len(self.words) > KNOWN_WORDS:
            self.forget()
        before = len(self.words)
        numbers = [list(map(self.words.__getitem__, split_words(t))) if t else [] for t in texts]
        new = self.align(list(islice(self.words, before, None)))
        self.known = {k: v + new[k] if k == "groups" else np.concatenate([v, new[k]]) for k, v in self.known.items()}
        return numbers, self.known

    def cut(self, lines: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None]:
        """For each line, preceded by a space: ids and ends of its tokens by
        both tokenizers; None if either loses a byte of it."""
        for line in lines:
            one = self.first.encode(" " + line, add_special_tokens=False)
            # this one adds the space itself
            two = self.second.encode(line.encode(), return_type="offset_mapping")
            text = (" " + line).encode()
            a, b = np.array(one.ids, np.int64), np.array(two["ids"], np.int64)
            if not len(a) or not len(b) or any(b"".join(s.spellings[i]) != text for s, i in ((self.a, a), (self.b, b))):
                yield None
                continue
            # spans of the first count characters, those of the second bytes after the added space
            spans_a, spans_b = (np.fromiter(chain.from_iterable(x), np.int64, 2 * len(x)).reshape(-1, 2) for x in (one.offsets, two["offsets"]))
            spans_b += 1
            spans_b[0, 0] = 0
            if len(text) > len(line) + 1:
                characters = np.frombuffer((" " + line).encode("utf-32-le"), np.uint32)
                widths = 1 + sum((characters >= least).astype(np.int64) for least in (0x80, 0x800, 0x10000))
                spans_a = np.r_[0, np.cumsum(widths)][spans_a]
            yield a, self.a.ends(a, *spans_a.T), b, self.b.ends(b, *spans_b.T)

    def align(self, words: list[str]) -> dict[str, np.ndarray]:
        """Each word's tokens, preceded by a space, lined up.

        ``n_a, n_b, n_groups, n_links`` per word (zero and ``lost`` where a
        tokenizer loses a byte), ``groups`` as text, and all links in the order
        of words as ``link_a, link_b``.
        """
        # white space at an edge would grow together with the space between words
        alone = [not w or w[0].isspace() or w[-1].isspace() for w in words]
        joined = [i for i, x in enumerate(alone) if not x]
        lines = [joined[k:k + LINE_WORDS] for k in range(0, len(joined), LINE_WORDS)] + [[i] for i, x in enumerate(alone) if x]
        found: list[tuple] = []
        lost = np.zeros(len(words), bool)
        while lines:
            again = []
            for line, cut in zip(lines, self.cut([" ".join(words[i] for i in line) for line in lines])):
                if cut is not None:
                    found.append((line, *cut))
                elif len(line) > 1:
                    again += [[i] for i in line]
                else:
                    lost[line] = True
            lines = again
        # one long row of bytes, in which word after word ends
        order = np.array([i for line, *_ in found for i in line], np.int64)
        sizes = np.array([len(words[i].encode()) + 1 for i in order], np.int64)
        ends = np.cumsum(sizes)
        before = np.cumsum([0, *(x[2][-1] for x in found)])[:-1]
        empty = np.zeros(0, np.int64)
        a, a_ends, b, b_ends = (np.concatenate([empty, *(x[k] + (s if k in (2, 4) else 0) for x, s in zip(found, before))])
                                for k in (1, 2, 3, 4))
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        pieces = np.union1d(a_ends, b_ends)
        link_a, link_b = a[np.searchsorted(a_ends, pieces)], b[np.searchsorted(b_ends, pieces)]

        # "a1,a2|b1;a3|b2,b3;": what follows an id depends on whether its group ends
        tokens = np.concatenate([self.a.names[a], self.b.names[b]])
        closes = np.concatenate([np.isin(a_ends, shared, assume_unique=True), np.isin(b_ends, shared, assume_unique=True)])
        follows = np.where(closes, np.repeat(["|", ";"], [len(a), len(b)]).astype(object), ",")
        at = np.concatenate([np.searchsorted(shared, a_ends) * 2, np.searchsorted(shared, b_ends) * 2 + 1])
        rank = np.argsort(at, kind="stable")
        text = (tokens + follows)[rank].tolist()
        last = np.searchsorted(at[rank], 2 * np.searchsorted(shared, ends) + 1, "right")

        def per_word(places: np.ndarray) -> np.ndarray:
            out = np.zeros(len(words), np.int64)
            out[order] = np.diff(np.searchsorted(places, ends, "right"), prepend=0)
            return out

        groups = np.full(len(words), "", object)
        groups[order] = ["".join(text[i:j]) for i, j in zip([0, *last[:-1].tolist()], last.tolist())]
        n_links = per_word(pieces)
        # links in the order of words
        start = np.zeros(len(words), np.int64)
        start[order] = np.cumsum(n_links[order]) - n_links[order]
        links = np.repeat(start - np.cumsum(n_links) + n_links, n_links) + np.arange(n_links.sum())
        groups = groups.tolist()
        return {"n_a": per_word(a_ends), "n_b": per_word(b_ends), "n_groups": per_word(shared), "n_links": n_links,
                "groups": groups, "lost": lost, "link_a": link_a[links], "link_b": link_b[links]}


@lru_cache(maxsize=1)
def _aligner(tokenizer: str, model: bytes) -> Aligner:
    return Aligner(tokenizer, model)


def split_words(text: str) -> list[str]:
    """Cut a text at the single spaces between other characters."""
    if not SPACES.search(text) and text[0] != " " != text[-1]:
        return text.split(" ")
    return SINGLE_SPACE.split(text)


def _times(owner: np.ndarray, value: np.ndarray, weight: np.ndarray | None, n_values: int) -> tuple[np.ndarray, ...]:
    """Distinct pairs of owner and value, sorted, with the sum of their weights."""
    key = owner * n_values + value
    order = np.argsort(key, kind="stable") if weight is not None else None
    key = np.sort(key) if order is None else key[order]
    first = np.flatnonzero(np.r_[True, np.diff(key) != 0]) if len(key) else np.zeros(0, np.int64)
    times = np.diff(np.r_[first, len(key)]) if order is None else np.add.reduceat(weight[order], first) if len(key) else key
    return key[first] // n_values, key[first] % n_values, times


def align_texts(texts: list[str], aligner: Aligner) -> list[pa.Array]:
    """The columns that ``align_tokens`` adds, for these texts."""
    words, found = aligner.look_up(texts)
    sizes = np.array([len(w) for w in words], np.int64)
    flat = np.fromiter(chain.from_iterable(words), np.int64, sizes.sum())
    row = np.repeat(np.arange(len(texts)), sizes)
    lost = np.zeros(len(texts), bool)
    lost[row[found["lost"][flat]]] = True
    flat, row = flat[~lost[row]], row[~lost[row]]
    columns = [pa.array(np.bincount(row, found[c][flat], len(texts)).astype(np.int64)) for c in ("n_a", "n_b", "n_groups", "n_links")]
    group = found["groups"].__getitem__
    columns.append(pa.array(["" if gone else "".join(map(group, w))[:-1] for w, gone in zip(words, lost)], pa.string()))
    del words
    # each document's distinct words, then their distinct links
    row, word, times = _times(row, flat, None, len(found["lost"]) + 1)
    n = found["n_links"]
    start = np.cumsum(n) - n
    at = np.repeat(start[word] - np.cumsum(n[word]) + n[word], n[word]) + np.arange(n[word].sum())
    pairs, pair = np.unique(found["link_a"] << 32 | found["link_b"], return_inverse=True)
    row, pair, times = _times(np.repeat(row, n[word]), pair[at], np.repeat(times, n[word]), max(1, len(pairs)))
    borders = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
    return columns + [pa.ListArray.from_arrays(borders, pa.array(x)) for x in (pairs[pair], times)]


ALIGNED = (("n_a", "bigint"), ("n_b", "bigint"), ("n_groups", "bigint"), ("n_links", "bigint"), ("groups", "string"),
           ("pairs", "array<bigint>"), ("times", "array<bigint>"))


def align_tokens(docs: DataFrame, tokenizer_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Line up both tokenizers' tokens in every whole text, with a space before it.

    One row per row of ``docs``: ``doc_id``, the numbers of tokens ``n_a, n_b``,
    and ``groups``, in which tokens meet that end at the same byte, as
    ``a1,a2|b1;a3|b2,b3`` in ids. A link joins two tokens that share a byte:
    ``n_links`` counts them, ``pairs`` has their distinct ids (the first times
    2^32 plus the second) and ``times`` how often each is linked. Null and empty
    texts, and those of which a tokenizer loses a byte, have no tokens. Names of
    special tokens inside a text are plain text.
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer_path, encoding="utf-8") as f, open(model_path, "rb") as g:
        files = context.broadcast((f.read(), g.read()))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], *(T.StructField(n, T._parse_datatype_string(t)) for n, t in ALIGNED)])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            texts = batch["text"].to_pylist()
            sizes = np.cumsum([len(t) for t in texts])
            borders = [0, *(np.flatnonzero(np.diff(sizes // BLOCK_CHARS)) + 1).tolist(), len(texts)]
            for i, j in zip(borders, borders[1:]):
                if i < j:
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(i, j - i), *align_texts(texts[i:j], aligner)], names=schema.names)

    return rows.mapInArrow(align, schema)


def rate_links(aligned: DataFrame) -> DataFrame:
    """Compare each document's links with what is usual for their tokens.

    ``aligned`` has the columns ``pairs, times`` of ``align_tokens`` and any
    others. They are replaced by ``n_best``, the links whose pair of ids is
    linked in as many documents as any pair of the same first id, and
    ``count_sum``, the sum over links of the documents that link their pair.
    Rows are written to the shared scratch folder once, as they are needed twice.
    """
    spark = aligned.sparkSession
    path = scratch_dir(spark, "aligned")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    first = F.shiftright("pair", 32)
    counts = stored.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    path = scratch_dir(spark, "pairs")
    counts.write.parquet(path)
    counts = spark.read.parquet(path)
    most = counts.groupBy(first.alias("a")).agg(F.max("documents").alias("most"))
    rated = counts.join(most, first == F.col("a")).select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    if counts.count() <= BROADCAST_PAIRS:
        rated = F.broadcast(rated)
    links = stored.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "_row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = links.join(rated, "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return (stored.drop("pairs", "times").join(sums, "_row", "left").drop("_row")
            .withColumns({c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("n_best", "count_sum")}))
