"""Sampled SentencePiece segmentations, and lossless decoding.

A text can be cut into a vocabulary's pieces in many ways, and a model that
sees different cuts of the same word learns the word better. All cuts form a
lattice over the text. The forward pass adds up the probability of all cuts up
to each place; the backward pass starts at the end and draws one piece after
the other in proportion. Random numbers follow from the row's key and the
place in the text, so the same row always gets the same cuts.

No piece reaches over the start of a run of spaces or mixes letters with other
characters. So a text is a sequence of independent parts, each with the spaces
before it, and the lattice of each distinct part is built once for many
documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.llm.language_id import letter_table

#: Texts are worked on in blocks of about so many bytes, and their lattices are
#: built for so many code points at a time.
BLOCK_BYTES, STRETCH_CHARS = 4_000_000, 500_000
#: Draws are compared on this grid, exactly.
GRID = 1 << 20
BASE, STEP = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)
#: Low bits of a piece's hash; they rule out most of what is no piece.
MASK = np.uint64((1 << 22) - 1)
#: Sums of probabilities are scaled anew beyond this logarithm.
FAR = 200.0


class Vocabulary:
    """The pieces of a SentencePiece model with their probabilities.

    A unigram model has its own. A BPE model has only the order in which pieces
    were merged, most frequent first; by Zipf's law the n-th is taken to be as
    frequent as 1 / n. ``alpha`` below 1 flattens the choice, above 1 it
    sharpens it. A character without a piece is written as its UTF-8 bytes.
    """

    def __init__(self, model: bytes, alpha: float):
        p = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = p.get_piece_size()
        byte = [i for i in range(size) if p.is_byte(i)]
        if len(byte) != 256:
            raise ValueError("the model has no pieces for single bytes, so decoding would lose text")
        self.byte_ids = np.zeros(256, np.int32)
        pieces = [b""] * size
        for i in byte:
            value = int(p.id_to_piece(i)[1:-1], 16)
            self.byte_ids[value], pieces[i] = i, bytes([value])
        normal = [i for i in range(size) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))]
        score = {i: p.get_score(i) for i in normal}
        if all(s == int(s) for s in score.values()):  # merge ranks, not log-probabilities
            score = {i: -np.log(rank + 10) for rank, i in enumerate(sorted(normal, key=lambda i: (-score[i], i)))}
        texts = {i: p.id_to_piece(i).replace("▁", " ") for i in normal}
        for i, text in texts.items():
            pieces[i] = text.encode()
        self.spelling = np.frombuffer(b"".join(pieces), np.uint8)
        self.sizes = np.array([len(x) for x in pieces])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.longest = max(map(len, texts.values()))
        keys = np.array([_hash(text) for text in texts.values()], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(list(texts), np.int32)[order]
        self.maybe = np.zeros(int(MASK) + 1, bool)
        self.maybe[keys & MASK] = True
        self.chances = np.array([np.exp(alpha * score[i]) for i, t in texts.items()])[order]
        self.unknown = float(np.exp(alpha * min(score.values())) / 10)


def _hash(text: str) -> int:
    h = 0
    for c in text:
        h = (h * int(BASE) + ord(c) + 1) % (1 << 64)
    return h


@lru_cache(maxsize=4)
def _vocabulary(model: bytes, alpha: float) -> Vocabulary:
    return Vocabulary(model, alpha)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each range, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def split_parts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the parts of texts begin: at each text, at each run of spaces, and
    where letters and other characters meet."""
    kind = (letter_table()[points] != 0).astype(np.int8)
    kind[points == ord(" ")] = 2
    begins = np.ones(len(points), bool)
    begins[1:] = (kind[1:] != kind[:-1]) & (kind[:-1] != 2)
    begins[text_starts] = True
    return np.flatnonzero(begins)


def lattice(characters: np.ndarray, lengths: np.ndarray, v: Vocabulary
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lattices of all parts in one, from their code points and lengths.

    Places are numbered through; a part of n code points has n + 1, and
    ``last`` has each part's last. An edge is a piece between two places: where
    it starts (``back``), its id (or, for a character without a piece, -1 minus
    its code point), and ``upto``: the place where it ends, less 1, plus the
    chance of it or an earlier edge being the one that the cuts up to there
    end with. So ``upto`` rises over all edges.
    """
    last = np.cumsum(lengths + 1) - 1
    points = np.zeros(last[-1] + 1, np.uint64)  # points[i] is the code point before place i
    inside = np.ones(len(points), bool)
    inside[last - lengths] = False
    points[inside] = characters
    depth = np.arange(len(points)) - np.repeat(last - lengths, lengths + 1)

    ends = np.flatnonzero(inside)
    back, end, piece, chance = [], [], [], []
    value, power = np.zeros(len(ends), np.uint64), np.uint64(1)
    for size in range(1, v.longest + 1):
        room = depth[ends] >= size
        ends, value = ends[room], value[room]
        if not len(ends):
            break
        with np.errstate(over="ignore"):
            value = value + (points[ends - size + 1] + np.uint64(1)) * power
            power = power * BASE
        known = v.maybe[value & MASK]
        place = np.minimum(np.searchsorted(v.keys, value[known]), len(v.keys) - 1)
        sure = v.keys[place] == value[known]
        known[known], place = sure, place[sure]
        found = ends[known]
        back.append(found - size), end.append(found)
        piece.append(v.ids[place]), chance.append(v.chances[place])
        if size == 1:
            other = ends[~known]
            back.append(other - 1), end.append(other)
            code = points[other].astype(np.int32)
            piece.append(np.where(code < 128, v.byte_ids[code & 127], -1 - code)), chance.append(np.full(len(other), v.unknown))
    back, end, piece, chance = map(np.concatenate, (back, end, piece, chance))
    order = np.argsort(end, kind="stable")
    back, end, piece, chance = back[order], end[order], piece[order], chance[order]

    # forward: one step for each depth, over all parts at once
    reach = np.zeros(len(points))
    reach[last - lengths] = 1
    by_depth = np.argsort(depth[end], kind="stable")
    stops = np.cumsum(np.bincount(depth[end]))
    weight = np.empty(len(end))
    for a, b in zip(stops[:-1], stops[1:]):
        edges = by_depth[a:b]
        into = end[edges]
        weight[edges] = passed = reach[back[edges]] * chance[edges]
        first = np.flatnonzero(np.concatenate([[True], into[1:] != into[:-1]]))
        reach[into[first]] = np.add.reduceat(passed, first)
        now = into[first]
        now = now[np.abs(np.log(reach[now])) > FAR]
        if len(now):  # only ratios within reach of the next pieces matter
            scale = reach[now]
            for behind in range(v.longest):
                near = depth[now] >= behind
                reach[now[near] - behind] /= scale[near]
    first = np.flatnonzero(np.concatenate([[True], end[1:] != end[:-1]]))
    edges = np.diff(first, append=len(end))
    summed = np.cumsum(weight / np.repeat(np.add.reduceat(weight, first), edges))
    begun = np.repeat(np.concatenate([[0], summed[first[1:] - 1]]), edges)
    upto = np.round((summed - begun) * GRID) / GRID
    upto[first + edges - 1] = 1
    return last, back, piece, end - 1 + upto


def _stretches(lengths: np.ndarray) -> list[slice]:
    """Slices of the parts with about ``STRETCH_CHARS`` code points each."""
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(lengths) // STRETCH_CHARS)) + 1).tolist(), len(lengths)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def hash_parts(points: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each part of a text."""
    out = np.empty(len(starts), np.uint64)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(lengths.max(), BASE))
        for some in _stretches(lengths):
            first, sizes = starts[some], lengths[some]
            inside = points[first[0]:first[-1] + sizes[-1]]
            out[some] = np.add.reduceat((inside + STEP) * powers[_ranges(np.zeros_like(sizes), sizes)], first - first[0])
    return out


def _lattices(points: np.ndarray, starts: np.ndarray, lengths: np.ndarray, v: Vocabulary
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As ``lattice``, for parts of a longer text and built in stretches, which
    bounds the working memory."""
    built, places = [], 0
    for some in _stretches(lengths):
        last, back, piece, upto = lattice(points[_ranges(starts[some], lengths[some])], lengths[some], v)
        built.append((last + places, (back + places).astype(np.int32), piece, upto + places))
        places += last[-1] + 1
    return tuple(np.concatenate(x) for x in zip(*built))


def sample_cuts(texts: list[str], seeds: np.ndarray, v: Vocabulary) -> list[np.ndarray]:
    """Draw one segmentation for each text: arrays of piece ids."""
    # as SentencePiece does, a text starts with one more space
    points = np.frombuffer("".join([" " + t for t in texts if t]).encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(points):
        return [np.zeros(0, np.int32) for _ in texts]
    sizes = np.array([len(t) + 1 if t else 0 for t in texts])
    text_starts = np.cumsum(sizes) - sizes
    starts = split_parts(points, text_starts[sizes > 0])
    lengths = np.diff(starts, append=len(points))
    borders = np.append(np.searchsorted(starts, text_starts), len(starts))
    counts = np.diff(borders)
    with np.errstate(over="ignore"):
        number = (np.arange(len(starts)) - np.repeat(borders[:-1], counts)).astype(np.uint64)
        random = np.repeat(seeds.astype(np.uint64), counts) + number * STEP

    # equal parts share a lattice, and stand together from here on
    parts = hash_parts(points, starts, lengths)
    active = np.argsort(parts)
    parts = parts[active]
    new = np.concatenate([[True], parts[1:] != parts[:-1]])
    distinct = active[new]
    last, back, piece, upto = _lattices(points, starts[distinct], lengths[distinct], v)
    which = np.cumsum(new) - 1

    # backward: all parts of all texts take one step at a time
    at, until, random = last[which], (last - lengths[distinct])[which], random[active]
    steps, taken = [], np.zeros(len(starts), np.int64)
    while len(active):
        with np.errstate(over="ignore"):
            random = (random ^ random >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
            random = (random ^ random >> np.uint64(27)) * np.uint64(0x94D049BB133111EB) + STEP
        drawn = ((random >> np.uint64(44)).astype(np.float64) + 0.5) / GRID
        edge = np.searchsorted(upto, at - 1 + drawn)
        steps.append((active, piece[edge]))
        taken[active] += 1
        at = back[edge]
        more = at > until
        at, until, active, random = at[more], until[more], active[more], random[more]
    stops = np.cumsum(taken)
    ids = np.empty(stops[-1], np.int32)
    for step, (which, drawn_ids) in enumerate(steps):
        ids[stops[which] - 1 - step] = drawn_ids
    cuts = np.split(ids, np.concatenate([[0], stops])[borders[1:-1]])
    return [_spell_out(c, v) if (c < 0).any() else c for c in cuts]


def _spell_out(ids: np.ndarray, v: Vocabulary) -> np.ndarray:
    """Replace characters without a piece by their bytes."""
    odd = np.flatnonzero(ids < 0)
    spelt = [v.byte_ids[list(chr(-1 - i).encode("utf-8", "surrogatepass"))] for i in ids[odd].tolist()]
    sizes = np.ones(len(ids), np.int64)
    sizes[odd] = [len(s) for s in spelt]
    out = np.repeat(ids, sizes)
    out[out < 0] = np.concatenate(spelt)
    return out


def encode(docs: DataFrame, model_path: str, key: Column, alpha: float = 0.5, text_col: str = "text",
           out: str = "pieces", lossless_out: str | None = None) -> DataFrame:
    """Add a sampled segmentation of each whole text, as an array of piece ids.

    ``key`` seeds a row's draws: equal texts with equal keys have equal pieces,
    in any order and partitioning. The ids are those of the SentencePiece model
    at ``model_path``, which is read once, here. Null and empty texts have no
    pieces. With ``lossless_out``, each segmentation is decoded again, and that
    column tells whether the text came back. Existing columns of the two output
    names are replaced.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    added = [T.StructField(out, T.ArrayType(T.IntegerType()))]
    if lossless_out:
        added.append(T.StructField(lossless_out, T.BooleanType()))
    keyed = docs.drop(*[f.name for f in added]).withColumn("_seed", F.xxhash64(key))
    schema = T.StructType([f for f in keyed.schema if f.name != "_seed"] + added)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = _vocabulary(model.value, alpha)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            borders = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK_BYTES)) + 1).tolist(), len(sizes)]
            for start, end in zip(borders, borders[1:]):
                if start == end:
                    continue
                rows = batch.slice(start, end - start)
                texts = [t or "" for t in rows[text_col].to_pylist()]
                cuts = sample_cuts(texts, rows["_seed"].to_numpy().view(np.uint64), v)
                offsets = np.cumsum([0, *map(len, cuts)]).astype(np.int32)
                new = [pa.ListArray.from_arrays(offsets, np.concatenate(cuts))]
                if lossless_out:
                    new.append(pa.array([join_pieces(c, v) == t.encode() for c, t in zip(cuts, texts)]))
                kept = [c for c, name in zip(rows.columns, rows.schema.names) if name != "_seed"]
                yield pa.RecordBatch.from_arrays(kept + new, names=schema.names)

    return keyed.mapInArrow(cut, schema)


def join_pieces(ids: np.ndarray, v: Vocabulary) -> bytes:
    """The UTF-8 text that piece ids stand for, without the first space."""
    return v.spelling[_ranges(v.starts[ids], v.sizes[ids])].tobytes()[1:]


def decode(docs: DataFrame, model_path: str, pieces_col: str = "pieces", out: str = "decoded") -> DataFrame:
    """Add the text that an array of piece ids stands for. Every segmentation
    of a text gives exactly that text; none or null gives an empty one."""
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("string")
    def join(column: pd.Series) -> pd.Series:
        v = _vocabulary(model.value, 1.0)
        return pd.Series([join_pieces(np.asarray(ids, np.int64), v).decode("utf-8", "replace")
                          if ids is not None else "" for ids in column], dtype=object)

    return docs.withColumn(out, join(F.col(pieces_col)))
