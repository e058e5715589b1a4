"""Language identification by hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. Three letters in a row
are bound into one vector: the product of their vectors, each rotated by its
place. A text's vector is the sum over all its letter triples, a language's
prototype the sum over all its training texts, and a text is given the
language whose prototype has the largest cosine with it.

Sums can be added in any order, so training is one distributed pass that ends
in one vector per language, and prediction is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Texts are worked on in blocks of about so many code points and documents.
BLOCK_CHARS, BLOCK_TEXTS = 1_000_000, 256


@dataclass(frozen=True)
class LanguageProfiles:
    """Prototype vectors of the known languages, one row each."""

    languages: tuple[str, ...]
    vectors: np.ndarray
    seed: int


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.int32)
    for cp in range(0x110000):
        c = chr(cp)
        if c.isalpha():
            table[cp] = ord(c.lower()[0])
    return table


@lru_cache(maxsize=100_000)
def _letter_vector(letter: int, dims: int, seed: int) -> np.ndarray:
    return (np.random.default_rng([seed, letter]).integers(0, 2, dims) * 2 - 1).astype(np.int8)


def _ranks(values: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, ascending, and each value's place among them."""
    if bound > 1 << 25:
        return np.unique(values, return_inverse=True)
    present = np.zeros(bound, bool)
    present[values] = True
    found = np.flatnonzero(present)
    place = np.zeros(bound, np.int64)
    place[found] = np.arange(len(found))
    return found, place[values]


def _blocks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK_CHARS or i + 1 - start >= BLOCK_TEXTS or i + 1 == len(texts):
            yield start, texts[start:i + 1]
            start, size = i + 1, 0


def text_vectors(texts: list[str], dims: int, seed: int) -> np.ndarray:
    """One vector per text; all zeros for a text without a letter."""
    out = np.zeros((len(texts), dims), np.float32)
    for start, block in _blocks(texts):
        points = np.frombuffer(("\n".join(block) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = letter_table()[points]
        owner = np.repeat(np.arange(len(block)), [len(t) + 1 for t in block])
        # other characters in a row count as one word boundary
        keep = letters != 0
        keep[1:] |= letters[:-1] != 0
        letters, owner = letters[keep], owner[keep]
        middle = np.flatnonzero(letters)
        if not len(middle):
            continue
        letters = np.concatenate([[0], letters]) if letters[0] else letters
        middle = middle + (len(letters) - len(owner))
        owner = owner[middle - (len(letters) - len(owner))]
        alphabet, symbols = _ranks(letters, 0x110000)
        n = len(alphabet)
        triples = (symbols[middle - 1] * n + symbols[middle]) * n + symbols[middle + 1]
        distinct, triples = _ranks(triples, n ** 3)
        counts = np.bincount(owner * len(distinct) + triples, minlength=len(block) * len(distinct))
        item = np.stack([_letter_vector(int(c), dims, seed) for c in alphabet])
        first, second = np.roll(item, 2, axis=1), np.roll(item, 1, axis=1)
        bound = first[distinct // (n * n)] * second[distinct // n % n] * item[distinct % n]
        out[start:start + len(block)] = (counts.reshape(len(block), -1).astype(np.float32)
                                         @ bound.astype(np.float32))
    return out


def train_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   dims: int = 1024, seed: int = 1, max_languages: int = 1000) -> LanguageProfiles:
    """Learn one prototype per value of ``lang_col``.

    Rows without text or language are ignored. All other rows are used. Only
    the prototypes reach the driver; more than ``max_languages`` of them
    raise an error, since the column then holds something else.
    """
    def bundle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            vectors = text_vectors(frame["text"].tolist(), dims, seed)
            langs = frame["lang"].to_numpy()
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "sums": [v.tolist() for v in sums.values()]})

    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    rows = (labelled.mapInPandas(bundle, "lang string, sums array<double>")
            .select("lang", F.posexplode("sums").alias("dim", "value"))
            .groupBy("lang", "dim").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("dim", "value"))).alias("v"))
            .select("lang", F.col("v.value").alias("v"))
            .limit(max_languages + 1).collect())
    if len(rows) > max_languages:
        raise ValueError(f"more than {max_languages} languages in {lang_col}")
    rows.sort(key=lambda r: r.lang)
    vectors = np.array([r.v for r in rows], np.float64).reshape(len(rows), dims)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return LanguageProfiles(tuple(r.lang for r in rows), (vectors / np.maximum(norms, 1)).astype(np.float32), seed)


def identify_language(docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text",
                      lang_out: str = "lang_pred", score_out: str = "score") -> DataFrame:
    """Add the most similar language and the cosine, cut to 0..1.

    The whole text counts. A null text or one without a letter gives ``und``
    and 0, as does every text if no language is known. On equal cosines the
    first language by name wins. Existing columns of the two output names are
    replaced.
    """
    languages = np.array([*profiles.languages, UNDETERMINED], dtype=object)
    vectors, seed = profiles.vectors, profiles.seed

    @F.pandas_udf("lang string, score double")
    def best(texts: pd.Series) -> pd.DataFrame:
        own = text_vectors(["" if t is None else t for t in texts], vectors.shape[1], seed)
        norms = np.linalg.norm(own, axis=1)
        if not len(vectors):
            return pd.DataFrame({"lang": [UNDETERMINED] * len(own), "score": 0.0})
        cosines = own @ vectors.T / np.maximum(norms, 1)[:, None]
        place = np.where(norms > 0, cosines.argmax(axis=1), len(vectors))
        return pd.DataFrame({"lang": languages[place],
                             "score": np.where(norms > 0, cosines.max(axis=1), 0).clip(0, 1).astype(float)})

    # not evaluated again where a later filter uses it
    found = docs.withColumn("_language", best.asNondeterministic()(F.col(text_col)))
    return (found.withColumns({lang_out: F.col("_language.lang"), score_out: F.col("_language.score")})
            .drop("_language"))
