"""Language identification with character language models.

For each language, an interpolated Kneser-Ney model over the characters of
lower-cased words (letters only, with a mark at either end) is kept as arrays
sorted by n-gram hash. A text gets the language under which its letters have
the lowest cross-entropy per character. Rejection is calibrated on labelled
texts that the models were not fitted on: a text is rejected if its best
cross-entropy lies beyond what such texts of that language reach.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import read_table

ORDER = 5
DISCOUNT = 0.75
UNKNOWN = "und"
# Models are fitted on about this many labelled documents per language at most, chosen by hash,
# and rejection is calibrated on a tenth as many others.
SAMPLE_DOCS = 3_000
REJECT_MARGIN = 1.5
_MIX = np.uint64(0x9E3779B97F4A7C15)
_KEPT_WORDS = 500_000
_LONGEST_KEPT = 40


def _letters(word: str) -> str:
    word = word.lower().strip(".,;:!?\"'()")
    return word if word.isalpha() else "".join(c for c in word if c.isalpha())


def _hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` characters that end at each place from ``size - 1`` on."""
    h = np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        h = (h ^ codes[i : len(codes) - size + 1 + i]) * _MIX
        h ^= h >> np.uint64(29)
    return h


@dataclass
class CharacterModel:
    """Interpolated Kneser-Ney probabilities by n-gram size, sorted by hash.

    ``grams[k]`` holds ``(hashes, log probabilities)`` of n-grams with ``k + 1``
    characters, ``backoffs[k]`` the log weights that contexts of ``k + 1``
    characters give to the shorter n-gram.
    """

    grams: list[tuple[np.ndarray, np.ndarray]]
    backoffs: list[tuple[np.ndarray, np.ndarray]]
    unseen: float

    @classmethod
    def fit(cls, counts: dict[str, int], order: int = ORDER) -> CharacterModel:
        """Fit on ``{word of letters: count}``."""
        raw: dict[str, int] = defaultdict(int)
        for word, n in counts.items():
            marked = "\x02" * (order - 1) + word + "\x03"
            for i in range(len(marked) - order + 1):
                raw[marked[i : i + order]] += n
        levels = [raw]
        for _ in range(order - 1):  # below the top, a gram counts once for each character seen before it
            shorter: dict[str, int] = defaultdict(int)
            for gram in levels[0]:
                shorter[gram[1:]] += 1
            levels.insert(0, shorter)
        unseen = 1.0 / (2 * len(levels[0]) + 1000)
        below: dict[str, float] = {}
        grams, backoffs = [], []
        for size, level in enumerate(levels, 1):
            total: dict[str, int] = defaultdict(int)
            kinds: dict[str, int] = defaultdict(int)
            for gram, n in level.items():
                total[gram[:-1]] += n
                kinds[gram[:-1]] += 1
            weight = {c: DISCOUNT * kinds[c] / total[c] for c in total}
            below = {
                gram: (n - DISCOUNT) / total[gram[:-1]] + weight[gram[:-1]] * (below[gram[1:]] if size > 1 else unseen)
                for gram, n in level.items()
            }
            if size > 1:
                backoffs.append(cls._sorted(weight))
            else:
                unseen *= weight[""]
            grams.append(cls._sorted(below))
        return cls(grams, backoffs, math.log(unseen))

    @staticmethod
    def _sorted(values: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
        size = len(next(iter(values)))
        codes = np.frombuffer("".join(values).encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, size).astype(np.uint64)
        h = np.array([_hashes(row, size)[0] for row in codes]) if len(codes) < 2 else _column_hashes(codes)
        order = np.argsort(h)
        return h[order], np.log(np.fromiter(values.values(), float, len(values)))[order]

    def log_probabilities(self, hashes: list[np.ndarray]) -> np.ndarray:
        """Of characters, from the hashes of the 1, 2, ... characters that end there and end before there."""
        value = _found(self.grams[0], hashes[0][0], self.unseen)
        for size in range(1, len(self.grams)):
            gram, context = hashes[size]
            value = value + _found(self.backoffs[size - 1], context, 0.0)
            at, hit = _search(self.grams[size][0], gram)
            value[hit] = self.grams[size][1][at[hit]]
        return value


def _column_hashes(codes: np.ndarray) -> np.ndarray:
    h = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        h = (h ^ column) * _MIX
        h ^= h >> np.uint64(29)
    return h


def _search(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _found(table: tuple[np.ndarray, np.ndarray], wanted: np.ndarray, default: float) -> np.ndarray:
    at, hit = _search(table[0], wanted)
    return np.where(hit, table[1][at], default)


def word_scores(models: list[CharacterModel], words: list[str], order: int = ORDER) -> np.ndarray:
    """For each word: its log probability under each model, and last its number of characters with the end mark.

    A word without letters gets zeros.
    """
    pad = "\x02" * (order - 1)
    letters = [_letters(w) for w in words]
    marked = [f"{pad}{w}\x03" if w else "" for w in letters]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    sizes = np.array([len(w) + 1 if w else 0 for w in letters])
    out = np.zeros((len(words), len(models) + 1))
    if not len(codes):
        return out
    places = np.flatnonzero(codes != 2)
    hashes = []
    for size in range(1, order + 1):
        h = _hashes(codes, size)
        context = _hashes(codes, size - 1)[places - size + 1] if size > 1 else h[:0]
        hashes.append((h[places - size + 1], context))
    # Equal n-grams of the highest order have equal probabilities: look each up once.
    _, first, same = np.unique(hashes[-1][0], return_index=True, return_inverse=True)
    hashes = [(gram[first], context[first] if len(context) else context) for gram, context in hashes]
    owner = np.repeat(np.arange(len(words)), sizes)
    for i, model in enumerate(models):
        out[:, i] = np.bincount(owner, model.log_probabilities(hashes)[same], len(words))
    out[:, -1] = sizes
    return out


@dataclass
class LanguageModels:
    """Character models by language, and the highest cross-entropy accepted for each."""

    languages: list[str]
    models: list[CharacterModel]
    limits: list[float]


class WordScores(dict):
    """Row of a growing score table for every word met so far."""

    def __init__(self, fitted: LanguageModels):
        super().__init__()
        self.fitted = fitted
        self.table = np.zeros((1024, len(fitted.models) + 1))
        self.used = 0

    def totals(self, texts: list[str | None]) -> np.ndarray:
        """Sum of the word scores of each text."""
        words = [(t or "").split() for t in texts]
        new = list({w for ws in words for w in ws if w not in self})
        if self.used + len(new) > _KEPT_WORDS:
            self.clear()
            self.used = 0
            new = list({w for ws in words for w in ws})
        while len(self.table) < self.used + len(new):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        for i in range(0, len(new), 20_000):
            part = new[i : i + 20_000]
            self.table[self.used : self.used + len(part)] = word_scores(self.fitted.models, part)
            self.update(zip(part, range(self.used, self.used + len(part))))
            self.used += len(part)
        rows = [self.table[np.fromiter(map(self.__getitem__, ws), np.int64, len(ws))].sum(0) for ws in words]
        for word in new:
            if len(word) > _LONGEST_KEPT:
                del self[word]
        return np.array(rows).reshape(len(texts), -1)


_workers: dict[str, WordScores] = {}
_RESULT = "lang_pred string, score double, entropy double, accepted boolean"


def decide(totals: np.ndarray, fitted: LanguageModels) -> pd.DataFrame:
    """Language, confidence, cross-entropy per character and acceptance from summed word scores."""
    chars = totals[:, -1]
    entropy = -totals[:, :-1] / np.maximum(chars, 1)[:, None]
    best = entropy.argmin(1)
    lowest = entropy.min(1)
    # Posterior with equal priors, for a text as long as this one but at most 20 characters.
    odds = np.exp(-(entropy - lowest[:, None]) * np.minimum(chars, 20)[:, None])
    known = chars > 0
    return pd.DataFrame(
        {
            "lang_pred": np.where(known, np.array(fitted.languages, object)[best], UNKNOWN),
            "score": np.where(known, 1 / odds.sum(1), 0.0),
            "entropy": np.where(known, lowest, np.nan),
            "accepted": known & (lowest <= np.array(fitted.limits)[best]),
        }
    )


def identify(fitted: LanguageModels, spark: SparkSession):
    """A column function that returns ``lang_pred, score, entropy, accepted`` for a text column.

    A null text and one without letters get ``und`` with score 0 and aren't accepted; so do all texts if no language was learned.
    """
    if not fitted.languages:
        return lambda text: F.from_json(F.lit('{"lang_pred": "und", "score": 0.0, "accepted": false}'), _RESULT)
    shared, use = spark.sparkContext.broadcast(fitted), uuid.uuid4().hex

    @F.pandas_udf(_RESULT)
    def column(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if use not in _workers:
            _workers.clear()
            _workers[use] = WordScores(shared.value)
        for batch in texts:
            parts = [_workers[use].totals(batch.iloc[i : i + 500].tolist()) for i in range(0, len(batch), 500)]
            yield decide(np.concatenate(parts), shared.value) if parts else decide(np.zeros((0, len(shared.value.models) + 1)), shared.value)

    return column


def fit(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, order: int = ORDER) -> LanguageModels:
    """Fit on rows of ``doc_id, text, lang``; rows without a language or text are left out.

    About ``sample_docs`` documents per language at most are used, chosen by a
    hash of ``doc_id``. Without such rows, or without letters in them, no language is learned.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModels([], [], [])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / (1 << 30)
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, 1.1 * sample_docs / n))]), F.col("lang"))
    sample = labelled.withColumn("part", draw / share).where("part < 1")
    texts = sample.withColumn("calibration", F.col("part") > 1 / 1.1).select("text", "lang", "calibration")

    grams = "lang string, word string, n long"

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        counts: dict[str, int] = defaultdict(int)
        for text in rows["text"]:
            for word in text.split():
                if letters := _letters(word):
                    counts[letters] += 1
        return pd.DataFrame({"lang": key[0], "word": list(counts), "n": list(counts.values())}, columns=["lang", "word", "n"])

    words: dict[str, dict[str, int]] = {lang: {} for lang in sizes}
    fitted_on = texts.where("not calibration").withColumn("salt", F.pmod(F.xxhash64("text"), F.lit(16)))
    counted = fitted_on.groupBy("lang", "salt").applyInPandas(count, grams).groupBy("lang", "word").agg(F.sum("n").alias("n"))
    for lang, word, n in counted.toLocalIterator():
        words[lang][word] = n
    languages = sorted(lang for lang in words if words[lang])
    if not languages:
        return LanguageModels([], [], [])
    fitted = LanguageModels(languages, [CharacterModel.fit(words[lang], order) for lang in languages], [math.inf] * len(languages))
    seen = texts.where("calibration").select("lang", identify(fitted, labelled.sparkSession)("text").alias("r"))
    worst = {r["lang"]: r["worst"] for r in seen.where("r.lang_pred = lang").groupBy("lang").agg(F.max("r.entropy").alias("worst")).collect()}
    fitted.limits = [REJECT_MARGIN * worst[lang] if worst.get(lang) else math.inf for lang in languages]
    return fitted


def learning_rows(docs: DataFrame) -> DataFrame:
    """Rows whose language may be learned from; every fifth by checksum of ``doc_id`` is held out."""
    return docs.where(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) != 0)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every row of ``documents`` from its text alone.

    Returns ``doc_id, held_out, lang_pred, score, accepted``.
    """
    docs = read_table(spark, tables_dir, "documents")
    column = identify(fit(learning_rows(docs)), spark)
    held_out = (F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0).alias("held_out")
    found = docs.select("doc_id", held_out, column("text").alias("r"))
    return found.select("doc_id", "held_out", "r.lang_pred", "r.score", "r.accepted")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose language is rejected: no letters, or unlike every language."""
    column = identify(fit(learning_rows(docs)), docs.sparkSession)
    return docs.where(column("text")["accepted"])
