"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of its own over the same sorted array of n-gram hashes:
row i of a table holds the log-probabilities that the languages give to n-gram i.
A text goes to the language with the lowest cross-entropy per character.  A text that
fits even that language far worse than nearly all calibration texts do is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framesift.llm.batches import append_columns, pieces, texts_of

ORDER = 4
DOCS_PER_LANGUAGE = 1500  # expected size of the fitting sample
SLICE = 1 << 20
COUNTED_BYTES = 1 << 18  # of texts whose n-grams are held at once, at up to 200 bytes for each byte of text
JUDGED_BYTES = 4 << 20
STEP = np.uint64(0x9E3779B97F4A7C15)
CALIBRATED = 20  # calibration texts that a limit of a language's own takes
QUANTILE, ROOM, LEAST_LIMIT = 0.9, 8.0, 3.0  # the limit is ROOM times this quantile of the deviations
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def characters(text: str) -> np.ndarray:
    """Lower-case letters; every run of anything else, and each end, is one space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(letters()[codes], codes, np.uint32(32))
    return codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]].astype(np.uint64)


def grams(codes: np.ndarray) -> list[np.ndarray]:
    """Hashes of the n-grams that begin at each place, for n from 1 to ORDER."""
    out = [codes]
    for n in range(1, ORDER):
        out.append(out[-1][:-1] * STEP + codes[n:] if len(codes) > n else np.zeros(0, np.uint64))
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    hashes: list[np.ndarray] = field(default_factory=list)  # sorted n-grams, by n
    chance: list[np.ndarray] = field(default_factory=list)  # their log-probability in each language
    backoff: list[np.ndarray] = field(default_factory=list)  # log-weight of shorter n-grams after a history of n characters
    unseen: float = -12.0
    usual: np.ndarray | None = None  # median cross-entropy of each language's own texts
    limit: np.ndarray | None = None  # largest accepted deviation from it, scaled by the root of the length

    def entropies(self, text: str) -> tuple[np.ndarray, int]:
        """Each language's cross-entropy per character, and the number of characters."""
        codes, total = characters(text), np.zeros(len(self.languages))
        for start in range(0, max(1, len(codes) - ORDER + 1), SLICE):
            total += self._score(grams(codes[start:start + SLICE + ORDER - 1]))
        n = max(1, len(codes) - ORDER + 1)
        return -total / n, n

    def _score(self, found: list[np.ndarray]) -> np.ndarray:
        """Sum of the log-probabilities of the last characters of all n-grams of the highest order."""
        n = next((n for n in range(ORDER, 0, -1) if len(found[n - 1])), 0)
        at, total = np.arange(len(found[n - 1])) if n else np.zeros(0, int), np.zeros(len(self.languages))
        while n and len(at):
            row, hit = self._find(n, found[n - 1][at])
            total += self.chance[n - 1][row[hit]].sum(0, dtype=float)
            at = at[~hit]
            if n > 1 and len(at):
                row, hit = self._find(n - 1, found[n - 2][at])
                total += self.backoff[n - 2][row[hit]].sum(0, dtype=float)
                at = at + 1
            n -= 1
        return total + len(at) * self.unseen

    def _find(self, n: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        table = self.hashes[n - 1]
        row = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
        return row, table[row] == wanted

    def judge(self, text: str) -> tuple[str, float, bool]:
        """Language, its share of the probability, and whether the text is rejected."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        entropy, n = self.entropies(text)
        best = int(np.argmin(entropy))
        odds = np.exp(-(entropy - entropy[best]) * min(n, 50))
        far = self.usual is not None and (entropy[best] - self.usual[best]) * min(n, 400) ** 0.5 > self.limit[best]
        return self.languages[best], float(1 / odds.sum()), bool(far)


def kneser_ney(languages: list[str], counts: pa.Table) -> LanguageModel:
    """The model from rows (lang number, n, gram, its first n-1 and last n-1 characters, count)."""
    model = LanguageModel(languages)
    lang, order, gram, head, tail, count = (counts.column(c).to_numpy() for c in ("lang", "n", "gram", "head", "tail", "count"))
    gram, head, tail = (x.astype(np.int64).view(np.uint64) for x in (gram, head, tail))
    for n in range(1, ORDER + 1):
        here = order == n
        table, first = np.unique(gram[here], return_index=True)
        seen = np.zeros((len(table), len(languages)))
        if n == ORDER:
            np.add.at(seen, (np.searchsorted(table, gram[here]), lang[here]), count[here])
        else:  # in how many ways an n-gram is continued to the left
            longer = order == n + 1
            np.add.at(seen, (np.searchsorted(table, tail[longer]), lang[longer]), 1)
        once, twice = (seen == 1).sum(0), (seen == 2).sum(0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        if n == 1:
            total = np.maximum(seen.sum(0), 1)
            chance = (np.maximum(seen - discount, 0) + discount * (seen > 0).sum(0) / (len(table) + 1)) / total
            chance = np.maximum(chance, 1e-7)
        else:
            shorter = model.hashes[-1]
            before, after = (np.searchsorted(shorter, x[here][first]) for x in (head, tail))
            total, kinds = np.zeros((2, len(shorter), len(languages)))
            np.add.at(total, before, seen)
            np.add.at(kinds, before, seen > 0)
            weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            lower = np.exp(model.chance[-1][after].astype(float))
            chance = np.maximum(seen - discount, 0) / np.maximum(total[before], 1) + weight[before] * lower
            model.backoff.append(np.log(np.maximum(weight, 1e-7)).astype(np.float32))
        model.hashes.append(table)
        model.chance.append(np.log(chance).astype(np.float32))
    return model


def count_grams(numbers: dict[str, int]):
    def run(batches):
        for batch in pieces(batches, COUNTED_BYTES):
            parts = []
            for lang, text in zip(batch.column("lang").to_pylist(), texts_of(batch)):
                found = grams(characters(text))
                for n, g in enumerate(found, 1):
                    if len(g):
                        head = found[n - 2][:len(g)] if n > 1 else np.zeros(len(g), np.uint64)
                        tail = found[n - 2][1:len(g) + 1] if n > 1 else np.zeros(len(g), np.uint64)
                        _, first, count = np.unique(g, return_index=True, return_counts=True)
                        parts.append((np.full(len(first), numbers[lang]), np.full(len(first), n), g[first].view(np.int64),
                                      head[first].view(np.int64), tail[first].view(np.int64), count))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)],
                                                 names=["lang", "n", "gram", "head", "tail", "count"])
    return run


def rejection_limits(model: LanguageModel, measured: pa.Table) -> tuple[np.ndarray | None, np.ndarray | None]:
    """Usual cross-entropy and limit of each language, from calibration rows (lang, entropy, root of the length).

    Medians and quantiles, so that a few mislabelled or garbled texts don't move them.  Languages with few
    calibration texts take the limit of all texts together, and those with none the highest usual value too.
    """
    lang, entropy, root = (measured.column(c).to_numpy() for c in ("lang", "entropy", "root"))
    usual, spread, deviations = {}, {}, []
    for k in np.unique(lang.astype(str)):
        own = lang == k
        usual[k] = np.median(entropy[own])
        deviations.append((entropy[own] - usual[k]) * root[own])
        if own.sum() >= CALIBRATED:
            spread[k] = np.quantile(deviations[-1], QUANTILE)
    if not usual:
        return None, None
    most, pooled = max(usual.values()), np.quantile(np.concatenate(deviations), QUANTILE)
    return (np.array([usual.get(k, most) for k in model.languages]),
            np.array([max(ROOM * spread.get(k, pooled), LEAST_LIMIT) for k in model.languages]))


def fit_languages(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Models of all languages in the (doc_id, text, lang) rows; a null lang teaches nothing.

    Fits on about ``docs_per_language`` whole texts of each language, chosen by a hash of their
    doc_id, so that the model's size doesn't follow the table's; every fifth of them calibrates the rejection,
    except in languages of fewer than five texts, which all teach.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([])
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, int((1 << 30) * min(1.0, docs_per_language / sizes[k])))))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.element_at(share, F.col("lang")))
    held = (F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0) & F.col("lang").isin([k for k in languages if sizes[k] >= 5])
    counted = sample.where(~held).mapInArrow(count_grams({k: i for i, k in enumerate(languages)}),
                                             "lang long, n long, gram long, head long, tail long, count long")
    counted = counted.groupBy("lang", "n", "gram").agg(F.first("head").alias("head"), F.first("tail").alias("tail"), F.sum("count").alias("count"))
    table = counted.toArrow()
    if not table.num_rows:  # so few texts that all would calibrate
        return LanguageModel([])
    model = kneser_ney(languages, table)
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def each():
        def measure(batch: pa.RecordBatch) -> list:
            rows = []
            for lang, text in zip(batch.column("lang").to_pylist(), texts_of(batch)):
                entropy, n = shared.value.entropies(text)
                rows.append((entropy[shared.value.languages.index(lang)], min(n, 400) ** 0.5))
            return [pa.array([float(r[i]) for r in rows], pa.float64()) for i in (0, 1)]
        return measure

    taught = np.unique(table.column("lang").to_numpy()[table.column("n").to_numpy() == ORDER])
    held &= F.col("lang").isin([languages[i] for i in taught])
    measured = append_columns(sample.where(held), each, "entropy double, root double", ["lang"])
    model.usual, model.limit = rejection_limits(model, measured.toArrow())
    return model


def identify(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Append ``lang_pred``, ``score`` (0 to 1) and ``rejected`` for every whole text.

    A text that is null or has no letter is ``und`` with score 0, and rejected; so is every text if the model
    has learned no language.  Ties go to the language whose name sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each():
        model = shared.value

        def judge(batch: pa.RecordBatch) -> list:
            found = [model.judge(t) for t in texts_of(batch)]
            return [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
        return judge

    return append_columns(docs, each, "lang_pred string, score double, rejected boolean", keep, JUDGED_BYTES)


def held_out() -> Column:
    """True for the fifth of the documents that never teaches, by the CRC-32 of the doc_id's digits."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Every document's language, by a model of the documents that aren't held out."""
    model = fit_languages(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    return identify(docs.select("doc_id", "text", held_out().alias("held_out")), model, ["doc_id", "held_out"])


def in_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose text the language models don't reject, with their own columns."""
    model = fit_languages(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    own = {c: f"own {c}" for c in docs.columns if c != "text"}
    kept = identify(docs.withColumnsRenamed(own), model).where("not rejected").drop("lang_pred", "score", "rejected")
    return kept.withColumnsRenamed({new: old for old, new in own.items()}).select(*docs.columns)
