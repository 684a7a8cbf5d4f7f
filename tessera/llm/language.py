"""Language identification with n-gram filters that answer for all languages at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tessera.llm.common import text_or_empty

UNDETERMINED = "und"
# Labelled documents that the filters are built from.
SAMPLE_DOCUMENTS = 20_000
# Slots of the Bloom filter, a power of two, and the slots each n-gram sets.
SLOTS = 1 << 20
PROBES = 3
# An n-gram counts as a language's own if it is at least this common there, compared
# with the language it is most common in; this keeps out quotations.
OWN_SHARE = 0.1
_BLOCK = 1 << 20
_LANGUAGES_PER_PLANE = 64
_ODD = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
# Letters in lower case and all bytes beyond ASCII stay; everything else separates words.
_FOLD = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def ngrams(text: str) -> Iterator[np.ndarray]:
    """The four-byte strings of a text in blocks, as numbers, with a space before and after the text."""
    data = b"  " + text.encode("utf-8", "replace").translate(_FOLD) + b"  "
    for at in range(0, len(data) - 3, _BLOCK):
        yield np.ndarray((min(_BLOCK, len(data) - 3 - at),), "<u4", buffer=data, offset=at, strides=(1,))


def has_letter(text: str | None) -> bool:
    """Whether a text has any letter, without which no language can be told."""
    return bool(text) and any(map(str.isalpha, text))


def _slots(grams: np.ndarray, probe: int) -> np.ndarray:
    return (grams * _ODD[probe]) >> np.uint32(32 - (SLOTS.bit_length() - 1))


@dataclass
class LanguageFilters:
    """One Bloom filter per language, stored as the bits of shared slots.

    ``planes`` hold a bit mask per slot, 64 languages each, in the order of ``languages``
    (most frequent first); ``false_rates`` is each filter's share of false positives.
    """

    languages: list[str]
    planes: list[np.ndarray]
    false_rates: np.ndarray

    def containing(self, grams: np.ndarray, plane: int) -> np.ndarray:
        """For each n-gram, the mask of all languages that hold it."""
        masks = self.planes[plane]
        found = masks[_slots(grams, 0)]
        for probe in range(1, PROBES):
            found &= masks[_slots(grams, probe)]
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language that holds most of the text's n-grams, and the share that it holds."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        hits, total = np.zeros(len(self.languages)), 0
        for grams in ngrams(text):
            total += len(grams)
            for plane in range(len(self.planes)):
                found, first = self.containing(grams, plane), plane * _LANGUAGES_PER_PLANE
                for i in range(first, min(first + _LANGUAGES_PER_PLANE, len(self.languages))):
                    hits[i] += np.count_nonzero(found & found.dtype.type(1 << (i - first)))
        true_hits = np.clip((hits - total * self.false_rates) / (1 - self.false_rates), 0, total)
        best = int(np.argmax(true_hits))
        return self.languages[best], float(true_hits[best] / total)


def fit_filters(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageFilters:
    """Build the filters from documents with ``text`` and ``lang``; rows without either are ignored.

    Above ``sample_documents`` rows about so many are used, chosen by a hash of the text.
    """
    known = labelled.where("lang is not null and text is not null").select("lang", "text")
    per_language = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    share = min(1.0, sample_documents / max(1, sum(per_language.values())))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts.setdefault(lang, []).append(np.unique(np.concatenate([np.unique(g) for g in ngrams(text)])))
            for lang, grams in texts.items():
                gram, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(gram), pa.string()), pa.array(gram.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"]
                )

    # Four bytes and a bounded sample bound this table.
    counts = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(per_language, key=lambda lang: (-per_language[lang], lang))
    counts["rate"] = counts["n"] / counts["lang"].map(per_language)
    own = counts[counts["rate"] >= OWN_SHARE * counts.groupby("gram")["rate"].transform("max")]

    planes, filled = [], []
    for first in range(0, len(languages), _LANGUAGES_PER_PLANE):
        here = languages[first : first + _LANGUAGES_PER_PLANE]
        kind = next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if len(here) <= 8 * k().itemsize)
        masks = np.zeros(SLOTS, kind)
        for i, lang in enumerate(here):
            grams = own.loc[own["lang"] == lang, "gram"].to_numpy(np.uint32)
            for probe in range(PROBES):
                masks[_slots(grams, probe)] |= kind(1 << i)
            filled.append(np.count_nonzero(masks & kind(1 << i)) / SLOTS)
        planes.append(masks)
    return LanguageFilters(languages, planes, np.minimum(np.array(filled) ** PROBES, 0.999))


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1); input columns of these names are replaced.

    Texts that are null or have no letter are ``und`` with score 0, as is every text if the
    filters know no language. Ties go to the language with more documents.
    """

    @pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([filters.predict(t) for t in texts], columns=["lang", "score"])

    rest = docs.drop(*[c for c in docs.columns if c.lower() in ("lang_pred", "lang_score", "_found")])
    found = rest.withColumn("_found", predict(text_or_empty()))
    return found.withColumn("lang_pred", F.col("_found.lang")).withColumn("lang_score", F.col("_found.score")).drop("_found")


def with_letters(docs: DataFrame) -> DataFrame:
    """The documents whose text has a letter."""

    @pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([has_letter(t) for t in texts], dtype="bool")

    return docs.where(found(text_or_empty()))
