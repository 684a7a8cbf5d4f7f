"""Find license notices by an exact set-similarity join with known wordings."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import text_or_empty

# Names that settle a license wherever their words stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Wordings of notices, which texts quote with small changes.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3.0",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "This work is licensed under a Creative Commons Attribution": "cc-by",
    "All rights reserved": "all-rights-reserved",
}
CONTAINMENT = 0.8
# Words of a text that are looked at together, beside their neighbours.
STRETCH = 64
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# ASCII letters and digits, and everything beyond ASCII.
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def words_of(text: Column) -> Column:
    """The words of a text, with ASCII capitals in lower case."""
    return F.regexp_extract_all(F.translate(text, _CAPITALS, _SMALL), F.lit(_WORD), F.lit(0))


def _split(wording: str) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", "".join(c.lower() if c.isascii() else c for c in wording))


def token_order(docs: DataFrame, tokens: set[str]) -> list[str]:
    """``tokens`` from the rarest to the most frequent over all documents."""
    spoken = docs.select(F.explode(F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD), F.lit(0))).alias("token"))
    counts = spoken.where(F.col("token").isin(sorted(tokens))).groupBy("token").count().collect()  # one row per template word
    found = {r["token"]: r["count"] for r in counts}
    return sorted(tokens, key=lambda t: (found.get(t, 0), t))


def _having_any(text: Column, tokens: set[str]) -> Column:
    """Whether the text may hold one of the words; cheap, and never false if it does."""
    return text.rlike("(?i)" + "|".join(sorted(map(re.escape, tokens)))) if tokens else F.lit(False)


def _stretches(text: Column, reach: int) -> Column:
    """The words of a text in stretches, each with ``reach`` more words on both sides.

    So a word is only ever held with its neighbours, however long the text is.
    """
    whole = F.transform(F.array(words_of(text)), lambda w: F.struct(w.alias("words"), F.size(w).alias("n")))

    def cut(text: Column) -> Column:
        begins = F.when(text["n"] > 0, F.sequence(F.lit(0), text["n"] - 1, F.lit(STRETCH))).otherwise(F.array().cast("array<int>"))
        first = lambda at: F.greatest(F.lit(0), at - reach)
        size = lambda at: at - first(at) + STRETCH + reach
        return F.transform(
            begins, lambda at: F.struct(at.alias("begin"), first(at).alias("first"), F.slice(text["words"], first(at) + 1, size(at)).alias("words"))
        )

    return F.flatten(F.transform(whole, cut))


def candidate_blocks(places: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Blocks of words around a template's rare words, and what speaks against comparing each.

    ``places`` has ``doc_id``, the ``token`` at the place ``at`` and the ``words`` around it. A block begins
    with a template word, since one that doesn't holds no more than the next. ``repeated``: an
    earlier rare word has the same block. ``too_short``: the text ends before enough words.
    ``too_late``: up to the rare word it has so few template words that those after it can't
    make up for them.
    """
    begins = F.sequence(F.greatest(F.lit(0), F.col("at") - F.col("width") + 1), F.col("at"))
    begins = F.filter(begins, lambda i: F.array_contains("tokens", F.get("words", i)))
    blocks = places.join(prefixes, "token").withColumn("begins", begins)
    blocks = blocks.select(*places.columns, "tokens", "rare", "width", "least", "label", F.size("begins").alias("n"), F.posexplode("begins").alias("nth", "start"))
    before, left = F.col("at") - F.col("start"), F.size("words") - F.col("at")
    after = F.least(left, F.col("width") - before) - 1
    return blocks.select(
        "*",
        F.arrays_overlap(F.slice("words", F.col("start") + 1, before), "rare").alias("repeated"),
        (F.size("words") - F.col("start") < F.col("least")).alias("too_short"),
        (F.col("n") - F.col("nth") + after < F.col("least")).alias("too_late"),
    )


def find_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, str] = TEMPLATES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Scan whole texts for license names and for blocks of words that contain a known wording.

    A block is any run of as many words as the template has; it matches if it holds at least
    the share ``containment`` of the template's different words. All template words are ordered by
    their frequency in the corpus. A match must then hold one of the template's first
    (rarest) words, so only places of these are joined with the templates (prefix filter).
    Of the blocks around them those are compared that are long enough (length filter) and
    have their first rare word early enough (positional filter); see ``candidate_blocks``.
    Long texts are cut into overlapping stretches, so the work grows with the number of words.

    Returns per document: ``doc_id``, ``n_words``, ``n_base`` (places of a phrase), ``first_word`` and ``last_word``
    (the first and last such place, in words from 0, else null), ``base_labels``, ``labels`` (also those of
    templates; both sorted and comma-joined) and ``score`` (the best containment; 1 for a phrase).
    Null texts are empty. Rows that repeat an id must repeat its text; other columns
    are ignored.
    """
    phrase_words = {tuple(_split(p)): label for p, label in phrases.items()}
    wordings = [(_split(t), label) for t, label in templates.items()]
    order = token_order(docs, {t for tokens, _ in wordings for t in tokens})
    rank = {t: i for i, t in enumerate(order)}
    prefixes = []
    for i, (wording, label) in enumerate(wordings):
        tokens = sorted(set(wording), key=rank.get)
        least = math.ceil(containment * len(tokens) - 1e-9)
        rare = tokens[: len(tokens) - least + 1]
        prefixes += [(token, tokens, rare, len(wording), least, label) for token in rare]
    spark = docs.sparkSession
    # As many rows as the templates have prefix words.
    joined = F.broadcast(spark.createDataFrame(prefixes, "token string, tokens array<string>, rare array<string>, width int, least int, label string"))

    text = text_or_empty()
    wanted = {p[-1] for p in phrase_words} | {p[0] for p in prefixes}
    reach = max([len(p) for p in phrase_words] + [len(wording) for wording, _ in wordings], default=1)
    hits = docs.where(_having_any(text, wanted)).select("doc_id", F.inline(_stretches(text, reach)))
    places = hits.select("*", F.posexplode("words").alias("at", "token")).where(F.col("token").isin(sorted(wanted)))
    # Neighbours belong to another stretch.
    own = (F.col("first") + F.col("at") >= F.col("begin")) & (F.col("first") + F.col("at") < F.col("begin") + STRETCH)
    places = places.where(own).drop("begin")

    # Phrases end at their last word.
    base = []
    for words, label in phrase_words.items():
        start = F.col("at") - (len(words) - 1)
        same = (F.col("token") == words[-1]) & (start >= 0)
        for i, word in enumerate(words[:-1]):
            same = same & (F.get("words", start + i) == word)
        base.append(F.when(same, F.struct((F.col("first") + start).cast("long").alias("start"), F.lit(label).alias("label"))))
    named = places.select("doc_id", F.explode(F.array_compact(F.array(*base))).alias("b")).select(
        "doc_id", "b.start", "b.label", F.lit(1.0).alias("score"), F.lit(True).alias("base")
    )

    blocks = candidate_blocks(places, joined).where("not (repeated or too_short or too_late)")
    held = F.size(F.array_intersect(F.slice("words", F.col("start") + 1, F.col("width")), "tokens"))
    matched = blocks.withColumn("held", held).where(F.col("held") >= F.col("least")).select(
        "doc_id", (F.col("first") + F.col("start")).cast("long").alias("start"), "label", (F.col("held") / F.size("tokens")).alias("score"), F.lit(False).alias("base")
    )

    joined_labels = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    found = (
        named.union(matched)
        .groupBy("doc_id", "label", "base", "start")
        .agg(F.max("score").alias("score"))
        .groupBy("doc_id")
        .agg(
            F.count_if("base").alias("n_base"),
            F.min(F.when(F.col("base"), F.col("start"))).alias("first_word"),
            F.max(F.when(F.col("base"), F.col("start"))).alias("last_word"),
            joined_labels(F.when(F.col("base"), F.col("label"))).alias("base_labels"),
            joined_labels("label").alias("labels"),
            F.max("score").alias("score"),
        )
    )
    counted = docs.select("doc_id", F.regexp_count(text, F.lit(_WORD)).cast("long").alias("n_words"))
    return counted.join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
