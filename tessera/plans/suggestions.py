"""Code suggestions for country names that neither the overrides nor the registry resolve, and for misspelt ones."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.operators.lookup import REGISTRY_ALIAS_COLUMNS, broadcast_small, exclude_names, resolve_codes
from tessera.plans.projects import name_counts
from tessera.sources.tables import Sources


@F.pandas_udf(StringType())
def plain_form(names: pd.Series) -> pd.Series:
    """Lower case without accents; runs of white space become one space, with none at the ends."""

    def plain(name):
        if name is None:
            return None
        letters = unicodedata.normalize("NFD", name.lower())
        return " ".join("".join(c for c in letters if not unicodedata.category(c).startswith("M")).split())

    return names.map(plain)


def words(text: str) -> str:
    """SQL for the words (runs of letters and digits) of a text column."""
    return rf"regexp_extract_all({text}, '[\\p{{L}}\\p{{N}}]+', 0)"


def suggest_codes(names: DataFrame, registry: DataFrame, registry_rows: int) -> DataFrame:
    """Add ``code`` and ``match`` to the distinct ``name`` of ``names``.

    ``spelling``: a registry entry has the name in another spelling (case, accents, spaces).
    ``part``, where that finds none: the name holds an entry's name as whole words, of which the
    longest count. ``code`` is null when the entries found differ in it. Names or entries without
    any letter or digit have no words and match only by spelling.
    """
    plain = names.withColumn("plain", plain_form("name"))

    aliases = registry.select("alpha_3", F.explode(F.array(*REGISTRY_ALIAS_COLUMNS)).alias("alias")).where("alias is not null")
    aliases = aliases.select("alpha_3", plain_form("alias").alias("plain")).where("plain <> ''")
    spelled = aliases.groupBy("plain").agg(F.min("alpha_3").alias("lo"), F.max("alpha_3").alias("hi"))
    spelled = broadcast_small(spelled, row_bound=registry_rows * len(REGISTRY_ALIAS_COLUMNS))
    tried = plain.join(spelled, "plain", "left")

    # A name holds an entry only if the entry's words are among the name's runs of words, so those
    # are joined by equality; runs need not be longer than the longest entry.
    entries = registry.select("alpha_3", plain_form("name").alias("entry"))
    entries = entries.withColumn("words", F.expr(words("entry"))).where("size(words) > 0")
    longest = entries.agg(F.max(F.size("words"))).first()[0] or 0
    entries = entries.select("alpha_3", "entry", F.array_join("words", " ").alias("run"))
    runs = (
        tried.where("lo is null")
        .select("name", "plain", F.posexplode(F.expr(words("plain"))), F.expr(words("plain")).alias("words"))
        .select("name", "plain", F.explode(F.expr(f"transform(sequence(1, {max(longest, 1)}), n -> array_join(slice(words, pos + 1, n), ' '))")).alias("run"))
        .distinct()
    )
    whole = F.expr(r"regexp_like(plain, concat('(?<![\\p{L}\\p{N}])\\Q', entry, '\\E(?![\\p{L}\\p{N}])'))")
    found = runs.join(broadcast_small(entries, row_bound=registry_rows), "run").where(whole)
    by_length = found.groupBy("name", F.length("entry").alias("length")).agg(F.min("alpha_3").alias("lo"), F.max("alpha_3").alias("hi"))
    parts = by_length.groupBy("name").agg(F.max_by(F.struct("lo", "hi"), "length").alias("part"))

    match = F.when(F.col("lo").isNotNull(), "spelling").when(F.col("part").isNotNull(), "part").otherwise("none")
    lo, hi = F.coalesce("lo", "part.lo"), F.coalesce("hi", "part.hi")
    return tried.join(parts, "name", "left").select(*names.columns, F.when(lo == hi, lo).alias("code"), match.alias("match"))


def suggest_country_overrides(spark: SparkSession, source_dir: str) -> DataFrame:
    """A proposed code for every project country name that has none and is no country group.

    Names are made distinct and counted first, so the work grows with the names, not the projects.
    """
    s = Sources(spark, source_dir)
    coded = resolve_codes(name_counts(s), "name", s.checked_registry(), s.overrides, s.rows("country_registry"), s.rows("country_overrides"))
    open_names = exclude_names(coded.where("countrycode = ''"), "name", s.non_countries, s.rows("non_countries"))
    return suggest_codes(open_names.select("name", "rows"), s.registry, s.rows("country_registry"))


# A misspelt name is at most so many single-character edits away.
MOST_EDITS = 2
# Registry columns that hold names; codes are too short to be told from misspelt ones.
NAME_COLUMNS = ("name", "official_name", "common_name")


def shortened_hashes(text: str, most: int, begin: str = "1") -> str:
    """SQL for the hashes of a text and of all that is left of it without up to ``most`` characters.

    Characters are taken out from left to right, from ``begin`` on, so each choice of places comes up once.
    """
    whole = f"array(xxhash64({text}))"
    if not most:
        return whole
    at = f"at{most}"
    rest = f"concat(substring({text}, 1, {at} - 1), substring({text}, {at} + 1))"
    # The one-element array keeps the shorter text, which is then used for each further place.
    shorter = f"flatten(transform(array({rest}), rest{most} -> {shortened_hashes(f'rest{most}', most - 1, at)}))"
    places = f"if(length({text}) >= {begin}, sequence({begin}, greatest({begin}, length({text}))), array())"
    return f"concat({whole}, flatten(transform({places}, {at} -> {shorter})))"


def pairs_to_compare(texts: DataFrame, entries: DataFrame, edits: int) -> DataFrame:
    """Pairs of ``plain`` and ``entry`` with a hash in common, among them all that are within ``edits``."""
    # A short text has hundreds of hashes, so few bytes are much work, which a set number of tasks shares.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = lambda df, text: df.repartition(tasks).select(text, F.explode(F.array_distinct(F.expr(shortened_hashes(text, edits)))).alias("left"))
    return left(texts, "plain").join(left(entries, "entry").hint("merge"), "left").select("plain", "entry").distinct()


def match_misspelt(names: DataFrame, registry: DataFrame, registry_rows: int, edits: int = MOST_EDITS) -> DataFrame:
    """Add to each distinct ``name`` the ``code`` of the nearest registry entry, if only one is nearest.

    ``distance`` is the fewest characters to insert, delete or replace, null above ``edits``; ``entries``
    counts the codes at that distance. Case, accents and the amount of white space don't count.

    Two texts so near to each other become equal when each loses some characters, no more than the
    edits. So both are joined by hashes of what is left without them, and only these pairs are
    compared. Other texts hardly ever share such a hash, however many words the names have in common.
    """
    entries = registry.select("alpha_3", F.explode(F.array(*NAME_COLUMNS)).alias("entry")).where("entry is not null")
    entries = entries.select("alpha_3", plain_form("entry").alias("entry")).where("entry <> ''").distinct()
    plain = names.withColumn("plain", plain_form("name"))
    tried = plain.select("plain").where("plain <> ''").distinct()

    pairs = pairs_to_compare(tried, entries.select("entry").distinct(), edits)
    near = pairs.withColumn("distance", F.levenshtein("plain", "entry", edits)).where("distance >= 0").join(entries, "entry")
    by_distance = near.groupBy("plain", "distance").agg(F.count_distinct("alpha_3").alias("entries"), F.min("alpha_3").alias("code"))
    nearest = by_distance.groupBy("plain").agg(F.min(F.struct("distance", "entries", "code")).alias("best"))
    code = F.when(F.col("best.entries") == 1, F.col("best.code"))
    found = plain.join(nearest, "plain", "left")
    return found.select(*names.columns, code.alias("code"), "best.distance", F.coalesce("best.entries", F.lit(0)).cast("long").alias("entries"))
