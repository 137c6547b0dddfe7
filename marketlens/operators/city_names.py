"""City names typed with small errors, matched to the known cities of their state.

Two names within one edit of each other become equal when at most one letter is left out
of each. So names meet in a join on their spellings with a letter left out, and only those
that do are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import ascii_fold


def normal_name(name: Column | str) -> Column:
    """``name`` in lower case, without accents or other letters beyond ASCII, blanks single and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(ascii_fold(name)), r"[ \t\r\n]+", " "))


def without_one_letter(name: Column) -> Column:
    """Every text made from ``name`` by leaving out a single character, repeats included."""
    places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))


def known_cities(geolocation: DataFrame) -> DataFrame:
    """Distinct normal city names per state: state, city."""
    raw = geolocation.select(F.col("geolocation_state").alias("state"), "geolocation_city").distinct()
    return raw.select("state", normal_name("geolocation_city").alias("city")).where("city IS NOT NULL").distinct()


def match_city_names(typed: DataFrame, known: DataFrame) -> DataFrame:
    """Match each distinct (state, typed) to the cities of ``known`` (state, city).

    The city of that very name is the only candidate. Without it, all cities one edit away
    are: one character more, less or replaced. Columns: state, typed, edits (0 or 1, null
    without a candidate), nb_candidates and city (null unless there is just one candidate).
    Names without a state match nothing.
    """
    names = typed.select("state", "typed").where("typed IS NOT NULL").distinct()

    def spellings(name: str) -> Column:
        return F.explode(F.array_distinct(F.concat(F.array(name), without_one_letter(F.col(name))))).alias("spelling")

    edits = F.levenshtein("typed", "city")
    pairs = names.select("*", spellings("typed")).join(known.select("*", spellings("city")), ["state", "spelling"])
    near = pairs.withColumn("edits", edits).where("edits <= 1").select("state", "typed", "city", "edits").distinct()
    best = near.groupBy("state", "typed").agg(
        F.min(F.struct("edits", "city")).alias("best"), F.count(F.when(F.col("edits") == 1, 1)).alias("n")
    )
    count = F.when(F.col("best.edits") == 0, 1).otherwise(F.coalesce("n", F.lit(0))).cast("long")
    return names.join(best, ["state", "typed"], "left").select(
        "state", "typed", F.col("best.edits").alias("edits"), count.alias("nb_candidates"), F.when(count == 1, F.col("best.city")).alias("city")
    )
