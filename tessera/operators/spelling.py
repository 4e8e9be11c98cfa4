"""Terms that a word may be a misspelling of: those at most two edits away.

Each of two edits inserts, deletes or replaces one character, so two words that
close have a string in common that is left of either one once at most two of
its characters are deleted.  Words meet on these strings instead of being
compared with every term, and the exact distance decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import Scratch

EDITS = 2
# Deletions are made in this many first characters.  That is enough for longer
# words too: what two close words have in common begins alike, and its first
# BEGINNING - EDITS characters are left of both beginnings.
BEGINNING = 16


def _one_deleted(word: Column) -> Column:
    def without(i: Column) -> Column:
        return F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1))

    return F.when(F.length(word) > 0, F.transform(F.sequence(F.lit(1), F.length(word)), without)).otherwise(F.array(word))


def remainders(word: Column) -> Column:
    """Everything that is left of a word's beginning after deleting none, one or two characters."""
    whole = F.substr(word, F.lit(1), F.lit(BEGINNING))
    once = _one_deleted(whole)
    return F.array_distinct(F.concat(F.array(whole), once, F.flatten(F.transform(once, _one_deleted))))


def spelling_suggestions(terms: DataFrame, words: DataFrame | None = None) -> DataFrame:
    """``word, term, distance, total_freq`` for every different term within two edits of a word.

    ``terms`` holds ``term, total_freq`` with distinct terms, ``words`` a column
    ``word``; without it, all terms are looked up.  Terms that share their
    first 16 characters are all compared with each other, which is slow where
    very many long identifiers begin alike.
    """
    scratch = Scratch(terms.sparkSession, "spelling")
    left = scratch.table(terms.select("term", "total_freq", F.explode(remainders(F.col("term"))).alias("rest")))
    if words is None:
        asked = left.select(F.col("term").alias("word"), "rest")
    else:
        asked = words.select("word").distinct().select("word", F.explode(remainders(F.col("word"))).alias("rest"))
    near = asked.join(left, "rest").where("word <> term").withColumn("distance", F.levenshtein("word", "term", EDITS))
    return near.where("distance > 0").select("word", "term", "distance", "total_freq").distinct()
