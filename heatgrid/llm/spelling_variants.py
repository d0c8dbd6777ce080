"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  As multisets of letters, seen as binary vectors, near words differ
in at most two places.  The alphabet is dealt into a few parts, so at least all
but two parts of two near words are equal: each word gets one signature for
every choice of parts that may differ, made of its letters in the others.  The
edit also leaves the first or the last half of a word alone, and the signature
names that half, which keeps crowds of anagrams apart.  Words with an equal
signature are joined and their edit distance is checked.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrid.llm.staging import staged
from heatgrid.session import run_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"[a-zÀ-ÿ]+"
PARTS = 4


def text_words(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every run of Latin letters of every text, one row each: the id and ``word``.

    Only A to Z are put in lower case.  Null and empty texts have no words;
    repeated rows count each time.
    """
    runs = F.regexp_extract_all(F.translate(text_column, UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    return documents.select(F.col(id_column), F.explode(runs).alias("word"))


def _alphabet_parts(words: DataFrame) -> list[str]:
    """The letters of all words in ``PARTS`` strings that occur about equally often."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
    ordered = "".join(r.letter for r in letters.orderBy(F.desc("count"), "letter").collect())
    return [ordered[k::PARTS] for k in range(PARTS)]


def _signatures(parts: list[str]) -> Column:
    """All signatures of a word: ``key``, and whether the word is the ``longer`` one of its pairs.

    A word meets words of its own length and, one letter shorter, those that
    lack one of its letters.  Halves are those of the shorter word.
    """
    size = F.length("word")
    found = []
    for longer in (0, 1):
        shorter = size - longer
        half = F.floor(shorter / 2).cast("int")
        rest = shorter - half
        for side, kept in (("first", F.substring("word", F.lit(1), half)), ("last", F.substring("word", size - rest + 1, rest))):
            for k, others in enumerate(combinations(parts, 2)):
                letters = F.translate("letters", "".join(others), "")
                found.append(F.struct(F.xxhash64(shorter, F.lit(side), kept, F.lit(k), letters).alias("key"),
                                      F.lit(bool(longer)).alias("longer")))
    return F.array(*found)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, each once: ``a``, ``n_a``, ``b``, ``n_b``.

    ``words`` has distinct words and their number of uses ``n``.  The two sides
    have dozens of signatures for each word, far more than the stored words
    suggest, so neither is ever broadcast.
    """
    letters = F.array_join(F.array_sort(F.split("word", "")), "")
    keys = (words.withColumn("letters", letters).select("word", "n", F.explode(_signatures(_alphabet_parts(words))).alias("s"))
            .select("word", "n", "s.*"))
    left = keys.where("not longer").select("key", F.col("word").alias("a"), F.col("n").alias("n_a"))
    right = keys.select("key", F.col("word").alias("b"), F.col("n").alias("n_b"), "longer")
    near = (F.col("longer") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1)
    return left.join(right.hint("merge"), "key").where(near).select("a", "n_a", "b", "n_b").distinct()


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """The last word of each chain of forms.  Uses grow along a chain, so it ends.

    Stored words are compressed to a fraction of their size in memory, so these
    joins don't broadcast them either.
    """
    turn = 0
    roots = staged(forms.select("word", F.col("form").alias("root")), f"{folder}/{turn}")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next")).hint("merge")
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        turn += 1
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                       f"{folder}/{turn}")


def spelling_variants(occurrences: DataFrame, min_letters: int = 6, min_uses: int = 5, ratio: int = 5) -> DataFrame:
    """The usual form of every word that is used often enough.

    ``occurrences`` has one row per use of a ``word``.  Words of at least
    ``min_letters`` letters and ``min_uses`` uses are returned with their uses
    ``n`` and number of near words ``n_near``.  A word's ``form`` is its near
    word with the most uses (the first in code-point order of equals), if that
    has at least ``ratio`` times (2 or more) the word's own; ``form_n`` is its
    uses.  ``root`` follows forms to the last, and is the word itself if it
    has no form.  Null words are ignored; no words give no rows.
    """
    folder = run_folder(occurrences.sparkSession, "spelling-variants")
    words = staged(occurrences.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
                   .where(F.col("n") >= min_uses), f"{folder}/words")
    pairs = staged(near_words(words), f"{folder}/near")
    best = (pairs.union(pairs.select("b", "n_b", "a", "n_a")).groupBy(F.col("a").alias("word"))
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("minus"), F.col("b").alias("form"))).alias("best")))
    usual = -F.col("best.minus") >= F.col("n") * ratio
    judged = staged(words.join(best.hint("merge"), "word", "left")
                    .select("word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                            F.when(usual, -F.col("best.minus")).alias("form_n")), f"{folder}/forms")
    roots = _roots(judged.where("form is not null"), f"{folder}/roots")
    return (judged.join(roots.hint("merge"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
