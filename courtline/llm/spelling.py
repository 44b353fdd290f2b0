"""Spelling variants: rare words beside a frequent one that differs by a single letter.

Near words are found with an index of variable-length grams.  A gram is what a word has
before and after a gap.  One edit changes all grams of a word but the one whose gap it
falls into, so near words always share a gram, and only the lists of equal grams need
merging.  The first grams leave out a quarter of the word.  Those with a long list
are pruned from the dictionary: their words get longer grams instead, which leave out
one letter of that quarter each.  Pairs from the lists are then compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.session import materialize

#: Gaps of the first grams, and the longest list that is merged before its grams are made longer.
GAPS, LONG_LIST = 4, 40
_UPPER, _LOWER = (bytes(range(ord(a), ord(a) + 26)).decode() for a in "Aa")


def count_words(documents: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``(word, n)``: unbroken runs of Latin letters of all texts, A-Z in lower case, and how often each occurs."""
    runs = documents.select(F.explode(F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))).alias("word"))
    counts = runs.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(F.translate("word", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _with_grams(words: DataFrame, first: Column, last: Column) -> DataFrame:
    """Add the gram around the gap from letter ``first`` to before ``last``.

    Letters are counted in the shorter word of a pair (``size``); a longer word's gap is one letter wider.
    """
    size = F.length("word")
    return words.withColumns({"first": first, "last": last}).withColumn(
        "gram", F.concat(F.substring("word", F.lit(1), F.col("first")), F.lit("\t"), F.substring("word", size - F.col("size") + F.col("last") + 1, size)))


def _listed(grams: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add the length of each gram's list."""
    own = ["size", "first", "last", "gram"]
    return grams.withColumn("listed", F.count(F.lit(1)).over(Window.partitionBy(*own))), own


def _merged(grams: DataFrame, own: list[str]) -> DataFrame:
    """Pairs ``(a, b)`` from each list that are one edit apart; one of them has the list's size."""
    lists = grams.groupBy(*own).agg(F.collect_list(F.struct("word", "n")).alias("words")).where(F.size("words") > 1)
    pairs = lists.select("size", "words", F.explode("words").alias("a")).where(F.length("a.word") == F.col("size")).select("size", "a", F.explode("words").alias("b"))
    return pairs.where(((F.length("b.word") > F.col("size")) | (F.col("a.word") < F.col("b.word"))) & (F.levenshtein("a.word", "b.word", 1) == 1)).select("a", "b")


def near_words(words: DataFrame) -> DataFrame:
    """``(a, b)``: all pairs of different words ``(word, n)`` that one inserted, deleted or replaced letter turns into each other.

    A list that is merged holds up to :data:`LONG_LIST` words, or words that are
    alike but for the letter (two in longer words) in one place.
    """
    # A word meets words of its own length or longer, and as the longer one those of one letter less.
    sized = words.where(F.length("word") > 0).withColumn("size", F.explode(F.array(F.length("word"), F.length("word") - 1)))
    gap = sized.withColumn("gap", F.explode(F.array(*map(F.lit, range(GAPS)))))
    wide, own = _listed(_with_grams(gap, F.floor(F.col("size") * F.col("gap") / GAPS).cast("int"), F.floor(F.col("size") * (F.col("gap") + 1) / GAPS).cast("int"))
                        .where((F.col("first") < F.col("last")) | (F.col("size") == 0)).drop("gap"))
    wide = materialize(wide.where("listed > 1"))
    inside = wide.where(F.col("listed") > LONG_LIST).withColumn("first", F.explode(F.sequence(F.col("first"), F.greatest("first", F.col("last") - 1))))
    narrow = _with_grams(inside, F.col("first"), F.col("first") + 1)
    return _merged(wide.where(F.col("listed") <= LONG_LIST), own).union(_merged(narrow, own)).distinct()


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each word of ``(word, n)``.

    ``form`` is the most frequent near word (ties: the first in code-point order), if it
    is at least ``ratio`` (2 or more) times as frequent, else null.  ``root`` is where the
    forms lead from word to word; a word without a form is its own.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent")
    pairs = near_words(words)
    both = pairs.union(pairs.select("b", "a")).toDF("own", "other")
    best = both.groupBy("own.word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("other.n"), "other.word")).alias("best"))
    rows = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.word").alias("form"), (-F.col("best.col1")).alias("form_n"))
    found = F.col("form_n") >= ratio * F.col("n")
    rows = materialize(rows.withColumns({"form": F.when(found, F.col("form")), "form_n": F.when(found, F.col("form_n"))}))

    # Each step doubles how far the forms are followed; counts grow on the way, which ends it soon.
    ways = rows.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ways = materialize(ways.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if ways.where("moved").isEmpty():
            break
        ways = ways.drop("moved")
    return rows.join(ways, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(documents: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """The variants among the words of all texts, see :func:`count_words` and :func:`group_variants`.

    Null and empty texts have no words; an empty table gives an empty one.
    """
    return group_variants(materialize(count_words(documents, min_length, min_count)), ratio)
