"""Groups of spelling variants: words that differ by one letter from a much more frequent one.

Near words are found in FM-indexes. If two words differ by one letter that was added, left out or
replaced, they agree in the first or in the second half of either. A search therefore
matches one half exactly and then extends it across the other half, allowing one error. Two indexes
serve both directions: one of the words, searched from their end, and one of the reversed
words. A state of a search is an interval of suffix ranks; between delimiters, the rank is
the number of the word.

Words that agree in a half have their first or last three letters in common, so they are
dealt to tasks by these, and large groups are divided.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import split_groups
from starmart.llm.lines import LOWER, UPPER
from starmart.llm.text import runs
from starmart.session import work_dir

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 6
SHARED = LEAST_LETTERS // 2
_RUN = re.compile(f"[{LETTERS}]+")
_LOWER = str.maketrans(UPPER, LOWER)


def word_runs(text: str) -> list[str]:
    """Unbroken runs of letters, with A-Z lower-cased."""
    return _RUN.findall(text.translate(_LOWER))


def count_words(docs: DataFrame, text_col: str = "text", least: int = 5) -> DataFrame:
    """Words of at least six letters and their occurrences ``n``, if they have ``least`` or more. NULL texts have none."""
    found = F.regexp_extract_all(F.translate(text_col, UPPER, LOWER), F.lit(f"[{LETTERS}]{{{LEAST_LETTERS},}}"), F.lit(0))
    return docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


class WordIndex:
    """An FM-index of distinct, sorted words, searched from their last letter to their first."""

    def __init__(self, words: list[str]):
        self.lengths = np.array([len(word) for word in words])
        text = np.frombuffer("\0".join(["", *words, ""]).encode("utf-32-le"), dtype=np.uint32)
        letters, self.text = np.unique(text, return_inverse=True)
        self.ends, self.alphabet, self.size = np.cumsum(self.lengths + 1), np.arange(1, len(letters)), len(text)
        # Ranks of all suffixes by their first 1, 2, 4, ... letters, until these tell all apart.
        ranks, known = self.text.astype(np.int64), 1
        while ranks.max() < self.size - 1:
            after = np.concatenate([ranks[known:] + 1, np.zeros(known, dtype=np.int64)])[:self.size]
            ranks = np.unique(ranks * (self.size + 1) + after, return_inverse=True)[1]
            known *= 2
        before = np.empty(self.size, dtype=np.int64)
        before[ranks] = np.roll(self.text, 1)
        self.places = np.sort(before * self.size + np.arange(self.size))

    def letter(self, word: np.ndarray, done: np.ndarray | int) -> np.ndarray:
        """The letter before the last ``done`` ones of a word; 0 at its start."""
        return self.text[self.ends[word] - 1 - done]

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the suffixes that have ``letter`` before a suffix ranked from ``low`` to ``high``."""
        return np.searchsorted(self.places, letter * self.size + low), np.searchsorted(self.places, letter * self.size + high)

    def near(self, word: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of words that differ by one letter, where the last ``exact`` letters of the first word agree."""
        low, high = np.zeros(len(word), dtype=np.int64), np.full(len(word), len(self.lengths) + 1)
        branches = []
        for done in range(int(self.lengths[word].max(initial=-1)) + 1):
            at = np.flatnonzero(exact <= done)
            other = np.tile(self.alphabet, len(at))
            source = np.repeat(at, len(self.alphabet))
            lows, highs = self.extend(other, low[source], high[source])
            alive = (lows < highs) & (other != self.letter(word[source], done))
            source, lows, highs = source[alive], lows[alive], highs[alive]
            inner, skipped = done < self.lengths[word[source]], at[done < self.lengths[word[at]]]
            branches += [(word[source], np.full(len(source), done), lows, highs),  # a letter was added
                         (word[source[inner]], np.full(inner.sum(), done + 1), lows[inner], highs[inner]),  # replaced
                         (word[skipped], np.full(len(skipped), done + 1), low[skipped], high[skipped])]  # left out
            going = done < self.lengths[word]
            word, exact, low, high = word[going], exact[going], low[going], high[going]
            low, high = self.extend(self.letter(word, done), low, high)
        if not branches:
            return word, word
        word, done, low, high = map(np.concatenate, zip(*branches, strict=True))
        pairs = []
        while len(word):
            letter = self.letter(word, done)
            low, high = self.extend(letter, low, high)
            # The delimiter before the word of number i has rank i + 1; the one after the last word comes first.
            whole, alive = (letter == 0) & (low < high), (letter != 0) & (low < high)
            pairs.append((word[whole], low[whole] - 1))
            word, done, low, high = word[alive], done[alive] + 1, low[alive], high[alive]
        left, right = map(np.concatenate, zip(*pairs, strict=True))
        return left, right


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each group of words, which are reversed on the second side."""
    for group in runs(batches, ["reversed", "bucket", "part_a", "part_b"]):
        words = pa.array(sorted(group.column("word").to_pylist()), pa.string())
        index = WordIndex(words.to_pylist())
        half = index.lengths // 2
        exact = half if group.column("reversed")[0].as_py() else index.lengths - half
        for first in range(0, len(words), 5_000):
            some = np.arange(first, min(first + 5_000, len(words)))
            left, right = np.unique(index.near(some, exact[some]), axis=1)
            yield pa.RecordBatch.from_arrays([words.take(pa.array(left)), words.take(pa.array(right)),
                                              pa.array(np.full(len(left), group.column("reversed")[0].as_py()))], ["word", "near", "reversed"])


def near_words(words: DataFrame, index_words: int = 100_000) -> DataFrame:
    """Distinct pairs (word, near) of words that differ by one letter, in both directions.

    Takes distinct words of six letters or more. An index holds about ``index_words`` of them; any
    larger group is divided, and each pair of its parts has an index.
    """
    buckets = 2 * words.count() // index_words + 1
    forward = words.select("word", F.lit(False).alias("reversed"), F.right("word", F.lit(SHARED)).alias("shared"))
    backward = words.select(F.reverse("word").alias("word"), F.lit(True).alias("reversed"), F.reverse(F.left("word", F.lit(SHARED))).alias("shared"))
    members = forward.unionByName(backward).select("word", "reversed", F.pmod(F.xxhash64("shared"), F.lit(buckets)).alias("bucket"), F.lit(1).alias("weight"))
    keys = ["reversed", "bucket", "part_a", "part_b"]
    dealt = split_groups(members, ["reversed", "bucket"], "word", "weight", index_words).select("word", *keys)
    found = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_search, "word string, near string, reversed boolean")
    turned = lambda c: F.when(F.col("reversed"), F.reverse(c)).otherwise(F.col(c)).alias(c)
    return found.select(turned("word"), turned("near")).distinct()


def group_spellings(words: DataFrame, factor: int = 5, index_words: int = 100_000) -> DataFrame:
    """The usual spelling of each word.

    Takes distinct words and their occurrences ``n``, as ``count_words`` returns them. A word's ``form`` is its most
    frequent near word (of equals the first in code-point order) if that occurs at least
    ``factor`` times as often, else NULL. ``root`` is the last word that the forms lead to, or the word
    itself. Also returns ``n_near``, the number of near words, and ``form_n``. A table without words gives none.
    """
    spark, folder = words.sparkSession, work_dir(words.sparkSession, "spellings")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = stored(words.select("word", "n"), "words")
    pairs = near_words(words, index_words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    first = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = words.join(pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first), "word", "left")
    usual = -F.col("best.order") >= factor * F.col("n")
    formed = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
                                F.when(usual, -F.col("best.order")).alias("form_n")), "forms")

    # Each round doubles how many forms a link leads over. Their counts grow by the factor, so few are needed.
    links, step = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 0
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(links.join(onward, "root", "left"), f"links-{step}")
        links, step = longer.select("word", F.coalesce("next", "root").alias("root")), step + 1
        if longer.where("next IS NOT NULL").isEmpty():
            break
    return formed.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
