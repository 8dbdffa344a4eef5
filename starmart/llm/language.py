"""Language identification: known words first, then ever shorter character n-grams.

A word seen in training votes with its log frequency in each language. An unseen word
votes with its longest n-grams that training knows. The model is learned from texts with
a language label.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import bounded_sample, mix, texts

WORD = re.compile(r"[^\W\d_]+")
LONGEST = 5
UNDETERMINED = "und"


def entries(words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words' character n-grams, and the number of the word that each is in.

    N-grams longer than a letter take in the blank at both ends of a word. With length 0 the
    entries are the words themselves.
    """
    letters = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    blank = letters == ord(" ")
    owner = np.cumsum(blank) - 1
    placed = lambda part, place: mix(part + np.uint64(1), place << np.uint64(32))
    if not length:
        first = np.flatnonzero(blank)[:-1] + 1
        place = np.arange(len(letters)) - np.append(first, len(letters))[owner]
        return mix(np.add.reduceat(np.where(blank, np.uint64(0), placed(letters, place.astype(np.uint64))), first)), np.arange(len(words))
    count = max(0, len(letters) - length + 1)
    total, whole = np.zeros(count, dtype=np.uint64), np.ones(count, dtype=bool)
    for at in range(length):
        total += placed(letters[at:at + count], np.uint64(at))
        if length == 1 or 0 < at < length - 1:
            whole &= ~blank[at:at + count]
    return mix(total[whole]), owner[:count][whole]


def learn(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", sample_col: str = "doc_id", max_docs: int = 20_000) -> dict:
    """Log frequencies of all words and n-grams in each language.

    Learns from rows with text and language, from a sample of about ``max_docs`` if there are
    more. A word counts as often as it occurs, an n-gram once for each distinct word with it.
    """
    rows = bounded_sample(docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()), sample_col, max_docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: dict[str, Counter] = {}
            for lang, text in zip(batch.column(0).to_pylist(), texts(batch.column(1)), strict=True):
                words.setdefault(lang, Counter()).update(WORD.findall(text.decode().lower()))
            for lang, counts in words.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.string()),
                                                  pa.array(list(counts.values()), pa.int64())], ["lang", "word", "n"])

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            langs, words, n = batch.columns
            for length in range(LONGEST + 1):
                found, owner = entries(words.to_pylist(), length)
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(owner)), pa.array(np.full(len(found), length, dtype=np.int32)), pa.array(found.view(np.int64)),
                     pa.array(np.ones(len(found), dtype=np.int64)) if length else n], ["lang", "length", "entry", "n"])

    counted = (rows.select(F.col(lang_col).cast("string"), text_col).mapInArrow(count, "lang string, word string, n long")
               .groupBy("lang", "word").agg(F.sum("n").alias("n"))
               .mapInArrow(divide, "lang string, length int, entry long, n long")
               .groupBy("length", "entry", "lang").agg(F.sum("n").alias("n")).toArrow())
    names = counted.column("lang").combine_chunks().dictionary_encode()
    langs = sorted(names.dictionary.to_pylist())
    place = np.array([langs.index(lang) for lang in names.dictionary.to_pylist()], dtype=np.int64)[names.indices.to_numpy()]
    lengths, hashes, n = (counted.column(c).to_numpy() for c in ("length", "entry", "n"))
    tables = []
    for length in range(LONGEST + 1):
        own = lengths == length
        known, row = np.unique(hashes[own].view(np.uint64), return_inverse=True)
        counts = np.zeros((len(known), len(langs)), dtype=np.float32)
        counts[row, place[own]] = n[own]
        totals = counts.sum(axis=0, dtype=np.float64) + 0.5 * len(known) + 1
        tables.append((known, np.log((counts + np.float32(0.5)) / totals.astype(np.float32))))
    return {"langs": langs, "tables": tables}


class WordVotes(dict):
    """Rows of ``votes`` by word. New words are looked up together, once their texts are added up."""

    limit = 300_000
    slice_words = 500_000

    def __init__(self, model: dict):
        self.tables, self.votes, self.new = model["tables"], np.zeros((0, len(model["langs"]))), []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        row = self[word] = len(self)
        return row

    def of(self, words: list[str]) -> np.ndarray:
        """Votes of each word: its own if it is known, else the mean of its longest known n-grams.

        Words without a letter, such as superscript numbers, and words without a known n-gram have none.
        """
        votes = np.zeros((len(words), self.votes.shape[1]))
        left = np.flatnonzero([any(map(str.isalpha, word)) for word in words])
        for length in (0, *range(LONGEST, 0, -1)):
            known, logs = self.tables[length]
            if not len(left) or not len(known):
                continue
            hashes, owner = entries([words[i] for i in left], length)
            row = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[row] == hashes
            number = np.bincount(owner[hit], minlength=len(left))
            for lang in range(votes.shape[1]):
                votes[left, lang] = np.bincount(owner[hit], logs[row[hit], lang], minlength=len(left)) / np.maximum(number, 1)
            left = left[number == 0]
        return votes

    def totals(self, column: pa.Array) -> Iterator[tuple[bool, np.ndarray]]:
        """For each text, whether it has a letter, and the sum of the votes of all its words."""
        held, size = [], 0
        for raw in texts(column):
            text = raw.decode()
            words = WORD.findall(text.lower())
            held.append((any(map(str.isalpha, text)), np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))))
            size += len(words)
            if size >= self.slice_words:
                yield from self._sums(held)
                held, size = [], 0
        yield from self._sums(held)

    def _sums(self, held: list[tuple[bool, np.ndarray]]) -> Iterator[tuple[bool, np.ndarray]]:
        parts = [self.of(self.new[at:at + 50_000]) for at in range(0, len(self.new), 50_000)]
        self.votes, self.new = np.concatenate([self.votes, *parts]), []
        for lettered, rows in held:
            total = np.zeros(self.votes.shape[1])
            for at in range(0, len(rows), self.slice_words):
                total += self.votes[rows[at:at + self.slice_words]].sum(axis=0)
            yield lettered, total
        if len(self) > self.limit:
            self.clear()
            self.votes = self.votes[:0]


def identify(docs: DataFrame, model: dict, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, the share of the best language).

    Texts that are NULL or without a letter are ``und`` with score 0, as is every text when
    the model knows no language. Letters that training never saw leave all languages equally
    likely; the first by name is returned with an accordingly low score. Columns named like a
    result are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, votes = shared.value["langs"], WordVotes(shared.value)
        for batch in batches:
            names, scores = [], []
            for lettered, total in votes.totals(batch.column(text_col)):
                if not langs or not lettered:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                shares = np.exp(total - total.max())
                names.append(langs[int(total.argmax())])
                scores.append(float(1 / shares.sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields), "lang_pred string, score double"])
    return kept.mapInArrow(predict, schema)


def is_identified(least: float = 0.5) -> Column:
    """Whether a language was found with at least this score."""
    return (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least)
