"""Benchmark passages in documents, found by one Aho-Corasick automaton.

A passage is a window of consecutive words of a benchmark text. The texts are cut into blocks
of half a window, so that every window holds a whole block. One automaton over word numbers
finds the blocks in a single scan of a document's normalised words; each find is extended to
both sides along the benchmark text, which gives exactly the windows that occur. Hits are
mapped back to offsets in the original text.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import texts

# ASCII letters and digits and every byte above ASCII make words; A-Z become a-z.
_TABLE = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def benchmark_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and characters above ASCII."""
    return text.translate(_TABLE).split()


class Passages:
    """All windows of ``width`` words of the benchmark texts, ready to be looked up.

    An item with fewer words is one window; an item without words has none.
    """

    BASE = 128
    GAP, UNKNOWN = 0, 1  # between two benchmark texts, and for words that none of them has

    def __init__(self, items: list[tuple[object, str | None]], width: int):
        self.width, self.block = width, (width + 1) // 2
        self.numbers: dict[bytes, int] = {}
        self.items = [str(item) for item, _ in items]
        texts, starts, at = [], [], width
        for _, text in items:
            words = benchmark_words((text or "").encode())
            texts.append(np.array([self.numbers.setdefault(word, len(self.numbers) + 2) for word in words], dtype=np.uint32))
            starts.append(at)
            at += len(words) + width
        self.starts = np.array(starts, dtype=np.int64)
        self.lengths = np.array([len(text) for text in texts], dtype=np.int64)
        self.words = np.full(at, self.GAP, dtype=np.uint32)
        for start, text in zip(starts, texts, strict=True):
            self.words[start:start + len(text)] = text
        self.digits = 1
        while self.BASE ** self.digits < len(self.numbers) + 2:
            self.digits += 1

    def spell(self, words: np.ndarray) -> str:
        """Word numbers as text of ``digits`` characters each, since the automaton is fast only over a small alphabet."""
        digits = words[:, None] // self.BASE ** np.arange(self.digits, dtype=np.uint32) % self.BASE + 1
        return digits.astype("<u4").tobytes().decode("utf-32-le")

    def automaton(self) -> ahocorasick.Automaton:
        """Finds blocks, each with its length and its places in ``words``."""
        found = ahocorasick.Automaton()
        for start, length in zip(self.starts.tolist(), self.lengths.tolist(), strict=True):
            size = self.block if length >= self.width else length
            for at in range(start, start + length - size + 1, size) if length else ():
                key = self.spell(self.words[at:at + size])
                if key not in found:
                    found.add_word(key, (size, array("q")))
                found.get(key)[1].append(at)
        if len(found):
            found.make_automaton()
        return found

    def occurrences(self, words: np.ndarray, automaton: ahocorasick.Automaton) -> tuple[list[tuple[int, int]], set[str]]:
        """Ranges of ``words`` that windows cover, and the items of these windows."""
        spans, items = set(), set()
        edge = np.full(self.width, self.UNKNOWN, dtype=np.uint32)
        padded = np.concatenate([edge, words, edge])
        for end, (size, places) in automaton.iter(self.spell(words)):
            if (end + 1) % self.digits:  # begins inside a word's number
                continue
            last = (end + 1) // self.digits - 1
            first = last - size + 1
            places = np.frombuffer(places, dtype=np.int64)
            owners = np.searchsorted(self.starts, places, side="right") - 1
            short = self.lengths[owners] < self.width
            if short.any():
                spans.add((first, last + 1))
                items.update(self.items[i] for i in owners[short])
            places, owners = places[~short], owners[~short]
            more = self.width - size  # words that a window has beside the block
            before, after = np.arange(-1, -more - 1, -1), np.arange(size, size + more)
            reach = lambda side: np.logical_and.accumulate(
                self.words[places[:, None] + side] == padded[first + self.width + side], axis=1).sum(axis=1)
            left, right = reach(before), reach(after)
            full = left + right >= more
            spans.update(zip((first - left[full]).tolist(), (last + 1 + right[full]).tolist(), strict=True))
            items.update(self.items[i] for i in owners[full])
        return sorted(spans), items


def _word_offsets(text: bytes) -> list[tuple[int, int]]:
    """Character offsets (start, end) of each word in the original text."""
    flags = np.frombuffer(b" " + text.translate(_TABLE) + b" ", dtype=np.uint8) != 0x20
    edges = np.flatnonzero(flags[1:] != flags[:-1])
    starts_char = np.frombuffer(text, dtype=np.uint8) & 0xC0 != 0x80
    chars = np.concatenate([[0], np.cumsum(starts_char)])
    return [(int(a), int(b)) for a, b in chars[edges].reshape(-1, 2)]


def _scan(text: bytes, passages: Passages, automaton: ahocorasick.Automaton) -> dict:
    parts = benchmark_words(text)
    nothing = {"n_words": len(parts), "n_hit": 0, "items": [], "spans": []}
    if not parts or not len(automaton):
        return nothing
    words = np.fromiter(map(passages.numbers.get, parts, repeat(passages.UNKNOWN)), dtype=np.uint32, count=len(parts))
    found, items = passages.occurrences(words, automaton)
    if not found:
        return nothing
    runs: list[list[int]] = []  # merged ranges of hit words
    for start, end in found:
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    offsets = _word_offsets(text)
    return {
        "n_words": len(parts),
        "n_hit": sum(end - start for start, end in runs),
        "items": sorted(items),
        "spans": [{"start": offsets[start][0], "end": offsets[end - 1][1]} for start, end in runs],
    }


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10, text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text",
                       max_benchmark_chars: int = 20_000_000) -> DataFrame:
    """Mark the words of documents that lie inside a window of ``width`` benchmark words.

    An item with fewer words is one window; an item without words has none. Returns all
    columns of ``docs`` (those named like a result column are replaced) plus ``n_words``,
    ``n_hit``, ``items`` (ids as text, sorted) and ``spans`` (character ranges of the original
    text). NULL texts have no words. Items that repeat an id add to that id's windows. Without
    documents the result is empty; without benchmark texts nothing is hit.

    Every task holds the benchmark, in about 30 bytes of memory a character. More than
    ``max_benchmark_chars`` characters therefore raise an error: pass such a benchmark in
    several parts.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.length(item_text_col)), F.lit(0))).first()[0]
    if size > max_benchmark_chars:
        raise ValueError(f"the benchmark has {size} characters, more than {max_benchmark_chars}; pass it in parts")
    items = [tuple(row) for row in benchmark.select(item_col, item_text_col).collect()]
    shared = docs.sparkSession.sparkContext.broadcast(Passages(items, width))
    result = "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"
    kept = [c for c in docs.columns if c not in ("n_words", "n_hit", "items", "spans")]
    found_type = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = shared.value
        automaton = passages.automaton()
        for batch in batches:
            found = pa.array([_scan(text, passages, automaton) for text in texts(batch.column(text_col))], found_type)
            yield pa.RecordBatch.from_arrays([*batch.columns, *found.flatten()], [*batch.schema.names, *found_type.names])

    source = docs.select(*kept)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields), result])
    return source.mapInArrow(scan, schema)
