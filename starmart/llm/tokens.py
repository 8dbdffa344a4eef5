"""Token ids of whole texts, encoded word by word with a bounded cache."""

from __future__ import annotations

import re
import sys
from array import array
from functools import lru_cache

import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# A space before more white space, or at the end, belongs to a longer run.
_SPACE_RUN = re.compile(r" (?:\s|$)")
# How byte-level BPE vocabularies of this kind divide text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _letter_bytes() -> dict[str, int]:
    """The byte behind each letter of the vocabulary: itself if visible, else numbered from 256 on."""
    visible, spare = set(ByteLevel.alphabet()), iter(range(256, 512))
    return {chr(b) if chr(b) in visible else chr(next(spare)): b for b in range(256)}


def _packed(ids: list[int]) -> bytes:
    out = array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer file, adding no special tokens.

    The file's vocabulary is in merge order, so the faster ``tiktoken`` merges give the same
    ids. A new word always starts at a space that precedes a visible character, so texts are
    cut there and each distinct piece is encoded once. Texts with runs of white space are
    encoded whole, those with added tokens by ``tokenizers`` itself. The cache starts afresh
    at ``cache_size`` pieces.
    """

    def __init__(self, path: str, cache_size: int = 300_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        letters = _letter_bytes()
        ranks = {bytes(letters[c] for c in token): rank
                 for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items() if token not in self.added}
        self.merge = tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.cache: dict[str, bytes] = {}
        self.cache_size = cache_size

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        if any(token in text for token in self.added):
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if _SPACE_RUN.search(text):
            return _packed(self.merge(text))
        first, *rest = text.split(" ")
        out, cache = [_packed(self.merge(first))], self.cache
        for piece in rest:
            ids = cache.get(piece)
            if ids is None:
                if len(cache) >= self.cache_size:
                    cache.clear()
                ids = cache[piece] = _packed(self.merge(f" {piece}"))
            out.append(ids)
        return b"".join(out)

    def forget(self) -> None:
        """Free the memory of the pieces encoded so far."""
        self.cache = {}
        pa.default_memory_pool().release_unused()


@lru_cache(maxsize=1)
def encoder_for(path: str) -> TextEncoder:
    """The encoder of a file, kept while the Python worker lives. Call ``forget`` at the end of a task."""
    return TextEncoder(path)
