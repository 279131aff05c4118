"""Fast subword ids: a public byte-level BPE behind a bounded cache of words."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken

# Ranks of the 50k byte-level BPE; the same vocabulary and ids as its
# ``tokenizers`` file byte_bpe_50k.json.
RANKS_FILE = "byte_bpe_50k.tiktoken"
# How that vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Its special token, whose id follows those of the ranks.
END_OF_TEXT = "<|endoftext|>"
# Words remembered per worker; beyond this they are tokenised each time.
CACHED_WORDS = 600_000

# Runs of blanks, and blanks other than space and newline, make pieces that
# depend on their neighbours; texts with any of these are tokenised whole.
_irregular_blanks = re.compile(r"\s\s|[^\S \n]").search


def ranks_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


class _Words(dict):
    def __init__(self, encode, prefix: str):
        self.encode, self.prefix = encode, prefix

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(self.prefix + word)
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids


class SubwordEncoder:
    """Byte-level BPE ids of whole texts, as little-endian 32-bit integers.

    Byte-level BPE never merges across the start of a word, so a text's ids
    are those of its words put together, and each distinct word is tokenised
    once."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.vocabulary_size = max(ranks.values()) + 1
        self._encode = tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.first, self.later = _Words(self.whole, ""), _Words(self.whole, " ")
        self.newline = self.whole("\n")

    def whole(self, text: str) -> bytes:
        return np.array(self._encode(text), "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if _irregular_blanks(text):
            return self.whole(text)
        out = []
        for line in text.split("\n"):
            first, *later = line.split(" ")
            out.append(self.newline)
            out.append(self.first[first])
            out.extend(map(self.later.__getitem__, later))
        return b"".join(out[1:])


    def encode_marked(self, text: str | None) -> bytes:
        """:meth:`encode`, with the end-of-text marker as its one special id."""
        if not text or END_OF_TEXT not in text:
            return self.encode(text)
        marker = np.array([self.vocabulary_size], "<u4").tobytes()
        return marker.join(map(self.encode, text.split(END_OF_TEXT)))


_ENCODERS: dict[str, SubwordEncoder] = {}


def encoder(path: str) -> SubwordEncoder:
    """The encoder of ``path``, kept for all tasks of a Python worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = SubwordEncoder(path)
    return _ENCODERS[path]
