"""Byte-level BPE token ids of texts, from a public vocabulary file."""

from __future__ import annotations

import json
import os
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
#: The split pattern of the byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _bytes_by_letter() -> dict[str, int]:
    """The vocabulary writes printable bytes as themselves and the others as letters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BpeEncoder:
    """Gives a text's ids as little-endian unsigned 32-bit integers.

    The ids are those of the ``tokenizers`` library for the same file; ``tiktoken`` computes them
    about five times as fast, but can't split texts with about a million white-space characters in a
    row.  ``tokenizers`` encodes those itself."""

    def __init__(self, path: str):
        self._path = path
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        special = {t["content"]: t["id"] for t in content["added_tokens"] if t["special"]}
        letters = _bytes_by_letter()
        ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        self._bpe = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        try:
            ids = self._bpe.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # the splitter's stack is full
            ids = np.array(self._any_length.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        return ids.astype("<u4", copy=False).tobytes()

    @cached_property
    def _any_length(self) -> Tokenizer:
        return Tokenizer.from_file(self._path)


@lru_cache(maxsize=2)
def encoder(path: str) -> BpeEncoder:
    """One encoder per Python worker and vocabulary file."""
    return BpeEncoder(path)
