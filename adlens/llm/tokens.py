"""Token ids of whole texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import json
import os
import re
from array import array

import numpy as np
import tiktoken

# The vocabulary's split pattern: contractions, then letters, digits, other marks and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE_AFTER_SPACE = re.compile(r"\s ")


class _Pieces(dict):
    """Ids, as bytes, of text pieces that each follow ``before``; full, it looks new pieces up without keeping them."""

    def __init__(self, encoder: TokenEncoder, before: str, limit: int):
        super().__init__()
        self.encoder, self.before, self.limit = encoder, before, limit

    def __missing__(self, piece: str) -> bytes:
        ids = self.encoder.direct(self.before + piece)
        if len(self) < self.limit and len(piece) < 64:
            self[piece] = ids
        return ids


def _added_tokens(path: str) -> dict[str, int]:
    if not os.path.exists(path):
        return {}
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


class TokenEncoder:
    """Encodes texts with the ranks file at ``path``.

    A ``.json`` file of the same name beside it lists added tokens, such as an end of text; a text that
    spells one gets its id there.  Without that file such strings are ordinary text.

    No token holds a space after its first character unless white space
    repeats, so texts without such runs are cut at spaces and each distinct
    piece is encoded once.  ``keep`` bounds the pieces that a process remembers.
    """

    def __init__(self, path: str, keep: int = 200_000):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.added = _added_tokens(os.path.splitext(path)[0] + ".json")
        self.encoding = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.added)
        ids = ranks | {token.encode(): i for token, i in self.added.items()}
        self.dtype = np.dtype("<u2" if max(ids.values()) < 2**16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.widths = np.zeros(max(ids.values()) + 1, np.int64)
        self.widths[list(ids.values())] = [len(token) for token in ids]
        self.after_space = _Pieces(self, " ", keep)

    def direct(self, text: str) -> bytes:
        return array(self.code, self.encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as consecutive little-endian numbers of ``dtype``; NULL counts as empty."""
        if not text:
            return b""
        if any(token in text for token in self.added):
            return np.array(self.encoding.encode(text, allowed_special="all"), self.dtype).tobytes()
        if _SPACE_AFTER_SPACE.search(text):
            return self.direct(text)
        first, *rest = text.split(" ")
        return self.direct(first) + b"".join(map(self.after_space.__getitem__, rest))
