"""Token ids of the byte-level BPE vocabulary of 50,257 ids."""

from __future__ import annotations

import base64
import os

import numpy as np

VOCABULARY = "byte_bpe_50k.tiktoken"
# The vocabulary as the tokenizers library reads it, for texts whose length the faster one can't take.
VOCABULARY_FILE = "byte_bpe_50k.json"
LONG_TEXT = 500_000
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_folder() -> str:
    """The folder with the vocabulary files, from the setting TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


class Encoder:
    """Encodes texts with the ranks in ``folder``; strings of special tokens are
    ordinary text. Gives the same ids as the vocabulary's ``tokenizers`` file at
    several times the speed."""

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding(
            "byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._folder, self._patient = folder, None

    def _encode_long(self, text: str) -> list[int]:
        """The same ids, by a library that needs no deeper stack for longer runs of white space."""
        if self._patient is None:
            from tokenizers import Tokenizer

            self._patient = Tokenizer.from_file(os.path.join(self._folder, VOCABULARY_FILE))
            self._patient.encode_special_tokens = True
        return self._patient.encode(text, add_special_tokens=False).ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text as little-endian unsigned 32-bit integers; NULL has none."""
        text = text or ""
        encode = self._encode_long if len(text) > LONG_TEXT else self._encoding.encode_ordinary
        return np.array(encode(text), "<u4")
