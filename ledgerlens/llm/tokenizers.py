"""Byte-level tokenization inside Spark tasks."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Pre-split of byte-level BPE vocabularies.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file, read once on the driver and sent to the tasks.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in ascending order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def byte_encoding(content: str) -> tiktoken.Encoding:
    """Fast encoder for a byte-level BPE file whose ids rise in merge order."""
    spec, symbols = json.loads(content), byte_symbols()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(symbols[c] for c in token): rank
             for token, rank in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


@lru_cache(maxsize=2)
def _patient_encoder(content: str) -> Tokenizer:
    """Slower encoder for the same file, which reads runs of blanks of any length."""
    encoder = Tokenizer.from_str(content)
    encoder.no_truncation()
    encoder.no_padding()
    return encoder


def byte_ids(content: str, text: str) -> np.ndarray:
    """Token ids of a whole text; strings of special tokens become those tokens."""
    try:
        return byte_encoding(content).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its pattern matcher gives up on hundreds of thousands of blanks in a row
        return np.array(_patient_encoder(content).encode(text, add_special_tokens=False).ids, np.uint32)
