"""Encoding and decoding with a tokenization automaton compiled from BPE merges.

The automaton reads tokens.  It starts as one state that every token leads
back to, and each merge ``u v -> uv``, in order, adds one gadget: ``u`` from
now on leads to a copy of its state that lacks the arc ``v``, and ``uv`` is
allowed wherever ``u`` is and leads where ``v`` leads.  What the finished
automaton accepts is exactly what merging would give, so a word is encoded by
the one accepted path that spells it, and decoded by the labels of its arcs.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from ledgerlens.llm.batches import send_texts_in_small_batches
from ledgerlens.llm.tokenizers import byte_symbols, tokenizer_json

#: White space as the tokenizer's patterns take it.
WHITE = (r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000")
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^" + WHITE + r"\p{L}\p{N}]+")
SPACES = regex.compile(f"[{WHITE}]+")
#: Characters that Python, but not the tokenizer, takes for white space.
NOT_WHITE = regex.compile("[\x1c-\x1f]")

@lru_cache(maxsize=1)
def unknown_characters() -> regex.Pattern:
    """Characters that Python's Unicode tables don't have yet, but the tokenizer's may."""
    codes = np.array([unicodedata.category(chr(i)) == "Cn" for i in range(0x110000)])
    edges = np.flatnonzero(np.diff(np.r_[False, codes, False])).reshape(-1, 2).tolist()
    return regex.compile("[" + "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in edges) + "]")


def has_unknown_characters(text: str) -> bool:
    try:
        text.encode("latin-1")  # by far the quickest answer for most texts
    except UnicodeEncodeError:
        return unknown_characters().search(text) is not None
    return False


#: Encoded words that a Python worker remembers before it starts afresh.
REMEMBERED = 400_000


class MergeAutomaton:
    """Tokenization automaton of a merge list.

    A state is stored as its difference from the state it was copied from:
    the merge that made the copy and the arc that the copy lacks.
    """

    def __init__(self, merges: list[tuple[str, str]]):
        self.lacks, self.copied, self.made = [""], [-1], [-1]
        self.leads: dict[str, int] = {}            # token -> state after it
        self.born: dict[str, tuple[int, str]] = {}  # merged token -> merge, left part
        for k, (left, right) in enumerate(merges):
            before, after = self.leads.get(left, 0), self.leads.get(right, 0)
            if not self.allows(before, right):
                continue  # earlier merges never leave these two side by side
            self.lacks.append(right)
            self.copied.append(before)
            self.made.append(k)
            self.leads[left] = len(self.made) - 1
            self.born[left + right] = (k, left)
            self.leads[left + right] = after
        self.start_table()

    def start_table(self) -> None:
        """Empty transition table; it fills as words are read."""
        self.rows: dict[int, dict] = {}
        self.filled = 0

    def row(self, state: int) -> dict:
        """Transitions of a state: token -> row of the next state, or False for none."""
        return self.rows.setdefault(state, {None: state})

    def fill(self, row: dict, token: str, single: bool) -> dict | bool:
        """Enter one transition into the table."""
        fits = (single or token in self.born) and self.allows(row[None], token)
        row[token] = self.row(self.leads.get(token, 0)) if fits else False
        self.filled += 1
        return row[token]

    def allows(self, state: int, token: str) -> bool:
        """Whether ``state`` has an arc for ``token``."""
        while state:
            merge, left = self.born.get(token, (-1, ""))
            if merge >= self.made[state]:
                token = left
            elif token == self.lacks[state]:
                return False
            else:
                state = self.copied[state]
        return True

    def path(self, word: str, suffix: str = "") -> list[str]:
        """Labels of the accepted path that spells ``word``, whose last symbol bears ``suffix``.

        Every prefix has one accepted path, so each position needs the one arc
        that ends there and starts at an earlier position.
        """
        if self.filled > 1_000_000:
            self.start_table()
        text, size = word + suffix, len(word)
        rows, arcs = [self.row(0)], [(0, "")]
        for end in range(1, size + 1):
            stop = end if end < size else None
            start = end - 1
            while True:
                token, row = text[start:stop], rows[start]
                to = row.get(token)
                if to is None:
                    to = self.fill(row, token, start == end - 1)
                if to is not False:
                    break
                start -= 1
            rows.append(to)
            arcs.append((start, token))
        labels = []
        while size:
            size, token = arcs[size]
            labels.append(token)
        return labels[::-1]


class WordEncoder(dict):
    """Token ids of white-space separated chunks, as little-endian bytes."""

    def __init__(self, content: str):
        super().__init__()
        spec = json.loads(content)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = model["vocab"]
        labels = {i: t for t, i in (self.ids | self.special).items()}
        self.labels = pa.array([labels.get(i) for i in range(max(labels) + 1)], pa.string())
        self.automaton = MergeAutomaton([tuple(m) for m in model["merges"]])
        self.packed = {t: i.to_bytes(4, "little") for t, i in self.ids.items()}
        self.symbol = {b: c for c, b in byte_symbols().items()}
        self.words: dict[str, bytes] = {}
        self.library = Tokenizer.from_str(content)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def spelled(self, symbols: str) -> bytes:
        """Ids of one word in the vocabulary's byte symbols."""
        return b"".join([self.packed[t] for t in self.automaton.path(symbols, self.suffix)])

    def word(self, word: str) -> bytes:
        """Ids of one pre-split word."""
        value = self.words.get(word)
        if value is None:
            value = self.spelled(word if word.isascii() and word.isprintable() else "".join(
                [self.symbol[b] for b in word.encode()]))
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            if len(word) < 100:
                self.words[word] = value
        return value

    def __missing__(self, chunk: str) -> bytes:
        value = (self.word(chunk) if chunk.isascii() and chunk.isalpha()
                 else b"".join(map(self.word, WORD.findall(chunk))))
        if len(self) >= REMEMBERED:
            self.clear()
        if len(chunk) < 100:
            self[chunk] = value
        return value

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; strings of special tokens become those tokens."""
        parts = self.cut.split(text) if "<" in text else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            if not part.isascii():
                if has_unknown_characters(part):  # only the tokenizer's own tables tell their kind and case
                    plain = self.library.normalizer.normalize_str(part)
                    words = self.library.pre_tokenizer.pre_tokenize_str(plain)
                    out += [self.spelled(symbols) for symbols, _ in words]
                    continue
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            chunks = SPACES.split(part) if NOT_WHITE.search(part) else part.split()
            out += map(self.__getitem__, chunks)
        return b"".join(out)


@lru_cache(maxsize=2)
def word_encoder(content: str) -> WordEncoder:
    """The encoder of a tokenizer file, compiled once in each Python worker."""
    return WordEncoder(content)


def encode(spark: SparkSession, text: Column, tokenizer: str | None = None) -> Column:
    """Token ids of a text column; null and empty texts have none.

    Any length of text is encoded whole.  ``tokenizer`` is the content of a
    tokenizer file; without it, ``word_bpe_49k.json`` is read.
    """
    send_texts_in_small_batches(spark)
    content = spark.sparkContext.broadcast(tokenizer or tokenizer_json("word_bpe_49k.json"))

    @arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = word_encoder(content.value)
        encoded = [encoder.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *(len(e) // 4 for e in encoded)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                        pa.array(np.frombuffer(b"".join(encoded), "<i4")))
    return ids(text)


def joined_labels(rows: pa.ListArray, labels: pa.Array) -> pa.Array:
    """The labels of each row's ids, joined by spaces."""
    ids = rows.values
    known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(labels)))
    found = labels.take(pc.if_else(known, ids, None))
    ends = rows.offsets
    if found.null_count:  # leave out ids without a label
        kept = found.is_valid()
        ends = pa.array(np.r_[0, np.cumsum(kept)][ends.to_numpy()], pa.int32())
        found = found.filter(kept)
    return pc.binary_join(pa.ListArray.from_arrays(ends, found), " ")


def decode(spark: SparkSession, ids: Column, tokenizer: str | None = None) -> Column:
    """Arc labels of token ids, joined by spaces; ids outside the vocabulary give nothing."""
    content = spark.sparkContext.broadcast(tokenizer or tokenizer_json("word_bpe_49k.json"))

    @arrow_udf("string")
    def labels(rows: pa.Array) -> pa.Array:
        return joined_labels(rows, word_encoder(content.value).labels)
    return labels(F.coalesce(ids, F.array().cast("array<int>")))
