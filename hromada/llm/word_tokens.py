"""Encode and decode texts with a BPE vocabulary whose words are merged one by one.

Speculate and verify: a greedy longest match proposes the tokens of every new word.
A proposal is right exactly when no merge would ever join two neighbouring tokens,
which is checked for all neighbours of all new words at once. Only words that fail
the check are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hromada.llm.common import small_batches
from hromada.llm.tokens import tokenizer_folder

VOCABULARY = "word_bpe_49k.json"
# The words of lower-case ASCII text; other text is split by the vocabulary file's own rules.
ASCII_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ \t\n\x0b\x0c\ra-z0-9]+")
CHUNK = re.compile(r"[^ \t\n\x0b\x0c\r]+")
NEVER = 1 << 40
# Stands between words; white space is in none.
BREAK = "\n"
# Texts that are encoded together, and words a worker remembers.
TEXTS_AT_ONCE = 100
KNOWN_WORDS = 500_000
# Longer words are merged one at a time, in a number of steps that grows with their length only.
LONG_WORD = 64


class _Numbered(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class WordCodec:
    """The vocabulary in the ``tokenizers`` file at ``path``.

    Its merges have to be in the order in which they were learnt, each making a
    token of its own, and its special tokens have to match as plain strings.
    """

    def __init__(self, path: str):
        from ahocorasick import Automaton
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self._rules = Tokenizer.from_file(path)
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.strings = [""] * size
        for token, number in (self.ids | self.special).items():
            self.strings[number] = token
        self._read_merges(model["merges"], size)
        # Finds tokens in running text. It has only those that the merges make of their own
        # text; in a token that ends a word, the end mark is one character.
        self.matcher = Automaton()
        for token, number in self.ids.items():
            if self.whole[number]:
                self.matcher.add_word(token.removesuffix(self.end) + BREAK if token.endswith(self.end) else token, number)
        self.matcher.make_automaton()
        self.lengths = np.array([len(t) - (len(self.end) - 1) * t.endswith(self.end) for t in self.strings])
        self._forget()

    def _read_merges(self, merges: list, size: int) -> None:
        """Per token the merge that makes it and its parts; per pair its merge."""
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in merges]
        left, right = (np.array([self.ids[p[side]] for p in pairs], np.int64) for side in (0, 1))
        made = np.array([self.ids[a + b] for a, b in pairs], np.int64)
        self.made = np.full(size, -1, np.int64)
        self.made[made] = np.arange(len(pairs))
        self.left, self.right = np.zeros((2, size), np.int64)
        self.left[made], self.right[made] = left, right
        if len(np.unique(made)) < len(made) or (np.maximum(self.made[left], self.made[right]) >= np.arange(len(made))).any():
            raise ValueError("merges are not in the order in which they build on each other")
        keys = left * size + right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.size = size
        self.product = made
        self.ranks = {pair: rank for rank, pair in enumerate(zip(left.tolist(), right.tolist()))}
        self.whole = np.ones(size, bool)
        self.whole[made] = self.apart(left, right, np.arange(len(made)))
        for token, a, b in zip(made.tolist(), left.tolist(), right.tolist()):
            self.whole[token] &= self.whole[a] and self.whole[b]

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The merge that joins each ``a`` and ``b``; ``NEVER`` without one."""
        wanted = a * self.size + b
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], NEVER)

    def apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether each ``a`` and its right neighbour ``b`` stay two tokens in all merges
        before ``until``.

        Goes back in time: the merge made last is undone first, so the two parts
        beside the border are always ones that existed together. A merge that
        joins them before one of them is used up elsewhere is a failure. Equal
        merges run from left to right.
        """
        apart = np.ones(len(a), bool)
        at = np.arange(len(a))
        a_ends = np.broadcast_to(np.int64(until), len(a))
        b_ends = a_ends - 1
        while len(at):
            rank = self._rank(a, b)
            joined = (rank < a_ends) & (rank <= b_ends)
            apart[at[joined]] = False
            made_a, made_b = self.made[a], self.made[b]
            back = made_a > made_b
            a_ends, b_ends = np.where(back, made_a, a_ends), np.where(back, b_ends, made_b)
            a, b = np.where(back, self.right[a], a), np.where(back, b, self.left[b])
            go = ~joined & (np.maximum(made_a, made_b) >= 0)
            at, a, b, a_ends, b_ends = at[go], a[go], b[go], a_ends[go], b_ends[go]
        return apart

    def propose(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The tokens of all words by greedy longest match, the number of the word each is
        in, and the words for which this leaves a gap."""
        text = BREAK.join(words) + BREAK
        found = np.array(list(self.matcher.iter_long(text)), np.int64).reshape(-1, 2)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        owner = np.searchsorted(np.cumsum(sizes), found[:, 0], "right")
        covered = np.bincount(owner, self.lengths[found[:, 1]], len(words))
        return found[:, 1], owner, np.flatnonzero(covered != sizes)

    def merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words, and the number of the word each is in, by merging: the
        earliest learnt pair first and of equal pairs the leftmost. Every step makes one
        merge in each word that has one left."""
        tokens = np.array([t for w in words for t in self._letters(w)], np.int64)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        found = [(tokens[:0], owner[:0])]
        while len(tokens):
            rank = np.full(len(tokens), NEVER)
            rank[:-1] = np.where(owner[1:] == owner[:-1], self._rank(tokens[:-1], tokens[1:]), NEVER)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            least = np.minimum.reduceat(rank, first)
            sizes = np.diff(first, append=len(tokens))
            done = np.repeat(least == NEVER, sizes)
            found.append((tokens[done], owner[done]))
            at = np.flatnonzero(~done & (rank == np.repeat(least, sizes)))
            at = at[np.diff(owner[at], prepend=-1) > 0]
            tokens[at] = self.product[rank[at]]
            done[at + 1] = True
            tokens, owner = tokens[~done], owner[~done]
        return tuple(map(np.concatenate, zip(*found)))

    def _letters(self, word: str) -> list[int]:
        return [*[self.ids[c] for c in word[:-1]], self.ids[word[-1] + self.end]]

    def merged_long(self, word: str) -> list[int]:
        """As ``merged``, for one word of any length, with a queue of its pairs."""
        tokens = self._letters(word)
        after = [*range(1, len(tokens)), -1]
        before = list(range(-1, len(tokens) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j >= 0 and (rank := self.ranks.get((tokens[i], tokens[j]))) is not None:
                heapq.heappush(queue, (rank, i, tokens[i], tokens[j]))

        for i in range(len(tokens) - 1):
            offer(i, i + 1)
        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != a or j < 0 or tokens[j] != b:
                continue  # one of the two has become part of another token
            tokens[i], tokens[j], after[i] = int(self.product[rank]), -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [t for t in tokens if t >= 0]

    def _forget(self) -> None:
        self.numbers = _Numbered()
        self.chunks: dict[str, list[str]] = {}
        self.flat = np.empty(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def _split(self, text: str) -> list[str]:
        """The words of a text, in the characters of the vocabulary; special tokens stay whole."""
        if text.isascii() and not any(token in text for token in self.special):
            return ASCII_WORD.findall(text.lower())
        words = []
        for chunk in CHUNK.findall(text):
            known = self.chunks.get(chunk)
            if known is None:
                known = self.chunks[chunk] = self._split_chunk(chunk)
            words += known
        return words

    def _split_chunk(self, chunk: str) -> list[str]:
        words = []
        for part in self._special.split(chunk) if self._special else [chunk]:
            if part in self.special:
                words.append("\n" + part)  # no word has white space
            elif part.isascii():
                words += ASCII_WORD.findall(part.lower())
            else:
                split = self._rules.pre_tokenizer.pre_tokenize_str(self._rules.normalizer.normalize_str(part))
                words += ["\t" + word for word, _ in split]
        return words

    def _learn(self, words: list[str]) -> None:
        """Find the tokens of words seen for the first time."""
        special = {i: self.special[w[1:]] for i, w in enumerate(words) if w[0] == "\n"}
        # Words in the file's own alphabet have no control characters left.
        plain = BREAK.join(["a" if i in special else w.lstrip("\t") for i, w in enumerate(words)])
        plain = plain.translate(CONTROLS).split(BREAK)
        tokens, owner, gaps = self.propose(plain)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        fails = inside[~self.apart(tokens[inside], tokens[inside + 1])]
        failed = np.union1d(owner[fails], gaps)
        long = [i for i in failed.tolist() if len(plain[i]) > LONG_WORD]
        short = np.setdiff1d(failed, long)
        parts = [(tokens, owner), self.merged([plain[i] for i in short.tolist()])]
        parts[1] = parts[1][0], short[parts[1][1]]
        for i in long:
            exact = self.merged_long(plain[i])
            parts.append((np.array(exact), np.full(len(exact), i)))
        keep = ~np.isin(owner, np.concatenate([failed, list(special)]).astype(np.int64))
        parts[0] = tokens[keep], owner[keep]
        parts.append((np.array(list(special.values()), np.int64), np.array(list(special), np.int64)))
        tokens, owner = map(np.concatenate, zip(*parts))
        self.flat = np.concatenate([self.flat, tokens[np.argsort(owner, kind="stable")].astype(np.int32)])
        ends = self.starts[-1] + np.cumsum(np.bincount(owner, minlength=len(words)))
        self.starts = np.concatenate([self.starts, ends])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text starts (and the last ends)."""
        if len(self.numbers) > KNOWN_WORDS or len(self.chunks) > KNOWN_WORDS:
            self._forget()
        split = [self._split(t) if t else [] for t in texts]
        known = len(self.numbers)
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int64)
        if len(self.numbers) > known:
            self._learn(list(self.numbers)[known:])
        starts, sizes = self.starts[numbers], np.diff(self.starts)[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.flat[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.cumsum([0] + [len(w) for w in split])]


@lru_cache(maxsize=1)
def loaded_codec(path: str) -> WordCodec:
    """The codec of a worker process, which keeps the words it knows from task to task."""
    return WordCodec(path)


@lru_cache(maxsize=1)
def token_strings(path: str) -> pa.Array:
    """The text of every token by its id, special tokens included."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    named = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    strings = [""] * (max(named.values()) + 1)
    for token, number in named.items():
        strings[number] = token
    return pa.array(strings)


def decode_lists(ids: pa.ListArray, path: str) -> pa.Array:
    """Per list of ids the tokens' texts with a space between any two."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, token_strings(path).take(ids.values)), " ")


# Bytes that are no printable characters have characters of their own in the vocabulary.
CONTROLS = {b: 256 + i for i, b in enumerate([*range(33), 127]) if chr(b) != BREAK}


def encode_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every text.

    Reads ``doc_id`` and ``text``; a NULL or text without words has no ids. Strings of
    special tokens in a text become those tokens. Repeated rows and rows without an id
    are encoded like all others; an empty table gives an empty result. ``path`` names
    the vocabulary file (default: the one for words in TOKENIZER_DIR).
    """
    path = path or os.path.join(tokenizer_folder(), VOCABULARY)
    small_batches(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = loaded_codec(path)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                ids, starts = codec.encode(part.column(1).to_pylist())
                listed = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), listed], ["doc_id", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids array<int>")


def decode_ids(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``decoded`` text of every row."""
    path = path or os.path.join(tokenizer_folder(), VOCABULARY)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, decode_lists(batch.column(1), path)], ["doc_id", "ids", "decoded"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, ids array<int>, decoded string")


def token_digests(spark, folder: str) -> DataFrame:
    """All documents of a table folder, encoded and decoded again: the number of tokens
    and digests of the ids and of the decoded text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return decode_ids(encode_texts(docs)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
