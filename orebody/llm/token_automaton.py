"""Byte-level BPE through an automaton over tokens.

The merges are compiled, in order, into a deterministic automaton that reads
exactly the token sequences BPE produces. It starts with one state that reads
every byte. A merge of ``u`` and ``v`` adds one gadget: after ``u`` a state
follows that no longer reads ``v``, and wherever ``u`` could be read, the
merged token can be read too, into the state that followed ``v``. Every text has exactly
one path through the automaton, so a word is encoded by one walk over its
bytes, in time that grows with its length, and decoded by joining the labels
of the arcs.

Copied states share the arcs of their originals, so the 50,000 gadgets of a
usual vocabulary take some tens of megabytes and about a second to build, once per Python
worker.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How byte-level vocabularies split text into words before merging.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-ʯ", "0-9²³¹¼-¾", "\\t-\\r \\x85\\xa0"
#: The same for texts without characters above U+02AF, in half the time.
LATIN_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
NOT_LATIN = re.compile("[^\0-ʯ]")
#: Characters outside these ranges may be newer than the public tokenizer's Unicode tables, so it splits such texts itself.
NEW_LETTERS = regex.compile(r"[^\x00-՗ऀ-௿฀-ⁿ℀-ꞿ가-힣豈-￿\U0001f000-\U0001faff]")
FOREVER = 1 << 60
#: Words and arcs that a Python worker remembers, some 150 MB.
REMEMBERED = 1 << 19


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file, as character -> byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAutomaton:
    """The deterministic automaton of a list of merges ``(left id, right id, merged id)``, most urgent first."""

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]]):
        self.labels = labels
        made = {merged for _, _, merged in merges}
        #: Token by its bytes; -1 for bytes that only begin one.
        self.tokens = {label: token for token, label in labels.items() if len(label) == 1 and token not in made}
        #: When the state after a token stopped reading another token.
        self.cut: dict[tuple[int, int], int] = {}
        #: The state after a token, as the tokens whose cuts it has and until when it took them over.
        self.after = {token: ((token, FOREVER),) for token in self.tokens.values()}
        #: The arcs that a token's arc was copied from, and when.
        self.copied = {token: ((token, FOREVER),) for token in self.tokens.values()}
        self.arcs: dict[tuple[int, int], bool] = {}
        for step, (left, right, merged) in enumerate(merges):
            self._add_gadget(step, left, right, merged)
        for label in [*self.tokens]:
            for end in range(1, len(label)):
                self.tokens.setdefault(label[:end], -1)
        #: The longest token that a token begins with.
        self.shorter = {token: self._begins_with(label) for label, token in self.tokens.items() if token >= 0}

    def _add_gadget(self, step: int, left: int, right: int, merged: int) -> None:
        if left not in self.after or right not in self.after or not self._reads(left, right):
            return  # an earlier merge always comes between them
        self.cut[left, right] = step
        self.after[merged] = ((merged, FOREVER), (right, step), *self.after[right][1:])
        self.copied[merged] = ((merged, FOREVER), (left, step), *self.copied[left][1:])
        self.tokens[self.labels[merged]] = merged

    def _begins_with(self, label: bytes) -> int | None:
        ends = range(len(label) - 1, 0, -1)
        return next((self.tokens[label[:end]] for end in ends if self.tokens[label[:end]] >= 0), None)

    def _reads(self, before: int, token: int) -> bool:
        for source, until in self.after[before]:
            for arc, copied in self.copied[token]:
                step = self.cut.get((source, arc))
                if step is not None and step < until and step <= copied:
                    return False
        return True

    def reads(self, before: int, token: int) -> bool:
        """Whether the state after ``before`` has an arc for ``token``."""
        known = self.arcs.get((before, token))
        if known is None:
            if len(self.arcs) >= REMEMBERED:
                self.arcs.clear()
            known = self.arcs[before, token] = self._reads(before, token)
        return known

    def encode(self, word: bytes) -> tuple[int, ...]:
        """The labels of the word's one path.

        Longer labels are tried first. A place in the word that leads nowhere is
        never entered twice, as only one path reaches it.
        """
        whole = self.tokens.get(word, -1)
        if whole >= 0:
            return (whole,)
        tokens, arcs, shorter, labels = self.tokens.get, self.arcs.get, self.shorter, self.labels
        path, start, dead, length = [], 0, set(), len(word)
        while start < length:
            end, token = start + 1, None
            while end <= length and (longer := tokens(word[start:end])) is not None:
                if longer >= 0:
                    token = longer
                end += 1
            while True:
                while token is None:  # no path leads on from here
                    dead.add(start)
                    token = path.pop()
                    start -= len(labels[token])
                    token = shorter[token]
                end = start + len(labels[token])
                if end not in dead:
                    known = not path or arcs((path[-1], token))
                    if known or known is None and self.reads(path[-1], token):
                        break
                token = shorter[token]
            path.append(token)
            start = end
        return tuple(path)


class _Words(dict):
    """Ids of words as 32-bit integers end to end, computed when first asked for."""

    def __init__(self, automaton: TokenAutomaton):
        self.automaton = automaton

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = array("i", self.automaton.encode(word.encode())).tobytes()
        return ids


class Encoding:
    """A byte-level BPE vocabulary file with its automaton."""

    def __init__(self, path: str):
        from tokenizers.pre_tokenizers import ByteLevel

        with open(path, encoding="utf-8") as file:
            read = json.load(file)
        vocabulary, byte_of = read["model"]["vocab"], byte_characters()
        labels = {token: bytes(byte_of[c] for c in text) for text, token in vocabulary.items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in read["model"]["merges"])
        self.automaton = TokenAutomaton(labels, [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs])
        self.special = {token["content"]: token["id"] for token in read["added_tokens"]}
        self.labels = labels | {token: text.encode() for text, token in self.special.items()}
        marks = "|".join(regex.escape(text) for text in sorted(self.special, key=len, reverse=True))
        self.marks = regex.compile(f"({marks})") if marks else None
        self.words = _Words(self.automaton)
        self.split = ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str

    def _ids(self, text: str) -> bytes:
        if not NOT_LATIN.search(text):
            words = LATIN_WORDS.findall(text)
        elif NEW_LETTERS.search(text):
            words = [text[start:end] for _, (start, end) in self.split(text)]
        else:
            words = WORDS.findall(text)
        return b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str) -> array[int]:
        """The ids of a text; special tokens written out in it count as themselves."""
        if not self.marks or not self.marks.search(text):
            return array("i", self._ids(text))
        ids = array("i")
        for i, part in enumerate(self.marks.split(text)):
            ids.extend([self.special[part]] if i % 2 else array("i", self._ids(part)))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of these ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoding(path: str) -> Encoding:
    """The vocabulary at ``path``, compiled once per Python worker."""
    return Encoding(path)


def encode_text(text: Column, path: str) -> Column:
    """``text`` as an array of ids by the byte-level BPE vocabulary file at ``path``.

    The ids are those of the public tokenizer without added tokens. Null counts
    as empty and gives an empty array. Texts and words may have any length; every row stands
    for itself, so repeated rows get equal ids.
    """

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        encode, ids, ends = encoding(path).encode, array("i"), array("q", [0])
        for one in texts:
            ids.extend(encode(one.as_py() or ""))
            ends.append(len(ids))
        # Ids of one batch number fewer than its bytes, which Arrow keeps below 2^31.
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))

    # Spark would encode anew for every use of the ids if it took this for a cheap repeatable expression.
    return ids_of.asNondeterministic()(text)


def decode_ids(ids: Column, path: str) -> Column:
    """The text that an array of ids stands for; a null or empty array gives an empty text."""

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        decode, ids = encoding(path).decode, lists.flatten().to_numpy()
        ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
        return pa.array([decode(one.tolist()) for one in np.split(ids, ends)[:-1]], pa.string())

    return text_of(ids)
