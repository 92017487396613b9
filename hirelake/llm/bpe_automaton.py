"""Byte-pair encoding as a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that byte-pair merging can
produce.  It starts as one state that every byte leads back to.  Each merge
`left right -> both`, in order of priority, applies one gadget: the state
behind `left` is replaced by a copy without the arc for `right`, and wherever
`left` can be read, `both` can be read too and leads where `right` led.

A copy differs from its original by one missing arc, so the automaton stores
only those cuts.  Arcs that texts use are worked out once from the cuts and
then kept in a transition table.  A word is encoded by following arcs, the
longest token first.  Every prefix of a word has one accepted reading, so each
position is left at most once for good if no arc leads on from it.  Decoding
emits the bytes that label the arcs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.corpus import read_corpus
from hirelake.llm.kept import MOST_BYTES, Kept

# White space as the tokenizer's own pattern engine defines it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRE_SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

# A white-space run with the word that follows it.  No piece of the pre-split crosses the start of such a chunk.
CHUNK = re.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

NEVER = 1 << 62
SLOTS = 1_048_573  # a prime, which spreads the arcs
TOKEN = 256


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class BpeAutomaton:
    """Encoder and decoder for one byte-level vocabulary with its merges.

    `special` tokens are matched in the text before it is split into words.
    """

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        alphabet = byte_alphabet()
        self.labels = {i: bytes(alphabet[c] for c in token) for token, i in vocab.items() if token not in special}
        self.labels |= {i: token.encode() for token, i in special.items()}
        self.special = special
        self.born = {vocab[c]: -1 for c in alphabet if c in vocab}  # token -> the merge that made it
        self.parts: dict[int, tuple[int, int]] = {}
        self.cuts: dict[tuple[int, int], int] = {}
        for time, (left, right) in enumerate(merges):
            self._apply_merge(time, vocab[left], vocab[right], vocab[left + right])
        digest = hashlib.sha256(json.dumps([merges, sorted(vocab.items()), sorted(special.items())]).encode())
        self.longest = max(len(self.labels[i]) for i in self.born)
        self.identity = digest.hexdigest()

    @classmethod
    def from_json(cls, definition: str) -> BpeAutomaton:
        """Compile a byte-level BPE tokenizer definition (the text of a tokenizer.json file)."""
        parsed = json.loads(definition)
        model = parsed["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        return cls(model["vocab"], merges, {t["content"]: t["id"] for t in parsed["added_tokens"]})

    def _apply_merge(self, time: int, left: int, right: int, both: int) -> None:
        if both in self.born:
            raise ValueError(f"two merges make token {both}")
        if self.follows(left, right):
            self.born[both] = time
            self.parts[both] = (left, right)
            self.cuts[left, right] = time

    def follows(self, before: int, token: int) -> bool:
        """Whether the state behind `before` has an arc for `token`.

        The state descends from the state behind the right part of `before`,
        and the arc from the arc of the left part of `token`; the newer of the
        two is traced back until a cut is met or only bytes are left.
        """
        born, time = self.born, NEVER
        while True:
            if self.cuts.get((before, token), NEVER) < time:
                return False
            if born[token] >= born[before]:
                if born[token] < 0:
                    return True
                time = min(time, born[token] + 1)
                token = self.parts[token][0]
            else:
                time = min(time, born[before])
                before = self.parts[before][1]

    @cached_property
    def spellings(self) -> dict[int, dict]:
        """A tree of the tokens' bytes; the node at the end of a token holds its id under TOKEN."""
        root: dict[int, dict] = {}
        for token in self.born:
            node = root
            for byte in self.labels[token]:
                node = node.setdefault(byte, {})
            node[TOKEN] = token
        return root

    @cached_property
    def transitions(self) -> array:
        """The transition table: in each slot the arc met last and, in the lowest bit, whether it exists.

        An arc is numbered by the token before it and its own, 31 bits each.
        """
        return array("q", [-1]) * SLOTS

    def _enter(self, arc: int) -> int:
        """Work out whether an arc exists and note it in the transition table."""
        self.transitions[arc % SLOTS] = entry = arc << 1 | self.follows(arc >> 31, arc & 0x7FFFFFFF)
        return entry

    @cached_property
    def chunks(self) -> Kept:
        """The packed ids of chunks met so far."""
        return Kept(self._packed, 4 * MOST_BYTES)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("spellings", "transitions", "chunks")}

    def encode_word(self, word: bytes) -> list[int]:
        """The only accepted token sequence that spells the word.

        Tokens are tried longest first.  As a prefix has one accepted reading,
        a position from which no reading goes on need not be tried again.
        """
        spellings, transitions = self.spellings, self.transitions
        ids: list[int] = []
        starts: list[int] = []
        arcs: dict[int, list[tuple[int, int]]] = {}
        at, size = 0, len(word)
        while at < size:
            if at not in arcs:
                node, end, readable = spellings, at, []
                for byte in word[at : at + self.longest]:
                    if byte not in node:
                        break
                    node = node[byte]
                    end += 1
                    if TOKEN in node:
                        readable.append((end, node[TOKEN]))
                arcs[at] = readable
            else:
                readable = arcs[at]
            while readable:
                end, token = readable.pop()
                if arcs.get(end) == []:
                    continue
                if ids:
                    arc = ids[-1] << 31 | token
                    entry = transitions[arc % SLOTS]
                    if not (entry if entry >> 1 == arc else self._enter(arc)) & 1:
                        continue
                ids.append(token)
                starts.append(at)
                at = end
                break
            else:
                ids.pop()
                at = starts.pop()
        return ids

    def _packed(self, chunk: str) -> bytes:
        ids = array("i")
        for word in PRE_SPLIT.findall(chunk):
            ids.extend(self.encode_word(word.encode("utf-8", "replace")))
        return ids.tobytes()

    @cached_property
    def _special_pattern(self) -> re.Pattern | None:
        longest_first = sorted(self.special, key=len, reverse=True)
        return re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.special else None

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        parts = self._special_pattern.split(text) if self._special_pattern else [text]
        known, packed = self.chunks, []
        for position, part in enumerate(parts):
            if position % 2:
                packed.append(array("i", [self.special[part]]).tobytes())
            else:
                packed.extend(map(known.__getitem__, CHUNK.findall(part)))
        return np.frombuffer(b"".join(packed), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text spelt by the ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


_RESIDENT: dict[str, BpeAutomaton] = {}


def _resident(automaton: BpeAutomaton) -> BpeAutomaton:
    """This process's copy of the automaton, whose tables outlive a single task."""
    return _RESIDENT.setdefault(automaton.identity, automaton)


def _encoded(texts: pa.Array, automaton: BpeAutomaton) -> pa.ListArray:
    ids = [automaton.encode(t.as_py() or "") for t in texts]
    borders = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    values = np.concatenate([np.empty(0, np.int32), *ids])
    return pa.ListArray.from_arrays(pa.array(borders), pa.array(values, pa.int32()))


def _decoded(batch: pa.ListArray, automaton: BpeAutomaton) -> pa.Array:
    borders = batch.offsets.to_numpy()
    values = batch.values.to_numpy(zero_copy_only=False)
    return pa.array([automaton.decode(values[a:b].tolist()) for a, b in zip(borders[:-1], borders[1:])], pa.string())


def encode(text: Column, automaton: BpeAutomaton) -> Column:
    """Token ids (array<int>) of a text column; NULL and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return _encoded(texts, _resident(automaton))

    return encode_texts(text)


def decode(ids: Column, automaton: BpeAutomaton) -> Column:
    """The text of a column of token ids; NULL ids give an empty text."""

    @F.arrow_udf("string")
    def decode_ids(batch: pa.Array) -> pa.Array:
        return _decoded(batch, _resident(automaton))

    return decode_ids(F.coalesce(ids, F.array().cast("array<int>")))


def round_trip(text: Column, automaton: BpeAutomaton) -> Column:
    """A struct of the token ids of a text column (`ids`) and the text decoded from them (`decoded`).

    The same as `encode` and then `decode`, but in one worker process instead
    of two with tables of their own.
    """

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        own = _resident(automaton)
        ids = _encoded(texts, own)
        return pa.StructArray.from_arrays([ids, _decoded(ids, own)], names=["ids", "decoded"])

    return encode_and_decode(text)


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: the number of ids and digests of both results.

    `tokenizer` is the path of a byte-level tokenizer.json that the driver can
    read; by default byte_bpe_50k.json in the folder named by TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as definition:
        automaton = BpeAutomaton.from_json(definition.read())
    tokens = read_corpus(spark, folder).select("doc_id", round_trip(F.col("text"), automaton).alias("t")).select("doc_id", "t.*")
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
