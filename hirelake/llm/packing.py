"""Packing of token sequences into training sequences of fixed capacity.

What has to be decided depends only on how many pieces there are of each
length, and lengths are at most the capacity.  So Spark counts the pieces by
length, the plan is made from those counts alone, and every piece then looks
its place up from its length and its number among the pieces of that length.

The plan fills sequences exactly where it can: for each length, longest
first, the space left is looked up among the lengths at hand, the sums of two
and the sums of three.  What no such combination completes is packed by best
fit.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirelake.llm.bpe_automaton import byte_alphabet
from hirelake.llm.corpus import read_corpus
from hirelake.llm.kept import Kept
from hirelake.session import ensure_checkpoint_dir

CAPACITY = 4096
END_OF_DOCUMENT = 1


class LengthIndex:
    """How many pieces of each length are left, with a hash index of the sums of two lengths."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.counts[length] = n
        lengths = np.flatnonzero(self.counts)
        self.pair_sums = {int(a + b): int(a) for a in lengths for b in lengths[lengths <= min(a, capacity - a)]}

    def _spare(self, combination: tuple[int, ...]) -> bool:
        return all(self.counts[length] >= n for length, n in Counter(combination).items())

    def pair(self, total: int, beside: tuple[int, ...]) -> tuple[int, ...] | None:
        """Two lengths left that sum to `total` when `beside` is taken too."""
        known = self.pair_sums.get(total)
        if known is None:
            return None
        if self._spare((known, total - known, *beside)):
            return known, total - known
        left = self.counts[1:total] > 0
        for a in np.flatnonzero(left & left[::-1])[::-1] + 1:
            if 2 * a >= total and self._spare((int(a), total - int(a), *beside)):
                self.pair_sums[total] = int(a)
                return int(a), total - int(a)
        if len(beside) == 1:
            del self.pair_sums[total]  # counts only fall, so this sum cannot come back
        return None

    def complement(self, length: int) -> tuple[int, ...] | None:
        """The lengths that, with `length`, fill a sequence exactly."""
        gap = len(self.counts) - 1 - length
        if gap == 0:
            return ()
        if self._spare((length, gap)):
            return (gap,)
        if found := self.pair(gap, (length,)):
            return found
        for third in np.flatnonzero(self.counts[: gap - 1])[::-1]:
            if gap - int(third) in self.pair_sums and self._spare((length, int(third))):
                if found := self.pair(gap - int(third), (int(third), length)):
                    return (int(third), *found)
        return None


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Fillings (lengths in order) and how many sequences get each, for pieces counted by length."""
    index = LengthIndex(counts, capacity)
    left, plan = index.counts, []
    for length in range(capacity, 0, -1):
        while left[length]:
            others = index.complement(length)
            if others is None:
                break
            filling = (length, *others)
            times = min(int(left[part]) // n for part, n in Counter(filling).items())
            for part in filling:
                left[part] -= times
            plan.append((filling, times))
    return plan + _best_fit(left, capacity)


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first, moving all sequences with the same filling at once."""
    opened: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity + 1)]  # by space left
    open_spaces = np.zeros(capacity + 1, bool)
    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            fitting = np.flatnonzero(open_spaces[length:])
            if len(fitting):
                space = int(fitting[0]) + length
                filling, times = opened[space].pop()
                open_spaces[space] = bool(opened[space])
                if times > n:
                    opened[space].append((filling, times - n))
                    open_spaces[space] = True
                moved = [(filling + (length,), min(times, n))]
                n -= moved[0][1]
            else:
                each = capacity // length
                moved = [((length,) * each, n // each), ((length,) * (n % each), 1)]
                n = 0
            for filling, times in moved:
                if filling and times:
                    opened[capacity - sum(filling)].append((filling, times))
                    open_spaces[capacity - sum(filling)] = True
    return [entry for entries in opened for entry in entries]


class Places:
    """Where each piece goes, by its length and its number among the pieces of that length."""

    NUMBER_BITS = 48

    def __init__(self, plan: list[tuple[tuple[int, ...], int]]):
        rows, taken, sequences = [], Counter(), 0
        for filling, times in plan:
            offset = 0
            for length in filling:
                rows.append(((length << self.NUMBER_BITS) + taken[length], sequences, offset))
                taken[length] += times
                offset += length
            sequences += times
        self.first, self.sequence, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 3).T.copy()

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = (lengths.astype(np.int64) << self.NUMBER_BITS) + numbers
        row = np.searchsorted(self.first, keys, "right") - 1
        return self.sequence[row] + keys - self.first[row], self.offset[row]


def pack(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """All rows of `pieces` plus sequence_id and offset, packed into sequences of at most `capacity`.

    Lengths must lie between 1 and the capacity; a row with another or a NULL
    length gets NULLs.  Existing columns of these names are replaced.  The
    pieces are checkpointed, so that the numbering holds if an executor is lost.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    own = pieces.drop("sequence_id", "offset").checkpoint()
    rows = own.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row"))
    fits = F.col(length).between(1, capacity)
    by_part = rows.where(fits).groupBy(F.col("_part").alias("_p"), F.col(length).alias("_l")).count()
    before = F.sum("count").over(Window.partitionBy("_l").orderBy("_p")) - F.col("count")
    counts = {r[0]: r[1] for r in by_part.groupBy("_l").agg(F.sum("count")).collect()}
    places = Places(plan_sequences(counts, capacity))

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        known = numbers.is_valid().to_numpy(zero_copy_only=False)
        sequence, offset = np.zeros((2, len(lengths)), np.int64)
        if known.any():
            sequence[known], offset[known] = places.find(
                lengths.filter(pa.array(known)).to_numpy(zero_copy_only=False), numbers.drop_null().to_numpy()
            )
        return pa.StructArray.from_arrays(
            [pa.array(sequence, mask=~known), pa.array(offset, mask=~known)], names=["sequence_id", "offset"]
        )

    nth = F.row_number().over(Window.partitionBy("_part", length).orderBy("_row")) - 1
    numbered = rows.withColumn("_nth", nth).join(
        by_part.select("_p", "_l", before.alias("_before")),
        (F.col("_p") == F.col("_part")) & (F.col("_l") == F.col(length)),
        "left",
    )
    placed = numbered.withColumn("_place", place(F.col(length), (F.col("_before") + F.col("_nth")).cast("bigint")))
    return placed.select(*own.columns, "_place.sequence_id", "_place.offset")


class WordTokenizer:
    """Token ids of texts, the same as the tokenizers library gives.

    Lines of Latin letters skip the library's general normalization, which
    costs more than the merging: lower case and the split into letters, digits
    and signs are all that it would do to them.  Other lines, and those that may
    hold a special token, are taken word by word, and only their words of other
    characters go through the whole library.
    """

    LATIN = re.compile("[ -~\u00a1-\u00ac\u00ae-\u024f]*")
    # The lower case of some Latin letters lies in later blocks.
    LETTERS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02af\u2c65\u2c66"
    DIGITS = "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
    PARTS = re.compile(f"[{LETTERS}]+|'(?:[stmd]|re|ve|ll)|[{DIGITS}]|[^\\s{LETTERS}{DIGITS}]+")
    # Merging a part takes much longer than looking it up, and texts have many rare words.
    PART_BYTES = 64 << 20

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.to_bytes = {byte: character for character, byte in byte_alphabet().items()}
        self.words = Kept(self._word)
        self.parts = Kept(self._part, self.PART_BYTES)

    def ids(self, text: str) -> bytes:
        return b"".join(map(self._line, text.split("\n")))

    def _is_latin(self, text: str) -> bool:
        return self.LATIN.fullmatch(text) is not None and "<|" not in text

    def _latin(self, text: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, self.PARTS.findall(text.lower())))

    def _line(self, line: str) -> bytes:
        if self._is_latin(line):
            return self._latin(line)
        return b"".join(map(self.words.__getitem__, line.split(" ")))

    def _word(self, word: str) -> bytes:
        if self._is_latin(word):
            return self._latin(word)
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _part(self, part: str) -> bytes:
        spelt = part.encode().decode("latin-1").translate(self.to_bytes)
        return array("I", [token.id for token in self.model.tokenize(spelt)]).tobytes()


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def tokenized_pieces(text: Column, definition: str, capacity: int = CAPACITY) -> Column:
    """A text column as an array of pieces (piece, start, length, ids) of at most `capacity` tokens.

    `definition` is the text of a tokenizer.json whose tokens never cross a
    space or line feed, so that words can be tokenized one by one.  `ids` are
    little-endian 32-bit numbers.  Every text, also a NULL or empty one, ends
    with the end-of-document id.
    """

    @F.arrow_udf("array<struct<piece: int, start: bigint, length: bigint, ids: binary>>")
    def cut(texts: pa.Array) -> pa.Array:
        tokenizer, end, size = _tokenizer(definition), array("I", [END_OF_DOCUMENT]).tobytes(), 4 * capacity
        rows = []
        for text in texts:
            ids = tokenizer.ids(text.as_py() or "") + end
            rows.append(
                [
                    {"piece": k, "start": at // 4, "length": len(ids[at : at + size]) // 4, "ids": ids[at : at + size]}
                    for k, at in enumerate(range(0, len(ids), size))
                ]
            )
        piece = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
        return pa.array(rows, pa.list_(piece))

    return cut(text)


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize `docs` (doc_id, text) and pack them: one row per piece with its place and a checksum of its ids.

    `tokenizer` is the path of a tokenizer.json that the driver can read; by
    default word_bpe_49k.json in the folder named by TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    pieces = docs.select("doc_id", F.explode(tokenized_pieces(F.col("text"), definition)).alias("p"))
    return pack(pieces.select("doc_id", "p.piece", "p.start", "p.length", F.crc32("p.ids").alias("ids_crc32")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 4,096 tokens."""
    return pack_documents(read_corpus(spark, folder))
