"""Alignment of two tokenizations of the same texts.

Both tokenizers spell the same bytes, so every token has a byte range.  For a
batch of texts, `merge_asof` keyed by document finds for the start of each
token the other side's token that covers it.  The union of both directions is
the set of overlapping tokens; a covering token that starts at the same byte
opens a new group, the shortest stretch that both sides tokenize for themselves.

Counting how many documents link a pair of ids needs the whole corpus.  Each
batch therefore keeps its pairs in a dictionary of its own and its documents
refer to entries of it.  Only dictionary entries are counted and looked up, not
the pairs of every document.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hirelake.llm.corpus import read_corpus
from hirelake.session import run_folder

# How text is split before the byte-level merges.
PRE_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BATCH_CHARS = 3_000_000
# What follows a token when groups are written out: another of its side, the other side, the next group.
SIGNS = (",", "|", ";")
# Spark reads a whole row group at once, and a row holds a batch of texts: a group is closed after a row or two.
ROW_GROUPS = {"parquet.block.size": 1 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}


class TokenizerPair:
    """A byte-level tokenizer (A) and a piece tokenizer (B), with the bytes of all their tokens.

    `ranks` is the content of a .tiktoken file and `model` that of a
    sentencepiece model, which itself puts a space before each text.
    """

    def __init__(self, ranks: bytes, model: bytes):
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("ranks", pat_str=PRE_SPLIT, mergeable_ranks=merges, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model)
        self.a_bytes = sorted(merges, key=merges.get)
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))
        ]
        self.spelt = [f"{i}{sign}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for sign in SIGNS]

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of a space and the text by A and by B; none if the text is empty or either spells other bytes."""
        if not text:
            return [], []
        a, b, spelt = self.a.encode_ordinary(f" {text}"), self.b.encode(text), f" {text}".encode()
        same = b"".join(map(self.a_bytes.__getitem__, a)) == spelt == b"".join(map(self.b_bytes.__getitem__, b))
        return (a, b) if same else ([], [])


@lru_cache(maxsize=1)
def _pair(ranks: bytes, model: bytes) -> TokenizerPair:
    return TokenizerPair(ranks, model)


def _tokens(ids: list[list[int]], spelt: list[bytes]) -> pd.DataFrame:
    """The tokens of all texts in order; byte positions run on from text to text."""
    token = np.fromiter(chain.from_iterable(ids), np.int64)
    width = np.fromiter(map(len, spelt), np.int64)[token]
    doc = np.repeat(np.arange(len(ids)), np.fromiter(map(len, ids), np.int64, len(ids)))
    return pd.DataFrame({"doc": doc, "start": np.cumsum(width) - width, "token": token, "at": np.arange(len(token))})


def _cover(tokens: pd.DataFrame, other: pd.DataFrame) -> None:
    """Add to `tokens` which token of `other` covers each start (`under`), and its group."""
    found = pd.merge_asof(tokens[["doc", "start"]], other[["doc", "start", "at"]], on="start", by="doc")["at"].to_numpy(np.int64)
    tokens["under"] = found
    tokens["group"] = np.cumsum(other["start"].to_numpy()[found] == tokens["start"].to_numpy()) - 1


def align(texts: Iterable[str | None], pair: TokenizerPair) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The tokens of A and of B for a batch of texts.

    Columns: doc (position of the text), start (byte), token (id), at (row),
    under (row of the other side's token that covers the start), group.
    """
    ids = [pair.encode(text) for text in texts]
    a, b = _tokens([x for x, _ in ids], pair.a_bytes), _tokens([x for _, x in ids], pair.b_bytes)
    _cover(a, b)
    _cover(b, a)
    return a, b


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Rows (a, b) of all overlapping tokens: the union of both directions."""
    down = pd.DataFrame({"a": a["at"], "b": a["under"]})
    up = pd.DataFrame({"a": b["under"], "b": b["at"]})
    return pd.concat([down, up]).drop_duplicates().sort_values(["a", "b"], ignore_index=True)


def _group_counts(tokens: pd.DataFrame, ids: int, groups: int) -> tuple[np.ndarray, ...]:
    """The different ids of each group and how often they occur in it, with the border of each group."""
    key, times = np.unique(tokens["group"].to_numpy() * ids + tokens["token"].to_numpy(), return_counts=True)
    group = key // ids
    return group, key % ids, times, np.searchsorted(group, np.arange(groups + 1))


def _spelt_groups(a: pd.DataFrame, b: pd.DataFrame, docs: int, spelt: list[str]) -> list[str]:
    """SHA-256 of each text's groups, written as `a1,a2|b1;a3|b2,b3`; '' without tokens."""
    groups = int(a["group"].iloc[-1]) + 1 if len(a) else 0
    place, word = np.empty((2, len(a) + len(b)), np.int64)
    for tokens, other, side, end in ((a, b, "left", 1), (b, a, "right", 2)):
        group = tokens["group"].to_numpy()
        at = tokens["at"].to_numpy() + np.searchsorted(other["group"], group, side)
        place[at] = tokens["doc"]
        word[at] = tokens["token"] * len(SIGNS) + np.where(np.append(group[1:], groups) != group, end, 0)
    borders, out = np.searchsorted(place, np.arange(docs + 1)), []
    for start, end in zip(borders[:-1], borders[1:]):
        written = "".join(map(spelt.__getitem__, word[start:end].tolist()))
        out.append(hashlib.sha256(written[:-1].encode()).hexdigest() if written else "")
    return out


def _linked(a: pd.DataFrame, b: pd.DataFrame, docs: int, a_ids: int, b_ids: int) -> tuple[np.ndarray, ...]:
    """Links by document: (doc, entry, times) and the dictionary of id pairs that the entries refer to."""
    groups = int(a["group"].iloc[-1]) + 1 if len(a) else 0
    group, a_token, a_times, _ = _group_counts(a, a_ids, groups)
    _, b_token, b_times, borders = _group_counts(b, b_ids, groups)
    first, partners = borders[group], np.diff(borders)[group]
    left = np.repeat(np.arange(len(group)), partners)
    right = np.arange(len(left)) + np.repeat(first - (np.cumsum(partners) - partners), partners)
    pairs, entry = np.unique(a_token[left] * b_ids + b_token[right], return_inverse=True)
    doc_of_group = a["doc"].to_numpy()[np.searchsorted(a["group"], np.arange(groups))]
    key, link = np.unique(doc_of_group[group[left]] * max(len(pairs), 1) + entry, return_inverse=True)
    times = np.bincount(link, a_times[left] * b_times[right], len(key)).astype(np.int64)
    return key // max(len(pairs), 1), key % max(len(pairs), 1), times, pairs


def _lists(values: list[np.ndarray], owner: np.ndarray, owners: int) -> list[pa.Array]:
    borders = pa.array(np.searchsorted(owner, np.arange(owners + 1)), pa.int32())
    return [pa.ListArray.from_arrays(borders, pa.array(v)) for v in values]


def _block(keys: pa.Array, texts: pa.Array, pair: TokenizerPair, number: int) -> pa.RecordBatch:
    """One row that holds a batch of texts, aligned, and its dictionary of id pairs."""
    docs, b_ids = len(texts), len(pair.b_bytes)
    a, b = align(texts.to_pylist(), pair)
    doc, entry, times, pairs = _linked(a, b, docs, len(pair.a_bytes), b_ids)
    counts = [np.bincount(x, minlength=docs) for x in (a["doc"], b["doc"], a["doc"][a["group"].diff() != 0])]
    total = np.bincount(doc, times, docs).astype(np.int64)
    fields = {"key": keys, "n_a": pa.array(counts[0]), "n_b": pa.array(counts[1]), "n_groups": pa.array(counts[2])}
    fields |= {"n_links": pa.array(total), "groups_sha256": pa.array(_spelt_groups(a, b, docs, pair.spelt), pa.string())}
    fields["entry"], fields["times"] = _lists([entry.astype(np.int32), times], doc, docs)
    held = np.bincount(entry, minlength=len(pairs))
    listed = pa.StructArray.from_arrays(
        [pa.array((pairs // b_ids).astype(np.int32)), pa.array((pairs % b_ids).astype(np.int32)), pa.array(held)],
        names=["a", "b", "docs"],
    )
    whole = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
    aligned = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.RecordBatch.from_arrays(
        [pa.array([number], pa.int64()), whole(aligned), whole(listed)], names=["block", "docs", "pairs"]
    )


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of texts with about BATCH_CHARS characters; a longer text is a run of its own."""
    start = size = 0
    for at, text in enumerate(texts):
        length = len(text.as_py() or "")
        if at > start and size + length > BATCH_CHARS:
            yield start, at
            start, size = at, 0
        size += length
    if len(texts) > start:
        yield start, len(texts)


def tokenizer_files(folder: str | None = None) -> tuple[bytes, bytes]:
    """The rank file and the piece model in `folder`, by default the one named by TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as ranks, open(f"{folder}/piece_bpe_32k.model", "rb") as model:
        return ranks.read(), model.read()


def overlapping_tokens(docs: DataFrame, files: tuple[bytes, bytes], key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per pair of overlapping tokens: the key, both positions in the text, both ids and the group.

    Texts that are NULL, empty or that a tokenizer cannot spell have no rows.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.columns
            for start, end in _slices(texts):
                a, b = align(texts.slice(start, end - start).to_pylist(), _pair(*files))
                met = overlaps(a, b)
                one, other = a.iloc[met["a"]], b.iloc[met["b"]]
                place = lambda x, side: x["at"].to_numpy() - np.searchsorted(side["doc"], x["doc"])
                opened = a["group"].to_numpy()[np.searchsorted(a["doc"], one["doc"])]
                columns = [place(one, a), place(other, b), one["token"], other["token"], one["group"].to_numpy() - opened]
                names = ["key", "a_position", "b_position", "a_token", "b_token", "token_group"]
                own = keys.slice(start, end - start).take(pa.array(one["doc"].to_numpy()))
                yield pa.RecordBatch.from_arrays([own, *[pa.array(np.asarray(c)) for c in columns]], names=names)

    kind = docs.schema[key].dataType.simpleString()
    fields = f"key {kind}, a_position bigint, b_position bigint, a_token bigint, b_token bigint, token_group bigint"
    return docs.select(key, text).mapInArrow(aligned, fields).withColumnRenamed("key", key)


def align_corpus(docs: DataFrame, files: tuple[bytes, bytes], folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: tokens, groups, links between tokens of one group, and how common the linked id pairs are.

    A pair's count is the number of documents that link it; `n_best` is the
    number of links whose count is the highest of their A id, and `count_sum`
    the sum of the counts over all links.  Documents without tokens have zeros
    and an empty groups_sha256.  Aligned texts are stored once in `folder`, a
    new folder that all executors reach.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            keys, texts = batch.columns
            for start, end in _slices(texts):
                yield _block(keys.slice(start, end - start), texts.slice(start, end - start), _pair(*files), number)
                number += 1

    kind = docs.schema[key].dataType.simpleString()
    aligned = "n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string, entry: array<int>, times: array<bigint>"
    fields = f"block bigint, docs array<struct<key: {kind}, {aligned}>>, pairs array<struct<a: int, b: int, docs: bigint>>"
    docs.select(key, text).mapInArrow(blocks, fields).write.options(**ROW_GROUPS).parquet(folder)
    stored = docs.sparkSession.read.parquet(folder)

    entries = stored.select("block", F.posexplode("pairs").alias("entry", "p")).select("block", "entry", "p.*")
    counts = entries.groupBy("a", "b").agg(F.sum("docs").alias("count"))
    best = F.col("count") == F.max("count").over(Window.partitionBy("a"))
    known = entries.drop("docs").join(counts.withColumn("best", best), ["a", "b"])
    answers = known.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("entry", "count", "best"))).alias("known"))

    def weigh(doc):
        """Links to best pairs and the sum of counts of one document."""
        links = F.zip_with(doc["entry"], doc["times"], lambda e, n: F.struct(F.get("known", e).alias("pair"), n.alias("n")))
        zero = F.struct(F.lit(0).cast("bigint").alias("n_best"), F.lit(0).cast("bigint").alias("count_sum"))
        return F.aggregate(
            links,
            zero,
            lambda total, link: F.struct(
                (total["n_best"] + F.when(link["pair"]["best"], link["n"]).otherwise(0)).alias("n_best"),
                (total["count_sum"] + link["pair"]["count"] * link["n"]).alias("count_sum"),
            ),
        )

    plain = ("key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    summed = F.transform("docs", lambda d: F.struct(*[d[c].alias(c) for c in plain], weigh(d).alias("sums")))
    rows = stored.drop("pairs").join(answers, "block", "left").select(F.explode(summed).alias("d"))
    return rows.select("d.*").select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "sums.n_best", "sums.count_sum", "groups_sha256"
    )


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document aligned between the byte-level and the piece tokenizer of a folder of tokenizers."""
    return align_corpus(read_corpus(spark, folder), tokenizer_files(tokenizers), f"{run_folder(spark, 'alignment')}/texts")
