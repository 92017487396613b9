"""Near-duplicate documents by weighted MinHash over five-word shingles.

A document is the bag of its shingles, each as often as it occurs.  Its
signature comes from one Poisson process per shingle over time and weight:
the weights [0, 1), [1, 2), [2, 4), [4, 8), ... are blocks with processes of
their own, and a point counts if its weight lies below the shingle's
multiplicity.  Every point also draws a component of the signature, which
keeps its earliest point.  Two documents agree in a component with the
probability of their weighted Jaccard similarity.

Documents that agree in a whole band of components are candidates, and the
exact overlap of their bags decides.  Equal texts are one node throughout.
Groups need only be connected, not compared pair by pair.  First every text of a
bucket is compared with its hub alone, the text that has the most company in all
its buckets: of many edited copies that is the one nearest to the original.

Texts that share a bucket but are not connected by then are compared by their
rarest shingles.  Similar texts have so much in common that they share one of
these, while a passage that many texts quote is not among them unless it makes up
most of the text.  Most pairs below the least similarity are never formed: a text
has 1,024 bits that say whether an even or odd number of its shingles fall there.
Each shingle that only one of two texts has changes one bit, so texts in which
more bits differ than shingles may differ cannot be similar enough.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from hirelake.llm.corpus import read_corpus
from hirelake.llm.kept import Kept
from hirelake.llm.prefilter import possible_matches
from hirelake.operators.components import propagate_min_labels
from hirelake.session import ensure_checkpoint_dir

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5
PARITY_BITS = 1024
FREQUENCY_BUCKETS = 1 << 16

GOLDEN, MIX1, MIX2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * MIX1
    x = (x ^ (x >> np.uint64(27))) * MIX2
    return x ^ (x >> np.uint64(31))


_WORD_HASHES = Kept(lambda word: xxhash.xxh64_intdigest(word.encode("utf-8", "replace")))


def shingle_bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and multiplicities of a text's shingles; fewer than five words are one shingle."""
    words = (text or "").split()
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = np.fromiter(map(_WORD_HASHES.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = (runs ^ (runs >> np.uint64(29))) * GOLDEN + hashes[i : i + len(runs)]
    return np.unique(runs, return_counts=True)


def signature(bag: tuple[np.ndarray, np.ndarray], components: int = BANDS * ROWS) -> np.ndarray:
    """For each component, the number of the earliest point of the bag's Poisson processes."""
    shingles, weights = bag
    start = 1
    seeds, rates, starts, limits = [shingles], [np.ones(len(shingles))], [np.zeros(len(shingles))], [weights]
    while (deeper := weights > start).any():
        seeds.append(_mix(shingles[deeper] ^ np.uint64(start)))
        rates.append(np.full(int(deeper.sum()), float(start)))
        starts.append(np.full(int(deeper.sum()), float(start)))
        limits.append(weights[deeper])
        start *= 2
    seed, rate, low, limit = (np.concatenate(x) for x in (seeds, rates, starts, limits))
    horizon = (math.log(components) + 2.5) / float(weights.sum())
    while True:
        times, points = [], []
        state, now, r, a, w = seed, np.zeros(len(seed)), rate, low, limit
        while len(state):
            # As many points at once as most processes have up to the horizon.
            expected = horizon * components * float(r.mean())
            steps = np.arange(1, int(expected + 3 * math.sqrt(expected)) + 2, dtype=np.uint64)
            draws = _mix(state[:, None] + steps * GOLDEN)
            gaps = -np.log(((draws >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / (r * components)[:, None]
            gaps[:, 0] += now
            reached = np.cumsum(gaps, axis=1)
            process, step = np.nonzero(reached <= horizon)
            point = _mix(draws[process, step] ^ GOLDEN)
            place = a[process] + (point & np.uint64(0xFFFFFFFF)).astype(np.float64) * 2.0**-32 * r[process]
            counts = place < w[process]
            times.append(reached[process, step][counts])
            points.append(point[counts])
            going = reached[:, -1] <= horizon
            state, now, r, a, w = state[going] + steps[-1:] * GOLDEN, reached[going, -1], r[going], a[going], w[going]
        time, point = np.concatenate(times), np.concatenate(points)
        latest_first = np.argsort(-time, kind="stable")
        component = ((point >> np.uint64(32)) % np.uint64(components)).astype(np.int64)
        chosen, found = np.zeros(components, np.uint64), np.zeros(components, bool)
        chosen[component[latest_first]] = point[latest_first]
        found[component] = True
        if found.all():
            return chosen
        horizon *= 2


def occurrences(bag: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A hash for every occurrence of a shingle: two bags share as many of them as their overlap."""
    shingles, weights = bag
    first = np.repeat(np.cumsum(weights) - weights, weights)
    nth = np.arange(len(first)) - first
    return _mix(np.repeat(shingles, weights) + nth.astype(np.uint64) * GOLDEN)


def sketch(text: str | None) -> dict[str, list[int] | int]:
    """One key per band of the signature, the parity bits and the number of shingles; no keys for a text without words."""
    bag = shingle_bag(text)
    if not len(bag[0]):
        return {"bands": [], "parities": [], "size": 0}
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in signature(bag).reshape(BANDS, ROWS).T:
        keys = _mix(keys * GOLDEN + row)
    places = (occurrences(bag) % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = np.packbits(np.bincount(places, minlength=PARITY_BITS) & 1)
    return {"bands": keys.view(np.int64).tolist(), "parities": odd.view(np.int64).tolist(), "size": len(places)}


SKETCH = StructType().add("bands", ArrayType(LongType())).add("parities", ArrayType(LongType())).add("size", LongType())


@F.arrow_udf(SKETCH)
def _sketch(texts: pa.Array) -> pa.Array:
    numbers = pa.list_(pa.int64())
    fields = pa.struct([("bands", numbers), ("parities", numbers), ("size", pa.int64())])
    return pa.array([sketch(t.as_py()) for t in texts], fields)


def _may_be_similar() -> Column:
    """False only for pairs below the least similarity, which have too many differing shingles."""
    changed = [F.bit_count(F.col("parities_a")[i].bitwiseXOR(F.col("parities")[i])) for i in range(PARITY_BITS // 64)]
    most = (F.col("size_a") + F.col("size")) * ((1 - SIMILARITY) / (1 + SIMILARITY))
    return reduce(add, changed) <= most + 1e-6


@F.arrow_udf(ArrayType(LongType()))
def _occurrences(texts: pa.Array) -> pa.Array:
    return pa.array([occurrences(shingle_bag(t.as_py())).view(np.int64) for t in texts], pa.list_(pa.int64()))


def _similarity(one: str, other: str) -> Column:
    """Weighted Jaccard similarity of two bags, given as hashed occurrences."""
    common = F.size(F.array_intersect(one, other))
    return common / (F.size(one) + F.size(other) - common)


def _hub_pairs(buckets: DataFrame) -> DataFrame:
    """Every text of a bucket beside the bucket's hub: never more pairs than rows of `buckets`."""
    company = buckets.groupBy("node").agg(F.sum("n").alias("company"))
    hubs = buckets.join(company, "node").groupBy("bucket").agg(F.max(F.struct("company", "node")).alias("most"))
    met = buckets.join(hubs.select("bucket", F.col("most.node").alias("hub")), "bucket").where("node != hub")
    return met.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()


def _links(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """Both nodes of every pair (a, b) that is similar, with a hub in common."""
    one, other = (bags.select(F.col("node").alias(n), F.col("bag").alias(f"bag_{n}")) for n in ("a", "b"))
    similar = pairs.join(one, "a").join(other, "b").where(_similarity("bag_a", "bag_b") >= SIMILARITY)
    return similar.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("hub")).distinct()


def _frequencies(bags: DataFrame) -> np.ndarray:
    """How many occurrences fall in each of FREQUENCY_BUCKETS; it only sets the order of shingles, and any order finds the same pairs."""
    bucket = F.col("shingle").bitwiseAND(FREQUENCY_BUCKETS - 1)
    counts = np.zeros(FREQUENCY_BUCKETS, np.int64)
    for at, n in bags.select(F.explode("bag").alias("shingle")).groupBy(bucket).count().collect():
        counts[at] = n
    return counts


def rarest(bag: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """The occurrences, rarest first, of which a similar bag must have at least one."""
    order = np.lexsort((bag, frequencies[bag & (FREQUENCY_BUCKETS - 1)]))
    return bag[order[: len(bag) - math.ceil(SIMILARITY * len(bag) - 1e-6) + 1]]


def _rare_pairs(nodes: DataFrame, bags: DataFrame) -> DataFrame:
    """Pairs of `nodes` (node, part, parities, size) in different parts that may be similar.

    The first shingle that two bags have in common, in the order of rarest(), has all
    others behind it in both.  So it comes early in both, or they share too few.  Of
    the part that has the most texts with a shingle, no two are put side by side.
    """
    own = bags.join(nodes.select("node"), "node", "left_semi").checkpoint()
    frequencies = _frequencies(own)

    @F.arrow_udf(ArrayType(LongType()))
    def rare(column: pa.Array) -> pa.Array:
        return pa.array([rarest(bag.values.to_numpy(), frequencies) for bag in column], pa.list_(pa.int64()))

    placed = own.select("node", F.posexplode(rare("bag")).alias("before", "shingle")).join(nodes.select("node", "part"), "node")
    by_part = placed.groupBy("shingle", "part").agg(F.count("*").alias("n"))
    shared = by_part.groupBy("shingle").agg(F.max(F.struct("n", "part")).alias("most"), F.count("*").alias("parts"))
    mixed = shared.where("parts > 1").select("shingle", F.col("most.part").alias("main"))
    rows = placed.join(mixed, "shingle").join(nodes.drop("part"), "node").checkpoint()
    first = rows.where("part != main").select("shingle", *[F.col(c).alias(f"{c}_a") for c in rows.columns if c not in ("shingle", "main")])
    common = (F.col("size_a") + F.col("size")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
    early = (F.col("size_a") - F.col("before_a") >= common) & (F.col("size") - F.col("before") >= common)
    once = (F.col("part") == F.col("main")) | (F.col("node_a") < F.col("node"))
    same = first["shingle"] == rows["shingle"]
    met = first.join(rows, same & (F.col("part_a") != F.col("part")) & once & early & _may_be_similar())
    return met.select(F.col("node_a").alias("a"), F.col("node").alias("b")).distinct()


def _connected(buckets: DataFrame, sketches: DataFrame, bags: DataFrame) -> DataFrame | None:
    """Nodes with at least one near-duplicate and the smallest node of their group; None if there are none.

    `buckets` has bucket, node and n (the bucket's number of nodes), `sketches`
    the parities and size of every node, and `bags` its hashed occurrences.
    """
    first = sketches.select(*[F.col(c).alias(n) for c, n in (("node", "a"), ("parities", "parities_a"), ("size", "size_a"))])
    sketched = _hub_pairs(buckets).join(first, "a").join(sketches.withColumnRenamed("node", "b"), "b")
    found = _links(sketched.where(_may_be_similar()).select("a", "b"), bags).checkpoint()
    labels = None if found.isEmpty() else propagate_min_labels(found, "node", "hub")
    parts = buckets.select("bucket", "node", F.col("node").alias("part"))
    if labels is not None:
        parts = buckets.join(labels, "node", "left").select("bucket", "node", F.coalesce("label", "node").alias("part"))
    apart = parts.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    left = parts.join(apart, "bucket", "left_semi").select("node", "part").distinct().join(sketches, "node").checkpoint()
    if left.isEmpty():
        return labels
    more = _links(_rare_pairs(left, bags), bags).checkpoint()
    if more.isEmpty():
        return labels
    # Labels stand for all links found before.
    links = more if labels is None else more.union(labels.select("node", "label"))
    return propagate_min_labels(links, "node", "hub")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: its key and `group_id`, the smallest key of its group.

    Texts belong together if they are equal or linked by a chain of texts with
    a similarity of 0.8 or more.  A NULL text counts as empty; texts without
    words only match equal ones.  A NULL key is never a group's smallest unless
    the group has no other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.unhex(F.md5(whole.cast("binary"))).alias("node"), F.col(key), whole.alias("text"))
    sketches = texts.select("node", key, _sketch("text").alias("s")).select("node", key, "s.*").checkpoint()
    banded = sketches.select("node", F.explode("bands").alias("bucket")).distinct()
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    buckets = banded.join(shared, "bucket").checkpoint()
    involved = buckets.select("node").distinct().checkpoint()
    parities = sketches.select("node", "parities", "size").join(involved, "node", "left_semi").dropDuplicates(["node"])
    few = possible_matches(texts.select("node", "text"), involved, "node")
    candidates = few.join(involved, "node").dropDuplicates(["node"])
    bags = candidates.select("node", _occurrences("text").alias("bag")).checkpoint()
    labels = _connected(buckets, parities.checkpoint(), bags)
    grouped = sketches.select(key, "node")
    if labels is None:
        grouped = grouped.withColumn("label", F.col("node"))
    else:
        grouped = grouped.join(labels, "node", "left").select(key, F.coalesce("label", "node").alias("label"))
    smallest = grouped.groupBy("label").agg(F.min(key).alias("group_id"))
    return grouped.join(smallest, "label").select(key, "group_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_corpus(spark, folder))
