"""The documents table and bounded training samples of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.sources.tables import table_path


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def fold_of(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo the number of folds.

    A NULL id falls in fold 0.
    """
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds, F.lit(0))


def class_sample(
    rows: DataFrame, label: str, key: str, text: str, per_class: int, max_chars: int = 50_000
) -> list[tuple[object, str]]:
    """About `per_class` (label, text) rows of every class, for training on the driver.

    Rows are chosen by a hash of their key, so the choice is repeatable.  Texts
    over `max_chars` characters and rows without a label or text are not
    chosen.  What reaches the driver is bounded by classes * per_class * max_chars,
    whatever the size of the table; the rows come back in a fixed order.
    """
    usable = rows.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    chosen = _drawn(usable, label, key, per_class).where(F.length(text) <= max_chars)
    return _in_fixed_order(chosen.select(label, text))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int = 50_000
) -> list[tuple[object, str]]:
    """As class_sample, for texts in `docs` and labels in a table of their own, joined by doc_id.

    The documents are drawn from the labels alone.  So their number is bounded
    before any text is read, and their ids are broadcast: no text is shuffled.
    """
    drawn = _drawn(labels.where(F.col(label).isNotNull()), label, "doc_id", per_class).select("doc_id", label)
    chosen = docs.where(F.length("text") <= max_chars).join(F.broadcast(drawn), "doc_id")
    return _in_fixed_order(chosen.select(label, "text"))


def _drawn(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About `per_class` rows of every class, by a hash of their key."""
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    scale = 1 << 30
    share = F.create_map(*[F.lit(x) for c, n in counts.items() for x in (c, int(min(1.0, per_class / n) * scale))])
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(scale)) < share[F.col(label)])


def _in_fixed_order(chosen: DataFrame) -> list[tuple[object, str]]:
    return sorted(((r[0], r[1]) for r in chosen.collect()), key=lambda r: (str(r[0]), r[1]))
