"""Small helpers the text operators share: words, word hashes and Arrow rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.session import work_dir


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of a text: its runs of characters other than the six ASCII
    white-space characters, in UTF-8. ``bytes.split`` cuts at exactly those;
    ``lower`` lower-cases A to Z alone."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()


class WordHashes(dict):
    """64-bit hashes of words as bytes, remembered up to a fixed number of words."""

    LIMIT = 200_000

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_digest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.uint64)


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def map_batches(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict]], schema: str,
                rows: int = 1000) -> DataFrame:
    """Rows made from Arrow batches of at most ``rows`` rows. ``make`` runs once
    a task and returns the function from a batch to its output columns, in the
    order of ``schema``."""
    target = to_arrow(df.sparkSession, schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield record_batch(each(batch.slice(start, rows)), target)
    return df.mapInArrow(run, schema)


def record_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """A batch with these columns, in the schema's order and types."""
    arrays = [c if isinstance(c, pa.Array) and c.type == f.type else pa.array(c, f.type)
              for f in schema for c in [columns[f.name]]]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def to_arrow(spark: SparkSession, schema: str) -> pa.Schema:
    """The Arrow schema of a DDL schema made of flat types and arrays."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    return to_arrow_schema(StructType.fromDDL(schema))


def groups_of(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, list]]:
    """Groups of rows with equal keys from batches sorted by the keys, each as
    lists by column. Only one group is held at a time."""
    held: dict[str, list] | None = None
    last = None
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        columns = {name: batch.column(i).to_pylist() for i, name in enumerate(batch.schema.names)}
        key = list(zip(*(columns[k] for k in keys), strict=True))
        start = 0
        while start < n:
            stop = start + 1
            while stop < n and key[stop] == key[start]:
                stop += 1
            part = {c: v[start:stop] for c, v in columns.items()}
            if held is not None and key[start] == last:
                for c, v in part.items():
                    held[c].extend(v)
            else:
                if held is not None:
                    yield held
                held, last = part, key[start]
            start = stop
    if held is not None:
        yield held


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps read the
    files, so a lost executor costs no recomputation."""
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Jobs that run within it hand Python at most ``rows`` rows at once. Both
    Spark and Python hold a whole batch, which is much for long texts."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def split_by_ids(rows: DataFrame, id_col: str, ids: DataFrame, bits: int = 1 << 26) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose id may be among ``ids`` (one column), and those whose id
    surely is not, so that only the first need a join.

    Ids are hashed into a bitmap of ``bits`` bits, which is what every
    executor gets: 8 MB at most, however many ids there are."""
    def place(name: str):
        return F.pmod(F.xxhash64(name), F.lit(bits)) + 1
    marks = ids.select(place(ids.columns[0]).alias("__p")).groupBy(
        F.bitmap_bucket_number("__p").alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("__p")).alias("__marks"))
    bit = F.bitmap_bit_position(place(id_col))
    byte = F.conv(F.hex(F.substring("__marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.expr("shiftright(__byte, __bit) & 1") == 1, F.lit(False))
    found = rows.withColumn("__bucket", F.bitmap_bucket_number(place(id_col))).join(
        F.broadcast(marks), "__bucket", "left").withColumn("__byte", byte).withColumn("__bit", (bit % 8).cast("int"))
    return found.where(marked).select(rows.columns), found.where(~marked).select(rows.columns)
