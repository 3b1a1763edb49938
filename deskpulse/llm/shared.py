"""What the text operators share: tokenizer files, a memo for workers, shared folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from deskpulse import config

#: Entries of each memo of a Python worker, and the longest text worth remembering.
MEMO_SIZE, MEMO_CHARS = 250_000, 64


class Memo(dict):
    """A dict that computes missing values. When full it starts again, but takes over
    what is still asked for, so that frequent keys stay."""

    def __init__(self, compute, size: int = MEMO_SIZE):
        self.compute, self.size, self.old = compute, size, {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= MEMO_CHARS:
            self.remember(key, value)
        return value

    def remember(self, key, value) -> None:
        if len(self) >= self.size:
            self.old = dict(self)
            self.clear()
        self[key] = value


#: What Spark hands to a Python worker at once. Its own default, for short rows, is 10,000 rows of any size.
BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000, "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20}


def small_batches(spark: SparkSession) -> None:
    """Hand whole texts to Python in small batches, so that workers need little memory.
    Smaller settings of the session stay."""
    for setting, limit in BATCH_LIMITS.items():
        if not 0 < int(spark.conf.get(setting).rstrip("b")) <= limit:
            spark.conf.set(setting, limit)


_held: dict = {}


def held(name, make):
    """What an operator keeps in a Python worker between batches, made on first use. Workers
    serve one operator after the other, so what another one kept is dropped first."""
    if name not in _held:
        _held.clear()
        _held[name] = make()
    return _held[name]


def read_model(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's bytes, from `folder` or the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for new files on storage that all executors share."""
    return f"{config.output_root(spark)}/{name}-{uuid.uuid4().hex}"


def unused_name(df: DataFrame, name: str) -> str:
    """The name, or a longer one that no column of the table has."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """The rows written to shared storage and read back, so that a lost executor costs
    no recomputation and later steps see the same rows. Spark writes a hundred rows or more
    before it looks at their size, and reads thousands of a file at once: limit the rows of a
    file where each takes megabytes."""
    path = new_folder(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
