"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import fresh_scratch

#: A list of keys with at most so many rows is sent to every executor (some 50 MB there).
BROADCAST_KEYS = 500_000

#: Words of 64 bits in a sieve: 16 MB.
SIEVE_WORDS = 1 << 21


#: Rows go to Python tasks in batches of about so many bytes. Both sides hold whole batches
#: outside the JVM's heap, and tasks cut them into smaller blocks anyway.
BATCH_BYTES = 4_000_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet into a new folder next to the checkpoints and read it
    back: later steps restart from the files when executors are lost. Python tasks get their
    rows in batches of `BATCH_BYTES` meanwhile."""
    path, conf = fresh_scratch(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(_BATCH_SETTING, None)
    conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            conf.unset(_BATCH_SETTING)
        else:
            conf.set(_BATCH_SETTING, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def matching(df: DataFrame, keys: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Rows of `df` whose `key` is (`left_semi`) or isn't (`left_anti`) in `keys`, a stored
    table that has the same column. NULL matches NULL.

    The keys are counted first. Up to `BROADCAST_KEYS` of them are broadcast, so that `df`
    stays in place; more are joined by a shuffle."""
    wanted = keys.select(F.col(key).alias("_wanted")).distinct()
    if keys.count() <= BROADCAST_KEYS:
        wanted = F.broadcast(wanted)
    return df.join(wanted, df[key].eqNullSafe(wanted["_wanted"]), how)


def sieve(keys: DataFrame, key: str) -> Broadcast:
    """A bitmap of some whole numbers whose lower 27 bits are evenly spread, such as hashes. It
    takes 16 MB however many there are; with very many it lets more of the others through, but
    it never holds back one of its own."""
    number = F.col(key)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(number, 21).bitwiseAND(F.lit(63)).cast("int"))
    words = keys.groupBy(number.bitwiseAND(F.lit(SIEVE_WORDS - 1)).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(SIEVE_WORDS, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def passes(bitmap: Broadcast, numbers: np.ndarray) -> np.ndarray:
    """Which of some numbers a sieve lets through."""
    return bitmap.value[numbers & (SIEVE_WORDS - 1)] >> (numbers >> 21 & 63) & 1 == 1
