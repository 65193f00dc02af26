"""Helpers the corpus operators share: saved intermediates and text batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortmap.sources.workdir import new_run_dir

T = TypeVar("T")
_kept: dict[str, object] = {}


def release_memory() -> None:
    """Give freed memory back to the system. Arrow and the C library would keep it for this process alone."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def worker_value(key: str, make: Callable[[], T]) -> T:
    """The value ``make`` gives, built once per Python worker and kept for its later tasks of the same ``key``.

    Holds word caches and automata; only the last key is kept, and a new worker builds its own. What earlier
    tasks and the building freed goes back to the system, because a worker lives through many jobs.
    """
    if key not in _kept:
        _kept.clear()
        release_memory()
        _kept[key] = make()
    release_memory()
    return _kept[key]


class Numbers(dict):
    """Numbers words in the order in which they are first looked up; ``new`` lists those not yet handled."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def keep_first(self, size: int) -> None:
        """Forget the words numbered ``size`` or higher. Frequent words come early and so stay known."""
        while len(self) > size:
            self.popitem()

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def grown(array: np.ndarray, size: int) -> np.ndarray:
    """``array``, with room for at least ``size`` rows and, if it grows, a quarter more."""
    if len(array) >= size:
        return array
    return np.concatenate([array, np.zeros((size + size // 4 - len(array), *array.shape[1:]), array.dtype)])


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage: work before this point is not repeated when an executor
    is lost, and several readers share one computation.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows(batches: Iterator[pa.RecordBatch], size: int = 256) -> Iterator[list[list]]:
    """Columns of Arrow batches as Python lists, ``size`` rows at a time, so that long texts stay few in memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            yield [column.to_pylist() for column in batch.slice(at, size).columns]
