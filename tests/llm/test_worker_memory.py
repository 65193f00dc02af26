"""What the operators keep in memory while a worker goes from one job to the next."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np

from cohortmap.llm import toxicity
from cohortmap.llm.common import grown, worker_value


def own_mb():
    return int(re.search(r"\nPss_Anon:\s+(\d+)", Path("/proc/self/smaps_rollup").read_text())[1]) / 1024


def test_a_new_job_gives_freed_memory_back():
    blocks = [bytes(100_000) + b"x" for _ in range(3000)]
    full = own_mb()
    last = blocks.pop()  # still in use, above everything that is freed
    blocks.clear()
    worker_value("next job", dict)
    assert full - own_mb() > 200 and last


def test_arrays_grow_by_little_more_than_they_need():
    array = grown(np.arange(8.0).reshape(4, 2), 100)
    assert 100 <= len(array) <= 125 and array[:4].tolist() == [[0, 1], [2, 3], [4, 5], [6, 7]]
    assert grown(array, 90) is array


def test_windows_are_scored_in_small_parts(monkeypatch):
    seen, original = [], toxicity.Scorer.logits
    monkeypatch.setattr(toxicity.Scorer, "logits", lambda self, words: seen.append(words.shape[1]) or original(self, words))
    model = toxicity.Model(np.zeros((4, toxicity.BUCKETS), np.float32), toxicity.new_network())
    # A made-up text of many windows and a short one.
    assert len(toxicity.Scorer(model).scores(["word " * 40_000, "word"])) == 2
    assert max(seen) <= 1024 and sum(seen) > 2000
