"""Memory of Python workers, which run beside the JVM of their executor."""

import tracemalloc

import numpy as np
import pyarrow as pa

from keyspace.llm import blocks as B
from keyspace.llm import language_model as L


def resident() -> int:
    with open("/proc/self/statm") as file:
        return int(file.read().split()[1]) * 4096


def test_a_worker_gives_back_memory_after_its_last_slice():
    for _ in B.slices(iter([pa.record_batch({"text": ["a b"]})])):
        held = [bytes(100_000) for _ in range(3_000)]
        last = held[-1]  # keeps the heap from shrinking by itself
        del held
        before = resident()
    assert before - resident() > 200_000_000
    assert len(last) == 100_000


def test_counting_a_block_takes_bounded_memory_for_each_token():
    tokens = np.random.default_rng(1).integers(1, 2**63, 200_000).astype(np.uint64)
    place = np.arange(len(tokens)) % 500
    tracemalloc.start()
    L._counted(tokens, place, np.ones(len(tokens), bool), 2, np.zeros(0, np.uint64), 0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak / len(tokens) < 90
