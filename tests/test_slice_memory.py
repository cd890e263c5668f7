"""Tests that a task holds only one copy of one slice in memory at a time, using synthetic rows."""

from types import SimpleNamespace

import pyarrow as pa

from skyvet.operators import series_arrays
from skyvet.primitives.slices import SLICE

BATCHES, LINES = 20, 10_000


def test_slice_is_freed_before_next_read_and_never_duplicated():
    baseline_bytes = pa.total_allocated_bytes()
    memory_samples = []
    slice_bytes = BATCHES * LINES * 16

    def generate_batches():
        for receiver in range(3):
            for _ in range(BATCHES):
                memory_samples.append(pa.total_allocated_bytes() - baseline_bytes)
                yield pa.record_batch(
                    {
                        "receiver_id": pa.repeat(receiver, LINES),
                        SLICE: pa.repeat(0, LINES),
                    }
                )

    def process_slice(slice_rows):
        memory_samples.append(pa.total_allocated_bytes() - baseline_bytes)
        yield len(slice_rows)

    fake_df = SimpleNamespace(mapInArrow=lambda func, _: list(func(generate_batches())))
    assert (
        series_arrays._map_slices(fake_df, process_slice, "") == [BATCHES * LINES] * 3
    )
    assert max(memory_samples) < 1.25 * slice_bytes
