"""Tests that only window frames with missing values use the slower null-aware path."""

import numpy as np
import pandas as pd
import pytest

from skyvet.functions import frames


@pytest.mark.parametrize("name", ["mean", "deviation"])
def test_full_frames_use_fast_path(monkeypatch, name):
    values = np.random.default_rng(0).random(200)
    positions = np.arange(200) % 100
    values[50], frame_counts, slow_path = (
        np.nan,
        [],
        getattr(frames, f"_{name}_with_gaps"),
    )
    monkeypatch.setattr(
        frames,
        f"_{name}_with_gaps",
        lambda batch: frame_counts.append(batch.shape[1]) or slow_path(batch),
    )
    rolling = pd.Series(values).groupby(np.arange(200) // 100).rolling(5, min_periods=1)
    expected = rolling.mean() if name == "mean" else rolling.std().fillna(0)
    np.testing.assert_allclose(
        getattr(frames, name)(values, positions, 5), expected, rtol=1e-9
    )
    assert frame_counts == [4 + 5 + 4]
