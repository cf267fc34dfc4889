"""Tests for the random number generation behind neural network dropout masks."""

import numpy as np

from regulars.churn import network


def test_paired_draws_match_single_draw_rng_stream():
    paired_rng = np.random.default_rng(3)
    reference_rng = np.random.default_rng(3)
    for count in (1, 2, 4, 6, 8, 3, 1001, 4096, 5, 1):
        words = reference_rng.integers(2**32, size=(count + 1) // 2, dtype=np.uint32)
        assert np.array_equal(
            network._short_draws(count, paired_rng), words.view(np.uint16)[:count]
        )
