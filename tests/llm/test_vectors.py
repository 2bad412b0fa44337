"""How many near pairs common buckets find, however many rotations name a bucket."""

import numpy as np
import pytest

from martwright.llm import vectors


@pytest.mark.parametrize("rotations", [2, 3, 4])
def test_pairs_at_the_threshold_share_a_bucket(rotations):
    rng = np.random.default_rng(2)
    a, other = rng.normal(size=(2, 2_000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    other -= (other * a).sum(axis=1, keepdims=True) * a
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    b = 0.93 * a + np.sqrt(1 - 0.93**2) * other
    one, two = vectors.bucket_codes(a, rotations), vectors.bucket_codes(b, rotations)
    met = (one[:, :, None] == two[:, None, :]).any(axis=(1, 2))
    assert met.mean() >= 0.97


def test_more_rows_get_more_rotations():
    assert [vectors.rotations_for(n, 64) for n in (0, 1_000_000, 100_000_000, 10_000_000_000)] == [2, 2, 3, 4]
