"""Suffix arrays and common prefixes against plain sorting."""

import numpy as np
import pytest

from busdensity.llm import byte_runs


@pytest.mark.parametrize("letters", [1, 2, 4, 200])
def test_suffixes_and_common_prefixes(letters, monkeypatch):
    rng = np.random.default_rng(letters)
    for stretches in (1, 7, 4096):
        monkeypatch.setattr(byte_runs, "STRETCHES", stretches)
        for size in (1, 2, 9, 300):
            data = rng.integers(0, letters, size).astype(np.uint8)
            text = data.tobytes()
            eight = byte_runs.leading_bytes(data, 20)
            order = byte_runs.suffix_array(data, eight)
            assert order.tolist() == sorted(range(size), key=lambda k: text[k:])
            padded = text + bytes(20)  # zeros follow the data
            want = [0] + [next((k for k in range(20) if padded[a + k:a + k + 1] != padded[b + k:b + k + 1]), 20)
                          for a, b in zip(order, order[1:])]
            assert byte_runs.common_prefixes(eight, order, 20).tolist() == want
