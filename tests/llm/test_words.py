"""Words of very long texts."""

import pyarrow as pa
import pytest

from busdensity.llm.words import BLOCK, utf8, words


@pytest.mark.parametrize("size", [BLOCK - 1, BLOCK, BLOCK + 1, 8 * BLOCK + 3])
def test_a_word_longer_than_a_block_is_one_word(size):
    long = "x" * size
    texts = [f"a {long} b", long, f"{long}\nend", None, "a b"]
    hashes, starts, ends, first = words(*utf8(pa.array(texts)))
    assert (ends - starts).tolist() == [1, size, 1, size, size, 3, 1, 1]
    assert first.tolist() == [0, 3, 4, 6, 6, 8]
    assert hashes[1] == hashes[3] == hashes[4] and hashes[0] == hashes[6] and hashes[2] == hashes[7]
    assert len(set(hashes.tolist())) == 4
