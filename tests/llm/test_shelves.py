"""Numbers that travel between shelves and buckets."""

import numpy as np
import pytest

from crawlens.llm import shelves


@pytest.mark.parametrize("kind,values", [("u1", [0, 255]), ("u4", [1, 2, 70_000, 2**32 - 1]), ("i8", [0, -1, 5, 2**62])])
def test_numbers_survive_packing(kind, values):
    values = np.array(values, kind)
    parts = [shelves._packed(values[:1]), shelves._packed(values[:0]), shelves._packed(values[1:])]
    assert shelves._unpacked(parts, kind).tolist() == values.tolist()
    assert shelves._unpacked([], kind).tolist() == []
