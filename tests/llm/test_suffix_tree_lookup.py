"""Values by hashed key: found from the key's leading bits, without searching the whole table."""

import numpy as np
import pytest

from totewise.llm.suffix_tree import Sorted


@pytest.mark.parametrize("size", [0, 1, 2, 3, 1000, 50_000])
@pytest.mark.parametrize("top", [1 << 64, 1 << 20])
def test_every_key_is_found_and_no_other(monkeypatch, size, top):
    rng = np.random.default_rng(size)
    keys = np.unique(np.append(rng.integers(0, top - 1, size, np.uint64, endpoint=True)[1:], np.uint64(top - 1)))[:size]
    table = Sorted.of(rng.permutation(keys), np.ones(len(keys)))
    table.values[:] = np.arange(len(keys)) + 5.0
    asked = np.concatenate((keys, keys + np.uint64(1), keys - np.uint64(1), np.array([0, 2**64 - 1], np.uint64)))
    place = {key: at + 5.0 for at, key in enumerate(keys.tolist())}
    monkeypatch.setattr(np, "searchsorted", None)
    there, values = table.find(asked)
    assert there.tolist() == [key in place for key in asked.tolist()]
    assert values.tolist() == [place.get(key, 0) for key in asked.tolist()]
