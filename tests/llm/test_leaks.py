"""Benchmark items are found whichever of their words were changed."""

from __future__ import annotations

from itertools import combinations

import pyarrow as pa
import pytest

from posy.llm import leaks


@pytest.mark.parametrize(("length", "around"), [*((n, 0) for n in range(8, 14)), (13, 6)])
def test_every_allowed_change_is_found(length, around):
    item = [f"word{i}" for i in range(length + 2 * around)]
    texts = []
    for changed in combinations(range(length), length * (100 - leaks.PERCENT) // 100):
        quote = ["other" if i in changed else word for i, word in enumerate(item[around:around + length])]
        texts.append(" ".join(["before", *quote, "after"]))
    block = leaks._block([7], [" ".join(item)])
    assert {text for text, *_ in leaks._find(pa.array(texts), block)} == set(range(len(texts)))
