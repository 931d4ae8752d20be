import random
from itertools import product

import pytest

from loadwright.operators.spelling import find_fuzzy_matches
from tests.compare import assert_same_rows


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_finds_all_matches_within_max_distance(frame, max_distance):
    rng = random.Random(0)
    texts = {
        "".join(chars)
        for length in range(4)
        for chars in product("aé👍", repeat=length)
    }
    texts |= {
        "".join(rng.choices("aaaé👍", k=rng.randrange(4, 12))) for _ in range(200)
    }
    distances = (
        (word, name, edit_distance(word, name)) for word in texts for name in texts
    )
    assert_same_rows(
        find_fuzzy_matches(
            frame("word string", *zip(texts)),
            frame("name string", *zip(texts)),
            max_distance,
        ),
        [match for match in distances if match[2] <= max_distance],
    )
