import random
from functools import cache

from tests.support import assert_rows, final_plan
from trialtide.operators.edit_distance import find_nearest_spellings


@cache
def distance(one, other):
    if not one or not other:
        return len(one + other)
    substitution_cost = distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost, 1 + distance(one[1:], other), 1 + distance(one, other[1:])
    )


def test_indexed_search_matches_brute_force(table):
    rng = random.Random(0)
    texts, vocabulary = (
        [
            "".join(rng.choices("a0 é😀", k=rng.randint(min_length, 5)))
            for _ in range(250)
        ]
        for min_length in (0, 1)
    )
    expected = []
    for text in set(texts):
        min_dist = min(distance(text, spelling) for spelling in vocabulary)
        matches = {
            spelling
            for spelling in vocabulary
            if distance(text, spelling) == min_dist <= 1
        }
        expected += [(text, spelling, min_dist) for spelling in matches]
    result = find_nearest_spellings(
        *(table(zip([*values, None]), "w string") for values in (texts, vocabulary)),
        "w"
    )
    assert_rows(result, expected)
    assert "NestedLoop" not in final_plan(result)


def test_transposition_counts_as_two_edits_and_empty_string_can_match(table):
    texts, vocabulary = (
        table(zip(values), "w string") for values in (["NCT12", "x"], ["NCT21", ""])
    )
    assert_rows(find_nearest_spellings(texts, vocabulary, "w"), [("x", "", 1)])
