"""Test fuzzy store matching against a brute-force pairwise comparison of names."""

import random
import string

import pytest

from tests.support.compare import row_multiset, sql_rows
from tillwatch.plans.quality.reconciliation import missing_store_match

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        diagonal, row[0] = row[0], i
        for j, b in enumerate(right, start=1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (a != b)
            )
    return row[-1]


def brute_force_matches(data_dir: str) -> dict[tuple, int]:
    stores = sql_rows(
        "SELECT store_id, url_id FROM stores WHERE url_id IS NOT NULL", data_dir
    )
    query = "SELECT DISTINCT url_id FROM roster WHERE store_id IS NULL AND url_id IS NOT NULL"
    matches = {}
    for (name,) in sql_rows(query, data_dir):
        candidates = []
        for store_id, store_name in stores:
            left, right = (
                text.strip(" ").translate(LOWER_CASE) for text in (name, store_name)
            )
            if (
                abs(len(left) - len(right)) <= 2
                and (distance := edit_distance(left, right)) <= 2
            ):
                candidates.append((distance, store_id, store_name))
        distance, store_id, store_name = min(candidates, default=(None, None, None))
        tie_count = sum(candidate[0] == distance for candidate in candidates)
        matches[name, store_id, store_name, distance, tie_count] = 1
    return matches


@pytest.fixture
def mistyped_dir(make_dir) -> str:
    """Synthetic names of varying length from a small alphabet, with up to three injected typos."""
    rng = random.Random(0)
    alphabet = "abA-\u00e9\U0001f600"

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.choice(
                [0, len(name), max(len(name) - 1, 0), rng.randint(0, len(name))]
            )
            name = (
                name[:pos]
                + rng.choice(["", "", *alphabet])
                + name[pos + rng.randrange(2) :]
            )
        return name

    names = [
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(22), *range(22), 65, 140]
    ]
    stores = [
        {"store_id": -index, "url_id": name}
        for index, name in enumerate([*names, *names[:9], None])
    ]
    roster = [{"url_id": add_typos(name)} for name in names for _ in range(12)]
    return make_dir(stores=stores, roster=[*roster, {"url_id": f" {names[9]} "}, {}])


@pytest.mark.parametrize(
    "folder", ["mistyped_dir", "awkward_dir", "small_dir", "empty_dir"]
)
def test_store_suggestions_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert row_multiset(missing_store_match(spark, data_dir)) == brute_force_matches(
        data_dir
    )
