"""Check nearest-neighbor search and fuzzy name matching against brute-force pairwise comparisons."""

import random

import pytest
from pyspark.sql import functions as F

from furrow.operators import neighbors, spelling
from furrow.plans import geography
from furrow.sources.tables import create_small_dataframe
from tests.awkward_data import OLD
from tests.support import assert_matches_sql, assert_same_rows, write_table

pytestmark = pytest.mark.usefixtures("spread_out")


def make_random_points():
    rng = random.Random(6)
    return [
        *((rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(100)),
        *((rng.gauss(40, 0.01), (rng.gauss(0, 0.01) % 360) - 180) for _ in range(150)),
        *((rng.uniform(89.99, 90), rng.uniform(-180, 180)) for _ in range(30)),
        *((10 + rng.random() * 2e-5, 10 + rng.random() * 2e-5) for _ in range(30)),
        *((float(lat), float(lon)) for lat in range(-2, 3) for lon in range(-2, 3)),
        *[(45.0, 45.0)] * 170,
        *[
            (90.0, 5.0),
            (90.0, -77.0),
            (-90.0, 0.0),
            (0.0, 180.0),
            (0.0, -180.0),
            (-0.0, -0.0),
            (91.0, 0.0),
        ],
    ]


@pytest.mark.parametrize(
    "points",
    [make_random_points(), [(10.0, 20.0), (-10.0, -159.0)], [(1.0, 1.0)]],
    ids=["crowds, poles and ties", "two far apart", "alone"],
)
def test_nearest_neighbors_are_exact(spark, tmp_path, points):
    point_ids = random.Random(7).sample(range(10_000), len(points))
    write_table(
        spark,
        tmp_path,
        "locations",
        [(f"P{point_id}", *point) for point_id, point in zip(point_ids, points)],
    )
    assert_matches_sql(
        geography.nearest_locations(spark, str(tmp_path)), "nearest_locations", tmp_path
    )


def test_fuzzy_matching_finds_all_names_within_two_edits(spark, tmp_path):
    rng = random.Random(8)
    alphabet = "AB-É\U0001f33d"

    def misspell(name, num_edits):
        for _ in range(num_edits):
            position = rng.randrange(len(name) + 1)
            name = (
                name[:position]
                + rng.choice(["", *alphabet])
                + name[position + rng.randrange(2) :]
            )
        return name

    lengths = [1, 2, 3, 5, 8, 14, 38, 39, 40, 41, 42, 43, 44, 300]
    known_names = sorted(
        {
            "".join(rng.choices(alphabet, k=length))
            for length in lengths
            for _ in range(3)
        }
    )
    reported_names = [
        misspell(name, num_edits)
        for name in known_names
        for num_edits in (1, 2, 2, 2, 3, 4)
    ]
    reported_names += [
        variant
        for name in known_names
        for variant in (name[2:], name[:-2], f"AA{name}", f"{name}BB")
    ]
    write_table(
        spark, tmp_path, "locations", [(name, 0.0, 0.0) for name in known_names]
    )
    write_table(
        spark,
        tmp_path,
        "yield_raw",
        [(n, "2020", name, "1", OLD) for n, name in enumerate(reported_names)],
    )
    assert_matches_sql(
        geography.match_unknown_states(spark, str(tmp_path)),
        "match_unknown_states",
        tmp_path,
    )


def test_neighbor_search_is_exact_and_subquadratic_for_dense_points(
    spark, tmp_path, monkeypatch
):
    original_measured = neighbors._measured
    pair_counts = {}
    for grid_size in (20, 40):
        row_counts = []
        monkeypatch.setattr(
            neighbors,
            "_measured",
            lambda df, row_counts=row_counts: row_counts.append(df.count())
            or original_measured(df),
        )
        grid = [
            (
                f"P{n:04d}",
                10 + n // grid_size / grid_size * 1e-5,
                10 + n % grid_size / grid_size * 1e-5,
            )
            for n in range(grid_size**2)
        ]
        write_table(spark, tmp_path, "locations", grid)
        assert_matches_sql(
            geography.nearest_locations(spark, str(tmp_path)),
            "nearest_locations",
            tmp_path,
        )
        pair_counts[grid_size] = sum(row_counts)
    assert pair_counts[40] < 7 * pair_counts[20] and pair_counts[40] < 1600**2 / 8


def test_fuzzy_matching_is_subquadratic_for_long_common_prefix(spark):
    rng = random.Random(9)
    prefix = "AGRICULTURAL REPORTING DISTRICT OF "
    pair_counts = {}
    for num_names in (500, 2000):
        known_names = [
            prefix + "".join(rng.choices("ABCDEFGHIJKLMNOPQRST", k=10))
            for _ in range(num_names)
        ]
        misspelled = {
            f"{name[: n % 45]}{name[n % 45 + 1 : -1]}?": name
            for n, name in enumerate(known_names[::10])
        }
        input_dfs = (
            create_small_dataframe(spark, list(zip(names)), "state string")
            for names in (misspelled, known_names)
        )
        candidates_df = spelling.generate_candidate_pairs(*input_dfs)
        assert_same_rows(
            candidates_df.filter(F.levenshtein("state", "suggestion") <= 2).distinct(),
            misspelled.items(),
        )
        pair_counts[num_names] = candidates_df.count()
    assert (
        pair_counts[2000] < 6 * pair_counts[500] and pair_counts[2000] < 200 * 2000 / 10
    )
