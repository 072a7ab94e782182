from datetime import date, timedelta
from random import Random

from forecourt.spatial import followers
from forecourt.spatial.followers import follower_pairs
from tests.building import frame, collect_sorted
from tests.operators.brute_force import pairs_within_radius


def test_candidate_filters_keep_all_matches_in_dense_area_and_enforce_radius(
    spark, monkeypatch
):
    find_candidates = followers._candidates
    candidate_dfs = []

    def candidates_spy(*args):
        candidate_dfs.append(find_candidates(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(followers, "_candidates", candidates_spy)
    rng = Random(8)
    base_moves = [rng.choice([-1, 0, 0, 1]) for _ in range(50)]
    price_moves = {
        station_id: [0] * (station_id % 3)
        + [
            move if rng.random() < 0.7 else rng.choice([-1, 0, 1])
            for move in base_moves
        ]
        for station_id in range(40)
    }
    points = [
        (station_id, 40 + rng.uniform(0, 0.012), -3.0) for station_id in price_moves
    ]
    rows = [
        (station_id, date(2025, 1, 1) + timedelta(day), 100 + sum(moves[:day]))
        for station_id, moves in price_moves.items()
        for day in range(len(moves) + 1)
    ]
    expected = []
    for leader, follower in pairs_within_radius(points, 1):
        n_moves = sum(map(bool, price_moves[leader]))
        n_followed = sum(
            a == b != 0 for a, b in zip(price_moves[leader], price_moves[follower][1:])
        )
        if leader != follower and n_followed >= max(5, n_moves / 2):
            expected.append(
                (leader, follower, n_moves, n_followed, n_followed / n_moves)
            )
    actual_df = follower_pairs(
        frame(spark, rows, "station_id bigint, date date, price bigint"),
        frame(spark, points, "id bigint, latitude double, longitude double"),
    )
    assert len(expected) > 100
    assert collect_sorted(actual_df) == sorted(expected)
    assert set(collect_sorted(candidate_dfs[0])) <= set(pairs_within_radius(points, 1))
