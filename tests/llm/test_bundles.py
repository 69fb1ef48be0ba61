import timeit
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfsmith.llm.arrays import (
    factorize_pairs,
    index_in,
    index_in_sorted,
    stable_argsort,
)
from shelfsmith.llm.bundles import (
    sum_bundles_by_key,
    encode_bundles,
    encode_bundles_from_entries,
    decode_bundles,
)

LONGS = st.integers(-(2**63), 2**63 - 1) | st.builds(
    lambda exponent, offset: 2**exponent + offset,
    st.integers(0, 62),
    st.integers(-1, 0),
)


def to_column_arrays(rows, num_columns):
    return np.array(rows, np.int64).reshape(-1, num_columns).T


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), LONGS, LONGS)))
def test_round_trip_preserves_row_order_per_route(rows):
    columns = to_column_arrays(rows, 3)
    bundles = encode_bundles(columns[0], columns[1:])
    assert bundles["route"].to_pylist() == sorted(set(columns[0]))
    for i, route in enumerate(bundles["route"].to_pylist()):
        assert np.array_equal(
            decode_bundles(bundles[i : i + 1], 2), columns[1:, columns[0] == route]
        )


def test_encoding_from_entries_matches_encoding_full_rows():
    rng = np.random.default_rng(0)
    words = np.array([[0, 31, 32, -1, 2**62]])
    pairs = rng.integers(-5, 2**40, (2, 7))
    routes, first_idx, second_idx, pair_idx = np.sort(
        rng.integers(0, 9, 300)
    ), *rng.integers(0, 5, (3, 300))
    columns = np.vstack([words[:, first_idx], words[:, second_idx], pairs[:, pair_idx]])
    assert encode_bundles_from_entries(
        routes, (words, [first_idx, second_idx]), (pairs, [pair_idx])
    ).equals(encode_bundles(routes, columns))


def test_sums_bundles_from_multiple_tasks_by_key():
    rng = np.random.default_rng(1)
    columns = np.stack(
        [rng.choice([-(2**63), -1, 0, 7, 2**40], 700_000), rng.integers(0, 9, 700_000)]
    )
    bundles = pa.table(encode_bundles(rng.integers(0, 50, 700_000), columns))
    expected = Counter(
        {
            key: 2 * columns[1, columns[0] == key].sum()
            for key in set(columns[0].tolist())
        }
    )
    assert sorted(
        zip(*sum_bundles_by_key([bundles, bundles[:0], bundles], 2, 1))
    ) == sorted(expected.items())


def test_runtime_is_insensitive_to_route_count():
    rng = np.random.default_rng(2)
    columns = rng.zipf(1.2, (9, 300_000))

    def time_round_trip(num_routes):
        routes = rng.integers(0, num_routes, columns.shape[1])
        return min(
            timeit.repeat(
                lambda: decode_bundles(encode_bundles(routes, columns), 9),
                number=1,
                repeat=3,
            )
        )

    assert time_round_trip(70_000) < 2 * time_round_trip(100)


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 5, 2**40, 2**62])))
def test_stable_argsort_preserves_order_of_equal_keys(keys):
    assert stable_argsort(np.array(keys, np.int64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4))))
def test_factorize_pairs_assigns_codes_in_ascending_order(pairs):
    codes, unique_indices = factorize_pairs(*to_column_arrays(pairs, 2))
    distinct = sorted(set(pairs))
    assert [pairs[i] for i in unique_indices] == distinct and [
        distinct[code] for code in codes
    ] == pairs


@settings(deadline=None)
@given(st.lists(st.integers(-9, 9)), st.sets(st.integers(-9, 9)))
def test_index_in_sorted_matches_index_in(values, keys):
    values = np.array(values, np.int64)
    keys = np.array(sorted(keys), np.int64)
    assert index_in_sorted(values, keys).tolist() == index_in(values, keys).tolist()
