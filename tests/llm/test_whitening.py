import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfsmith.llm import whitening
from shelfsmith.llm.whitening import (
    covariance,
    fit_whitening,
    identity_error,
    to_fixed_point,
    whiten,
)
from tests.support.compare import collect_sorted_rows
from tests.support.tables import create_df

CONFLICTING_COLUMNS = "whitened deviation length count row column first a.b".split()


def create_vectors_df(spark, vectors, element_type="bigint", partitions=3):
    df = create_df(
        spark, f"vec_id bigint, embedding array<{element_type}>", enumerate(vectors)
    ).repartition(partitions)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def generate_correlated_vectors(num_rows, dimensions, scale, offset):
    rng = np.random.default_rng(num_rows)
    correlated = rng.normal(size=(num_rows, dimensions)) @ rng.normal(
        size=(dimensions, dimensions)
    )
    return [[int(value * scale) + offset for value in vector] for vector in correlated]


def centre_and_scale_by_count(vectors):
    matrix = np.array(vectors, object)
    return len(vectors) * matrix - matrix.sum(axis=0)


@pytest.mark.parametrize(
    "spread, offset, partitions", [(50, 0, 1), (3, -(2**62), 7), (2**58, 5, 3)]
)
def test_covariance_is_bit_exact(spark, spread, offset, partitions):
    vectors = generate_correlated_vectors(2500, 5, spread, offset)
    mean, matrix = covariance(create_vectors_df(spark, vectors, partitions=partitions))
    centred = centre_and_scale_by_count(vectors)
    assert matrix.tolist() == (centred.T @ centred / 2500**3).tolist()
    assert list(zip(mean.floors, mean.remainders)) == [
        divmod(sum(column), 2500) for column in zip(*vectors)
    ]


@pytest.mark.parametrize("spread", [100, 2**40])
def test_whitening_matches_svd(spark, spread):
    vectors = generate_correlated_vectors(300, 12, spread, 10**12)
    vectors += vectors[:1] * 150
    vectors_df = create_vectors_df(spark, vectors)
    centred = centre_and_scale_by_count(vectors)
    model = fit_whitening(vectors_df, 4)
    result_df = whiten(vectors_df, model)
    _, whitened, deviations = zip(
        *collect_sorted_rows(result_df, "vec_id", "whitened", "deviation")
    )

    u, singular_values, _ = np.linalg.svd(centred.astype(float), full_matrices=False)
    expected = u[:, :4] * len(vectors) ** 0.5
    assert np.array(whitened) == pytest.approx(
        expected * np.sign(expected[0] * whitened[0]), abs=1e-9
    )
    assert model.explained == pytest.approx(
        (singular_values**2 / (singular_values**2).sum())[:4]
    )
    assert list(map(int, deviations)) == (centred**2).sum(axis=1).tolist()
    assert identity_error(result_df) < 1e-12 and result_df.columns == vectors_df.columns


def test_identity_error_is_computed_from_input_vectors(spark):
    model = fit_whitening(create_vectors_df(spark, [[1, 0], [-1, 0], [0, 1], [0, -1]]))
    assert model.explained == [0.5, 0.5]
    scaled_df = whiten(
        create_vectors_df(spark, [[3, 0], [-3, 0], [0, 3], [0, -3]]), model
    )
    assert identity_error(scaled_df) == pytest.approx(8)


def test_ignores_invalid_vectors_and_drops_zero_variance_components(spark):
    collinear = [[0.0, 0.0, 0.0], [0.5, -1.0, 0.0], [1.0, -2.0, 0.0]]
    invalid = [
        None,
        [],
        [1.0, 2.0],
        *([1.0, 2.0, value] for value in (None, float("nan"), float("-inf"), 1e30)),
    ]
    vectors_df = create_vectors_df(spark, collinear + invalid, "float")
    vectors_df = vectors_df.withColumn(
        "embedding", to_fixed_point(F.col("embedding"), 2)
    )
    actual = collect_sorted_rows(
        whiten(vectors_df, fit_whitening(vectors_df)), "vec_id", "whitened", "deviation"
    )
    assert [row[1][0] for row in actual[:3]] == pytest.approx(
        [1.5**0.5, 0, -(1.5**0.5)]
    )
    assert [(len(row[1]), row[2]) for row in actual[:3]] == [(1, 45), (1, 0), (1, 45)]
    assert [row[1:] for row in actual[3:]] == [(None, None)] * len(invalid)


def test_to_fixed_point_rounds_down(spark):
    vectors_df = create_vectors_df(spark, [[-0.0001, 0.9999, 1.0]], "double")
    assert vectors_df.select(to_fixed_point(F.col("embedding"))).first()[0] == [
        -1,
        1023,
        1024,
    ]


@pytest.mark.parametrize(
    "vectors, wanted",
    [
        ([], []),
        ([None, []], [(None, None)] * 2),
        ([[4], [5, 6]], [(None, None), ([], 0)]),
    ],
)
def test_too_few_vectors_yield_no_components(spark, vectors, wanted):
    vectors_df = create_vectors_df(spark, vectors)
    model = fit_whitening(vectors_df)
    result_df = whiten(vectors_df, model)
    assert collect_sorted_rows(result_df, "whitened", "deviation") == wanted
    assert model.explained == [] and identity_error(result_df) == 0


def test_rejects_float_vectors_and_too_many_dimensions(spark):
    with pytest.raises(TypeError, match="to_fixed_point"):
        fit_whitening(create_vectors_df(spark, [[0.5]], "double"))
    with pytest.raises(ValueError, match="dimensions"):
        fit_whitening(create_vectors_df(spark, [[1] * (whitening.MAX_DIMENSIONS + 1)]))
