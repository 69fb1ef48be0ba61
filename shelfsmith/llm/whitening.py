"""PCA whitening of embeddings, using an exact covariance computed with the polarisation identity.

Vectors must be integer-valued; use ``to_fixed_point`` to convert floats. Spark computes the centred sum of
squares of each dimension and of each pairwise sum of dimensions. The covariances follow from
var(a + b) = var(a) + var(b) + 2 cov(a, b). In floating point, that subtraction would suffer catastrophic
cancellation. Here all sums are arbitrary-precision integers, so the matrix is rounded only once and is
independent of the vectors' offset from the origin, the row order and the partitioning.

Vectors are never shuffled. The driver collects one number per pair of dimensions.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsmith.llm.arrays import from_list_array, row_sums, to_list_array
from shelfsmith.llm.tasks import broadcast_object

# Capped because the matrix is decomposed on the driver and broadcast.
MAX_DIMENSIONS = 4096
# Below this magnitude, a block's total of squared pairwise sums fits in 64 bits. Larger values use big integers.
_SMALL, _BLOCK_ROWS = 1 << 24, 1024
# Partial sums are split into limbs of this many bits, so Spark can add billions of them without overflow.
_LIMB_BITS = 32
_DECIMAL_DIGITS = 38


class Centre(NamedTuple):
    """The exact mean of ``count`` vectors, represented as ``floors + remainders / count``."""

    count: int
    floors: np.ndarray
    remainders: np.ndarray


class WhiteningModel(NamedTuple):
    """Unit-length ``components`` as rows, in descending order of variance. ``trace`` is the total variance."""

    centre: Centre
    components: np.ndarray
    variances: np.ndarray
    trace: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.trace for variance in self.variances.tolist()]


def to_fixed_point(vector: Column, scale: int = 1024) -> Column:
    """Multiply each element by ``scale`` and floor it. Non-finite results and those beyond 2**62 become null.

    Null elements stay null.
    """

    def quantize(element: Column) -> Column:
        scaled = element.cast("double") * scale
        return F.when(F.abs(scaled) <= 2.0**62, F.floor(scaled))

    return F.transform(vector, quantize)


def covariance(vectors: DataFrame) -> tuple[Centre, np.ndarray]:
    """Return the mean and population covariance (divisor n) of the valid ``embedding`` vectors.

    Vectors that are null, are empty or contain a null are skipped. Of the rest, only those with the most common
    length are used, with ties going to the longer length. Duplicate and zero vectors are included, and ids are
    not read.
    """
    num_dims = _most_common_length(vectors)
    if num_dims > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors of {num_dims} dimensions exceed the {MAX_DIMENSIONS} that can be fitted"
        )
    origin = np.zeros(num_dims, np.int64)
    if not num_dims:
        return Centre(0, origin, origin), np.empty((0, 0))

    totals = _exact_sums(
        vectors,
        origin,
        lambda rows: np.append(rows.sum(axis=0), len(rows)),
        num_dims + 1,
    )
    sums, count = totals[:-1], totals[-1]
    centre = Centre(
        count, (sums // count).astype(np.int64), (sums % count).astype(np.int64)
    )

    i, j = np.triu_indices(num_dims)
    sum_squares = _exact_sums(vectors, centre.floors, _squared_sums, len(i))
    # Tasks centre on the integer part of the mean. Correcting for the fractional part gives n**2 * variance.
    remainders = (centre.remainders[i] + centre.remainders[j] * (i != j)).astype(object)
    variances = count * sum_squares - remainders**2
    diagonal = variances[i == j]
    doubled_cov = np.where(i == j, 2 * variances, variances - diagonal[i] - diagonal[j])
    matrix = np.empty((num_dims, num_dims))
    matrix[i, j] = matrix[j, i] = doubled_cov / (2 * count**2)
    return centre, matrix


def fit_whitening(
    vectors: DataFrame, num_components: int | None = None
) -> WhiteningModel:
    """Fit a whitening model with the top ``num_components`` principal components, or all of them by default.

    Zero-variance directions cannot be whitened and are dropped, so fewer than two vectors give no components.
    Each component's sign is chosen to make its largest-magnitude entry positive. Components with equal variance
    get an arbitrary orthogonal basis.
    """
    centre, matrix = covariance(vectors)
    variances, eigenvectors = np.linalg.eigh(matrix)
    tolerance = variances.max(initial=0) * len(variances) * np.finfo(float).eps
    selected = np.flatnonzero(variances > tolerance)[::-1][:num_components]
    components = [
        row * np.sign(row[np.abs(row).argmax()]) for row in eigenvectors.T[selected]
    ]
    shape = len(selected), len(matrix)
    return WhiteningModel(
        centre,
        np.reshape(components, shape),
        variances[selected],
        float(matrix.trace()),
    )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add ``whitened`` and ``deviation`` columns, overwriting any existing columns with those names.

    ``whitened`` is the centred ``embedding`` projected onto each component, in standard deviations.
    ``deviation`` is n**2 times the embedding's squared distance from the mean, an exact integer that becomes
    null beyond 38 digits. Both are null if the vector is null, is empty, contains a null or does not match the
    model's dimensionality. Duplicate rows are preserved, empty input gives empty output, and no shuffle is needed.
    """
    broadcast_model = broadcast_object(vectors.sparkSession, model)

    def project(embeddings: pa.Array) -> pa.Array:
        centre, components, variances, _ = broadcast_model.value
        is_valid, rows = _centre_vectors(embeddings, centre.floors)
        projected = (rows - centre.remainders / max(centre.count, 1)).astype(
            float
        ) @ components.T
        whitened = to_list_array(
            (projected / np.sqrt(variances)).ravel(),
            np.full(len(rows), len(components)),
        )
        result = pa.StructArray.from_arrays(
            [whitened, _squared_deviations(rows, centre)], ["whitened", "deviation"]
        )
        return result.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    schema = f"whitened array<double>, deviation decimal({_DECIMAL_DIGITS}, 0)"
    # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses it.
    df = vectors.withColumn(
        "whitened",
        F.arrow_udf(project, schema).asNondeterministic()(_integer_embedding(vectors)),
    )
    return df.withColumns(
        {name: F.col("whitened")[name] for name in ("whitened", "deviation")}
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the ``whitened`` covariance and the identity matrix.

    Return 0 if there are no vectors.
    """
    entries = whitened.select(
        "whitened", F.posexplode("whitened").alias("row", "first")
    )
    pairs = entries.select(
        "row", "first", F.posexplode("whitened").alias("column", "second")
    )
    expected = (F.col("row") == F.col("column")).cast("double")
    upper_triangle = pairs.filter(F.col("row") <= F.col("column")).groupBy(
        "row", "column"
    )
    errors = upper_triangle.agg(
        F.abs(F.covar_pop("first", "second") - expected).alias("error")
    )
    return errors.agg(F.max("error")).first()[0] or 0.0


def _integer_embedding(vectors: DataFrame) -> Column:
    data_type = vectors.schema["embedding"].dataType.simpleString()
    if data_type not in (
        f"array<{int_type}>" for int_type in ("tinyint", "smallint", "int", "bigint")
    ):
        raise TypeError(
            f"embedding must hold whole numbers, not {data_type}; see to_fixed_point"
        )
    return F.col("embedding").cast("array<long>")


def _most_common_length(vectors: DataFrame) -> int:
    valid_vectors = vectors.filter(
        (F.size("embedding") > 0) & F.forall(_integer_embedding(vectors), F.isnotnull)
    )
    length_counts = valid_vectors.groupBy(F.size("embedding").alias("length")).count()
    return (
        length_counts.agg(F.max(F.struct("count", "length"))["length"]).first()[0] or 0
    )


def _centre_vectors(
    embeddings: pa.ListArray, origin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and the valid vectors minus ``origin``, as big integers if overflow is possible."""
    values, lengths = from_list_array(embeddings)
    null_counts = row_sums(values.is_null().to_numpy(zero_copy_only=False), lengths)
    is_valid = (lengths == len(origin)) & (lengths > 0) & (null_counts == 0)
    rows = (
        embeddings.filter(is_valid)
        .flatten()
        .to_numpy()
        .reshape(is_valid.sum(), len(origin))
    )
    is_int64_safe = np.abs(rows - origin.astype(float)).max(initial=0) < _SMALL
    return is_valid, (
        rows - origin if is_int64_safe else rows.astype(object) - origin.astype(object)
    )


def _squared_sums(block: np.ndarray) -> np.ndarray:
    """Return the sums of squares of each dimension and each pairwise sum, in row-major upper-triangle order."""
    dimensions = np.ascontiguousarray(block.T)
    triangle = []
    for i, values in enumerate(dimensions):
        sums = dimensions[i:] + values
        sums[0] = values
        triangle.append(np.einsum("ij,ij->i", sums, sums))
    return np.concatenate(triangle)


def _exact_sums(
    vectors: DataFrame,
    origin: np.ndarray,
    agg_func: Callable[[np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum the ``size`` values that ``agg_func`` returns for each centred block, as big integers."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, shift = np.zeros(size, object), 0
        for batch in batches:
            _, rows = _centre_vectors(batch[0], origin)
            for start in range(0, len(rows), _BLOCK_ROWS):
                totals += agg_func(rows[start : start + _BLOCK_ROWS]).astype(object)
        signs, remaining = np.sign(totals), np.abs(totals)
        while remaining.any():
            limbs = (signs * (remaining % (1 << _LIMB_BITS))).astype(np.int64)
            yield pa.record_batch(
                {"shift": np.full(size, shift), "cell": np.arange(size), "limb": limbs}
            )
            remaining = remaining >> _LIMB_BITS
            shift = shift + _LIMB_BITS

    partial_sums = vectors.select(_integer_embedding(vectors)).mapInArrow(
        sum_partition, "shift long, cell long, limb long"
    )
    shifts, indices, limbs = map(
        np.asarray, partial_sums.groupBy("shift", "cell").sum("limb").toArrow().columns
    )
    totals = np.zeros(size, object)
    np.add.at(totals, indices, limbs.astype(object) << shifts.astype(object))
    return totals


def _squared_deviations(rows: np.ndarray, centre: Centre) -> pa.Array:
    """Return each row's sum of ``(n * value - remainder)**2``, expanded to minimize big-integer arithmetic."""
    count, _, remainders = centre
    high, low = ((rows @ half).astype(object) for half in np.divmod(remainders, _SMALL))
    sum_squares = np.einsum("ij,ij->i", rows, rows).astype(object)
    constant = sum(remainders.astype(object) ** 2)
    deviations = count**2 * sum_squares - 2 * count * (high * _SMALL + low) + constant
    return pa.array(
        np.where(deviations < 10**_DECIMAL_DIGITS, deviations, None),
        pa.decimal128(_DECIMAL_DIGITS),
    )
