"""Sparse vectors, held as an ascending ``terms`` array beside a ``weights`` array."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    arrays_zip,
    coalesce,
    concat_ws,
    floor,
    greatest,
    inline,
    lit,
    log2,
    map_from_arrays,
    map_values,
    map_zip_with,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftright,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

# Added to every norm, so that a vector of zeros stays one.
NORM_GUARD = 1e-10
# Scores are compared at nine places, so that the order of a sum cannot decide a tie.
SCORE_SCALE = 1e9
# A term number holds a serial number in this many low bits, and above them its frequency in quarter octaves.
_SERIAL_BITS = 55


def generate_term_id(frequency: Column | str) -> Column:
    """A new number for each row. Numbers ascend roughly from rare to common."""
    return (
        shiftleft(floor(4 * log2(frequency)), _SERIAL_BITS)
        + monotonically_increasing_id()
    )


def approx_term_frequency(term: Column | str) -> Column:
    """The frequency that `term_number` was given, to within a fifth."""
    return F.pow(lit(2), shiftright(term, _SERIAL_BITS) / 4)


def explode_weights() -> Column:
    """A generator with one row per ``term`` and ``weight`` of a vector."""
    return inline(arrays_zip("terms", "weights")).alias("term", "weight")


def squared_norm(weights: Column | str) -> Column:
    """The sum of the squared weights."""
    return aggregate(weights, lit(0.0), lambda total, weight: total + weight * weight)


def suffix_norms(weights: Column | str) -> Column:
    """For each weight, the norm of that weight and all later ones.

    Arrays have no running sum, so each step doubles the stretch that every element has summed.
    """

    def doubled(sums: Column, step: Column) -> Column:
        further = F.slice(sums, F.pow(lit(2), step).cast("int") + 1, array_size(sums))
        return zip_with(sums, further, lambda near, far: near + coalesce(far, lit(0.0)))

    steps = sequence(lit(0), floor(log2(greatest(array_size(weights), lit(1)))))
    sums = aggregate(steps, transform(weights, lambda weight: weight * weight), doubled)
    return transform(sums, lambda total: sqrt(total))


def with_suffix_norms(vectors: DataFrame) -> DataFrame:
    """Add ``reaches``, the `suffix_norms`. They are as large as the weights and rarely read, so stage first."""
    return vectors.withColumn("reaches", suffix_norms("weights"))


def dot_product(
    terms: Column, weights: Column, other_terms: Column, other_weights: Column
) -> Column:
    """The sum over the shared terms of the product of the two weights, in time linear in the lengths."""
    ours = map_from_arrays(terms, weights)
    theirs = map_from_arrays(other_terms, other_weights)
    products = map_values(
        map_zip_with(ours, theirs, lambda _, weight, other: weight * other)
    )
    return aggregate(
        products, lit(0.0), lambda total, product: total + coalesce(product, lit(0.0))
    )


def quantize_score(score: Column) -> Column:
    """A score at nine places, as the whole number that rankings compare."""
    return floor(score * SCORE_SCALE + 0.5)


def vector_fingerprint(
    terms: Column | str = "terms", weights: Column | str = "weights"
) -> Column:
    """A 128-bit key that the copies of one vector share."""
    return concat_ws(":", xxhash64(terms, weights), xxhash64(weights, terms))
