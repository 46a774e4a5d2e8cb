"""Compress vectors to one byte per subvector using product quantisation with exact integer arithmetic.

Each subspace has a codebook, trained with Lloyd's algorithm over all rows. The distances from each subvector to a few
fixed pivots are precomputed and stored with it. An iteration then needs only the distances from the pivots to the
updated entries, which `pivot_search` uses to order and prune its exact comparisons. Each task emits one partial sum
per entry, so vectors are never shuffled and the driver holds only the codebooks.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    asc_nulls_last,
    col,
    concat,
    conv,
    floor,
    forall,
    from_json,
    greatest,
    lit,
    size,
    struct,
    substring,
    transform,
)
from pyspark.sql.types import StructType

from waxtally.llm.batches import as_lists, as_matrix
from waxtally.llm.pivot_search import (
    NearestResult,
    choose_pivots,
    nearest_entries,
    pivot_distances,
)
from waxtally.scratch import stage


class CodeSettings(NamedTuple):
    """Product quantisation settings.

    Components are quantised to floor(`scale` * x). There are `parts` codebooks with `entries` entries each. `pivots`
    affects only performance.
    """

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    scale: int = 1024
    pivots: int = 16


class CompressedVectors(NamedTuple):
    """The encoded `rows`, and the integer `codebooks` indexed by subspace, entry and dimension."""

    rows: DataFrame
    codebooks: np.ndarray
    scale: int

    def decoded(self) -> Column:
        """Return the vector reconstructed from a row's `code`."""
        indices = (
            conv(F.hex(substring("code", part + 1, 1)), 16, 10)
            for part in range(len(self.codebooks))
        )
        codebooks = (
            from_json(lit(str(codebook.tolist())), "array<array<bigint>>")
            for codebook in self.codebooks
        )
        entries = (
            codebook[index.cast("int")]
            for codebook, index in zip(codebooks, indices, strict=True)
        )
        return transform(concat(*entries), lambda component: component / self.scale)


def compress_vectors(
    vectors: DataFrame, settings: CodeSettings = CodeSettings()
) -> CompressedVectors:
    """Replace each row's `embedding` with a binary `code`, its squared `error` and the number of distances `evaluated`.

    Codebooks are initialised from the subvectors of the rows with the smallest `vec_id`, or of all rows if there are
    fewer rows than entries. Equal ids are ordered by vector, and null ids sort last. Each iteration updates an entry
    to the floored mean of its assigned subvectors; ties go to the lower index, and unused entries are unchanged.
    Duplicate rows all contribute to training and are preserved.

    Rows whose vector is null or contains a null or non-finite component are dropped. Vectors, including empty ones,
    are zero-padded to the maximum length, rounded up to a multiple of `parts`. Empty input yields no rows and empty
    codebooks. Existing columns with the output names are replaced; others are preserved. Raises `OverflowError` if
    components are so large that a squared distance may not fit in 64 bits.
    """
    if not 1 <= settings.entries <= 256 or min(settings.parts, settings.pivots) < 1:
        raise ValueError(
            "A code needs at least one part and one pivot, and from 1 to 256 entries"
        )
    df, subvector_dim = _to_integer_vectors(vectors, settings)
    seeds = (
        df.orderBy(asc_nulls_last("row.vec_id"), "vector")
        .limit(settings.entries)
        .select("vector")
        .collect()
    )
    codebooks = (
        np.array(seeds, np.int64)
        .reshape(len(seeds), settings.parts, subvector_dim)
        .transpose(1, 0, 2)
        .copy()
    )
    pivots = [
        choose_pivots(codebook, settings.pivots)
        for codebook in codebooks
        if len(codebook)
    ]

    df = stage(_with_pivot_distances(df, pivots))
    for _ in range(settings.rounds if seeds else 0):
        codebooks = _update_codebooks(df.drop("row"), codebooks, pivots)
    return CompressedVectors(
        _encode_vectors(df, codebooks, pivots), codebooks, settings.scale
    )


def _to_integer_vectors(
    vectors: DataFrame, settings: CodeSettings
) -> tuple[DataFrame, int]:
    """Return each valid `row` with its scaled, zero-padded `vector`, and the subvector dimension."""
    embedding = col("embedding").cast("array<double>")
    valid_df = vectors.where(
        forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    )
    max_dim, max_abs = valid_df.agg(
        F.max(size(embedding)),
        F.max(greatest(array_max(embedding), -array_min(embedding))),
    ).first()
    subvector_dim = max(-(-(max_dim or 0) // settings.parts), 1)
    if (
        2 * ((max_abs or 0) * settings.scale + 1)
        >= (2**63 / (subvector_dim * settings.parts)) ** 0.5
    ):
        raise OverflowError(
            f"A component of {max_abs} is too large for a scale of {settings.scale}"
        )

    padding = array_repeat(
        lit(0).cast("bigint"), subvector_dim * settings.parts - size(embedding)
    )
    vector = concat(transform(embedding, lambda x: floor(x * settings.scale)), padding)
    other_columns = vectors.drop("embedding", "code", "error", "evaluated").columns
    return (
        valid_df.select(
            struct(*(f"`{name}`" for name in other_columns)).alias("row"),
            vector.alias("vector"),
        ),
        subvector_dim,
    )


def _with_pivot_distances(df: DataFrame, pivots: list[np.ndarray]) -> DataFrame:
    @arrow_udf("array<float>")
    def compute_pivot_distances(vectors: pa.Array) -> pa.Array:
        return as_lists(
            np.hstack(
                list(
                    map(
                        pivot_distances,
                        np.hsplit(as_matrix(vectors), len(pivots)),
                        pivots,
                    )
                )
            )
        )

    return df.withColumn("to_pivots", compute_pivot_distances("vector"))


def _assign_nearest_entries(
    batches: Iterable[pa.RecordBatch], codebooks: np.ndarray, pivots: list[np.ndarray]
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[NearestResult]]]:
    """Yield each batch with its subvectors and their nearest codebook entries, per subspace."""
    entry_distances = list(map(pivot_distances, codebooks, pivots))
    for batch in batches:
        subvectors, distances = (
            np.hsplit(as_matrix(batch[name]), len(codebooks))
            for name in ("vector", "to_pivots")
        )
        yield batch, subvectors, list(
            map(nearest_entries, subvectors, distances, codebooks, entry_distances)
        )


def _update_codebooks(
    df: DataFrame, codebooks: np.ndarray, pivots: list[np.ndarray]
) -> np.ndarray:
    """Return the codebooks after one Lloyd iteration. A `cell` holds an entry's sum for one dimension, or its count."""
    shape = (*codebooks.shape[:2], codebooks.shape[2] + 1)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(shape, np.int64)
        for batch, subvectors, nearest in _assign_nearest_entries(
            batches, codebooks, pivots
        ):
            for codebook_cells, points, assignments in zip(
                cells, subvectors, nearest, strict=True
            ):
                np.add.at(
                    codebook_cells,
                    assignments.entry,
                    np.column_stack([points, np.ones(len(batch), np.int64)]),
                )
        nonzero = np.flatnonzero(cells)
        yield pa.record_batch({"cell": nonzero, "amount": cells.flat[nonzero]})

    totals = (
        df.mapInArrow(sum_partition, "cell bigint, amount bigint")
        .groupBy("cell")
        .sum("amount")
        .toArrow()
    )
    cells = np.zeros(shape, np.int64)
    cells.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    sums, counts = cells[..., :-1], cells[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def _encode_vectors(
    df: DataFrame, codebooks: np.ndarray, pivots: list[np.ndarray]
) -> DataFrame:
    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, nearest in _assign_nearest_entries(batches, codebooks, pivots):
            entries, squared_errors, evaluated = map(
                np.column_stack, zip(*nearest, strict=True)
            )
            code = pa.array(map(bytes, entries.astype(np.uint8)), pa.binary())
            metrics = {
                "error": squared_errors.sum(axis=1),
                "evaluated": evaluated.sum(axis=1),
            }
            yield pa.record_batch({"row": batch["row"], "code": code, **metrics})

    new_fields = StructType.fromDDL("code binary, error bigint, evaluated bigint")
    return df.mapInArrow(
        encode_partition, StructType([df.schema["row"], *new_fields])
    ).select("row.*", *new_fields.names)
