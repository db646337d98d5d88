"""Product quantization: compress vectors to one byte per subvector.

Components are quantized to integers, each vector is split into equal-length subvectors, and each
subvector is replaced by the index of the nearest centroid in its subspace's codebook (`orchard`).
Codebooks are trained on all vectors. In each iteration, tasks compute partial sums per centroid, so
only codebook-sized aggregates are shuffled or collected to the driver. All arithmetic is on
integers, and results do not depend on row order or partitioning.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import SLICE_BYTES, map_arrays, iter_slices, to_struct_array
from daybook.llm.columns import with_struct_fields
from daybook.llm.orchard import OrchardIndex
from daybook.llm.vectors import (
    is_finite,
    to_list_array,
    to_padded_matrix,
    vector_column,
)

# The largest double that fits in a signed 64-bit integer.
MAX_QUANTIZED_VALUE = 2.0**63 - 1024


@dataclass(frozen=True)
class Codebooks:
    """Centroids stored as `entries[subspace, centroid, dimension]`, in units of 1 / `scale`."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Return a model fingerprint: the hash of all components as comma-separated decimals."""
        serialized = ",".join(map(str, self.entries.ravel().tolist()))
        return hashlib.sha256(serialized.encode()).hexdigest()

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Quantize and split vectors into an array indexed by subspace, vector and dimension."""
        n_parts, _, sub_dim = self.entries.shape
        bound = MAX_QUANTIZED_VALUE / self.scale
        quantized = np.floor(
            to_padded_matrix(vectors, n_parts * sub_dim).clip(-bound, bound)
            * self.scale
        )
        parts = quantized.clip(-MAX_QUANTIZED_VALUE, MAX_QUANTIZED_VALUE).reshape(
            len(vectors), n_parts, sub_dim
        )
        return np.ascontiguousarray(parts.swapaxes(0, 1), np.int64)

    def assign(
        self, vectors: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the subvectors, nearest centroid indices and squared distances per subspace."""
        n_parts, _, sub_dim = self.entries.shape
        parts = self.cut(vectors)
        max_abs = max(
            int(np.abs(values).max(initial=0)) for values in (parts, self.entries)
        )
        # Fall back to slower Python integers when int64 could overflow.
        dtype = np.int64 if 16 * max_abs**2 * n_parts * sub_dim < 2**63 else object
        for subvectors, centroids in zip(
            parts.astype(dtype, copy=False), self.entries.astype(dtype)
        ):
            yield subvectors, *OrchardIndex(centroids).nearest(subvectors)


def fit_codebooks(
    df: DataFrame,
    n_parts: int = 8,
    n_entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    id_col: str = "vec_id",
    embedding_col: str = "embedding",
) -> Codebooks:
    """Train codebooks with up to `rounds` k-means iterations, seeded with the lowest-ID vectors.

    Each component x is quantized to floor(`scale` * x), clipped to the int64 range. An iteration
    assigns every subvector to its nearest centroid (the first on a tie) and updates each centroid
    to the floored mean of its subvectors. Centroids of empty clusters are left unchanged.

    Vectors that are null or contain a null or non-finite value are skipped. The rest are
    zero-padded to the maximum length, rounded up to a multiple of `n_parts`. With fewer than
    `n_entries` vectors there is one centroid per vector, so empty input gives empty codebooks. Null
    IDs sort last, ties on ID are broken by vector, and rows are not deduplicated.
    """
    if n_parts < 1 or not 1 <= n_entries <= 256:
        raise ValueError(
            "A code has at least one part, and a codebook 1 to 256 entries."
        )
    vector = vector_column(df, embedding_col)
    valid_df = df.select(F.col(id_col).alias("id"), vector.alias("vector"))
    valid_df = valid_df.filter(is_finite(F.col("vector")))
    seed_rows = (
        valid_df.orderBy(F.asc_nulls_last("id"), "vector").limit(n_entries).collect()
    )
    sub_dim = math.ceil(
        (valid_df.agg(F.max(F.size("vector"))).first()[0] or 0) / n_parts
    )

    codebooks = Codebooks(np.zeros((n_parts, 0, sub_dim), np.int64), scale)
    seed_vectors = pa.array([row.vector for row in seed_rows], pa.list_(pa.float64()))
    codebooks = replace(codebooks, entries=codebooks.cut(seed_vectors))
    for _ in range(rounds if codebooks.entries.size else 0):
        new_centroids = _update_centroids(valid_df.select("vector"), codebooks)
        if np.array_equal(new_centroids, codebooks.entries):
            break
        codebooks = replace(codebooks, entries=new_centroids)
    return codebooks


def encode_vectors(
    df: DataFrame, codebooks: Codebooks, embedding_col: str = "embedding"
) -> DataFrame:
    """Add each vector's `code` (one byte per subvector) and squared `error` in quantized units.

    Rows whose vector is null or contains a null or non-finite value are dropped. Short vectors are
    zero-padded. Both columns are null if the vector is longer than the codebooks support or the
    codebooks are empty. An error that overflows int64 is null. Identical vectors get identical
    codes. No shuffle is required.
    """
    n_parts, n_entries, sub_dim = codebooks.entries.shape

    def encode(vectors: pa.ListArray) -> pa.Array:
        is_encodable = (vectors.value_lengths().to_numpy() <= n_parts * sub_dim) & (
            n_entries > 0
        )
        codes = np.zeros((len(vectors), n_parts), np.uint8)
        errors = np.full(len(vectors), -1)
        if is_encodable.any():
            _, nearest, distances = zip(*codebooks.assign(vectors.filter(is_encodable)))
            total = sum(distances)
            codes[is_encodable], errors[is_encodable] = np.stack(nearest, 1), np.where(
                total < 2**63, total, -1
            )
        packed = pa.array(
            codes.view(f"S{n_parts}").ravel(), pa.binary(n_parts), mask=~is_encodable
        )
        return to_struct_array(
            code=packed.cast(pa.binary()), error=pa.array(errors, mask=errors < 0)
        )

    vector = vector_column(df, embedding_col)
    encoded = map_arrays(vector, "code binary, error long", lambda: encode)
    return with_struct_fields(df.filter(is_finite(vector)), encoded)


def decode_vectors(
    df: DataFrame,
    codebooks: Codebooks,
    code_col: str = "code",
    output_col: str = "embedding",
) -> DataFrame:
    """Add the vector reconstructed from each code, or null if it is invalid for the codebooks."""
    n_parts, n_entries, sub_dim = codebooks.entries.shape

    def decode(codes: pa.Array) -> pa.Array:
        code_list = codes.fill_null(b"").to_pylist()
        is_valid = np.array(
            [len(code) == n_parts and max(code) < n_entries for code in code_list]
        )
        valid_codes = np.frombuffer(
            b"".join(codes.filter(is_valid).to_pylist()), np.uint8
        )
        parts = codebooks.entries[np.arange(n_parts), valid_codes.reshape(-1, n_parts)]
        vectors = to_list_array(
            parts.reshape(len(parts), n_parts * sub_dim) / codebooks.scale
        )
        return vectors.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    return df.withColumn(
        output_col, map_arrays(F.col(code_col), "array<double>", lambda: decode)
    )


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> np.ndarray:
    """Return the centroids after one k-means iteration. `cell` is a component's flat index."""
    shape = codebooks.entries.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, object)
        counts = np.zeros(shape, np.int64)
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_slices(batch["vector"], SLICE_BYTES)
        ):
            for subspace, (subvectors, nearest, _) in enumerate(
                codebooks.assign(chunk)
            ):
                order = np.argsort(nearest.astype(np.uint8), kind="stable")
                centroid_ids, offsets, sizes = np.unique(
                    nearest[order], return_index=True, return_counts=True
                )
                sums[subspace, centroid_ids] += np.add.reduceat(
                    subvectors[order], offsets
                ).astype(object)
                counts[subspace, centroid_ids] += sizes[:, None]
        cells = np.flatnonzero(counts)
        totals = pa.array(sums.ravel()[cells].tolist(), pa.decimal128(38, 0))
        yield pa.record_batch(
            {"cell": cells, "total": totals, "n": counts.ravel()[cells]}
        )

    partial_sums = vectors.mapInArrow(
        aggregate_partition, "cell long, total decimal(38,0), n long"
    )
    centroids = codebooks.entries.flatten()
    for cell, total, n in (
        partial_sums.groupBy("cell").agg(F.sum("total"), F.sum("n")).collect()
    ):
        centroids[cell] = int(total) // n
    return centroids.reshape(shape)
