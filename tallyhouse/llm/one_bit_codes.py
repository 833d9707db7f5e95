"""One-bit vector quantisation with a random rotation, and block-wise top-k search over the codes.

The estimator and its error bound follow Gao and Long, "RaBitQ: Quantizing High-Dimensional
Vectors with a Theoretical Error Bound" (2024).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import run_offsets, expand_runs

CODE_COLUMNS = "code binary, scale double, error double"

_CELLS_PER_CHUNK = 2**19


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, zero-padded or truncated to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


@dataclass(frozen=True)
class Quantiser:
    """Encodes a vector as the sign bits of its rotated residual from ``centre``."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, min_bits: int, seed: int) -> "Quantiser":
        """Create a quantiser centred on ``centre`` with a seeded random rotation.

        Rotating into more dimensions than the vectors have gives longer, more accurate codes.
        """
        num_bits = -(-max(min_bits, len(centre), 1) // 64) * 64
        gaussian = np.random.default_rng(seed).standard_normal((num_bits, len(centre)))
        return cls(centre, np.linalg.qr(gaussian)[0].T)

    def add_codes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append the packed sign bits of each ``embedding`` and two correction factors.

        For a unit query, ``scale`` converts its inner product with the signs into an unbiased
        estimate of its inner product with the residual, and ``error`` bounds the standard
        deviation of that estimate.
        """
        num_bits = self.rotation.shape[1]
        for batch in batches:
            residuals = to_matrix(batch["embedding"], len(self.centre)) - self.centre
            norms, directions = _norms_and_unit_vectors(residuals @ self.rotation)
            cosine = np.maximum(np.abs(directions).sum(axis=1), 1) / np.sqrt(num_bits)
            error = (
                norms * np.sqrt(np.maximum(1 - cosine**2, 0) / (num_bits - 1)) / cosine
            )
            codes = pa.array(
                map(bytes, np.packbits(directions > 0, axis=1)), pa.binary()
            )
            columns = [*batch.columns, codes, norms / cosine / np.sqrt(num_bits), error]
            yield pa.record_batch(
                columns, [*batch.schema.names, "code", "scale", "error"]
            )

    def search(
        self, queries: pa.Table, block: pa.Table, k: int, confidence: float
    ) -> pa.Table:
        """Return each query's top ``k`` rows in a block with exact scores, excluding self-matches.

        The rows with the ``k`` highest estimates are scored exactly to set a threshold. Other rows
        are pruned unless their estimate is within ``confidence`` times its error of that threshold.
        """
        ids = block["vec_id"].to_numpy()
        query_ids = queries["vec_id"].to_numpy()
        results = [(query_ids[:0], ids[:0], np.zeros(0))]
        if len(ids):
            vectors = to_matrix(block["embedding"], len(self.centre))
            query_vectors = to_matrix(queries["embedding"], len(self.centre))
            packed = np.frombuffer(b"".join(block["code"].to_pylist()), np.uint8)
            signs = (
                np.unpackbits(packed).reshape(len(ids), -1).astype(np.float32) * 2 - 1
            )
            scales = block["scale"].to_numpy()
            margins = confidence * block["error"].to_numpy()
            chunk_size = max(1, _CELLS_PER_CHUNK // len(ids))
            for start in range(0, len(query_vectors), chunk_size):
                chunk = query_vectors[start : start + chunk_size]
                chunk_ids = query_ids[start : start + chunk_size]
                norms, unit_queries = _norms_and_unit_vectors(chunk)
                estimates = (
                    (unit_queries @ self.rotation).astype(np.float32) @ signs.T
                ) * scales
                estimates += (unit_queries @ self.centre)[:, None]
                is_not_self = chunk_ids[:, None] != ids
                estimates[~is_not_self] = -np.inf
                thresholds = _top_k_thresholds(estimates, chunk, vectors, k) / np.where(
                    norms > 0, norms, 1
                )
                is_candidate = (
                    estimates + margins
                    >= (thresholds - np.abs(thresholds) * 1e-6)[:, None]
                )
                query_idx, row_idx = np.divmod(
                    np.flatnonzero(is_candidate & is_not_self), len(ids)
                )
                scores = _inner_products(chunk, vectors, query_idx, row_idx)
                results.append(_top_k(chunk_ids[query_idx], ids[row_idx], scores, k))
        columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
        return pa.table(columns, ["query_id", "vec_id", "score"])


def _norms_and_unit_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return norms, vectors / np.where(norms > 0, norms, 1)[:, None]


def _top_k_thresholds(
    estimates: np.ndarray, queries: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return a lower bound on each query's ``k``-th best score.

    Sets the top ``k`` estimates to infinity in place, so those rows are never pruned.
    """
    if len(vectors) <= k:
        return np.full(len(queries), -np.inf)
    row_idx = np.argpartition(estimates, -k, axis=1)[:, -k:].ravel()
    query_idx = np.arange(len(queries)).repeat(k)
    estimates[query_idx, row_idx] = np.inf
    return (
        _inner_products(queries, vectors, query_idx, row_idx).reshape(-1, k).min(axis=1)
    )


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, query: np.ndarray, row: np.ndarray
) -> np.ndarray:
    """Compute the inner product for each ``(query, row)`` index pair.

    The summation order is the same for every pair, so identical vectors tie exactly.
    """
    chunk_size = max(1, _CELLS_PER_CHUNK // 16 // vectors.shape[1])
    scores = np.zeros(len(row))
    for start in range(0, len(row), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = (queries[query[chunk]] * vectors[row[chunk]]).sum(axis=1)
    return scores


def _top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores, query_ids))
    _, ranks = expand_runs(np.diff(run_offsets(query_ids[order])))
    top_idx = order[ranks < k]
    return query_ids[top_idx], ids[top_idx], scores[top_idx]
