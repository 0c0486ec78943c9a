"""Linear algebra on tall-and-skinny matrices, stored as one short `vector` array per row."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def gram_matrix(df: DataFrame, width: int) -> np.ndarray:
    """Compute the width-by-width Gram matrix `A.T @ A`, where each `vector` is a row of A."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            block = _as_matrix(batch, width)
            total += block.T @ block
        yield pa.record_batch({"at": np.arange(total.size), "product": total.ravel()})

    partial_sums = df.select("vector").mapInArrow(
        aggregate_partition, "at bigint, product double"
    )
    gram = np.zeros(width * width)
    for idx, product in partial_sums.groupBy("at").sum("product").collect():
        gram[idx] = product
    return gram.reshape(width, width)


def times(df: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Return (page, vector) with each vector right-multiplied by a small local matrix."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            product = _as_matrix(batch, len(matrix)) @ matrix
            offsets = np.arange(len(batch) + 1) * matrix.shape[1]
            vectors = pa.ListArray.from_arrays(offsets, product.ravel())
            yield pa.record_batch({"page": batch["page"], "vector": vectors})

    return df.mapInArrow(multiply, "page int, vector array<double>")


def _as_matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(-1, width)
