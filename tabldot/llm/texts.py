"""Helpers shared by the text operators: byte-level word splitting, Arrow slices, row keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Lower-cases A-Z and leaves every other byte, so that UTF-8 text stays valid.
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: As ASCII_LOWER, and turns every ASCII byte that is neither a digit nor a letter into a space.
ASCII_WORDS = bytes(
    ASCII_LOWER[b] if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Each batch in slices of about ``max_bytes`` of text, with the texts as UTF-8 bytes.

    A null text counts as empty. A text longer than ``max_bytes`` is a slice of its own.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary())
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield (
                batch.slice(start, stop - start),
                [t or b"" for t in texts.slice(start, stop - start).to_pylist()],
            )
            start = stop
        # Otherwise the worker keeps it, beside all that its other libraries need.
        pa.default_memory_pool().release_unused()


def with_id(rows: DataFrame, others: str) -> T.StructType:
    """Schema of ``rows``' doc_id, whatever its type, and the other columns."""
    return T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL(others).fields])


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's content. Repeated rows share it, so they share one result."""
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0null")) for c in columns])


def in_share(hashed: Column, share: Column | float) -> Column:
    """Whether a 64-bit hash falls in the first ``share`` of all hashes, however small the share.

    The lowest 20 bits decide first, then the others.
    """
    others = F.shiftrightunsigned(hashed, 20) / 2.0**44
    return F.pmod(hashed, F.lit(1 << 20)) + others < share * F.lit(2.0**20)


def keep_lines(text: Column, deleted: Column) -> Column:
    """``text`` without the lines whose 0-based numbers stand, in order, in ``deleted``."""

    def cut(lines: Column) -> Column:
        edges = F.concat(F.array(F.lit(-1)), deleted, F.array(F.size(lines)))
        between = F.transform(
            F.sequence(F.lit(1), F.size(edges) - 1),
            lambda j: F.slice(
                lines, F.element_at(edges, j) + 2, F.element_at(edges, j + 1) - F.element_at(edges, j) - 1
            ),
        )
        return F.array_join(F.flatten(between), "\n")

    return F.transform(F.array(F.split(text, "\n")), cut)[0]
