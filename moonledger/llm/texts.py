"""Helpers for selecting text columns and applying Arrow kernels to them inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moonledger.functions.expressions import identifier
from moonledger.llm.segments import lengths_to_offsets, run_offsets
from moonledger.schemas import to_ddl
from moonledger.session import limit_arrow_batches

BATCH_BYTES = 1 << 20

TextKernel = Callable[[pa.StringArray], pa.Array]


def named(column: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(identifier(column))


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(named(column).cast("string"), F.lit("")))


def row_key(id_column: str, text_column: str) -> Column:
    """Hash the id and text into a 64-bit surrogate key that tolerates null ids, duplicate ids or duplicate texts."""
    return F.xxhash64(named(id_column), named(text_column).cast("string"))


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id``, ``row_key`` and ``text`` to avoid name collisions with intermediate columns."""
    key = row_key(id_column, text_column).alias("row_key")
    return docs.select(
        named(id_column).alias("doc_id"),
        key,
        named(text_column).cast("string").alias("text"),
    )


def broadcast_model[Model](spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a bounded-size model and its code. The returned getter deserializes it once per Python worker."""
    broadcast_var = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(model)})

    def get_model() -> Model:
        if "model" not in broadcast_var.value:
            broadcast_var.value["model"] = cloudpickle.loads(
                broadcast_var.value.pop("packed")
            )
        return broadcast_var.value["model"]

    return get_model


def batch_by_bytes(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.StringArray]:
    """Split texts into consecutive batches of similar byte size, each at most ``batch_bytes`` plus one text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    num_batches = -(-offsets[-1] // batch_bytes)
    for start, end in pairwise(
        run_offsets(offsets[:-1] * num_batches // max(offsets[-1], 1))
    ):
        yield texts[start:end].cast(pa.string())


def apply_to_text(
    docs: DataFrame,
    kernel: TextKernel,
    column: str,
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``kernel`` to a text column as a scalar Arrow UDF, in batches of about ``batch_bytes``.

    Sets the session's Arrow batch size limit to 4 MB unless a limit is already configured.
    """
    limit_arrow_batches(docs.sparkSession)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        results = []
        for batch in batch_by_bytes(texts, batch_bytes):
            results.append(kernel(batch))
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_batches, return_type)(sanitize_text(column))


def with_text_fields(
    docs: DataFrame,
    kernel: Callable[[pa.StringArray], tuple],
    column: str,
    fields: Mapping[str, str],
) -> DataFrame:
    """Add the kernel's output arrays as the columns in ``fields``, overwriting existing columns of the same name."""
    names = list(fields)
    struct_col = apply_to_text(
        docs,
        lambda texts: pa.StructArray.from_arrays(kernel(texts), names),
        column,
        to_ddl(fields),
    )
    return docs.withColumns({name: struct_col[name] for name in names})
