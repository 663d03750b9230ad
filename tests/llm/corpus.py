"""Synthetic text and DataFrame helpers for testing the corpus operators."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Names that the operators use for intermediate or output columns.
COLLIDING_COLUMNS = """row_key set_id size tokens words position positions hash shingle item_id label draw score severity grade
    toxic secrets n_tokens block ids start length offset mixture lang_pred component_id key _salt""".split()

EDGE_CASE_TEXTS = [None, "", " \t\n", "word", "🙂 ﷽ \x00 é", "1234 5678"]


def generate_text(seed, num_words, syllables="ka lo mi nu pe ra si to vu we".split()):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) pairs."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
        )
    )


def with_clashing_columns(frame):
    """Add placeholder columns whose names collide with the operators' intermediate and output columns."""
    return frame.selectExpr(
        "*",
        *(
            f"'clash' AS {name}"
            for name in COLLIDING_COLUMNS
            if name not in frame.columns
        ),
    )


def collect_sorted_tuples(frame, *columns):
    """Collect rows as tuples in a deterministic, null-safe order."""
    return sort_rows(map(tuple, frame.select(*columns or frame.columns).collect()))


def sort_rows(rows):
    """Sort rows in a deterministic, null-safe order."""
    return sorted(rows, key=repr)
