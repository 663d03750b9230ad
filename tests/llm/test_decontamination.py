import random
from fractions import Fraction

import pytest
import regex

from moonledger.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)


def benchmark(spark, rows):
    return documents(spark, rows).toDF("item_id", "text")


def shingles(text, width):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute_force(docs, items, threshold, width):
    shingled_items = [
        (item_id, item_shingles)
        for item_id, text in set(items)
        if (item_shingles := shingles(text, width))
    ]
    for doc_id, text in set(docs):
        doc_shingles = shingles(text, width)
        for item_id, item_shingles in shingled_items:
            if len(item_shingles & doc_shingles) >= Fraction(str(threshold)) * len(
                item_shingles
            ):
                yield doc_id, item_id, len(item_shingles), len(
                    item_shingles & doc_shingles
                ), len(item_shingles & doc_shingles) / len(item_shingles)


@pytest.mark.parametrize(("threshold", "width"), [(0.8, 5), (0.3, 3)])
def test_find_contamination_matches_brute_force(spark, threshold, width):
    rng = random.Random(0)
    items = [
        (item_id, generate_text(-item_id, rng.choice([5, 6, 9, 14, 24, 70, 300])))
        for item_id in range(1, 50)
    ]
    docs = []
    for doc_id in range(300):
        words = rng.choice(items)[1].split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.2, 1.2))])
        prefix = generate_text(1000 + doc_id, rng.choice([0, 3, 50, 2000]))
        docs.append((doc_id, f"{prefix} {excerpt} {generate_text(2000 + doc_id, 2)}"))
    expected = sort_rows(brute_force(docs, items, threshold, width))
    assert 50 < len(expected) and len({row[0] for row in expected}) < 300
    assert (
        collect_sorted_tuples(
            find_contamination(
                documents(spark, docs), benchmark(spark, items), threshold, width
            )
        )
        == expected
    )


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    item = "Which of these nine words is the odd one"
    items = [*enumerate(EDGE_CASE_TEXTS), (7, item), (7, item), (None, item.upper())]
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 30)),
        (10, generate_text(2, 30)),
        (13, item.removesuffix(" odd one")),
    ]
    contaminated = [
        (None, item),
        *[(10, "WHICH, of these\nnine — words is (the) odd one?")] * 2,
        (11, f"{generate_text(3, 300_000)} {item}"),
        (12, item.removesuffix(" one")),
    ]
    docs, benchmark_items = map(
        with_clashing_columns,
        (documents(spark, clean + contaminated), benchmark(spark, items)),
    )
    full_matches = [
        (doc_id, item_id, 5, 5, 1.0)
        for doc_id in (None, 10, 11)
        for item_id in (7, None)
    ]
    assert collect_sorted_tuples(
        find_contamination(docs, benchmark_items)
    ) == sort_rows([*full_matches, (12, 7, 5, 4, 0.8), (12, None, 5, 4, 0.8)])
    decontaminated = drop_contaminated(docs, benchmark_items)
    assert decontaminated.columns == docs.columns
    assert collect_sorted_tuples(decontaminated, "doc_id", "text") == sort_rows(clean)


def test_empty_corpus_or_benchmark_has_no_matches(spark):
    rows = [(1, generate_text(1, 20))]
    assert find_contamination(documents(spark, []), benchmark(spark, rows)).isEmpty()
    assert (
        collect_sorted_tuples(
            drop_contaminated(documents(spark, rows), benchmark(spark, []))
        )
        == rows
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="above 0"):
        find_contamination(documents(spark, []), benchmark(spark, []), threshold=0)
