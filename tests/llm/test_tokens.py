import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from moonledger.llm import tokens
from moonledger.llm.queries import document_token_counts
from moonledger.llm.tokens import (
    SplittingEncoder,
    default_tokenizer_path,
    load_encoder,
    with_token_counts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\x85",
    "\u3000",
    "\x1c",
    "'s",
    "'",
    "ll",
    "a",
    "É",
    "é",
    "7",
]
EDGE_CASE_FRAGMENTS += [
    ".",
    ",!",
    "<|endoftext|>",
    "<|",
    "日本",
    "🙂",
    " the",
    "\u0301",
]


@pytest.fixture(scope="module")
def encoder():
    return load_encoder()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer_path())


def assert_same_encoding(encoder, reference_tokenizer, texts):
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids, offsets = encoder.ids(pa.array(texts, pa.string()))
    assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == expected
    assert encoder.lengths(pa.array(texts, pa.string())).tolist() == list(
        map(len, expected)
    )


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=20
        ).map("".join),
        max_size=4,
    )
)
def test_splitting_at_safe_boundaries_preserves_token_ids(encoder, library, texts):
    assert isinstance(encoder, SplittingEncoder)
    assert_same_encoding(encoder, library, texts)


def test_cache_eviction_preserves_token_ids(library, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_PIECES", 40)
    small_cache_encoder = load_encoder()
    for seed in range(5):
        assert_same_encoding(small_cache_encoder, library, [generate_text(seed, 500)])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_splitting_at_word_boundaries_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "_PART_CHARACTERS", 1)
    path = str(Path(default_tokenizer_path()).with_name(name))
    chunking_encoder = load_encoder(path)
    reference_tokenizer = (
        SentencePieceProcessor(model_file=path)
        if name.endswith(".model")
        else Tokenizer.from_file(path)
    )
    assert chunking_encoder.parts_between_words
    fragments = st.sampled_from(
        [*EDGE_CASE_FRAGMENTS, "a b", "ΟΣ Σ", "▁", "<s>"]
    ) | st.text(max_size=3)

    @settings(deadline=None, max_examples=500)
    @given(st.lists(st.lists(fragments, max_size=20).map("".join), max_size=4))
    def assert_matches_reference(texts):
        ids, offsets = chunking_encoder.ids(pa.array(texts, pa.string()))
        expected = [
            getattr(encoded, "ids", encoded)
            for encoded in map(reference_tokenizer.encode, texts)
        ]
        assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == expected

    assert_matches_reference()


def test_added_token_with_space_disables_word_boundary_splitting(tmp_path):
    tokenizer = Tokenizer.from_file(
        str(Path(default_tokenizer_path()).with_name("word_bpe_49k.json"))
    )
    tokenizer.add_tokens(["new york"])
    tokenizer.save(str(tmp_path / "phrases.json"))
    assert not load_encoder(str(tmp_path / "phrases.json")).parts_between_words


def test_unrecognized_tokenizer_does_not_split_or_truncate_input(tmp_path):
    config = json.loads(Path(default_tokenizer_path()).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))
    config["truncation"] = {
        "max_length": 2,
        "stride": 0,
        "strategy": "LongestFirst",
        "direction": "Right",
    }
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    assert_same_encoding(
        load_encoder(str(tmp_path / "prefixed.json")),
        reference_tokenizer,
        ["one.two\nthree four"],
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_edge_case_token_counts_match_reference(spark, name):
    path = str(Path(default_tokenizer_path()).with_name(name))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x" * 50_000),
        (7, generate_text(0, 60_000)),
        *[(8, "a <|endoftext|> b")] * 2,
    ]
    texts = [text or "" for _, text in rows]
    if name.endswith(".model"):
        encoded = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        encoded = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    docs = with_clashing_columns(documents(spark, rows))
    expected = [(doc_id, len(ids)) for (doc_id, _), ids in zip(rows, encoded)]
    assert collect_sorted_tuples(
        with_token_counts(docs, path), "doc_id", "n_tokens"
    ) == sort_rows(expected)
    assert with_token_counts(docs.limit(0), path).isEmpty()


def test_document_token_counts_match_reference_on_sample_data(
    spark, data_root, library
):
    docs = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    counts = map(len, library.encode_batch(docs["text"], add_special_tokens=False))
    sizes = (len(text.encode()) for text in docs["text"])
    expected = [
        (doc_id, size, count, count > 512)
        for doc_id, size, count in zip(docs["doc_id"], sizes, counts)
    ]
    assert collect_sorted_tuples(
        document_token_counts(spark, str(data_root / "sf0.001"))
    ) == sort_rows(expected)
