import hashlib
import json
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import load_reference_tokenizer, create_corpus_df, edge_case_rows
from tests.support import row_multiset, physical_plan, read_table_rows
from tripleframe.llm import bpe, jobs

FRAGMENTS = [
    "a",
    "aa",
    " ",
    "\n",
    "=",
    "-",
    "0",
    "'s",
    "'LL",
    "é",
    "😀",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer()


def ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
)
def test_encoding_matches_tokenizers_library(vocabulary, library, texts):
    encoded = bpe.encode_block(pa.array(texts, pa.string()), vocabulary)
    assert encoded.to_pylist() == [ids(library, text) for text in texts]


def test_encodes_repeated_symbols_and_recent_unicode_characters(vocabulary, library):
    texts = [symbol * count for symbol in "a=0 " for count in (*range(1, 40), 20_001)]
    texts += ["a꟎'s", "\U00010940'll 1\U00011de02"]
    encoded = bpe.encode_block(pa.array(texts), vocabulary)
    assert encoded.to_pylist() == [ids(library, text) for text in texts]


def test_edge_case_rows_round_trip_without_shuffle(spark, vocabulary, library):
    result_df = bpe.decode(
        bpe.encode(create_corpus_df(spark, edge_case_rows()), vocabulary), vocabulary
    )
    expected = [
        (i, ids(library, text), text or "", "extra") for i, text, _ in edge_case_rows()
    ]
    assert row_multiset(
        result_df.select("doc_id", "token_ids", "decoded", "row")
    ) == row_multiset(expected)
    assert "Exchange" not in physical_plan(result_df)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert not bpe.decode(
        bpe.encode(create_corpus_df(spark, []), vocabulary), vocabulary
    ).collect()


def test_decode_handles_nulls_invalid_ids_and_partial_characters(
    spark, vocabulary, library
):
    partial_char_ids = ids(library, "😀")[:1]
    id_lists = [None, [], [None, -5, 10**9, *ids(library, "ok")], partial_char_ids]
    df = spark.createDataFrame(
        [(token_ids,) for token_ids in id_lists], "token_ids array<int>"
    )
    assert [r.decoded for r in bpe.decode(df, vocabulary).collect()] == [
        "",
        "",
        "ok",
        "�",
    ]


def test_rejects_unsupported_tokenizer_config(library, tmp_path):
    config = json.loads(library.to_str()) | {"normalizer": {"type": "Lowercase"}}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Vocabulary.load(tmp_path / "other.json")


def test_job_reports_expected_digests(spark, data_root, library):
    def build_expected_row(row):
        tokens = ids(library, row["text"])
        packed = struct.pack(f"<{len(tokens)}I", *tokens)
        decoded = library.decode(tokens, skip_special_tokens=False).encode()
        digests = (hashlib.sha256(data).hexdigest() for data in (packed, decoded))
        return row["doc_id"], len(tokens), *digests

    sf_dir = str(data_root / "sf0.001")
    expected = map(build_expected_row, read_table_rows(sf_dir, "documents"))
    assert row_multiset(jobs.bpe_round_trip(spark, sf_dir)) == row_multiset(expected)
