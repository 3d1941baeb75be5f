"""Compare SentencePiece encoding with the reference library. Texts and small models are synthetic."""

import hashlib
import itertools
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import create_corpus_df, edge_case_rows, piece_model_path
from tests.support import row_multiset, physical_plan, read_table_rows
from tripleframe.llm import jobs, piece_bpe
from tripleframe.llm.piece_model import BYTE, NORMAL, UNKNOWN, PieceModel

FRAGMENTS = [
    "a",
    "aa",
    " ",
    " " * 15,
    "▁",
    "\n",
    "=",
    "-",
    "0",
    "the",
    "é",
    "𝔘",
    "<s>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def model():
    return jobs.load_default_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=piece_model_path())


def build_model_file(
    scores: dict[str, float], model_type: int = 2, adds_space: bool = True
) -> bytes:
    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, UNKNOWN),
        *(encode_piece(f"<0x{b:02X}>", 0, BYTE) for b in range(256)),
    ]
    pieces += (encode_piece(text, score, NORMAL) for text, score in scores.items())
    byte_fallback = b"\x98\x02\x01"
    preserve_whitespace = b"\x20\x00"
    trainer_spec = encode_field(2, bytes([0x18, model_type]) + byte_fallback)
    return b"".join(
        [
            *pieces,
            trainer_spec,
            encode_field(3, bytes([0x18, adds_space]) + preserve_whitespace),
        ]
    )


def encode_texts(texts, model):
    return piece_bpe.encode_block(pa.array(texts, pa.binary()), model).to_pylist()


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
)
def test_encode_matches_reference_for_arbitrary_text(model, library, texts):
    assert encode_texts(texts, model) == [library.encode(text) for text in texts]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.binary(max_size=12)))
def test_encode_matches_reference_for_invalid_utf8(model, library, texts):
    assert encode_texts(texts, model) == [library.encode(text) for text in texts]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 35, 229, 153, 132, 259]) | st.integers(0, 31999)
        )
    )
)
def test_decode_matches_reference_for_arbitrary_ids(model, library, id_lists):
    decoded = piece_bpe.decode_block(pa.array(id_lists, pa.list_(pa.int32())), model)
    assert decoded.to_pylist() == [
        library.decode(ids) if ids else "" for ids in id_lists
    ]


def test_encode_matches_reference_for_long_runs_and_words(model, library):
    fragments = ["a", "=", "-", " ", "ab", "あ"]
    counts = [*range(1, 135), 200_001]
    texts = [
        fragment * count + suffix
        for fragment in fragments
        for count in counts
        for suffix in ("", "x")
    ]
    texts.append("".join(random.Random(1).choices("acgt", k=100_000)))
    assert encode_texts(texts, model) == library.encode(texts)


@pytest.mark.parametrize("seed", range(40))
def test_encode_matches_reference_with_tied_and_unordered_scores(tmp_path, seed):
    rng = random.Random(seed)
    words = (
        "".join(word)
        for length in range(1, 5)
        for word in itertools.product("ab", repeat=length)
    )
    candidates = [
        *(prefix + word for word in words for prefix in ("", "▁")),
        "▁▁",
        "▁▁▁",
        "▁▁▁▁",
    ]
    scores = {
        text: -rng.randrange(8) for text in ["a", "b", "▁", *rng.sample(candidates, 40)]
    }
    (path := tmp_path / "small.model").write_bytes(
        build_model_file(scores, adds_space=seed % 2 == 0)
    )
    fragments = ["a", "b", "ab", "aaaa", " ", " " * 11, "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert encode_texts(texts, PieceModel.load(path)) == expected


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (build_model_file({"▁": 0}, model_type=1), "another type"),
        (build_model_file({"▁": 0, "a": 0, "a▁a": 0}), "span words"),
        (build_model_file({"▁": 0, "ab": 0}), "lacks a character"),
        (b"\x0a", "cut short"),
    ],
    ids=["unigram", "phrases", "gap", "cut"],
)
def test_rejects_unsupported_or_truncated_models(tmp_path, content, reason):
    (tmp_path / "other.model").write_bytes(content)
    with pytest.raises(ValueError, match=reason):
        PieceModel.load(tmp_path / "other.model")


def test_edge_case_rows_round_trip_without_shuffle(spark, model, library):
    result_df = piece_bpe.decode(
        piece_bpe.encode(create_corpus_df(spark, edge_case_rows()), model), model
    )
    expected = [
        (i, library.encode(text or ""), text or "", "extra")
        for i, text, _ in edge_case_rows()
    ]
    assert row_multiset(
        result_df.select("doc_id", "token_ids", "decoded", "`meta.url`")
    ) == row_multiset(expected)
    assert "Exchange" not in physical_plan(result_df)


def test_empty_input_returns_no_rows(spark, model):
    assert not piece_bpe.round_trip(create_corpus_df(spark, []), model).collect()


def test_decode_handles_null_empty_and_out_of_range_ids(spark, model, library):
    id_lists = [None, [], [None, -5, 10**9, *library.encode("ok")]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "token_ids array<int>")
    assert [row.decoded for row in piece_bpe.decode(df, model).collect()] == [
        "",
        "",
        "ok",
    ]


def test_job_digests_match_reference(spark, data_dir, library):
    def build_expected_row(row):
        ids = library.encode(row["text"] or "")
        digest_inputs = (",".join(map(str, ids)), library.decode(ids) if ids else "")
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(s.encode()).hexdigest() for s in digest_inputs),
        )

    expected = map(build_expected_row, read_table_rows(data_dir, "documents"))
    assert row_multiset(jobs.sentencepiece_round_trip(spark, data_dir)) == row_multiset(
        expected
    )
