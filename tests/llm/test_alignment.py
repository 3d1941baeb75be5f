"""Test token alignment on synthetic texts against a reference built on both tokenizer libraries."""

import hashlib
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    load_reference_tokenizer,
    create_corpus_df,
    edge_case_rows,
    piece_model_path,
)
from tests.support import row_multiset, physical_plan, read_table_rows
from tripleframe.llm import jobs
from tripleframe.llm.alignment import Tokenizer, align_tokens
from tripleframe.llm.link_counts import count_pairs, score_links
from tripleframe.storage import materialize

TEXTS = [
    "Tokenizers disagree about unbelievably long words",
    "<|endoftext|> and <s> are plain text",
    "a real ▁ comes back as a space, so this text has no tokens",
    "  two spaces, 12345 and 😀 日本語\n",
    "=" * 700 + " " + "a" * 300,
]
REPORT_COLUMNS = [
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
]


@pytest.fixture(scope="module")
def tokenizers():
    vocabulary = jobs.load_default_vocabulary()
    model = jobs.load_default_piece_model()
    return Tokenizer.byte_level(vocabulary), Tokenizer.sentence_pieces(model)


@pytest.fixture(scope="module")
def plain_groups():
    """Return a reference aligner that ends a group wherever both tokenizations share a byte offset."""
    tokenizer_a = load_reference_tokenizer()
    tokenizer_b = SentencePieceProcessor(model_file=piece_model_path())
    tokenizer_a.encode_special_tokens = True

    def piece_byte_length(token_id: int) -> int:
        piece = tokenizer_b.id_to_piece(token_id).replace("▁", " ")
        return 1 if tokenizer_b.is_byte(token_id) else len(piece.encode())

    def align(text: str | None) -> list[tuple[list[int], list[int]]]:
        if not text or "▁" in text:
            return []
        a_ids = tokenizer_a.encode(" " + text, add_special_tokens=False).ids
        b_ids = iter(tokenizer_b.encode(text))
        groups = []
        offset_diff = 0
        for a_id in a_ids:
            groups += [] if offset_diff else [([], [])]
            groups[-1][0].append(a_id)
            offset_diff += len(tokenizer_a.id_to_token(a_id))
            while offset_diff > 0:
                groups[-1][1].append(b_id := next(b_ids))
                offset_diff -= piece_byte_length(b_id)
        return groups

    return align


def reference_reports(documents, align) -> list[tuple]:
    alignments = [(doc_id, align(text)) for doc_id, text in documents]
    links = [
        [link for a, b in groups for link in product(a, b)] for _, groups in alignments
    ]
    counts = Counter(pair for doc_links in links for pair in set(doc_links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(doc_links),
            sum(counts[link] == max_counts[link[0]] for link in doc_links),
            sum(counts[link] for link in doc_links),
            ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
        )
        for (doc_id, groups), doc_links in zip(alignments, links)
    ]


def test_edge_case_scores_are_independent_of_broadcast_limit(
    spark, tokenizers, plain_groups
):
    rows = [
        *edge_case_rows(),
        *((doc_id, text, "a") for doc_id, text in enumerate(TEXTS)),
    ]
    aligned_df = materialize(align_tokens(create_corpus_df(spark, rows), *tokenizers))
    counts_df = materialize(count_pairs(aligned_df))
    expected = [
        (*row, "extra")
        for row in reference_reports([row[:2] for row in rows], plain_groups)
    ]
    for broadcast_limit in (0, 1500, 10**6):
        scored_df = score_links(aligned_df, counts_df, broadcast_limit)
        assert row_multiset(
            scored_df.select(*REPORT_COLUMNS, "`meta.url`")
        ) == row_multiset(expected)


def test_ids_and_group_sizes_match_reference_without_shuffle(
    spark, tokenizers, plain_groups
):
    aligned_df = align_tokens(
        create_corpus_df(spark, [(1, text, "a") for text in TEXTS]), *tokenizers
    )
    assert "Exchange" not in physical_plan(aligned_df)
    for row in aligned_df.collect():
        groups = plain_groups(row.text)
        for side, (ids, sizes) in enumerate(
            [(row.a_ids, row.a_sizes), (row.b_ids, row.b_sizes)]
        ):
            assert ids == [token_id for group in groups for token_id in group[side]]
            assert sizes == [len(group[side]) for group in groups]
        links = Counter(a << 32 | b for group in groups for a, b in product(*group))
        assert list(zip(row.pairs, row.pair_links)) == sorted(links.items())


def test_group_spanning_entire_text_avoids_cartesian_expansion(spark):
    def make_stub_tokenizer(ids: list[int]) -> Tokenizer:
        token_lists = pa.array([ids], pa.list_(pa.int32()))
        return Tokenizer(lambda _: token_lists, pa.array([b" ", b" a", b"aa", b"a"]))

    n = 200_000
    even_tokenizer = make_stub_tokenizer([0, *[2] * n])
    odd_tokenizer = make_stub_tokenizer([1, *[2] * (n - 1), 3])
    (row,) = align_tokens(
        create_corpus_df(spark, [(1, "aa" * n, "a")]), even_tokenizer, odd_tokenizer
    ).collect()
    assert (row.n_groups, len(row.pairs)) == (1, 6)
    assert row.n_links == sum(row.pair_links) == (n + 1) ** 2


def test_all_pairs_tied_for_max_count_are_marked_best(spark):
    pairs = [
        [1 << 32 | 5, 1 << 32 | 6],
        [1 << 32 | 5, 1 << 32 | 6, 1 << 32 | 7],
        [9],
        None,
    ]
    aligned_df = spark.createDataFrame(
        [(doc_pairs,) for doc_pairs in pairs], "pairs array<long>"
    )
    expected = [(1, 5, 2, True), (1, 6, 2, True), (1, 7, 1, False), (0, 9, 1, True)]
    assert row_multiset(count_pairs(aligned_df)) == row_multiset(expected)


def test_empty_input_returns_no_links(spark, tokenizers):
    aligned_df = align_tokens(create_corpus_df(spark, []), *tokenizers)
    assert (
        not score_links(aligned_df, count_pairs(aligned_df))
        .select(*REPORT_COLUMNS)
        .collect()
    )


def test_job_reports_expected_digests(spark, data_root, plain_groups):
    sf_dir = str(data_root / "sf0.001")
    documents = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sf_dir, "documents")
    ]
    expected = (
        (*fields, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *fields, groups in reference_reports(documents, plain_groups)
    )
    assert row_multiset(jobs.token_alignment(spark, sf_dir)) == row_multiset(expected)
