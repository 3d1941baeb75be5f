from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import EX, row_multiset, physical_plan, quad, store
from tripleframe import read_triples, write_triples
from tripleframe.errors import OutputFormatError
from tripleframe.model import TERM_COLUMNS
from tripleframe.sinks.files import serialize_statements
from tripleframe.sources.turtle import parse_turtle
from tripleframe.storage import save_table

EDGE_CASE_STRINGS = [
    "",
    " ",
    '"',
    "\\",
    "\\n",
    "a\r\nb\r",
    "\t\x00\x85 ",
    "\ufeff🌍",
    '""" .\n',
    "$1",
]


def test_nquads_escapes_only_required_characters(spark):
    rows = [
        quad("a b", "p{}", '"x\\"\n\r\té', graph="_:g", datatype="t|"),
        quad("_:s", "p", '"v', graph="g", datatype="ignored", lang="en"),
        quad("s", "p", "_:o"),
    ]
    assert row_multiset(serialize_statements(store(spark, rows), "NQ")) == row_multiset(
        [
            (
                f'<{EX}a\\u0020b> <{EX}p\\u007B\\u007D> "x\\\\\\"\\n\\r\té"^^<{EX}t\\u007C> _:g .',
            ),
            (f'_:s <{EX}p> "v"@en <{EX}g> .',),
            (f"<{EX}s> <{EX}p> _:o .",),
        ]
    )


@pytest.mark.parametrize("ending", ["nt", "nq", "ttl"])
@settings(max_examples=3, deadline=None, database=None)
@given(texts=st.lists(st.text(), min_size=30, max_size=30))
def test_arbitrary_text_round_trips(spark, tmp_path_factory, ending, texts):
    rows = [
        quad(
            f"x:{text}",
            "p",
            f'"{text}',
            f"x:{text}" if ending == "nq" else None,
            f"x:{text}",
        )
        for text in texts + EDGE_CASE_STRINGS
    ]
    target = str(tmp_path_factory.mktemp("written") / f"out.{ending}")
    write_triples(store(spark, rows), target, ending)
    assert row_multiset(
        read_triples(spark, target, columns=TERM_COLUMNS)
    ) == row_multiset(row[:9] for row in rows)


def test_turtle_splits_skewed_subject_into_blocks_and_files_are_self_contained(
    spark, tmp_path
):
    rows = [quad("hub", "p", f'"{n % 9}') for n in range(25_000)]
    rows += [quad(f"s{n % 50}", "p", f"o{n}") for n in range(500)]
    write_triples(store(spark, rows).coalesce(2), str(tmp_path / "out"), "turtle")
    texts = [path.read_text() for path in Path(tmp_path / "out").glob("part-*")]
    assert row_multiset(
        row for text in texts for row in parse_turtle(text).rows
    ) == row_multiset(r[:9] for r in rows)
    assert 2 < sum(text.count(f"<{EX}hub>") for text in texts) < 10
    assert not any("@prefix" in text for text in texts)


def test_turtle_drops_unserializable_statements(spark):
    rows = [
        quad("_:a b", "p", "o"),
        quad("s", "p", "_:end."),
        quad("s", "p", '"v', lang="en_GB"),
    ]
    serialized_df = serialize_statements(
        store(spark, [*rows, quad("_:ok", "p", "o", lang="not a literal")]), "ttl"
    )
    assert row_multiset(serialized_df) == row_multiset([(f"_:ok <{EX}p> <{EX}o> .",)])


@pytest.mark.parametrize("rdf_format", [None, "nquads", "turtle"])
def test_serialization_avoids_shuffles_and_python_udfs(spark, rdf_format):
    serialized_df = serialize_statements(
        store(spark, [quad("s", "p", "o")]), rdf_format
    )
    assert not any(
        node in physical_plan(serialized_df) for node in ("Exchange", "Arrow", "Python")
    )


def test_turtle_chunk_and_file_sizes_are_bounded(spark, tmp_path):
    skewed_df = store(spark, [quad("hub", "p", '"' + "x" * 1000)] * 6000).coalesce(1)
    saved_df = save_table(skewed_df, f"{tmp_path}/table")
    assert (
        serialize_statements(saved_df, "ttl").selectExpr("max(length(text))").first()[0]
        < 270_000
    )
    write_triples(saved_df, f"{tmp_path}/out", "ttl")
    sizes = [path.stat().st_size for path in (tmp_path / "out").glob("part-*")]
    assert len(sizes) == 3 and max(sizes) < 2_200_000


def test_existing_target_is_replaced_only_in_overwrite_mode(spark, tmp_path):
    target = str(tmp_path / "out.nt")
    write_triples(store(spark, [quad("old", "p", "o")]), target, compression="gzip")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_triples(store(spark, []), target)
    assert read_triples(spark, target).count() == 1
    write_triples(store(spark, []), target, mode="overwrite")
    assert read_triples(spark, target).count() == 0


@pytest.mark.parametrize("rdf_format", ["trig", "xml", "jsonld", " nt", ""])
def test_rejects_unsupported_formats(spark, rdf_format):
    with pytest.raises(OutputFormatError, match="Unknown rdf_format"):
        serialize_statements(store(spark, []), rdf_format)


def test_turtle_file_size_is_bounded_when_input_size_is_large_or_unknown(
    spark, tmp_path
):
    df = store(
        spark, [quad(f"s{n}", "p", '"' + "x" * 10_000) for n in range(1000)]
    ).coalesce(1)
    write_triples(df, f"{tmp_path}/out.ttl", "ttl")
    sizes = [path.stat().st_size for path in (tmp_path / "out.ttl").glob("part-*")]
    assert len(sizes) == 3 and max(sizes) < 4_500_000
    assert read_triples(spark, f"{tmp_path}/out.ttl").count() == 1000
