"""Tests that results are unchanged when tasks fail mid-execution and are retried."""

import pytest
from pyspark import TaskContext

from tests.support import row_multiset, quad, store
from tripleframe import read_triples, write_triples
from tripleframe.operators.dictionary import encode_graph, statement_terms
from tripleframe.operators.ordering import add_row_number
from tripleframe.storage import materialize_with_count

ROWS = [quad(f"s{n % 7}", "p", f'"{n:03}') for n in range(200)]


@pytest.fixture
def flaky(spark):
    """Return a quads DataFrame whose tasks emit all rows, then fail on their first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test")

    statements_df = store(spark, ROWS)
    return statements_df.mapInArrow(fail_first_attempt, statements_df.schema)


def test_retries_do_not_inflate_materialized_count(flaky):
    materialized_df, count = materialize_with_count(flaky)
    assert count == len(ROWS) and row_multiset(materialized_df) == row_multiset(ROWS)


def test_statements_are_written_exactly_once(spark, flaky, tmp_path):
    write_triples(flaky, f"{tmp_path}/out.ttl", "turtle")
    assert row_multiset(read_triples(spark, f"{tmp_path}/out.ttl")) == row_multiset(
        row[:6] for row in ROWS
    )


def test_term_ids_and_row_numbers_are_consistent_across_retries(spark, flaky, tmp_path):
    decoded_df = encode_graph(flaky, str(tmp_path), hash_bits=6).decoded()
    assert row_multiset(decoded_df.collect()) == row_multiset(
        statement_terms(store(spark, ROWS)).collect()
    )
    numbered_df = add_row_number(flaky, "predicate", ["object"], "place").select(
        "object", "place"
    )
    assert row_multiset(numbered_df) == row_multiset(
        (f"{n:03}", n + 1) for n in range(200)
    )
