"""Tests for sharded output, validated with a pure-Python blank node connectivity check."""

import hashlib
from collections import Counter, defaultdict

import pytest

from tests.support import row_multiset, quad, run_sql, store
from tripleframe.plans.exports.jobs import publish_bulk_shards
from tripleframe.plans.tables import load_equivalent_sql
from tripleframe.sinks.shards import write_shards
from tripleframe.sources.nquads import parse_nquads

# Maps the index of each term column that can hold a blank node to the index of its kind column.
KIND_INDEX_BY_TERM = {0: 6, 1: 7, 3: 8}


def blank_nodes(row: tuple) -> set[str]:
    return {
        row[term_idx]
        for term_idx, kind_idx in KIND_INDEX_BY_TERM.items()
        if row[kind_idx] == "bnode"
    }


def is_connected(rows: list[tuple]) -> bool:
    visited, remaining = blank_nodes(rows[0]), list(map(blank_nodes, rows))
    while adjacent := [nodes for nodes in remaining if nodes & visited]:
        remaining = [nodes for nodes in remaining if not nodes & visited]
        visited = visited.union(*adjacent)
    return not remaining


def validate_shards(shard_texts: list[str], max_lines: int) -> list[list[tuple]]:
    shards = [parse_nquads(text, graphs=True, strict=True).rows for text in shard_texts]
    shards_per_node = Counter(
        node for rows in shards for node in set().union(*map(blank_nodes, rows))
    )
    assert set(shards_per_node.values()) <= {1}
    assert all(0 < len(rows) <= max_lines or is_connected(rows) for rows in shards)
    assert len(shards) <= 1 + sum(map(len, shards)) / (max_lines / 2)
    return shards


def relabel_blank_nodes(row: tuple) -> tuple:
    terms = list(row[:9])
    for term_idx, kind_idx in KIND_INDEX_BY_TERM.items():
        if row[kind_idx] == "bnode":
            terms[term_idx] = hashlib.sha256(
                f"{row[9]}\n{row[term_idx]}".encode()
            ).hexdigest()
    return tuple(terms)


@pytest.mark.parametrize("max_lines", [7, 100])
def test_shards_are_bounded_and_do_not_split_blank_node_components(
    spark, tmp_path, max_lines
):
    chain = [quad(f"_:c{n}", "next", f"_:c{n + 1}") for n in range(150)]
    blank_graph_rows = [
        quad(f"s{n}", "p", f"_:o{n % 9}", graph="_:g") for n in range(60)
    ]
    multi_source_rows = [
        quad("s", "p", "_:x", source=f"{n % 70}.nq") for n in range(180)
    ]
    rows = [
        *[quad("hub", "p", '"a\nb')] * 333,
        *chain,
        *blank_graph_rows,
        *multi_source_rows,
        quad("s", "p", '"c1'),
    ]
    manifest_df = write_shards(store(spark, rows), str(tmp_path), max_lines)
    files = {path.name: path.read_text() for path in tmp_path.iterdir()}
    shards = validate_shards(list(files.values()), max_lines)
    assert row_multiset(row for shard in shards for row in shard) == row_multiset(
        map(relabel_blank_nodes, rows)
    )
    assert row_multiset(manifest_df) == row_multiset(
        (name, text.count("\n"), len(text)) for name, text in files.items()
    )


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert not write_shards(store(spark, []), str(tmp_path)).collect()
    assert not list(tmp_path.iterdir())


def test_publish_bulk_shards_matches_equivalent_sql(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    lines_by_shard = defaultdict(list)
    for shard, line in publish_bulk_shards(spark, input_dir).collect():
        lines_by_shard[shard].append(line)
    assert (
        len(
            validate_shards(
                ["\n".join(lines) for lines in lines_by_shard.values()], 10_000
            )
        )
        > 1
    )
    lines = row_multiset((line,) for lines in lines_by_shard.values() for line in lines)
    assert lines == run_sql(input_dir, load_equivalent_sql("sharded_lines"))[1]
