"""Tests that digests are equal if and only if the graphs are isomorphic."""

import random
from itertools import permutations

from tripleframe.operators import canonical
from tripleframe.operators.canonical import document_digests
from tripleframe.vocabulary import RDF, XSD


def groups(spark, files: list[tuple[str, str]]) -> list[int | None]:
    """Return, for each file, the index of the first file with the same digest."""
    rows = [(index, *file) for index, file in enumerate(files)]
    documents_df = spark.createDataFrame(
        rows, "file_id long, path string, content string"
    )
    digests_df = document_digests(documents_df)
    first_file_ids = dict(digests_df.select("file_id", "first_file_id").collect())
    return [first_file_ids.get(index) for index in range(len(files))]


def to_shuffled_turtle(edges, rng) -> tuple[str, str]:
    """Return the graph as a (path, Turtle text) pair with random labels and statement order."""
    labels = rng.sample(range(1_000), 200)
    lines = [f"_:n{labels[a]} <x:p> _:n{labels[b]} ." for a, b in edges]
    return "g.ttl", "\n".join(rng.sample(lines, len(lines)))


def cycle_edges(*sizes: int) -> list[tuple[int, int]]:
    offsets = [sum(sizes[:index]) for index in range(len(sizes))]
    return [
        (offset + n, offset + (n + 1) % size)
        for offset, size in zip(offsets, sizes)
        for n in range(size)
    ]


def test_digest_ignores_syntax_order_labels_and_duplicates(spark):
    xml = f"""<r:Description xmlns:r="{RDF}" xmlns:x="x:" x:q="w">
        <x:p xml:lang="en" x:q="v"/></r:Description>"""
    files = [
        ("a.ttl", '[ <x:p> [ <x:q> "v"@EN ]; <x:q> "w", "w" ] .'),
        (
            "b.nt",
            f'_:z <x:q> "v"@en .\n_:y <x:q> "w"^^<{XSD}string> .\n_:y <x:p> _:z .',
        ),
        ("c.rdf", xml),
        ("d.ttl", '[ <x:p> [ <x:q> "w" ]; <x:q> "v"@en ] .'),
        ("e.trig", "_:g { _:g <x:p> 1 }"),
        ("f.trig", "[] { [] <x:p> 1 }"),
        ("g.trig", "_:h { _:h <x:p> 1 }"),
        ("empty.ttl", ""),
        ("empty.nq", "# nothing"),
        ("lost.ttl", None),
    ]
    assert groups(spark, files) == [0, 0, 0, 3, 4, 5, 4, 7, 7, None]


def test_explicit_labels_do_not_collide_and_long_lists_and_cycles_terminate(spark):
    xml = f'<r:Description xmlns:r="{RDF}" xmlns:x="x:"><x:p r:nodeID="genid1"/></r:Description>'
    files = [
        ("a.ttl", f"_:{a} <x:p> _:{b} .")
        for a, b in (("x", "y"), ("x", "x"), ("b1", "B1"))
    ]
    lists = ["1 " * 20_000, "1 " * 20_000, "1 " * 9_999 + "2 " + "1 " * 10_000]
    lists += ["1 " * 10_000 + "2 " + "1 " * 9_999]
    files += [
        ("a.rdf", xml),
        *(("list.ttl", f"<x:s> <x:p> ( {items}) .") for items in lists),
    ]
    for step in (1, 7):
        cycle_lines = (f"_:n{n} <x:p> _:n{(n + step) % 2_000} ." for n in range(2_000))
        files.append(("ring.ttl", "\n".join(cycle_lines)))
    assert groups(spark, files) == [0, 1, 0, 0, 4, 4, 6, 7, 8, 8]


def test_cycles_are_never_collected_into_single_task(spark, monkeypatch):
    def fail_if_called(component):
        raise AssertionError("A whole ring went to one task")

    def make_cycle_file(predicates: str, step: int) -> tuple[str, str]:
        labels = [
            f"_:n{(n + step) * step % len(predicates)}"
            for n in range(len(predicates) + 1)
        ]
        lines = (
            f"{a} <x:{p}> {b} ." for a, p, b in zip(labels, predicates, labels[1:])
        )
        return "ring.ttl", "\n".join(lines)

    monkeypatch.setattr(canonical, "_break_part", fail_if_called)
    # The last two patterns differ only in the distance between their "r" edges.
    half_cycles = [
        "p" * 5_006,
        *("pq" * n + "r" + "pq" * (2_502 - n) + "r" for n in (1_000, 1_001)),
    ]
    files = [make_cycle_file(2 * half, step) for half in half_cycles for step in (1, 3)]
    files += [
        make_cycle_file("ppq", 1),
        make_cycle_file("ppq", 2),
        make_cycle_file("pp", 1),
    ]
    assert groups(spark, files) == [0, 0, 2, 2, 4, 4, 6, 6, 8]


def test_cycle_digest_is_independent_of_other_documents(spark):
    def compute_first_digest(*sizes: int) -> str:
        rows = [
            (n, *to_shuffled_turtle(cycle_edges(size), random.Random(4)))
            for n, size in enumerate(sizes)
        ]
        documents_df = spark.createDataFrame(
            rows, "file_id long, path string, content string"
        )
        return document_digests(documents_df).filter("file_id = 0").first().digest

    assert compute_first_digest(3) == compute_first_digest(3, 5)


def test_digest_distinguishes_highly_symmetric_graphs(spark):
    hub_edges = [(99, n) for n in range(12)]
    graphs = [
        cycle_edges(12),
        cycle_edges(6, 6),
        cycle_edges(3, 3, 6),
        cycle_edges(3, 3, 3, 3),
    ]
    graphs += [graph + hub_edges for graph in graphs]
    graphs += [list(permutations(range(9), 2)), [(n, n + 1) for n in range(60)]]
    graphs += [[(n // 2, n) for n in range(2, 128)]]
    rng = random.Random(1)
    files = [to_shuffled_turtle(graph, rng) for graph in graphs * 3]
    assert groups(spark, files) == list(range(len(graphs))) * 3


def test_random_graphs_match_brute_force_canonicalization(spark):
    rng = random.Random(2)
    candidate_edges = [(a, b) for a in range(4) for b in range(4)]
    graphs = [rng.sample(candidate_edges, rng.randint(2, 5)) for _ in range(400)]
    canonical_forms = [
        min(
            sorted((labels[a], labels[b]) for a, b in graph)
            for labels in permutations(range(4))
        )
        for graph in graphs
    ]
    files = [to_shuffled_turtle(graph, rng) for graph in graphs]
    assert groups(spark, files) == [
        canonical_forms.index(form) for form in canonical_forms
    ]
