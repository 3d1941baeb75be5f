"""Canonically label one connected component of a graph by individualization-refinement."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from hashlib import sha256

# The hash of a statement's non-blank terms, and the blank node (or None) at each position.
Statement = tuple[str, tuple[str | None, ...]]
Colours = dict[str, str]


def break_ties(
    statements: set[Statement], colours: Colours, members: set[str], depth: int = 0
) -> tuple[str, Colours]:
    """Return the component's canonical hash and a colouring that is unique for each member.

    Interchangeable components get the same hash. Each node of the smallest colour class is
    individualized in turn, and the result with the smallest hash is chosen. Two equal results
    reveal an automorphism, which is used to skip nodes in the orbit of one already tried.
    """
    class_sizes = Counter(colours[node] for node in members)
    target_colour = min(class_sizes, key=lambda colour: (class_sizes[colour], colour))
    colourings: dict[str, Colours] = {}
    automorphisms, covered = [], set()
    first, *others = (node for node in members if colours[node] == target_colour)
    for node in (first, *others):
        if node in covered or (
            node != first and _is_swap_automorphism(statements, first, node)
        ):
            continue
        colouring = _individualize_node(statements, colours, node, depth)
        previous = colourings.setdefault(
            _form(statements, colouring, colours), colouring
        )
        node_by_colour = {colour: other for other, colour in previous.items()}
        automorphisms.append(
            {other: node_by_colour[colouring[other]] for other in members}
        )
        frontier = covered | {node}
        while frontier:
            covered |= frontier
            frontier = {
                mapping[other] for mapping in automorphisms for other in frontier
            } - covered
    return min(colourings.items())


def _is_swap_automorphism(statements: set[Statement], node_a: str, node_b: str) -> bool:
    swap = {node_a: node_b, node_b: node_a}
    return all(
        (s, tuple(swap.get(n, n) for n in nodes)) in statements
        for s, nodes in statements
    )


def _individualize_node(
    statements: set[Statement], colours: Colours, node: str, depth: int
) -> Colours:
    incidence = defaultdict(list)
    for statement in statements:
        for other in _nodes([statement]):
            incidence[other].append(statement)
    colours = _refine_colours(
        incidence, colours | {node: _hash(colours[node], depth)}, {node}, depth
    )
    class_sizes = Counter(colours.values())
    form_counts = Counter()
    for members in _tied_components(
        incidence, {other for other in colours if class_sizes[colours[other]] > 1}
    ):
        subgraph = {statement for member in members for statement in incidence[member]}
        local_colours = {other: colours[other] for other in _nodes(subgraph)}
        form, local_colours = break_ties(subgraph, local_colours, members, depth + 1)
        form_counts[form] += 1
        colours |= {
            member: _hash(form, form_counts[form], local_colours[member])
            for member in members
        }
    return colours


def _refine_colours(
    incidence: dict, colours: Colours, changed: set[str], depth: int
) -> Colours:
    """Split colour classes by their statements with just-recoloured nodes, until a fixed point.

    Only those statements are visited, and part of each class keeps its colour, so refining a cycle
    takes time linear in its length.
    """
    class_sizes = Counter(colours.values())
    while changed:
        signatures = defaultdict(list)
        splits = defaultdict(lambda: defaultdict(list))
        for terms_hash, nodes in {
            statement for node in changed for statement in incidence[node]
        }:
            signature = _hash(terms_hash, *map(colours.get, nodes))
            for position, node in enumerate(nodes):
                signatures[node].append((position, signature))
        for node in signatures.keys() - {None}:
            splits[colours[node]][_hash(sorted(signatures[node]))].append(node)
        changed = set()
        for colour, groups in splits.items():
            if sum(map(len, groups.values())) == (size := class_sizes[colour]):
                del groups[
                    max(
                        groups,
                        key=lambda signature: (len(groups[signature]), signature),
                    )
                ]
            for signature, nodes in groups.items():
                new_colour = _hash(colour, size, depth, signature)
                colours |= dict.fromkeys(nodes, new_colour)
                class_sizes.update({colour: -len(nodes), new_colour: len(nodes)})
                changed.update(nodes)
    return colours


def _tied_components(incidence: dict, tied_nodes: set[str]) -> Iterator[set[str]]:
    """Yield the connected components of the nodes whose colour is not yet unique."""
    while tied_nodes:
        members, frontier = set(), {tied_nodes.pop()}
        while frontier:
            members |= frontier
            frontier = {
                other for node in frontier for other in _nodes(incidence[node])
            } & tied_nodes
            tied_nodes -= frontier
        yield members


def _nodes(statements: Iterable[Statement]) -> set[str]:
    return {node for _, nodes in statements for node in nodes if node is not None}


def _form(statements: set[Statement], colours: Colours, old_colours: Colours) -> str:
    signatures = (
        _hash(s, *map(colours.get, nodes), *map(old_colours.get, nodes))
        for s, nodes in statements
    )
    return _hash(sorted(signatures))


def _hash(*values: object) -> str:
    return sha256(repr(values).encode()).hexdigest()
