"""Find the minimum-cost edits that make a conversation's roles match ``(s?(ua)+)?``.

This is a shortest-path search on a DAG with one node per row and state of the pattern. A path's
weight is packed into one big integer. The high digits hold the cost. The low digits, a fixed-width
octal field, encode the audit string: one digit per edit, left-aligned and zero-padded. A smaller
integer therefore means a cheaper path, with ties broken by the ASCII order of the audit string, so
``min`` alone selects the best path.

A range of rows can be collapsed into one step of at most sixteen edges, so the segments of a long
conversation are solved independently and then combined by the same search.
"""

from collections.abc import Iterator, Sequence

# Edit costs (delete, insert, keep, relabel) in ASCII order, and the digit encoding of each edit.
EDIT_COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
DIGIT_OF_EDIT = str.maketrans("DIKR", "1234")
EDIT_OF_DIGIT = str.maketrans("1234", "DIKR")
BITS_PER_DIGIT = 3

# A step is a row's edit plus at most one insertion before it. Two consecutive insertions are never
# optimal: they either leave the state unchanged or complete a lone system turn that is cheaper to
# delete.
DIGITS_PER_STEP = 2

# A row's kind is its role's initial, or 'x' for any other role; uppercase if its text is truncated.
DOOMED_ROW, CONVERSATION_END = "-", "$"

STATES = START, INSTRUCTED, ASKED, ANSWERED = range(4)
STATE_TRANSITIONS = {
    (START, "s"): INSTRUCTED,
    (START, "u"): ASKED,
    (INSTRUCTED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}

# An edge is (source state, target state, cost, audit digits), and a step is a sequence of edges.
Edge = tuple[int, int, int, str]


def _expected_role(state: int) -> str:
    return "assistant" if state == ASKED else "user"


def _state_after_expected_role(state: int) -> int:
    return STATE_TRANSITIONS[state, _expected_role(state)[0]]


def _edits(kind: str, state: int) -> Iterator[tuple[str, int]]:
    """Yield (edit, next state) for each edit allowed on a row of this kind in the given state."""
    if kind == CONVERSATION_END:
        if state in (START, ANSWERED):
            yield "", START
        return
    yield "D", state
    if kind != DOOMED_ROW:
        yield "R", _state_after_expected_role(state)
    if (state, kind.lower()) in STATE_TRANSITIONS:
        yield "K", STATE_TRANSITIONS[state, kind.lower()]


def _build_row_edges(kind: str) -> list[Edge]:
    edges = []
    for source in STATES:
        for insertion, state in (
            ("", source),
            ("I", _state_after_expected_role(source)),
        ):
            for edit, target in _edits(kind, state):
                cost = sum(map(EDIT_COSTS.get, insertion + edit)) + (
                    kind.isupper() and edit != "D"
                )
                edges.append(
                    (source, target, cost, (insertion + edit).translate(DIGIT_OF_EDIT))
                )
    return edges


EDGES_BY_ROW_KIND = {
    kind: _build_row_edges(kind) for kind in f"suaxSUAX{DOOMED_ROW}{CONVERSATION_END}"
}


def find_shortest_paths(
    steps: Sequence[Sequence[Edge]], goal: int
) -> dict[int, tuple[int, str]]:
    """Return the shortest path's cost and audit digits for each state that can reach the goal."""
    n_digits = DIGITS_PER_STEP * len(steps)
    audit_bits = BITS_PER_DIGIT * n_digits
    audit_mask = (1 << audit_bits) - 1
    weights = {goal: 0}
    for step in reversed(steps):
        next_weights, weights = weights, {}
        for source, target, cost, digits in step:
            if target in next_weights:
                # Prepend the edge's digits to the audit field.
                suffix = next_weights[target] & audit_mask
                audit = (
                    int(digits or "0", 8) << audit_bits | suffix
                ) >> BITS_PER_DIGIT * len(digits)
                weight = next_weights[target] - suffix + (cost << audit_bits) + audit
                weights[source] = min(weight, weights.get(source, weight))
    return {
        state: (weight >> audit_bits, f"{weight & audit_mask:0{n_digits}o}".rstrip("0"))
        for state, weight in weights.items()
    }


def collapse_steps(steps: Sequence[Sequence[Edge]]) -> list[Edge]:
    """Collapse the steps into one, with an edge for the shortest path between each pair of states.

    Each edge's single digit is the rank of its path's audit string. Audit strings over the same
    rows are prefix-free, so their ranks break ties exactly as the full strings would.
    """
    paths = {target: find_shortest_paths(steps, target) for target in STATES}
    edges = []
    for source in STATES:
        candidates = [
            (*paths[state][source][::-1], state)
            for state in STATES
            if source in paths[state]
        ]
        for rank, (_, cost, target) in enumerate(sorted(candidates), 1):
            edges.append((source, target, cost, str(rank)))
    return edges


def find_boundary_states(
    steps: Sequence[Sequence[Edge]], source: int, target: int
) -> list[tuple[int, int]]:
    """Return the shortest path's entry and exit states for each step built by `collapse_steps`."""
    boundaries = []
    for step, digit in zip(steps, find_shortest_paths(steps, target)[source][1]):
        (next_state,) = [
            edge[1] for edge in step if (edge[0], edge[3]) == (source, digit)
        ]
        boundaries.append((source, next_state))
        source = next_state
    return boundaries


def cheapest_repair(
    kinds: str, source: int, target: int
) -> tuple[int, str, list[tuple]]:
    """Return the cost, audit string and resulting turns of the minimum-cost repair of the rows.

    Each turn is its row index (None if inserted) and its new role (None if unchanged).
    """
    cost, digits = find_shortest_paths(
        [EDGES_BY_ROW_KIND[kind] for kind in kinds], target
    )[source]
    audit = digits.translate(EDIT_OF_DIGIT)
    turns, state, row_index = [], source, 0
    for edit in audit:
        if edit == "K":
            turns.append((row_index, None))
            state = STATE_TRANSITIONS[state, kinds[row_index].lower()]
        elif edit != "D":
            turns.append((row_index if edit == "R" else None, _expected_role(state)))
            state = _state_after_expected_role(state)
        row_index += edit != "I"
    return cost, audit, turns
