"""Validate an element's children against an XSD content model with nested, optional or repeating groups.

A *term* describes the children that are still allowed. Consuming a child yields the term for the remaining ones (its
Brzozowski derivative), so bounds such as ``maxOccurs="100000"`` never have to be unrolled into states.
"""

from collections.abc import Iterable

type Term = str | tuple

ANY_NAME = "*"
EMPTY_SEQUENCE = ("sequence", ())
_NO_MATCH = ("choice", frozenset())


def group(compositor: str, terms: Iterable[Term]) -> Term:
    """Build a ``sequence``, ``choice`` or ``all`` group of terms, normalized for equality comparison."""
    subterms = [
        subterm
        for term in terms
        for subterm in (term[1] if term[:1] == (compositor,) else [term])
    ]
    if compositor != "choice" and _NO_MATCH in subterms:
        return _NO_MATCH
    members = frozenset(subterms) if compositor == "choice" else tuple(subterms)
    return subterms[0] if len(members) == 1 else (compositor, members)


def repeat_term(term: Term, min_occurs: int, max_occurs: int | None) -> Term:
    """Apply occurrence bounds to a term. A ``max_occurs`` of None means unbounded."""
    return (
        EMPTY_SEQUENCE
        if max_occurs == 0
        else (
            term
            if (min_occurs, max_occurs) == (1, 1)
            else ("repeat", term, min_occurs, max_occurs)
        )
    )


def find_first_violation(
    term: Term, child_runs: Iterable[tuple[str, int]]
) -> tuple[str, str | None] | None:
    """Match ``(name, count)`` runs of children against ``term`` and return the first violation, or None.

    Returns ``("order", name)`` for an unexpected child, or ``("missing", None)`` if more children are required.
    """
    for name, count in child_runs:
        for _ in range(count):
            previous_term = term
            term = _derivative(term, name)
            if term == _NO_MATCH:
                return "order", name
            if term == previous_term:
                break
    return None if _accepts_empty(term) else ("missing", None)


def _accepts_empty(term: Term) -> bool:
    match term:
        case ("choice", subterms):
            return any(map(_accepts_empty, subterms))
        case ("sequence" | "all", subterms):
            return all(map(_accepts_empty, subterms))
        case ("repeat", subterm, min_occurs, _):
            return min_occurs == 0 or _accepts_empty(subterm)
    return False


def _derivative(term: Term, name: str) -> Term:
    match term:
        case ("choice", subterms):
            alternatives = [_derivative(subterm, name) for subterm in subterms]
        case ("all", subterms):
            alternatives = [
                group(
                    "all",
                    [*subterms[:i], _derivative(subterm, name), *subterms[i + 1 :]],
                )
                for i, subterm in enumerate(subterms)
            ]
        case ("sequence", subterms):
            candidate_count = next(
                (
                    i + 1
                    for i, subterm in enumerate(subterms)
                    if not _accepts_empty(subterm)
                ),
                len(subterms),
            )
            alternatives = [
                group("sequence", [_derivative(subterms[i], name), *subterms[i + 1 :]])
                for i in range(candidate_count)
            ]
        case ("repeat", subterm, min_occurs, max_occurs):
            alternatives = [
                group(
                    "sequence",
                    [
                        _derivative(subterm, name),
                        repeat_term(
                            subterm,
                            max(min_occurs - 1, 0),
                            max_occurs and max_occurs - 1,
                        ),
                    ],
                )
            ]
        case _:
            alternatives = [EMPTY_SEQUENCE] if term in (name, ANY_NAME) else []
    return group("choice", alternatives)
