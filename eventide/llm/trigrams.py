"""Boolean trigram queries that every text matching a regular expression satisfies.

A query is a list of conditions that all must hold. A condition is a list of
alternatives, one of which must hold: a set of trigrams that all occur in the
text. Both text and trigrams are lower-cased. ``password|token``, for one, asks
for ``pas ass ssw swo wor ord`` or for ``tok oke ken``. An expression without
mandatory trigrams gives an empty query, which every text satisfies.
"""

from __future__ import annotations

from itertools import product
from re import _constants as kind
from re import _parser as parser

Query = list[list[frozenset[str]]]
# A run of characters is followed through choices up to so many different texts.
MAX_TEXTS = 64


def trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i:i + 3] for i in range(len(text) - 2))


def _texts(items) -> set[str] | None:
    """All texts that a sequence of parsed items matches; None if they are too many."""
    out = {""}
    for op, arg in items:
        found = _texts_of(op, arg)
        if found is None or len(out) * len(found) > MAX_TEXTS:
            return None
        out = {a + b for a, b in product(out, found)}
    return out


def _texts_of(op, arg) -> set[str] | None:
    if op is kind.LITERAL:
        return {chr(arg).lower()}
    if op is kind.IN and all(o is kind.LITERAL for o, _ in arg):
        return {chr(c).lower() for _, c in arg}
    if op is kind.SUBPATTERN:
        return _texts(arg[3])
    if op is kind.BRANCH:
        found = [_texts(branch) for branch in arg[1]]
        return None if None in found else set().union(*found)
    if op is kind.MAX_REPEAT and arg[0] == 0 and arg[1] == 1:
        found = _texts(arg[2])
        return None if found is None else found | {""}
    if op is kind.AT:
        return {""}
    return None


def trigram_query(pattern: str) -> Query:
    """The query of ``pattern``, read from its longest runs of known characters."""
    query: Query = []

    def close(run: set[str]) -> None:
        if all(len(text) > 2 for text in run):
            alternatives = {trigrams(text) for text in run}
            query.append(sorted((a for a in alternatives if not any(b < a for b in alternatives)),
                                key=sorted))

    def walk(items) -> None:
        run = {""}
        for op, arg in items:
            found = _texts_of(op, arg)
            if found is None or len(run) * len(found) > MAX_TEXTS:
                close(run)
                run = {""} if found is None else found
                if found is None and op is kind.SUBPATTERN:
                    walk(arg[3])
                elif found is None and op is kind.MAX_REPEAT and arg[0] > 0:
                    walk(arg[2])
            else:
                run = {a + b for a, b in product(run, found)}
        close(run)

    walk(parser.parse(pattern))
    return query
