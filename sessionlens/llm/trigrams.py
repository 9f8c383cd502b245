"""Boolean trigram queries from regular expressions.

A text that matches an expression must hold certain runs of three characters.
:func:`trigram_query` finds them: a list of alternatives, each a set of trigrams
that all must occur.  No alternative at all means that nothing is mandatory.
"""

from __future__ import annotations

import re
from itertools import product

#: Longest list of strings that a part of an expression is spelled out into.
SPELLED = 64


def _strings(parsed) -> list[set[str] | None]:
    """For each step of a parsed expression every string it can match, or None if too many."""
    steps: list[set[str] | None] = []
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            steps.append({chr(value).lower()})
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            steps.append({chr(v).lower() for _, v in value})
        elif name == "SUBPATTERN":
            steps.extend(_strings(value[-1]))
        elif name == "BRANCH":
            ways = [_joined(_strings(way)) for way in value[1]]
            steps.append(None if None in ways else set().union(*ways))
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            low, high, inner = value
            one = _joined(_strings(inner))
            if one is not None and high == 1:
                steps.append(one | {""} if low == 0 else one)
            else:
                steps.append(None)
        else:
            steps.append(None)
    return steps


def _joined(steps: list[set[str] | None]) -> set[str] | None:
    if None in steps:
        return None
    size = 1
    for step in steps:
        size *= len(step)
    return {"".join(x) for x in product(*steps)} if size <= SPELLED else None


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams, in lower case, one of which each match holds in full."""
    best: list[frozenset[str]] = []
    run: list[set[str] | None] = []
    for step in [*_strings(re._parser.parse(pattern)), None]:
        if step is not None and _joined([*run, step]) is not None:
            run.append(step)
            continue
        strings = _joined(run) or {""}
        ways = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
        ways = {w for w in ways if not any(v < w for v in ways)}
        if frozenset() not in ways and (not best or min(map(len, ways)) > min(map(len, best))):
            best = sorted(ways, key=sorted)
        run = [step] if step is not None else []
    return best
