"""Naive reference implementation of conversation repair, independent of the library code."""

import hashlib
import re
from itertools import pairwise

WHITESPACE = " \t\n\v\f\r"


def find_violations(turns):
    seen, violations = set(), []
    for role, text in turns:
        if not text.strip(WHITESPACE):
            violations.append("blank")
        elif (role, text) in seen:
            violations.append("duplicate")
        else:
            violations.append(
                None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated"
            )
        seen.add((role, text))
    return violations


def find_best_repair(turns):
    """Return the minimum (cost, audit, repaired turns) tuple.

    Edit scripts are extended one turn at a time, keeping the best script for each role sequence.
    """

    def role_sequence(repaired):
        return "".join(role[:1] or "?" for role, _ in repaired)

    def prune_scripts(scripts):
        valid_scripts = (
            script
            for script in scripts
            if re.fullmatch("s?(ua)*u?", role_sequence(script[2]))
        )
        return list(
            {
                role_sequence(script[2]): script
                for script in sorted(valid_scripts, reverse=True)
            }.values()
        )

    def with_inserts(scripts):
        for roles in (
            [],
            ["user"],
            ["assistant"],
            ["user", "assistant"],
            ["assistant", "user"],
        ):
            for cost, audit, repaired in scripts:
                yield cost + 2 * len(roles), audit + "I" * len(roles), [
                    *repaired,
                    *((role, "") for role in roles),
                ]

    scripts = [(0, "", [])]
    for (role, text), violation in zip(turns, find_violations(turns)):
        edits, penalty = [(3, "D", [])], violation == "truncated"
        if violation in (None, "truncated"):
            edits += [
                (penalty, "K", [(role, text)]),
                *((2 + penalty, "R", [(r, text)]) for r in ("user", "assistant")),
            ]
        scripts = prune_scripts(
            (c + d, a + b, r + s)
            for c, a, r in with_inserts(scripts)
            for d, b, s in edits
        )
    return min(
        script
        for script in with_inserts(scripts)
        if re.fullmatch("(s?(ua)+)?", role_sequence(script[2]))
    )


def build_report(rows):
    """Compute the report metrics for one conversation from (turn, role, text) rows in any order."""
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turn_numbers = {turn for has_turn, turn, *_ in rows if has_turn}
    turns = [row[2:] for row in rows]
    violations, (cost, audit, repaired) = find_violations(turns), find_best_repair(
        turns
    )
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(violations.count, ["blank", "duplicate", "truncated"]),
        sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(turns)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
