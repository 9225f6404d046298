"""Pure-Python reference implementations of conversation repair: brute force and dynamic programming."""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise, product
from operator import add

from linernotes.llm.repair_search import EditCosts

ROLES = ("user", "assistant")
WELL_FORMED = re.compile("(s?(ua)+)?")


def find_violations(turns):
    seen, violations = set(), []
    for role, text in turns:
        non_whitespace = re.sub("[\x20\x09-\x0d]", "", text)
        if not non_whitespace:
            violations.append("blank")
        elif (role, text) in seen:
            violations.append("duplicate")
        else:
            violations.append(None if non_whitespace[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return violations


def list_edit_choices(turns, costs):
    """Return the candidate edits for each gap and turn, in order, as ``(cost, audit, turns)``."""
    inserts = [
        (n * costs.insert, "I" * n, [(role, "") for role in roles])
        for n in range(3)
        for roles in product(ROLES, repeat=n)
        if len(set(roles)) == n
    ]
    choices = [inserts]
    for (role, text), violation in zip(turns, find_violations(turns)):
        penalty, options = costs.truncated * (violation == "truncated"), [
            (costs.delete, "D", [])
        ]
        if violation in (None, "truncated"):
            options += [(penalty, "K", [(role, text)])]
            options += [
                (costs.rerole + penalty, "R", [(new_role, text)]) for new_role in ROLES
            ]
        choices += [options, inserts]
    return choices


def role_initials(turns):
    return "".join(role[:1] or "?" for role, _ in turns)


def brute_force_repair(turns, costs=EditCosts()):
    scripts = [(0, "", [])]
    for options in list_edit_choices(turns, costs):
        candidates = (
            tuple(map(add, script, option)) for script in scripts for option in options
        )
        scripts = [
            script
            for script in candidates
            if re.fullmatch("s?(ua)*u?", role_initials(script[2]))
        ]
    return min(
        script for script in scripts if WELL_FORMED.fullmatch(role_initials(script[2]))
    )


def by_table(turns, costs=EditCosts()):
    """Repair by dynamic programming over suffixes, keeping the best edit script per starting role."""
    best = {"": (0, "", [])}
    for options in reversed(list_edit_choices(turns, costs)):
        candidates = defaultdict(list)
        for (cost, audit, prefix), (suffix_cost, suffix_audit, suffix) in product(
            options, best.values()
        ):
            initials = role_initials(prefix + suffix[:1]) + ("" if suffix else "$")
            if all(x + y in ("su", "ua", "au", "a$") for x, y in pairwise(initials)):
                candidates[initials[0]].append(
                    (cost + suffix_cost, audit + suffix_audit, prefix + suffix)
                )
        best = {first_role: min(scripts) for first_role, scripts in candidates.items()}
    return min(script for first_role, script in best.items() if first_role != "a")


def expected_repair_report(rows, expected_ids=(), solver=by_table, costs=EditCosts()):
    """Return the expected ``build_repair_report`` output for ``(conv_id, turn, role, text)`` rows."""
    conversations = {conv_id: [] for conv_id in expected_ids}
    for conv_id, turn, role, text in rows:
        row = (turn is not None, turn or 0, role or "", text or "")
        conversations.setdefault(conv_id, []).append(row)
    result = []
    for conv_id, conv_rows in conversations.items():
        turns = [row[2:] for row in sorted(conv_rows)]
        turn_numbers = {turn for has_number, turn, *_ in conv_rows if has_number}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        violation_counts = map(
            find_violations(turns).count, ["blank", "duplicate", "truncated"]
        )
        invalid_transitions = sum(
            x + y not in ("su", "ua", "au") for x, y in pairwise(role_initials(turns))
        )
        cost, audit, repaired = solver(turns, costs)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        result.append(
            (conv_id, gaps, *violation_counts, invalid_transitions, cost, audit, digest)
        )
    return result
