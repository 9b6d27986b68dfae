"""Exhaustive, per-conversation reference implementation of conversation repair, used to verify the edit search."""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise

WHITESPACE = " \t\n\x0b\x0c\r"
# Maps the previous role's initial to the role initials that may follow it.
ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def reference_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    faults, seen = [], set()
    for role, text in turns:
        last_char = text.rstrip(WHITESPACE)[-1:]
        truncation_fault = None if last_char in (".", "!", "?") else "truncated"
        faults.append(
            "blank"
            if not last_char
            else "duplicate" if (role, text) in seen else truncation_fault
        )
        seen.add((role, text))
    return faults


def reference_repair(turns: list[tuple[str, str]]) -> tuple[int, str, tuple[str, ...]]:
    """Return the cost, edit codes and repaired lines of the minimum-cost edit sequence.

    Uses dynamic programming over every (position, previous role) state.
    """
    best = {}
    for position, fault in reversed(list(enumerate([*reference_faults(turns), None]))):
        candidates = {
            prev_role: (
                [(0, "", ())]
                if position == len(turns) and prev_role in ("", "a")
                else []
            )
            for prev_role in ALLOWED_NEXT_ROLES
        }
        for prev_role in ALLOWED_NEXT_ROLES if position < len(turns) else ():
            (role, text), (cost, codes, lines) = turns[position], best[prev_role]
            candidates[prev_role].append((cost + 4, "D" + codes, lines))
            for edit, new_role, edit_cost in [
                ("K", role, 0),
                *(("R", other, 3) for other in ROLES.values()),
            ]:
                if (
                    fault in (None, "truncated")
                    and new_role
                    and new_role[0] in ALLOWED_NEXT_ROLES[prev_role]
                ):
                    cost, codes, lines = best[new_role[0]]
                    candidates[prev_role].append(
                        (
                            cost + edit_cost + 3 * bool(fault),
                            edit + codes,
                            (f"{new_role}:{text}", *lines),
                        )
                    )
        for prev_role in [*ALLOWED_NEXT_ROLES] * 3:
            if candidates[next_role := ALLOWED_NEXT_ROLES[prev_role][-1]]:
                cost, codes, lines = min(candidates[next_role])
                candidates[prev_role].append(
                    (cost + 3, "I" + codes, (f"{ROLES[next_role]}:", *lines))
                )
        best = {
            prev_role: min(role_candidates)
            for prev_role, role_candidates in candidates.items()
        }
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in best[""][2]))
    return best[""]


def reference_report(rows: list[tuple], expected_ids: list = ()) -> list[tuple]:
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected_ids})
    report = []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        turn_numbers, turns = {
            turn for has_number, turn, *_ in conv_rows if has_number
        }, [row[2:] for row in sorted(conv_rows)]
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = map(
            reference_faults(turns).count, ("blank", "duplicate", "truncated")
        )
        invalid_transitions = sum(
            first[0][:1] + second[0][:1] not in ("su", "ua", "au")
            for first, second in pairwise(turns)
        )
        cost, codes, lines = reference_repair(turns)
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        report.append(
            (conv_id, gaps, *fault_counts, invalid_transitions, cost, codes, digest)
        )
    return report
