"""Reference implementation of conversation repair, used as a test oracle."""

import hashlib
import heapq
import re
from itertools import pairwise


def _detect_faults(rows):
    seen = set()
    for _, role, text in rows:
        non_whitespace = re.sub(r"[\x20\x09-\x0D]", "", text)
        is_truncated = non_whitespace[-1:] not in ".!?"
        yield (
            "blank"
            if not non_whitespace
            else (
                "duplicate"
                if (role, text) in seen
                else "truncated" if is_truncated else None
            )
        )
        seen.add((role, text))


def _find_min_cost_repair(rows, faults):
    """Find the cheapest edit sequence that consumes all rows with a valid role order, breaking ties lexicographically."""
    heap, min_costs = [(0, "", 0, ())], {}
    while True:
        cost, edits, n_consumed, repaired = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or min_costs.setdefault((n_consumed, role_initials[-1:]), cost) < cost
        ):
            continue
        if n_consumed == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, edits, repaired
        transitions = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if n_consumed < len(rows):
            (_, role, text), penalty = rows[n_consumed], 3 * (
                faults[n_consumed] == "truncated"
            )
            transitions.append((4, "D", 1, []))
            if faults[n_consumed] in (None, "truncated"):
                transitions.append((penalty, "K", 1, [(role, text)]))
                transitions += [
                    (3 + penalty, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit, n_rows, new_turns in transitions:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    edits + edit,
                    n_consumed + n_rows,
                    (*repaired, *new_turns),
                ),
            )


def expected_repair_audit(conv_id, rows):
    """Return the expected ``audit_repairs`` row for one conversation's (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults = list(_detect_faults(rows))
    turns = {turn for turn, *_ in rows} - {None}
    cost, edits, repaired = _find_min_cost_repair(rows, faults)
    return (
        conv_id,
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        cost,
        edits,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest(),
    )
