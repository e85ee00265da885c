"""Reference implementation of conversation repair using uniform-cost search over edits."""

import hashlib
import heapq
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

from furrowcast.llm.conversation_repair import EditCosts

WHITESPACE = " \t\n\x0b\x0c\r"


def repair_all_conversations(
    rows: Iterable[tuple], costs: EditCosts = EditCosts()
) -> dict:
    """Map each conv_id to (gaps, blank, duplicate, truncated, illegal, cost, audit, digest)."""
    rows_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        rows_by_id[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: repair_conversation(sorted(conv_rows), costs)
        for conv_id, conv_rows in rows_by_id.items()
    }


def repair_conversation(rows: list[tuple], costs: EditCosts) -> tuple:
    messages = [row[2:] for row in rows]
    turns = {turn for has_turn, turn, *_ in rows if has_turn}
    faults = [
        classify_message_fault(message, messages[:pos])
        for pos, message in enumerate(messages)
    ]
    cost, audit, repaired = find_min_cost_edits(messages, faults, costs)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ["blank", "duplicate", "truncated"]),
        sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )


def classify_message_fault(
    message: tuple, previous_messages: list[tuple]
) -> str | None:
    if not (stripped := message[1].strip(WHITESPACE)):
        return "blank"
    if message in previous_messages:
        return "duplicate"
    return None if stripped[-1] in ".!?" else "truncated"


def find_min_cost_edits(messages: list[tuple], faults: list, costs: EditCosts) -> tuple:
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, pos, repaired = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (pos, role_initials[-1:]) in visited
        ):
            continue
        visited.add((pos, role_initials[-1:]))
        if pos == len(messages) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, repaired
        edits = [("I", costs.insert, 0, [(role, "")]) for role in ("user", "assistant")]
        if pos < len(messages):
            edits.append(("D", costs.delete, 1, []))
            if faults[pos] not in ("blank", "duplicate"):
                penalty = costs.truncated * (faults[pos] == "truncated")
                edits.append(("K", penalty, 1, [messages[pos]]))
                for role in ("user", "assistant"):
                    edits.append(
                        ("R", costs.rerole + penalty, 1, [(role, messages[pos][1])])
                    )
        for edit_code, edit_cost, n_consumed, emitted in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    pos + n_consumed,
                    (*repaired, *emitted),
                ),
            )
