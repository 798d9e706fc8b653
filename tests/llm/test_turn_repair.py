"""Repaired conversations against a search through all edits."""

import random
from collections import Counter

from tradewind.llm import turn_repair as tr

NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NAMES = {"u": "user", "a": "assistant"}


def plain(turns):
    """The cheapest edits by trying all, as (cost, letters, repaired turns)."""
    def inserted(states):
        for _ in range(3):
            for state, (cost, edits, kept) in list(states.items()):
                role = "a" if state == "u" else "u"
                states[role] = min(states.get(role, (999,)), (cost + 5, edits + "I", kept + ((NAMES[role], ""),)))
        return states

    states = {"": (0, "", ())}
    for role, text, fault in turns:
        after = {}
        for state, (cost, edits, kept) in inserted(states).items():
            options = [(state, (cost + 2, edits + "D", kept))]
            if fault not in ("blank", "duplicate"):
                more = 5 if fault == "truncated" else 0
                if role[:1] in NEXT[state]:
                    options.append((role[:1], (cost + more, edits + "K", (*kept, (role, text)))))
                new = "a" if state == "u" else "u"
                options.append((new, (cost + more + 1, edits + "R", (*kept, (NAMES[new], text)))))
            for then, option in options:
                after[then] = min(after.get(then, (999,)), option)
        states = after
    return min(found for state, found in inserted(states).items() if state in ("", "a"))


def judged(rows):
    """Turns of one conversation in order, as (turn, role, text, fault)."""
    seen, out = set(), []
    for turn, role, text in sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:])):
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        out.append((turn, role, text, fault))
    return out


def test_repairs_equal_a_full_search(spark):
    """Made-up conversations of all lengths, with odd roles, repeats, gaps and nulls."""
    pick, rows = random.Random(4), []
    for conv_id in [None, *range(250)]:
        for turn in range(pick.choice([1, 2, 3, 7, 8, 9, 60])):
            role = pick.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None])
            text = pick.choice(["Yes.", "No!", "so", "", " \t", "\xa0", None, f"Turn {turn}.", f"Turn {turn} ", f"{turn}?\n"])
            rows += [(conv_id, pick.choice([turn, turn, turn, turn // 2, None]), role, text, "x")] * pick.choice([1, 1, 1, 2])
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, fault string")
    reports = {row.conv_id: row for row in tr.repair_reports(table).collect()}
    edits = {}
    for row in tr.repaired_turns(table).collect():
        edits.setdefault(row.conv_id, []).append(row)
    assert len(reports) == 251
    for conv_id, report in reports.items():
        turns = judged([row[1:4] for row in rows if row[0] == conv_id])
        cost, letters, kept = plain([turn[1:] for turn in turns])
        assert (report.cost, report.audit) == (cost, letters)
        assert report.repaired_sha256 == tr.hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        faults, numbers = Counter(turn[3] for turn in turns), {turn[0] for turn in turns} - {None}
        assert (report.blank, report.duplicate, report.truncated) == (faults["blank"], faults["duplicate"], faults["truncated"])
        assert report.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert report.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        own = sorted(edits[conv_id], key=lambda row: row.place)
        assert ("".join(row.edit for row in own), sum(row.cost for row in own)) == (letters, cost)
        assert [(row.role, row.text) for row in own if row.edit != "D"] == list(kept)


def test_very_long_texts_and_empty_table(spark):
    schema = "conv_id string, turn bigint, role string, text string"
    table = spark.createDataFrame([("a", 0, "user", "word " * 400_000 + "."), ("a", 1, "assistant", "Fine.")], schema)
    assert [(r.cost, r.audit) for r in tr.repair_reports(table).collect()] == [(0, "KK")]
    assert tr.repair_reports(table.limit(0)).collect() == [] and tr.repaired_turns(table.limit(0)).collect() == []
