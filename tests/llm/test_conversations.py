"""Conversation repair against a plain search over all edits, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from cinepulse.llm import conversations
from cinepulse.llm.conversations import cheapest_edits, conversation_faults, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def plain_edits(codes: str) -> tuple[int, str]:
    """The cheapest repair by trying every edit from every last role."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    def with_insertions(best: dict) -> dict:
        for _ in range(4):
            for last, (cost, audit) in list(best.items()):
                role = follows[last][-1]
                best[role] = min(best.get(role, (10 ** 9, "")), (cost + 2, audit + "I"))
        return best

    best = with_insertions({"": (0, "")})
    for code in codes:
        after: dict = {}
        for last, (cost, audit) in best.items():
            made = [(last, cost + 3, audit + "D")]
            extra = int(code.isupper())
            if code != "-":
                made += [(code.lower(), cost + extra, audit + "K")] if code.lower() in follows[last] else []
                made += [(role, cost + 2 + extra, audit + "R") for role in "ua" if role in follows[last]]
            for role, *found in made:
                after[role] = min(after.get(role, (10 ** 9, "")), tuple(found))
        best = with_insertions(after)
    return min(best[last] for last in ("", "a") if last in best)


def test_edits_equal_a_plain_search():
    rng = random.Random(5)
    for _ in range(3000):
        codes = "".join(rng.choices("suaxSUAX-", [1, 3, 3, 1, 1, 2, 2, 1, 2], k=rng.randint(0, 12)))
        assert cheapest_edits(codes) == plain_edits(codes), codes


@pytest.mark.parametrize("codes", ["ua" * 700, "-" * 900 + "su" * 300, "uuaa" * 400])
def test_edits_of_long_conversations(codes):
    assert cheapest_edits(codes) == plain_edits(codes)


def plain_report(rows: list[tuple]) -> tuple:
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, codes, faults = set(), "", defaultdict(int)
    for _, role, text in rows:
        ending, code = text.rstrip(conversations.WHITE)[-1:], role[:1] if role[:1] in list("sua") else "x"
        fault = ("blank" if not ending else "duplicate" if (role, text) in seen else "truncated" if ending not in ".!?" else "")
        faults[fault] += 1
        seen.add((role, text))
        codes += {"": code, "truncated": code.upper()}.get(fault, "-")
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    turns = [t for t, *_ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    cost, audit = plain_edits(codes)
    lines, left, last = [], list(rows), "a"
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else left.pop(0)
        if edit != "D":
            role = role if edit == "K" else "assistant" if last == "u" else "user"
            last = role[0]
            lines.append(f"{role}:{text}")
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def turns(spark):
    """Made-up conversations with NULLs, repeats, odd roles, blank and very long texts, and a column that clashes."""
    rng = random.Random(6)
    texts = ["Yes.", "No!", "cut of", "", " \t\n", None, "Why?\n", "ünï 中.", "x" * 5000 + "."]
    rows = [(c, rng.choice([*range(8), None]), rng.choice(["user", "assistant", "system", "tool", None, "", "User"] + ["user", "assistant"] * 3),
             rng.choice(texts), "x") for c in range(120) for _ in range(rng.randint(1, 9))]
    rows += [(500, t, ("user", "assistant")[t % 2], f"Turn {t}.", "x") for t in range(2000)]
    return spark.createDataFrame([*rows, (None, 1, "user", "Hi.", "x")], SCHEMA).repartition(5)


def test_faults_equal_a_plain_report(turns):
    rows = defaultdict(list)
    for r in turns.collect():
        rows[r["conv_id"]].append((r["turn"], r["role"], r["text"]))
    found = {r[0]: tuple(r)[1:] for r in conversation_faults(turns).collect()}
    assert found == {conv_id: plain_report(own) for conv_id, own in rows.items()}


def test_repaired_turns_follow_the_roles_and_carry_the_checksum(turns, monkeypatch):
    repaired = defaultdict(list)
    for r in repair_conversations(turns).orderBy("conv_id", "position").collect():
        repaired[r["conv_id"]].append(r)
    for report in conversation_faults(turns).collect():
        own = repaired[report["conv_id"]]
        roles = "".join(r["role"][0] for r in own)
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2)
        assert [r["edit"] for r in own] == list(report["audit"].replace("D", ""))
        assert [r["position"] for r in own] == list(range(1, len(own) + 1))
        lines = "\n".join(f"{r['role']}:{r['text']}" for r in own)
        assert hashlib.sha256(lines.encode()).hexdigest() == report["repaired_sha256"]


def test_texts_beyond_the_memory_bound_are_kept_whole():
    conversation = conversations.Conversation(1)
    for turn in range(40):
        conversation.add(turn, ("user", "assistant")[turn % 2], f"{turn}" * 600_000 + ".")
    _, audit = conversation.edits()
    assert [text.decode() for _, _, text, _ in conversation.repaired(audit)] == [f"{t}" * 600_000 + "." for t in range(40)]


def test_empty_table(turns):
    assert not conversation_faults(turns.limit(0)).collect() and not repair_conversations(turns.limit(0)).collect()
