"""Conversation repair against a search through all edits.  All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from roadwatch.llm import conversations

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
SPACES = " \t\n\x0b\x0c\r"


def plain_repair(rows: list[tuple[str, str, int]]) -> tuple[int, str, list[str]]:
    """Least cost, first audit and lines, from rows (role, text, fault), by trying every edit."""

    @cache
    def best(at: int, last: str, inserted: int = 0) -> tuple[int, str]:
        options = [(0, "")] if at == len(rows) and last in ("", "a") else []
        new = "a" if last == "u" else "u"

        def edit(name: str, cost: int, *to) -> None:
            rest, edits = best(*to)
            options.append((cost + rest, name + edits))

        if inserted < 2:  # a third insert in a row leads back to where the first one did
            edit("I", 5, at, new, inserted + 1)
        if at < len(rows):
            role, _, fault = rows[at]
            edit("D", 2, at + 1, last)
            if fault not in (1, 2):
                cost = 5 * (fault == 3)
                edit("R", cost + 1, at + 1, new)
                if role[:1] and role[0] in NEXT[last]:
                    edit("K", cost, at + 1, role[0])
        return min(options, default=(10 ** 9, ""))

    cost, audit = best(0, "")
    lines, at, last = [], 0, ""
    for edit in audit:
        role, text, _ = rows[at] if edit != "I" else ("", "", 0)
        at += edit != "I"
        if edit == "D":
            continue
        role = role if edit == "K" else "assistant" if last == "u" else "user"
        last = role[0]
        lines.append(f"{role}:{text}")
    return cost, audit, lines


def plain(rows) -> dict:
    out = {}
    for key in {r[0] for r in rows}:
        own = sorted(((t, r or " ", x if x is not None else " ") for k, t, r, x in rows if k == key),
                     key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), hashlib.md5(r[2].encode()).digest()))
        seen, marked = set(), []
        for _, role, text in own:
            end = text.rstrip(SPACES)[-1:]
            fault = 1 if not end else 2 if (role, text) in seen else 3 if end not in ".!?" else 0
            seen.add((role, text))
            marked.append((role, text, fault))
        turns = {t for t, *_ in own if t is not None}
        initials = [r[:1] for _, r, _ in own]
        cost, audit, lines = plain_repair(marked)
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
        out[key] = (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[sum(m[2] == k for m in marked) for k in (1, 2, 3)],
                    sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                    cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_repairs_equal_a_search_through_all_edits(spark, seed):
    rng = random.Random(seed)
    rows = [(-1, None, None, None), (-2, 1, "user", "Hi."), (-2, 1, "user", "Hi."), (-3, 5, "tool", "x"), (-4, 1, "assistant", "ok. \n")]
    for key in range(300):
        for turn in range(rng.randint(1, 11)):
            role = ("user", "assistant")[turn % 2] if rng.random() < 0.7 else rng.choice(["system", "user", "assistant", "tool", None])
            text = rng.choice(["One.", "Two!", "Three", " ", "", f"Text {turn}?", f"Text {turn}.\t", f"É {turn}", None])
            rows.append((key, rng.choice([turn, turn, turn + 1, None]), role, text))
    found = conversations.repaired(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == plain(rows) and len(found) == len({r[0] for r in rows})


def test_long_conversation_and_other_names(spark):
    rows = [("c", k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(30_001)]
    df = spark.createDataFrame(rows, "`conv.id` string, `my turn` int, who string, said string")
    (found,) = conversations.repaired(df, "conv.id", "my turn", "who", "said").collect()
    assert (found["conv.id"], found.gaps, found.cost) == ("c", 0, 2)
    assert found.audit == "K" * 30_000 + "D"
    assert found.repaired_sha256 == hashlib.sha256("\n".join(f"{who}:{said}" for *_, who, said in rows[:-1]).encode()).hexdigest()


def test_empty_table(spark):
    assert conversations.repaired(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
