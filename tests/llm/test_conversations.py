"""Repairs of made-up conversations against plain dynamic programming over all edits."""

import hashlib
import random

from rivulet.llm.conversations import cheapest_edits, conversation_reports, repair_conversations

BLANK = " \t\n\v\f\r"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def expected(rows):
    """Counts, cost, edits and hash of one conversation's repair."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    numbers = [t for t, _, _ in rows if t is not None]
    counts = [max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, 0, 0, 0,
              sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))]
    ways, seen = {"": (0, "", [])}, set()

    def better(found, state, way):
        if state not in found or way[:2] < found[state][:2]:
            found[state] = way
            return True

    def inserted(found):
        while any([better(found, NEXT[q, r[0]], (cost + 2, edits + "I", lines + [r + ":"]))
                   for q, (cost, edits, lines) in list(found.items()) for r in ("user", "assistant") if (q, r[0]) in NEXT]):
            pass
        return found

    for _, role, text in rows:
        fault = (1 if not text.strip(BLANK) else 2 if (role, text) in seen else 3 if text.strip(BLANK)[-1] not in ".!?" else 0)
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        found = {}
        for q, (cost, edits, lines) in inserted(ways).items():
            better(found, q, (cost + 3, edits + "D", lines))
            if fault in (0, 3):
                for new, price, edit in [(role, 0, "K"), ("user", 2, "R"), ("assistant", 2, "R")]:
                    if (q, new[:1]) in NEXT:
                        better(found, NEXT[q, new[:1]], (cost + price + (fault == 3), edits + edit, lines + [f"{new}:{text}"]))
        ways = found
    cost, edits, lines = min(way for q, way in inserted(ways).items() if q in ("", "a"))
    return (*counts, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def compare(spark, conversations, parts=3):
    rows = [(c, t, r, x, "clash") for c, turns in conversations.items() for t, r, x in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, at string").repartition(parts)
    got = {r.conv_id: tuple(r)[1:] for r in conversation_reports(repair_conversations(table)).collect()}
    assert got == {c: expected(turns) for c, turns in conversations.items()}


def test_random_conversations(spark):
    rnd = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None, "User", "agent"]
    texts = ["Yes.", "No!", "and then", " \n", "", None, "Why? ", "Ünd", "fine.\t", "A longer answer."]
    compare(spark, {c: [(rnd.choice([None, *range(9)]), rnd.choice(roles), rnd.choice(texts))
                        for _ in range(rnd.randint(1, 12))] for c in range(400)})


def test_long_conversations_are_joined_from_pieces(spark):
    rnd = random.Random(6)
    long = [(t, rnd.choice(["user", "assistant", "assistant", "system"]), rnd.choice([f"Answer {t}.", f"part {t}", "Again.", ""]))
            for t in range(1500) if t % 7]
    copies = [(None, "user", "The same words.")] * 700
    compare(spark, {1: long, 2: copies, 3: [(0, "user", "Hi."), (1, "assistant", "x" * 300_000 + ".")], 4: long[:256]})


def test_equal_costs_take_the_least_edits():
    assert cheapest_edits("ua") == (0, "KK")
    assert cheapest_edits("") == (0, "")
    assert cheapest_edits("u") == (2, "KI")
    assert cheapest_edits("uu") == (2, "KR")
    assert cheapest_edits("ss") == (4, "KIR")


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    assert conversation_reports(repair_conversations(table)).count() == 0
