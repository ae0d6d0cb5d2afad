import itertools
import random

from ledgerspark.llm import turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, items string, part string"
SPACE = " \t\n\x0b\x0c\r"


def cheapest(symbols):
    """Cost and initials by trying every sequence of edits with up to two insertions in a row."""
    ends = {turns.START: "", turns.ASSISTANT: "", turns.USER: "I", turns.SYSTEM: "II"}
    reached = {(turns.START, 0, "")}
    for symbol in symbols:
        following = set()
        for state, cost, audit in reached:
            for inserted in range(3):
                following |= {(to, cost + inserted * turns.INSERT + c, audit + "I" * inserted + edit) for edit, c, to in turns.options(symbol, state)}
                state = turns.NEXT[state]
        reached = following
    return min((cost + turns.INSERT * len(ends[state]), audit + ends[state]) for state, cost, audit in reached)


def audit(symbols):
    edits, states = turns.tables().trace(symbols)
    return "".join(edits) + "I" * (turns.tables().costs[0][states[-1]] // turns.INSERT)


def test_tables_give_the_cheapest_and_alphabetically_first_edits():
    rng = random.Random(1)
    samples = ["".join(s) for n in range(3) for s in itertools.product(turns.SYMBOLS, repeat=n)]
    samples += ["".join(rng.choices(turns.SYMBOLS, k=rng.randint(3, 5))) for _ in range(300)]
    for symbols in samples:
        assert audit(symbols) == cheapest(symbols)[1], symbols


def made_up_conversations():
    """Chat turns invented for the test."""
    rng = random.Random(2)
    texts = ["Hello.", "Hello.", "How are you?", "Cut sho", "", " \n", None, "Fine!  ", "x" * 50_000 + "."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    rows = [(c, t if rng.random() < 0.9 else None, rng.choice(roles), rng.choice(texts), "a", "b") for c in [None, *range(40)] for t in range(rng.randint(1, 12))]
    return rows + rows[:5]


def plain(rows):
    """The same repair for one conversation, message by message."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, r[3] or ""))
    seen, symbols, faults = set(), "", []
    for _, _, role, text, *_ in rows:
        end = (text or "").strip(SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        kind = (role or "o")[0] if (role or "o")[0] in "sua" else "o"
        symbols += "x" if fault in ("blank", "duplicate") else kind.upper() if fault else kind
        faults.append(fault)
    return rows, symbols, faults


def check(spark, rows):
    found = {r.conv_id: r for r in turns.summarise(turns.repair(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert set(found) == {r[0] for r in rows}
    for conversation, r in found.items():
        own, symbols, faults = plain([x for x in rows if x[0] == conversation])
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.audit == audit(symbols)
        if len(symbols) < 6:
            assert (r.cost, r.audit) == cheapest(symbols)
        numbers = {x[1] for x in own} - {None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        pairs = list(itertools.pairwise((x[2] or "?")[0] for x in own))
        assert r.illegal == sum("".join(p) not in ("su", "ua", "au") for p in pairs)
        roles = [m.role for m in r.messages]
        assert roles == (["system"] if roles[:1] == ["system"] else []) + ["user", "assistant"] * (len(roles) // 2)
        kept = [x[3] for x, edit in zip(own, r.audit.replace("I", ""), strict=True) if edit != "D"]
        assert [m.text for m in r.messages if m.text] == kept


def test_conversations_are_repaired(spark):
    check(spark, made_up_conversations())


def test_a_long_conversation_is_repaired_in_parts_with_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(turns, "PART", 4)
    check(spark, made_up_conversations())


def test_an_empty_table_stays_empty(spark):
    assert turns.summarise(turns.repair(spark.createDataFrame([], SCHEMA))).collect() == []
