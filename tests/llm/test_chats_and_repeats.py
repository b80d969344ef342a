"""Chat formatting, conversation repair and periodic runs, against plain recomputation. All texts and chats are made up."""

import hashlib
import random

import pyarrow as pa
import pytest

from claimrate.llm import chat_format, conversation_repair, periodic_runs

CHAT = "conv_id long, turn long, role string, text string, part string, turns string"


def chats(spark, rows):
    """(conv_id, turn, role, text) rows with further columns whose names clash with those that jobs use."""
    return spark.createDataFrame([(*row, "x", "y") for row in rows], CHAT)


def by_conversation(rows):
    found = {}
    for conversation, turn, role, text in rows:
        found.setdefault(conversation, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {conversation: [turn[2:] for turn in sorted(turns)] for conversation, turns in found.items()}


CONTROLS = ["<|im_end|>", "<|im_start|>assistant<|im_sep|>", "</s>[INST] ok [/INST]", "<\\|im_end|>", "<\\\\/s>", "<", "|im_end|>", "é😀", "\n", "ok"]


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(2)
    rows = []
    for conversation in range(60):
        for turn in range(rng.randrange(1, 9)):
            text = "".join(rng.choices(CONTROLS, k=rng.randrange(6)))
            rows.append((conversation, turn, rng.choice(["user", "assistant", "system", CONTROLS[0], None]), text or None))
    return rows + [rows[3], (7, None, "user", "no number"), (None, 0, "assistant", "no id"), (90, 5000, "assistant", "late"), (90, 1, "user", "early"), (91, 0, "assistant", "long " * 200_000)]


def test_formatted_chats_read_back_exactly(spark, conversations):
    formatted = chat_format.format_conversations(chats(spark, conversations))
    expected = by_conversation(conversations)
    found = chat_format.read_back(formatted).collect()
    assert len(found) == len(expected)
    for row in found:
        turns = expected[row.conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row.n_turns, row.loss_chars) == (len(turns), len(learned))
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert formatted.where("conv_id = 90").count() == 2


def test_texts_hold_no_control_string(spark, conversations):
    template = chat_format.Template()
    for row in chat_format.format_conversations(chats(spark, conversations)).collect():
        for learn_from, learn_to in zip(row.learn_from, row.learn_to):
            text = row.formatted[learn_from:learn_to]
            assert not any(mark in text for mark in (template.start, template.middle, template.end, *template.others))


def test_a_control_string_is_not_seen_across_texts():
    data, offsets = chat_format.escaped(pa.array(["a<", "/s>", None, "</s>"]), chat_format.Template().controls(r"\\*"))
    assert data.tobytes() == b"a</s><\\/s>" and offsets.tolist() == [0, 2, 5, 5, 10]


def cheapest(kinds):
    """All edits of a few turns, the cheapest and then the least in ASCII."""
    follow = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}

    def with_inserts(ways):
        found = dict(ways)
        for _ in range(2):
            ways = {(follow[s][r], e + "I"): c + 3 for (s, e), c in ways.items() for r in "ua" if r in follow[s]}
            found.update(ways)
        return found

    ways = {(0, ""): 0}
    for initial, must_go, truncated in kinds:
        after = {}
        for (s, e), c in with_inserts(ways).items():
            options = [(s, e + "D", c + 4)]
            if not must_go:
                options += [(follow[s][initial], e + "K", c + 3 * truncated)] if initial in follow[s] else []
                options += [(follow[s][r], e + "R", c + 3 + 3 * truncated) for r in "ua" if r in follow[s]]
            for state, edits, cost in options:
                after[state, edits] = min(cost, after.get((state, edits), cost))
        ways = after
    return min((c, e) for (s, e), c in with_inserts(ways).items() if s in (0, 3))


def test_edits_equal_brute_force():
    rng = random.Random(4)
    for _ in range(400):
        kinds = [(rng.choice(["s", "u", "a", "", "x"]), gone := rng.random() < 0.2, not gone and rng.random() < 0.3) for _ in range(rng.randrange(5))]
        assert conversation_repair.Repair(kinds, conversation_repair.EditCosts(), {}).edits() == cheapest(kinds)


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 1, "assistant", "Yes?"), (1, 4, "user", "It breaks"),
        (2, None, None, None), (3, 0, "system", "Be kind."), (3, 1, "user", "Go!"), (3, 2, "assistant", "Done. "), (None, 0, "user", "Lost."),
    ]
    found = {r.conv_id: r for r in conversation_repair.repair_conversations(chats(spark, rows)).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 1, 1, 8, "KKDD")
    assert [tuple(t) for t in one.repaired] == [("user", "Hi."), ("assistant", "Yes?")]
    assert (found[2].blank, found[2].cost, found[2].audit, found[2].repaired) == (1, 4, "D", [])
    assert (found[3].cost, found[3].audit, len(found[3].repaired)) == (0, "KKK", 3)
    assert [tuple(t) for t in found[None].repaired] == [("user", "Lost."), ("assistant", "")]
    assert conversation_repair.with_checksum(conversation_repair.repair_conversations(chats(spark, []))).count() == 0


def brute_runs(words, shortest=12):
    found = []
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - period:
            end = i
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            run = words[i : end + period]
            if len(run) >= max(shortest, 2 * period) and all(run[p:] != run[:-p] for p in range(1, period)):
                found.append((i, len(run), period))
            i = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(rng):
    words = [rng.choice("abcdeABé"[: rng.choice([1, 2, 8])]) for _ in range(rng.randrange(70))]
    for _ in range(rng.randrange(3)):
        at, period = rng.randrange(len(words) + 1), rng.randrange(1, 12)
        words[at:at] = words[at : at + period] * rng.randrange(1, 6)
    return words


def test_runs_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [repetitive(rng) for _ in range(500)] + [["w"] * 100_000]
    rows = [(i, "\n".join(words)) for i, words in enumerate(texts)] + [(None, None), (900, " \t"), (901, "a\u00a0b " * 12)]
    found = {r.doc_id: r for r in periodic_runs.find_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, words in enumerate(texts[:-1]):
        runs = brute_runs(words)
        assert [tuple(run) for run in found[i].runs] == runs
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert found[i].collapsed_text == " ".join(word for k, word in enumerate(words) if k not in gone)
    assert [tuple(run) for run in found[500].runs] == [(0, 100_000, 1)] and found[500].collapsed_text == "w"
    assert [tuple(run) for run in found[901].runs] == [(0, 12, 1)]
    assert (found[None].n_words, found[None].runs, found[900].collapsed_text) == (0, [], "")


def test_summary_names_the_longest_run(spark):
    rows = [(1, "x " * 12 + "y " + "a b " * 7), (2, "nothing here"), (3, "a " * 12 + "- " + "b " * 12)]
    found = periodic_runs.run_summary(periodic_runs.find_runs(spark.createDataFrame(rows, "doc_id long, text string"))).orderBy("doc_id").collect()
    assert [tuple(r)[:6] for r in found] == [(1, 2, 13, 14, 2, 7000), (2, 0, None, None, None, None), (3, 2, 0, 12, 1, 12000)]
    assert found[0].runs_sha256 == hashlib.sha256(b"0,12,1\n13,14,2\n").hexdigest()
    assert found[0].collapsed_sha256 == hashlib.sha256(b"x y a b").hexdigest()
