"""Conversations in windows: an exact round trip, budgets and masks. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

from canopy.llm import chat_windows
from canopy.llm.jobs import tokenizer_file
from canopy.llm.packing import WordTokenizer

HARD = ["", "</turn>", "\n</turn>\n", "<turn assistant>\nno", "\\", "\\\\</turn>", "a\\", "<turn", "<\\turn>", "\\<turn x>\n", "é\U0001F600 <b>", "\n", "\r\n \x00"]


def test_escaping_is_reversible():
    rng = random.Random(1)
    pieces = ["\\", "<", "turn", "/turn", ">", "\n", "</turn>", "x"]
    for text in [*HARD, *("".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(3000))]:
        written = chat_windows.escape(text)
        assert chat_windows.unescape(written) == text
        both = f"<turn a>\n{written}{chat_windows.END}<turn b%3E>\n{written}{chat_windows.END}"
        assert chat_windows.read_turns(both) == [("a", text), ("b>", text)]


def test_windows_hold_every_turn_and_learn_each_answer_once(spark):
    rng = random.Random(2)
    rows = []
    for conv in range(60):
        turns = [("system", "Rules. " * rng.choice([0, 3, 20]))] if conv % 3 else []
        turns += [(rng.choice(["user", "assistant", None, "tool\n>"]), rng.choice([*HARD, None]) if rng.random() < 0.3 else "word " * rng.randint(0, 70))
                  for _ in range(rng.choice([0, 1, 5, 40, 300]))]
        rows += [(conv, i, *t, "x") for i, t in enumerate(turns)]
    rows += [(None, 0, "user", "hi", "x"), (None, 1, "assistant", "hello", "x"), (99, None, "assistant", "word " * 900, "x"), (99, 1, "user", "b", "x")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, window string")
    path = tokenizer_file()
    made = chat_windows.format_windows(table, path, budget=120, history=40)
    found, said = defaultdict(list), defaultdict(list)
    for r in made.collect():
        found[r.conv_id].append(r)
    for conv, _, role, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0)):
        said[conv].append((role or "", text or ""))
    assert found.keys() == said.keys()
    tokenizer = WordTokenizer(path)
    for conv, windows in found.items():
        turns, learned, before = [], [], []
        for number, w in enumerate(windows):
            assert w.window == number and w.n_tokens == len(tokenizer.ids(w.text)) // 4
            shown = chat_windows.read_turns(w.text)
            fresh = shown[w.n_repeated:]
            assert fresh and (w.n_tokens <= 120 or len(fresh) == 1)
            system = said[conv][0][0] == "system" and number > 0
            assert not system or shown[0] == said[conv][0]
            history = shown[int(system):w.n_repeated]
            assert history == turns[len(turns) - len(history):] and (number or not history)
            turns += fresh
            learned += [chat_windows.unescape(w.text[s.start:s.end]) for s in w.targets]
        assert turns == said[conv]
        assert learned == [text for role, text in turns if role == "assistant"]
    digests = {r.conv_id: r for r in chat_windows.read_back(made).collect()}
    assert digests.keys() == said.keys()
    for conv, turns in said.items():
        answers = "".join(t for r, t in turns if r == "assistant")
        everything = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert digests[conv][1:] == (len(turns), everything, len(answers), hashlib.sha256(answers.encode()).hexdigest(), sum(len(w.text) for w in found[conv]))
    assert chat_windows.read_back(chat_windows.format_windows(table.limit(0), path)).count() == 0
