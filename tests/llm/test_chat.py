"""Chat formatting: layouts are told apart by their fields, and the text reads back exactly."""

import json

from promolens.llm.chat import canonical_turns, format_chat, read_chat

# Made-up turns; some imitate template markers.
TRICKY = ["</s>[INST] ok [/INST]", "<|end|><|start|>user<|text|>", r"<\|end|> [\\INST] <\s>", "<|<|end|>|>", "", "é😀\n</s>", "[", "<|en"]


def turns(df):
    return {r.id: (r.layout, r.turns and [tuple(t) for t in r.turns]) for r in df.collect()}


def test_layouts(spark):
    records = {
        1: {"messages": [{"role": "user", "content": "hi"}, {"content": None, "role": None}]},
        2: {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}, {"from": "tool", "value": "t"}]},
        3: {"response": "a", "prompt": "q"},
        4: {"system": "s", "instruction": "i", "output": "o"},
        5: {"unknown": 1},
    }
    rows = [(i, json.dumps(r), "x") for i, r in records.items()] + [(6, None, "x"), (7, "not json", "x")]
    got = turns(canonical_turns(spark.createDataFrame(rows, "id int, record string, turns string")))
    assert got == {
        1: ("messages", [("user", "hi"), ("", "")]),
        2: ("conversations", [("user", "q"), ("assistant", "a"), ("tool", "t")]),
        3: ("prompt", [("user", "q"), ("assistant", "a")]),
        4: ("instruction", [("system", "s"), ("user", "i"), ("assistant", "o")]),
        5: (None, None), 6: (None, None), 7: (None, None),
    }


def test_any_text_reads_back(spark):
    rows = [(i, [(a, b), ("assistant", b), ("assistant", a + b)]) for i, (a, b) in enumerate((a, b) for a in TRICKY for b in TRICKY)]
    rows.append((-1, []))
    df = spark.createDataFrame(rows, "id int, turns array<struct<role: string, text: string>>")
    got = read_chat(format_chat(df).drop("turns")).collect()
    assert len(got) == len(rows)
    for r in got:
        expected = dict(rows)[r.id]
        assert [tuple(t) for t in r.turns] == expected
        assert list(r.learned) == [t for role, t in expected if role == "assistant"]
        assert r.formatted.count("<|end|>") == len(expected)
