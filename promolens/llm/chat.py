"""Chat formatting: records of any known layout to one marked-up text with a loss mask.

Chat data comes as ``messages``, ``conversations``, prompt and response, instruction and output, and
so on. The nested field paths of a JSON record are hashed to a fingerprint, and the fingerprint selects
a declared mapping to canonical turns (role and text). Turns are then written with markers around them.
Control strings that occur inside a text get one backslash more after their first character; reading
removes one, so any text comes back unchanged and none can pose as a marker.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
# Control strings of common chat templates, this one's included, with any backslashes added before.
_CONTROL = r"(/?s>|/?INST\]|/?SYS>>|\|[A-Za-z0-9_]+\|>)"
_TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """A record layout: example records that show its field paths, and SQL over variant ``v`` for its turns."""

    name: str
    examples: tuple[str, ...]
    turns: str


def _pairs(*fields: tuple[str, str]) -> str:
    """Turns from single fields: (role, path)."""
    return "array(" + ", ".join(
        f"named_struct('role', '{role}', 'text', variant_get(v, '$.{path}', 'string'))" for role, path in fields
    ) + ")"


LAYOUTS = (
    Layout(
        "messages",
        ('{"messages": [{"role": "", "content": ""}]}',),
        "transform(variant_get(v, '$.messages', 'array<struct<role: string, content: string>>'),"
        " m -> named_struct('role', m.role, 'text', m.content))",
    ),
    Layout(
        "conversations",
        ('{"conversations": [{"from": "", "value": ""}]}',),
        "transform(variant_get(v, '$.conversations', 'array<struct<`from`: string, value: string>>'),"
        " m -> named_struct('role', CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant'"
        " ELSE m.`from` END, 'text', m.value))",
    ),
    Layout("prompt", ('{"prompt": "", "response": ""}',), _pairs(("user", "prompt"), ("assistant", "response"))),
    Layout(
        "instruction",
        ('{"system": "", "instruction": "", "output": ""}',),
        _pairs(("system", "system"), ("user", "instruction"), ("assistant", "output")),
    ),
)


def fingerprint(variant: Column) -> Column:
    """Hash of the nested field paths of a variant value, whatever the types of its leaves."""
    paths = F.regexp_replace(F.schema_of_variant(variant), r": (?!ARRAY|OBJECT)[A-Z]+(\([0-9, ]*\))?", "")
    return F.xxhash64(paths)


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Adds ``layout`` and ``turns`` (array of role and text) read from the JSON text in ``record``.

    Null roles and texts become empty. A record that is null, isn't JSON or has an undeclared layout
    keeps null in both, so it can be counted and given a mapping. Existing columns of these names are replaced.
    """
    df = records.withColumn("v", F.try_parse_json(record)).withColumn("_print", fingerprint(F.col("v")))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(_TURNS)
    for layout in layouts:
        known = F.col("_print").isin([fingerprint(F.parse_json(F.lit(e))) for e in layout.examples])
        name = F.when(known, layout.name).otherwise(name)
        turns = F.when(known, F.expr(layout.turns)).otherwise(turns)
    filled = F.transform("turns", lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"),
                                                     F.coalesce(t["text"], F.lit("")).alias("text")))
    return df.withColumns({"layout": name, "turns": turns}).withColumn("turns", filled).drop("v", "_print")


def format_chat(df: DataFrame, learned_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Adds ``formatted`` and ``loss_spans`` for the conversations in ``turns``.

    ``loss_spans`` lists start and length, in code points of ``formatted``, of every text that a model
    should learn to write: those of ``learned_roles``, without their markers.
    """
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), _escaped(t["role"]), F.lit(TEXT)).alias("head"),
        _escaped(t["text"]).alias("body"),
        t["role"].isin(*learned_roles).alias("learned"),
    ))
    df = df.withColumn("_parts", parts)
    spans = F.expr(
        f"""aggregate(_parts,
            named_struct('at', 0, 'spans', cast(array() AS array<struct<start: int, length: int>>)),
            (a, p) -> named_struct(
                'at', a.at + length(p.head) + length(p.body) + {len(END)},
                'spans', if(p.learned, concat(a.spans, array(named_struct(
                    'start', a.at + length(p.head), 'length', length(p.body)))), a.spans)),
            a -> a.spans)"""
    )
    text = F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return df.withColumns({"formatted": text, "loss_spans": spans}).drop("_parts")


def read_chat(df: DataFrame) -> DataFrame:
    """Adds what ``formatted`` and ``loss_spans`` say: ``turns`` and ``learned``, the texts under the mask."""
    marked = F.split("formatted", r"<\|end\|>", -1)
    turns = F.transform(F.slice(marked, F.lit(1), F.size(marked) - 1), lambda p: F.struct(
        _unescaped(F.substring_index(F.substring(p, len(START) + 1, 2**31 - 1), TEXT, 1)).alias("role"),
        _unescaped(F.substring_index(p, TEXT, -1)).alias("text"),
    ))
    learned = F.transform("loss_spans", lambda s: _unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return df.withColumns({"turns": turns, "learned": learned})
