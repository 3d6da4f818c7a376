"""Chat formatting: records of any known layout become one marked-up training text.

The field paths of each JSON record (its keys, and the keys inside its message
list) are hashed into a fingerprint, which selects a declarative mapping to
canonical turns. Turns are written as

    <|start|>ROLE<|message|>TEXT<|end|>

Control strings inside roles and texts, those of this template and of other
common ones, get a backslash after their first character, and one more if they
have some already, so they never act as marks and come back exactly.

Defined cases: a NULL role or text is empty; turns are ordered by turn number
(NULL first), then role and text; a record of unknown layout has NULL turns and
a NULL text; fields that no mapping uses are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,content:string>>"
#: The JSON reader turns away texts of over 20 million characters unless told otherwise.
LONG_TEXTS = {"maxStringLen": str(2**31 - 1)}

#: How each layout becomes turns: its fields, and (role, JSON path) pairs or a list's two keys.
LAYOUTS = [
    (["messages.role", "messages.content"], ("messages", "role", "content")),
    (["conversations.from", "conversations.value"], ("conversations", "from", "value")),
    (["prompt", "response"], [("user", "prompt"), ("assistant", "response")]),
    (["prompt", "completion"], [("user", "prompt"), ("assistant", "completion")]),
    (["question", "answer"], [("user", "question"), ("assistant", "answer")]),
    (["system", "prompt", "response"],
     [("system", "system"), ("user", "prompt"), ("assistant", "response")]),
    (["instruction", "output"], [("user", "instruction"), ("assistant", "output")]),
    (["instruction", "input", "output"], [("user", "instruction"), ("user", "input"), ("assistant", "output")]),
]

#: Other names of the usual roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: Control strings after their first character: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2")


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), "\n"))


def _known_paths(record: Column) -> Column:
    """The field paths in a JSON record that any layout uses."""
    known = F.array(*[F.lit(p) for p in sorted({p for paths, _ in LAYOUTS for p in paths})])

    lists = ("messages", "conversations")
    first = F.from_json(record, ", ".join(f"{name} array<map<string,string>>" for name in lists), LONG_TEXTS)

    def inner(name: str) -> Column:
        return F.transform(F.map_keys(F.get(first[name], F.lit(0))), lambda key: F.concat(F.lit(f"{name}."), key))

    none = F.array().cast("array<string>")
    paths = F.concat(F.coalesce(F.json_object_keys(record), none), *[F.coalesce(inner(name), none) for name in lists])
    return F.array_intersect(known, paths)


def layout_fingerprint(record: Column) -> Column:
    """Hash of the known field paths that occur in a JSON record, in any order."""
    return _fingerprint(_known_paths(record))


def _mapped(record: Column, mapping) -> Column:
    if isinstance(mapping, list):
        turn = lambda role, key: F.struct(F.lit(role).alias("role"),
                                          F.get_json_object(record, f"$.{key}").alias("content"))
        return F.array(*[turn(role, key) for role, key in mapping]).cast(TURNS)
    name, role, content = mapping
    rows = F.from_json(record, f"`{name}` array<struct<`{role}`:string,`{content}`:string>>",
                       LONG_TEXTS)[name]
    return F.transform(rows, lambda t: F.struct(t[role].alias("role"), t[content].alias("content")))


def canonical_turns(record: Column) -> Column:
    """The turns ``(role, content)`` of a JSON record, by its layout; NULL if unknown.

    Of several layouts whose fields are all present, that with most fields counts.
    """
    present = _known_paths(record)

    def fits(paths: list[str]) -> Column:
        own = F.array(*[F.lit(p) for p in paths])
        return _fingerprint(F.array_intersect(present, own)) == _fingerprint(own)

    most_first = sorted(LAYOUTS, key=lambda layout: -len(layout[0]))
    turns = F.coalesce(*[F.when(fits(paths), _mapped(record, mapping)) for paths, mapping in most_first])
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    return F.transform(turns, lambda t: F.struct(
        F.coalesce(F.get(F.map_values(F.map_filter(names, lambda k, _: k == t["role"])), 0),
                   t["role"], F.lit("")).alias("role"),
        F.coalesce(t["content"], F.lit("")).alias("content")))


def records_of_rows(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                    role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``(id, record)``: conversations stored as a row per turn, as JSON message lists."""
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("content"))
    messages = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(
        t["role"].alias("role"), t["content"].alias("content")))
    return rows.groupBy(F.col(id_col).alias("id")).agg(
        F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def format_chats(records: DataFrame) -> DataFrame:
    """``(id, record)`` to ``(id, fingerprint, formatted, loss_spans)``.

    ``loss_spans`` are the ranges ``(start, length)``, in characters of
    ``formatted``, of the assistant texts: what a model is trained to write.
    """
    turns = records.select("id", layout_fingerprint(F.col("record")).alias("fingerprint"),
                           canonical_turns(F.col("record")).alias("turns"))
    # Written and measured turn by turn, so that no text is built up more than once.
    turns = turns.withColumn("parts", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escape(t["role"]), F.lit(MESSAGE)).alias("head"),
        escape(t["content"]).alias("body"), (t["role"] == "assistant").alias("trained"))))
    size = lambda p: F.length(p["head"]) + F.length(p["body"]) + len(END)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate("parts", start, lambda s, p: F.struct(
        (s["at"] + size(p)).alias("at"),
        F.when(p["trained"], F.concat(s["spans"], F.array(F.struct(
            (s["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length")))))
        .otherwise(s["spans"]).alias("spans")), lambda s: s["spans"])
    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return turns.select("id", "fingerprint", text.alias("formatted"), spans.alias("loss_spans"))


def read_chats(formatted: Column) -> Column:
    """The turns ``(role, content)`` of a formatted text."""
    quoted = lambda mark: r"\Q" + mark + r"\E"
    pieces = F.filter(F.split(formatted, quoted(END)), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(len(START) + 1)), MESSAGE, 1)).alias("role"),
        unescape(F.substr(p, F.instr(p, MESSAGE) + len(MESSAGE))).alias("content")))


def read_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, s["start"] + 1, s["length"]))), "")
