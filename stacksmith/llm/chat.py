"""Chat formatting with a grammar that reads its own output back.

A conversation becomes one text, turn after turn::

    <|im_start|>role
    text<|im_end|>

The parser ends a turn at its end mark, and a role or text at any control string; then it
decodes the escapes below.  Every turn is rendered as written and parsed again.  Where the
parser gives back another role or text, the text, the role or both are escaped, in this
order, until both come back exactly.

Defined cases: a NULL role or text counts as empty; turns are ordered by turn
number (NULL first), then role and text, and repeated rows stay repeated turns;
an empty table gives an empty result.  Only the named columns are read, so
others may have any name.  A conversation is one string and so has to fit a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"

# Strings that chat models treat as marks; none may stand inside a text.
CONTROL = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

# Characters and their escapes; the first is escaped first and decoded last.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("[", "&#91;"))
LINE_BREAK = ("\n", "&#10;")  # only in roles, which end at a line break


def _replace(text: Column, pairs) -> Column:
    return reduce(lambda c, pair: F.replace(c, F.lit(pair[0]), F.lit(pair[1])), pairs, text)


def escape(text: Column, pairs=ESCAPES) -> Column:
    return _replace(text, pairs)


def unescape(text: Column) -> Column:
    """The text that a body or role of the formatted output stands for."""
    return _replace(text, [(coded, plain) for plain, coded in reversed((*ESCAPES, LINE_BREAK))])


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))


def read_turn(turn: Column) -> Column:
    """Struct of role and text that the parser reads from a turn without its end mark."""
    rest = F.substring(turn, len(START) + 1, 2**31 - 1)

    def until_control(part: Column) -> Column:
        return reduce(lambda c, mark: F.substring_index(c, mark, 1), CONTROL, part)

    return F.struct(
        unescape(until_control(F.substring_index(rest, "\n", 1))).alias("role"),
        unescape(until_control(F.substring(rest, F.instr(rest, "\n") + 1, F.lit(2**31 - 1)))).alias("text"),
    )


def _readable(role: Column, text: Column) -> Column:
    """Struct of the first spelling of a role and text from which the parser gives both back."""
    safe_role, safe_text = escape(role, (*ESCAPES, LINE_BREAK)), escape(text)
    source = F.struct(role.alias("role"), text.alias("text"))

    def spelling(head: Column, body: Column) -> Column:
        return F.struct(head.alias("head"), body.alias("body"))

    def comes_back(head: Column, body: Column) -> Column:
        return read_turn(F.substring_index(render_turn(head, body), END, 1)) == source

    tried = [(role, text), (role, safe_text), (safe_role, text)]
    return F.coalesce(*(F.when(comes_back(*pair), spelling(*pair)) for pair in tried), spelling(safe_role, safe_text))


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One formatted text per conversation, with the spans that a model learns from.

    Returns ``conversation``, ``formatted``, ``loss_spans`` (start and end of
    each assistant text in code points, end exclusive) and ``n_escaped``.
    """
    plain = turns.select(
        F.col(conversation).alias("conv"),
        F.col(order).alias("place"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    spelled = plain.withColumn("spelling", _readable(F.col("role"), F.col("text")))
    rendered = spelled.select(
        "conv", "place", "role", "text", "spelling.head", "spelling.body", (F.col("spelling.body") != F.col("text")).cast("int").alias("escaped")
    ).withColumn("turn", render_turn(F.col("head"), F.col("body")))
    before = Window.partitionBy("conv").orderBy("place", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = rendered.withColumn("start", F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)))
    body_start = F.col("start") + len(START) + F.length("head") + 1
    loss = F.when(
        F.col("role") == "assistant",
        F.struct(body_start.alias("start"), (body_start + F.length("body")).alias("end")),
    )
    grouped = placed.groupBy("conv").agg(
        F.sort_array(F.collect_list(F.struct("start", "turn"))).alias("parts"),
        F.sort_array(F.collect_list(loss)).alias("loss_spans"),
        F.sum("escaped").alias("n_escaped"),
    )
    return grouped.select(
        F.col("conv").alias(conversation), F.array_join("parts.turn", "").alias("formatted"), "loss_spans", "n_escaped"
    )


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as structs of role and text."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    turns = F.slice(parts, 1, F.size(parts) - 1)  # nothing follows the last end mark
    return F.transform(turns, read_turn)


def learned_texts(formatted: Column, loss_spans: Column) -> Column:
    """The original text under each span of the loss mask."""
    return F.transform(
        loss_spans,
        lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))),
    )


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Counts and digests of formatted conversations, all read back from the formatted text."""
    read = formatted.select(
        conversation,
        "formatted",
        "n_escaped",
        parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(learned_texts(F.col("formatted"), F.col("loss_spans")), "").alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        conversation,
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "n_escaped",
    )
