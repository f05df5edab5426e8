"""CSV records from files stored one physical line per row.

Exports arrive as rows ``(file_name, line_no, line)``.  A quoted field may
span lines, so a record is one or more consecutive lines.  Whether a line
starts a record depends on the quoting state left by every earlier line of
its file, which is a running computation over lines:

* each line is classified by where it leaves the quoting state when it
  starts outside a quoted field and when it starts inside one; it either
  sets the state (``const``), keeps it, or flips it (``swap``);
* the state before a line is the value set by the last ``const`` line,
  flipped once per ``swap`` line since.  Lines are cut into blocks of
  consecutive line numbers; the state is found inside each block with a
  bounded window and carried between blocks through a small per-block
  table, so no file is ever handled by one task, however large;
* single-line records, the vast majority, need no grouping at all; only
  lines of multi-line records are gathered by their first line.

Quoting rules (loose, as legacy report writers produce): a field that
starts with a double quote is quoted; inside it a doubled quote is one
quote, a quote followed by a comma, a line end or the end of the text
closes the field, and any other quote is literal.  Quotes inside unquoted
fields are literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stacksmith.session import stored


# Lines per block: a block is the largest unit one window task handles.
DEFAULT_BLOCK_LINES = 1 << 20

# One unit of quoted-field content on a physical line.
_CONTENT = r'(?:[^"]|""|"(?=[^,"]))'
_QUOTED = rf'"{_CONTENT}*+"(?=,|\z)'
_FIELD = rf'(?:{_QUOTED}|[^,"][^,]*)?'
# A line that, started outside quotes, ends outside quotes.
_CLOSED_FROM_CLOSED = rf"^{_FIELD}(?:,{_FIELD})*\z"
# A line that, started inside a quoted field, ends outside quotes.
_CLOSED_FROM_OPEN = rf'^{_CONTENT}*+"(?=,|\z)(?:,{_FIELD})*\z'

# Field tokens of a whole record (line feeds may sit inside quoted fields).
_RECORD_CONTENT = r'(?:[^"]|""|"(?=[^,"\n]))'
_TOKEN = rf',("{_RECORD_CONTENT}*+(?:"(?=,|\n|\z)|\z)|[^,]*)'
_QUOTED_VALUE = rf'^"({_RECORD_CONTENT}*+)'


def assemble_records(
    lines: DataFrame, first_line: int = 1, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """``(file_name, line_no, text)``: one row per CSV record.

    Lines numbered below ``first_line`` (a banner) are skipped.  ``line_no``
    is the record's first line and ``text`` its lines joined by line feeds.

    One pass over the lines, cut into blocks of ``block_lines`` line numbers:
    inside a (file, block) window every line gets its quoting state and its
    record start twice, once for each state the block may be entered in; a
    small per-block table then resolves each block's entry state from the
    blocks before it, and one join picks the right variant for every line.
    """
    section = lines.filter(F.col("line_no") >= first_line).select("file_name", "line_no", "line")
    oc = ~F.col("line").rlike(_CLOSED_FROM_CLOSED)  # open at the end if entered closed
    oo = ~F.col("line").rlike(_CLOSED_FROM_OPEN)  # open at the end if entered open
    df = section.select(
        "file_name",
        "line_no",
        "line",
        F.floor(F.col("line_no") / F.lit(block_lines)).cast("bigint").alias("_blk"),
        oc.alias("_oc"),
        oo.alias("_oo"),
    )
    swap = (F.col("_oc") & ~F.col("_oo")).cast("int")
    const = F.col("_oc") == F.col("_oo")
    upto = Window.partitionBy("file_name", "_blk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("file_name", "_blk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_swap", swap).withColumn("_ls", F.sum("_swap").over(upto))
    # A line that fixes the state: its position and the state it leaves, relative to swaps so far.
    df = df.withColumn(
        "_ckey",
        F.when(const, F.col("line_no") * 2 + F.col("_oc").cast("int").bitwiseXOR((F.col("_ls") % 2).cast("int"))),
    )
    df = df.withColumn("_lc", F.max("_ckey").over(before))
    swaps_before = ((F.col("_ls") - F.col("_swap")) % 2).cast("int")
    fixed = F.col("_lc").isNotNull()
    state_if = {
        e: F.when(fixed, (F.col("_lc") % 2).cast("int").bitwiseXOR(swaps_before)).otherwise(
            F.lit(e).bitwiseXOR(swaps_before)
        )
        for e in (0, 1)
    }
    for e in (0, 1):
        df = df.withColumn(f"_start{e}", F.when(state_if[e] == 0, F.col("line_no")))
        df = df.withColumn(f"_rs{e}", F.max(f"_start{e}").over(upto))
    df = df.withColumn("_open0", state_if[0] == 1).withColumn("_open1", state_if[1] == 1)

    blocks = df.groupBy("file_name", "_blk").agg(
        F.sum("_swap").alias("_bs"),
        F.max("_ckey").alias("_bkey_local"),
        F.max("_start0").alias("_bmax0"),
        F.max("_start1").alias("_bmax1"),
    )
    # State after the block if it holds a fixing line, relative to swaps before the block.
    block_end = (F.col("_bkey_local") % 2).cast("int").bitwiseXOR((F.col("_bs") % 2).cast("int"))
    prior = Window.partitionBy("file_name").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    upto_blk = Window.partitionBy("file_name").orderBy("_blk").rowsBetween(Window.unboundedPreceding, 0)
    blocks = blocks.withColumn("_ps", F.sum("_bs").over(upto_blk))
    blocks = blocks.withColumn(
        "_bkey",
        F.when(
            F.col("_bkey_local").isNotNull(),
            F.col("_blk") * 2 + block_end.bitwiseXOR((F.col("_ps") % 2).cast("int")),
        ),
    )
    blocks = blocks.withColumn("_last_bkey", F.max("_bkey").over(prior))
    entry = F.coalesce((F.col("_last_bkey") % 2).cast("int"), F.lit(0)).bitwiseXOR(
        ((F.col("_ps") - F.col("_bs")) % 2).cast("int")
    )
    blocks = blocks.withColumn("_entry", entry)
    blocks = blocks.withColumn(
        "_bmax", F.when(F.col("_entry") == 0, F.col("_bmax0")).otherwise(F.col("_bmax1"))
    ).withColumn("_prior_start", F.max("_bmax").over(prior))
    blocks = blocks.select("file_name", "_blk", "_entry", "_prior_start")

    df = df.join(blocks, ["file_name", "_blk"])
    entered0 = F.col("_entry") == 0
    df = df.select(
        "file_name",
        "line_no",
        "line",
        "_oc",
        F.when(entered0, F.col("_open0")).otherwise(F.col("_open1")).alias("_open_before"),
        F.greatest(
            F.col("_prior_start"), F.when(entered0, F.col("_rs0")).otherwise(F.col("_rs1"))
        ).alias("_start"),
    )
    # A line that starts a record and ends outside quotes is a whole record.
    single = ~F.col("_open_before") & ~F.col("_oc")
    singles = df.filter(single).select("file_name", "line_no", F.col("line").alias("text"))
    multi = (
        df.filter(~single & F.col("_start").isNotNull())
        .groupBy("file_name", F.col("_start").alias("line_no"))
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_ls"))
        .select("file_name", "line_no", F.array_join(F.transform("_ls", lambda x: x["line"]), "\n").alias("text"))
    )
    return singles.unionByName(multi)


def split_fields(text, empty_is_null: bool = False):
    """The record's fields as an array of strings, quotes removed.

    With ``empty_is_null`` an unquoted empty field is NULL and a quoted
    empty field is ''; otherwise both are ''.
    """
    tokens = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_TOKEN), 1)

    def value(tok):
        quoted = F.replace(F.regexp_extract(tok, _QUOTED_VALUE, 1), F.lit('""'), F.lit('"'))
        plain = F.when(tok == "", F.lit(None).cast("string")).otherwise(tok) if empty_is_null else tok
        return F.when(tok.startswith('"'), quoted).otherwise(plain)

    return F.transform(tokens, value)


def read_csv_records(
    lines: DataFrame,
    first_line: int = 1,
    empty_is_null: bool = False,
    block_lines: int = DEFAULT_BLOCK_LINES,
) -> DataFrame:
    """``(file_name, line_no, text, fields, n_fields, is_header)`` per record.

    The header is each file's first record.  Records are assembled and split once and stored:
    finding headers and repeats then reads only the columns it needs.  A file's records are
    spread before they are split, as assembling leaves up to ``block_lines`` of them in one task.
    """
    assembled = assemble_records(lines, first_line, block_lines).repartition("file_name", "line_no")
    records = stored(assembled.withColumn("fields", split_fields(F.col("text"), empty_is_null)), "csv-records")
    firsts = records.groupBy("file_name").agg(F.min("line_no").alias("_first"))
    records = records.join(firsts, "file_name")
    return records.select(
        "file_name",
        "line_no",
        "text",
        "fields",
        F.size("fields").alias("n_fields"),
        (F.col("line_no") == F.col("_first")).alias("is_header"),
    )


def bind_by_header(records: DataFrame, columns: list[str]) -> DataFrame:
    """Bind each data record's fields to ``columns`` by the names in its file's header.

    Adds ``header_fields`` (the header's field count) and one string
    column per name (NULL when the header lacks it).
    """
    headers = records.filter("is_header").select(
        "file_name", F.col("fields").alias("_header"), F.col("n_fields").alias("header_fields")
    )
    data = records.filter(~F.col("is_header")).join(headers, "file_name")
    def field(name: str):
        pos = F.array_position(F.col("_header"), F.lit(name)).cast("int")
        return F.when(pos > 0, F.try_element_at(F.col("fields"), pos)).alias(name)

    bound = [field(c) for c in columns]
    return data.select("*", *bound).drop("_header")
