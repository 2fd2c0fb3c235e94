"""Conversations as training texts: turns between marks, with a mask of what
the model learns, and a parser that gives the turns back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What stands before and after a turn's text, by role; other roles use OTHER.
# Each mark has one opening bracket, at its start, so none can begin in a text
# and end in the mark behind it.
MARKS = {"user": ("[INST] ", " [/INST]"), "system": ("[SYS] ", " [/SYS]"), "assistant": (" ", "</s>")}
OTHER = ("[TURN] ", "[TEXT] ", " [/TURN]")
CONTROL = r"(?:/?(?:INST|SYS|TURN|TEXT)\]|/?s>)"
TURN_END = r"(?<=[\]>])(?<=\[/INST\]|\[/SYS\]|\[/TURN\]|</s>)"
TURN = "struct<role: string, text: string>"


def escape(text: Column) -> Column:
    """``text`` with a backslash more after the bracket of every control string."""
    return F.regexp_replace(text, rf"([\[<])(\\*{CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` made this of: one backslash less each."""
    return F.regexp_replace(text, rf"([\[<])\\(\\*{CONTROL})", "$1$2")


def _own_role(role: Column) -> Column:
    return role.isin(*MARKS)


def _opening(role: Column, shown_role: Column) -> Column:
    """The marks, and the role where they don't tell it, before a turn's text."""
    own = F.concat(F.lit(OTHER[0]), shown_role, F.lit(OTHER[1]))
    for name, (before, _) in MARKS.items():
        own = F.when(role == name, before).otherwise(own)
    return own


def _closing(role: Column) -> Column:
    after = F.lit(OTHER[2])
    for name, (_, mark) in MARKS.items():
        after = F.when(role == name, mark).otherwise(after)
    return after


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of structs of role and text.

    The text is cut behind every closing mark; the mark tells the role.  A
    turn that lacks its opening mark, or holds a control string that is not
    escaped, was not written by this template: its text is null.
    """
    def plain(text: Column) -> Column:
        return F.when(~text.rlike(rf"[\[<]{CONTROL}"), unescape(text))

    def inner(piece: Column, before: str, after: str) -> Column:
        fits = piece.startswith(before) & (F.length(piece) >= len(before) + len(after))
        return F.when(fits, F.substring(piece, F.lit(len(before) + 1), F.length(piece) - (len(before) + len(after))))

    def turn(piece: Column) -> Column:
        body = F.split(inner(piece, OTHER[0], OTHER[2]), r"\[TEXT\] ", 2)
        found = F.struct(plain(body[0]).alias("role"), plain(F.get(body, F.lit(1))).alias("text")).cast(TURN)
        for name, (before, after) in MARKS.items():
            found = F.when(piece.endswith(after), F.struct(F.lit(name).alias("role"), plain(inner(piece, before, after)).alias("text"))
                           .cast(TURN)).otherwise(found)
        return found

    return F.transform(F.filter(F.split(formatted, TURN_END), lambda piece: piece != ""), turn)


def masked_texts(formatted: Column, mask: Column) -> Column:
    """The texts under a mask, unescaped, as an array.

    Four bytes a character make a span's place in the text known, so that
    long conversations are not counted through for every span.
    """
    wide = F.transform(F.array(F.encode(formatted, "UTF-32")), lambda w: F.transform(
        mask, lambda span: unescape(F.decode(F.substring(w, 4 * span["start"] + 1, 4 * span["length"]), "UTF-32"))))
    return wide[0]


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", learn: str = "assistant") -> DataFrame:
    """Write every conversation as one text, with a mask of what ``learn`` says.

    A turn is first written as it is and read back by ``read_turns``.  If it
    does not come back the same, since it holds marks or escapes of its own,
    its control strings are escaped, which always reads back.  The whole
    conversation is then read back once more and compared with its turns.

    Turns are ordered by ``turn_col`` (nulls first), equal ones by role and
    text; repeated rows are separate turns.  Null roles and texts count as
    empty.  Rows without an id are conversations of one turn.  An empty table
    gives an empty result.  Only the named columns are read.  A conversation
    must fit in one value, 2 GB.

    Returns ``id_col``, n_turns, formatted and mask, an array of start (from
    0) and length in characters of ``formatted``.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    alone = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
    said = turns.select(F.col(id_col).alias("id"), alone.alias("alone"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))

    def written(shown_role: Column, shown_text: Column) -> Column:
        return F.concat(_opening(F.col("role"), shown_role), shown_text, _closing(F.col("role")))

    same = F.array(F.struct("role", "text").cast(TURN))
    as_is = written(F.col("role"), F.col("text"))
    role_shown = F.when(_own_role(F.col("role")), F.col("role")).otherwise(escape(F.col("role")))
    shown = (said.withColumn("clear", F.coalesce(read_turns(as_is) == same, F.lit(False)))
             .withColumn("piece", F.when(F.col("clear"), as_is).otherwise(written(role_shown, escape(F.col("text")))))
             .withColumn("before", F.length(_opening(F.col("role"), F.when(F.col("clear"), F.col("role")).otherwise(role_shown)))))

    in_order = Window.partitionBy("id", "alone").orderBy("turn", "role", "text")
    placed = (shown.withColumn("at", F.row_number().over(in_order))
              .withColumn("end", F.sum(F.length("piece").cast("bigint")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("span", F.struct((F.col("end") - F.length("piece") + F.col("before")).cast("int").alias("start"),
                                           (F.length("piece") - F.col("before") - F.length(_closing(F.col("role")))).alias("length"))))
    whole = (placed.groupBy("id", "alone")
             .agg(F.sort_array(F.collect_list(F.struct("at", "piece", "role", "text", "span"))).alias("turns"))
             .withColumn("formatted", F.array_join("turns.piece", "")))
    source = F.transform("turns", lambda t: F.struct(t["role"], t["text"]).cast(TURN))
    checked = F.when(read_turns(F.col("formatted")) == source, F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("conversation can't be read back: "), F.coalesce(F.col("id").cast("string"), F.lit("null")))))
    return whole.select(F.col("id").alias(id_col), F.size("turns").cast("bigint").alias("n_turns"), checked.alias("formatted"),
                        F.filter("turns", lambda t: t["role"] == learn)["span"].alias("mask"))


def conversation_digests(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What can be read back from formatted conversations: digests of all
    turns and of the texts under the mask, to compare corpora by."""
    def line(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    turns, learned = read_turns(F.col("formatted")), F.array_join(masked_texts(F.col("formatted"), F.col("mask")), "")
    return (formatted.withColumn("_turns", turns).withColumn("_learned", learned)
            .select(id_col, F.size("_turns").cast("bigint").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("_turns", line), ""), 256).alias("turns_sha256"),
                    F.length("_learned").cast("bigint").alias("loss_chars"), F.sha2("_learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars")))
