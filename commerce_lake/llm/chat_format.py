"""Formats conversations as training text, with a loss mask over what the assistant says.

Every turn becomes

    <|im_start|>role<|im_sep|>text<|im_end|>

and adjacent turns of one role share a block, their texts separated by further
<|im_sep|> marks. Texts and roles may hold such marks themselves, or those of
other common templates (<s>, </s>, [INST], [/INST]). They are escaped by one
backslash after the mark's first character, which `unescaped` takes out again,
so no text can pass for a mark and every conversation can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, BETWEEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
PIECE_CHARS = 4096

#: First character, backslashes and rest of every control string.
_CONTROL = r"(<|\[)(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"(<|\[)\\(\\*)(\||/?s>|/?INST\])"


def escaped(text: Column | str) -> Column:
    """`text` with one more backslash in every control string; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _CONTROL, r"$1\\$2$3")


def unescaped(text: Column | str) -> Column:
    """Takes one backslash out of every escaped control string."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def formatted_conversations(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One training text per conversation, from rows (conv_id, turn, role, text).

    Turns are sorted by number, those with the same number by role and text, and
    turns without a number come first. NULL roles and texts count as empty, and
    repeated rows as further turns. Rows without a conv_id form a conversation.

    Returns (conv_id, formatted, loss_spans). `loss_spans` holds {start, length}
    in characters for each text of `trained_role`, without the marks around it.
    Other columns are ignored. A conversation is one string, so it has to fit
    into a task; the time it takes grows in proportion to its length.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = turns.select("conv_id", "turn", escaped("role").alias("role"), escaped("text").alias("text"))
    turns = (turns.withColumn("number", F.row_number().over(in_order))
             .withColumn("opens", (F.col("number") == 1) | (F.col("role") != F.lag("role").over(in_order)))
             .withColumn("marks", F.when(~F.col("opens"), len(BETWEEN))
                         .otherwise(len(START + BETWEEN) + F.length("role") + F.when(F.col("number") > 1, len(END)).otherwise(0)))
             .withColumn("block", F.count_if("opens").over(so_far))
             .withColumn("end", F.sum(F.col("marks") + F.length("text")).over(so_far)))
    # Each block gathers the adjacent turns of one role, and each conversation its blocks; all of it in one exchange.
    told = F.sort_array(F.collect_list(F.struct("number", "text", "end")))
    blocks = turns.groupBy("conv_id", "block").agg(F.first("role").alias("role"), told.alias("told"))
    spans = F.transform("told", lambda turn: F.struct(
        (turn["end"] - F.length(turn["text"])).cast("int").alias("start"), F.length(turn["text"]).alias("length")))
    blocks = blocks.select(
        "conv_id", "block",
        F.concat(F.lit(START), "role", F.lit(BETWEEN), F.array_join("told.text", BETWEEN), F.lit(END)).alias("formatted"),
        F.when(F.col("role") == trained_role, spans).otherwise(F.array()).alias("spans"))
    conversations = blocks.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("block", "formatted", "spans"))).alias("blocks"))
    return conversations.select("conv_id", F.array_join("blocks.formatted", "").alias("formatted"),
                                F.flatten("blocks.spans").alias("loss_spans"))


def read_back(formatted: str) -> Column:
    """The turns in a column of formatted conversations, as an array of {role, text}."""
    blocks = F.filter(F.split(formatted, rf"\Q{END}\E", -1), lambda block: block != "")
    parts = F.transform(blocks, lambda block: F.split(
        F.substring(block, len(START) + 1, 1 << 30), rf"\Q{BETWEEN}\E", -1))
    return F.flatten(F.transform(parts, lambda part: F.transform(
        F.slice(part, F.lit(2), F.size(part) - 1),
        lambda text: F.struct(unescaped(part[0]).alias("role"), unescaped(text).alias("text")))))


def trained_text(formatted: str, loss_spans: str) -> Column:
    """What lies under the loss mask, unescaped and with nothing between.

    Finding a position means counting characters from the start of a string, so the
    text is cut into pieces first, and each span is looked up in those that it touches.
    """
    def looked_up(pieces: Column) -> Column:
        def text(span: Column) -> Column:
            first = F.floor(span["start"] / PIECE_CHARS).cast("int")
            last = F.floor((span["start"] + span["length"]) / PIECE_CHARS).cast("int")
            touched = F.array_join(F.slice(pieces, first + 1, last - first + 1), "")
            return unescaped(F.substring(touched, span["start"] - first * PIECE_CHARS + 1, span["length"]))
        return F.array_join(F.transform(loss_spans, text), "")

    pieces = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))
    # As the element of an array, the pieces are made once and not for every span.
    return F.transform(F.array(pieces), looked_up)[0]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and digests what can be read back from the result: all turns, and the trained text."""
    texts = formatted_conversations(turns).select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
        read_back("formatted").alias("turns"), trained_text("formatted", "loss_spans").alias("trained"))
    said = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return texts.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars")
