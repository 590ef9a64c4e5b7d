"""Conversations as training text, in windows of a limited number of tokens.

Running sums of the turns' tokens cut a conversation into spans of whole turns. Each span
becomes a window: the conversation's system turn, as many of the turns just before as still fit
the limit, and the span's own turns. Loss falls on the text of the assistant's turns in the span, never on what
is repeated, so each of them is learnt once.

Turns are marked as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``. Where a
text holds ``<|`` itself, a backslash goes between the two signs, and one more where backslashes
stand there already, so the marks can't be forged and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|nl|>"
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame, budget: int = 2048) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) into windows of at most ``budget`` tokens.

    Returns conv_id, window (from 0), text, n_repeated (leading turns that earlier windows hold
    too) and loss: the spans of ``text`` to learn, as code points, the end excluded.

    A turn counts its words and signs, and four more for its marks. Turns stay whole: one longer than
    the budget is a window alone, the only kind above the budget. A turn that fills much of a
    window is a span of its own, and the system turn is left out beside a turn that leaves no room
    for it. Repeated turns take a quarter of the budget at most. Turns go by ``turn``, then role
    and text; null comes first, a null role or text is empty, and repeated rows are turns of
    their own. Rows without conv_id are one conversation.
    """
    t = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    t = t.withColumn("tokens", F.regexp_count("text", F.lit(TOKEN)) + 4)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = t.select("*", F.row_number().over(order).alias("nth"), (F.sum("tokens").over(so_far) - F.col("tokens")).alias("start"),
                 F.first(F.when(F.col("role") == "system", F.struct("text", "tokens"))).over(so_far).alias("system"))
    # Beside the system turn, a span holds the turns that start within half the room, and none of
    # them is longer than a quarter of it.
    room = F.greatest(budget - F.coalesce("system.tokens", F.lit(0)), F.lit(budget // 2))
    t = t.withColumn("cell", F.floor(F.col("start") / (room / 2))).withColumn("long", F.col("tokens") > room / 4)
    nth = Window.partitionBy("conv_id").orderBy("nth")
    opens = (F.lag("cell").over(nth) != F.col("cell")) | F.col("long") | F.lag("long").over(nth)
    t = t.withColumn("opens", F.coalesce(opens, F.lit(False)))
    t = t.withColumn("window", F.sum(F.col("opens").cast("int")).over(nth.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    # Each turn is new in its own window and may be context in the next; the first turn of a
    # window brings the system turn along.
    span = Window.partitionBy("conv_id", "window")
    following = Window.partitionBy("conv_id").orderBy("window").rangeBetween(1, 1)
    t = t.withColumns({"new": F.sum("tokens").over(span), "next": F.sum("tokens").over(following)})
    beside = lambda new: F.when(F.col(new) + F.col("system.tokens") <= budget, F.col("system.tokens"))
    left = F.least(budget - F.col("next") - F.coalesce(beside("next"), F.lit(0)), F.lit(budget // 4))
    is_system = (F.col("nth") == 1) & (F.col("role") == "system")
    near = (F.max(F.col("start") + F.col("tokens")).over(span) - F.col("start") <= left) & ~is_system
    first = F.col("nth") == F.min("nth").over(span)
    place = lambda window, part, role, text: F.struct(window.alias("window"), F.lit(part).alias("part"), role.alias("role"), text.alias("text"))
    places = F.array_compact(F.array(
        place(F.col("window"), 2, F.col("role"), F.col("text")),
        F.when(near, place(F.col("window") + 1, 1, F.col("role"), F.col("text"))),
        F.when(first & (F.col("window") > 0) & beside("new").isNotNull(), place(F.col("window"), 0, F.lit("system"), F.col("system.text")))))
    said = t.select("conv_id", "nth", places.alias("places")).select("conv_id", "nth", F.explode("places").alias("p")).select("conv_id", "nth", "p.*")

    head = F.concat(F.lit(START), F.regexp_replace(escape(F.col("role")), "\n", BREAK), F.lit("\n"))
    said = said.withColumn("head", head).withColumn("body", escape(F.col("text")))
    said = said.withColumn("turn_text", F.concat("head", "body", F.lit(END)))
    before = Window.partitionBy("conv_id", "window").orderBy("part", "nth").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.sum(F.char_length("turn_text")).over(before), F.lit(0)) + F.char_length("head")
    said = said.withColumn("begins", begins)
    learnt = F.when((F.col("part") == 2) & (F.col("role") == "assistant"),
                    F.struct(F.col("begins").alias("start"), (F.col("begins") + F.char_length("body")).alias("end")))
    return (said.groupBy("conv_id", "window")
            .agg(F.sort_array(F.collect_list(F.struct("part", "nth", "turn_text"))).alias("said"),
                 F.sort_array(F.collect_list(learnt)).alias("loss"), F.count_if(F.col("part") < 2).alias("n_repeated"), F.max("part").alias("last"))
            .where("last = 2")
            .select("conv_id", "window", F.array_join("said.turn_text", "").alias("text"), "n_repeated", "loss"))


def read_back(windows: DataFrame) -> DataFrame:
    """The conversations that formatted ``windows`` hold: conv_id, turns (role and text, each
    turn once, in order), learnt (the text under the loss spans) and formatted_chars."""
    parts = F.slice(F.split("text", r"<\|im_start\|>", -1), F.col("n_repeated").cast("int") + 2, 1 << 30)
    turn = lambda p: F.struct(unescape(F.replace(F.substring_index(p, "\n", 1), F.lit(BREAK), F.lit("\n"))).alias("role"),
                              unescape(F.substr(p, F.instr(p, "\n") + 1, F.char_length(p) - F.instr(p, "\n") - len(END))).alias("text"))
    loss = F.transform("loss", lambda s: unescape(F.substr(F.col("text"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    read = windows.select("conv_id", "window", F.transform(parts, turn).alias("turns"), F.array_join(loss, "").alias("learnt"),
                          F.char_length("text").cast("long").alias("chars"))
    return (read.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("window", "turns", "learnt"))).alias("w"), F.sum("chars").alias("formatted_chars"))
            .select("conv_id", F.flatten("w.turns").alias("turns"), F.array_join("w.learnt", "").alias("learnt"), "formatted_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all ``turns`` and sum up per conversation what can be read back from the result."""
    back = read_back(format_conversations(turns))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.char_length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
