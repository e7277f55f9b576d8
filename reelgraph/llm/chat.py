"""Chat formatting: conversations become training windows within a token budget.

Prefix sums of turn sizes cut a conversation into turn-aligned spans. Each
window opens with the conversation's system turn, repeats a limited history, and
then holds its own span. Loss falls on assistant turns of the own span only, so
that a repeated turn is never learnt twice.

A turn reads `<|im_start|>role`, a line break, the text and `<|im_end|>`. Texts
can't imitate these marks: `<|` inside a text gains a backslash, and so does
`<\\|`, which makes the change reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.llm.common import let

START, END = "<|im_start|>", "<|im_end|>\n"
BUDGET = 4096
# Share of the budget kept for repeated history.
HISTORY = 0.125
# Turns whose prefix sums are computed together in one task.
BLOCK = 256
# Budgets' worth of turns that one task cuts into windows. The last window of each such stretch may be short.
STRETCH = 32
# Copies of each system turn, so that the many windows of a long conversation don't meet it in one task.
SPREAD = 8


def escaped(text: Column) -> Column:
    """The text with no `<|` left in it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """Undo escaped()."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def role_mark(role: Column) -> Column:
    """The role on one line: per cent signs and line breaks are written as %25 and %0A."""
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def role_of(mark: Column) -> Column:
    """Undo role_mark()."""
    return F.replace(F.replace(unescaped(mark), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def estimated_tokens(formatted: Column) -> Column:
    """Tokens of a text, estimated from above, at least 1.

    Byte-level tokenizers need up to 0.45 tokens for a character of Latin prose and
    nearly one for each byte of most other scripts. Numbers and code can need
    more, and common English words need about half. Where windows must be exact or
    full, give format_chats real counts.
    """
    beyond_ascii = F.octet_length(formatted) - F.length(formatted)
    return F.ceil(F.length(formatted) * 0.45 + beyond_ascii * 1.25).cast("long")


def with_prefix_sums(sizes: DataFrame) -> DataFrame:
    """Add each turn's place, the tokens before it, and its conversation's tokens and opening system turn.

    Sums run inside blocks of turns and then over the blocks, so that a very long
    conversation is spread over many tasks.
    """
    inside = Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_last(), "role", "id")
    until_now = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("conv_id", "block")
    sizes = sizes.withColumn("block", F.floor(F.col("turn") / BLOCK)).select(
        "*",
        (F.row_number().over(inside) - 1).alias("place"),
        (F.sum("tokens").over(until_now) - F.col("tokens")).alias("before"),
        F.sum("tokens").over(whole).alias("block_tokens"),
        F.count("*").over(whole).alias("block_turns"),
    )
    every = Window.partitionBy("conv_id").orderBy(F.col("block").asc_nulls_last())
    earlier = every.rowsBetween(Window.unboundedPreceding, -1)
    every = every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = sizes.where("place = 0").select(
        F.col("conv_id").alias("of_conv"),
        F.col("block").alias("of_block"),
        F.coalesce(F.sum("block_tokens").over(earlier), F.lit(0)).alias("tokens_before"),
        F.coalesce(F.sum("block_turns").over(earlier), F.lit(0)).alias("turns_before"),
        F.sum("block_tokens").over(every).alias("total"),
        F.first(F.when(F.col("role") == "system", F.struct("id", "tokens"))).over(every).alias("opening"),
    )
    same = F.col("conv_id").eqNullSafe(F.col("of_conv")) & F.col("block").eqNullSafe(F.col("of_block"))
    return sizes.join(blocks, same).select(
        "conv_id",
        "id",
        "tokens",
        "total",
        "opening",
        (F.col("turns_before") + F.col("place")).alias("place"),
        (F.col("tokens_before") + F.col("before")).alias("before"),
    )


def cut_spans(placed: DataFrame, budget: int) -> DataFrame:
    """Cut conversations into spans of whole turns: conv_id, window, own (turns), total and opening.

    A span takes turns until the next would exceed the room that history and the
    system turn leave. window is the number of tokens before the span.
    """
    reserved = int(budget * HISTORY) + F.coalesce(F.col("opening.tokens"), F.lit(0))
    later_room = F.greatest(F.lit(budget) - reserved, F.lit(budget // 4))
    stretches = placed.groupBy("conv_id", F.floor(F.col("before") / (budget * STRETCH)).alias("stretch")).agg(
        F.first("total").alias("total"),
        F.first("opening").alias("opening"),
        F.sort_array(F.collect_list(F.struct("before", "tokens", "place", "id"))).alias("turns"),
    )

    def add_start(starts: Column, turn: Column) -> Column:
        last = F.get(starts, F.size(starts) - 1)["before"]
        room = F.when(last == 0, F.lit(budget)).otherwise(later_room)
        full = F.coalesce(turn["before"] + turn["tokens"] - last > room, F.lit(True))
        return F.when(full, F.array_append(starts, F.struct(turn["before"].alias("before"), turn["place"].alias("place")))).otherwise(starts)

    none = F.array().cast("array<struct<before:bigint,place:bigint>>")
    stretches = stretches.withColumn("starts", F.aggregate("turns", none, add_start))

    def span(start: Column, i: Column) -> Column:
        length = F.coalesce(F.get("starts", i + 1)["place"] - start["place"], F.size("turns"))
        first = start["place"] - F.col("turns")[0]["place"] + 1
        return F.struct(start["before"].alias("window"), F.slice("turns", first.cast("int"), length.cast("int")).alias("own"))

    spans = stretches.select("conv_id", "total", "opening", F.explode(F.transform("starts", span)).alias("span"))
    return spans.select("conv_id", "total", "opening", "span.window", "span.own")


def window_parts(spans: DataFrame, budget: int) -> DataFrame:
    """The turns of each window by id: kind 0 is the system turn, 1 repeated history and 2 the window's own."""
    last = F.element_at("own", -1)
    end = last["before"] + last["tokens"]

    def part(window: Column, kind: int, place: Column, turn: Column) -> Column:
        return F.struct(
            window.alias("window"), F.lit(kind).alias("kind"), place.alias("place"), turn["id"].alias("id"), turn["tokens"].alias("tokens")
        )

    # The end of a span is where the next window starts, if the conversation goes on.
    recent = F.filter(
        "own",
        lambda t: (end < F.col("total"))
        & (end - t["before"] <= int(budget * HISTORY))
        & ((t["place"] > 0) | F.col("opening").isNull()),
    )
    opening = F.filter(
        F.array(part(F.col("window"), 0, F.lit(0).cast("long"), F.col("opening"))),
        lambda _: (F.col("window") > 0) & F.col("opening").isNotNull(),
    )
    parts = F.concat(
        F.transform("own", lambda t: part(F.col("window"), 2, t["place"], t)),
        F.transform(recent, lambda t: part(end, 1, t["place"], t)),
        opening,
    )
    return spans.select("conv_id", F.explode(parts).alias("part")).select("conv_id", "part.*")


def format_chats(conversations: DataFrame, budget: int = BUDGET, tokens=estimated_tokens) -> DataFrame:
    """One row per window: conv_id, window (ascending), text, n_context, loss spans and tokens.

    The first n_context turns of a window are repeated ones. loss holds the start
    (from 0) and length in characters of each assistant text to learn. tokens
    gives a turn's token count from its formatted text, or names a column of
    conversations that holds it (null: 1). A window stays within budget unless one
    turn alone is larger than the room left to it, or the system turn takes over
    half of it: turns are never cut.

    Turns are ordered by turn, null last, then role, then a digest of the turn.
    Null texts and roles count as empty, repeated rows are turns of their own, and
    rows without a conv_id form one conversation. Other columns are ignored.

    Windows are chosen from the sizes of turns alone. Texts join them afterwards.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    formatted = F.concat(F.lit(START), role_mark(role), F.lit("\n"), escaped(text), F.lit(END))
    size = F.col("`" + tokens.replace("`", "``") + "`") if isinstance(tokens, str) else tokens(formatted)
    turns = conversations.select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        F.greatest(size, F.lit(1)).cast("long").alias("tokens"),
        F.sha2(F.to_json(F.struct("conv_id", "turn", role.alias("role"), text.alias("text"))), 256).alias("id"),
    )
    placed = with_prefix_sums(turns.select("conv_id", "turn", "role", "id", "tokens"))
    parts = window_parts(cut_spans(placed, budget), budget)
    parts = parts.withColumn("copy", F.when(F.col("kind") == 0, F.pmod(F.hash("window"), F.lit(SPREAD))).otherwise(0))

    copies = F.when(F.col("role") == "system", F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    texts = turns.select("id", "role", "text", F.explode(copies).alias("copy")).dropDuplicates(["id", "copy"])
    parts = parts.join(texts, ["id", "copy"]).select(
        "conv_id",
        "window",
        "tokens",
        F.struct(
            "kind",
            "place",
            F.concat(F.lit(START), role_mark(F.col("role")), F.lit("\n")).alias("head"),
            escaped(F.col("text")).alias("body"),
            ((F.col("kind") == 2) & (F.col("role") == "assistant")).alias("learnt"),
        ).alias("part"),
    )
    windows = parts.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list("part")).alias("parts"), F.sum("tokens").alias("tokens")
    )
    return windows.select(
        "conv_id",
        "window",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("text"),
        F.size(F.filter("parts", lambda p: p["kind"] < 2)).alias("n_context"),
        loss_spans(F.col("parts")).alias("loss"),
        "tokens",
    )


def loss_spans(parts: Column) -> Column:
    """Start and length of each text to learn, in a window made of parts in order."""
    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def add(found: Column, part: Column) -> Column:
        start = found["at"] + F.length(part["head"])
        length = F.length(part["body"]).cast("long")
        span = F.struct(start.alias("start"), length.alias("length"))
        return F.struct(
            (start + length + len(END)).alias("at"),
            F.when(part["learnt"], F.array_append(found["spans"], span)).otherwise(found["spans"]).alias("spans"),
        )

    return F.aggregate(parts, nothing, add, lambda found: found["spans"])


def own_turns(text: Column, n_context: Column) -> Column:
    """Read a window's own turns back as an array of (role, text)."""
    turns = let(F.split(text, r"<\|im_start\|>"), lambda t: F.slice(t, n_context.cast("int") + 2, F.size(t)))
    return F.transform(
        turns,
        lambda turn: F.struct(
            role_of(F.substring_index(turn, "\n", 1)).alias("role"),
            unescaped(
                F.substring(turn, F.instr(turn, F.lit("\n")) + 1, F.length(turn) - F.instr(turn, F.lit("\n")) - F.lit(len(END)))
            ).alias("text"),
        ),
    )


def learnt_texts(text: Column, loss: Column) -> Column:
    """Read back the texts under a window's loss mask."""
    return F.transform(loss, lambda span: unescaped(F.substring(text, span["start"].cast("int") + 1, span["length"].cast("int"))))


def chat_digests(windows: DataFrame) -> DataFrame:
    """Digests of what each conversation's windows hold, read back from their text.

    turns_sha256 covers role, line break, text and line break of every turn, and
    loss_sha256 the texts to learn. Both are lower-case hex digests of the whole
    conversation, which one task therefore puts together.
    """
    turns = own_turns(F.col("text"), F.col("n_context"))
    rows = windows.select(
        "conv_id",
        "window",
        F.length("text").alias("n_chars"),
        F.size(turns).alias("n"),
        F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        F.array_join(learnt_texts(F.col("text"), F.col("loss")), "").alias("learnt"),
    )
    parts = F.sort_array(F.collect_list(F.struct("window", "turns", "learnt")))
    found = rows.groupBy("conv_id").agg(
        F.sum("n").cast("long").alias("n_turns"),
        F.sum("n_chars").cast("long").alias("formatted_chars"),
        F.array_join(parts["turns"], "").alias("turns"),
        F.array_join(parts["learnt"], "").alias("learnt"),
    )
    return found.select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )
