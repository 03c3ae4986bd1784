"""Build chat transcripts from discussions in which replies quote their parent message.

Messages have ``conv_id``, ``turn``, ``role`` and ``text``. A message's parent is the earlier message
it quotes in the same conversation, or the previous message if it quotes none. The first reply to a
message continues its *thread*, and each later reply starts a new one. Every message in a thread
therefore replies to the previous one, which is what a chat model should see. No Python runs on the
executors, and no task holds a whole conversation.

Identical rows are deduplicated. Messages with a null ``conv_id`` form one conversation. Null turns
sort last, and ties are broken deterministically by content. Null text is treated as empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    replace,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from forgemart.functions.binding import let
from forgemart.llm.columns import sanitized_text
from forgemart.llm.quotes import strip_quotes, extract_passages, parse_quoted_lines
from forgemart.operators.joins import salted_join, with_key_aggregates
from forgemart.sources.scratch import materialize, materialize_and_measure

# Window partitions contain at most 2 ** BAND_BITS consecutive messages.
BAND_BITS = 8


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters placed before a message's role and after its text. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    unknown_role: str = "user"

    def render(self, role: Column, text: Column) -> Column:
        """Render a message, replacing embedded delimiters with spaces to prevent turn injection."""
        content = concat(coalesce(role, lit(self.unknown_role)), lit("\n"), text)
        for delimiter in (self.start, self.end):
            content = replace(content, lit(delimiter), lit(" "))
        return concat(lit(self.start), content, lit(self.end))


def link_replies(messages: DataFrame) -> DataFrame:
    """Link each distinct message to its parent and thread, and strip quotes from its ``text``.

    ``parent_turn`` is the turn it replies to, and ``quote_depth`` is the nesting level of the quote
    that identified the parent, or null. ``thread_turn`` is the first turn of its thread, and
    ``position`` is its zero-based index in that thread.
    """
    indexed = _index_messages(messages)
    threaded = _assign_threads(_resolve_parents(indexed)).join(
        indexed.select("id", "role", "text"), "id"
    )
    return threaded.select(
        "conv.conv_id",
        "turn",
        "role",
        "text",
        "parent_turn",
        "quote_depth",
        "thread_turn",
        "position",
    )


def format_chats(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_messages: int = 128,
) -> DataFrame:
    """Render each thread as a transcript, split into numbered parts of at most ``max_messages``.

    The columns are ``conv_id``, ``thread_turn``, ``part``, ``turns``, ``n_linked`` (messages linked
    by a quote) and ``text``. A thread that branches off starts with the message it replies to.
    """
    indexed = _index_messages(messages)
    threads = _assign_threads(_resolve_parents(indexed))
    thread_keys = ["conv", "thread", "thread_turn"]
    position = col("position") + col("branches").cast("int")
    thread_messages = threads.select(
        *thread_keys, "id", position.alias("place"), "quote_depth"
    )
    prompts = threads.filter(col("branches") & (col("position") == 0))
    prompts = prompts.select(*thread_keys, "parent", lit(0), lit(None))

    rendered = template.render(col("role"), col("text")).alias("rendered")
    texts = indexed.select("id", "turn", rendered)
    sorted_messages = sort_array(collect_list(struct("place", "turn", "rendered")))
    return (
        salted_join(thread_messages.union(prompts), texts, ["id"], spread="thread")
        .groupBy(*thread_keys, floor(col("place") / max_messages).alias("part"))
        .agg(sorted_messages.alias("messages"), count("quote_depth").alias("n_linked"))
        .select(
            "conv.conv_id",
            "thread_turn",
            "part",
            col("messages.turn").alias("turns"),
            "n_linked",
            array_join("messages.rendered", "\n").alias("text"),
        )
    )


def _index_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate, parse and materialize messages, adding an ``id`` that increases by turn."""

    def parse_message(lines: Column) -> Column:
        return array(
            struct(
                strip_quotes(lines).alias("text"),
                extract_passages(lines).alias("passages"),
            )
        )

    sanitized = messages.select(
        "conv_id", "turn", "role", sanitized_text().alias("text")
    )
    sort_keys = ["conv_id", asc_nulls_last("turn"), "content"]
    return materialize(
        sanitized.withColumn("content", xxhash64("role", "text"))
        .repartitionByRange(*sort_keys)
        .distinct()
        .sortWithinPartitions(*sort_keys)
        .select(
            monotonically_increasing_id().alias("id"),
            struct("conv_id").alias("conv"),
            "turn",
            "role",
            inline(let(parse_quoted_lines(col("text")), parse_message)),
        )
    )


def _find_quote_sources(indexed: DataFrame) -> DataFrame:
    """Find the ``source`` that each quoting message replies to, and the ``quote_depth``.

    A passage is attributed to the first message that contains it unquoted. Sources are ranked by
    shallowest quote depth, then by most characters quoted, then by recency.
    """
    passages = indexed.select("id", "conv", "turn", inline("passages"))
    is_quoted = col("depth") > 0
    source = F.min(when(~is_quoted, struct("id", "turn")))
    priority = struct((-col("depth")).alias("shallow"), "chars", "source", "depth")
    return (
        with_key_aggregates(
            passages, ["conv", "hash"], "id", having=bool_or(is_quoted), source=source
        )
        .filter(is_quoted & (col("source.id") < col("id")))
        .groupBy("id", "depth", "source")
        .agg(F.sum("chars").alias("chars"))
        .groupBy("id")
        .agg(F.max(priority).alias("best"))
        .select("id", "best.source", col("best.depth").alias("quote_depth"))
    )


def _resolve_parents(indexed: DataFrame) -> DataFrame:
    """Resolve each message's ``parent`` and ``run``, the id of the first message in its run.

    In a run, each message replies to the one just before it. Runs are split at band boundaries.
    """
    message_ref = struct("id", "turn")
    banded = indexed.select(
        "id", "conv", "turn", shiftright("id", BAND_BITS).alias("band")
    )
    prev_band_last = lag(F.max(message_ref)).over(
        Window.partitionBy("conv").orderBy("band")
    )
    carryover = banded.groupBy("conv", "band").agg(prev_band_last.alias("carried"))
    band_window = Window.partitionBy("conv", "band").orderBy("id")
    parent = coalesce("source", "previous", "carried")
    is_run_start = coalesce(col("parent") != col("previous.id"), lit(True))
    return materialize(
        banded.join(_find_quote_sources(indexed), "id", "left")
        .join(carryover, ["conv", "band"])
        .withColumn("previous", lag(message_ref).over(band_window))
        .withColumns({"parent": parent["id"], "parent_turn": parent["turn"]})
        .withColumn("run", F.max(when(is_run_start, col("id"))).over(band_window))
        .select("id", "conv", "turn", "parent", "parent_turn", "quote_depth", "run")
    )


def _assign_threads(linked: DataFrame) -> DataFrame:
    """Add ``thread``, ``thread_turn``, ``position`` and whether the thread ``branches`` off.

    Each run's ``up`` column points to the run it continues. Pointer jumping follows these links to
    the root of the thread, so a thread of n runs takes O(log n) iterations.
    """
    run_heads = linked.filter(col("id") == col("run"))
    first_replies = linked.groupBy("parent").agg(F.min("id").alias("id"))
    parent_runs = linked.select(col("id").alias("parent"), col("run").alias("up"))
    run_links = first_replies.join(parent_runs, "parent").select("id", "up")
    runs = run_heads.join(run_links, "id", "left").select(
        "run",
        "up",
        coalesce(col("parent") - col("up") + 1, lit(0)).alias("offset"),
        struct(
            col("id").alias("thread"),
            col("turn").alias("thread_turn"),
            col("parent").isNotNull().alias("branches"),
        ).alias("top"),
    )
    while True:
        runs, metrics = materialize_and_measure(runs, unfinished=count("up"))
        if not metrics["unfinished"]:
            break
        ancestors = runs.select("run", struct("up", "offset", "top")).toDF("up", "next")
        offset = col("offset") + col("next.offset")
        updated_runs = runs.join(ancestors, "up").select(
            "run", "next.up", offset, "next.top"
        )
        runs = runs.filter(col("up").isNull()).union(updated_runs)
    position = (col("offset") + col("id") - col("run")).alias("position")
    return linked.join(runs, "run").select(*linked.columns, "top.*", position)
