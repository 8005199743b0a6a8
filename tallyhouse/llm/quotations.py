"""Reconstruct the reply order of message threads from their quotations, and strip the quoted text.

A quoted line starts with one `>` per nesting level. Consecutive lines at the same level form a
passage. Passages are matched on the hashes of their normalized lines and sentences, so a quote still
matches its original after being shortened, rewrapped or changed in case and punctuation.

A conversation within the size limits is linked in one task, after a single shuffle. A larger one is
distributed across the cluster at every step, with the same result, so conversations can be any size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    first,
    flatten,
    get,
    inline,
    inline_outer,
    length,
    lit,
    lower,
    max_by,
    octet_length,
    regexp_extract,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import digest, stored
from tallyhouse.llm.trees import depth_first_order, with_depth_first_order
from tallyhouse.operators.lookups import broadcast_if_small
from tallyhouse.operators.ranking import add_row_number

# Maximum message count and text bytes for a conversation to be linked in a single task.
SHORT_MESSAGES, SHORT_BYTES = 1024, 8 * 2**20

_QUOTE_PREFIX_PATTERN = r"^[ \t]*>[> \t]*"
# Matches a line such as "On Monday, Kim wrote:" that introduces a quote.
_ATTRIBUTION_PATTERN = r"(?md)^.*\bwrote:[ \t\r]*\n\s*?(?=^[ \t]*>)"
_SENTENCE_END_PATTERN = r"[.!?]\s|[。！？]"
_MESSAGE_KEYS = ("thread", "identity")


def link_quotations(messages: DataFrame, min_chars: int = 8) -> DataFrame:
    """Order the messages (`conv_id`, `turn`, `role`, `text`) of each conversation by their reply tree.

    A quoted line or sentence of at least `min_chars` is linked to the first earlier message in its
    conversation that contains it unquoted. A message's parent is the one it quotes at the shallowest
    linked level, with ties broken by greatest quoted length, then recency. Without a link, it is the
    previous message. Messages are ordered depth-first, with siblings ordered by turn.

    Returns per message: `conv_id`, zero-based `position`, `depth`, `turn`, `role`, `reply_to_turn`, the `quote_level`
    of that link (null without one), all `quoted_turns`, and the `text` without quotes and attributions.

    Identical rows are deduplicated. Null is a valid conversation id, null turns sort last, and ties
    on turn are broken by message hash. A null role or text stays null, and a message containing only
    quotes has an empty text. Texts are never truncated. Other columns are ignored; empty input gives
    empty output.
    """
    # Wrap the id in a struct to make the join key null-safe.
    messages = messages.select(
        struct("conv_id").alias("thread"),
        col("turn").cast("long"),
        *(col(name).cast("string") for name in ("role", "text")),
    )
    is_long = (count("*") > SHORT_MESSAGES) | (
        F.sum(octet_length("text")) > SHORT_BYTES
    )
    long_threads = stored(
        messages.groupBy("thread").agg(is_long.alias("is_long")).filter("is_long")
    )
    if long_threads.isEmpty():
        return _link_with_windows(messages, min_chars)
    long_threads = broadcast_if_small(long_threads)
    short_thread_rows, long_thread_rows = (
        messages.join(long_threads, "thread", how) for how in ("left_anti", "left_semi")
    )
    return _link_with_windows(short_thread_rows, min_chars).union(
        _link_with_joins(long_thread_rows, min_chars)
    )


def _link_with_windows(messages: DataFrame, min_chars: int) -> DataFrame:
    """Link short conversations. Every window and aggregate is keyed by thread, so only the first step shuffles."""
    thread_window = Window.partitionBy("thread")
    deduplicated = _with_message_digest(messages.repartition("thread").distinct())
    numbered = deduplicated.withColumn(
        "number", row_number().over(thread_window.orderBy(*_turn_order()))
    )
    parsed = _with_fragments(_with_lines(numbered), min_chars)
    parsed = parsed.withColumn(
        "message", struct("turn", "role", _unquoted_text().alias("text"))
    )

    # Keep each message alongside its fragments as an extra row with a null level, to avoid joining it back.
    fragments = parsed.select(
        "thread",
        "number",
        "turn",
        "message",
        inline_outer(array_prepend("fragments", None)),
    )
    fragments = fragments.withColumn(
        "message", when(col("level").isNull(), col("message"))
    )
    with_originals = fragments.withColumn(
        "writer", _first_occurrence().over(Window.partitionBy("thread", "hash"))
    )
    quotes = with_originals.filter(col("level").isNull() | _quotes_earlier_message())
    replies = _with_parent(
        _aggregate_quote_links(
            quotes, first("message", ignorenulls=True).alias("message")
        )
    )

    cumulative_turns = collect_list(struct("message.turn")).over(
        thread_window.orderBy("number")
    )
    replies = replies.select(
        "*",
        "message.*",
        get(cumulative_turns, col("parent") - 1).turn.alias("reply_to_turn"),
    )
    return _select_output_columns(with_depth_first_order(replies))


def _link_with_joins(messages: DataFrame, min_chars: int) -> DataFrame:
    """Link conversations of any size, using joins and aggregations keyed by message or fragment hash."""
    messages = _with_lines(_with_message_digest(messages))
    parsed = _with_fragments(messages, min_chars).select(
        *_MESSAGE_KEYS, "turn", "fragments"
    )
    numbered = stored(
        add_row_number(
            stored(parsed.dropDuplicates(_MESSAGE_KEYS)),
            _turn_order(),
            "number",
            within=["thread"],
        )
    )

    fragments = numbered.select("thread", "number", "turn", inline("fragments"))
    originals = stored(
        fragments.filter("level = 0")
        .groupBy("thread", "hash")
        .agg(_first_occurrence().alias("writer"))
    )
    links = _aggregate_quote_links(
        fragments.join(originals, ["thread", "hash"]).filter(_quotes_earlier_message())
    )
    replies = stored(
        _with_parent(
            numbered.drop("fragments").join(links, ["thread", "number"], "left")
        )
    )

    parents = replies.select(
        "thread", col("number").alias("parent"), col("turn").alias("reply_to_turn")
    )
    ordered = replies.join(depth_first_order(replies), ["thread", "number"]).join(
        parents, ["thread", "parent"], "left"
    )
    texts = messages.select(
        *_MESSAGE_KEYS, "role", _unquoted_text().alias("text")
    ).dropDuplicates(_MESSAGE_KEYS)
    return _select_output_columns(ordered.join(texts, list(_MESSAGE_KEYS)))


def _select_output_columns(ordered: DataFrame) -> DataFrame:
    quoted_turns = coalesce("quoted_turns", array()).alias("quoted_turns")
    return ordered.select(
        "thread.conv_id",
        "position",
        "depth",
        "turn",
        "role",
        "reply_to_turn",
        "quote_level",
        quoted_turns,
        "text",
    )


def _with_message_digest(messages: DataFrame) -> DataFrame:
    return messages.withColumn(
        "identity", digest(to_json(struct("turn", "role", "text")))
    )


def _turn_order() -> list[Column]:
    return [col("turn").asc_nulls_last(), col("identity")]


def _with_lines(messages: DataFrame) -> DataFrame:
    return messages.withColumn(
        "lines", split(regexp_replace("text", _ATTRIBUTION_PATTERN, ""), "\n")
    )


def _unquoted_text() -> Column:
    unquoted = btrim(
        array_join(
            F.filter("lines", lambda line: ~line.rlike(_QUOTE_PREFIX_PATTERN)), "\n"
        ),
        lit("\r\n"),
    )
    return when(
        exists("lines", lambda line: line.rlike(_QUOTE_PREFIX_PATTERN)), unquoted
    ).otherwise(col("text"))


def _with_fragments(messages: DataFrame, min_chars: int) -> DataFrame:
    """Add the `level`, `hash` and `length` of each distinct normalized line and sentence of every passage."""
    levels, starts = col("levels"), col("starts")

    def get_quote_level(line: Column) -> Column:
        return length(
            translate(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), " \t", "")
        )

    def normalize(fragment: Column) -> Column:
        return lower(trim(regexp_replace(fragment, r"[^\p{L}\p{M}\p{N}]+", " ")))

    def extract_fragments(start: Column, passage_index: Column) -> Column:
        lines = F.slice(
            "lines",
            start + 1,
            coalesce(get(starts, passage_index + 1), size(levels)) - start,
        )
        sentences = split(array_join(lines, " "), _SENTENCE_END_PATTERN)
        distinct_fragments = array_distinct(
            transform(concat(lines, sentences), normalize)
        )
        return transform(
            F.filter(distinct_fragments, lambda text: length(text) >= min_chars),
            lambda text: struct(
                levels[start].alias("level"),
                xxhash64(text).alias("hash"),
                length(text).alias("length"),
            ),
        )

    passage_starts = transform(
        levels, lambda level, i: when(~level.eqNullSafe(get(levels, i - 1)), i)
    )
    return (
        messages.withColumn("levels", transform("lines", get_quote_level))
        .withColumn("starts", array_compact(passage_starts))
        .withColumn("fragments", flatten(transform(starts, extract_fragments)))
    )


def _first_occurrence() -> Column:
    """Select only the first message with the fragment unquoted, so a common passage still gives one row per quote."""
    return F.min(when(col("level") == 0, struct("number", "turn")))


def _quotes_earlier_message() -> Column:
    return (col("level") > 0) & (col("writer.number") < col("number"))


def _aggregate_quote_links(quotes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate per message: the `original` it replies to, all the turns it quotes, and any `extra_aggs`."""
    original_columns = col("writer.number").alias("original"), col("writer.turn").alias(
        "original_turn"
    )
    quote_lengths = quotes.groupBy("thread", "number", "level", *original_columns).agg(
        F.sum("length").alias("length"), *extra_aggs
    )
    return quote_lengths.groupBy("thread", "number").agg(
        max_by("original", struct(-col("level"), "length", "original")).alias(
            "original"
        ),
        F.min("level").alias("quote_level"),
        sort_array(collect_set("original_turn")).alias("quoted_turns"),
        *extra_aggs,
    )


def _with_parent(linked: DataFrame) -> DataFrame:
    return linked.withColumn("parent", coalesce("original", col("number") - 1))
