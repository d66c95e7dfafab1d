"""Reconstruct conversation threads from quoted replies, using only DataFrame operations.

Email and forum replies quote earlier messages with one ``>`` marker per nesting level. Quoted
passages are normalised, hashed and joined to the message they first appeared in. This identifies
each reply's parent, and the quotes are then removed because the thread order makes them redundant.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    inline,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from barloom.llm.reply_trees import NODE_KEY, depth_first_order
from barloom.llm.tasks import materialize_compacted, aggregate_for_skew_join
from barloom.sources.workspace import materialize

QUOTE_PREFIX_PATTERN = r"[ \t]*+>[> \t]*+"
# Matches an attribution line, such as "On Monday, Kim wrote:", directly before a quote.
ATTRIBUTION_PATTERN = r"(?dm)^.{0,200}\b(?:wrote|writes|said):[ \t]*+(?=\n++[ \t]*+>)"
# Shorter passages, such as "Yes." or "Thanks!", are too generic to identify their source.
MIN_PASSAGE_CHARACTERS = 8
# ChatML message delimiters.
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"


def link_replies(messages_df: DataFrame) -> DataFrame:
    """Arrange ``(conv_id, turn, role, text)`` messages in thread order and strip their quotes.

    Returns ``conv_id``, zero-based ``position`` and ``depth``, ``turn``, ``role``, ``reply_to``
    (the parent's turn), ``quote_level`` and ``content``. The order is depth-first: a reply follows
    its parent, its earlier siblings and their descendants.

    The parent is the earlier message in the conversation that originated the most quoted text at
    the outermost traceable quote level, with ties going to the later message. A message with no
    traceable quotes starts a new thread, and threads are ordered by turn.

    Duplicate rows are dropped. Messages with the same turn are ordered by hash and never linked to
    each other. A null turn sorts last and is never linked, null text is treated as empty, and a
    null role or ``conv_id`` is preserved. Other columns are ignored.
    """
    turn = col("turn")
    text = regexp_replace(coalesce("text", lit("")), r"\r\n?", "\n")
    node = struct(
        turn.isNull().alias("last"), turn, xxhash64("role", "text").alias("digest")
    )
    # Structs make null-safe join keys: they compare equal even when a field is null.
    keyed_df = messages_df.select(
        struct("conv_id").alias("tree"), node.alias("node"), "role", text.alias("text")
    )
    parsed_df = materialize(_parse_messages(keyed_df))
    nodes_df = materialize_compacted(
        parsed_df.select(NODE_KEY)
        .distinct()
        .join(_find_parents(parsed_df), NODE_KEY, "left")
    )
    positions_df = nodes_df.join(
        depth_first_order(nodes_df.drop("quote_level")), NODE_KEY
    )
    bodies_df = parsed_df.select(*NODE_KEY, "role", "content").dropDuplicates(NODE_KEY)
    return bodies_df.join(positions_df, NODE_KEY).select(
        "tree.conv_id",
        "position",
        "depth",
        "node.turn",
        "role",
        col("parent.turn").alias("reply_to"),
        "quote_level",
        "content",
    )


def format_chats(linked_df: DataFrame, messages_per_part: int = 256) -> DataFrame:
    """Render the output of ``link_replies`` as ChatML ``text``, one row per zero-based ``part``.

    Long conversations are split into parts to bound row size without dropping messages. ``turns``
    and ``replies_to`` list each message's turn and its parent's turn. A null role is rendered as
    "unknown". ChatML delimiters inside a role or text are escaped so they cannot end a message.
    """
    role = coalesce("role", lit("unknown"))
    content = col("content")
    body = regexp_replace(concat(role, lit("\n"), content), r"<\|(?=im_)", "< |")
    rendered = concat(lit(MESSAGE_START), body, lit(MESSAGE_END + "\n"))
    message = struct("position", "turn", "reply_to", rendered.alias("text"))
    return (
        linked_df.groupBy(
            "conv_id", floor(col("position") / messages_per_part).alias("part")
        )
        .agg(sort_array(collect_list(message)).alias("messages"))
        .select(
            "conv_id",
            "part",
            col("messages.turn").alias("turns"),
            col("messages.reply_to").alias("replies_to"),
            array_join("messages.text", "").alias("text"),
        )
    )


def _find_parents(parsed_df: DataFrame) -> DataFrame:
    """Return each reply's ``parent`` and the ``quote_level`` at which it was matched."""
    unquoted_df = parsed_df.select(*NODE_KEY, explode("written").alias("hash"))
    # Keep only the earliest source per passage, so a frequently repeated line joins to one row.
    sources_df = aggregate_for_skew_join(
        unquoted_df, ["tree", "hash"], parent=F.min("node")
    )
    best_match = F.max(struct(-col("level"), "length", "parent", "level"))
    return (
        parsed_df.select(*NODE_KEY, inline("quoted"))
        .join(sources_df, ["tree", "hash"])
        .filter("parent.turn < node.turn")
        .groupBy(*NODE_KEY, "level", "parent")
        .agg(F.sum("length").alias("length"))
        .groupBy(NODE_KEY)
        .agg(
            best_match["parent"].alias("parent"),
            best_match["level"].alias("quote_level"),
        )
    )


def _parse_messages(messages_df: DataFrame) -> DataFrame:
    """Extract each message's unquoted ``content`` and ``written`` and ``quoted`` passage hashes."""
    text = col("text")
    without_attribution = when(
        text.contains(">"), regexp_replace(text, ATTRIBUTION_PATTERN, ">")
    )

    def with_quote_level(line: Column) -> Column:
        prefix = regexp_extract(line, f"^{QUOTE_PREFIX_PATTERN}|", 0)
        return struct(regexp_count(prefix, lit(">")).alias("level"), line.alias("line"))

    unquoted_text = regexp_replace(text, rf"(?dm)^{QUOTE_PREFIX_PATTERN}.*\n*", "")
    quote_levels = array_remove(array_distinct("lines.level"), 0)
    return (
        messages_df.withColumn("text", without_attribution.otherwise(text))
        .withColumn("lines", transform(split(text, "\n"), with_quote_level))
        .select(
            *NODE_KEY,
            "role",
            btrim(unquoted_text, lit(" \t\n")).alias("content"),
            _hash_passages(lit(0))["hash"].alias("written"),
            flatten(transform(quote_levels, _hash_passages)).alias("quoted"),
        )
    )


def _hash_passages(level: Column) -> Column:
    """Return the ``hash`` and ``length`` of each line and sentence at a quote level (0 is unquoted).

    Sentences still match after an email client rewraps the text, and lines match when there is no
    punctuation. Passages are normalised to lowercase letters and digits.
    """

    def mask_other_levels(line: Column) -> Column:
        return when(line["level"] == level, line["line"]).otherwise("")

    def hash_passage(passage: Column) -> Column:
        length = F.length(passage).alias("length")
        return struct(level.alias("level"), xxhash64(passage).alias("hash"), length)

    def split_passages(text: Column) -> Column:
        lines = split(regexp_replace(text, "[.!?]", ""), "\n")
        sentences = split(
            replace(regexp_replace(text, "\n\n", "."), lit("\n")), "[.!?]"
        )
        return array_union(lines, sentences)

    level_text = array_join(transform("lines", mask_other_levels), "\n")
    normalised_text = lower(regexp_replace(level_text, r"[^\p{L}\p{N}.!?\n]+", ""))
    # Wrap the normalised text in an array so it is evaluated once for both line and sentence splits.
    passages = flatten(transform(array(normalised_text), split_passages))
    eligible_passages = F.filter(
        passages, lambda passage: F.length(passage) >= MIN_PASSAGE_CHARACTERS
    )
    return transform(eligible_passages, hash_passage)
