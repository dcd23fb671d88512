"""Convert email and forum threads with quoted replies into chat transcripts in reply order.

A line's quote level is its number of leading `>`; fenced code is never treated as a quote. Each
line and sentence is normalised and hashed, so truncated or rewrapped quotes still match. Quoted
hashes are joined to the first message in the conversation that contains them unquoted. A message's
parent is the earlier message it quotes most at its lowest matched quote level, with ties going to
the later one. Without a match, the parent is the previous message. Reply order is a depth-first
traversal of the resulting tree.

Everything runs as Spark SQL, and no conversation has to fit in one task. Duplicate rows count once.
Messages are ordered by `turn`, nulls last, and then by a hash of role and text. A null role becomes
`unknown`, null text is treated as empty, and rows with a null `conv_id` form one conversation.
Texts are not truncated. Other columns are ignored, and empty input produces no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_union,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    floor,
    format_string,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from macropanel.functions import bind
from macropanel.llm.tree_order import compute_preorder
from macropanel.operators.ordering import with_position
from macropanel.operators.skew import broadcast_if_small, broadcast_or_salted_join
from macropanel.session import materialize, temporary_tables

CHATML = "<|im_start|>%s\n%s<|im_end|>\n"
MESSAGES_PER_PART = 256

_QUOTE_MARKS = r"^ {0,3}>[> \t]*"
# The attribution line that email clients add before a quote, in English, German, French and Spanish.
_ATTRIBUTION_VERBS = "wrote|writes|schrieb.{0,80}|a écrit|escribió"
_ATTRIBUTION = (
    rf"(?md)^(?=.*:\s*\n {{0,3}}>).{{0,200}}\b(?:{_ATTRIBUTION_VERBS}) ?:\s*\n"
)
_PASSAGE_KEY = ["root", "hash"]


def parse_quote_lines(text: Column) -> Column:
    """Split text into lines, each with its quote `level` and its `text` without quote markers."""

    def parse_line(line: Column, is_code: Column) -> Column:
        quote_prefix = when(is_code, "").otherwise(
            regexp_extract(line, _QUOTE_MARKS, 0)
        )
        return bind(
            quote_prefix,
            lambda prefix: struct(
                (length(prefix) - length(replace(prefix, lit(">")))).alias("level"),
                substr(line, length(prefix) + 1).alias("text"),
            ),
        )

    def parse_segment(segment: Column, index: Column) -> Column:
        is_code = index % 2 == 1
        may_have_quotes = ~is_code & segment.contains(">")
        cleaned = when(
            may_have_quotes, regexp_replace(segment, _ATTRIBUTION, "")
        ).otherwise(segment)
        return transform(split(cleaned, "\n"), lambda line: parse_line(line, is_code))

    return flatten(
        transform(split(concat(lit("\n"), text), "\n(?=```)"), parse_segment)
    )


def strip_quotes(text: Column) -> Column:
    """Remove quoted lines, their attribution lines, and leading and trailing line breaks."""
    unquoted_lines = F.filter(parse_quote_lines(text), lambda line: line["level"] == 0)
    return btrim(array_join(unquoted_lines["text"], "\n"), lit("\r\n"))


def thread_messages(conversations: DataFrame) -> DataFrame:
    """Strip quotes from each row's `text` and add its zero-based `position` in reply order.

    `is_linked` is true if a quote identifies the parent message, whose turn is `quoted_turn`.
    Only hashes are shuffled to compute the order; the texts are joined back at the end.
    """
    role = coalesce("role", lit("unknown"))
    text = coalesce("text", lit(""))
    message_key = struct("conv_id", "turn", xxhash64(role, text).alias("digest"))
    keyed = conversations.select(
        message_key.alias("identity"), role.alias("role"), text.alias("text")
    )

    with temporary_tables(conversations.sparkSession) as persist:
        hashed = keyed.select("identity.*", _passages(col("text")).alias("passages"))
        deduplicated = materialize(hashed).dropDuplicates(["conv_id", "turn", "digest"])
        sort_keys = ["conv_id", asc_nulls_last("turn"), "digest"]
        messages = _with_threads(
            with_position(deduplicated, sort_keys, "node", first=0)
        )

        previous_node = when(col("node") > col("root"), col("node") - 1)
        replies = messages.drop("passages").join(
            _resolve_quote_sources(messages), "node", "left"
        )
        replies = materialize(
            replies.withColumn("parent", coalesce("source", previous_node))
        )
        # Linear threads, where every message replies to the previous one, are already in order.
        branching_roots = materialize(
            replies.filter("parent < node - 1").select("root").distinct()
        )
        reordered = compute_preorder(
            broadcast_or_salted_join(
                replies, branching_roots, ["root"], "inner", spread_by="node"
            )
        )
        positions = persist(
            replies.join(reordered, "node", "left").select(
                struct("conv_id", "turn", "digest").alias("identity"),
                coalesce("position", col("node") - col("root")).alias("position"),
                col("source").isNotNull().alias("is_linked"),
                "quoted_turn",
            )
        )
    return keyed.join(broadcast_if_small(positions), "identity").select(
        "identity.conv_id",
        "position",
        "identity.turn",
        "role",
        strip_quotes(col("text")).alias("text"),
        "is_linked",
        "quoted_turn",
    )


def format_transcripts(
    messages: DataFrame,
    template: str = CHATML,
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Format `thread_messages` output as chat `text`, applying `template` to each role and text.

    Long conversations are split across rows, numbered by `part`. `turns` lists the original turns
    in reply order. Messages that contained only quotes are counted but omitted from the text.
    """
    part = floor(col("position") / messages_per_part).alias("part")
    message = struct("position", "turn", "role", "text", "is_linked")
    parts = messages.groupBy("conv_id", part).agg(
        sort_array(collect_set(message)).alias("all")
    )
    non_empty = F.filter("all", lambda msg: msg["text"] != "")
    formatted = transform(
        non_empty, lambda msg: format_string(template, msg["role"], msg["text"])
    )
    return parts.select(
        "conv_id",
        "part",
        size("all").cast("long").alias("n_messages"),
        size(F.filter("all.is_linked", lambda is_linked: is_linked))
        .cast("long")
        .alias("n_linked"),
        col("all.turn").alias("turns"),
        array_join(formatted, "").alias("text"),
    )


def _passages(text: Column) -> Column:
    """Return the quote `level`, `hash` and `size` of each line and sentence.

    Passages are first normalised to lowercase letters and digits.
    """

    def split_passages(normalized: Column) -> Column:
        period, newline = lit("."), lit("\n")
        unwrapped = replace(replace(normalized, lit("\n\n"), period), newline)
        passages = array_union(
            split(replace(normalized, period), "\n"), split(unwrapped, r"\.")
        )
        return array_remove(passages, "")

    def hash_level(lines: Column, level: Column) -> Column:
        level_lines = transform(
            lines, lambda line: when(line["level"] == level, line["text"])
        )
        normalized = regexp_replace(
            lower(array_join(level_lines, "\n", "")), r"[^\p{L}\p{N}.!?\n]+", ""
        )
        return transform(
            bind(regexp_replace(normalized, "[!?]", "."), split_passages),
            lambda passage: struct(
                level.alias("level"),
                xxhash64(passage).alias("hash"),
                length(passage).alias("size"),
            ),
        )

    def hash_all_levels(lines: Column) -> Column:
        levels = array_distinct(lines["level"])
        return flatten(transform(levels, lambda level: hash_level(lines, level)))

    return bind(parse_quote_lines(text), hash_all_levels)


def _with_threads(messages: DataFrame) -> DataFrame:
    """Add each conversation's first node as `root` and its message count as `tree_size`."""
    keyed = messages.withColumn("thread", struct("conv_id"))
    threads = keyed.groupBy("conv_id").agg(
        F.min("node").alias("root"), count("*").alias("tree_size")
    )
    threads = materialize(
        threads.select(struct("conv_id").alias("thread"), "root", "tree_size")
    )
    return broadcast_or_salted_join(
        keyed, threads, ["thread"], "inner", spread_by="node"
    ).drop("thread")


def _resolve_quote_sources(messages: DataFrame) -> DataFrame:
    """Return the parent (`source`) and its `quoted_turn` for each `node` with a matched quote."""
    passages = messages.select("root", "node", "turn", inline("passages"))
    quoted = materialize(passages.filter("level > 0").drop("turn"))
    quoted_keys = materialize(quoted.select(_PASSAGE_KEY).distinct())
    unquoted = broadcast_or_salted_join(
        passages.filter("level = 0"),
        quoted_keys,
        _PASSAGE_KEY,
        "inner",
        spread_by="node",
    )
    sources = unquoted.groupBy(_PASSAGE_KEY).agg(
        F.min("node").alias("source"), F.min("turn").alias("quoted_turn")
    )
    matched = broadcast_or_salted_join(
        quoted, materialize(sources), _PASSAGE_KEY, "inner", spread_by="node"
    )
    candidates = matched.filter("source < node").groupBy(
        "node", "level", "source", "quoted_turn"
    )
    candidates = candidates.agg(F.sum("size").alias("size"))
    best_match = F.max(struct(-col("level"), "size", "source", "quoted_turn")).alias(
        "best"
    )
    return (
        candidates.groupBy("node")
        .agg(best_match)
        .select("node", "best.source", "best.quoted_turn")
    )
