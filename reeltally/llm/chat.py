"""Render conversations as training text that parses back to exactly the original turns.

    conversation := turn*
    turn         := "<|im_start|>" role "\\n" content "<|im_end|>" "\\n"

Rendered roles and contents never contain a control token `<|name|>`, and roles never contain a line feed. Each turn is
rendered, parsed and compared with its source, and more escapes are applied until the round trip succeeds. This leaves
ordinary text unchanged and prevents turn injection. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.expressions import let, null_to_empty
from reeltally.llm.lookups import join_lookup, key_from_names, materialize_lookup
from reeltally.operators.ordinals import with_row_number

START, END = "<|im_start|>", "<|im_end|>"
TURNS_PER_PART = 256

_CONTROL_TOKEN_PATTERN = r"<\|\w+\|>"

# (plain, escaped) pairs, in the order the escaping attempts add them. The last pair makes the others unambiguous.
_CONTENT_ESCAPES = (("<|", "&lt;|"), ("&", "&amp;"))
_ROLE_ESCAPES = (("\n", "&#10;"), *_CONTENT_ESCAPES)


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as rows of `conv_id`, `part`, `text` and `loss_spans`.

    Each part covers `turns_per_part` turn numbers, so most conversations fit in one row and very large ones are spread
    across tasks. Concatenating all `n_parts` parts in order, null part last, gives the full conversation. `loss_spans`
    locates the contents of `loss_role` turns in `text` as zero-based, end-exclusive code point offsets. `escaped_turns`
    counts the turns that needed escaping. The job fails if a part does not parse back to its turns.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as repeated turns. If such turns would overflow a part, the conversation is renumbered in
    that order. Rows with a null `conv_id` form one conversation. Empty input returns no rows.
    """
    if turns_per_part < 1:
        raise ValueError("a part needs at least one turn")
    source = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    part_stats = source.groupBy("conv_id", part).agg(
        (F.count("*") > turns_per_part).alias("crowded")
    )
    conv_stats = part_stats.groupBy("conv_id").agg(
        F.count("*").alias("n_parts"), F.bool_or("crowded").alias("crowded")
    )
    multipart_convs = materialize_lookup(conv_stats.filter("n_parts > 1 OR crowded"))
    if not multipart_convs.filter("crowded").isEmpty():
        return format_conversations(
            _renumber_turns(source, multipart_convs.filter("crowded")),
            loss_role,
            turns_per_part,
        )

    escaped_turn = _escape_for_round_trip(F.col("role"), F.col("text")).alias("written")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", "role", "text", escaped_turn))
    ).alias("turns")
    parts = join_lookup(
        source.groupBy("conv_id", part).agg(sorted_turns),
        multipart_convs,
        key_from_names("conv_id"),
    )
    originals = F.transform(
        "turns", lambda turn: _turn_struct(turn["role"], turn["text"])
    )
    escaped = F.transform(
        "turns",
        lambda turn: F.coalesce(
            turn["written"], _turn_struct(turn["role"], turn["text"])
        ),
    )

    def validate_round_trip(text: Column) -> Column:
        error_message = F.concat_ws(
            " ", F.lit("this conversation does not parse back to its turns:"), "conv_id"
        )
        return F.when(parse_turns(text) == originals, text).otherwise(
            F.raise_error(error_message)
        )

    return parts.select(
        "conv_id",
        "part",
        F.coalesce("n_parts", F.lit(1)).alias("n_parts"),
        let(
            F.array_join(F.transform(escaped, _render_turn), ""), validate_round_trip
        ).alias("text"),
        _compute_loss_spans(escaped, loss_role).alias("loss_spans"),
        F.size(F.array_compact("turns.written")).cast("bigint").alias("escaped_turns"),
    )


def parse_turns(text: Column) -> Column:
    """Parse rendered text into each turn's unescaped `role` and `text`. A turn ends at the first control token."""

    def parse_fields(fields: Column) -> Column:
        return _turn_struct(
            _unescape(fields[0], _ROLE_ESCAPES),
            _unescape(F.get(fields, 1), _CONTENT_ESCAPES),
        )

    segments = F.filter(
        F.split(text, rf"\Q{START}\E"), lambda segment, position: position > 0
    )
    return F.transform(
        F.transform(
            segments,
            lambda segment: F.split(
                F.split(segment, _CONTROL_TOKEN_PATTERN, 2)[0], "\n", 2
            ),
        ),
        parse_fields,
    )


def extract_span_text(text: Column, spans: Column) -> Column:
    """Extract the spans from rendered text, unescape them and concatenate them without a separator."""
    span_texts = F.transform(
        spans, lambda span: text.substr(span["start"] + 1, span["end"] - span["start"])
    )
    return F.array_join(
        F.transform(span_texts, lambda content: _unescape(content, _CONTENT_ESCAPES)),
        "",
    )


def _renumber_turns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return all `turns`, renumbering those in `conversations` from 0 using a distributed sort."""
    selected, unchanged = (
        join_lookup(turns, conversations, key_from_names("conv_id"), how)
        for how in ("left_semi", "left_anti")
    )
    order = [F.asc("conv_id"), F.asc_nulls_last("turn"), F.asc("role"), F.asc("text")]
    numbered = with_row_number(selected, order, "position")
    starts = materialize_lookup(
        numbered.groupBy("conv_id").agg(F.min("position").alias("start"))
    )
    renumbered = join_lookup(numbered, starts, key_from_names("conv_id")).withColumn(
        "turn", F.col("position") - F.col("start")
    )
    return unchanged.union(renumbered.select(*turns.columns))


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _render_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(START), turn["role"], F.lit("\n"), turn["text"], F.lit(f"{END}\n")
    )


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for plain, escaped in reversed(escapes):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for plain, escaped in escapes:
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _escape_for_round_trip(role: Column, text: Column) -> Column:
    """Return the least escaped form of a turn that round-trips, or null if it needs no escaping."""

    def round_trips(candidate: Column) -> Column:
        return parse_turns(_render_turn(candidate)) == F.array(_turn_struct(role, text))

    controls_escaped = _turn_struct(
        _escape(role, _ROLE_ESCAPES[:-1]), _escape(text, _CONTENT_ESCAPES[:-1])
    )
    fully_escaped = _turn_struct(
        _escape(role, _ROLE_ESCAPES), _escape(text, _CONTENT_ESCAPES)
    )
    return (
        F.when(round_trips(_turn_struct(role, text)), None)
        .when(round_trips(controls_escaped), controls_escaped)
        .otherwise(fully_escaped)
    )


def _compute_loss_spans(turns: Column, loss_role: str) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("offset"), spans.alias("spans"))

    def accumulate_turn(acc: Column, turn: Column) -> Column:
        start = acc["offset"] + len(START) + F.length(turn["role"]) + 1
        end = start + F.length(turn["text"])
        updated_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        is_loss_role = _unescape(turn["role"], _ROLE_ESCAPES) == loss_role
        return make_state(
            end + len(END) + 1,
            F.when(is_loss_role, updated_spans).otherwise(acc["spans"]),
        )

    initial_state = make_state(
        F.lit(0), F.array().cast("array<struct<start: int, end: int>>")
    )
    return F.aggregate(turns, initial_state, accumulate_turn, lambda acc: acc["spans"])
