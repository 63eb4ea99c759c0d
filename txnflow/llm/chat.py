"""Format conversations as training windows that fit a token budget.

Window boundaries are computed from prefix sums of token counts and always fall between turns.
Later windows repeat the system turn and some history as context, but only their new assistant
turns contribute to the loss. Everything is implemented with built-in Spark expressions.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from txnflow.functions.expressions import aliased_columns, text
from txnflow.scaling.running import (
    row_number,
    running_min,
    running_sum,
    with_running_aggregates,
)

SYSTEM, ASSISTANT = "system", "assistant"

# Approximate subword count: one token per four letters, three digits or other non-space character.
TOKEN_ESTIMATE_EXPR = f"regexp_count(text, {text(r'\p{L}{1,4}|\p{N}{1,3}|\S')})"
# One token for each of the three markers, plus one for the role.
TURN_OVERHEAD_TOKENS = 4
# Conversations longer than this many windows are split into sections and packed by separate tasks.
WINDOWS_PER_SECTION = 32


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `start`, role, `separator`, text, `end`.

    Roles and texts are escaped so that a tokeniser cannot mistake them for control tokens:
    backslashes are doubled, and a backslash is inserted after the first character of each marker
    and `reserved` string.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        markers = (self.start, self.separator, self.end)
        if any(
            len(control) < 2 or "\\" in control
            for control in (*markers, *self.reserved)
        ):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        first_chars = {marker[0] for marker in markers}
        if len(set(markers)) < 3 or any(
            first_chars & set(marker[1:]) for marker in markers
        ):
            raise ValueError(
                "markers must differ, and hold no marker's first character inside"
            )

    def escape(self, value: str) -> str:
        controls = "|".join(
            map(re.escape, (self.start, self.separator, self.end, *self.reserved))
        )
        return f"regexp_replace({value}, {text(rf'(?s)\\|(?={controls}).')}, {text(r'$0\\')})"

    def unescape(self, value: str) -> str:
        return f"regexp_replace({value}, {text(r'(?s)\\(.)')}, '$1')"


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    turns: DataFrame,
    max_tokens: int = 1024,
    history_tokens: int = 256,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    tokens: str = TOKEN_ESTIMATE_EXPR,
) -> DataFrame:
    """Pack turns (`conv_id`, `turn`, `role`, `text`) into training windows, one row per window.

    Each window has a `conv_id`, the formatted `text` and `n_tokens`. Its first `repeated_turns`
    turns are context: the system turn if the conversation starts with one, and as many recent turns
    as fit in `history_tokens`. The rest are new, starting at position `first_turn` in the
    conversation. `loss_spans` (code point offsets, end exclusive) cover the text of the new
    assistant turns, so each is trained on exactly once. `tokens` is a SQL expression for the token
    count of a turn's text; pass a column of exact counts if one is available.

    Turns are never truncated: an oversized turn gets its own window, flagged `over_budget`. A null
    role or text is treated as empty, and rows with a null `conv_id` form one conversation. Turns
    are ordered by `turn` (nulls last), then by role and text hash. Duplicate rows are preserved,
    and other columns are ignored.
    """
    if not 0 <= history_tokens < max_tokens:
        raise ValueError(
            "the history must be shorter than the window, and not negative"
        )
    sections = _split_into_sections(
        turns, tokens, template, WINDOWS_PER_SECTION * max_tokens, history_tokens
    )

    system_tokens = "IF(turn.number > 1, coalesce(system.tokens, 0), 0)"
    budget = f"({max_tokens} - {system_tokens})"
    history_budget = f"least({history_tokens}, {budget} - turn.tokens, turn.before - {system_tokens})"
    start_offset = f"filter(turns, t -> t.before >= turn.before - greatest({history_budget}, 0))[0].before"
    plans = f"""aggregate(
        filter(turns, turn -> turn.is_own),
        CAST(array() AS array<struct<first_turn: long, reach: long, room: long>>),
        (plans, turn) -> IF(
            turn.before + turn.tokens
                <= try_element_at(plans, -1).reach + try_element_at(plans, -1).room,
            plans,
            array_append(plans, struct(
                turn.number AS first_turn, {start_offset} AS reach, bigint({budget}) AS room
            ))
        )
    )"""
    window_turns = """concat(
        filter(array(system), s -> s IS NOT NULL AND plan.first_turn > 1),
        filter(turns, t -> t.before >= plan.reach
            AND (t.before + t.tokens <= plan.reach + plan.room OR t.number = plan.first_turn))
    )"""
    window = f"struct(plan.first_turn, {window_turns} AS turns)"
    windows = sections.selectExpr(
        "conv_id", f"inline(transform({plans}, plan -> {window}))"
    )
    return _render_windows(windows, template).selectExpr(
        "*", f"n_tokens > {max_tokens} AS over_budget"
    )


def parse_windows(
    windows: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse each window's `text` and `loss_spans` back into unescaped content.

    Adds `new_turns`, the `role` and `text` of each turn that is not repeated context, and
    `loss_text`, the concatenated text covered by the loss mask.
    """
    start, separator, end = (
        text(re.escape(marker))
        for marker in (template.start, template.separator, template.end)
    )
    rendered_turns = f"array_remove(split(text, {end}), '')"
    fields = (
        f"transform({rendered_turns}, t -> split(t, {start} || '|' || {separator}))"
    )
    turn = f"struct({template.unescape('f[1]')} AS role, {template.unescape('f[2]')} AS text)"
    span_text = template.unescape(
        "substring(text, int(span.start) + 1, int(span.end - span.start))"
    )
    parsed = {
        "new_turns": f"transform(filter({fields}, (_, i) -> i >= repeated_turns), f -> {turn})",
        "loss_text": f"array_join(transform(loss_spans, span -> {span_text}), '')",
    }
    return windows.withColumns(dict(zip(parsed, aliased_columns(**parsed))))


def _split_into_sections(
    turns: DataFrame,
    tokens: str,
    template: ChatTemplate,
    section_tokens: int,
    history_tokens: int,
) -> DataFrame:
    """Return one row per section, with its ordered `turns` (history first) and the `system` turn.

    Each turn includes its `number`, its `tokens` count and its token offset within the
    conversation (`before`).
    """
    counted_df = turns.selectExpr(
        "conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
        f"greatest(bigint({tokens}), 0) + {TURN_OVERHEAD_TOKENS} AS tokens",
    )
    order_by = ["turn IS NULL", "turn", "role", "xxhash64(text)"]
    system_or_null = f"IF(role = '{SYSTEM}', struct(tokens, text), NULL)"
    numbered_df = with_running_aggregates(
        counted_df,
        ["conv_id"],
        order_by,
        number=row_number(),
        up_to=running_sum("tokens"),
        opening=running_min(
            f"struct(struct({', '.join(order_by)}) AS place, {system_or_null} AS system)"
        ),
    ).selectExpr("*", "up_to - tokens AS before", "opening.system")

    def build_turn(
        number: str, offset: str, tokens: str, role: str, body: str, in_section: str
    ) -> str:
        header = f"{text(template.start)} || {template.escape(role)} || {text(template.separator)}"
        return f"""struct(
            {number} AS number, {offset} AS before, {tokens} AS tokens, {in_section} AS is_own,
            {role} = '{ASSISTANT}' AS is_target, {header} AS head, {template.escape(body)} AS body
        )"""

    primary_section = f"before DIV {section_tokens}"
    last_section = f"(before + {history_tokens}) DIV {section_tokens}"
    section_turn = build_turn(
        "number", "before", "tokens", "role", "text", f"section = {primary_section}"
    )
    system_turn = build_turn(
        "1L", "0L", "system.tokens", f"'{SYSTEM}'", "system.text", "false"
    )
    return (
        numbered_df.selectExpr(
            "*", f"explode(sequence({primary_section}, {last_section})) AS section"
        )
        .groupBy("conv_id", "section")
        .agg(
            *aliased_columns(
                turns=f"sort_array(collect_list({section_turn}))",
                system="any_value(system)",
            )
        )
        .selectExpr(
            "conv_id", "turns", f"IF(system IS NULL, NULL, {system_turn}) AS system"
        )
    )


def _render_windows(windows: DataFrame, template: ChatTemplate) -> DataFrame:
    body_start = "state.at + length(t.head)"
    body_end = f"{body_start} + length(t.body)"
    loss_spans = f"""aggregate(
        turns,
        struct(0L AS at, CAST(array() AS array<struct<start: long, end: long>>) AS spans),
        (state, t) -> struct(
            {body_end} + {len(template.end)} AS at,
            IF(
                t.is_target AND t.number >= first_turn,
                array_append(state.spans, struct({body_start} AS start, {body_end} AS end)),
                state.spans
            ) AS spans
        ),
        state -> state.spans
    )"""
    return windows.select(
        "conv_id",
        "first_turn",
        *aliased_columns(
            repeated_turns="size(filter(turns, t -> t.number < first_turn))",
            text=f"array_join(transform(turns, t -> t.head || t.body || {text(template.end)}), '')",
            loss_spans=loss_spans,
            n_tokens="aggregate(turns, 0L, (total, t) -> total + t.tokens)",
        ),
    )
