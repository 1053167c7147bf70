"""Format conversations for training: turn order checked by a state machine, text marked for the loss."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around each turn, the roles whose text is trained on, and the allowed turn order.

    order: for each state the roles that may follow; a role is also the state
    that it leads to.  ends: states in which a conversation may stop.
    """

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)


#: Text that could be read as a mark, and what stands for it; the backslash itself comes first.
ESCAPES = (("\\", "\\-"), ("<|", "<\\|"), ("\n", "\\."))


def escape(text: Column, line: bool = False) -> Column:
    """Text in which no mark can begin; with ``line`` also no line can end."""
    for plain, coded in ESCAPES[:3 if line else 2]:
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column) -> Column:
    """The text that was escaped."""
    for plain, coded in reversed(ESCAPES):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def _state(turns: Column, template: ChatTemplate) -> Column:
    """State after all turns; 'invalid' from the first turn that the order forbids."""
    def step(state: Column, turn: Column) -> Column:
        moves = [(state == s) & turn["role"].isin(*roles) for s, roles in template.order.items()]
        allowed = moves[0]
        for move in moves[1:]:
            allowed = allowed | move
        return F.when(allowed, turn["role"]).otherwise("invalid")

    return F.aggregate(turns, F.lit("start"), step)


def format_chats(rows: DataFrame, template: ChatTemplate | None = None, conv_id: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, segments, valid): each conversation as segments of (text, loss), its turns in order.

    The segments' texts joined are the formatted conversation; loss marks the
    texts of trained roles.  valid: the turn order is allowed; conversations
    that break it are formatted too.  A null role or text is empty, a null turn
    comes first, equal turns are ordered by role and text, repeated rows stay,
    and rows with a null id form one conversation.
    """
    template = template or ChatTemplate()
    turns = F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                                                 F.coalesce(F.col(text), F.lit("")).alias("text"))))
    segment = lambda t, loss: F.struct(t.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    of_turn = lambda t: F.array(segment(F.concat(F.lit(template.begin), escape(t["role"], line=True), F.lit("\n")), no),
                                segment(escape(t["text"]), t["role"].isin(*template.trained)), segment(F.lit(template.end), no))
    return rows.groupBy(F.col(conv_id).alias("conv_id")).agg(turns.alias("turns")).select(
        "conv_id", F.flatten(F.transform("turns", of_turn)).alias("segments"), _state(F.col("turns"), template).isin(*template.ends).alias("valid"))


def formatted(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """All text under the loss, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_back(text: Column, template: ChatTemplate | None = None) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    template = template or ChatTemplate()
    quoted = "".join("\\" + c if c in "|<>[](){}.*+?^$\\" else c for c in template.end)
    parts = F.filter(F.split(text, quoted), lambda p: p != "")
    role = lambda p: F.substring_index(p, "\n", 1)
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substr(role(p), F.lit(len(template.begin) + 1))).alias("role"), unescape(F.substr(p, F.length(role(p)) + 2)).alias("text")))
