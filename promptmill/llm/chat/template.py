"""A reversible chat template that escapes message text to prevent turn delimiter injection."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from promptmill.llm.frames import bind

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening + role + divider + text + closing``.

    Roles and texts are escaped so they contain no ``control_strings``: backslashes are doubled, and a backslash is
    inserted after the first character of each control string. The loss mask covers the text of ``trained_roles``.
    """

    opening: str = "<|"
    divider: str = "|>\n"
    closing: str = "</s>\n"
    control_strings: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        for delimiter in (self.divider, self.closing):
            if not any(control in delimiter for control in self.control_strings):
                raise ValueError(
                    f"{delimiter!r} holds no control string, so a text could forge it"
                )

    def render(self, turns: Column) -> Column:
        """Render turns as a struct of ``formatted`` text and ``loss_spans`` (end-exclusive code point offsets)."""

        def render_turn(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.opening), self.escape(turn["role"]), F.lit(self.divider)
            )
            is_trained = turn["role"].isin(*self.trained_roles)
            return F.struct(
                header.alias("head"),
                self.escape(turn["text"]).alias("body"),
                is_trained.alias("trained"),
            )

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(turn["head"])
            end = start + F.length(turn["body"])
            extended_spans = F.concat(
                acc["spans"], F.array(F.struct(start.alias("start"), end.alias("end")))
            )
            spans = F.when(turn["trained"], extended_spans).otherwise(acc["spans"])
            return F.struct(
                (end + len(self.closing)).alias("length"), spans.alias("spans")
            )

        def concat_turns(rendered_turns: Column) -> Column:
            texts = F.transform(
                rendered_turns,
                lambda turn: F.concat(turn["head"], turn["body"], F.lit(self.closing)),
            )
            initial_acc = F.struct(
                F.lit(0).alias("length"), F.array().cast(_SPANS_SCHEMA).alias("spans")
            )
            spans = F.aggregate(rendered_turns, initial_acc, accumulate_spans)["spans"]
            return F.struct(
                F.array_join(texts, "").alias("formatted"), spans.alias("loss_spans")
            )

        return bind(F.transform(turns, render_turn), concat_turns)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into ``(role, text)`` turns."""

        def split_turn(turn: Column) -> Column:
            return F.split(
                F.substr(turn, F.lit(len(self.opening) + 1)), re.escape(self.divider), 2
            )

        def parse_turn(fields: Column) -> Column:
            return F.struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        turns = F.filter(
            F.split(formatted, re.escape(self.closing)), lambda turn: turn != ""
        )
        return F.transform(F.transform(turns, split_turn), parse_turn)

    def loss_text(self, formatted: Column, spans: Column) -> Column:
        """Return the text covered by the loss mask, unescaped and concatenated without a separator."""

        def extract_span(span: Column) -> Column:
            return self.unescape(
                F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
            )

        return F.array_join(F.transform(spans, extract_span), "")

    def escape(self, text: Column) -> Column:
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        )
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")
