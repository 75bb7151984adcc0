"""Chat formatting with round-trip validation, using only built-in Spark functions.

Each turn is rendered unescaped, parsed back and compared with its source. On a mismatch, it is rendered again with the
next level of escaping. Ordinary text, including backslashes, therefore reaches the model unchanged, and no text can
inject an end-of-turn marker or spoof another role.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmart.llm.expressions import let
from spendmart.operators.ordered import (
    find_hot_groups,
    row_number,
    with_window_measures,
)

# Spark finds a character position by scanning from the start, so spans are looked up in pages of this many characters.
_PAGE_SIZE = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``opening``, the role, a newline, the text, ``closing`` and a newline.

    In a role or text, a backslash followed by ``[``, ``]``, ``_`` or another backslash is the escape sequence for
    ``opening``, ``closing``, a newline or a backslash, respectively. Any other backslash is literal.
    """

    opening: str = "<turn>"
    closing: str = "</turn>"

    def __post_init__(self):
        markers = (self.opening, self.closing)
        if any(
            marker in other or re.search(r"[\\\n]|^[\[\]_]", marker)
            for marker, other in permutations(markers)
        ):
            raise ValueError(
                "A marker must not hold the other, a backslash or a line break, or start with [, ] or _."
            )

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn with the minimum escaping needed to round-trip through :meth:`parse`."""
        source = F.array(F.struct(role.alias("role"), text.alias("text")))

        def try_render(escapes: Sequence[tuple[str, str]]) -> Column:
            text_escapes = [escape for escape in escapes if escape[0] != "\n"]
            parts = (
                self.opening,
                _apply_replacements(role, escapes),
                "\n",
                _apply_replacements(text, text_escapes),
                f"{self.closing}\n",
            )
            return let(
                F.concat(*map(F.lit, parts)),
                lambda turn: F.when(self.parse(turn) == source, turn),
            )

        return F.coalesce(
            try_render([]),
            try_render(self._codes),
            try_render([("\\", "\\\\"), *self._codes]),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``role`` and ``text`` structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            parts = F.split(F.substring_index(turn, self.closing, 1), "\n", 2)
            return let(
                F.transform(parts, lambda part: self.unescape(part)),
                lambda unescaped: F.struct(
                    F.get(unescaped, 0).alias("role"), F.get(unescaped, 1).alias("text")
                ),
            )

        turns = F.filter(
            F.split(formatted, rf"\Q{self.opening}\E"), lambda _, index: index > 0
        )
        return F.transform(turns, parse_turn)

    def unescape(self, escaped: Column) -> Column:
        replacements = [(escape, literal) for literal, escape in self._codes]
        return F.array_join(
            F.transform(
                F.split(escaped, r"\\\\"),
                lambda part: _apply_replacements(part, replacements),
            ),
            "\\",
        )

    def texts_under(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape the substring of ``formatted`` covered by each of ``spans``."""

        def extract_span(pages: Column, span: Column) -> Column:
            page_indices = F.sequence(
                *(
                    F.floor(span[bound] / _PAGE_SIZE).cast("int")
                    for bound in ("start", "end")
                )
            )
            page_text = F.array_join(
                F.transform(page_indices, lambda index: F.get(pages, index)), ""
            )
            return self.unescape(
                F.substring(
                    page_text,
                    span["start"] % _PAGE_SIZE + 1,
                    span["end"] - span["start"],
                )
            )

        all_pages = F.regexp_extract_all(
            formatted, F.lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0
        )
        return let(
            all_pages,
            lambda pages: F.transform(spans, lambda span: extract_span(pages, span)),
        )

    @property
    def _codes(self) -> list[tuple[str, str]]:
        return [(self.opening, r"\["), (self.closing, r"\]"), ("\n", r"\_")]


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one training text per conversation.

    Returns ``conv_id``, ``part``, ``formatted`` and the loss mask as ``loss_spans``: the zero-based ``start`` and
    ``end`` code point offsets of each text from ``trained_roles``. The full text is parsed again for validation, and
    the job fails if the result doesn't match the source turns.

    Turns are rendered map-side and shuffled only for concatenation. A conversation longer than ``turns_per_part`` is
    split into multiple rows with a zero-based ``part``, so that long conversations are spread across rows and tasks.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    rendered_df = turns_df.select(
        "conv_id",
        "turn",
        template.render(role, text).alias("rendered"),
        role.isin(list(trained_roles)).alias("is_trained"),
        F.xxhash64(role, text).alias("digest"),
    )

    order_by = [F.asc_nulls_last("turn"), template.parse(F.col("rendered"))]
    numbered_df = with_window_measures(
        rendered_df,
        ["conv_id"],
        order_by,
        find_hot_groups(turns_df, ["conv_id"]),
        number=row_number(),
    )
    cumulative_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    parts_df = numbered_df.withColumn(
        "part", F.expr(f"(number - 1) div {turns_per_part}")
    )
    offsets_df = parts_df.withColumn(
        "end", F.sum(F.length("rendered")).over(cumulative_window)
    )
    span = F.struct(
        (F.col("end") - F.length("rendered") + F.instr("rendered", "\n"))
        .cast("int")
        .alias("start"),
        (F.col("end") - len(template.closing) - 1).cast("int").alias("end"),
    )
    turn = F.struct(
        "end", "rendered", "digest", F.when(F.col("is_trained"), span).alias("span")
    )
    grouped_df = offsets_df.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def validate_round_trip(formatted: Column) -> Column:
        digests = F.transform(
            template.parse(formatted),
            lambda parsed: F.xxhash64(parsed["role"], parsed["text"]),
        )
        error = F.raise_error(
            F.format_string(
                "Conversation %s doesn't read back as its turns.", "conv_id"
            )
        )
        return F.when(digests == F.col("turns.digest"), formatted).otherwise(error)

    return grouped_df.select(
        "conv_id",
        "part",
        let(F.array_join("turns.rendered", ""), validate_round_trip).alias("formatted"),
        F.array_compact("turns.span").alias("loss_spans"),
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted rows and compute the sizes and SHA-256 digests of each conversation's turns and loss span text.

    Parts are parsed independently, but each conversation's text is then collected in a single task because partial
    digests can't be merged.
    """

    def concat_parts(field_name: str) -> Column:
        return F.array_join(F.col("parts")[field_name], "")

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    part = F.struct(
        "part",
        F.array_join(F.transform("turns", serialize_turn), "").alias("transcript"),
        F.array_join(
            template.texts_under(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("masked"),
    )
    conversations_df = (
        formatted_df.withColumn("turns", template.parse(F.col("formatted")))
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
            F.sort_array(F.collect_list(part)).alias("parts"),
        )
    )
    return conversations_df.select(
        "conv_id",
        "n_turns",
        F.sha2(concat_parts("transcript"), 256).alias("turns_sha256"),
        F.length(concat_parts("masked")).cast("bigint").alias("loss_chars"),
        F.sha2(concat_parts("masked"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _apply_replacements(
    text: Column, replacements: Sequence[tuple[str, str]]
) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
