"""Column expressions that render and parse the ChatML template and compute its loss mask.

A turn consists of ``<|im_start|>``, the role, a newline, the text, ``<|im_end|>`` and a newline.
Within the text, a ``<`` followed by zero or more backslashes and a ``|`` is escaped with one extra
backslash. This keeps special tokens out of the text, is reversible, and leaves all other text
unchanged. Roles are percent-encoded, which does not affect ordinary role names.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.llm.arrays import let, prefix_sums, span, extract_substrings

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def render_conversation(
    turns: Column, trained_roles: Sequence[str] = ("assistant",)
) -> Column:
    """Render an array of (role, text) turns as a struct of ``formatted`` and ``loss_mask``.

    The mask lists the text spans of turns whose role is in ``trained_roles``, as code point
    offsets. A null role or text is treated as empty.
    """

    def render_turn_parts(turn: Column) -> Column:
        role, text = (F.coalesce(turn[field], F.lit("")) for field in ("role", "text"))
        header = F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"))
        return F.array(
            header, F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\"), F.lit(TURN_END)
        )

    def build_loss_mask(offsets: Column) -> Column:
        def get_loss_span(turn: Column, i: Column) -> Column:
            text_span = span(offsets[3 * i + 1], offsets[3 * i + 2])
            return F.when(turn["role"].isin(*trained_roles), text_span)

        return F.filter(
            F.transform(turns, get_loss_span), lambda loss_span: loss_span.isNotNull()
        )

    def build_result(parts: Column) -> Column:
        offsets = prefix_sums(F.transform(parts, lambda part: F.length(part)))
        formatted = F.array_join(parts, "")
        return F.struct(
            formatted.alias("formatted"),
            let(offsets, build_loss_mask).alias("loss_mask"),
        )

    return let(F.flatten(F.transform(turns, render_turn_parts)), build_result)


def parse_conversation(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

    def parse_turn(body: Column) -> Column:
        role = F.substring_index(body, "\n", 1)
        text = _unescape(F.substr(body, F.length(role) + 2))
        return F.struct(F.url_decode(role).alias("role"), text.alias("text"))

    pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
    return F.transform(F.regexp_extract_all(formatted, F.lit(pattern), 1), parse_turn)


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of each span in a loss mask."""
    return F.transform(extract_substrings(formatted, loss_mask), _unescape)


def compute_round_trip_digests(
    conversations: DataFrame, *keys: Column | str
) -> DataFrame:
    """Compute digests from ``formatted`` and ``loss_mask`` for comparison with the source data.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` are the length and hash of all text covered by the mask.
    """
    parsed = conversations.select(
        F.struct(*keys).alias("keys"),
        parse_conversation(F.col("formatted")).alias("turns"),
        F.array_join(
            extract_masked_texts(F.col("formatted"), F.col("loss_mask")), ""
        ).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    turns_text_expr = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    return parsed.selectExpr(
        "keys.*",
        "bigint(size(turns)) AS n_turns",
        f"sha2({turns_text_expr}, 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")
