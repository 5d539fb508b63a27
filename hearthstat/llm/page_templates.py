"""Infer each host's page template from equivalence classes (Arasu, Garcia-Molina, SIGMOD 2003).

A page is a sequence of *tokens*: its elements and text blocks, each distinguished by its path. A
token's *occurrence vector* holds its count in each page of the host. Tokens emitted by the same
part of a template have equal vectors and form an *equivalence class*. A frequent class that
includes markup is unlikely to occur by chance. A class is *valid* to the extent that its tokens
keep a consistent order and nest inside valid classes. The valid classes make up the template, whose
elements are the *slots* that hold page-specific text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.llm.batches import configure_arrow_batch_size, iter_text_slices
from hearthstat.llm.html_outline import Outline, parse_outline, hash_token
from hearthstat.llm.salting import join_salted, collect_salts
from hearthstat.operators.staging import checkpoint

MIN_PAGES = 3
MIN_SUPPORT = 0.3


class Token(NamedTuple):
    """A token in one page. ``chars`` is 0 for elements; ``place`` orders tokens by first occurrence."""

    token: int
    parent: int
    count: int
    place: int
    chars: int
    unlinked: int


def extract_tokens(outline: Outline) -> list[Token]:
    """Return a page's distinct tokens, each with the role of its parent element."""
    elements = outline.elements
    occurrences = [
        (element.role, elements[element.parent].role, 2 * i, 0, 0)
        for i, element in enumerate(elements)
    ]
    for element_id, text, unlinked in outline.blocks:
        role = elements[element_id].role
        occurrences.append(
            (hash_token(role, text), role, 2 * element_id + 1, len(text), unlinked)
        )
    counts = Counter(occurrence[0] for occurrence in occurrences)
    first_seen = {occurrence[0]: occurrence for occurrence in reversed(occurrences)}
    return [
        Token(token, parent, counts[token], *rest)
        for token, parent, *rest in first_seen.values()
    ]


def with_host_column(pages: DataFrame) -> DataFrame:
    """Select ``page_id``, ``url``, ``html`` (empty if null) and lowercase ``host`` (null if absent)."""
    configure_arrow_batch_size(pages.sparkSession)
    host = F.regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)", 1
    )
    html = F.coalesce("html", F.lit(""))
    return pages.select(
        "page_id",
        "url",
        html.alias("html"),
        F.nullif(F.lower(host), F.lit("")).alias("host"),
    )


def infer_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return one row per ``host`` that has a template, with its ``n_pages`` and ``tokens``.

    A class must occur in at least ``min_pages`` pages and a ``min_support`` fraction of its host's
    pages. A template therefore has at most 1 / ``min_support`` times as many tokens as an average
    page, regardless of the host's page count. Tokens are sorted by their typical position, and each
    has ``parent``, ``class``, ``pages`` and ``count`` fields. For an element, ``chars`` is the total
    length of its direct text across all pages, and ``fresh`` is the length of its non-link text,
    counting each distinct block once.
    """
    recurring_tokens = checkpoint(
        _find_recurring_tokens(
            with_host_column(pages).where("host IS NOT NULL"), min_pages
        )
    )
    host_stats = recurring_tokens.groupBy("host").agg(
        F.max("pages").alias("n_pages"), collect_salts("token")
    )
    frequent_tokens = join_salted(recurring_tokens, host_stats, "host", "token").where(
        F.col("pages") >= min_support * F.col("n_pages")
    )
    # A class with no markup tokens is text shared between articles, not part of the template.
    is_text_only = F.bool_and("is_text").over(Window.partitionBy("host", "class"))
    template_tokens = frequent_tokens.withColumn("only_text", is_text_only).where(
        "NOT only_text"
    )
    token_struct = (
        "struct(place, token, parent, class, is_text, pages, count, chars, fresh)"
    )
    by_host = template_tokens.groupBy("host", "n_pages")
    return by_host.agg(F.expr(f"sort_array(collect_list({token_struct})) AS tokens"))


def match_template(outline: Outline, template: list[dict]) -> dict[int, dict]:
    """Match a template's equivalence classes against one page and return the valid tokens.

    All tokens of a class must be present, and each must be nested in a valid token. Text that is
    out of order relative to the elements of its class is excluded and treated as page content.
    """
    page_tokens = (
        sorted(extract_tokens(outline), key=attrgetter("place")) if template else []
    )
    positions = {page_token.token: page_token.place for page_token in page_tokens}
    tokens_by_class = defaultdict(list)
    ordered_tokens = {}
    for token in template:
        tokens_by_class[token["class"]].append(token)
    for members in tokens_by_class.values():
        if all(token["token"] in positions for token in members):
            markup_positions = sorted(
                positions[t["token"]] for t in members if not t["is_text"]
            )
            n_before = 0
            for token in members:
                n_before += not token["is_text"]
                if (
                    not token["is_text"]
                    or bisect_left(markup_positions, positions[token["token"]])
                    == n_before
                ):
                    ordered_tokens[token["token"]] = token
    valid_tokens = {}
    for page_token in page_tokens:
        if page_token.token in ordered_tokens and (
            page_token.parent in valid_tokens or page_token.parent == page_token.token
        ):
            valid_tokens[page_token.token] = ordered_tokens[page_token.token]
    return valid_tokens


def _find_recurring_tokens(pages: DataFrame, min_pages: int) -> DataFrame:
    """Return the tokens that occur in at least ``min_pages`` pages of a host.

    An occurrence vector grows with the host's page count, so tokens are compared by the sum of the
    hashes of its entries, which allows partial aggregation before the shuffle.
    """
    schema = "host string, page long, " + ", ".join(
        f"{name} long" for name in Token._fields
    )
    keyed_pages = pages.select(
        "host", F.xxhash64("page_id", "url", "html").alias("page"), "html"
    )
    grouped_tokens = keyed_pages.mapInArrow(_extract_page_tokens, schema).groupBy(
        "host", "parent", "token", "chars"
    )
    token_stats = grouped_tokens.agg(
        F.count("*").alias("pages"),
        F.sum("count").alias("count"),
        F.sum(F.hash("page", "count")).alias("digest"),
        F.sum("place").alias("place"),
        F.min("unlinked").alias("unlinked"),
    )
    stats_struct = (
        "struct(parent, chars > 0 AS is_text, pages, count, place, digest) AS own"
    )
    # Each text block also contributes to the totals of its parent element.
    contributions_expr = f"""inline(array(
        struct(token, {stats_struct}, 0L AS chars, 0L AS fresh),
        struct(parent AS token, NULL AS own, chars * count AS chars, unlinked AS fresh)))"""
    return (
        token_stats.selectExpr("host", contributions_expr)
        .where(f"own.pages >= {min_pages} OR chars > 0")
        .groupBy("host", "token")
        .agg(
            F.max("own").alias("own"),
            *(F.sum(name).alias(name) for name in ("chars", "fresh")),
        )
        .where("own IS NOT NULL")
        .select("host", "token", "chars", "fresh", "own.*")
        .withColumn("class", F.xxhash64("pages", "count", "digest"))
    )


def _extract_page_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["html"]):
            row_indices, tokens = [], []
            for row_index, html in enumerate(
                batch["html"][row_slice].to_pylist(), row_slice.start
            ):
                outline = parse_outline(html)
                if outline.blocks:
                    tokens += extract_tokens(outline)
                    row_indices += [row_index] * (len(tokens) - len(row_indices))
            if tokens:
                key_columns = {
                    name: batch[name].take(row_indices) for name in ("host", "page")
                }
                yield pa.record_batch(
                    {**key_columns, **dict(zip(Token._fields, map(list, zip(*tokens))))}
                )
