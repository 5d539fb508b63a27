"""Extract the main text of web pages by finding the template slot that contains the article."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.llm.batches import iter_text_slices
from hearthstat.llm.html_outline import (
    HEADING_TAGS,
    LANDMARK_TAGS,
    PROSE_TAGS,
    Outline,
    parse_outline,
    hash_token,
)
from hearthstat.llm.page_templates import (
    infer_templates,
    match_template,
    with_host_column,
)
from hearthstat.operators.joins import join_lookup
from hearthstat.operators.staging import stage

# Score multipliers for slots under the headline and slots inside elements marked as content.
_HEADLINE_WEIGHT = 4
_CONTENT_WEIGHT = 4
# An embedded section is boilerplate if its unique-text ratio is below this fraction of the article's.
_BOILERPLATE_RATIO = 0.25
# An embedded section is a link list if its link density exceeds this threshold.
_LINK_DENSITY_THRESHOLD = 0.7
_TITLE_CHARS = 30
_TEMPLATE_CACHE_SIZE = 256


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, article ``text`` and text length ``n_chars``.

    ``templates`` is the output of ``infer_templates``; if omitted, it is inferred from ``pages``.
    Template text is removed. The article is the slot with the most unique text per occurrence
    across the host, starting at the headline. If the host has too few pages for a template, or the
    URL is null or has no host, slots are scored on the page alone. Elements marked up as menus,
    ads, forms, comments or similar boilerplate are removed in both cases.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. Text is never truncated, and ties go to the first slot. Null
    or empty pages and pages without an article yield an empty string. Duplicate rows and null ids
    are preserved, empty input yields empty output, and other columns are ignored.
    """
    templates = infer_templates(pages) if templates is None else templates
    template_lookup = stage(
        templates.select("host", F.to_json("tokens").alias("template"))
    )
    joined = join_lookup(with_host_column(pages), template_lookup, ["host"], "left")
    inputs = joined.select(F.struct("page_id", "url").alias("page"), "html", "template")
    schema = inputs.select("page", F.col("html").alias("text")).schema.toNullable()
    return inputs.mapInArrow(_extract_batches, schema).selectExpr(
        "page.*", "text", "bigint(length(text)) AS n_chars"
    )


def _extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parse_template = lru_cache(_TEMPLATE_CACHE_SIZE)(json.loads)
    for batch in batches:
        for row_slice in iter_text_slices(batch["html"]):
            texts = [
                extract_article(
                    parse_outline(html.as_py()),
                    parse_template(template.as_py() or "[]"),
                )
                for html, template in zip(
                    batch["html"][row_slice], batch["template"][row_slice]
                )
            ]
            yield pa.record_batch({"page": batch["page"][row_slice], "text": texts})


def extract_article(outline: Outline, template: list[dict]) -> str:
    """Return the main text of one page, given its host's template tokens."""
    page = _TemplatedPage(outline, match_template(outline, template))
    return "\n".join(outline.blocks[i].text for i in page.article_blocks())


class _TemplatedPage:
    """A page outline and its matched template. Elements and blocks are referenced by outline index."""

    def __init__(self, outline: Outline, template: dict[int, dict]):
        self.title, self.elements, self.blocks = outline
        self.template = template
        self.holders = [self.elements[block.element] for block in self.blocks]
        self.fixed = [
            template.get(hash_token(element.role, block.text))
            for element, block in zip(self.holders, self.blocks)
        ]
        slots = self._slots()
        is_boilerplate = self._within(self._furniture())
        self.slots = [slots[block.element] for block in self.blocks]
        self.shown = [
            i
            for i, block in enumerate(self.blocks)
            if not is_boilerplate[block.element]
        ]
        self.headline = self._headline()

    def article_blocks(self) -> list[int]:
        if not self.shown:
            return []
        main_slot = self._main_slot()
        in_article = self._within(self._article_boxes(main_slot))
        body = [i for i, block in enumerate(self.blocks) if in_article[block.element]]
        # Text directly under the root has no container to bound it, so it ends at its last block.
        extent = body if main_slot else [i for i in self.shown if not self.slots[i]]
        first, last = extent[0], extent[-1]
        if self.headline is not None and self.headline < first:
            first, headline_slot = self.headline, self.slots[self.headline]
            if headline_slot and self._within({headline_slot})[main_slot]:
                last = max(
                    last, *(i for i in self.shown if self.slots[i] == headline_slot)
                )
        candidates = [i for i in self.shown if first <= i <= last]
        selected = self._own_text(
            self._without_insets(candidates, main_slot), main_slot
        )
        if self.headline is None and self._named_as_content()[main_slot]:
            # An article's header counts as boilerplate, but the headline inside it should be kept.
            selected += [i for i in body if self.holders[i].tag == "h1"][:1]
        return sorted(set(selected))

    def _slots(self) -> list[int]:
        """Map each element to its slot. Sibling leaf divs with equal classes count as paragraphs."""
        parents = {element.parent for element in self.elements}
        sibling_keys = [
            (
                (element.parent, element.classes)
                if element.tag == "div" and i not in parents
                else None
            )
            for i, element in enumerate(self.elements)
        ]
        sibling_counts = Counter(key for key in sibling_keys if key and key[0])
        slots = []
        for i, (element, key) in enumerate(zip(self.elements, sibling_keys)):
            slots.append(
                slots[element.parent]
                if element.tag in PROSE_TAGS or sibling_counts[key] > 1
                else i
            )
        return slots

    def _furniture(self) -> set[int]:
        """Return the boilerplate elements, excluding wrappers that clearly contain the article."""
        unlinked_chars = self._subtree_sums(
            (block.element, block.unlinked) for block in self.blocks
        )
        main_counts, h1_counts = (
            self._subtree_sums(
                (i, element.tag == tag) for i, element in enumerate(self.elements)
            )
            for tag in ("main", "h1")
        )
        content_counts = self._subtree_sums(
            (i, element.is_content and not element.is_furniture)
            for i, element in enumerate(self.elements)
        )

        def wraps_article(i: int) -> bool:
            if h1_counts[0]:
                return (
                    main_counts[i]
                    or h1_counts[i]
                    and unlinked_chars[i] > 0.5 * unlinked_chars[0]
                )
            return (
                main_counts[i]
                or content_counts[i]
                and unlinked_chars[i] > 0.9 * unlinked_chars[0]
            )

        return {
            i
            for i, element in enumerate(self.elements)
            if element.is_furniture
            and (element.tag in LANDMARK_TAGS or not wraps_article(i))
        }

    def _headline(self) -> int | None:
        """Return the first top-scoring non-template heading, scored by title match and ``h1`` tag."""

        def score_heading(i: int) -> int:
            text = self.blocks[i].text
            in_title = (
                3 * len(text) > len(self.title) and text[:_TITLE_CHARS] in self.title
            )
            return 3 * (self.holders[i].tag == "h1") + 4 * in_title

        headings = [
            i
            for i in self.shown
            if self.holders[i].tag in HEADING_TAGS and not self.fixed[i]
        ]
        return max(filter(score_heading, headings), key=score_heading, default=None)

    def _main_slot(self) -> int:
        unlinked_chars: Counter[tuple[int, int]] = Counter()
        for i in self.shown:
            unlinked_chars[self.slots[i], self.holders[i].role] += self.blocks[
                i
            ].unlinked
        scores: Counter[int] = Counter()
        for (slot, role), page_chars in unlinked_chars.items():
            slot_token = self.template.get(self.elements[slot].role)
            role_token = self.template.get(role)
            scores[slot] += (
                role_token["fresh"] / slot_token["count"]
                if slot_token and role_token
                else page_chars
            )

        if self.headline is not None:
            next_paragraphs = (
                i
                for i in self.shown
                if i > self.headline and self.holders[i].tag == "p"
            )
            for slot in {
                self.slots[self.headline],
                self.slots[next(next_paragraphs, self.headline)],
            }:
                scores[slot] *= _HEADLINE_WEIGHT
            if article := self._enclosing_article(self.slots[self.headline]):
                in_article = self._within({article})
                scores = Counter(
                    {slot: score for slot, score in scores.items() if in_article[slot]}
                )
        in_content = self._named_as_content()
        return max(
            scores,
            key=lambda slot: scores[slot]
            * (_CONTENT_WEIGHT if in_content[slot] else 1),
        )

    def _article_boxes(self, main_slot: int) -> set[int]:
        """Return the container marked up as the article, or the main slot and its similar siblings."""
        if article := self._enclosing_article(main_slot):
            return {article}
        main_element = self.elements[main_slot]
        headline_slot = 0 if self.headline is None else self.slots[self.headline]
        if headline_slot != main_slot:
            slot_counts = self._subtree_sums([(main_slot, 1), (headline_slot, 1)])
            containers = [
                i
                for i, element in enumerate(self.elements)
                if element.is_content and slot_counts[i] == 2
            ]
            if containers:
                return {containers[-1]}
        if (
            main_element.tag == "section"
            or main_element.classes
            and (main_element.is_content or headline_slot != main_slot)
        ):
            sibling_key = attrgetter("parent", "tag", "classes")
            return {
                i
                for i, element in enumerate(self.elements)
                if sibling_key(element) == sibling_key(main_element)
            }
        return {main_slot}

    def _without_insets(self, block_ids: list[int], main_slot: int) -> list[int]:
        """Drop embedded sections that are mostly links or repeat the same text across the host."""
        unlinked_margin = Counter()
        chars_by_role = Counter()
        for i in block_ids:
            _, text, unlinked = self.blocks[i]
            unlinked_margin[self._inset(i, main_slot)] += unlinked - (
                1 - _LINK_DENSITY_THRESHOLD
            ) * len(text)
            chars_by_role[self.holders[i].role] += unlinked
        body_role = max(chars_by_role, key=chars_by_role.get)
        min_unique_ratio = (
            _BOILERPLATE_RATIO * self._freshness(body_role)
            if body_role in self.template
            else 0
        )

        def should_keep(i: int) -> bool:
            element = self.holders[i]
            is_unique = (
                element.tag not in ("p", "div")
                or self._freshness(element.role) >= min_unique_ratio
            )
            is_body = element.role == body_role and chars_by_role[body_role] > 0
            is_heading = (
                i == self.headline
                or element.tag in HEADING_TAGS
                and self.slots[i] == main_slot
            )
            return (
                is_body
                or is_heading
                or is_unique
                and unlinked_margin[self._inset(i, main_slot)] >= 0
            )

        return list(filter(should_keep, block_ids))

    def _own_text(self, block_ids: list[int], main_slot: int) -> list[int]:
        """Drop template text, unless its equivalence class is actually a duplicated article."""
        chars_by_class: Counter[int] = Counter()
        for i in filter(self.fixed.__getitem__, block_ids):
            is_headline = self.holders[i].tag == "h1"
            chars_by_class[self.fixed[i]["class"]] += (
                math.inf if is_headline else len(self.blocks[i].text)
            )
        article_chars = sum(len(self.blocks[i].text) for i in block_ids)
        if slot_token := self.template.get(self.elements[main_slot].role):
            roles = {self.holders[i].role for i in block_ids} & self.template.keys()
            article_chars = max(
                article_chars,
                sum(self.template[role]["chars"] for role in roles)
                / slot_token["count"],
            )
        article_classes = {
            class_id
            for class_id, n_chars in chars_by_class.items()
            if 2 * n_chars > article_chars
        }
        return [
            i
            for i in block_ids
            if not self.fixed[i] or self.fixed[i]["class"] in article_classes
        ]

    def _inset(self, block_id: int, main_slot: int) -> tuple[int, int]:
        return self.slots[block_id], (
            self.holders[block_id].role if self.slots[block_id] == main_slot else 0
        )

    def _freshness(self, role: int) -> float:
        token = self.template.get(role)
        return token["fresh"] / max(token["chars"], 1) if token else 1

    def _named_as_content(self) -> list[bool]:
        return self._within(
            {i for i, element in enumerate(self.elements) if element.is_content}
        )

    def _enclosing_article(self, element_id: int) -> int:
        while element_id and self.elements[element_id].tag != "article":
            element_id = self.elements[element_id].parent
        return element_id

    def _within(self, roots: set[int]) -> list[bool]:
        in_subtree = [0 in roots]
        for i in range(1, len(self.elements)):
            in_subtree.append(i in roots or in_subtree[self.elements[i].parent])
        return in_subtree

    def _subtree_sums(self, element_values: Iterable[tuple[int, int]]) -> list[int]:
        sums = [0] * len(self.elements)
        for element_id, value in element_values:
            sums[element_id] += value
        for i in range(len(sums) - 1, 0, -1):
            sums[self.elements[i].parent] += sums[i]
        return sums
