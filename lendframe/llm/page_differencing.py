"""Extract the main text of web pages by removing lines shared with their nearest neighbours."""

import re
from collections.abc import Sequence
from itertools import accumulate, islice, pairwise
from math import isqrt
from os.path import commonprefix
from uuid import uuid4

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    expr,
    lower,
    regexp_extract,
    struct,
    transform,
)

from lendframe.llm.html_lines import Page, read_page
from lendframe.llm.tasks import map_texts
from lendframe.operators.bloom import bloom_filter_rows
from lendframe.operators.joins import lookup_join, summarize
from lendframe.operators.ordered import number_rows
from lendframe.session import releasing_shuffles
from lendframe.sources.scratch import materialize, scratch_scope

_URL = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
_LINE_TYPE = pa.struct({"hash": "int64", "chars": "int32", "declared": "bool"})
_OUTLINE_TYPE = pa.struct(
    {"digest": pa.int64(), "subject": pa.int64(), "lines": pa.list_(_LINE_TYPE)}
)
_CONTENT_TYPE = pa.struct({"digest": pa.int64(), "lines": pa.list_(pa.string())})
_NUM_PARTNERS = 2
# A neighbour is a duplicate if it shares a page's titles, longest line and this fraction of its text.
_DUPLICATE_THRESHOLD = 0.8
# A paragraph is boilerplate rather than a quotation if this fraction of its occurrences are shared.
_TEMPLATE_THRESHOLD = 0.8


def extract_main_text(pages: DataFrame, output: str = "text") -> DataFrame:
    """Add a column with the main text of each page, extracted from its ``url`` and full ``html``.

    Pages are sorted by path within each host. Each is aligned line by line with its partners: the
    two nearest among the neighbours with the longest common directory prefix. Lines common to the
    page and all its partners are removed as the site template. A paragraph marked up as article
    content is removed only if both partners share it and it is shared this way nearly everywhere it
    occurs, which preserves well-known quotations. Other content is removed only if the markup
    unambiguously identifies it as navigation, adverts, comments, teasers or similar. Line hashes
    are range-partitioned to spread large hosts across tasks, and pages are shuffled at most once.

    Blocks are joined with newlines, with character references decoded and whitespace collapsed.
    Null or empty HTML produces an empty string, and pages are never truncated. Duplicates of a page
    are not used as its partners, and a page without a host or a partner is filtered by markup alone.
    Duplicate rows get the same text, and empty input produces empty output. Other columns pass
    through, except that an existing ``output`` column (case-insensitive) is replaced.
    """
    host = lower(regexp_extract("url", _URL, 1)).alias("host")
    path = regexp_extract("url", _URL, 2).alias("path")
    outlines = pages.select(
        host, path, map_texts("html", _OUTLINE_TYPE, _extract_outlines).alias("outline")
    )
    with scratch_scope(pages.sparkSession) as persist_result, releasing_shuffles(
        pages.sparkSession
    ):
        deletions = persist_result(
            _find_template_lines(
                _align_pages(outlines.select("host", "path", "outline.*"))
            )
        )

    content = map_texts("html", _CONTENT_TYPE, _extract_contents).alias("content")
    parsed = pages.select(
        "*", struct(host, content).alias(temp_column := f"page_{uuid4().hex}")
    )
    page = col(temp_column)
    join_condition = (page["host"] == deletions.host) & (
        page["content"]["digest"] == deletions.digest
    )
    lines = page["content"]["lines"]
    deleted_indices = coalesce(deletions.deleted, array())
    retained_indices = array_except(transform(lines, lambda _, i: i), deleted_indices)
    retained_lines = transform(retained_indices, lambda i: lines[i])
    passthrough_columns = [
        parsed[f"`{name}`"] for name in pages.columns if name.lower() != output.lower()
    ]
    joined = parsed.join(deletions, join_condition, "left")
    return joined.select(
        *passthrough_columns, array_join(retained_lines, "\n").alias(output)
    )


def find_lcs_indices(lines: Sequence[int], other: Sequence[int]) -> set[int]:
    """Return the indices in ``lines`` of a longest common subsequence (LCS) with ``other``.

    Uses the bit-parallel algorithm (Hyyrö, 2004): each row of the dynamic programming table is one
    integer, with a zero bit where the LCS length increases. Only periodic checkpoint rows are
    stored, and the rows between them are recomputed during traceback.
    """
    if not (common_lines := set(lines) & set(other)):
        return set()
    indices = [i for i, line in enumerate(lines) if line in common_lines]
    other = [line for line in other if line in common_lines]
    columns_by_line: dict[int, list[int]] = {line: [] for line in common_lines}
    for column, index in enumerate(indices):
        columns_by_line[lines[index]].append(column)
    full_mask = (1 << len(indices)) - 1
    stride = isqrt(len(other)) + 1
    repeated_masks = {
        line: sum(1 << i for i in columns)
        for line, columns in columns_by_line.items()
        if len(columns) > 1
    }

    def compute_next_row(row: int, line: int) -> int:
        matched = row & (repeated_masks.get(line) or 1 << columns_by_line[line][0])
        return ((row + matched) | (row - matched)) & full_mask

    checkpoints = list(
        islice(
            accumulate(other, compute_next_row, initial=full_mask),
            0,
            len(other),
            stride,
        )
    )
    lcs_indices, remaining_mask = set(), full_mask
    for block_index in reversed(range(len(checkpoints))):
        block = other[block_index * stride : (block_index + 1) * stride]
        rows = list(
            accumulate(block, compute_next_row, initial=checkpoints[block_index])
        )
        for previous_row, row in reversed(list(pairwise(rows))):
            increments = ~row & remaining_mask
            if increments.bit_count() > (~previous_row & remaining_mask).bit_count():
                column = increments.bit_length() - 1
                lcs_indices.add(indices[column])
                remaining_mask = (1 << column) - 1
    return lcs_indices


def _align_pages(outlines: DataFrame) -> DataFrame:
    """Return ``lines``, the ``partners`` count and ``shared`` flags per ``host`` and ``digest``."""
    valid_outlines = outlines.filter("host <> '' AND size(lines) > 0")
    page_expr = "min(struct(path, subject, lines))"
    distinct_pages = materialize(
        summarize(valid_outlines, ["host", "digest"], page=page_expr)
    )
    ordered = number_rows(distinct_pages, ["host", "page.path", "digest"], "place")
    offsets_expr = (
        f"explode(array_remove(sequence(-{_NUM_PARTNERS}, {_NUM_PARTNERS}), 0)) AS step"
    )
    neighbour_lists = summarize(
        ordered.selectExpr("*", offsets_expr).withColumn("place", expr("place - step")),
        ["host", "place"],
        neighbours="collect_list(struct(step, page.path, page.subject, page.lines.hash))",
    )

    def align_batch(pages: pa.Array, neighbours: pa.Array) -> pa.Array:
        return pa.array(
            [
                _align_with_neighbours(a.as_py(), b.as_py())
                for a, b in zip(pages, neighbours)
            ]
        )

    align_udf = arrow_udf(
        align_batch, "partners long, shared array<boolean>"
    ).asNondeterministic()
    with_neighbours = ordered.join(neighbour_lists, ["host", "place"])
    aligned = with_neighbours.withColumn("alignment", align_udf("page", "neighbours"))
    return materialize(aligned.select("host", "digest", "page.lines", "alignment.*"))


def _find_template_lines(aligned: DataFrame) -> DataFrame:
    """Return template line indices as ``deleted``, for each ``host`` and ``digest`` that has any."""
    exploded = aligned.filter("partners > 0").selectExpr(
        "*", "posexplode(lines) AS (at, line)"
    )
    lines = exploded.selectExpr(
        "host", "digest", "partners", "at", "line.*", "shared[at] AS shared"
    )
    article_lines = lines.filter(f"declared AND partners = {_NUM_PARTNERS}")
    candidates = article_lines.filter("shared")
    occurrences = bloom_filter_rows(article_lines, candidates, ["hash"])
    occurrences = summarize(occurrences, ["hash"], share="avg(int(shared))")
    article_boilerplate = lookup_join(
        candidates,
        occurrences.filter(f"share >= {_TEMPLATE_THRESHOLD}"),
        ["hash"],
        "left_semi",
    )
    template_lines = lines.filter("shared AND NOT declared").union(article_boilerplate)
    return summarize(template_lines, ["host", "digest"], deleted="collect_list(at)")


def _align_with_neighbours(page: dict, neighbours: list[dict]) -> dict:
    hashes, line_lengths = (
        [line[field] for line in page["lines"]] for field in ("hash", "chars")
    )

    def distance(neighbour: dict) -> tuple[int, int, int]:
        directories = [
            re.split(r"[/?]", record["path"])[:-1] for record in (page, neighbour)
        ]
        return (
            -len(commonprefix(directories)),
            abs(neighbour["step"]),
            neighbour["step"],
        )

    partner_depths, shared_indices = [], set(range(len(hashes)))
    for (depth, *_), neighbour in sorted(
        (distance(neighbour), neighbour) for neighbour in neighbours
    ):
        if len(partner_depths) < _NUM_PARTNERS and depth == min(
            partner_depths, default=depth
        ):
            lcs_indices = find_lcs_indices(hashes, neighbour["hash"])
            is_similar = sum(
                line_lengths[i] for i in lcs_indices
            ) >= _DUPLICATE_THRESHOLD * sum(line_lengths)
            if not (is_similar and page["subject"] == neighbour["subject"]):
                partner_depths.append(depth)
                shared_indices &= lcs_indices
    return {
        "partners": len(partner_depths),
        "shared": [i in shared_indices for i in range(len(hashes))],
    }


def _extract_outlines(htmls: pa.Array) -> pa.Array:
    outlines = []
    for page in map(read_page, htmls.to_pylist()):
        longest_line = max((line.text for line in page.lines), key=len, default="")
        subject_parts = [
            page.title,
            longest_line,
            *(line.text for line in page.lines if line.is_headline),
        ]
        lines = [
            (_hash(text), len(text), is_article) for text, _, is_article in page.lines
        ]
        outlines.append((_digest(page), _hash("\n".join(subject_parts)), lines))
    return pa.array(outlines, _OUTLINE_TYPE)


def _extract_contents(htmls: pa.Array) -> pa.Array:
    pages = map(read_page, htmls.to_pylist())
    contents = [(_digest(page), [line.text for line in page.lines]) for page in pages]
    return pa.array(contents, _CONTENT_TYPE)


def _digest(page: Page) -> int:
    return _hash(repr(page))


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)
