"""Remove boilerplate lines by template, using only DataFrame operations.

Parsing follows a fixed-depth log template tree (He et al., "Drain", ICWS 2017). Tokens containing a digit are
masked, and each line is assigned to a leaf by its token count and leading tokens. Within a leaf, positions where
a line differs from similar lines become variable fields. For example, "Posted by ann on 3 May" and "Posted by bob on
14 May" both have the template "Posted by <*> on <*> May".

Drain processes lines sequentially. This implementation uses per-position token counts within each leaf, so results
are independent of row order and no single task has to hold an entire leaf, however large.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from pipewell.functions.sql import literal
from pipewell.llm.frames import (
    DOC_ID,
    document_key,
    with_group_aggregates,
    stage_with_shuffle_cleanup,
)
from pipewell.operators.aggregates import summarize
from pipewell.sources.scratch import scratch_scope

_LINES_EXPR = r"split(string(text), '\n')"


@dataclass(frozen=True)
class TemplateConfig:
    """Line parsing settings. ``similarity`` is the minimum fraction of a masked line's tokens left unchanged."""

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 3


def drop_template_lines(
    docs: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Remove every line whose template occurs in at least ``min_documents`` documents.

    Return each row's ``doc_id``, remaining ``text``, ``n_lines``, ``n_dropped`` and ``dropped``, an array of
    zero-based line numbers and template IDs. Text is split on line feeds, and blank lines are always kept. Null text
    stays null and has no lines. Text and lines are never truncated. Rows with the same ID and text count as one
    document, but all are returned. IDs may be null or duplicated. Empty input returns no rows.
    """
    keyed_docs = docs.selectExpr(document_key("text"), DOC_ID, "string(text) AS text")
    with scratch_scope() as keep:
        lines = _with_templates(keyed_docs, config)
        doc_count_expr = "count(DISTINCT doc) AS documents"
        boilerplate = with_group_aggregates(
            lines,
            ["leaf", "template_id"],
            doc_count_expr,
            having=f"documents >= {config.min_documents}",
        )
        dropped_lines = summarize(
            boilerplate,
            ["doc"],
            "sort_array(collect_set(struct(line, template_id))) AS dropped",
        )
        dropped_lines = keep(stage_with_shuffle_cleanup(dropped_lines))
    annotated_docs = keyed_docs.join(dropped_lines, "doc", "left").selectExpr(
        "doc_id", f"{_LINES_EXPR} AS lines", "coalesce(dropped, array()) AS dropped"
    )
    retained_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped.line), number -> lines[number])"
    return annotated_docs.selectExpr(
        "doc_id",
        rf"if(lines IS NULL, NULL, array_join({retained_lines_expr}, '\n')) AS text",
        "bigint(coalesce(array_size(lines), 0)) AS n_lines",
        "bigint(size(dropped)) AS n_dropped",
        "dropped",
    )


def _mask_line(line_expr: str) -> str:
    """Return SQL that normalizes whitespace and replaces tokens containing a digit with ``<*>``.

    Most lines need no rewriting and skip the regex replacements.
    """
    whitespace_regex, numeric_regex, needs_rewrite_regex = map(
        literal, (r"\s+", r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", r"[0-9\t\x0B\f\r]")
    )
    masked_expr = f"regexp_replace(regexp_replace({line_expr}, {whitespace_regex}, ' '), {numeric_regex}, '<*>')"
    return f"trim(if(contains({line_expr}, '  ') OR {line_expr} RLIKE {needs_rewrite_regex}, {masked_expr}, {line_expr}))"


def _with_templates(keyed_docs: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return one row per non-blank line, with only ``doc``, ``line``, ``leaf`` and ``template_id``."""
    non_blank_regex = literal(r"\S")
    token_count_expr = "octet_length(masked) - octet_length(replace(masked, ' ')) + 1"
    lines = stage_with_shuffle_cleanup(
        keyed_docs.selectExpr("doc", f"posexplode({_LINES_EXPR}) AS (line, raw)")
        .where(f"raw RLIKE {non_blank_regex}")
        .selectExpr("doc", "line", f"{_mask_line('raw')} AS masked")
        .selectExpr(
            "doc",
            "line",
            f"xxhash64({token_count_expr}, substring_index(masked, ' ', {config.leading_tokens})) AS leaf",
            "xxhash64(masked) AS shape",
        )
    )
    # Only leaves with multiple distinct lines need generalizing, so fetch text just for those, once per distinct line.
    representatives = stage_with_shuffle_cleanup(
        summarize(lines, ["leaf", "shape"], "min(struct(doc, line)) AS at")
    )
    candidates = with_group_aggregates(
        representatives, ["leaf"], "count(*) AS shapes", having="shapes > 1"
    )
    lines_to_fetch = summarize(
        candidates,
        ["at.doc AS doc"],
        "collect_list(struct(leaf, shape, at.line)) AS wanted",
    )
    variants = stage_with_shuffle_cleanup(
        keyed_docs.join(lines_to_fetch, "doc")
        .selectExpr("wanted", f"{_LINES_EXPR} AS lines")
        .selectExpr("lines", "inline(wanted)")
        .selectExpr("leaf", "shape", f"{_mask_line('lines[line]')} AS masked")
        .distinct()
    )
    templates = stage_with_shuffle_cleanup(
        _assign_templates(variants, config.similarity)
    )
    parsed_lines = lines.join(templates, "shape", "left")
    return stage_with_shuffle_cleanup(
        parsed_lines.selectExpr(
            "doc", "line", "leaf", "coalesce(template_id, shape) AS template_id"
        )
    )


def _assign_templates(variants: DataFrame, similarity: float) -> DataFrame:
    """Assign a ``template_id`` to each distinct line that shares enough tokens with other lines in its leaf.

    A token's support is the number of distinct lines in the leaf with that token at that position. A line's support
    is the highest support reached by at least a ``similarity`` fraction of its tokens. Tokens with at most half the
    line's support become variable fields.
    """
    tokens = variants.selectExpr(
        "leaf", "shape", "split(masked, ' ') AS tokens"
    ).selectExpr(
        "leaf",
        "shape",
        f"greatest(int(ceil(size(tokens) * {literal(similarity)} - 1e-9)), 1) AS needed",
        "posexplode(tokens) AS (position, token)",
    )
    tokens = tokens.selectExpr(
        "shape",
        "needed",
        "xxhash64(leaf, position, token) AS cell",
        "token = '<*>' AS is_field",
    )
    similar_lines = summarize(
        with_group_aggregates(
            tokens, ["cell"], "count(*) AS support", having="support > 1"
        ),
        ["shape", "needed"],
        "collect_list(struct(cell, support, is_field)) AS cells",
    ).where("size(cells) >= needed")
    # explode() evaluates the value once. A plain column would be inlined into the lambda and re-sorted per element.
    lines_with_support = similar_lines.selectExpr(
        "*", "explode(slice(sort_array(cells.support, false), needed, 1)) AS own"
    )
    constant_tokens_expr = (
        "filter(cells, each -> 2 * each.support > own AND NOT each.is_field).cell"
    )
    return lines_with_support.selectExpr(
        "shape", f"xxhash64(sort_array({constant_tokens_expr})) AS template_id"
    )
