"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

All documents in a source have the same expected copy count. These counts are summed cumulatively per source and
shifted by one random offset, and a document is emitted once for each integer its interval crosses. Its copy count is
therefore the expected count rounded up or down. The cumulative sum is ordered by document size, which keeps each
source's sampled word count within one document of its target.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, monotonically_increasing_id

from pipewell.functions.sql import literal, sql_literal_list
from pipewell.llm.frames import DOC_ID, document_key
from pipewell.operators.aggregates import summarize
from pipewell.operators.joins import join_null_safe
from pipewell.operators.ordering import with_preceding_aggregates
from pipewell.sources.scratch import stage

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DOC_KEY_EXPR = document_key("text", "source")


@dataclass(frozen=True)
class MixingConfig:
    """Settings for allocating the word budget across sources.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence cycled over the
    sources in code point order, nulls last. The budget is ``volume`` times the corpus word count. Each source is
    capped at ``max_epochs`` passes, and any shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    volume: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def build_mixing_plan(
    docs: DataFrame, config: MixingConfig = MixingConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` in words, ``source_size``, source ``target`` and ``copies``.

    Null is treated as its own source. Null or blank text has size 0, and sources with no words are not sampled.
    Text is never truncated. Ties on size are broken by ID, so results are deterministic. Duplicate rows and rows
    with null IDs each count as a document. Empty input returns no rows.
    """
    return _build_plan(docs, config).select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixingConfig = MixingConfig()) -> DataFrame:
    """Replicate each row of ``docs`` by its ``build_mixing_plan`` copy count. Copies keep all columns, including ID."""
    copy_counts = summarize(
        _build_plan(docs, config), ["doc"], "sum(copies) AS copies", "count(*) AS twins"
    )
    copy_counts = stage(copy_counts.where("copies > 0"))
    keyed_docs = docs.selectExpr("struct(*) AS row", _DOC_KEY_EXPR)
    sampled_docs = keyed_docs.join(copy_counts.where("twins = 1"), "doc").select(
        "row", "copies"
    )
    if not (duplicate_keys := copy_counts.where("twins > 1")).isEmpty():
        sampled_docs = sampled_docs.union(
            _distribute_copies(keyed_docs.join(duplicate_keys, "doc"))
        )
    return sampled_docs.selectExpr(
        "row", "explode(array_repeat(0, int(copies)))"
    ).select("row.*")


def _distribute_copies(duplicates: DataFrame) -> DataFrame:
    """Split each key's ``copies`` evenly across its duplicate rows, without sending a skewed key to a single task."""
    # Stage the nondeterministic row IDs so the order is fixed before downstream steps use it.
    indexed_rows = stage(duplicates.withColumn("place", monotonically_increasing_id()))
    ranked_rows = with_preceding_aggregates(
        indexed_rows, ["doc"], ["place"], twin=("sum", "1")
    )
    return ranked_rows.selectExpr(
        "row", "copies div twins + int(twin < copies % twins) AS copies"
    )


def _build_plan(docs: DataFrame, config: MixingConfig) -> DataFrame:
    size_expr = f"bigint(coalesce(regexp_count(string(text), {literal(_WORD_PATTERN)}), 0)) AS size"
    doc_sizes = stage(
        docs.selectExpr(_DOC_KEY_EXPR, DOC_ID, "string(source) AS source", size_expr)
    )
    # Decimal sums are exact, so rounding error cannot give a document an extra copy.
    sources = _compute_source_targets(
        stage(summarize(doc_sizes, ["source"], "sum(size) AS source_size")), config
    ).selectExpr(
        "*",
        "CAST(coalesce(try_divide(target, source_size), 0) AS DECIMAL(18, 12)) AS expected",
        f"CAST(pmod(xxhash64(source, {config.seed}), 1000000000) / 1e9 AS DECIMAL(18, 12)) AS offset",
    )
    docs_with_targets = join_null_safe(doc_sizes, stage(sources), ["source"])
    running_totals = with_preceding_aggregates(
        docs_with_targets, ["source"], ["size", "doc"], before=("sum", "expected")
    )
    return running_totals.selectExpr(
        "*",
        "bigint(floor(offset + before + expected) - floor(offset + before)) AS copies",
    )


def _compute_source_targets(sources: DataFrame, config: MixingConfig) -> DataFrame:
    """Compute word targets by water-filling: each source gets the same words per unit of weight, up to its cap.

    Sources are sorted by cap-to-weight ratio. Each position gives a candidate level at which earlier sources are
    capped and the rest share the remaining budget. The true level is one of the candidates and none exceeds it, so
    it is their maximum.
    """
    cap_expr = f"source_size * {config.max_epochs} AS most"
    weighted_sources = stage(
        _with_weights(sources, config.weights).selectExpr("*", cap_expr)
    )
    total_words, total_weight = summarize(
        weighted_sources,
        [],
        "coalesce(sum(source_size), 0)",
        "coalesce(sum(weight), 0D)",
    ).first()
    active_sources = weighted_sources.where("weight > 0").selectExpr(
        "*", "most / weight AS full_at"
    )
    running_totals = with_preceding_aggregates(
        active_sources,
        [],
        ["full_at", "source"],
        given=("sum", "most"),
        served=("sum", "weight"),
    )
    level_expr = f"try_divide({literal(float(total_words * config.volume))} - given, {literal(total_weight)} - served)"
    (level,) = summarize(running_totals, [], f"coalesce(max({level_expr}), 0D)").first()
    return weighted_sources.selectExpr(
        "source",
        "source_size",
        f"least(double(most), weight * {literal(level)}) AS target",
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("A mix needs weights, and none may be negative.")
    if isinstance(weights, Mapping):
        when_clauses = (
            f"WHEN source <=> {literal(name)} THEN {literal(float(weight))}"
            for name, weight in weights.items()
        )
        return sources.selectExpr(
            "*", f"CASE {' '.join(when_clauses)} ELSE 0D END AS weight"
        )
    ranked_sources = with_preceding_aggregates(
        sources, [], [asc_nulls_last("source")], rank=("sum", "1")
    )
    return ranked_sources.selectExpr(
        "*",
        f"array({sql_literal_list(map(float, weights))})[int(rank % {len(weights)})] AS weight",
    )
