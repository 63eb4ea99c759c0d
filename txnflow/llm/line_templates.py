"""Remove boilerplate lines by mining recurring line templates.

As in the Drain log parser (He, Zhu, Zheng and Lyu, 2017), obviously variable tokens are masked,
and a fixed-depth tree routes each line to a leaf by its token count and leading tokens. Within a
leaf, a line is clustered with a more frequent line whose tokens match in enough positions, and the
positions that differ become the template's variable fields.

Leaves are skewed (one may hold a third of all lines), so no task processes a whole leaf. Instead,
each line is split into token segments that serve as blocking keys. It is compared with lines that
share a key, most frequent first, until no remaining candidate could be a better match. Only
built-in Spark expressions are used.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from txnflow.functions.expressions import aliased_columns, text
from txnflow.llm.corpus import (
    DOCUMENT_KEY,
    SHUFFLE_CLEANUP_CONF,
    unwrap_rows,
    wrap_rows,
)
from txnflow.scaling.joins import join_many_to_many, lookup
from txnflow.scaling.running import row_number, with_running_aggregates
from txnflow.session import default_settings
from txnflow.sources.scratch import ScratchDir, materialize

WILDCARD = "<*>"
# Matches email addresses, URLs and tokens that contain a digit.
VARIABLE_TOKEN_PATTERN = r"(?<![^ ])[^ 0-9@]*?(?:[0-9@]|://)[^ ]*+"
# Each pass multiplies the search depth within a block by this factor. Does not affect results.
PASS_GROWTH_FACTOR = 8

_IRREGULAR_WHITESPACE_PATTERN = r"[\t\x0B\f\r ]{2,}|[\t\x0B\f\r]"
_RANK_KEY = "struct(n_lines, variant_id)"


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for template mining.

    A template is recurring if it appears in at least `min_documents` documents. The parse tree
    branches on the first `leading_tokens` tokens, and two lines match if the fraction of equal
    tokens is at least `min_similarity`. With `keep_first`, the document with the smallest id keeps
    its lines of a recurring template, so heavily duplicated text is not removed entirely.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    min_similarity: float = 0.7
    keep_first: bool = True

    def __post_init__(self) -> None:
        if self.min_documents < 2 or self.leading_tokens < 0:
            raise ValueError(
                "min_documents must be 2 or more, and leading_tokens not negative"
            )


DEFAULT_CONFIG = TemplateConfig()


def drop_recurring_lines(
    docs: DataFrame, config: TemplateConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return every row of `docs`, with lines that match a recurring template removed from `text`.

    `dropped_lines` lists the zero-based numbers of the removed lines and overwrites any column of
    that name; all other columns are preserved. Lines are split on line feeds and tokens on ASCII
    whitespace. Blank lines are always kept, and kept lines are not modified. A line made up only
    of variable tokens, such as a row of numbers, is not masked. Repeats within one document do not
    make a template recurring.

    Null text stays null, and text can become empty. Rows with the same id and text count as one
    document and get the same result. Null ids sort first.
    """
    spark = docs.sparkSession
    with ScratchDir(spark) as scratch, default_settings(spark, SHUFFLE_CLEANUP_CONF):
        parsed = _ParsedCorpus(docs, config, scratch)
        occurrences = lookup(
            parsed.uses, parsed.recurring, ["template_id"], spread_by="key"
        )
        dropped_lines = materialize(
            occurrences.filter("key <> first_document" if config.keep_first else "true")
            .groupBy("key")
            .agg(
                *aliased_columns(
                    dropped="sort_array(flatten(collect_list(line_numbers)))"
                )
            )
        )
    remaining_text_expr = r"""transform(array(split(row.text, '\n')), lines -> array_join(
        transform(array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i]), '\n'
    ))[0]"""
    cleaned = (
        wrap_rows(docs)
        .join(dropped_lines, "key", "left")
        .selectExpr(
            "row",
            f"IF(dropped IS NULL, row.text, {remaining_text_expr}) AS rest",
            "coalesce(dropped, array()) AS dropped",
        )
    )
    return unwrap_rows(cleaned, text="rest", dropped_lines="dropped")


def find_recurring_templates(
    docs: DataFrame, config: TemplateConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the templates that `drop_recurring_lines` removes, with columns `template` (variable
    fields shown as `<*>`), `n_documents` and `first_doc_id`."""
    with ScratchDir(docs.sparkSession) as scratch:
        parsed = _ParsedCorpus(docs, config, scratch)
        members = lookup(
            parsed.members, parsed.recurring, ["template_id"], spread_by="variant_id"
        )
        token_expr = f"IF(min(token) = max(token), min(token), '{WILDCARD}')"
        template_expr = (
            "array_join(sort_array(collect_list(struct(place, shown))).shown, ' ')"
        )
        return materialize(
            members.join(parsed.variants, "variant_id")
            .selectExpr(
                "template_id", "posexplode(split(masked, ' ')) AS (place, token)"
            )
            .groupBy("template_id", "place")
            .agg(*aliased_columns(shown=token_expr))
            .groupBy("template_id")
            .agg(*aliased_columns(template=template_expr))
            .join(parsed.recurring, "template_id")
            .selectExpr(
                "template", "n_documents", "first_document.doc_id AS first_doc_id"
            )
        )


class _ParsedCorpus:
    """Materialized intermediate results of template mining.

    `variants` holds the distinct masked lines, and `members` maps each variant to its template.
    `uses` holds the line numbers per template and document, and `recurring` the frequent templates.
    """

    def __init__(
        self, docs: DataFrame, config: TemplateConfig, scratch: ScratchDir
    ) -> None:
        lines = scratch.store(_get_candidate_lines(docs, config, scratch))
        self.variants = scratch.store(
            lines.groupBy("variant_id", "leaf", "masked").agg(
                *aliased_columns(n_lines="count(*)")
            )
        )
        self.members = scratch.store(_assign_templates(self.variants, config, scratch))
        self.uses = scratch.store(
            lookup(
                lines.drop("leaf", "masked"),
                self.members,
                ["variant_id"],
                "key, line_number",
            )
            .groupBy("template_id", "key")
            .agg(*aliased_columns(line_numbers="collect_set(line_number)"))
        )
        self.recurring = scratch.store(
            self.uses.groupBy("template_id")
            .agg(*aliased_columns(n_documents="count(*)", first_document="min(key)"))
            .filter(f"n_documents >= {config.min_documents}")
        )


def _mask_variables(line_expr: str) -> str:
    masked_expr = (
        f"regexp_replace({line_expr}, {text(VARIABLE_TOKEN_PATTERN)}, '{WILDCARD}')"
    )
    return f"IF({line_expr} RLIKE '[0-9@:]', {masked_expr}, {line_expr})"


def _get_candidate_lines(
    docs: DataFrame, config: TemplateConfig, scratch: ScratchDir
) -> DataFrame:
    """Return the masked lines of the leaves large enough to contain a recurring template."""
    space_count_expr = "octet_length(line) - octet_length(replace(line, ' '))"
    prefix_expr = _mask_variables(
        f"substring_index(line, ' ', {config.leading_tokens})"
    )
    lines = (
        docs.selectExpr(f"{DOCUMENT_KEY} AS key", "text")
        .selectExpr("key", r"posexplode_outer(split(text, '\n')) AS (line_number, raw)")
        .selectExpr(
            "*",
            f"trim(regexp_replace(raw, {text(_IRREGULAR_WHITESPACE_PATTERN)}, ' ')) AS line",
        )
        .filter(f"raw RLIKE {text(r'\S')}")
        .selectExpr(
            "key",
            "line_number",
            "line",
            f"xxhash64({space_count_expr}, {prefix_expr}) AS leaf",
        )
    )
    frequent_leaves = scratch.store(
        lines.groupBy("leaf")
        .count()
        .filter(f"count >= {config.min_documents}")
        .select("leaf")
    )
    # Joining to a materialized table lets AQE split a skewed leaf without rescanning the texts.
    return (
        lines.join(frequent_leaves, "leaf", "left_semi")
        .selectExpr("*", f"{_mask_variables('line')} AS values_masked")
        .selectExpr(
            "*",
            f"IF(values_masked RLIKE {text(r'\p{L}')}, values_masked, line) AS masked",
        )
        .selectExpr(
            "key", "line_number", "leaf", "masked", "xxhash64(masked) AS variant_id"
        )
    )


def _assign_templates(
    variants: DataFrame, config: TemplateConfig, scratch: ScratchDir
) -> DataFrame:
    """Map each `variant_id` to a `template_id`: the most frequent matching variant in its leaf.

    A variant keeps searching a block only while an unchecked candidate outranks its `best` match.
    All instances of a template therefore stop at the top-ranked one, avoiding pairwise comparison.
    """
    block_members = _rank_block_members(variants, config, scratch)
    probes = block_members.filter("place > 1").selectExpr(
        "stretch", "variant_id", "rank AS best"
    )
    all_matches = variants.selectExpr("variant_id", f"{_RANK_KEY} AS matched")
    checked_depth, depth = 0, 1
    while True:
        candidates = block_members.filter(
            f"place > {checked_depth} AND place <= {depth}"
        ).select("stretch", "rank")
        matches = _find_best_matches(probes, candidates, variants, config, scratch)
        all_matches = all_matches.union(matches)
        next_candidates = block_members.filter(f"place = {depth + 1}").select(
            "stretch", "rank"
        )
        unresolved, unresolved_count = scratch.store_and_count(
            lookup(probes, next_candidates, ["stretch"], spread_by="variant_id")
            .join(matches, "variant_id", "left")
            .filter("rank > greatest(best, matched)")
            .selectExpr("stretch", "variant_id", "greatest(best, matched) AS best")
        )
        if checked_depth:
            scratch.release(probes)
        if not unresolved_count:
            return all_matches.groupBy("variant_id").agg(
                *aliased_columns(template_id="max(matched).variant_id")
            )
        probes = unresolved
        checked_depth = depth
        depth = depth * PASS_GROWTH_FACTOR


def _explode_blocking_keys(variants: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return one row per variant and blocking key (`stretch`, the hash of a token segment).

    A line that allows k mismatched tokens is split into k + 1 segments, so by the pigeonhole
    principle any two matching lines share one. The leading tokens are added to the first segment.
    """
    prefix_length = f"least({config.leading_tokens}, size(tokens))"
    max_mismatches = (
        f"greatest(size(tokens) - int(ceil({config.min_similarity} * size(tokens))), 0)"
    )
    start, end = (
        f"IF({i} = 0, 0, {prefix_length} + int({i} * (size(tokens) - {prefix_length}) DIV (differing + 1)))"
        for i in ("bigint(i)", "bigint(i + 1)")
    )
    blocking_key = f"xxhash64(leaf, i, slice(tokens, 1 + {start}, {end} - {start}))"
    return (
        variants.selectExpr("*", "split(masked, ' ') AS tokens")
        .selectExpr("*", f"{max_mismatches} AS differing")
        .selectExpr(
            "variant_id",
            "n_lines",
            f"explode(transform(sequence(0, differing), i -> {blocking_key})) AS stretch",
        )
    )


def _rank_block_members(
    variants: DataFrame, config: TemplateConfig, scratch: ScratchDir
) -> DataFrame:
    """Number the variants of each shared blocking key (`stretch`) as `place`, by descending `rank`."""
    blocking_keys = scratch.store(_explode_blocking_keys(variants, config))
    shared_keys = scratch.store(
        blocking_keys.groupBy("stretch").count().filter("count > 1").drop("count")
    )
    members = scratch.store(
        lookup(blocking_keys, shared_keys, ["stretch"], "variant_id", how="left_semi")
    )
    numbered = with_running_aggregates(
        members, ["stretch"], ["-n_lines", "~variant_id"], place=row_number()
    )
    ranked = scratch.store(
        numbered.selectExpr("stretch", "variant_id", f"{_RANK_KEY} AS rank", "place")
    )
    scratch.release(blocking_keys, shared_keys, members)
    return ranked


def _find_best_matches(
    probes: DataFrame,
    candidates: DataFrame,
    variants: DataFrame,
    config: TemplateConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Return each probe's top-ranked matching candidate as `matched`, if it outranks `best`."""
    pairs = scratch.store(
        join_many_to_many(
            probes, candidates, ["stretch"], spread_by=("variant_id", "rank")
        )
        .filter("rank > best")
        .selectExpr("variant_id", "rank.variant_id AS leader_id")
        .distinct()
        .join(variants.select("variant_id", "masked"), "variant_id")
    )
    candidate_lines = variants.selectExpr(
        "variant_id AS leader_id", "masked AS leader", f"{_RANK_KEY} AS rank"
    )
    token_matches_expr = (
        "zip_with(split(masked, ' '), split(leader, ' '), (a, b) -> a = b)"
    )
    matches = scratch.store(
        lookup(pairs, candidate_lines, ["leader_id"], spread_by="variant_id")
        .filter(
            f"""exists(array({token_matches_expr}),
                same -> size(array_remove(same, false)) >= {config.min_similarity} * size(same))"""
        )
        .groupBy("variant_id")
        .agg(*aliased_columns(matched="max(rank)"))
    )
    scratch.release(pairs)
    return matches
