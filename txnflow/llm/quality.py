"""Quality filtering based on tokenizer fertility.

A vocabulary trained on ordinary text yields a similar token rate on all ordinary text in a given
language. Each `fertility` metric therefore gets a band (an accepted range) per language and script,
fitted to the quartiles of the corpus. Documents outside any band are rejected as outliers.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from txnflow.functions.expressions import aliased_columns, true_condition_names
from txnflow.llm.corpus import anti_join_keys
from txnflow.llm.fertility import (
    Vocabulary,
    compute_text_metrics,
    load_public_vocabularies,
)
from txnflow.scaling.joins import lookup
from txnflow.sources.scratch import materialize


@dataclass(frozen=True)
class BandConfig:
    """Settings for fitting the band of one metric.

    On the enabled `sides` (lower, upper), the band extends at least `margin` beyond the quartiles,
    clamped to `limits`. Short texts vary more, so each gets a tolerance of `noise / sqrt(n_words)`.
    """

    limits: tuple[float, float]
    sides: tuple[bool, bool]
    margin: float
    noise: float


DEFAULT_BANDS = {
    "chars_per_token": BandConfig(
        limits=(0.25, 12.0), sides=(True, True), margin=0.15, noise=3.0
    ),
    "byte_share": BandConfig(
        limits=(0.0, 1.0), sides=(False, True), margin=0.05, noise=0.5
    ),
    "entropy": BandConfig(
        limits=(0.4, 1.0), sides=(True, False), margin=0.02, noise=0.4
    ),
}


@dataclass(frozen=True)
class QualityConfig:
    """Settings for the base rules (length and repetition) and the metric bands.

    A band extends `fence` interquartile ranges beyond the quartiles. A language needs `min_group`
    distinct texts in one script to get its own bands. Otherwise it falls back to the bands of its
    script, or to the fixed limits if the script also has too few texts.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    fence: float = 3.0
    min_group: int = 30
    bands: Mapping[str, BandConfig] = field(default_factory=DEFAULT_BANDS.copy)

    @property
    def base_failed(self) -> str:
        too_repetitive = f"100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        return f"(n_words < {self.min_words} OR {too_repetitive})"

    def bands_by_column(self, metrics: DataFrame) -> dict[str, BandConfig]:
        return {
            column: band
            for column in metrics.columns
            for metric_name, band in self.bands.items()
            if column.endswith(f"_{metric_name}")
        }


DEFAULT_CONFIG = QualityConfig()


def assess_quality(
    docs: DataFrame,
    vocabularies: Mapping[str, Vocabulary] | None = None,
    config: QualityConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the metrics from `compute_text_metrics` and quality flags for each row of `docs`.

    `base_failed` is true if the text is too short or too repetitive, and always for null or empty
    text. `out_of_band` lists the metrics outside their bands, and `kept` is true if both checks
    pass. Rows with a null `lang` use the bands of their script. Duplicate rows get the same result,
    and empty input gives empty output. The texts are scanned once and never shuffled.
    """
    metrics = materialize(
        compute_text_metrics(docs, vocabularies or load_public_vocabularies())
    )
    return apply_bands(metrics, fit_bands(metrics, config), config)


def filter_by_quality(
    docs: DataFrame,
    vocabularies: Mapping[str, Vocabulary] | None = None,
    config: QualityConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the rows that pass `assess_quality`, preserving all columns regardless of name."""
    rejected_keys = materialize(
        assess_quality(docs, vocabularies, config)
        .filter("NOT kept")
        .selectExpr("struct(doc_id, text_hash) AS key")
    )
    return anti_join_keys(docs, rejected_keys)


def fit_bands(metrics: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fit `bands` per `script` and `lang`; rows with a null `lang` cover the whole script.

    Quartiles are exact to three decimals and computed over all texts that pass the base rules.
    Texts are deduplicated first, so a frequently repeated text cannot skew the bands.

    Texts without letters are excluded from fitting. Their script, "None", gets bands fitted on all
    texts with letters, both per language and corpus-wide. Unlisted scripts, "Other", also get the
    language-wide bands, but not the corpus-wide ones, which would reject valid text in those scripts.
    """
    band_configs = config.bands_by_column(metrics)
    quartile_exprs = {
        column: f"percentile(round({column}, 3), array(0.25, 0.75))"
        for column in band_configs
    }

    def build_bounds_expr(column: str, band: BandConfig) -> str:
        fence_width = (
            f"greatest({config.fence} * ({column}[1] - {column}[0]), {band.margin})"
        )
        low, high = (f"double({limit})" for limit in band.limits)
        if band.sides[0]:
            low = f"greatest({column}[0] - {fence_width}, {low})"
        if band.sides[1]:
            high = f"least({column}[1] + {fence_width}, {high})"
        return f"struct({low} AS low, {high} AS high) AS {column}"

    group_keys_expr = """inline(array_distinct(array(
        struct(script, lang),
        struct(script, string(NULL) AS lang),
        struct('None' AS script, lang),
        struct('None' AS script, string(NULL) AS lang),
        struct(IF(lang IS NULL, script, 'Other') AS script, lang)
    )))"""
    return materialize(
        metrics.filter(f"NOT {config.base_failed} AND script <> 'None'")
        .selectExpr("text_hash", group_keys_expr, *band_configs)
        .distinct()
        .groupBy("script", "lang")
        .agg(*aliased_columns(texts="count(*)", **quartile_exprs))
        .filter(f"texts >= {config.min_group}")
        .selectExpr(
            "script",
            "lang",
            f"struct({', '.join(map(build_bounds_expr, band_configs, band_configs.values()))}) AS bands",
        )
    )


def apply_bands(
    metrics: DataFrame, bands: DataFrame, config: QualityConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Check text metrics against bands from `fit_bands`, which may be fitted on a trusted corpus."""
    script_bands = bands.filter("lang IS NULL").selectExpr(
        "script", "bands AS script_bands"
    )
    joined = lookup(metrics, bands, ["script", "lang"], spread_by="doc_id", how="left")
    joined = lookup(joined, script_bands, ["script"], spread_by="doc_id", how="left")

    def build_outlier_condition(column: str, band: BandConfig) -> str:
        low, high = (
            f"coalesce(bands.{column}.{bound}, script_bands.{column}.{bound}, {limit})"
            for bound, limit in zip(("low", "high"), band.limits)
        )
        tolerance = f"{band.noise} / sqrt(greatest(n_words, 1))"
        return f"n_words > 0 AND {column} NOT BETWEEN {low} - {tolerance} AND {high} + {tolerance}"

    outlier_conditions = {
        c: build_outlier_condition(c, band)
        for c, band in config.bands_by_column(metrics).items()
    }
    return joined.select(
        *metrics.columns,
        *aliased_columns(
            base_failed=config.base_failed,
            out_of_band=true_condition_names(outlier_conditions),
        ),
    ).selectExpr("*", "NOT base_failed AND out_of_band = '' AS kept")
