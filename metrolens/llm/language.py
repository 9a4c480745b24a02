"""Language identification by Bayesian fusion of the text, the declared language and the source address.

    posterior(language) ~ P(text | language) * P(declared | language) * P(language | host)

The text likelihood comes from a naive Bayes model of byte trigrams. The other two factors are estimated from the
whole table by aggregating the text-only predictions: how often each declared language is correct, and which
languages each host uses. Priors are smoothed hierarchically: host towards domain, domain towards top-level domain
(TLD), and TLD towards the corpus distribution and the language of the TLD's country. As a result, the likelihood
dominates for long texts, while short or ambiguous texts rely on the prior from related documents.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.llm.support.arrays import (
    as_lists,
    lengths_to_offsets,
    row_sums,
    iter_weighted_batches,
    unpack_binary,
)
from metrolens.llm.support.frames import (
    column,
    let,
    deterministic_rand,
    settle,
    unique_column_name,
    with_kernel_columns,
)
from metrolens.operators.rows import top_n_per_group
from metrolens.operators.skew import prepare_skew_lookup
from metrolens.runtime import broadcast_if_small

UNDETERMINED = "und"

# Country-code TLDs, keyed by the country's main language.
COUNTRY_TLDS = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_TRIGRAM_BITS = 16
_UNSEEN_PROBABILITY_MASS = 1e-3
_DECLARED_LANGUAGE_RELIABILITY = 0.8
_GAP, _SYMBOL = b" #"
_SEPARATOR_BYTES = f"{string.whitespace}.,;:!?'\"()-".encode()
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        b if b > 127 or chr(b).isalpha() else _GAP if b in _SEPARATOR_BYTES else _SYMBOL
        for b in range(256)
    ],
    "u1",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_DOMAIN_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*)$"
_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})\b""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})\b""",
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios against random bytes, for each language and hashed trigram."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def evidence(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return each text's log-likelihood ratio per language, divided by 3 since every byte is in three trigrams."""
        trigrams, _, counts = _hash_trigrams(texts)
        log_ratios = np.array(
            [
                row_sums(weights.take(trigrams), counts, np.float64) / 3
                for weights in self.weights
            ]
        )
        return {
            "evidence": as_lists(
                log_ratios.T.ravel(), np.full(len(texts), len(self.languages))
            )
        }


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    rows_per_language: int = 1000,
    max_languages: int = 1000,
) -> LanguageModel:
    """Fit the trigram model on at most ``rows_per_language`` untruncated texts per label.

    Sampling is deterministic by id. Rows without a label or text are skipped; if none remain, the model is empty.
    Each language takes 256 kB in every task, so more than ``max_languages`` labels raise a ``ValueError`` rather
    than being silently dropped.
    """
    label = column(label_col).cast("string").alias("label")
    text = column(text_col).cast("string").alias("text")
    examples = labelled_docs.select(
        label, text, deterministic_rand(column(id_col)).alias("draw")
    )
    label_counts = (
        examples.filter(~F.col("label").isin("", UNDETERMINED)).groupBy("label").count()
    )
    label_counts = dict(sorted(label_counts.take(max_languages + 1)))
    if len(label_counts) > max_languages:
        raise ValueError(
            f"{label_col} has over {max_languages} labels; clean them, or raise max_languages."
        )
    trigram_counts = np.zeros((len(label_counts), 1 << _TRIGRAM_BITS))
    if label_counts:
        encoded = examples.withColumn(
            "language", _encode_label(F.col("label"), list(label_counts)) - 1
        )
        sample_fraction = F.get(
            F.lit([2 * rows_per_language / n_rows for n_rows in label_counts.values()]),
            "language",
        )
        candidates = encoded.filter(
            (F.col("draw") < sample_fraction) & (F.col("text") != "")
        )
        sample = top_n_per_group(
            candidates, ["language"], ["draw", "text"], rows_per_language
        ).select("language", "text")
        sparse_counts = (
            sample.mapInArrow(_count_trigrams, "cell long, count long")
            .groupBy("cell")
            .sum("count")
            .toArrow()
        )
        trigram_counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    observed_mask = trigram_counts.any(axis=1)
    trigram_probs = trigram_counts[observed_mask] / trigram_counts[observed_mask].sum(
        axis=1, keepdims=True
    )
    weights = np.log(
        (1 - _UNSEEN_PROBABILITY_MASS) * trigram_probs * (1 << _TRIGRAM_BITS)
        + _UNSEEN_PROBABILITY_MASS
    ).astype(np.float32)
    return LanguageModel(
        tuple(
            name
            for name, is_observed in zip(label_counts, observed_mask, strict=True)
            if is_observed
        ),
        weights,
    )


def extract_declared_language(html: Column | str) -> Column:
    """Extract the language declared in a page's ``html`` or ``meta`` element, without its region; null if absent."""
    return F.lower(
        F.coalesce(
            *[
                F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
                for pattern in _DECLARED_LANGUAGE_PATTERNS
            ]
        )
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    address_col: str | None = None,
    declared_col: str | None = None,
    wanted: Collection[str] | None = None,
    min_probability: float = 0.5,
    smoothing: float = 5.0,
) -> DataFrame:
    """Predict each row's language, returning its id, ``language``, ``confidence``, ``text_language`` and ``accepted``.

    ``address_col`` may hold a URL, a host or any source identifier. ``smoothing`` is the weight of each prior, as a
    pseudo-count. A row is accepted if its text is recognised as a known language and the total posterior probability
    of the ``wanted`` languages (by default, all) is at least ``min_probability``.

    A null or empty text, or one that fits random bytes better than any language, has ``text_language`` "und" and is
    never accepted; its ``language`` is inferred from the remaining evidence. Rows without an address are grouped
    under one empty host, and a null declared language is ignored. Ties are broken alphabetically. Texts are never
    truncated, rows with null or duplicate ids each get their own prediction, other columns are ignored, and empty
    input produces empty output. With an empty model, every row is undetermined.
    """
    if not model.languages:
        defaults = {
            "language": UNDETERMINED,
            "confidence": 0.0,
            "text_language": UNDETERMINED,
            "accepted": False,
        }
        return docs.select(
            column(id_col),
            *[F.lit(value).alias(name) for name, value in defaults.items()],
        )
    observations = settle(
        _build_observations(docs, model, id_col, text_col, address_col, declared_col)
    )
    labels = F.lit(list(model.languages))
    n_languages = len(model.languages)
    corpus_prior, confusion_matrix = _compute_corpus_statistics(
        observations, n_languages, smoothing
    )
    priors = _with_priors(
        observations,
        ["suffix", "domain", "host"],
        _suffix_prior(corpus_prior, model.languages),
        n_languages,
        smoothing,
    )

    declared_likelihood = F.slice(
        F.lit(confusion_matrix.ravel()),
        F.col("declared") * n_languages + 1,
        n_languages,
    )
    context_log_probs = F.zip_with(
        "prior",
        declared_likelihood,
        lambda prior, likelihood: F.log(prior * likelihood),
    )
    posteriors = priors.withColumn(
        "posterior",
        _softmax(
            F.zip_with(context_log_probs, "evidence", lambda left, right: left + right)
        ),
    )
    wanted_mask = F.lit([wanted is None or name in wanted for name in model.languages])
    unwanted_prob = _array_sum(
        F.zip_with(
            "posterior",
            wanted_mask,
            lambda prob, is_wanted: F.when(is_wanted, 0.0).otherwise(prob),
        )
    )
    return posteriors.select(
        F.col("id").alias(id_col),
        _argmax_label(labels, "posterior").alias("language"),
        F.array_max("posterior").alias("confidence"),
        F.when(F.col("readable"), _argmax_label(labels, "evidence"))
        .otherwise(UNDETERMINED)
        .alias("text_language"),
        (F.col("readable") & (1 - unwanted_prob >= min_probability)).alias("accepted"),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    address_col: str | None = None,
    declared_col: str | None = None,
    wanted: Collection[str] | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Keep the rows that ``identify_languages`` accepts, preserving all columns.

    Each row is evaluated on its own evidence, even if its id is null or duplicated. The filter is an anti-join on the
    rejected keys, so the texts are not shuffled as long as those keys are few enough to broadcast.
    """
    key_col = unique_column_name(docs, "key")
    context_cols = [
        column(name) for name in (id_col, address_col, declared_col) if name
    ]
    keyed = docs.withColumn(
        key_col, F.struct(F.xxhash64(column(text_col)), F.xxhash64(*context_cols))
    )
    column_kwargs = {
        "id_col": key_col,
        "text_col": text_col,
        "address_col": address_col,
        "declared_col": declared_col,
    }
    predictions = identify_languages(
        keyed, model, **column_kwargs, wanted=wanted, min_probability=min_probability
    )
    rejected_keys = broadcast_if_small(
        predictions.filter("NOT accepted").select(key_col).distinct()
    )
    return keyed.join(rejected_keys, key_col, "left_anti").select(
        *map(column, docs.columns)
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the trigram centred on each byte.

    Returns the hashes, a mask of the trigrams made up only of letters and separators, and the trigram count per text.
    """
    data, sizes = unpack_binary(pc.utf8_lower(texts))
    current_bytes = _BYTE_NORMALIZATION_TABLE.take(data)
    offsets = lengths_to_offsets(sizes[sizes > 0])
    prev_bytes = np.roll(current_bytes, 1)
    next_bytes = np.roll(current_bytes, -1)
    prev_bytes[offsets[:-1]] = next_bytes[offsets[1:] - 1] = _GAP
    packed = (
        (prev_bytes.astype(np.uint32) << 16)
        | (current_bytes.astype(np.uint32) << 8)
        | next_bytes
    )
    hashes = (packed * np.uint32(0x9E3779B1)) >> (32 - _TRIGRAM_BITS)
    return (
        hashes.astype(np.intp),
        (prev_bytes != _SYMBOL) & (current_bytes != _SYMBOL) & (next_bytes != _SYMBOL),
        sizes,
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count trigrams per language, skipping those with digits or symbols so they penalise all languages equally."""
    for batch in batches:
        for row_slice in iter_weighted_batches(
            pc.binary_length(batch["text"]).to_numpy(), 1 << 21
        ):
            trigrams, is_wordlike, counts = _hash_trigrams(batch["text"][row_slice])
            languages = np.repeat(
                batch["language"][row_slice].to_numpy().astype(np.int64), counts
            )
            sparse_counts = np.unique(
                (languages << _TRIGRAM_BITS | trigrams)[is_wordlike], return_counts=True
            )
            yield pa.record_batch(list(sparse_counts), ["cell", "count"])


def _build_observations(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str,
    text_col: str,
    address_col: str | None,
    declared_col: str | None,
) -> DataFrame:
    """Score each row's text, parse its address and declared language, and drop the text column.

    ``declared`` is encoded as 0 if missing, 1 for a language unknown to the model, and 2 onwards for known languages.
    """
    address, language_tag = (
        (
            F.lower(F.coalesce(column(name).cast("string"), F.lit("")))
            if name
            else F.lit("")
        )
        for name in (address_col, declared_col)
    )
    primary_subtag = F.regexp_extract(language_tag, r"^\s*([a-z]+)", 1)
    declared = F.when(primary_subtag == "", 0).otherwise(
        _encode_label(primary_subtag, [name.lower() for name in model.languages]) + 1
    )
    host = F.rtrim(F.regexp_extract(address, _HOST_PATTERN, 1), F.lit("."))
    inputs = docs.select(column(id_col), column(text_col), host, declared).toDF(
        "id", "text", "host", "declared"
    )
    scored = with_kernel_columns(
        inputs,
        F.col("text").cast("string"),
        lambda: model.evidence,
        "evidence array<double>",
    )
    is_readable = F.array_max("evidence") > 0
    zeros = F.array_repeat(F.lit(0.0), len(model.languages))
    domain = F.nullif(
        F.regexp_extract("host", rf"(?:^|\.)([^.]+\.{_DOMAIN_SUFFIX_PATTERN})", 1),
        F.lit(""),
    )
    return scored.drop("text").withColumns(
        {
            "readable": is_readable,
            "vote": F.when(is_readable, _softmax(F.col("evidence"))).otherwise(zeros),
            "evidence": F.when(is_readable, F.col("evidence")).otherwise(zeros),
            "domain": F.coalesce(domain, "host"),
            "suffix": F.coalesce(F.substring_index(domain, ".", -1), F.lit("")),
        }
    )


def _compute_corpus_statistics(
    observations: DataFrame, n_languages: int, smoothing: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the corpus language distribution, and P(declared | language) for each value of ``declared``."""
    votes = np.zeros((n_languages + 2, n_languages))
    for declared, vote_sums in (
        observations.groupBy("declared").agg(_sum_votes(n_languages)).collect()
    ):
        votes[declared] = vote_sums
    correct_mask = np.eye(n_languages + 1, n_languages, -1, dtype=bool)
    smoothed_counts = votes[1:] + smoothing * np.where(
        correct_mask,
        _DECLARED_LANGUAGE_RELIABILITY,
        (1 - _DECLARED_LANGUAGE_RELIABILITY) / n_languages,
    )
    corpus_counts = votes.sum(axis=0) + 1
    return corpus_counts / corpus_counts.sum(), np.vstack(
        [np.ones(n_languages), smoothed_counts / smoothed_counts.sum(axis=0)]
    )


def _suffix_prior(corpus_prior: np.ndarray, languages: Sequence[str]) -> Column:
    """Return the corpus prior, with half of its mass moved to the country's language for country-code TLDs."""
    prior = F.lit(corpus_prior)
    for language, one_hot in zip(languages, np.eye(len(languages)), strict=True):
        if suffixes := COUNTRY_TLDS.get(language):
            prior = F.when(
                F.col("suffix").isin(suffixes.split()),
                F.lit((corpus_prior + one_hot) / 2),
            ).otherwise(prior)
    return prior


def _with_priors(
    members: DataFrame,
    levels: list[str],
    base_prior: Column,
    n_languages: int,
    smoothing: float,
) -> DataFrame:
    """Add a leave-one-out ``prior`` from the votes of the other group members, smoothed towards the group's prior.

    Each group contributes a single vote to its parent level, so a very large host cannot dominate its TLD. A member's
    own text never leaks into its prior.
    """
    if not levels:
        return members.withColumn("prior", base_prior)
    groups = members.groupBy(*levels).agg(_sum_votes(n_languages).alias("votes"))
    groups = _with_priors(
        groups.withColumn("vote", _normalize_weights(F.col("votes"))),
        levels[:-1],
        base_prior,
        n_languages,
        smoothing,
    )
    joined = members.join(
        prepare_skew_lookup(
            groups.selectExpr(levels[-1], "votes AS pool", "prior"), levels[-1]
        ),
        levels[-1],
    )
    other_votes = F.zip_with(
        "pool", "vote", lambda total, vote: F.greatest(total - vote, F.lit(0.0))
    )
    smoothed = F.zip_with(
        other_votes, "prior", lambda votes, prior: votes + smoothing * prior
    )
    return joined.withColumn("prior", _normalize_weights(smoothed)).drop("pool")


def _encode_label(label: Column, labels: list[str]) -> Column:
    return F.array_position(F.lit(labels), label).cast("int")


def _sum_votes(n_languages: int) -> Column:
    """Sum the ``vote`` arrays element-wise, using decimals so the result does not depend on row order."""
    return F.array(
        *[
            F.sum(F.col("vote")[i].cast("decimal(8, 7)")).cast("double")
            for i in range(n_languages)
        ]
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalize_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return let(
            F.greatest(_array_sum(values), F.lit(1e-300)),
            lambda total: F.transform(values, lambda x: x / total),
        )

    return let(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_logit: F.transform(values, lambda x: F.exp(x - max_logit)),
        )

    return _normalize_weights(let(logits, exponentiate))


def _argmax_label(labels: Column, scores_col: str) -> Column:
    return F.element_at(
        labels, F.array_position(scores_col, F.array_max(scores_col)).cast("int")
    )
