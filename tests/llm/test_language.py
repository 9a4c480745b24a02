"""Test language identification accuracy on held-out documents and the contribution of each signal."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from metrolens.llm.language import (
    extract_declared_language,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.comparing import assert_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, create_df

# Two synthetic languages. The word "oso" occurs in both, so it is ambiguous.
GERMAN = "zug zug kuh oso"
FRENCH = "lie lie via oso"
EITHER = "oso"
PAGE_SCHEMA = f"{DOCUMENT_SCHEMA}, url string, declared string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, GERMAN, "de"),
        (2, FRENCH, "fr"),
        (3, None, "es"),
        (4, "unlabelled", None),
    ]
    return fit_language_model(create_df(spark, rows, f"{DOCUMENT_SCHEMA}, lang string"))


def languages(spark, model, rows):
    pages = create_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], PAGE_SCHEMA
    )
    predictions = identify_languages(
        pages, model, address_col="url", declared_col="declared"
    )
    return [row.language for row in sorted(predictions.collect())]


def test_held_out_accuracy(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    is_training = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
    model = fit_language_model(docs.filter(is_training), rows_per_language=40)
    predictions = identify_languages(
        docs.filter(~is_training), model, address_col="source"
    ).join(docs, "doc_id")
    plain_text_predictions = predictions.filter(~F.col("text").rlike(r"[^\p{L}\s.,]"))
    assert predictions.selectExpr("avg(int(language = lang))").first()[0] > 0.98
    assert plain_text_predictions.selectExpr("bool_and(accepted)").first()[0]


def test_ambiguous_text_falls_back_to_host_then_domain_then_suffix(spark, model):
    context_rows = [(FRENCH, f"https://{host}.shop.com/a", None) for host in "abcdef"]
    context_rows += [(GERMAN, "http://user@DE.shop.com:80/", None)] * 9 + [
        (FRENCH, "x.org", None)
    ] * 2
    query_urls = [
        "https://de.shop.com/new",
        "https://new.shop.com",
        "https://new.fr/",
        "https://new.de/",
    ]
    assert languages(
        spark, model, [(EITHER, url, None) for url in query_urls] + context_rows
    )[:4] == ["de", "fr", "fr", "de"]


def test_declared_language_resolves_only_ambiguous_text(spark, model):
    rows = [
        (EITHER, "a", "fr-CA"),
        (EITHER, "b", "DE"),
        (GERMAN * 5, "c.fr", "fr"),
        (FRENCH * 5, "d.de", "xx"),
    ]
    assert languages(spark, model, rows) == ["fr", "de", "de", "fr"]


def test_overrides_unreliable_declared_language(spark, model):
    context_rows = [(FRENCH, f"f{i}", "de") for i in range(40)] + [
        (GERMAN, f"g{i}", "xx") for i in range(40)
    ]
    assert languages(spark, model, [(EITHER, "new", "de"), *context_rows])[0] == "fr"


def test_edge_case_rows_and_column_name_collisions(spark, model):
    texts = [None, "", "1234 $$$ 5678", f"{GERMAN} " * 50_000, FRENCH]
    rows = [
        (*row, None, "x") for row in [*enumerate(texts), (4, FRENCH), (None, GERMAN)]
    ]
    docs = create_df(spark, rows, f"{DOCUMENT_SCHEMA}, host string, evidence string")
    predictions = identify_languages(docs, model, address_col="host", wanted=["de"])
    expected = [
        (0, "und", False),
        (1, "und", False),
        (2, "und", False),
        (3, "de", True),
        (None, "de", True),
    ]
    assert_rows(
        predictions.select("doc_id", "text_language", "accepted"),
        expected + [(4, "fr", False)] * 2,
    )


def test_rows_with_duplicate_ids_are_filtered_independently(spark, model):
    accepted_rows = [(1, GERMAN, "mine"), (1, GERMAN, "mine"), (None, GERMAN, None)]
    docs = create_df(
        spark,
        [*accepted_rows, (1, FRENCH, "x"), (1, "1234 $$$", "x"), (None, None, None)],
        f"{DOCUMENT_SCHEMA}, key string",
    )
    assert_rows(filter_by_language(docs, model, wanted=["de"]), accepted_rows)


def test_returns_first_language_on_tie(spark, model):
    assert_rows(
        identify_languages(create_df(spark, [(1, None)]), model),
        [(1, "de", 0.5, "und", False)],
    )


def test_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(create_df(spark, []), model).count() == 0
    empty_model = fit_language_model(
        create_df(spark, [], f"{DOCUMENT_SCHEMA}, lang string")
    )
    assert_rows(
        identify_languages(create_df(spark, [(1, GERMAN)]), empty_model),
        [(1, "und", 0.0, "und", False)],
    )


def test_extracts_declared_language_from_html(spark):
    pages = [
        '<HTML class="x" LANG="en-GB">',
        "<meta http-equiv=Content-Language content='de'>",
        "<p lang=fr>",
        None,
    ]
    declared = create_df(spark, enumerate(pages)).select(
        "doc_id", extract_declared_language("text")
    )
    assert_rows(declared, enumerate(["en", "de", None, None]))


def test_learns_rare_label_and_enforces_max_languages(spark):
    rows = [(doc_id, GERMAN, f"l{doc_id % 200}") for doc_id in range(400)] + [
        (400, "жук жук кот", "ru")
    ]
    docs = create_df(spark, rows, f"{DOCUMENT_SCHEMA}, lang string")
    multilingual_model = fit_language_model(docs)
    (evidence,) = multilingual_model.evidence(pa.array(["кот жук"]))[
        "evidence"
    ].to_pylist()
    assert (
        len(multilingual_model.languages) == 201
        and max(evidence) == evidence[multilingual_model.languages.index("ru")] > 0
    )
    with pytest.raises(ValueError, match="over 200 labels"):
        fit_language_model(docs, max_languages=200)


def test_posterior_matches_reference_implementation(spark, model):
    rng = random.Random(8)
    texts = [GERMAN, FRENCH, EITHER, "oso os", "osoo", None]
    hosts = [
        (suffix, domain, host)
        for suffix in ("com", "fr")
        for domain in "xy"
        for host in "abc"
    ]
    rows = [
        (rng.choice(texts), rng.choice(hosts), rng.choice([None, "xx", "de", "fr"]))
        for _ in range(60)
    ]
    log_ratios = np.array(
        model.evidence(pa.array([text for text, _, _ in rows]))["evidence"].to_pylist()
    )
    has_evidence = log_ratios.max(axis=1, keepdims=True) > 0
    likelihoods = np.exp(log_ratios * has_evidence)
    votes = has_evidence * likelihoods / likelihoods.sum(axis=1, keepdims=True)
    paths = [(*host, doc_id) for doc_id, (_, host, _) in enumerate(rows)]

    def normalize(weights):
        return weights / (weights.sum() or 1)

    def aggregate_votes(prefix, without=None):
        children = {
            path[: len(prefix) + 1] for path in paths if path[: len(prefix)] == prefix
        } - {without}
        return sum(
            (
                (
                    votes[child[3]]
                    if len(child) == 4
                    else normalize(aggregate_votes(child))
                )
                for child in children
            ),
            np.zeros(2),
        )

    tag_priors = {"xx": [0.1, 0.1], "de": [0.8, 0.1], "fr": [0.1, 0.8]}
    tag_counts = {
        tag: votes[[row[2] == tag for row in rows]].sum(axis=0)
        + 5 * np.array(tag_prior)
        for tag, tag_prior in tag_priors.items()
    }
    expected = []
    for path, (_, _, tag), likelihood in zip(paths, rows, likelihoods, strict=True):
        prior = normalize(normalize(votes.sum(axis=0) + 1) + [0, path[0] == "fr"])
        for level in (1, 2, 3):
            prior = normalize(
                aggregate_votes(path[:level], without=path[: level + 1]) + 5 * prior
            )
        expected.append(
            normalize(
                prior
                * likelihood
                * (tag_counts[tag] / sum(tag_counts.values()) if tag else 1)
            )
        )

    pages = [
        (doc_id, text, ".".join(host[::-1]), tag)
        for doc_id, (text, host, tag) in enumerate(rows)
    ]
    predictions = identify_languages(
        create_df(spark, pages, PAGE_SCHEMA),
        model,
        address_col="url",
        declared_col="declared",
    )
    for row, posterior in zip(sorted(predictions.collect()), expected, strict=True):
        assert (row.language, row.confidence) == (
            model.languages[posterior.argmax()],
            pytest.approx(posterior.max()),
        )
