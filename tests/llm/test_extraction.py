"""Test main-text extraction on synthetic pages and held-out sample pages."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metrolens.llm.extraction import (
    ContentModel,
    find_max_scoring_span,
    extract_main_text,
    fit_content_model,
)
from metrolens.llm.layouts import labelled_page
from tests.comparing import assert_rows
from tests.llm.corpora import create_df
from tests.llm.pages import FILLER, HELD_OUT_PAGES, FIRST_PARAGRAPH

PAGE_SCHEMA = "page_id long, html string"


@pytest.fixture(scope="module")
def model(spark):
    return fit_content_model(create_df(spark, [], PAGE_SCHEMA))


def extract_texts(spark, model, pages):
    return [
        row.text
        for row in sorted(
            extract_main_text(
                create_df(spark, enumerate(pages), PAGE_SCHEMA), model
            ).collect()
        )
    ]


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_scoring_span_matches_brute_force(scores):
    span_sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[find_max_scoring_span(scores)]) == max(span_sums)


def test_max_scoring_span_returns_first_on_tie():
    assert find_max_scoring_span([0, 2, -2, 2, -9, 2]) == slice(1, 2)


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_held_out_accuracy_with_and_without_article_tag(
    spark, model, sample_dir, wrapper
):
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet")
    held_out = pages.withColumn(
        "shown", F.regexp_replace("html", "article>", f"{wrapper}>")
    )
    exact_matches = []
    for row in extract_main_text(held_out, model, html_col="shown").collect():
        blocks = re.split(
            "<[^>]*>", row.html.partition("<article>")[2].partition("</article>")[0]
        )
        exact_matches.append(
            row.text
            == "\n".join(
                " ".join(html.unescape(text).split()) for text in blocks if text.strip()
            )
        )
    assert sum(exact_matches) / len(exact_matches) >= (
        1 if wrapper == "article" else 0.95
    )


def test_removes_boilerplate_around_and_inside_article(spark, model):
    page_template = (
        f'<header>{FILLER}</header><div id="cookieNotice"><p>{FILLER}</div><ul class="top-menu"><li>{FILLER}</ul>{{}}'
        f'<aside>{FILLER}</aside><section class="comments"><article>{FILLER}</article></section><footer>{FILLER}'
    )
    body = (
        f"<h1>A  title\n&amp; more</h1><script>x = '</p><p>no'</script><p title='a>b'>{FIRST_PARAGRAPH}"
        f"<div class=ad>{FILLER}</div><form><label>{FILLER}</label></form><!-- <p>no --><p hidden>no"
        f"<p>Un<b>bro</b>ken &lt;i&gt; 1 < 2. {FIRST_PARAGRAPH}</p>"
    )
    pages = [
        page_template.format(f"<{tag}>{body}</{tag}>")
        for tag in ("article", "main", "div")
    ]
    pages.append(
        f'<body class="sidebar"><form><div class="has-sidebar"><main>{body}</main>{FILLER}</div></form>'
    )
    texts = extract_main_text(
        create_df(spark, enumerate(pages), PAGE_SCHEMA), model
    ).select("text")
    assert_rows(
        texts,
        [(f"A title & more\n{FIRST_PARAGRAPH}\nUnbroken <i> 1 < 2. {FIRST_PARAGRAPH}",)]
        * 4,
    )


def test_excludes_unmarked_link_lists_and_teasers(spark, model):
    links = "<div>" + "<div><a href=/>Two words</a></div>" * 6 + "Site of someone</div>"
    pages = [
        f"{links}<div><p>{FIRST_PARAGRAPH}</p></div>{links}",
        f"<article>{FIRST_PARAGRAPH}</article><article>{FIRST_PARAGRAPH[:60]}</article>",
    ]
    assert_rows(
        extract_main_text(
            create_df(spark, enumerate(pages), PAGE_SCHEMA), model
        ).select("text"),
        [(FIRST_PARAGRAPH,)] * 2,
    )


def test_hand_written_layouts_require_fitted_weights(spark, model):
    pages, expected = zip(*HELD_OUT_PAGES.values(), strict=True)
    assert dict(
        zip(HELD_OUT_PAGES, extract_texts(spark, model, pages), strict=True)
    ) == dict(zip(HELD_OUT_PAGES, expected, strict=True))
    for constant in (-1.0, 0.0, 1.0):
        baseline_texts = extract_texts(
            spark, ContentModel(dict.fromkeys(model.weights, constant)), pages
        )
        assert sum(map(str.__eq__, baseline_texts, expected)) < 0.7 * len(pages)


def test_word_precision_and_recall_on_held_out_synthetic_layouts(spark, model):
    pages, labels = zip(*map(labelled_page, range(10**6, 10**6 + 400)), strict=True)
    actual, expected = (
        {
            (page_id, line)
            for page_id, text in enumerate(texts)
            for line in text.splitlines()
        }
        for texts in (extract_texts(spark, model, pages), labels)
    )
    overlap, *totals = (
        sum(len(line.split()) for _, line in lines)
        for lines in (actual & expected, actual, expected)
    )
    assert overlap > 0.95 * max(totals)


def test_learns_site_specific_class_names_from_labelled_pages(spark, model):
    items = "<li>an item</li>" * 9
    page = f"<div><a href=/>Home</a></div><div><p>{FIRST_PARAGRAPH}</p><p class=reklam>{FILLER}<ul>{items}</ul><p>The end</div>"
    label = "\n".join([FIRST_PARAGRAPH, *["an item"] * 9, "The end"])
    rows = [(page_id, page, label) for page_id in range(100)] + [
        (None, None, "x"),
        (0, page, None),
    ]
    site_model = fit_content_model(
        create_df(spark, rows, f"{PAGE_SCHEMA}, label string"),
        label_col="label",
        max_pages=50,
    )
    assert FILLER.strip() in extract_texts(spark, model, [page])[0] and extract_texts(
        spark, site_model, [page]
    ) == [label]


def test_edge_case_rows_and_column_name_collisions(spark, model):
    cases = {
        None: "",
        "": "",
        "<nav>only a menu": "",
        " plain text ": "plain text",
        "<p>cut off <a href='x": "cut off",
        "</b></p>text<script>never closed": "text",
        "<div>" * 50_000 + "deep" + "<a " * 50_000: "deep",
        "<article>" + "<p>line</p>" * 50_000: "\n".join(["line"] * 50_000),
    }
    pages = create_df(
        spark, [(None, page, 0) for page in cases] * 2, f"{PAGE_SCHEMA}, text int"
    )
    assert_rows(
        extract_main_text(pages, model).drop("page_id"), list(cases.items()) * 2
    )


def test_empty_input(spark):
    pages = create_df(spark, [], PAGE_SCHEMA)
    assert (
        extract_main_text(
            pages, fit_content_model(pages, label_col="html", composed_pages=0)
        ).count()
        == 0
    )
