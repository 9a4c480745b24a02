"""Hand-written synthetic HTML pages and their expected main text, held out from model training."""

from __future__ import annotations

FILLER = "these are many more words than the whole of a short article has " * 3
FIRST_PARAGRAPH = "The story goes on for quite a while and has enough words to outweigh the tags around it."
SECOND_PARAGRAPH = "A second paragraph follows, so that there is something to lose if the region ends too early."

_MENU = "<ul>" + "<li><a href=/x>Section name</a></li>" * 5 + "</ul>"
_BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
_TEXT = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
_WRAPPERS = {
    "form": ' id="aspnetForm"',
    "article": ' class="post comments-open"',
    "div": ' class="content-sidebar-wrap"',
    "section": ' class="widget Blog"',
}


def _wrap_in_boilerplate(middle: str) -> str:
    return f"<html><body><nav>{_MENU}</nav>{middle}<footer>All rights are kept</footer></body></html>"


def _article(middle: str, middle_text: str = "") -> tuple[str, str]:
    page = _wrap_in_boilerplate(
        f"<article><h1>A title</h1><p>{FIRST_PARAGRAPH}</p>{middle}<p>{SECOND_PARAGRAPH}</p></article>"
    )
    return page, "\n".join(
        filter(None, ["A title", FIRST_PARAGRAPH, middle_text, SECOND_PARAGRAPH])
    )


HELD_OUT_PAGES = {
    **{
        f"wrapped in {tag}{attrs}, {variant}": (
            wrap(f"<{tag}{attrs}>{title_html}{_BODY}</{tag}>"),
            title_text + _TEXT,
        )
        for tag, attrs in _WRAPPERS.items()
        for variant, wrap, title_html, title_text in [
            ("headed", _wrap_in_boilerplate, "<h1>A title</h1>", "A title\n"),
            ("without a headline", _wrap_in_boilerplate, "", ""),
            ("alone", str, "", ""),
        ]
    },
    "section anchor": _article(
        f'<section id="related-work"><h2>Related</h2><p>{SECOND_PARAGRAPH}</section>',
        f"Related\n{SECOND_PARAGRAPH}",
    ),
    "heading anchor": _article(
        '<h2 id="social-history">Social history</h2>', "Social history"
    ),
    "code comment": _article(
        '<pre><code>x = 1 <span class="hljs-comment"># one</span></code></pre>',
        "x = 1 # one",
    ),
    "list, table": _article(
        "<ul><li>eggs<li>milk</ul><table><tr><th>Year<td>2020</table>",
        "eggs\nmilk\nYear\n2020",
    ),
    "German advert": _article(f'<div class="werbung"><p>{FILLER}</p></div>'),
    "German comments": _article(
        f'<div class="kommentare"><p>{FILLER}</p><p>{FILLER}</p></div>'
    ),
    "long box of links": _article(
        f'<div class="related-posts"><h3>Related posts</h3>{_MENU * 4}</div>'
    ),
    "signup form": _article(
        "<form><p>Get our letter every week</p><input><button>Sign up</button></form>"
    ),
    "teaser before main": (
        _wrap_in_boilerplate(
            f"<article>Read our other story</article><main>{_BODY}</main>"
        ),
        _TEXT,
    ),
    "teaser after main": (
        _wrap_in_boilerplate(
            f"<main><h1>T</h1>{_BODY}</main><article>Our other story</article>"
        ),
        f"T\n{_TEXT}",
    ),
    "blog": (
        f'<div id="header"><h1><a href=/>My blog</a></h1></div><div class="widget Blog"><div class="post hentry">'
        f'<h3 class="post-title">A title</h3><div class="post-body">{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</div></div></div>'
        f'<div class="sidebar"><div class="widget"><h2>Archive</h2>{_MENU}</div></div>',
        f"A title\n{_TEXT}",
    ),
    "table layout": (
        f"<table><tr><td>{_MENU}</td><td><h1>A title</h1>{_BODY}</td></tr></table>",
        f"A title\n{_TEXT}",
    ),
    "newspaper": (
        f'<body><div class="cookie-banner">{FILLER}<button>Agree</button></div><header><p>The Daily</p>{_MENU}</header>'
        f"<main><article><header><h1>A title</h1></header><div class=x7>{_BODY}</div><footer>Filed under news</footer>"
        f'</article><section id="comments"><h2>Comments</h2>{f"<div><p>{FILLER}</p></div>" * 9}</section></main>',
        f"A title\n{_TEXT}",
    ),
}
