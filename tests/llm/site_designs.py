"""Handwritten HTML templates for common site layouts, independent of the synthetic training pages."""

import random

from tests.llm.support import generate_text

# ``{title}``, ``{article}`` and ``{lines}`` (the article as plain divs) hold the main text; the rest is boilerplate.
PAGE_TEMPLATES = {
    "news": """<header><div class=logo>{short}</div><nav>{menu}</nav></header><div id=cookie>{medium}</div><main>
        <h1>{title}</h1>{article}</main><aside><h3>{short}</h3><p>{medium}</p>{menu}</aside><footer>{short}</footer>""",
    "blog": """<div id=masthead><h1>{short}</h1></div><div class=menu>{menu}</div><div id=primary><div class=post>
        <h2 class=entry-title>{title}</h2><div class=entry-content>{article}</div></div><div id=comments>
        <h3>{short}</h3><div class=comment><p>{long}</p></div><div class=comment><p>{long}</p></div></div></div>
        <div id=colophon>{short}</div>""",
    "tagged post": """<nav>{menu}</nav><article class="post tag-social has-comments"><h1>{title}</h1>{article}</article>
        <aside><p>{medium}</p></aside><footer>{short}</footer>""",
    "layout table": """<table><tr><td colspan=3>{bar}</td></tr><tr><td>{menu}</td><td><h1>{title}</h1>{article}</td>
        <td>{menu}</td></tr><tr><td colspan=3>{short} {bar}</td></tr></table>""",
    "marked table": """<table><tr><td class=nav>{menu}<td class=content><h1>{title}</h1>{article}<td class=ads>{medium}
        </table><div class=footer>{short}</div>""",
    "generated names": """<div class=x1>{menu}</div><div class=x2>{medium}</div><div class=x3><h1>{title}</h1>{article}
        </div><div class=x4><h3>{short}</h3>{menu}</div><div class=x5>{short}</div>""",
    "unmarked comments": """<div>{bar}</div><div><div><h1>{title}</h1>{article}</div><div><h3>{short}</h3>
        <div><a href=/u>{short}</a><p>{medium}</p></div><div><a href=/v>{short}</a><p>{medium}</p></div></div></div>""",
    "no paragraphs": """<div class=nav>{bar}</div><div class=story><h1>{title}</h1>{lines}</div>
        <div class=related>{menu}</div><div class=footer>{medium}</div>""",
    "no container": """<nav>{menu}</nav><div class=ad>{medium}</div><h1>{title}</h1>{article}
        <form><p>{short}</p><input></form><footer>{short}</footer>""",
    "page in a form": """<form id=page><div id=header>{bar}</div><div id=content><h1>{title}</h1>{article}</div>
        <div id=footer>{short}</div></form>""",
    "teasers": """<nav>{menu}</nav><main><article><h1>{title}</h1>{article}</article></main><section class=related>
        <article><h2><a href=/1>{short}</a></h2><p>{medium}</p></article>
        <article><h2><a href=/2>{short}</a></h2><p>{medium}</p></article></section>""",
    "unmarked teasers": """<nav>{menu}</nav><article><h1>{title}</h1>{article}</article><div>
        <div><h3><a href=/1>{short}</a></h3><p>{medium}</p></div>
        <div><h3><a href=/2>{short}</a></h3><p>{medium}</p></div></div><footer>{short}</footer>""",
    "heading apart": """<nav>{bar}</nav><div class=hero><h1>{title}</h1></div><div class=row><div class=article-body>
        {article}</div><div class=sidebar><p>{long}</p></div></div><footer>{short}</footer>""",
    "inline extras": """<nav>{bar}</nav><article><h1>{title}</h1><span class=sponsored>{medium}</span>{article}
        <ins class=adsbygoogle>{short}</ins><span hidden>{short}</span></article><footer>{short}</footer>""",
    "custom elements": """<site-header>{short}</site-header><cookie-notice>{medium}</cookie-notice><post-body>
        <h1>{title}</h1>{article}</post-body><comment-list><p>{long}</p></comment-list>
        <site-footer>{short}</site-footer>""",
    "no heading": """<div class=top>{bar}</div><div class=promo>{medium}</div><div id=main>{article}</div>
        <div class=comments><p>{long}</p><p>{long}</p></div><div class=bottom>{short}</div>""",
}


def render_page(template, seed):
    """Fill a template with synthetic text and return the HTML and its expected main text."""
    rng = random.Random(seed)

    def random_text(min_words, max_words):
        return generate_text(rng.random(), rng.randint(min_words, max_words))

    def random_links():
        return [f"<a href=/>{random_text(1, 2)}</a>" for _ in range(rng.randint(3, 7))]

    title = random_text(3, 10)
    blocks = [random_text(8, 90) for _ in range(rng.choice((1, 2, 3, 5, 9)))]
    fields = {
        "title": title,
        "article": "".join(f"<p>{block}</p>" for block in blocks),
        "lines": "".join(f"<div>{block}</div>" for block in blocks),
        "menu": "<ul><li>" + "<li>".join(random_links()) + "</ul>",
        "bar": " | ".join(random_links()),
        "short": random_text(2, 6),
        "medium": random_text(8, 25),
        "long": random_text(30, 120),
    }
    return f"<html><body>{template.format(**fields)}</body></html>", "\n".join(
        [title] * ("{title}" in template) + blocks
    )
