"""Generate synthetic training pages for the content extractor when no labeled pages are available.

Each page surrounds an article with boilerplate (menus, notices, ads, forms, teasers and comments) in a container or
table layout. Real sites mark up these sections with semantic tags, with class names, misleadingly or not at all. The
generated pages vary in the same way, so no single feature is sufficient. The words are placeholders: the extractor uses
only structure and text length, never meaning.
"""

import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from furrow.llm.dom import ROLE_HINTS

_PLAIN_DIV_PATTERN = re.compile(r"\A<div>((?:(?!<div).)*)</div>\Z")


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int = 800, first_seed: int = 0
) -> DataFrame:
    """Generate the ``html`` and ``main_text`` of ``n_pages`` pages, each fully determined by its seed."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_PageGenerator(seed).page() for seed in batch["id"].to_pylist()]
            )

    return spark.range(first_seed, first_seed + n_pages).mapInArrow(
        generate_batches, "html string, main_text string"
    )


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._main_blocks: list[str] = []
        self._blocks_written = 0
        self._marking = self._random.choice((0.0, 0.7, 1.0, 1.0, 1.0, 1.0))

    def page(self) -> dict[str, str]:
        top = self._some(
            header=0.6, menu=0.8, notice=0.3, advert=0.4, form=0.15, hidden=0.1
        )
        columns = [
            self._some(sidebar=0.2),
            self._article(),
            self._some(comments=0.4, sidebar=0.4, advert=0.2),
        ]
        bottom = self._some(form=0.2, notice=0.2, footer=0.85)
        if self._chance(0.15):
            body = f"<table>{self._row([top])}{self._row(columns)}{self._row([bottom])}</table>"
        else:
            middle = "".join(columns)
            body = (
                top
                + (self._marked("content", middle) if self._chance(0.4) else middle)
                + bottom
            )
        for _ in range(self._random.choice((0, 0, 1, 2))):
            body = f'<div class="{self._random.choice(("wrap", "page", "row", "has-sidebar"))}">{body}</div>'
        return {
            "html": f"<html><body>{body}</body></html>",
            "main_text": "\n".join(self._main_blocks),
        }

    def _row(self, parts: list[str]) -> str:
        """Render a layout table row. A cell may replace a plain ``div`` wrapper or contain only links."""
        if self._chance(0.5):
            parts = (
                [self._links(), *parts]
                if self._chance(0.5)
                else [*parts, f"{self._words(6)} {self._links()}"]
            )
        cells = (
            _PLAIN_DIV_PATTERN.sub(r"\1", part) if self._chance(0.8) else part
            for part in parts
        )
        return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"

    def _article(self) -> str:
        title = self._main("h1", 12) if self._chance(0.85) else ""
        if title and self._marking and self._chance(0.15):
            title = (
                f'<header>{title}<div class="byline">{self._words(6)}</div></header>'
            )
        max_words = self._random.choice((3, 12, 60, 60, 150, 1000))
        body = ""
        paragraph_tag = "p" if self._chance(0.9) else "div"
        for _ in range(self._random.choice((1, 1, 2, 3, 5, 8, 14, 30))):
            body += (
                self._main(paragraph_tag, max_words)
                if self._chance(0.75)
                else self._other_main_block(max_words)
            )
            body += self._some(
                advert=0.04,
                sidebar=0.03,
                notice=0.02,
                form=0.02,
                hidden=0.01,
                must_mark=True,
            )
        if self._chance(0.3):
            body = self._marked("content", body)
        footer = self._some(menu=0.1, footer=0.15, comments=0.15, must_mark=True)
        return (
            self._marked("content", title + body + footer)
            if self._chance(0.95)
            else title + body + footer
        )

    def _other_main_block(self, max_words: int) -> str:
        tag = self._random.choice(
            (
                "h2",
                "h3",
                "pre",
                "div",
                "ul",
                "ol",
                "table",
                "blockquote",
                "section",
                "figure",
            )
        )
        child_tags = {
            "ul": "li",
            "ol": "li",
            "table": "td",
            "blockquote": "p",
            "section": "p",
            "figure": "figcaption",
        }
        if tag not in child_tags:
            return self._main(tag, 8 if tag.startswith("h") else max_words)
        items = "".join(
            self._main(child_tags[tag], min(max_words, 25))
            for _ in range(self._random.randint(1, 4))
        )
        return (
            f"<table><tr>{items}</tr></table>"
            if tag == "table"
            else f"<{tag}>{items}</{tag}>"
        )

    def _main(self, tag: str, max_words: int) -> str:
        text = markup = self._words(max_words)
        if self._chance(0.25):
            inline_tag = self._random.choice(('a href="/"', "b", "em"))
            inline_text = self._words(3)
            text, markup = (
                f"{text} {inline_text}",
                f"{text} <{inline_tag}>{inline_text}</{inline_tag.split()[0]}>",
            )
        self._main_blocks.append(text)
        return f"<{tag}>{markup}</{tag}>"

    def _some(self, must_mark: bool = False, **role_probabilities: float) -> str:
        roles = [
            role
            for role, probability in role_probabilities.items()
            if self._chance(probability)
        ]
        return "".join(
            self._marked(role, self._filling(role), must_mark or role == "hidden")
            for role in roles
        )

    def _filling(self, role: str) -> str:
        if role == "menu":
            return self._links()
        if role == "form":
            return f"{self._prose(12)}<label>{self._words(3)}</label><input><button>{self._words(2)}</button>"
        if role == "header":
            tag = self._random.choice(("h1", "div", "p"))
            return f"<{tag}>{self._words(4)}</{tag}>" + (
                self._links() if self._chance(0.6) else ""
            )
        heading = f"<h3>{self._words(3)}</h3>" if self._chance(0.3) else ""
        if role == "comments":
            author_fmt = self._random.choice(("<b>{}</b> ", '<a href="/">{}</a> '))
            posts = (
                author_fmt.format(self._words(2)) + self._prose(150)
                for _ in range(self._random.randint(1, 6))
            )
            return heading + "".join(
                self._marked(self._random.choice((role, role, "content")), post)
                for post in posts
            )
        if role == "sidebar" and self._chance(0.25):
            return heading + "".join(
                self._teaser() for _ in range(self._random.randint(1, 4))
            )
        has_links = self._chance(0.7 if role in ("sidebar", "footer") else 0.2)
        has_prose = not has_links or self._chance(0.5)
        return (
            heading
            + (self._prose(70) if has_prose else "")
            + (self._links() if has_links else "")
        )

    def _teaser(self) -> str:
        tag = self._random.choice(("h2", "h3"))
        return self._marked(
            "content",
            f'<{tag}><a href="/">{self._words(8)}</a></{tag}><p>{self._words(40)}</p>',
        )

    def _marked(self, role: str, inner_html: str, must_mark: bool = False) -> str:
        tags, class_names = (hints.split() for hints in ROLE_HINTS[role])
        if not must_mark and not self._chance(self._marking):
            return f"<div>{inner_html}</div>"
        if tags and self._chance(0.6):
            return f"<{tags[0]}>{inner_html}</{tags[0]}>"
        tag = "div" if "<" in inner_html else self._random.choice(("div", "div", "p"))
        return f'<{tag} class="{self._random.choice(class_names)}">{inner_html}</{tag}>'

    def _links(self) -> str:
        links = [
            f'<a href="/">{self._words(4)}</a>'
            for _ in range(self._random.randint(1, 7))
        ]
        return (
            "<ul><li>" + "<li>".join(links) + "</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _prose(self, max_words: int) -> str:
        if self._chance(0.5):
            return self._words(max_words)
        return "".join(
            f"<p>{self._words(max_words)}</p>"
            for _ in range(self._random.randint(1, 2))
        )

    def _words(self, max_words: int) -> str:
        """Generate up to ``max_words`` words, starting with a block ID that is unique within the page."""
        self._blocks_written += 1
        return f"{self._blocks_written:x}" + " lorem" * int(
            max_words * self._random.random() ** 2
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
