"""Synthetic labelled pages in common web layouts, for training the extractor when no labelled data is available.

Page sections are marked with HTML5 tags, with descriptive class names, or not at all, so that a model learns
to work both with and without these cues. The words are random; only their count and position matter.
"""

from random import Random
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from innledger.llm.dom_features import ATTRIBUTE_TOKENS
from innledger.llm.parcels import Batches

_TAGS = {
    "content": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}


def generate_synthetic_pages(spark: SparkSession, n_pages: int = 1500) -> DataFrame:
    """Return `n_pages` deterministic rows of `html` and its main `text`."""

    def generate_pages(batches: Batches) -> Batches:
        for batch in batches:
            pages = [compose_page(seed) for seed in batch["id"].to_pylist()]
            yield pa.record_batch(
                {
                    "html": [html for html, _ in pages],
                    "text": [text for _, text in pages],
                }
            )

    return spark.range(n_pages).mapInArrow(generate_pages, "html STRING, text STRING")


def compose_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of the page generated from `seed`."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n".join(generator.main_blocks)


class _PageGenerator:
    def __init__(self, seed: int):
        self.random, self.main_blocks = Random(seed), []
        self.pick = lambda *options: self.random.choice(options)
        self.tagged, self.named = self.pick(0, 0.5, 1, 1), self.pick(0, 0.7, 1, 1, 1)
        self.paragraph_words = self.pick(2, 8, 20, 40, 80, 200)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def words(self, max_words: int, min_words: int = 1) -> str:
        count = self.random.randint(min_words, max(min_words, max_words))
        return " ".join(
            "".join(self.random.choices(ascii_lowercase, k=self.pick(4, 5, 7)))
            for _ in range(count)
        )

    def several(self, factory, max_count: int, min_count: int = 1) -> str:
        return "".join(
            factory() for _ in range(self.random.randint(min_count, max_count))
        )

    def some(self, probability: float, *factories) -> str:
        return "".join(
            factory()
            for factory in self.random.sample(factories, len(factories))
            if self.chance(probability)
        )

    def token(self, kind: str) -> str:
        return self.pick(*ATTRIBUTE_TOKENS[kind].split())

    def box(self, kind: str, inner_html: str, marked: bool = False) -> str:
        """Wrap HTML in a container whose tag or class indicates `kind` with a per-page probability, or always if `marked`."""
        tag = (
            _TAGS[kind]
            if kind in _TAGS and self.chance(self.tagged)
            else self.pick("div", "div", "div", "section")
        )
        if (
            self.chance(0.3)
            if tag in _TAGS.values()
            else marked or self.chance(self.named)
        ):
            extra_class = self.pick(
                "", "", "", self.words(1), self.token("layout"), self.token("content")
            )
            return (
                f'<{tag} class="{extra_class} {self.token(kind)}">{inner_html}</{tag}>'
            )
        return f'<{tag} class="{self.pick("", self.words(1))}">{inner_html}</{tag}>'

    def wrapped(self, inner_html: str) -> str:
        while self.chance(0.3):
            inner_html = f'<div class="{self.pick("", self.words(1), self.token("layout"))}">{inner_html}</div>'
        return inner_html

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self.words(max_words)}</a>'

    def links(self, max_words: int = 2) -> str:
        if self.chance(0.6):
            return f"<ul>{self.several(lambda: f'<li>{self.link(max_words)}</li>', 6, 2)}</ul>"
        return self.several(lambda: f"{self.link(max_words)} | ", 7, 2)

    def blurb(self, max_words: int) -> str:
        text = f"{self.words(max_words, 2)} {self.some(0.3, self.link)}"
        return self.pick(text, f"<p>{text}</p>")

    def heading(self) -> str:
        tag = self.pick("h2", "h3", "h4")
        return f"<{tag}>{self.words(3)}</{tag}>"

    def menu(self) -> str:
        return self.box("menu", self.links())

    def header(self) -> str:
        site_name = self.pick(
            f"<h1>{self.link()}</h1>", self.link(), f"<div>{self.words(3)}</div>"
        )
        extra_html = self.some(0.5, lambda: self.blurb(12), self.menu)
        if self.chance(0.2):
            return self.box(
                "header", f"<h1>{self.words(3)}</h1>{extra_html}", marked=True
            )
        return self.box("header", site_name + extra_html)

    def footer(self) -> str:
        return self.box(
            "footer",
            self.wrapped(
                self.several(lambda: self.blurb(35), 2) + self.some(0.4, self.links)
            ),
        )

    def notice(self, marked: bool = False) -> str:
        return self.box("notice", self.blurb(45), marked)

    def advert(self, marked: bool = False) -> str:
        if marked and self.chance(0.2):
            return f'<p class="{self.token("advert")}">{self.words(25)}</p>'
        return self.box(
            "advert", self.pick(self.blurb(30), self.blurb(30), self.link(10)), marked
        )

    def form(self) -> str:
        form = f"<form>{self.some(0.4, self.heading)}{self.blurb(25)}<label>{self.words(2)}</label></form>"
        return self.pick(
            form, form, self.box("form", self.blurb(20) + form, marked=True)
        )

    def related(self) -> str:
        return self.box("sidebar", self.some(0.6, self.heading) + self.links(8))

    def sidebar(self) -> str:
        about = self.some(
            0.6, lambda: self.wrapped(self.some(0.6, self.heading) + self.blurb(90))
        )
        return self.box(
            "sidebar",
            about + self.some(0.6, self.related, lambda: self.links(8), self.advert),
        )

    def comments(self, marked: bool = False) -> str:
        tag = self.pick("div", "div", "li", "article")
        class_name = self.pick("", "comment" * self.chance(self.named))
        author_template = self.pick(
            "", "<b>{}</b>", "<div>{}</div>", '<a href="/">{}</a>', "<h4>{}</h4>"
        )
        body_template = self.pick(
            "{}",
            "{}",
            f'<div class="{self.token("content") * bool(class_name)}">{{}}</div>',
        )
        max_words = self.pick(15, 50, 150)

        def generate_comment() -> str:
            body = body_template.format(
                self.several(lambda: f"<p>{self.words(max_words)}</p>", 2)
            )
            return f'<{tag} class="{class_name}">{author_template.format(self.words(3))}{body}</{tag}>'

        thread = (
            self.several(generate_comment, 6)
            if self.chance(0.8)
            else self.several(lambda: self.blurb(max_words), 4)
        )
        return self.box(
            "comments", self.some(0.6, self.heading) + self.wrapped(thread), marked
        )

    def main_block(self, tag: str, max_words: int) -> str:
        text = html = self.words(max_words)
        if max_words > 15 and self.chance(0.25):
            link_text = self.words(6)
            text, html = f"{text} {link_text}", f'{text} <a href="/">{link_text}</a>'
        self.main_blocks.append(text)
        return f"{html}<br>" if tag == "br" else f"<{tag}>{html}</{tag.split()[0]}>"

    def passage(self, paragraph_tag: str) -> str:
        def generate_row() -> str:
            return f"<tr>{self.several(lambda: self.main_block('td', 4), 3, 2)}</tr>"

        if self.chance(0.7):
            return self.main_block(paragraph_tag, self.paragraph_words)
        return self.pick(
            lambda: self.main_block(self.pick("h2", "h3"), 7),
            lambda: self.main_block(self.pick("h2", "pre", "blockquote"), 15),
            lambda: f"<blockquote>{self.main_block('p', 40)}</blockquote>",
            lambda: f"<figure>{self.main_block('figcaption', 14)}</figure>",
            lambda: f"<ul>{self.several(lambda: self.main_block('li', self.pick(4, 20)), 4, 2)}</ul>",
            lambda: f"<table>{self.several(generate_row, 2)}</table>",
            lambda: self.pick(self.advert, self.advert, self.notice)(marked=True),
            lambda: self.box("sidebar", self.blurb(40), marked=True),
            self.pick(self.related, self.form),
        )()

    def article(self, has_container: bool = True) -> str:
        headline = (
            self.main_block(self.pick("h1", "h1", "h1", "h1", "h2"), 12)
            if self.chance(0.9)
            else ""
        )
        tag = self.pick(
            "p", "p", "p", "p", "p", f'p class="{self.words(1)}"', "div", "br"
        )

        def generate_passages() -> str:
            first_paragraph = self.main_block(tag, self.paragraph_words)
            return first_paragraph + self.several(
                lambda: self.passage(tag), self.pick(0, 2, 6, 14), 0
            )

        body = (
            self.several(lambda: f"<section>{generate_passages()}</section>", 3, 2)
            if self.chance(0.15)
            else generate_passages()
        )
        if not has_container:
            return headline + body
        if self.chance(0.12):
            continuation = self.some(
                0.5,
                lambda: self.advert(marked=True)
                + self.box("content", generate_passages(), marked=True),
            )
            return f"<div>{headline}{self.box('content', body, marked=bool(continuation))}{continuation}</div>"
        has_header = self.chance(0.25)
        if has_header:
            headline = self.pick(
                f"<header>{headline}</header>",
                f'<div class="entry-header">{headline}</div>',
            )
        if self.chance(0.3):
            body = f'<div class="{self.token("content") * self.chance(self.named)}">{body}</div>'
        trailing_boilerplate = self.some(
            0.12,
            self.related,
            lambda: self.comments(marked=True),
            lambda: self.box("footer", self.blurb(20), True),
        )
        return self.box(
            "content",
            self.some(0.08, self.menu) + headline + body + trailing_boilerplate,
            marked=has_header,
        )

    def page(self) -> str:
        # An article without its own container is distinguishable only if the other sections are marked.
        has_container = self.named < 1 or self.chance(0.75)
        column = self.some(0.15, self.menu, self.advert) + self.wrapped(
            self.article(has_container)
        )
        column += self.some(0.3, self.comments, self.related, self.advert, self.form)
        column = self.pick(
            column,
            column,
            f"<div>{column}</div>",
            f"<main>{column}</main>" if self.tagged else column,
        )
        columns = [self.some(0.25, self.sidebar), column, self.some(0.4, self.sidebar)]
        body = "".join(columns)
        if self.chance(0.06):
            body = f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
        elif self.chance(0.25):
            class_name = self.pick(
                self.token("content"),
                self.token("content"),
                f"{self.token('layout')}-sidebar",
            )
            body = f'<div class="{class_name}">{body}</div>'
        header = self.some(0.6, self.header, self.menu) + self.some(
            0.3, self.notice, self.advert
        )
        page = self.wrapped(
            header
            + self.wrapped(body)
            + self.some(0.85, self.footer)
            + self.some(0.2, self.notice)
        )
        return f"<form>{page}</form>" if self.chance(0.03) else page
