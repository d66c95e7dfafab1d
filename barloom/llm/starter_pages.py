"""Synthetic labelled web pages to train on until real training data is available.

Each generated page surrounds an article with menus, notices, ads, forms, sidebars and comments,
marked up with semantic HTML5 elements, descriptive class names, or neither. The model uses only
structure and text lengths, never the words themselves, so all text is placeholder text.
"""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from barloom.llm.page_tree import BOILERPLATE_WORDS, CONTENT_WORDS

# Page markup styles. A "landmark" page has an article element but no other semantic markup, and a
# "fragment" contains only main text.
LAYOUT_STYLES = ("elements", "names", "divisions") * 2 + (
    "elements",
    "landmark",
    "table",
    "fragment",
)


def starter_pages(spark: SparkSession, count: int = 500, seed: int = 42) -> DataFrame:
    """Return synthetic ``(html, content)`` rows, where ``content`` lists the main text blocks."""
    return spark.createDataFrame(
        generate_synthetic_pages(count, seed), "html string, content array<string>"
    )


def generate_synthetic_pages(count: int, seed: int) -> list[tuple[str, list[str]]]:
    """Generate labelled pages as a list of ``(html, content)`` tuples."""
    rng = Random(seed)
    return [
        _PageBuilder(rng, LAYOUT_STYLES[i % len(LAYOUT_STYLES)]).labelled()
        for i in range(count)
    ]


class _PageBuilder:
    """Builds one page and records which text blocks are main content."""

    def __init__(self, rng: Random, style: str) -> None:
        self._random, self._style = rng, style
        self._unnamed = style not in ("elements", "names")
        self._anonymous = style in ("divisions", "table")
        self._content, self._texts = [], 0

    def labelled(self) -> tuple[str, list[str]]:
        html = self._fragment() if self._style == "fragment" else self._whole_page()
        return html, sorted(self._content, key=lambda text: html.index(text.split()[0]))

    def _fragment(self) -> str:
        tag = self._random.choice(("p", "span"))
        max_words = self._random.choice((3, 120))
        blocks = (
            self._block(tag, 1, max_words, True)
            for _ in range(self._random.randint(1, 2))
        )
        return self._wrapped("<br>".join(blocks))

    def _whole_page(self) -> str:
        column = (
            self._maybe(self._advert())
            + self._article()
            + self._maybe(self._comments())
        )
        if self._random.random() < 0.4:
            column = self._element("main", CONTENT_WORDS, column)
        columns = [
            column,
            self._maybe(self._margin("aside", self._links() + self._blurb())),
        ]
        self._random.shuffle(columns)
        if self._style == "table":
            columns = [f"<td>{cell}</td>" for cell in columns]
        title = self._maybe(self._block(self._random.choice(("h1", "div", "p")), 1, 8))
        header = self._margin(
            "header", title + self._maybe(self._margin("nav", self._links()), 0.7)
        )
        body = [
            self._maybe(self._margin("div", self._blurb()), 0.3),
            self._random.choice(
                (header, header, self._margin("nav", self._links()), "")
            ),
            self._wrapped("".join(columns)),
            self._maybe(self._form(), 0.3),
            self._maybe(
                self._margin("footer", self._maybe(self._links()) + self._blurb()), 0.9
            ),
        ]
        if self._style == "table":
            body = ["<table>", *(f"<tr>{row}</tr>" for row in body), "</table>"]
        return f"<html><body>{self._wrapped(''.join(body))}</body></html>"

    def _article(self) -> str:
        # Without semantic markup, only length distinguishes an article from boilerplate.
        max_words = 120 if self._anonymous else self._random.choice((3, 30, 120))
        title = self._block("h1", 1, 10, True) if self._random.random() < 0.8 else ""
        if title and self._style == "elements" and self._random.random() < 0.2:
            title = f"<header>{title}</header>"
        tag, count = self._random.choice(("p", "p", "p", "span")), self._random.randint(
            1, 2
        )
        parts = [
            self._block(tag, max_words // 2, max_words, True) + "<br>"
            for _ in range(count)
        ]
        parts += [
            self._article_part(max_words) for _ in range(self._random.randint(0, 6))
        ]
        self._random.shuffle(parts)
        inner_html = (
            title + self._wrapped("".join(parts)) + self._maybe(self._comments(), 0.15)
        )
        if self._anonymous and self._random.random() < (
            0.5 if self._style == "table" else 0.1
        ):
            return inner_html
        if self._style == "landmark":
            return f"<article>{inner_html}</article>"
        tag = self._random.choice(("article", "article", "article", "main"))
        return self._element(tag, CONTENT_WORDS, inner_html)

    def _article_part(self, max_words: int) -> str:
        match self._random.randrange(14):
            case 0:
                return self._block("h2", 1, 8, True)
            case 1:
                return f"<ul>{''.join(self._block('li', 1, 15, True) for _ in range(3))}</ul>"
            case 2:
                cells = "".join(self._block("td", 1, 4, True) for _ in range(2))
                return f"<table><tr>{cells}</tr></table>"
            case 3:
                return f"<section>{self._block('p', 1, max_words, True)}</section>"
            case 4:
                return self._block("div", 1, max_words, True)
            case 5:
                return self._margin(
                    "aside", self._links() if self._unnamed else self._blurb()
                )
            case 6:
                return self._advert()
            case 7:
                return self._random.choice(
                    (self._form(), f"<div hidden>{self._blurb()}</div>")
                )
            case 8:
                self._content.append(self._text(2, max_words))
                return "<p>{} <a href='/'>{}</a></p>".format(
                    *self._content[-1].rsplit(" ", 1)
                )
        return self._block("p", 1, max_words, True)

    def _comments(self) -> str:
        tag = self._random.choice(
            ("div", "li", "article" if self._style == "elements" else "div")
        )
        max_words = 25 if self._anonymous else 150
        comments = (
            f"<{tag}><a href='/'>{self._text(1, 2)}</a>{self._block('p', 3, max_words)}</{tag}>"
            for _ in range(self._random.randint(1, 3))
        )
        return self._margin(
            "div", self._maybe(self._block("h3", 1, 3)) + "".join(comments)
        )

    def _advert(self) -> str:
        if self._unnamed:
            return f"<div><a href='/'>{self._text(2, 12)}</a></div>"
        tag = self._random.choice(("div", "div", "p", "span"))
        class_name = self._name(BOILERPLATE_WORDS)
        return f"<{tag} class='{class_name}'>{self._text(1, 60)}</{tag}>"

    def _form(self) -> str:
        return f"<form>{self._blurb()}<input name='q'></form>"

    def _links(self) -> str:
        links = [
            f"<a href='/'>{self._text(1, 5)}</a>"
            for _ in range(self._random.randint(1, 4))
        ]
        return self._random.choice(
            (" | ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>")
        )

    def _blurb(self) -> str:
        max_words = 20 if self._anonymous else 80
        return self._random.choice(
            (self._text(1, max_words), self._block("p", 1, max_words))
        )

    def _margin(self, tag: str, inner_html: str) -> str:
        return self._element(tag, BOILERPLATE_WORDS, inner_html)

    def _element(self, tag: str, class_names: list[str], inner_html: str) -> str:
        if self._unnamed:
            return f"<div>{inner_html}</div>"
        if self._style == "elements" and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        return f"<div class='{self._name(class_names)}'>{inner_html}</div>"

    def _name(self, class_names: list[str]) -> str:
        return self._random.choice(("", "", "site-", "post-")) + self._random.choice(
            class_names
        )

    def _block(
        self, tag: str, min_words: int, max_words: int, is_content: bool = False
    ) -> str:
        text = self._text(min_words, max_words)
        if is_content:
            self._content.append(text)
        if (
            is_content
            and tag in ("h1", "p")
            and len(text) < 60
            and self._random.random() < 0.1
        ):
            text = f"<a href='/'>{text}</a>"
        return f"<{tag}>{text}</{tag}>"

    def _text(self, min_words: int, max_words: int) -> str:
        self._texts += 1
        return " ".join(
            [f"w{self._texts:04}"] * self._random.randint(min_words, max_words)
        )

    def _wrapped(self, html: str) -> str:
        return f"<div>{html}</div>" if self._random.random() < 0.3 else html

    def _maybe(self, html: str, probability: float = 0.5) -> str:
        return html if self._random.random() < probability else ""
