"""Generate random labelled page layouts, so the extractor generalises beyond one site's design.

The extractor uses structure and text lengths but not words, so the text is filler: one letter for
the article and another for everything else. Layouts vary in their components, their nesting and how
informative their markup is: semantic tags, descriptive class names, or neither.
"""

from random import Random

from halfstar.llm.dom import HINT_KEYWORDS

ARTICLE_LETTER, OTHER_LETTER = "a", "o"

_SEMANTIC_TAGS = {
    "header": ["header"],
    "menu": ["nav"],
    "footer": ["footer"],
    "sidebar": ["aside", "aside", "section"],
    "comment": ["section"],
    "form": ["form"],
    "main": ["article", "article", "main"],
}


class SyntheticPage:
    """A random HTML page generated deterministically from a seed."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._semantic = self._random.choice([0, 0.5, 1])
        self._named = self._random.choice([0, 0.8, 1, 1])

    def html(self) -> str:
        if not self._named and self._chance(0.2):
            return self._table_page()
        main_column = self._article() + self._some(
            self._comments, self._links, self._advert, self._form
        )
        if self._chance(0.5):
            main_column = self._box(
                "main", main_column, tag="main" if self._semantic else "div"
            )
        columns = [main_column, self._some(self._sidebar), self._some(self._advert)]
        self._random.shuffle(columns)
        page = "".join(
            [
                self._some(
                    self._notice, self._header, self._menu, self._menu, chance=0.6
                ),
                self._wrapped("".join(columns)),
                self._some(self._links, self._footer, self._footer, self._notice),
            ]
        )
        misleading_class = ' class="has-sidebar"' if self._chance(0.15) else ""
        return f"<body{misleading_class}>{self._wrapped(page)}</body>"

    def _table_page(self) -> str:
        columns = [self._article("td"), f"<td>{self._link_list(3)}</td>"]
        self._random.shuffle(columns)
        header, footer = (self._text("td", self._size(1, 15)) for _ in range(2))
        return f"<table><tr>{header}</tr><tr>{''.join(columns)}</tr><tr>{footer}</tr></table>"

    def _article(self, container_tag: str | None = None) -> str:
        # Without descriptive markup, the article can only be identified by its length.
        min_paragraphs = 1 if self._named == 1 else 3
        n_words = self._size(4 if self._named == 1 else 25, 150)
        tag = "div" if self._named == 1 and self._chance(0.05) else "p"
        parts = []
        for _ in range(self._size(min_paragraphs, 16)):
            parts.append(
                self._text(
                    tag, self._size(1, 12) if self._chance(0.2) else n_words, True
                )
            )
            parts.append(self._some(self._inset, chance=0.25))
            parts.append(
                self._some(self._chapter, lambda: self._exhibit(True), chance=0.08)
            )
            if self._named == 1:
                parts.append(
                    self._some(self._advert, self._notice, self._sidebar, chance=0.03)
                )
            parts.append(self._some(self._links, self._form, chance=0.02))
        body = "".join(parts)
        if self._chance(0.15):
            mid = len(parts) // 2
            body = "".join(
                f"<section>{''.join(half)}</section>"
                for half in (parts[:mid], parts[mid:])
            )
        if self._chance(0.3):
            body = self._box("main" if self._chance(0.6) else None, body, tag="div")

        headline = (
            self._text("h1", self._size(1, 16), True) if self._chance(0.92) else ""
        )
        if headline and self._chance(0.2):
            headline = self._linked_text("h1", self._size(3, 16))
        if headline and self._chance(0.2):
            headline = self._box("header", headline)
        closing = self._some(
            self._menu, self._footer, self._comments, chance=0.12 * self._named
        )
        if not container_tag and self._chance(0.1):
            return f"<div>{headline}{self._box('main', body + closing)}</div>"
        opening = headline + self._some(self._menu, chance=0.1)
        return self._box("main", opening + body + closing, container_tag)

    def _chapter(self) -> str:
        """Generate an article section whose id is a topic that may resemble a boilerplate hint."""
        topic = self._random.choice(
            ["related-work", "legal-history", "side-effects", "methods"]
        )
        content = self._text("h2", self._size(1, 8), True)
        for _ in range(self._size(1, 4)):
            content += self._text("p", self._size(8, 120), True)
        return f'<section id="{topic if self._named == 1 else ""}">{content}</section>'

    def _inset(self) -> str:
        def build_elements(tag: str, max_words: int) -> str:
            n_elements = self._size(2, 6)
            return "".join(
                self._text(tag, self._size(1, max_words), True)
                for _ in range(n_elements)
            )

        return self._random.choice(
            [
                self._text(self._random.choice(["h2", "h3"]), self._size(1, 10), True),
                self._text(
                    self._random.choice(["pre", "blockquote"]), self._size(3, 60), True
                ),
                self._text("span", self._size(3, 80), True),
                self._linked_text(self._random.choice(["h2", "h3"]), self._size(1, 10)),
                self._linked_text("p", self._size(2, 25)),
                f"<blockquote>{self._text('p', self._size(3, 60), True)}</blockquote>",
                f"<figure>{self._text('figcaption', self._size(2, 20), True)}</figure>",
                f"<ul>{build_elements('li', 25)}</ul>",
                f"<table><tr>{build_elements('th', 3)}</tr><tr>{build_elements('td', 8)}</tr></table>",
            ]
        )

    def _exhibit(self, is_article: bool = False) -> str:
        """Generate a table, code block or figure nested in wrapper divs."""
        cells = (
            self._text("td", self._size(1, 3), is_article)
            for _ in range(self._size(2, 3))
        )
        rows = f"<tr>{''.join(cells)}</tr>" * self._size(1, 12)
        content = self._random.choice(
            [
                f"<table>{self._text('caption', 3, is_article)}<tbody>{rows}</tbody></table>",
                self._text("pre", self._size(1, 60), is_article),
                f"<figure>{self._text('figcaption', self._size(2, 20), is_article)}</figure>",
            ]
        )
        depth = self._size(1, 3)
        return "<div>" * depth + content + "</div>" * depth

    def _header(self) -> str:
        site_name = f'<a href="/">{self._words(self._size(1, 4))}</a>'
        site_name = f"<h1>{site_name}</h1>" if self._chance(0.2) else site_name
        if self._named == 1 and self._chance(0.2):
            site_name = self._text("h1", self._size(1, 4))
        return self._box(
            "header", site_name + self._some(self._blurb, self._menu, self._form)
        )

    def _menu(self) -> str:
        return self._box("menu", self._link_list(2))

    def _links(self) -> str:
        return self._box("sidebar", self._title() + self._link_list(12))

    def _sidebar(self) -> str:
        parts = self._some(
            self._links, self._advert, self._form, self._blurb, self._blurb
        )
        return self._box("sidebar", self._title() + (parts or self._blurb()))

    def _advert(self) -> str:
        return self._box("advert", self._blurb() + self._some(self._link))

    def _notice(self) -> str:
        controls = self._some(self._link, lambda: "<button></button>")
        return self._box("notice", self._blurb() + controls)

    def _form(self) -> str:
        return self._box(
            "form", self._title() + self._blurb() + "<input><button></button>", "form"
        )

    def _footer(self) -> str:
        return self._box("footer", self._blurb() + self._some(self._blurb, self._menu))

    def _comments(self) -> str:
        author_tag = self._random.choice(["b", "div", "h4", "p", None])
        tag = self._random.choice(["div", "div", "li", "article"])
        has_hint = self._chance(0.7)
        comments = ""
        for _ in range(self._size(1, 10)):
            comment = self._text(author_tag, self._size(1, 4)) if author_tag else ""
            comment += self._text("p", self._size(3, 120)) + self._some(self._link)
            comments += self._box("comment" if has_hint else None, comment, tag)
        comments = f"<ol>{comments}</ol>" if tag == "li" else comments
        return self._box("comment", self._title() + comments + self._some(self._form))

    def _link_list(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._size(2, 9))]
        if self._chance(0.3):
            return " | ".join(links)
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(self._size(1, max_words))}</a>'

    def _title(self) -> str:
        return self._text("h3", self._size(1, 4)) if self._chance(0.5) else ""

    def _blurb(self) -> str:
        if self._named == 1 and self._chance(0.08):
            return self._exhibit()
        max_words = 90 if self._named == 1 else 35
        return self._text(
            self._random.choice(["p", "p", "span"]), self._size(2, max_words)
        )

    def _box(self, role: str | None, content: str, tag: str | None = None) -> str:
        if not tag and role in _SEMANTIC_TAGS and self._chance(self._semantic):
            tag = self._random.choice(_SEMANTIC_TAGS[role])
        has_hint = role and self._chance(self._named)
        class_name = (
            self._random.choice(HINT_KEYWORDS[role].split()) if has_hint else ""
        )
        if has_hint and self._chance(0.1):
            class_name = f"post-{class_name}"
        return f'<{tag or "div"} class="{class_name}">{content}</{tag or "div"}>'

    def _wrapped(self, content: str) -> str:
        while self._chance(0.35):
            content = f"<div class={self._random.choice(['x'] * 8 + ['with-ads'])}>{content}</div>"
        return content

    def _text(self, tag: str, n_words: int, is_article: bool = False) -> str:
        text = self._words(self._size(max(n_words // 3, 1), n_words * 2), is_article)
        while n_words > 10 and self._chance(0.2):
            text += self._random.choice([self._link(5), f"<b>{self._words(2)}</b>"])
        return f"<{tag}>{text}</{tag}>"

    def _linked_text(self, tag: str, n_words: int) -> str:
        """Generate an article block that consists of a single link."""
        return f'<{tag}><a href="/">{self._words(n_words, True)}</a></{tag}>'

    def _words(self, n_words: int, is_article: bool = False) -> str:
        return (
            (ARTICLE_LETTER if is_article else OTHER_LETTER) * self._size(2, 7) + " "
        ) * n_words

    def _some(self, *builders, chance: float = 0.4) -> str:
        return "".join(build() for build in builders if self._chance(chance))

    def _size(self, low: int, high: int) -> int:
        """Sample an integer log-uniformly from ``[low, high]``, favouring small values."""
        return round(low * (high / low) ** self._random.random())

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
