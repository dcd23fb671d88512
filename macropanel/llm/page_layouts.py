"""Generate labelled training pages in common layouts, so the extractor needs no manual labels.

Pages are filled with nonsense words so the extractor learns from structure, not vocabulary. Page
sections are marked with semantic tags, with descriptive class names, or not at all.
"""

import random
from collections.abc import Callable
from html import escape

# Semantic tag and commonly used class names for each page section.
_PAGE_SECTIONS = {
    "header": ("header", ("header", "masthead", "site-header", "topbar")),
    "menu": ("nav", ("nav", "main-menu", "navbar", "breadcrumbs")),
    "notice": ("div", ("cookie-banner", "notice", "consent", "alert")),
    "advert": ("div", ("ad", "advert", "sponsored", "promo")),
    "sidebar": ("aside", ("sidebar", "widget", "related-posts")),
    "form": ("form", ("newsletter", "search", "signup")),
    "teasers": ("section", ("related", "recommended", "more")),
    "share": ("div", ("share", "social", "tags")),
    "comments": ("section", ("comments", "discussion", "replies")),
    "comment": ("article", ("comment", "reply", "comment-body")),
    "footer": ("footer", ("footer", "site-footer", "legal")),
    "article": ("article", ("post", "content", "entry", "story")),
    "body": ("div", ("article-body", "entry-content", "text")),
    "main": ("main", ("main", "wrapper", "container", "page has-sidebar")),
}
_CALLOUT_TAGS = ("blockquote", "pre", "div")
_SYLLABLES = "ba de fi go ku la me ni po ru sa te".split()


def labelled_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    page = _PageGenerator(seed)
    return page.html() if seed % 10 else page.table_html(), "\n".join(page.main_text)


class _PageGenerator:
    def __init__(self, seed: int):
        self.main_text: list[str] = []
        self._dice = random.Random(seed)
        self._style = self._dice.choice(["tags", "names", "bare", "mixed"])
        self._paragraph = self._dice.choice(["p", "p", "p", "p", "div"])
        self._plain_tag = self._dice.choice(["div", "div", "div", "section"])
        self._has_classes = self._chance(0.6)
        self._names = {
            section: self._dice.choice(names)
            for section, (_, names) in _PAGE_SECTIONS.items()
        }

    def html(self) -> str:
        top = self._some(
            self._notice, self._header, self._menu, self._advert, self._sidebar
        )
        content = self._some(self._article, chance=0.95)
        if content:
            content = self._some(self._advert, self._notice, chance=0.2) + content
            content += self._some(
                self._share, self._teasers, self._comments, self._sidebar
            )
        if self._chance(0.5):
            content = self._part("main", content)
        bottom = self._some(
            self._advert, self._form, self._footer, self._footer, self._notice
        )
        return f"<html><head><title>x</title></head><body>{top}{content}{bottom}</body></html>"

    def table_html(self) -> str:
        sidebar = self._some(lambda: self._line(3, 30), lambda: self._links(4))
        rows = (
            [self._line(2, 8)],
            [self._links(2), self._headline() + self._passages(), sidebar],
            [self._line(3, 20, self._dice.choice(["&copy; ", ""]))],
        )
        return f"<table>{''.join('<tr><td>' + '<td>'.join(cells) for cells in rows)}</table>"

    def _headline(self) -> str:
        tag = self._dice.choice(["h1", "h1", "h1", "h1", "h2"])
        return self._some(lambda: self._kept(tag, self._words(2, 10)), chance=0.9)

    def _article(self) -> str:
        headline = self._headline()
        if self._chance(0.15):
            headline = self._part("header", headline)
        sections = [
            self._passages() for _ in range(self._dice.choice([1, 1, 1, 1, 2, 4]))
        ]
        body = "".join(
            f"<section>{html}</section>" if sections[1:] else html for html in sections
        )
        if self._chance(0.3):
            body = self._part("body", body)
        boilerplate = self._some(
            self._share, self._form, self._comments, self._footer, chance=0.12
        )
        return self._part("article", headline + body + boilerplate)

    def _passages(self) -> str:
        def render_items(wrapper: str, item_tag: str, max_words: int) -> str:
            items = self._several(
                2, 6, lambda: self._kept(item_tag, self._words(1, max_words))
            )
            return wrapper.format(items)

        def render_paragraph_with_link() -> str:
            before = self._words(0, 15)
            link = self._words(1, 6)
            after = self._prose(0, 20)
            self.main_text.append(f"{before} {link} {after}".strip())
            return f'<p>{before} <a href="/x">{link}</a> <em>{after}</em></p>'

        weights = {
            lambda: self._kept(self._paragraph, self._prose(15, 120)): 12,
            lambda: self._kept(self._paragraph, self._prose(1, 15)): 5,
            lambda: self._kept(self._paragraph, self._words(1, 60)): 2,
            lambda: self._kept(
                "p", f"{self._words(0, 20)} privacy {self._prose(1, 9)}".strip()
            ): 1,
            lambda: self._kept(self._dice.choice(["h2", "h3"]), self._words(1, 8)): 2,
            lambda: self._kept(self._dice.choice(_CALLOUT_TAGS), self._prose(4, 60)): 2,
            lambda: render_items(
                self._dice.choice(["<ul>{}</ul>", "<ol>{}</ol>"]), "li", 14
            ): 1,
            lambda: render_items("<table><tr>{}</tr></table>", "td", 3): 0.5,
            render_paragraph_with_link: 3,
            self._advert: 0.5,
        }
        count = self._dice.choice([1, 2, 4, 6, 12])
        renderers = self._dice.choices(list(weights), list(weights.values()), k=count)
        return self._kept(self._paragraph, self._prose(5, 90)) + "".join(
            fn() for fn in renderers
        )

    def _header(self) -> str:
        logo_tag = self._dice.choice(["div", "p", "h1"])
        site_name = self._dice.choice(['<a href="/">{}</a>', "{}"]).format(
            self._words(1, 3)
        )
        title = f"<{logo_tag}>{site_name}</{logo_tag}>"
        return self._part(
            "header", title + self._some(lambda: self._line(2, 9), self._menu)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _share(self) -> str:
        return self._part("share", self._links(2))

    def _teasers(self) -> str:
        def render_teaser() -> str:
            heading = self._heading(f'<a href="/x">{self._words(2, 8)}</a>')
            return self._part("article", f"{heading}<p>{self._prose(5, 30)}</p>")

        return self._part("teasers", self._several(2, 4, render_teaser))

    def _notice(self) -> str:
        prefix = self._dice.choice(["cookies ", "privacy ", ""])
        return self._part("notice", f"{self._line(6, 35, prefix)}<button>OK</button>")

    def _advert(self) -> str:
        prefix = self._dice.choice(["Sponsored ", "Advertisement ", "", ""])
        content = self._line(2, 25, prefix)
        return self._part(
            "advert", f'<a href="/x">{content}</a>' if self._chance(0.4) else content
        )

    def _sidebar(self) -> str:
        heading = self._heading(self._words(1, 3))
        body = self._some(lambda: self._line(8, 60), lambda: self._links(9), chance=0.7)
        return self._part("sidebar", heading + body)

    def _form(self) -> str:
        return self._part(
            "form", f"<label>Subscribe {self._words(1, 12)}</label><input>"
        )

    def _comments(self) -> str:
        def render_comment() -> str:
            author = self._some(
                lambda: f"<div><b>{self._words(1, 3)}</b></div>", chance=0.7
            )
            return self._part("comment", f"{author}<p>{self._prose(3, 70)}</p>")

        heading = self._some(
            lambda: self._heading(self._dice.choice(["Comments", "Your say"]))
        )
        return self._part("comments", heading + self._several(1, 6, render_comment))

    def _footer(self) -> str:
        prefix = self._dice.choice(["&copy; ", "&copy; ", ""])
        return self._part(
            "footer", self._some(lambda: self._links(3)) + self._line(3, 30, prefix)
        )

    def _part(self, section: str, content: str) -> str:
        style = self._style
        if style == "mixed":
            style = self._dice.choice(["tags", "names", "bare"])
        tag = _PAGE_SECTIONS[section][0] if style == "tags" else self._plain_tag
        css_class = (
            f"x{list(_PAGE_SECTIONS).index(section) * 'q'}"
            if style == "bare"
            else self._names[section]
        )
        has_class = tag in ("div", "section") or section == "comment"
        has_class &= style != "bare" or self._has_classes
        class_attr = f' class="{css_class}"' if has_class else ""
        return f"<{tag}{class_attr}>{content}</{tag}>"

    def _kept(self, tag: str, text: str) -> str:
        self.main_text.append(text)
        return f"<{tag}>{escape(text)}</{tag}>"

    def _heading(self, content: str) -> str:
        level = self._dice.randint(2, 4)
        return f"<h{level}>{content}</h{level}>"

    def _line(self, min_words: int, max_words: int, prefix: str = "") -> str:
        text = prefix + self._dice.choice([self._prose, self._words])(
            min_words, max_words
        )
        return f"<p>{text}</p>" if self._chance(0.6) else f"{text}<br>"

    def _links(self, max_words: int) -> str:
        wrapper, item = self._dice.choice(
            [("<ul>{}</ul>", "<li>{}</li>"), ("<p>{}</p>", "{} | ")]
        )
        link = item.format('<a href="/x">{}</a>')
        return wrapper.format(
            self._several(2, 7, lambda: link.format(self._words(1, max_words)))
        )

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words).capitalize() + "."

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._dice.randint(min_words, max_words)
        return " ".join("".join(self._dice.sample(_SYLLABLES, 3)) for _ in range(count))

    def _some(self, *renderers: Callable[[], str], chance: float = 0.5) -> str:
        return "".join(fn() for fn in renderers if self._chance(chance))

    def _several(
        self, min_count: int, max_count: int, render: Callable[[], str]
    ) -> str:
        return "".join(
            render() for _ in range(self._dice.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self._dice.random() < probability
