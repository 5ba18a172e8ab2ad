"""Data augmentation for the extractor: real paragraphs rendered in random page layouts.

Pages that can be labelled from their semantic tags need a model the least, and often share a few
templates. Random layouts add labelled pages built from plain ``div`` elements, with informative,
misleading or no class names, and with boilerplate inside the article. Every region samples from the
same paragraphs, which forces the model to learn from structure rather than wording.
"""

import html
from collections.abc import Sequence
from random import Random

from boxwright.llm.html_blocks import MAIN_ATTRIBUTE, QUALIFIERS, REGION_KEYWORDS

_SEMANTIC_TAGS = {
    "article": "article",
    "main": "main",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_ALT_PARAGRAPH_TEMPLATES = ["<div>{}</div>", '<div class="text"><p>{}</p></div>']
_PLACEHOLDER_TEXT = (
    "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor."
)


class SyntheticPage:
    """A randomly generated page whose main content is labelled with ``MAIN_ATTRIBUTE``."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        self._paragraphs = paragraphs or [_PLACEHOLDER_TEXT]
        self._random = Random(seed)
        # Probabilities that a region is identified by a semantic tag or, failing that, by a class.
        self._by_tag, self._by_class = self._random.choice(
            [(1, 1), (0.5, 0.8), (0, 1), (0, 0.1)]
        )
        self._paragraph = self._random.choice(
            ["<p>{}</p>"] * 6 + _ALT_PARAGRAPH_TEMPLATES
        )

    def page(self) -> str:
        """Generate the page's HTML."""
        top = self._some(0.6, "notice", "header", "menu", "advert")
        content = self._some(0.2, "menu", "advert", "notice") + self._article()
        content += self._some(0.4, "sidebar", "comments", "form")
        content = self._part("main", content) if self._chance(0.5) else content
        body = (
            self._some(0.2, "sidebar") + content + self._some(0.4, "sidebar", "advert")
        )
        body = self._part("main", body) if self._chance(0.2) else body
        return f"<body>{top}{body}{self._some(0.9, 'footer')}{self._some(0.2, 'notice')}</body>"

    def _article(self) -> str:
        headline = self._leaf("h1", 10, MAIN_ATTRIBUTE) if self._chance(0.9) else ""
        if self._chance(0.2):
            headline = self._part("header", headline)
        parts = []
        for _ in range(self._random.choice([0, 1, 2, 4, 7, 12])):
            parts.append(self._prose())
            parts.append(
                self._some(
                    0.03, "advert", "sidebar", "form", "notice", "menu", "hidden"
                )
            )
        body = "".join(parts)
        body = (
            f'<div class="{self._misleading(1)}">{body}</div>'
            if self._chance(0.3)
            else body
        )
        return self._part(
            "article", headline + body + self._some(0.15, "footer", "comments")
        )

    def _prose(self) -> str:
        match self._random.randrange(14):
            case 0:
                return self._leaf(
                    self._random.choice(["h2", "h3", "h4"]), 6, MAIN_ATTRIBUTE
                )
            case 1:
                tag = self._random.choice(["ul", "ol"])
                return f"<{tag} {MAIN_ATTRIBUTE}>{self._leaf('li', 12)}{self._leaf('li', 12)}</{tag}>"
            case 2:
                return self._leaf(
                    self._random.choice(["blockquote", "pre", "div"]),
                    80,
                    MAIN_ATTRIBUTE,
                )
            case 3:
                cells = self._leaf("th", 3) + self._leaf("td", 5)
                return f"<table {MAIN_ATTRIBUTE}><tr>{cells}</tr></table>"
            case 4:
                return f"<p {MAIN_ATTRIBUTE}>{self._text(12)} {self._link(6)} {self._text(12)}</p>"
            case 5:
                return f"<section {MAIN_ATTRIBUTE}>{self._leaf('h2', 6)}{self._leaf('p', 400)}</section>"
        text = self._text(self._random.choice([4, 400, 400, 400]))
        return self._paragraph.replace(">", f" {MAIN_ATTRIBUTE}>", 1).format(text)

    def _clutter(self, region: str) -> str:
        item_range = range(self._random.randint(1, 4))
        links = f"<ul>{''.join(f'<li>{self._link(5)}</li>' for _ in item_range)}</ul>"
        snippet = self._leaf("p", 40) if self._chance(0.6) else self._text(40)
        title = self._leaf(self._random.choice(["h2", "h3", "h4"]), 4) * self._chance(
            0.6
        )
        if region == "comments":
            tag = "article" if self._chance(self._by_tag / 3) else "div"
            posts = (
                f"<{tag}>{self._leaf('div', 3)}{self._leaf('p', 90)}</{tag}>"
                for _ in item_range
            )
            return self._part(region, title + "".join(posts))
        menu = self._part("menu", links) if self._chance(0.5) else links
        variants = {
            "menu": [links, " | ".join(self._link(2) for _ in item_range)],
            "header": [
                self._leaf(self._random.choice(["h1", "div"]), 3) + menu,
                snippet,
            ],
            "footer": [
                f"&copy; {self._text(12)} {self._link(3)}",
                links + snippet,
                snippet,
            ],
            "sidebar": [title + links, title + snippet, title + snippet + links],
            "form": [
                snippet + self._leaf("button", 2),
                self._leaf("label", 4) + "<input>",
            ],
        }
        return self._part(region, self._random.choice(variants.get(region, [snippet])))

    def _part(self, region: str, content: str) -> str:
        extra_class = self._misleading(0.8) if region in ("article", "main") else ""
        if (tag := _SEMANTIC_TAGS.get(region)) and self._chance(self._by_tag):
            return f'<{tag} class="{extra_class}">{content}</{tag}>'
        is_named = region == "hidden" or self._chance(self._by_class)
        class_names = (
            REGION_KEYWORDS[region].split()
            if is_named
            else [f"box{n}" for n in range(99)]
        )
        class_name = self._random.choice(class_names)
        tag = self._random.choice(["div", "div", "div", "section", "td"])
        markup = f'<{tag} class="{class_name} {extra_class}">{content}</{tag}>'
        return f"<table><tr>{markup}</tr></table>" if tag == "td" else markup

    def _misleading(self, qualifier_probability: float) -> str:
        """Return a class name mentioning a random region 30% of the time, else an empty string."""
        keyword = self._random.choice(" ".join(REGION_KEYWORDS.values()).split())
        name = (
            f"{self._random.choice(QUALIFIERS)}-{keyword}"
            if self._chance(qualifier_probability)
            else keyword
        )
        return name * self._chance(0.3)

    def _some(self, probability: float, *regions: str) -> str:
        return "".join(
            self._clutter(region) for region in regions if self._chance(probability)
        )

    def _leaf(self, tag: str, max_words: int, attributes: str = "") -> str:
        return f"<{tag} {attributes}>{self._text(max_words)}</{tag}>"

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._text(max_words)}</a>'

    def _text(self, max_words: int) -> str:
        n_words = self._random.randint(1, max_words)
        words = self._random.choice(self._paragraphs).split(" ", n_words)
        return html.escape(" ".join(words[:n_words]))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
