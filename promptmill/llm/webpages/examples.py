"""Synthetic labelled pages with common layouts, used to train the default extractor."""

from html import escape
from random import Random

from promptmill.llm.filler import random_ascii_word, random_sentences, words
from promptmill.llm.webpages.features import NAME_KEYWORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "content": "article",
}
_BOILERPLATE_PHRASES = {
    "notice": ("We use cookies", "Accept our privacy policy"),
    "advert": ("Advertisement", "Sponsored"),
    "form": ("Subscribe to our newsletter", "Sign in"),
    "comments": ("3 comments", "Reply", "Posted by a reader"),
    "extras": ("Share this",),
    "sidebar": ("Related", "Read more"),
    "footer": ("All rights reserved", "Privacy"),
}


def generate_example_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``(html, main_text)`` pairs, with one line of main text per block."""
    rng = Random(seed)
    return [_SyntheticPage(rng).build() for _ in range(count)]


class _SyntheticPage:
    """Builds a random page whose sections are identified by semantic tags, class or id names, or neither."""

    def __init__(self, rng: Random):
        self._chance = rng
        self._style = rng.choices(["semantic", "named", "bare"], [4, 3, 3])[0]
        self._main: list[str] = []

    def build(self) -> tuple[str, str]:
        before = self._parts(
            0, 4, "header", "menu", "notice", "advert", "sidebar", "form"
        )
        after = self._parts(0, 3, "comments", "sidebar", "advert", "form", "extras")
        content = (
            self._parts(0, 1, "menu", "sidebar", "advert") + self._article() + after
        )
        content = self._chance.choice(
            ["{}", "{}", "<main>{}</main>", '<div id="content">{}</div>']
        ).format(content)
        body = (
            before + content + self._parts(0, 3, "footer", "footer", "notice", "menu")
        )
        wrapper = self._chance.choices(
            ["{}", "<div>{}</div>", "<form>{}</form>"], [12, 7, 1]
        )[0]
        return f"<html><body>{wrapper.format(body)}</body></html>", "\n".join(
            self._main
        )

    def _article(self) -> str:
        rng = self._chance
        headline = (
            f"<h1>{self._keep(words(rng, 1, 12))}</h1>" if rng.random() < 0.9 else ""
        )
        if self._style == "semantic" and rng.random() < 0.15:
            headline = f"<header>{headline}</header>"
        sections = [self._section() for _ in range(rng.choice([1, 1, 1, 2, 3]))]
        wrapper = rng.choice(
            ["{}", "{}", "{}", "<section>{}</section>", "<div>{}</div>"]
        )
        body = "".join(map(wrapper.format, sections))
        if self._style != "semantic" and rng.random() < 0.15:
            return f"<div>{headline}{self._box('content', body)}</div>"
        return self._box("content", headline + body)

    def _section(self) -> str:
        rng, blocks = self._chance, []
        kinds = ["p", "div", "h2", "ul", "table", "blockquote", "pre", "link", "insert"]
        for kind in [
            "p",
            *rng.choices(kinds, [20, 1, 3, 1, 1, 1, 1, 2, 3], k=rng.randint(0, 7)),
        ]:
            if kind == "insert":
                inserts = (
                    "advert",
                    "sidebar",
                    "extras",
                    "form",
                    "comments",
                    "notice",
                    "footer",
                    "menu",
                    "hidden",
                )
                blocks.append(
                    self._parts(1, 1, *inserts) if self._style != "bare" else ""
                )
            elif kind in ("ul", "table"):
                template = "<li>{}</li>" if kind == "ul" else "<tr><td>{}</td></tr>"
                items = "".join(
                    template.format(self._keep(words(rng, 1, 9)))
                    for _ in range(rng.randint(2, 4))
                )
                blocks.append(f"<{kind}>{items}</{kind}>")
            elif kind == "link":
                plain_text, _, link_text = self._keep(words(rng, 2, 14)).rpartition(" ")
                blocks.append(f'<p>{plain_text} <a href="/">{link_text}</a></p>')
            else:
                is_short = kind == "h2" or rng.random() < 0.15
                text = (
                    words(rng, 1, 6)
                    if is_short
                    else random_sentences(rng, 1, rng.choice([1, 4, 12]))
                )
                text += " related" * (rng.random() < 0.02)
                blocks.append(
                    f"<{kind}>{self._keep(text + rng.choice(['', '', '', '.', ':']))}</{kind}>"
                )
        return "".join(blocks)

    def _parts(self, min_count: int, max_count: int, *kinds: str) -> str:
        sampled_kinds = self._chance.sample(
            kinds, self._chance.randint(min_count, max_count)
        )
        return "".join(self._box(kind, self._fringe(kind)) for kind in sampled_kinds)

    def _fringe(self, kind: str) -> str:
        rng = self._chance
        items = (
            f'<li><a href="/">{escape(words(rng, 1, 4))}</a></li>'
            for _ in range(rng.randint(1, 6))
        )
        links, label = f"<ul>{''.join(items)}</ul>", escape(words(rng, 1, 4))
        text = rng.choice(["{}", "<p>{}</p>"]).format(
            escape(random_sentences(rng, 1, rng.choice([1, 2, 6])))
        )
        if kind in _BOILERPLATE_PHRASES and rng.random() < 0.4:
            label = rng.choice(_BOILERPLATE_PHRASES[kind])
            text = f"{label}: {escape(random_sentences(rng, 1, 1))}"
        if kind == "comments":
            template = rng.choice(
                [
                    "<div><b>{}</b><p>{}</p></div>",
                    "<article>{}<p>{}</p></article>",
                    "<p>{}: {}</p>",
                ]
            )
            comments = (
                template.format(label, escape(random_sentences(rng, 1, 8)))
                for _ in range(rng.randint(1, 4))
            )
            return rng.choice(["", f"<h2>{label}</h2>", f"<h3>{label}</h3>"]) + "".join(
                comments
            )
        variants = {
            "menu": [links, links, f'<a href="/">{label}</a> &gt; {label}'],
            "header": [
                f"<h1>{label}</h1>{links}",
                f"<div>{label}</div>{text}",
                f'<a href="/">{label}</a>',
                text,
            ],
            "footer": [f"&copy; {label} {text}", links + text, text],
            "sidebar": [f"<h3>{label}</h3>{links}", f"<h2>{label}</h2>{text}", text],
        }
        return rng.choice(
            variants.get(kind, [text, text, label, f'{text} <a href="/">{label}</a>'])
        )

    def _box(self, kind: str, inner_html: str) -> str:
        rng = self._chance
        if kind == "hidden":
            return f"<div hidden>{inner_html}</div>"
        if kind == "form" and rng.random() < 0.8:
            return f"<form>{inner_html}<input></form>"
        if self._style == "semantic" and kind in _SEMANTIC_TAGS:
            return f"<{_SEMANTIC_TAGS[kind]}>{inner_html}</{_SEMANTIC_TAGS[kind]}>"
        use_random_name = self._style == "bare" or (
            kind != "content" and rng.random() < 0.1
        )
        name = (
            random_ascii_word(rng)
            if use_random_name
            else rng.choice(NAME_KEYWORDS[kind].split())
        )
        tag = rng.choice(["div", "div", "section", "td"])
        return f'<{tag} {rng.choice(["class", "id"])}="{name}">{inner_html}</{tag}>'

    def _keep(self, text: str) -> str:
        self._main.append(" ".join(text.split()))
        return escape(self._main[-1])
