"""Synthetic labelled pages for unlabelled crawls: placeholder articles surrounded by typical site boilerplate."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from millrace.llm.html.dom import (
    COMMENT_WORDS,
    CONTENT_WORDS,
    BOILERPLATE_WORDS,
    HEADER_WORDS,
)

# Class names with no semantic meaning, and wrapper class names that only look semantic.
NEUTRAL_NAMES = "block box col container grid inner item panel row section wrap".split()
MISLEADING_NAMES = "content-sidebar-wrap has-sidebar header-fixed no-ads page site-content with-nav".split()


def generate_synthetic_pages(spark: SparkSession, count: int) -> DataFrame:
    """Generate ``count`` deterministic ``(html, main_text)`` rows."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [Layout(seed).page() for seed in batch["id"].to_pylist()]
            )

    return spark.range(count).mapInArrow(
        generate_batches, "html string, main_text string"
    )


class Layout:
    """A random site layout whose sections are marked with semantic tags, class names, both or neither."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.tagged = self.random.choice([0, 0, 0.6, 1, 1])
        self.named = self.random.choice([0, 0.6, 1, 1])
        self.paragraph_tag = self.random.choice(["p"] * 6 + ["div"] * 3 + [""])
        self.wrapper = self.random.choice(
            ["{}"] * 8 + ["<div>{}</div>", "<div class=text><div>{}</div></div>"]
        )
        self.subheaded = self.random.choice([0, 0, 0.4, 1])
        self.main_blocks: list[str] = []

    def page(self) -> dict[str, str]:
        """Generate a page and return its ``html`` and ``main_text``."""
        boilerplate_prob = self.random.choice([0, 0.2, 0.4, 0.6, 0.9, 0.9, 0.9])
        content = self._some(boilerplate_prob / 3, self._menu, self._advert)
        if max(self.named, self.tagged) < 1 or self._chance(0.88):
            content += self._article(boilerplate_prob) + self._some(
                boilerplate_prob / 2, self._comments
            )
        else:
            content += self._some(0.6, self._menu, self._footer) + self._some(
                0.15, self._sidebar, self._notice
            )
        content += self._some(
            boilerplate_prob / 2, self._teasers, self._advert, self._form
        )
        content = (
            self._part("main", CONTENT_WORDS, content)
            if self._chance(0.35)
            else content
        )
        columns = [
            self._some(boilerplate_prob / 3, self._sidebar),
            content,
            self._some(boilerplate_prob, self._sidebar),
        ]
        top = self._some(boilerplate_prob, self._header, self._menu) + self._some(
            boilerplate_prob / 2, self._notice, self._advert
        )
        bottom = self._some(boilerplate_prob, self._footer) + self._some(
            boilerplate_prob / 4, self._notice
        )
        if self._chance(0.12):
            body = f"<table><tr><td>{top}<tr><td>{'<td>'.join(columns)}<tr><td>{bottom}</table>"
        else:
            body = self._wrapped(top + self._wrapped("".join(columns)) + bottom)
        html = f"<form>{body}</form>" if self._chance(0.04) else body
        return {"html": html, "main_text": "\n\n".join(self.main_blocks)}

    def _inset(self, probability: float, *builders: Callable[[], str]) -> str:
        """Generate in-article boilerplate. Semantic class names are forced, as it is otherwise indistinguishable."""
        original_named, self.named = self.named, 1
        html, self.named = self._some(probability, *builders), original_named
        return html

    def _article(self, boilerplate_prob: float) -> str:
        header = (
            self._main(self.random.choice(["h1"] * 5 + ["h2"]), 1, 14)
            if self._chance(0.75)
            else ""
        )
        if header and self._chance(boilerplate_prob / 3):
            header += self._part(
                "",
                ["author", "byline", "meta"],
                self._words(2, 6) + self._link(),
                always=True,
            )
        if header and self._chance(0.2):
            header = self._part("header", ["entry-header", "post-head"], header)
        max_sections, max_paragraphs = self.random.choice(
            [(1, 40), (3, 20), (5, 12), (30, 2)]
        )
        sections = [
            self._section(boilerplate_prob, max_paragraphs)
            for _ in range(self._count(1, max_sections))
        ]
        if len(sections) > 1 and self._chance(0.8):
            tag, ad_prob = self.random.choice(["section", "div"]), self.random.choice(
                [0, 0.7]
            )
            class_attr = self._name(
                self.random.choice([CONTENT_WORDS, NEUTRAL_NAMES]), always=tag == "div"
            )
            sections = [
                f"<{tag}{class_attr}>{section}</{tag}>"
                + self._inset(ad_prob, self._advert)
                for section in sections
            ]
        body = "".join(sections)
        body = self._part("", CONTENT_WORDS, body) if self._chance(0.4) else body
        footer = self._some(boilerplate_prob / 4, self._menu, self._teasers, self._form)
        footer += self._inset(boilerplate_prob / 6, self._comments, self._footer)
        tag, class_names = (
            ("article", CONTENT_WORDS) if self._chance(0.7) else ("", NEUTRAL_NAMES)
        )
        if self._chance(0.1):
            return header + self._part(tag, class_names, body + footer)
        return (
            header + body + footer
            if self._chance(0.1)
            else self._part(tag, class_names, header + body + footer)
        )

    def _section(self, boilerplate_prob: float, max_paragraphs: int) -> str:
        blocks = (
            [self._main(self.random.choice(["h2", "h3"]), 1, 9)]
            if self._chance(self.subheaded)
            else []
        )
        max_words = self.random.choice([8, 60, 150, 150, 400])
        for _ in range(self._count(1, max_paragraphs)):
            paragraph = self._main(
                self.paragraph_tag, self.random.choice([1, max_words // 5]), max_words
            )
            blocks.append(self.wrapper.format(paragraph))
            blocks.append(
                self._some(0.03, self._list, self._list, self._quotation, self._table)
            )
            blocks.append(
                self._inset(
                    boilerplate_prob / 30,
                    self._advert,
                    self._advert,
                    self._teasers,
                    self._form,
                    self._notice,
                )
            )
        return "".join(blocks)

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate and record a main text block, in which a few words may be emphasised or linked."""
        self.main_blocks.append(self._words(min_words, max_words))
        words = self.main_blocks[-1].split()
        for index in self.random.sample(
            range(len(words)), int(len(words) * self.random.choice([0, 0, 0.05, 0.3]))
        ):
            words[index] = self.random.choice(
                ['<a href="/">{}</a>', "<b>{}</b>", "{}<br>"]
            ).format(words[index])
        return (
            f"<{tag}>{' '.join(words)}</{tag}>" if tag else " ".join(words) + "<br><br>"
        )

    def _list(self) -> str:
        return f"<ul>{self._times(2, 8, lambda: self._main('li', 1, 40))}</ul>"

    def _quotation(self) -> str:
        outer_tag, inner_tag = self.random.choice(
            [
                ("blockquote", "p"),
                ("blockquote", ""),
                ("pre", ""),
                ("figure", "figcaption"),
            ]
        )
        return f"<{outer_tag}>{self._main(inner_tag, 3, 80)}</{outer_tag}>"

    def _table(self) -> str:
        rows = self._times(
            1, 5, lambda: "<tr>" + self._times(2, 3, lambda: self._main("td", 1, 15))
        )
        return f"<table>{rows}</table>"

    def _menu(self) -> str:
        wrapper, template = self.random.choice(
            [("<ul>{}</ul>", "<li>{}</li>"), ("{}", "{} | "), ("{}", "<div>{}</div>")]
        )
        items = self._times(1, 10, lambda: template.format(self._link()))
        label = self._some(0.2, lambda: " " + self._words(1, 5))
        return self._part(
            "nav",
            ["breadcrumb", "menu", "nav", "share", "tags"],
            wrapper.format(items) + label,
        )

    def _header(self) -> str:
        title = self.random.choice(["<h1>{}</h1>", "<div>{}</div>", "{}"])
        title = title.format(self._link() if self._chance(0.6) else self._words(1, 4))
        return self._part(
            "header",
            HEADER_WORDS,
            title + self._some(0.4, self._remark, self._menu, self._form),
        )

    def _footer(self) -> str:
        return self._part(
            "footer",
            BOILERPLATE_WORDS,
            self._some(0.4, self._menu, self._prose) + self._remark(),
        )

    def _sidebar(self) -> str:
        widget_prob = self.random.choice([0.15, 0.4])
        widgets = self._some(
            widget_prob, self._heading, self._remark, self._link, self._prose
        )
        widgets += self._some(
            widget_prob, self._menu, self._teasers, self._advert, self._form
        )
        return self._part("aside", BOILERPLATE_WORDS, widgets or self._remark())

    def _advert(self) -> str:
        content = self._link(20) if self._chance(0.3) else self._remark(60)
        return self._part(
            self.random.choice(["", "", "aside"]),
            BOILERPLATE_WORDS,
            content,
            always=self._chance(0.7),
        )

    def _notice(self) -> str:
        content = self._remark(90) + self._some(
            0.5, self._link, lambda: "<button>OK</button>"
        )
        return self._part(
            "", [*BOILERPLATE_WORDS, *HEADER_WORDS], content, always=self._chance(0.7)
        )

    def _form(self) -> str:
        return f"<form>{self._some(0.6, self._heading, self._remark)}<label>{self._words(1, 4)}</label><input></form>"

    def _teasers(self) -> str:
        template = self.random.choice(
            [
                "<li>{}</li>",
                "<div><h3>{}</h3><p>{}</p></div>",
                "<article><h3>{}</h3>{}</article>",
            ]
        )
        items = self._times(
            1, 6, lambda: template.format(self._link(10), self._words(6, 40))
        )
        return self._part(
            "aside", BOILERPLATE_WORDS, self._some(0.7, self._heading) + items
        )

    def _comments(self) -> str:
        tag = self.random.choice(["div", "div", "li", "article"])
        class_attr = self._name(COMMENT_WORDS)
        author = self.random.choice(
            ["<div>{}</div>", "<b>{}</b>", "<h4>{}</h4>", '<a href="/">{}</a>', ""]
        )
        body = self.random.choice(
            ["{}", "{}", f"<div{self._name(CONTENT_WORDS)}>{{}}</div>"]
        )

        def build_comment() -> str:
            return f"<{tag}{class_attr}>{author.format(self._words(1, 4))}{body.format(self._prose())}</{tag}>"

        thread = (
            self._some(0.6, self._heading)
            + self._times(1, 9, build_comment)
            + self._some(0.3, self._form)
        )
        return self._part("section", COMMENT_WORDS, thread)

    def _part(
        self, tag: str, class_names: list[str], content: str, always: bool = False
    ) -> str:
        """Wrap ``content`` using this site's level of semantic markup. ``always`` forces a semantic class name."""
        tag = tag if tag and self._chance(self.tagged) else "div"
        return f"<{tag}{self._name(class_names, always)}>{f'<div>{content}</div>' if self._chance(0.15) else content}</{tag}>"

    def _name(self, class_names: list[str], always: bool = False) -> str:
        if always or self._chance(self.named):
            return f' class="{self.random.choice(class_names)}{self.random.choice(["", "", "", "-box", "-content"])}"'
        return self.random.choice(
            [
                "",
                f' class="{self.random.choice(NEUTRAL_NAMES)}"',
                f' class="x{self._count(1, 99)}"',
            ]
        )

    def _wrapped(self, content: str) -> str:
        while self._chance(0.4):
            content = f'<div class="{self.random.choice(NEUTRAL_NAMES + MISLEADING_NAMES)}">{content}</div>'
        return content

    def _heading(self) -> str:
        return f"<h3>{self._words(1, 4)}</h3>"

    def _prose(self) -> str:
        return self._times(1, 2, lambda: f"<p>{self._words(5, 160)}</p>")

    def _remark(self, max_words: int = 30) -> str:
        return self.random.choice(["{}", "<p>{}</p>"]).format(self._words(2, max_words))

    def _link(self, max_words: int = 3) -> str:
        return f' <a href="/">{self._words(1, max_words)}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        max_words *= 8 if max_words > 20 and self._chance(0.1) else 1
        return " ".join(
            self.random.randbytes(self.random.randint(1, 4)).hex()
            for _ in range(self._count(min_words, max_words))
        )

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _times(self, min_count: int, max_count: int, builder: Callable[[], str]) -> str:
        return "".join(builder() for _ in range(self._count(min_count, max_count)))

    def _count(self, min_count: int, max_count: int) -> int:
        """Sample an integer log-uniformly from the inclusive range, favouring small values."""
        return int(min_count * ((max_count + 1) / min_count) ** self.random.random())

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability
