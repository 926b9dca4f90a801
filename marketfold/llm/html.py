"""Main text of web pages from a graphical model over the page's tree.

Every block element is a node that is content or not. What a node looks like (tag, names in its
class and id, length and links of its own text) speaks for one or the other, and parents and
children tend to agree. Messages passed up and down the tree combine both into the probability
that a block is content. All weights are counted on pages whose markup names the article.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm.common import from_texts, table, training_sample

#: Elements within a block; all others begin and end blocks of their own.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr br img".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Never text of the page.
HIDDEN = set("head script style noscript template textarea select svg math iframe object button title".split())
#: What a head may hold; anything else ends it, as its end tag may be left out.
HEAD = set("base link meta title noscript script style template".split())
ARTICLE = {"article", "main"}
FRAME = set("nav footer header aside form menu dialog".split())
#: Names in class and id attributes, by what they say of the block.
HINTS = {
    "frame": re.compile(r"\b(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookie\w*|consent|notice|alert|popup|modal|"
                        r"newsletter|subscribe|nav\w*|menu|breadcrumbs?|side ?bar|footer|header|related|share|social|"
                        r"comments?|respond|replies|login|search|pagination|copyright)\b"),
    "article": re.compile(r"\b(article|content|post|entry|story|main|body)\b"),
}
#: Least likelihood of each kind of look, whichever way a block is.
FLOORS = {"tag": 0.05, "hint": 0.02, "within": 0.001, "size": 0.1, "links": 0.05}
#: Elements whose end tag may be left out: what the next one of its kind closes, and where that stops.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"})}


class Tree(HTMLParser):
    """Blocks of a page in order: parent, tag, hint of its names, region around it, linked characters.

    A region is the outermost frame part around a block, or else the article it lies in. Forms and
    blocks with names of frame parts may also wrap the article; the articles in the fewest of them count.
    """

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.hint, self.region, self.linked = [-1], ["page"], ["none"], ["none"], [0]
        self.open: list[tuple[str, int]] = [("page", 0)]
        self.opened = Counter()
        self.runs: list[tuple[int, list[str]]] = []
        self.hidden, self.links = 0, 0
        self.wraps = [0]
        self.feed(page)
        self.close()
        least = min((w for r, w in zip(self.region, self.wraps) if r == "article"), default=0)
        self.region = ["frame" if r == "wrapped" or r == "article" and w > least else r
                       for r, w in zip(self.region, self.wraps)]

    def handle_starttag(self, tag, attrs):
        if tag == "body" or self.open[-1][0] == "head" and tag not in HEAD:
            self.handle_endtag("head")
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            elif tag not in INLINE:
                self.runs.append((-1, []))
            return
        if tag not in INLINE and tag not in HIDDEN:
            self.handle_endtag("p")
            self.close_before(tag)
            names = re.sub(r"[-_]", " ", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))).lower()
            hint = next((h for h, p in HINTS.items() if p.search(names) and tag not in ("html", "body")), "none")
            around, wraps = self.region[self.open[-1][1]], self.wraps[self.open[-1][1]]
            if around != "frame" and (tag in FRAME or hint == "frame"):
                around = "frame" if around == "article" or tag in FRAME - {"form"} else "wrapped"
                wraps += around == "wrapped"
            elif around in ("none", "wrapped") and tag in ARTICLE:
                around = "article"
            self.region.append(around)
            self.wraps.append(wraps)
            self.parent.append(self.open[-1][1])
            self.tag.append(tag)
            self.hint.append(hint)
            self.linked.append(0)
            self.open.append((tag, len(self.tag) - 1))
        else:
            self.open.append((tag, self.open[-1][1]))
        self.opened[tag] += 1
        if tag in INLINE or tag in HIDDEN:
            self.hidden += tag in HIDDEN
            self.links += tag == "a"

    def close_before(self, tag: str) -> None:
        """Close the element before ``tag`` that its start ends, such as the last item of a list."""
        ended, stops = CLOSES.get(tag, ((), ()))
        if any(self.opened[t] for t in ended):
            for t, _ in reversed(self.open):
                if t in ended:
                    self.handle_endtag(t)
                if t in ended or t in stops:
                    return

    def parse_html_declaration(self, i):
        # Sections such as <![if x]> mean nothing in a page: they are comments up to the next bracket.
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def handle_endtag(self, tag):
        if not self.opened[tag]:
            return
        while True:
            closed, _ = self.open.pop()
            self.opened[closed] -= 1
            self.hidden -= closed in HIDDEN
            self.links -= closed == "a"
            if closed == tag:
                return

    def handle_data(self, data):
        if self.open[-1][0] == "head" and data.strip():
            self.handle_endtag("head")
        if self.hidden:
            return
        node = self.open[-1][1]
        if not self.runs or self.runs[-1][0] != node:
            self.runs.append((node, []))
        self.runs[-1][1].append(data)
        self.linked[node] += len(data) if self.links else 0

    def looks(self) -> list[tuple[str, ...]]:
        """What is seen of each node, as one value for each kind of feature."""
        sizes = [0] * len(self.tag)
        for node, parts in self.runs:
            sizes[node] += len("".join(parts).strip()) if node >= 0 else 0
        return [(f"tag {t}", f"hint {h}", f"within {r}", f"size {min(len(str(n)) if n else 0, 3)}", f"links {2 * k > n > 0}")
                for t, h, r, n, k in zip(self.tag, self.hint, self.region, sizes, self.linked)]

    def named(self) -> list[bool] | None:
        """Whether each node lies in the article and in no frame part; None without an article."""
        return [r == "article" for r in self.region] if "article" in self.region else None


class Potentials:
    """Log-likelihood ratios of looks, and how likely a child is content given its parent."""

    def __init__(self):
        # Counts before any page is seen: what the names of elements and classes mean.
        self.seen = {f"tag {t}": [20.0, 1.0] for t in FRAME} | {f"tag {t}": [1.0, 20.0] for t in ARTICLE}
        self.seen |= {"hint frame": [50.0, 1.0], "hint article": [1.0, 5.0], "within frame": [90.0, 0.0],
                      "within article": [0.0, 90.0]}
        self.moves = np.array([[8.0, 2.0], [1.0, 9.0]])
        self.totals = np.array([100.0, 100.0])

    def learn(self, tree: Tree) -> None:
        if (labels := tree.named()) is None:
            return
        for i, looks in enumerate(tree.looks()):
            for x in looks:
                self.seen.setdefault(x, [1.0, 1.0])[labels[i]] += 1
            self.totals[int(labels[i])] += 1
            if i:
                self.moves[int(labels[tree.parent[i]]), int(labels[i])] += 1

    def marginals(self, tree: Tree) -> list[float]:
        """Probability of content for every node, by messages to the root and back."""
        (stay_out, enter), (leave, stay_in) = (self.moves / self.moves.sum(axis=1, keepdims=True)).tolist()
        out_total, in_total = self.totals.tolist()
        own = []
        for looks in tree.looks():
            a = b = 1.0
            for x in looks:
                if x == "within none":  # no name around a block says nothing about it
                    continue
                out, in_ = self.seen.get(x, (1.0, 1.0))
                # Single looks stay weak evidence: a tag may only not have been seen elsewhere yet.
                floor = FLOORS[x.split()[0]]
                a, b = a * (out / out_total + floor), b * (in_ / in_total + floor)
            own.append((a / (a + b), b / (a + b)))
        up, sent = list(own), [(1.0, 1.0)] * len(own)
        for i in range(len(own) - 1, 0, -1):
            a, b = up[i]
            message = (stay_out * a + enter * b, leave * a + stay_in * b)
            p = tree.parent[i]
            c, d = up[p][0] * message[0], up[p][1] * message[1]
            sent[i], up[p] = message, (c / (c + d), d / (c + d))
        belief = [up[0]]
        for i in range(1, len(own)):
            a, b = belief[tree.parent[i]]
            a, b = a / sent[i][0], b / sent[i][1]
            c, d = up[i][0] * (a * stay_out + b * leave), up[i][1] * (a * enter + b * stay_in)
            belief.append((c / (c + d), d / (c + d)))
        return [b / (a + b) for a, b in belief]


def main_text(page: str, potentials: Potentials) -> str:
    """Content blocks in page order, white space made single blanks, joined by line feeds."""
    tree = Tree(page)
    content = potentials.marginals(tree)
    blocks = (" ".join("".join(parts).split()) for node, parts in tree.runs if node >= 0 and content[node] > 0.5)
    return "\n".join(b for b in blocks if b)


def fit(pages: DataFrame, max_pages: int = 1000) -> Potentials:
    """Count potentials on at most ``max_pages`` pages, chosen by a hash.

    Only pages whose markup names the article teach anything.
    """
    potentials = Potentials()
    for row in training_sample(pages.select("page_id", "html"), "page_id", max_pages):
        potentials.learn(Tree(row["html"] or ""))
    return potentials


def extract(pages: DataFrame, potentials: Potentials, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with the main text of ``html``; null, empty and textless pages give ''."""
    shared = pages.sparkSession.sparkContext.broadcast(potentials)

    def texts(pages: list[str]) -> dict[str, np.ndarray]:
        return {"main_text": np.array([main_text(p, shared.value) for p in pages], object)}

    return from_texts(pages.select(*keep, F.col("html").alias("text")), keep, texts, "main_text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages and its length in code points."""
    pages = table(spark, folder, "pages")
    found = extract(pages, fit(pages), ["page_id", "url"]).withColumnRenamed("main_text", "text")
    return found.withColumn("n_chars", F.length("text").cast("long"))
