"""Main text of web pages, by boosted trees over the nodes of each page.

The trees give every node the odds of being main text, from how dense its
subtree is, what its tag and attributes say, and how it stands among its
siblings.  The page is then decoded from the top: a node is main text, or
clutter, or a frame around both.  All below clutter is clutter, and inside main
text only clutter can be cut out, so no node contradicts the ones above it.

The trees are trained on pages laid out by :func:`example_page`, whose parts
are known.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.llm.dom import NAMES, Node, features, parse

TRAINING_PAGES = 600
TREES = 15
DEPTH = 5
# What it costs to cut a block without a telling name out of main text.
CUT_COST = 3.0
# These hold the whole page, main text and clutter.
FRAMES = frozenset(["html", "body"])
MAIN = "main-text-of-example"


def _words(rng: random.Random, least: int, most: int) -> str:
    letters = "etaoinshrdlucmfwypvbg"
    words = ["".join(rng.choices(letters, k=rng.randint(1, 9)))
             for _ in range(rng.randint(least, most))]
    return " ".join(words).capitalize() + rng.choice([".", ".", "", "!"])


def example_page(rng: random.Random) -> str:
    """A made-up page; text of the article carries the word MAIN.

    Parts are named by tags, by classes, or not at all, and may stand inside
    the article or beside it.
    """
    def named(group: str, inner: str, tags: str) -> str:
        tag, name = rng.choice(tags.split()), rng.choice(NAMES[group].split())
        style = rng.choice([f"{name}", f"site-{name}", f"{name}-box", f"{name} wide"])
        named_by = rng.choice(["class", "class", "id"])
        return f'<{tag} {named_by}="{style}">{inner}</{tag}>'

    def links(n: int) -> str:
        items = [f'<a href="/x">{_words(rng, 1, 5)}</a>' for _ in range(n)]
        if rng.random() < 0.6:
            return "<ul>" + "".join(f"<li>{item}</li>" for item in items) + "</ul>"
        return rng.choice([" ", " | "]).join(items)

    def prose(least: int, most: int, mark: str = "") -> str:
        return "".join(f"<p>{mark}{_words(rng, 1, rng.choice([3, 15, 60, 150]))}</p>"
                       for _ in range(rng.randint(least, most)))

    makers = {
        "navigation": lambda: named("navigation", links(rng.randint(2, 12)), "nav div ul"),
        "header": lambda: named("header", rng.choice([links(3), _words(rng, 1, 8)]), "header div"),
        "footer": lambda: named("footer", _words(rng, 2, 20) + links(rng.randint(0, 4)),
                                "footer div"),
        "sidebar": lambda: named("sidebar", f"<h3>{_words(rng, 1, 4)}</h3>" + rng.choice(
            [links(5), prose(1, 3)]), "aside div section"),
        "notice": lambda: named("notice", rng.choice([prose(1, 2), _words(rng, 5, 30)]),
                                "div section"),
        "advert": lambda: named("advert", rng.choice([_words(rng, 2, 30), prose(1, 2), links(2)]),
                                "div aside p"),
        "form": lambda: rng.choice(["<form>", '<form class="search">']) + _words(rng, 1, 8)
        + "<input type=text><button>" + _words(rng, 1, 2) + "</button></form>",
        "comment": lambda: named("comment", f"<h3>{_words(rng, 1, 3)}</h3>" + "".join(
            named("comment", prose(1, 2), "div li article") for _ in range(rng.randint(1, 6))),
            "div section"),
        "share": lambda: named("share", links(3), "div ul"),
    }

    def some(names: list[str], chance: float) -> str:
        return "".join(makers[name]() for name in names if rng.random() < chance)

    parts = [f"<h1>{MAIN} {_words(rng, 2, 12)}</h1>"] if rng.random() < 0.9 else []
    for _ in range(rng.choice([1, 3, 6, 10, 20])):
        mark = f"{MAIN} "
        parts.append(rng.choices([
            prose(1, 4, mark), f"<h2>{mark}{_words(rng, 1, 8)}</h2>",
            "<ul>" + "".join(f"<li>{mark}{_words(rng, 1, 15)}</li>" for _ in range(4)) + "</ul>",
            f"<blockquote>{prose(1, 2, mark)}</blockquote>",
            some(["advert", "share", "notice", "form", "sidebar"], 0.4)], [6, 2, 1, 1, 1])[0])
    if rng.random() < 0.1:
        return rng.choice(["{}", "<body>{}</body>", "<div>{}</div>"]).format(
            rng.choice([prose(1, 3, f"{MAIN} "), f"{MAIN} {_words(rng, 1, 60)}"]))
    article = rng.choice(["<article>{}</article>", "<main><article>{}</article></main>",
                          "<main>{}</main>", '<div class="content">{}</div>',
                          '<div id="post-body">{}</div>', "<div>{}</div>",
                          '<section class="entry">{}</section>']).format("".join(parts))
    before = some(["notice", "header", "navigation", "advert", "form", "sidebar"], 0.45)
    after = some(["share", "comment", "sidebar", "advert", "form", "notice", "footer"], 0.45)
    body = before + article + after
    if rng.random() < 0.4:
        body = f'<div class="{rng.choice(["wrapper", "page", "container", "layout"])}">{body}</div>'
    return f"<html><head><title>{_words(rng, 1, 6)}</title></head><body>{body}</body></html>"


def labelled_nodes(page: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of an example's nodes that are all main text (1) or hold none (0)."""
    nodes = parse(page)
    texts = [node.text() for node in nodes]
    marked = [MAIN in text for text in texts]
    clutter = [bool(text) and MAIN not in text for text in texts]
    lengths = [len(text.replace(MAIN, "").strip()) for text in texts]
    for i in range(len(nodes) - 1, 0, -1):
        marked[nodes[i].parent] |= marked[i]
        clutter[nodes[i].parent] |= clutter[i]
    pure = np.array(marked) != np.array(clutter)
    return features(nodes, lengths)[pure], np.array(marked, int)[pure]


@dataclass(frozen=True)
class Trees:
    """Boosted regression trees as arrays of nodes, a row per tree; leaves point to themselves."""

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def log_odds(self, table: np.ndarray) -> np.ndarray:
        tree = np.arange(len(self.feature))
        at = np.zeros((len(table), len(tree)), np.int64)
        row = np.arange(len(table))[:, None]
        for _ in range(DEPTH):
            low = table[row, self.feature[tree, at]] <= self.limit[tree, at]
            at = np.where(low, self.left[tree, at], self.right[tree, at])
        return 2 * self.value[tree, at].sum(axis=1)


def _tree(lines: list[str], weight: float) -> list[list[float]]:
    """Nodes (feature, limit, left, right, value) from the printed form of a tree."""
    nodes: list[list[float]] = []

    def read() -> int:
        line, me = lines.pop(0).strip(), len(nodes)
        if line.startswith("Predict:"):
            nodes.append([0, 0, me, me, weight * float(line.split(":")[1])])
            return me
        number, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        nodes.append([int(number), float(limit), 0, 0, 0])
        nodes[me][2] = read()
        lines.pop(0)  # Else
        nodes[me][3] = read()
        return me

    read()
    return nodes


def train(spark: SparkSession, pages: int = TRAINING_PAGES, seed: int = 1) -> Trees:
    """Boosted trees from ``pages`` example pages."""
    rng = random.Random(seed)
    tables, labels = zip(*[labelled_nodes(example_page(rng)) for _ in range(pages)])
    cells = zip(np.concatenate(labels).astype(float).tolist(), np.concatenate(tables).tolist())
    rows = spark.createDataFrame(list(cells), "label double, cells array<double>").select(
        "label", array_to_vector("cells").alias("features"))
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=seed,
                          cacheNodeIds=False).fit(rows)
    trees = [_tree(tree.toDebugString.strip().split("\n")[1:], weight)
             for tree, weight in zip(model.trees, model.treeWeights)]
    most = max(map(len, trees))
    cells = np.array([tree + [[0, 0, 0, 0, 0]] * (most - len(tree)) for tree in trees])
    return Trees(cells[..., 0].astype(int), cells[..., 1], cells[..., 2].astype(int),
                 cells[..., 3].astype(int), cells[..., 4])


def main_nodes(nodes: list[Node], odds: np.ndarray) -> list[bool]:
    """Nodes that are main text in the best reading of the page without contradictions."""
    n = len(nodes)
    whole = [i == 0 or node.tag in FRAMES for i, node in enumerate(nodes)]
    odds = odds.tolist()
    for i, node in enumerate(nodes):
        # Text that fills a block alone goes with the block.
        if i and not node.tag and nodes[node.parent].children == 1:
            odds[node.parent] += odds[i]
            odds[i] = 0.0
    costs = [0.0 if node.groups else CUT_COST for node in nodes]
    # Best totals below a node, if it is main text, clutter, or a frame of both.
    main = [-1e9 if all_ else odd for all_, odd in zip(whole, odds)]
    clutter = [-1e9 if all_ else -odd for all_, odd in zip(whole, odds)]
    frame = [0.0] * n
    for i in range(n - 1, 0, -1):
        up = nodes[i].parent
        main[up] += max(main[i], clutter[i] - costs[i])
        clutter[up] += clutter[i]
        frame[up] += max(main[i], clutter[i], frame[i] if nodes[i].children else clutter[i])
    state = [""] * n
    for i in range(n):
        above = state[nodes[i].parent] if i else "frame"
        if above == "clutter":
            state[i] = "clutter"
        elif above == "frame" and nodes[i].children and frame[i] > max(main[i], clutter[i]):
            state[i] = "frame"
        else:
            cost = costs[i] if above == "main" else 0.0
            state[i] = "main" if main[i] >= clutter[i] - cost else "clutter"
    return [x == "main" for x in state]


def main_text(page: str | None, trees: Trees) -> str:
    """Blocks of main text in page order, joined by an empty line; empty if there are none."""
    nodes = parse(page)
    texts = [node.text() for node in nodes]
    if not any(texts):
        return ""
    chosen = main_nodes(nodes, trees.log_odds(features(nodes, [len(text) for text in texts])))
    return "\n\n".join(text for text, main in zip(texts, chosen) if main and text)


def extracted(page: Column, trees: Trees, spark: SparkSession) -> Column:
    """The main text of each page; null and empty pages have an empty one.

    A page is read whole, in time and memory that follow its length.  An empty
    table gives an empty one.
    """
    shared = spark.sparkContext.broadcast(trees)

    @F.pandas_udf("string")
    def of_pages(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(page, shared.value) for page in pages], dtype=object)
    return of_pages(page)


def extract_pages_table(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the pages table."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    text = extracted(F.col("html"), train(spark), spark)
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
