"""Extract the main text of web pages with boosted trees over the pages' blocks.

The trees judge every block by its subtree's text and link density, its tag and attribute words
and those of the blocks around it, its depth and its siblings. A block's vote weighs as much as its subtree's text. Decoding
then picks the best choice for the whole page at once: a block is dropped with all it holds, or
kept and its inner blocks decided in turn, so nothing inside a dropped block is ever kept.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.boosting import BoostedTrees
from cardflow.llm.page_layouts import loose_page, page
from cardflow.llm.page_nodes import ROOTS, Node, describe, parse

TRAINING_PAGES, LOOSE_PAGES = 500, 150


def train(pages: int = TRAINING_PAGES, loose_pages: int = LOOSE_PAGES, seed: int = 3) -> BoostedTrees:
    """Learn from made-up pages whose main text is known."""
    dice = random.Random(seed)
    rows, target = [], []
    for layout in [page] * pages + [loose_page] * loose_pages:
        nodes = parse(layout(dice))
        keep: list[int] = []
        for node in nodes:
            mark = re.search(r"keep=([01])", node.attributes)
            keep.append(int(mark[1]) if mark else keep[node.parent] if node.parent >= 0 else -1)
        known = [i for i, value in enumerate(keep) if value >= 0 and nodes[i].tag not in ROOTS]
        rows.append(describe(nodes)[0][known])
        target += [keep[i] for i in known]
    return BoostedTrees(np.vstack(rows), np.array(target, dtype=float))


def kept_blocks(nodes: list[Node], log_odds: np.ndarray, size: np.ndarray) -> list[bool]:
    """The consistent choice of blocks with the largest sum of votes."""
    votes = [0.0 if node.tag in ROOTS else float(v) for node, v in zip(nodes, log_odds * (size + 1))]
    below = [0.0] * len(nodes)
    for at in range(len(nodes) - 1, 0, -1):
        votes[at] += below[at]
        below[nodes[at].parent] += max(0.0, votes[at])
    keep = [True] * len(nodes)
    for at in range(1, len(nodes)):
        keep[at] = keep[nodes[at].parent] and (nodes[at].tag in ROOTS or votes[at] > 0)
    return keep


def page_text(nodes: list[Node], log_odds: np.ndarray, size: np.ndarray) -> str:
    """The kept blocks' text in page order. Text after an inner block starts a new line."""
    keep = kept_blocks(nodes, log_odds, size)
    runs = sorted((place, at, text) for at, node in enumerate(nodes) if keep[at] and node.tag not in ROOTS for place, text in node.runs)
    lines, last = [], None
    for _, at, text in runs:
        if at != last:
            lines.append([])
            last = at
        lines[-1].append(text)
    return "\n".join(line for line in (" ".join("".join(parts).split()) for parts in lines) if line)


def main_text(html: Column, model: BoostedTrees) -> Column:
    """The page's article without menus, adverts, comments and the like; empty for null or empty html."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        found: list[str] = []
        for first in range(0, len(pages), 256):
            parsed = [parse(value or "") for value in pages.slice(first, 256).to_pylist()]
            described = [describe(nodes) for nodes in parsed]
            odds = model.log_odds(np.vstack([rows for rows, _ in described]))
            at = 0
            for nodes, (_, size) in zip(parsed, described):
                found.append(page_text(nodes, odds[at:at + len(nodes)], size))
                at += len(nodes)
        return pa.array(found, pa.string())

    return extract(html.cast("string"))


def extracted_pages(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and its length n_chars. Repeated rows stay."""
    found = pages.select("page_id", "url", main_text(F.col("html"), train()).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
