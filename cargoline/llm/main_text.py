"""Main text of web pages, by agreement between the pages of a host.

Every page scores its containers: readable text counts for one, links and page
furniture in it against it. It then votes for the path of its best container, written as
tags and class names without numbers. Pages of a host share few templates, so the paths
with many votes are where its articles are. Each page is read again and gives the text of
its container at a winning path, also where its own score would have misled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoline.llm.hot_keys import join_facts
from cargoline.llm.page_blocks import Page
from cargoline.llm.storage import stored

# Elements that can hold an article, and how much a character in them counts.
CONTAINERS = {"html": 1.0, "body": 1.0, "div": 1.0, "section": 1.0, "td": 1.0, "center": 1.0, "main": 1.5, "article": 2.0}
# What a menu, an advert and the like in a container cost it, in characters.
FURNITURE_COST = 25
# A container beats the one around it unless that has over this times its text.
INNER_GAIN = 1.1
# What holding the page's main heading is worth.
HEADING_GAIN = 1.3
# A path wins with at least one in this many of its host's votes, so a host has at most as many winners.
WINNING_PART = 10


def scores(page: Page, furniture: list[bool]) -> dict[int, float]:
    """The score of every container with readable text outside page furniture."""
    n = len(page.parent)
    clean, against = [0] * n, [0] * n
    for node, text, linked in page.texts:
        if 2 * linked < len(text):
            clean[node] += len(text)
        against[node] += linked
    heading = [tag == "h1" for tag in page.tag]
    for i in range(n - 1, 0, -1):
        around = page.parent[i]
        clean[around] += 0 if furniture[i] else clean[i]
        against[around] += FURNITURE_COST if furniture[i] else against[i]
        heading[around] |= heading[i] and not furniture[i]
    # How much a character counts; nothing inside furniture.
    worth = [1.0] * n
    for i in range(1, n):
        around = page.parent[i]
        worth[i] = 0 if furniture[i] else worth[around] if clean[i] == clean[around] else min(worth[around] * INNER_GAIN, 100)
    gain = lambda i: worth[i] * CONTAINERS[page.tag[i]] * (HEADING_GAIN if heading[i] else 1)
    return {i: clean[i] * gain(i) - against[i] for i in range(n) if clean[i] and worth[i] and page.tag[i] in CONTAINERS}


def best(found: dict[int, float]) -> int:
    """The container with the highest score; the innermost of equals."""
    return max(found, key=lambda node: (found[node], node))


def text_of(page: Page, furniture: list[bool], node: int) -> str:
    """All blocks of a container but for page furniture, one a line. Articles in a row count as one."""
    same = lambda i: page.tag[i] == "article" and page.parent[i] == page.parent[node] and page.label[i] == page.label[node]
    wanted = [False] * len(page.parent)
    for i in range(node, len(wanted)):
        wanted[i] = i == node or not furniture[i] and (same(i) or i > 0 and wanted[page.parent[i]])
    return "\n".join(text for i, text, _ in page.texts if wanted[i])


def best_path(html: str | None) -> str | None:
    """Path of the container that looks most like the article; null if the page has no readable text."""
    page = Page(html or "")
    found = scores(page, page.furniture())
    return page.path(best(found)) if found else None


def extract(html: str | None, shares: dict[str, float]) -> str:
    """The main text, from the best container at a winning path, or from the best of all if the page has none of these."""
    page = Page(html or "")
    furniture = page.furniture()
    found = scores(page, furniture)
    agreed = {}
    if shares:
        ends = {path.rpartition("/")[2] for path in shares}
        for i, score in found.items():
            if page.label[i] in ends or i == 0:
                agreed[i] = max(score, 1) * shares.get(page.path(i), 0)
    if not any(agreed.values()):
        agreed = found
    return text_of(page, furniture, best(agreed)) if agreed else ""


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [best_path(html) for html in batch.column("html").to_pylist()]
        yield pa.record_batch([batch.column("host"), pa.array(paths, pa.string())], names=["host", "path"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total = batch.column("n_pages").to_pylist()
        winners = batch.column("winners").to_pylist()
        shares = [{w["path"]: w["votes"] / n for w in won or []} for n, won in zip(total, winners)]
        texts = [extract(html.as_py(), s) for html, s in zip(batch.column("html"), shares)]
        yield pa.record_batch([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], names=["id", "url", "text"])


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article of every page: its id, url and ``text``.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments. Character references are decoded; white space inside a
    block becomes one space, and blocks are joined by line breaks. The text is empty if
    the html is null or has nothing to read. Pages without a host in their url are
    judged on their own. Rows with a null or repeated id are pages like any other.
    """
    host = F.regexp_extract(F.lower(url_col), r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), F.when(host != "", host).alias("host"))
    votes = stored(rows.select("host", "html").mapInArrow(_votes, "host string, path string").groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes")), "main_text/votes")
    hosts = stored(votes.groupBy("host").agg(F.sum("votes").alias("n_pages")), "main_text/hosts")
    won = join_facts(votes, hosts, "host", "n_pages").where("host is not null and path is not null").where(F.col("votes") * WINNING_PART >= F.col("n_pages"))
    winners = won.groupBy("host").agg(F.collect_list(F.struct("path", "votes")).alias("winners"))
    facts = stored(hosts.join(winners.withColumnRenamed("host", "with_winners"), F.col("host") == F.col("with_winners"), "left").drop("with_winners"), "main_text/facts")
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    found = join_facts(rows, facts, "host", "n_pages").select("id", "url", "html", "n_pages", "winners")
    return found.mapInArrow(_texts, f"id {types['id']}, url {types['url']}, text string").select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
