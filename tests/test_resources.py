"""Catalog pages: resource extraction against a standard HTML parser, and target matching."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow.parquet as pq

from kpimart.operators import resources as M
from kpimart.sources import catalog

PAGE = """<html><body><ul>
<li class="resource-item">
  <h3 class="heading">Índice de Desempenho no Atendimento - SCM - 2019</h3>
</li>
<li class="resource-item item-ods">
  <h3 class="heading">Índice de Desempenho no Atendimento - SCM - 2019</h3>
  <a class="btn btn-primary" href="/b.ods">Acessar o recurso</a>
</li>
<li class="resource-item">
  <h3 class="heading">
      Índice de Desempenho no Atendimento - SCM - 2019 (versão corrigida)
  </h3>
  <a class="btn btn-primary" href="/c.ods">Acessar o recurso</a>
</li>
<li class="resource-item">
  <h3 class="heading">Índice de Desempenho no Atendimento &ndash; SMP &ndash; 2019</h3>
  <a class="btn btn-primary" href="/d.ods">Baixar</a>
  <a class="btn btn-primary" href="/e.ods?a=1&amp;b=2">Acessar o recurso</a>
</li>
<li><a href="/">Início</a></li>
</ul></body></html>"""


class _Items(HTMLParser):
    """Resource items as the standard library's HTML parser reads them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.items, self.cur, self.in_h3, self.in_a = [], None, False, None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        classes = (a.get("class") or "").split()
        if tag == "li" and "resource-item" in classes:
            self.cur = {"title": None, "h3": [], "links": []}
        elif self.cur is not None and tag == "h3" and "heading" in classes and self.cur["title"] is None:
            self.in_h3 = True
        elif self.cur is not None and tag == "a" and "btn-primary" in classes:
            self.in_a = [a.get("href"), []]

    def handle_endtag(self, tag):
        if tag == "h3" and self.in_h3:
            self.in_h3 = False
            self.cur["title"] = " ".join("".join(self.cur["h3"]).split())
        elif tag == "a" and self.in_a is not None:
            self.cur["links"].append((self.in_a[0], "".join(self.in_a[1])))
            self.in_a = None
        elif tag == "li" and self.cur is not None:
            self.items.append(self.cur)
            self.cur = None

    def handle_data(self, data):
        if self.in_h3:
            self.cur["h3"].append(data)
        if self.in_a is not None:
            self.in_a[1].append(data)


def parsed_resources(page_id, html):
    p = _Items()
    p.feed(html)
    out = []
    for pos, item in enumerate(p.items):
        href = next((h for h, text in item["links"] if "Acessar o recurso" in text), None)
        if item["title"] is not None and href is not None:
            out.append((page_id, pos, item["title"], href))
    return out


def test_hand_page(spark):
    pages = spark.createDataFrame([(1, "u", PAGE)], "page_id bigint, url string, html string")
    got = [tuple(r) for r in catalog.extract_resources(pages).orderBy("pos").collect()]
    assert got == parsed_resources(1, PAGE)
    assert got[0][1:] == (1, "Índice de Desempenho no Atendimento - SCM - 2019", "/b.ods")
    assert got[2][2:] == ("Índice de Desempenho no Atendimento – SMP – 2019", "/e.ods?a=1&b=2")
    targets = spark.createDataFrame([("SCM", "2019"), ("SMP", "2019"), ("SCM", "2019")], "service_code string, year string")
    matches = sorted(tuple(r) for r in M.match_resources(catalog.extract_resources(pages), targets).collect())
    assert matches == [("SCM", "2019", 1, "/b.ods"), ("SMP", "2019", None, None)]


def test_extraction_matches_html_parser(spark, sf01):
    table = pq.read_table(f"{sf01}/catalog_pages.parquet").to_pylist()
    expected = sorted(r for page in table for r in parsed_resources(page["page_id"], page["html"]))
    pages = spark.read.parquet(f"{sf01}/catalog_pages.parquet")
    got = sorted(tuple(r) for r in catalog.extract_resources(pages).collect())
    assert got == expected


def test_match_is_first_containing_title(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/catalog_pages.parquet")
    targets = spark.read.parquet(f"{sf01}/download_targets.parquet")
    res = sorted(tuple(r) for r in catalog.extract_resources(pages).collect())
    expected = {}
    for code, year in {tuple(r) for r in targets.collect()}:
        needle = f"Índice de Desempenho no Atendimento - {code} - {year}"
        hit = next(((p, h) for p, pos, t, h in res if needle in t), (None, None))
        expected[(code, year)] = hit
    got = {(r[0], r[1]): (r[2], r[3]) for r in M.match_resources(catalog.extract_resources(pages), targets).collect()}
    assert got == expected
    inventory = {(r[0], r[1]) for r in M.resource_inventory(catalog.extract_resources(pages)).collect()}
    assert all(re.fullmatch(r"\w+", c) and re.fullmatch(r"[0-9]{4}", y) for c, y in inventory)
