"""Extraction on the saved pages against a plain regular-expression reading.

The shop's pages are regular enough that a few patterns recover the same
fields; the parser must agree with them on every page.
"""

import html as H
import re

import duckdb
import pytest

from folio.operators import extract as X

BASE = "https://www.bookshop.example"


def text_of(fragment):
    return H.unescape(re.sub(r"<[^>]+>", "", fragment))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_detail_fields_match_patterns(folder):
    compiled = X._CompiledProfile(X.SHOP_PROFILE)
    pages = duckdb.sql(f"select html from '{folder}/book_pages.parquet'").fetchall()
    for (page,) in pages:
        rec = compiled.extract(page)
        m = re.search(r'<a class="biblio_book_author__link"[^>]*>(.*?)</a>', page, re.S)
        assert rec["author"] == (text_of(m.group(1)) if m else None)
        m = re.search(r'<h1 itemprop="name">(.*?)</h1>', page, re.S)
        assert rec["book_name"] == (text_of(m.group(1)) if m else None)
        m = re.search(r'<div class="ab-container breadcrumbs-container">(.*?)</div>', page, re.S)
        crumbs = re.findall(r'<li class="breadcrumbs__item">(.*?)</li>', m.group(1), re.S) if m else []
        assert rec["genre"] == (text_of(crumbs[1]) if len(crumbs) > 1 else None)
        m = re.search(r'<div class="biblio_book_info_detailed">(.*?)</div>', page, re.S)
        if m:
            want = []
            for side in ("left", "right"):
                u = re.search(rf'<ul class="biblio_book_info_detailed_{side}">(.*?)</ul>', m.group(1), re.S)
                if u:
                    want += [re.sub(r"</li>$", "", text_of(x)) for x in re.split(r"<li>", u.group(1))[1:]]
        else:
            want = [] if page else None
        assert rec["details"] == want


def test_listing_links_match_patterns(spark, folder):
    rows = duckdb.sql(f"select url, html from '{folder}/listing_pages.parquet'").fetchall()
    want = set()
    for url, page in rows:
        for i, item in enumerate(re.split(r'<div class="art__name[^"]*">', page)[1:]):
            anchor = re.search(r"<a\b([^>]*)>", item.split("</div>")[0])
            href = re.search(r'href="([^"]*)"', anchor.group(1)) if anchor else None
            if href:
                h = H.unescape(href.group(1))
                want.add((url, i, h if h.startswith("http") else BASE + h))
    got = {tuple(r) for r in X.extract_links(spark.read.parquet(f"{folder}/listing_pages.parquet")).collect()}
    assert got == want
