"""Jobs without reference SQL, checked against brute force or their laws."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from folio.plans import analyses as A, crawl as W


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_late_pages_brute_force(spark, folder):
    pdf = pd.read_parquet(f"{folder}/book_pages.parquet", columns=["url", "fetched_at"])
    best, want = None, {}
    for pos, (url, ts) in enumerate(zip(pdf["url"], pdf["fetched_at"])):
        if best is not None and ts < best:
            want[pos] = (url, (best - ts).total_seconds())
        best = ts if best is None or ts > best else best
    got = {r["position"]: (r["url"], r["lag_seconds"]) for r in W.late_pages(spark, folder).collect()}
    assert set(got) == set(want)
    for pos, (url, lag) in want.items():
        assert got[pos][0] == url and got[pos][1] == pytest.approx(lag)


def test_approximations_stay_in_bounds(spark, folder):
    books = pd.read_parquet(f"{folder}/books.parquet")
    authors = books["author"].dropna()
    n, exact = len(authors), authors.value_counts()
    got = A.approx_top_authors(spark, folder).collect()
    eps = 0.001 * n
    c20 = sorted(exact.values, reverse=True)[19]
    names = {r["author"] for r in got}
    for r in got:
        assert exact[r["author"]] <= r["count"] <= exact[r["author"]] + eps
    for a, c in exact.items():
        if c >= c20 + 2 * eps:
            assert a in names
        if c < c20 - 2 * eps:
            assert a not in names
    distinct = A.approx_distinct_authors(spark, folder).first()["authors"]
    assert abs(distinct - authors.nunique()) <= 0.05 * authors.nunique()
    exact_rho = A.nonzero_pairs(spark, folder).toPandas()
    rho = exact_rho[["average_rating_litres", "average_rating_livelib"]].rank().corr().iloc[0, 1]
    approx = A.approx_spearman(spark, folder).first()
    assert approx["n"] == len(exact_rho) and approx["spearman"] == pytest.approx(rho, abs=0.01)
    votes = books["votes_count_litres"].dropna().sort_values().tolist()
    for r in A.rank_bucket_bounds(spark, folder).collect():
        ranks = [i + 1 for i, v in enumerate(votes) if v == r["value"]]
        lo, hi = len(votes) * (r["p"] - 0.01), len(votes) * (r["p"] + 0.01)
        assert any(lo <= k <= hi for k in ranks)


def test_parsed_pages_laws(spark, folder):
    recs = W.normalize_records(spark, folder)
    pages = spark.read.parquet(f"{folder}/book_pages.parquet")
    assert recs.count() == pages.count()
    current = W.parse_detail_pages(spark, folder)
    assert current.count() == current.select("key").distinct().count()
    failed = W.failed_pages(spark, folder)
    want = recs.where(F.col("author").isNull() & F.col("book_name").isNull()).count()
    assert failed.count() == want
    errors = {r["field"]: r["pages"] for r in W.extraction_errors(spark, folder).collect()}
    for field, pages_n in errors.items():
        assert pages_n == recs.where(F.array_contains("errors", field)).count()


def test_collection_laws(spark, folder):
    books = spark.read.parquet(f"{folder}/books.parquet").select("key")
    new = W.collect_from_link_list(spark, folder)
    assert new.join(books, "key", "left_semi").count() == 0
    assert new.count() == new.select("key").distinct().count()
    listed = W.collect_from_listing_pages(spark, folder)
    assert listed.join(books, "key", "left_semi").count() == 0
    assert listed.count() == listed.select("key").distinct().count()
    stale = W.stale_records(spark, folder)
    assert stale.count() == stale.select("key").distinct().count()


def test_late_pages_across_ranges(spark, data_dir):
    from folio.operators import quality

    pages = spark.read.parquet(f"{data_dir}/sf0.01/book_pages.parquet")
    one = {tuple(r) for r in quality.late_pages(pages).collect()}
    many = {tuple(r) for r in quality.late_pages(pages, ranges=7).collect()}
    assert one == many and len(one) > 0


def test_late_page_positions_are_bigint(spark, data_dir):
    from folio.plans import crawl

    df = crawl.late_pages(spark, f"{data_dir}/sf0.001")
    assert [f.dataType.simpleString() for f in df.schema.fields] == \
        ["bigint", "string", "timestamp", "double"]


def test_rights_price_summary_against_exact(spark, folder):
    books = pd.read_parquet(f"{folder}/books.parquet")
    books = books[books["rights"].notna()]
    got = {r["rights"]: r for r in A.rights_price_summary(spark, folder).collect()}
    assert set(got) == set(books["rights"].unique())
    for rights, grp in books.groupby("rights"):
        r = got[rights]
        prices = sorted(p for p in grp["buy_price"].dropna() if p != 0)
        assert r["books"] == len(grp) and r["priced"] == len(prices)
        if prices:
            assert r["min_price"] == prices[0] and r["max_price"] == prices[-1]
            # The approximate median is an input value within about 1/accuracy of rank n/2.
            ranks = [i + 1 for i, p in enumerate(prices) if p == r["median_price"]]
            assert any(abs(k - len(prices) / 2) <= 1 + len(prices) * 0.001 for k in ranks)
        else:
            assert r["median_price"] is None
