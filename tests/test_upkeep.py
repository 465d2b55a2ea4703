"""Refreshes, change history, author spellings and crawl health against plain Python over the same rows."""

from collections import Counter, defaultdict

import pytest
from compare import rows_of_spark

from folio.operators import extract as X
from folio.plans import insights, tables, upkeep
from folio.streaming import health, ingest


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def shop(request, spark, data_dir):
    """The folder, and its parsed pages by arrival."""
    folder = f"{data_dir}/{request.param}"
    pages = X.parse_pages(X.arrival_order(tables.book_pages(spark, folder)), keep=["url", "fetched_at", "_arrival"])
    return folder, sorted(pages.collect(), key=lambda r: r["_arrival"])


def usable(records):
    return [r for r in records if r["key"] is not None and (r["book_name"] is not None or r["author"] is not None)]


def test_change_history_is_runs_of_equal_values(spark, shop):
    folder, records = shop
    shown = defaultdict(dict)
    for r in usable(records):
        shown[r["key"]][r["fetched_at"]] = tuple(r[c] for c in upkeep.WATCHED)
    want = Counter()
    for key, pages in shown.items():
        runs = []
        for at in sorted(pages):
            if not runs or runs[-1][1] != pages[at]:
                runs.append((at, pages[at]))
        for (start, values), (end, _) in zip(runs, [*runs[1:], (None, None)]):
            want[(key, start, end, *values)] += 1
    assert Counter(tuple(r) for r in upkeep.book_change_history(spark, folder).collect()) == want


def test_author_spellings_follow_the_most_frequent(spark, shop):
    folder, _ = shop
    counts = Counter(r[0] for r in tables.books(spark, folder).select("author").collect() if r[0] is not None)
    groups = defaultdict(list)
    for name in counts:
        groups[insights.plain_spelling(name)].append(name)
    want = {(name, min(names, key=lambda x: (-counts[x], x)), counts[name]) for names in groups.values() for name in names}
    assert {tuple(r) for r in insights.merge_author_spellings(spark, folder).collect()} == want


def test_plain_spelling():
    assert insights.plain_spelling(" Йо́ \t Ёж ") == "ио еж"
    assert insights.plain_spelling("  ") == ""


def test_crawl_health_counts_copies_once_and_resumes(spark, shop, tmp_path):
    folder, records = shop
    pages = {(r["url"], r["fetched_at"]): r for r in records}
    want = defaultdict(lambda: [0, 0, 0])
    for (_, at), r in pages.items():
        day = want[at.date()]
        day[0] += 1
        day[1] += r["book_name"] is None and r["author"] is None
        day[2] += len(r["errors"]) > 0
    table = tables.book_pages(spark, folder)
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    for _ in range(2):      # the second delivery repeats every page, to a query started anew
        table.repartition(2).write.mode("append").parquet(landing)
        health.crawl_health(ingest.page_stream(spark, landing), out, str(tmp_path / "checkpoint")).awaitTermination()
    assert rows_of_spark(health.read_health(spark, out)) == Counter((day, *n) for day, n in want.items())
