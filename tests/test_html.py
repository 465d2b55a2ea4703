"""Page parsing and field extraction on hand-made pages.

All pages below are made up for the tests; names, titles and prices are invented.
"""

from folio.functions import html
from folio.operators import extract as X

PAGE = """<!DOCTYPE html><html><body>
<div class="ab-container breadcrumbs-container"><ul><li class="breadcrumbs__item"><a href="/">Книги</a></li><li class="breadcrumbs__item"><a>проза</a></li><li class="breadcrumbs__item">Заглавие</li></ul></div>
<h1 itemprop="name">Заглавие &amp; Ко</h1>
<a class="biblio_book_author__link" href="/author/a/">Автор Первый</a>
<a class="biblio_book_author__link" href="/author/b/">Автор Второй</a>
<div class="art-rating-unit rating-source-litres rating-popup-launcher"><div class="rating-number bottomline-rating">4,6</div><div class="votes-count bottomline-rating-count">1 234</div></div>
<div class="recenses-count"><div class="rating-text-wrapper">12</div></div>
<div class="get_book_by_subscr">Читать</div>
<div class="biblio_book_buy_block"><span class="simple-price">Купить и скачать за 1 299,50 ₽</span></div>
<span class="type type_audio"><span class="simple-price">Цена аудиокниги 200,00 ₽</span></span>
<a class="badge flag_hit"><span class="flag_text">Хит продаж</span></a>
<a href="#quotes">Цитаты <span class="quotes__count">7</span></a>
<div class="biblio_book_annotation"><p>Аннотация от магазина Текст аннотации<br>вторая строка</div>
<div class="biblio_book_info"><ul><li><strong>Жанр:</strong> <a>проза</a>, <a>стихи</a><a class="edit">Редактировать</a></li><li><strong>Теги:</strong> <a>море</a><a class="edit">Редактировать</a></ul></div>
<ul class="biblio_book_info_list"><li class="volume">Объем: 320 стр.</li></ul>
<div class="biblio_book_info_detailed"><ul class="biblio_book_info_detailed_left"><li>Возрастное ограничение: 16+<li>Дата выхода на сайте: 05 марта 2020</li><li>Дата написания: 1985-87</li></ul>
<ul class="biblio_book_info_detailed_right"><li>ISBN: 978-5-0000-0000-1 </li><li>Общий размер: 12 MB</li><li>Дата написания: 2005 г.</li></ul></div>
<footer><p>© магазин<br>права</footer></body></html>"""


def test_tree_closes_implied_elements():
    root = html.parse("<ul><li>a<li>b</ul><p>one<div>two</div>")
    items = html.find_all(root, html.Selector("li"))
    assert [li.text() for li in items] == ["a", "b"]
    p = html.find(root, html.Selector("p"))
    assert p.text() == "one"


def test_stray_end_tags_are_ignored_across_structure():
    root = html.parse("<div class='x'><span>a</div>b</span>")
    div = html.find(root, html.Selector("div.x"))
    assert div.text() == "a"


def tree(markup):
    """The parsed tree written out, with every end tag in place."""
    def write(node):
        if isinstance(node, str):
            return node
        inner = "".join(map(write, node.children))
        attrs = "".join(f" {k}={v}" for k, v in node.attrs.items())
        return inner if node.tag == "#document" else f"<{node.tag}{attrs}>" + (inner + f"</{node.tag}>" if node.tag not in html.VOID else "")
    return write(html.parse(markup))


# Markup that browsers repair, and what they make of it.
REPAIRS = {
    # overlapping formatting
    "<b>1<p>x</b>y</p>": "<b>1</b><p><b>x</b>y</p>",
    "<p>1<b>2<i>3</b>4</i>5</p>": "<p>1<b>2<i>3</i></b><i>4</i>5</p>",
    "<a href=1>x<a href=2>y": "<a href=1>x</a><a href=2>y</a>",
    "<a>1<div>2<div>3</a>4</div>5</div>": "<a>1</a><div><a>2</a><div><a>3</a>4</div>5</div>",
    "<b>1<i>2<p>3</b>4": "<b>1<i>2</i></b><i><p><b>3</b>4</p></i>",
    "<p><b>1<p>2": "<p><b>1</b></p><p><b>2</b></p>",
    "<p><b class=x><b class=x><b><b class=x><b class=x><b>X<p>X":
        "<p><b class=x><b class=x><b><b class=x><b class=x><b>X</b></b></b></b></b></b></p>"
        "<p><b class=x><b><b class=x><b class=x><b>X</b></b></b></b></b></p>",
    "x</b>y</i>": "xy",
    # tables
    "<table><tr><td>cell</td></tr>tail</table>": "tail<table><tbody><tr><td>cell</td></tr></tbody></table>",
    "<table><b><tr><td>aaa</td></tr>bbb</table>ccc":
        "<b></b><b>bbb</b><table><tbody><tr><td>aaa</td></tr></tbody></table><b>ccc</b>",
    "<table><td>1<td>2<tr><th>3<tbody><tr><td>4</table>":
        "<table><tbody><tr><td>1</td><td>2</td></tr><tr><th>3</th></tr></tbody><tbody><tr><td>4</td></tr></tbody></table>",
    "<table><caption>c<col><tr><td><b>x</td><td>y</table>z":
        "<table><caption>c</caption><colgroup><col></colgroup><tbody><tr><td><b>x</b></td><td>y</td></tr></tbody></table>z",
    "<table><tr><td><table><td>in</table>out</table>":
        "<table><tbody><tr><td><table><tbody><tr><td>in</td></tr></tbody></table>out</td></tr></tbody></table>",
    "<div><tr><td>x</td></tr></div>": "<div>x</div>",
    "<p>a<table></table>": "<p>a<table></table></p>",
    "<!doctype html><p>a<table></table>": "<p>a</p><table></table>",
    # text-only elements, buttons, preformatted text
    "<title>a<b>c</b>&amp;</title>d": "<title>a<b>c</b>&</title>d",
    "<textarea>\n<i>x</i></textarea><script>if (a<b) '</i>'</script>": "<textarea><i>x</i></textarea><script>if (a<b) '</i>'</script>",
    "<title>never closed <i>x": "<title>never closed <i>x</title>",
    "<button>a<button>b": "<button>a</button><button>b</button>",
    "<pre>\n\nx\r\ny</pre>": "<pre>\nx\ny</pre>",
    # lists, forms, drawings, stray tags
    "<ul><li>a<ul><li>b</ul>c<li>d</ul>": "<ul><li>a<ul><li>b</li></ul>c</li><li>d</li></ul>",
    "<dl><dt>a<dd>b<dt>c</dl>": "<dl><dt>a</dt><dd>b</dd><dt>c</dt></dl>",
    "<form>1<form>2</form>3": "<form>12</form>3",
    "<select><option>a<option>b<div>c</div></select>d": "<select><option>a</option><option>bc</option></select>d",
    "<svg><path/><path/></svg><i/>x": "<svg><path></path><path></path></svg><i>x</i>",
    "a</p>b</br>c<img></img>": "a<p></p>b<br>c<img>",
    "<h1>a<h2>b</h1>c": "<h1>a</h1><h2>b</h2>c",
    "<html><head><title>t</title><p>x</body></html>y": "<html><head><title>t</title></head><p>xy</p></html>",
    "<i id=1 id=2>x": "<i id=1>x</i>",
    "": "",
}


def test_repairs_agree_with_browsers():
    assert {markup: tree(markup) for markup in REPAIRS} == REPAIRS


def test_selectors_match_tokens_or_whole_attribute():
    root = html.parse('<div class="a b"><i>1</i></div><div class="b a"><i>2</i></div>')
    assert html.find_chain(root, html.chain('div[class="b a"] i')).text() == "2"
    assert html.find_chain(root, html.chain("div.a i")).text() == "1"


def test_extract_shop_page():
    rec = X._CompiledProfile(X.SHOP_PROFILE).extract(PAGE)
    assert rec["author"] == "Автор Первый"
    assert rec["book_name"] == "Заглавие & Ко"
    assert rec["genre"] == "проза"
    assert rec["rating_litres"] == "4,6"
    assert rec["votes_litres"] == "1 234"
    assert rec["rating_livelib"] is None
    assert rec["reviews"] == "12"
    assert rec["subscr"] == "Читать"
    assert rec["audio"] == "Цена аудиокниги 200,00 ₽"
    assert rec["paper"] is None
    assert rec["award_hit"] == "Хит продаж"
    assert rec["citations"] == "7"
    assert rec["annotation"] == "Аннотация от магазина Текст аннотациивторая строка"
    assert rec["genres_item"] == "Жанр: проза, стихиРедактировать"
    assert rec["tags_item"] == "Теги: мореРедактировать"
    assert rec["details"] == ["Возрастное ограничение: 16+", "Дата выхода на сайте: 05 марта 2020",
                              "Дата написания: 1985-87", "ISBN: 978-5-0000-0000-1 ",
                              "Общий размер: 12 MB", "Дата написания: 2005 г."]


def test_single_breadcrumb_and_empty_page():
    rec = X._CompiledProfile(X.SHOP_PROFILE).extract(
        '<div class="ab-container breadcrumbs-container"><li class="breadcrumbs__item">x</li></div>')
    assert rec["genre"] is None
    empty = X._CompiledProfile(X.SHOP_PROFILE).extract("")
    assert all(v is None for v in empty.values())


def test_normalized_record_from_page(spark):
    pages = spark.createDataFrame(
        [("https://www.bookshop.example/a/b-1/\n", PAGE), ("https://www.bookshop.example/e/", "")],
        "url string, html string").selectExpr("url", "timestamp'2021-03-01 00:00:00' as fetched_at",
                                              "html")
    recs = {r["key"]: r for r in X.parse_pages(pages).collect()}
    r = recs["/a/b-1/"]
    assert r["average_rating_litres"] == 4.6
    assert r["votes_count_litres"] == 1234
    assert r["reviews_count"] == 12
    assert r["subscr_price"] == 0.0
    assert r["buy_price"] == 1299.5
    assert r["audio_price"] == 200.0
    assert r["volume"] == 320
    assert r["age"] == 16
    assert r["date_litres"] == 2020
    # The later of two items with the same label wins.
    assert r["date_writing"] == 2005
    assert r["isbn"] == "978-5-0000-0000-1"
    assert r["weight"] == 12
    assert r["annotation"] == " Текст аннотациивторая строка"
    assert r["genres_all"] == ["проза", "стихи"]
    assert r["tags_all"] == ["море"]
    assert r["errors"] == []
    e = recs["/e/"]
    assert e["author"] is None and e["book_name"] is None and e["errors"] == []


def test_conversion_failures_are_listed(spark):
    # Made-up page with numbers that do not parse.
    page = ('<div class="recenses-count"><div class="rating-text-wrapper">много</div></div>'
            '<div class="biblio_book_info_detailed"><ul class="biblio_book_info_detailed_left">'
            '<li>Дата написания: 2005 год</li><li>Возрастное ограничение: 16+</li></ul></div>')
    pages = spark.createDataFrame([("https://www.bookshop.example/x/", page)], "url string, html string") \
        .selectExpr("url", "timestamp'2021-03-01 00:00:00' as fetched_at", "html")
    r = X.parse_pages(pages).first()
    assert r["reviews_count"] is None and r["date_writing"] is None and r["age"] == 16
    assert r["errors"] == ["reviews_count", "date_writing"]


def test_listing_links(spark):
    # Made-up listing page: a relative link, an absolute one, an item without anchor, two anchors.
    page = ('<div class="art__name"><a href="/a/">A</a></div>'
            '<div class="art__name">no link</div>'
            '<div class="art__name x"><a href="https://m.bookshop.example/b/">B</a><a href="/c/">C</a></div>'
            '<div class="art__name"><a>no href</a></div>')
    pages = spark.createDataFrame([("https://www.bookshop.example/new/page-1/", page)],
                                  "url string, html string")
    got = sorted(tuple(r) for r in X.extract_links(pages).collect())
    assert got == [("https://www.bookshop.example/new/page-1/", 0, "https://www.bookshop.example/a/"),
                   ("https://www.bookshop.example/new/page-1/", 2, "https://m.bookshop.example/b/")]


def test_detail_widening_matches_plain_python(spark):
    import random

    # Made-up detail items; labels repeat, some lack the colon, some are unknown.
    labels = list(X.DETAIL_LABELS.values()) + ["Объем", "Неизвестно"]
    rnd = random.Random(4)
    rows = []
    for i in range(300):
        items = []
        for _ in range(rnd.randint(0, 6)):
            lab = rnd.choice(labels)
            items.append(lab + rnd.choice([": ", ":", " ", ": "]) + rnd.choice(["16+", "2005 г.", " x ", ""]))
        rows.append((i, items))
    df = spark.createDataFrame(rows, "i int, details array<string>")
    got = {r["i"]: r for r in X.widen_attributes(df).collect()}
    for i, items in rows:
        for col, label in X.DETAIL_LABELS.items():
            hits = [t for t in items if t.startswith(label)]
            want = None
            if hits:
                t = hits[-1]
                want = t[len(label) + 1:] if t.startswith(label + ":") else t[len(label):]
            assert got[i][col] == want, (items, col)
