"""Extraction jobs: saved HTML pages -> link tables and typed catalogue rows.

Parsing HTML is the one step Spark cannot express, so it runs as an
Arrow-batched ``mapInArrow`` over the page table: each task parses its own
pages, nothing is shuffled, and the output has a declared schema.  All the
text rules that follow (numbers, prices, years, lists, detail labels) are
built-in column expressions in one ``select``.

A *profile* tells the parser where each field sits on the page, so the
same job runs against another layout by passing another profile.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.functions import text as tx
from folio.session import ship_package, spread


@dataclass(frozen=True)
class PageProfile:
    """Where the catalogue fields sit on a detail page.

    ``fields`` maps a raw column to a selector chain; each step of a chain
    looks inside the first match of the previous step, and the column holds
    the untrimmed text of the final match.
    """

    fields: dict[str, str]
    breadcrumbs: tuple[str, str, int]
    info_items: tuple[str, dict[str, str]]
    details: tuple[str, tuple[str, ...]]


# The shop's detail page layout: selectors for every raw text field.
SHOP_PROFILE = PageProfile(
    fields={
        "author": "a.biblio_book_author__link",
        "book_name": "h1[itemprop=name]",
        "rating_litres": 'div[class="art-rating-unit rating-source-litres rating-popup-launcher"] '
                         'div[class="rating-number bottomline-rating"]',
        "votes_litres": 'div[class="art-rating-unit rating-source-litres rating-popup-launcher"] '
                        'div[class="votes-count bottomline-rating-count"]',
        "rating_livelib": 'div[class="art-rating-unit rating-source-livelib rating-popup-launcher"] '
                          'div[class="rating-number bottomline-rating"]',
        "votes_livelib": 'div[class="art-rating-unit rating-source-livelib rating-popup-launcher"] '
                         'div[class="votes-count bottomline-rating-count"]',
        "reviews": "div.recenses-count div.rating-text-wrapper",
        "subscr": "div.get_book_by_subscr",
        "buy": "div.biblio_book_buy_block span.simple-price",
        "audio": 'span[class="type type_audio"] span.simple-price',
        "paper": 'span[class="type type_hardcopy"] span.simple-price',
        "volume": "li.volume",
        "award_bestseller": 'a[class="badge flag_best"] span.flag_text',
        "award_hit": 'a[class="badge flag_hit"] span.flag_text',
        "mark_free": 'a[class="badge flag_free"] span.flag_text',
        "mark_not_available": "div.biblio_book_text_preorder_info",
        "citations": "span.quotes__count",
        "annotation": "div.biblio_book_annotation",
        "description": "div.biblio_book_descr_publishers",
    },
    # Container, item selector and the 0-based index of the genre crumb.
    breadcrumbs=('div[class="ab-container breadcrumbs-container"]', "li.breadcrumbs__item", 1),
    # Container of the genre and tag items, and each raw column's text prefix.
    info_items=("div.biblio_book_info", {"genres_item": "Жанр", "tags_item": "Теги"}),
    # Container of the detail lists, and the lists in reading order.
    details=("div.biblio_book_info_detailed",
             ("ul.biblio_book_info_detailed_left", "ul.biblio_book_info_detailed_right")),
)

# Labels of the detail items and the raw column each one fills.
DETAIL_LABELS: dict[str, str] = {
    "age_text": "Возрастное ограничение",
    "date_litres_text": "Дата выхода на сайте",
    "date_writing_text": "Дата написания",
    "translate_text": "Дата перевода",
    "translator_text": "Переводчик",
    "isbn_text": "ISBN",
    "rights_text": "Правообладатель",
    "weight_text": "Общий размер",
    "page_size_text": "Размер страницы",
}

# Printed-price prefixes of the four prices.
PRICE_PREFIXES = {
    "subscr_price": "Взять по абонементу за",
    "buy_price": "Купить и скачать за",
    "audio_price": "Цена аудиокниги",
    "paper_price": "Цена бумажной версии",
}

# Heading that the shop puts in front of some annotations.
ANNOTATION_HEADING = "Аннотация от магазина"

RAW_TEXT_COLUMNS = [
    "author", "book_name", "rating_litres", "votes_litres", "rating_livelib", "votes_livelib",
    "reviews", "subscr", "buy", "audio", "paper", "volume", "genre", "award_bestseller",
    "award_hit", "mark_free", "mark_not_available", "citations", "annotation", "description",
    "genres_item", "tags_item",
]

#: Pages whose texts and fields a Python worker holds at a time.
PAGES_AT_ONCE = 200

RAW_FIELDS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("details", T.ArrayType(T.StringType(), True), True)]
)


class _CompiledProfile:
    """Selector chains parsed once per task, not once per page."""

    def __init__(self, profile: PageProfile):
        from folio.functions import html

        self.fields = {name: html.chain(spec) for name, spec in profile.fields.items()}
        crumbs_box, crumb, self.crumb_index = profile.breadcrumbs
        self.crumbs_box, self.crumb = html.chain(crumbs_box), html.Selector(crumb)
        info_box, self.info_prefixes = profile.info_items
        self.info_box = html.chain(info_box)
        details_box, lists = profile.details
        self.details_box = html.chain(details_box)
        self.detail_lists = [html.chain(s) for s in lists]
        self.li = html.Selector("li")

    def extract(self, page: str | None) -> dict:
        from folio.functions import html

        out: dict = {c: None for c in RAW_TEXT_COLUMNS}
        out["details"] = None
        if not page:
            return out
        root = html.parse(page)
        for name, chain in self.fields.items():
            el = html.find_chain(root, chain)
            out[name] = None if el is None else el.text()
        box = html.find_chain(root, self.crumbs_box)
        if box is not None:
            crumbs = html.find_all(box, self.crumb)
            if len(crumbs) > self.crumb_index:
                out["genre"] = crumbs[self.crumb_index].text()
        info = html.find_chain(root, self.info_box)
        if info is not None:
            for li in html.find_all(info, self.li):
                t = li.text()
                for name, prefix in self.info_prefixes.items():
                    if t.startswith(prefix):
                        out[name] = t
        details: list[str] = []
        box = html.find_chain(root, self.details_box)
        if box is not None:
            for chain in self.detail_lists:
                ul = html.find_chain(box, chain)
                if ul is not None:
                    details.extend(li.text() for li in html.find_all(ul, self.li))
        out["details"] = details
        return out


def _raw_fields_mapper(profile: PageProfile, keep: list[str], html_col: str):
    def run(batches):
        import pyarrow as pa

        compiled = _CompiledProfile(profile)
        out_fields = [(c, pa.string()) for c in RAW_TEXT_COLUMNS] + [("details", pa.list_(pa.string()))]
        for batch in (whole.slice(k, PAGES_AT_ONCE) for whole in batches for k in range(0, whole.num_rows, PAGES_AT_ONCE)):
            pages = batch.column(batch.schema.get_field_index(html_col)).to_pylist()
            records = [compiled.extract(p) for p in pages]
            arrays = [batch.column(batch.schema.get_field_index(k)) for k in keep]
            for name, typ in out_fields:
                arrays.append(pa.array([r[name] for r in records], type=typ))
            yield pa.RecordBatch.from_arrays(arrays, names=keep + [n for n, _ in out_fields])
    return run


def extract_fields(pages: DataFrame, profile: PageProfile = SHOP_PROFILE,
                   keep: list[str] | None = None, html_col: str = "html") -> DataFrame:
    """One row of raw text fields per page, with the ``keep`` columns passed through."""
    keep = list(keep if keep is not None else ["url", "fetched_at"])
    ship_package(pages.sparkSession)
    src = spread(pages.select(*keep, html_col))
    schema = T.StructType([src.schema[k] for k in keep] + list(RAW_FIELDS_SCHEMA.fields))
    return src.mapInArrow(_raw_fields_mapper(profile, keep, html_col), schema)


def detail_value(details: Column, label: str) -> Column:
    """Value of the last detail item starting with ``label``, label and colon removed."""
    hit = F.try_element_at(F.filter(details, lambda d: d.startswith(label)), F.lit(-1))
    with_colon = hit.startswith(label + ":")
    return F.when(with_colon, F.substring(hit, len(label) + 2, 1 << 30)) \
        .otherwise(F.substring(hit, len(label) + 1, 1 << 30))


def widen_attributes(df: DataFrame, items: str = "details",
                     labels: dict[str, str] | None = None) -> DataFrame:
    """Add one raw text column per known detail label (the last item wins)."""
    labels = labels or DETAIL_LABELS
    safe = F.coalesce(F.col(items), F.array().cast("array<string>"))
    return df.select("*", *[detail_value(safe, lab).alias(name) for name, lab in labels.items()])


def _typed_columns() -> list[tuple[str, Column, Column | None]]:
    """(name, typed expression, raw text it came from) for every catalogue field but key."""
    c = F.col
    rows = [
        ("author", c("author"), None),
        ("book_name", c("book_name"), None),
        ("average_rating_litres", tx.decimal_comma("rating_litres"), c("rating_litres")),
        ("votes_count_litres", tx.grouped_int("votes_litres"), c("votes_litres")),
        ("average_rating_livelib", tx.decimal_comma("rating_livelib"), c("rating_livelib")),
        ("votes_count_livelib", tx.grouped_int("votes_livelib"), c("votes_livelib")),
        ("reviews_count", tx.plain_int("reviews"), c("reviews")),
        ("subscr_price", tx.price("subscr", PRICE_PREFIXES["subscr_price"], subscription=True),
         c("subscr")),
        ("buy_price", tx.price("buy", PRICE_PREFIXES["buy_price"]), c("buy")),
        ("audio_price", tx.price("audio", PRICE_PREFIXES["audio_price"]), c("audio")),
        ("paper_price", tx.price("paper", PRICE_PREFIXES["paper_price"]), c("paper")),
        ("volume", tx.page_count("volume"), c("volume")),
        ("genre", c("genre"), None),
        ("award_bestseller", c("award_bestseller"), None),
        ("award_hit", c("award_hit"), None),
        ("mark_free", c("mark_free"), None),
        ("mark_not_available", c("mark_not_available"), None),
        ("citations", tx.plain_int("citations"), c("citations")),
        ("annotation", F.replace(tx.no_break_to_space("annotation"), F.lit(ANNOTATION_HEADING),
                                 F.lit("")), None),
        ("description", tx.no_break_to_space("description"), None),
        ("age", tx.age_limit("age_text"), c("age_text")),
        ("date_litres", tx.listing_year("date_litres_text"), c("date_litres_text")),
        ("date_writing", tx.free_text_year("date_writing_text"), c("date_writing_text")),
        ("translate", tx.free_text_year("translate_text"), c("translate_text")),
        ("translator", tx.strip("translator_text"), None),
        ("isbn", tx.strip("isbn_text"), None),
        ("rights", tx.strip("rights_text"), None),
        ("weight", tx.file_size("weight_text"), c("weight_text")),
        ("page_size", tx.strip("page_size_text"), None),
        ("genres_all", tx.label_list("genres_item", "Жанр:"), None),
        ("tags_all", tx.label_list("tags_item", "Теги:"), None),
    ]
    return rows


def normalize_records(raw: DataFrame, url_col: str = "url", base: str = tx.SITE_BASE,
                      keep: list[str] | None = None) -> DataFrame:
    """Raw text fields (after ``widen_attributes``) -> typed catalogue rows.

    Every conversion is a built-in expression.  A raw text that is present
    but does not convert gives NULL and adds the column's name to
    ``errors``, in column order, instead of failing the job.
    """
    keep = list(keep if keep is not None else ["url", "fetched_at"])
    typed = _typed_columns()
    errors = F.filter(
        F.array(*[F.when(raw_c.isNotNull() & expr.isNull(), F.lit(name))
                  for name, expr, raw_c in typed if raw_c is not None]),
        lambda e: e.isNotNull())
    return raw.select(
        *keep,
        tx.book_key(F.col(url_col), base).alias("key"),
        *[expr.alias(name) for name, expr, _ in typed],
        errors.alias("errors"),
    )


def parse_pages(pages: DataFrame, profile: PageProfile = SHOP_PROFILE,
                keep: list[str] | None = None) -> DataFrame:
    """Pages -> typed records with errors: extraction, widening and normalisation."""
    keep = list(keep if keep is not None else ["url", "fetched_at"])
    raw = extract_fields(pages, profile, keep=keep if "url" in keep else keep + ["url"])
    out = normalize_records(widen_attributes(raw), keep=keep)
    return out


def arrival_order(df: DataFrame) -> DataFrame:
    """Add ``_arrival``: the scan position (file, row index) that orders saved rows."""
    return df.withColumn("_arrival", F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row")))


def pages_at(pages: DataFrame, places: DataFrame) -> DataFrame:
    """``(key, url, fetched_at, html)`` of the saved pages at ``places(key, file, row)``.

    Pages are chosen on narrow columns; only the chosen ones are read whole,
    and their HTML passes through no aggregate.
    """
    chosen = places.select("key", F.struct("file", "row").alias("_place"))
    return arrival_order(pages).join(chosen, F.col("_arrival") == F.col("_place")).select("key", "url", "fetched_at", "html")


def _keyed_places(pages: DataFrame, base: str) -> DataFrame:
    return arrival_order(pages).select(tx.book_key(F.col("url"), base).alias("key"), "fetched_at", "_arrival") \
        .where(F.col("key").isNotNull())


def latest_pages(pages: DataFrame, base: str = tx.SITE_BASE,
                 only: DataFrame | None = None) -> DataFrame:
    """The most recently fetched page of every key (a later arrival wins a tie).

    The choice is a partial aggregate of keys, times and positions, so a key
    fetched very often is combined map-side and only one page per key is read
    whole.  With ``only`` (a table of keys), other keys are dropped first.
    """
    keyed = _keyed_places(pages, base)
    if only is not None:
        keyed = keyed.join(only.select("key"), "key", "left_semi")
    best = keyed.groupBy("key").agg(F.max(F.struct("fetched_at", "_arrival")).alias("p"))
    return pages_at(pages, best.select("key", "p._arrival.*"))


def first_arrived_pages(pages: DataFrame, base: str = tx.SITE_BASE) -> DataFrame:
    """The first-arriving page of every key."""
    best = _keyed_places(pages, base).groupBy("key").agg(F.min("_arrival").alias("p"))
    return pages_at(pages, best.select("key", "p.*"))


# ---------------------------------------------------------------- listing pages

@dataclass(frozen=True)
class ListingProfile:
    """Where the book links sit on a listing page."""

    item: str = "div.art__name"
    anchor: str = "a"


def _links_mapper(profile: ListingProfile, page_col: str, html_col: str):
    def run(batches):
        import pyarrow as pa

        from folio.functions import html

        item_sel, anchor_sel = html.Selector(profile.item), html.Selector(profile.anchor)
        for batch in batches:
            urls = batch.column(batch.schema.get_field_index(page_col)).to_pylist()
            pages = batch.column(batch.schema.get_field_index(html_col)).to_pylist()
            out_page, out_item, out_href = [], [], []
            for url, page in zip(urls, pages):
                if not page:
                    continue
                root = html.parse(page)
                for i, el in enumerate(html.find_all(root, item_sel)):
                    a = html.find(el, anchor_sel)
                    if a is None or "href" not in a.attrs:
                        continue
                    out_page.append(url)
                    out_item.append(i)
                    out_href.append(a.attrs["href"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_page, pa.string()), pa.array(out_item, pa.int32()),
                 pa.array(out_href, pa.string())], names=["page_url", "item", "href"])
    return run


def extract_links(pages: DataFrame, profile: ListingProfile = ListingProfile(),
                  base: str = tx.SITE_BASE, page_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """One row ``(page_url, item, url)`` per listed item that has an anchor with an href.

    ``item`` is the item's 0-based position on its page; relative links are
    made absolute with the site base.
    """
    ship_package(pages.sparkSession)
    schema = "page_url string, item int, href string"
    raw = spread(pages.select(page_col, html_col)).mapInArrow(_links_mapper(profile, page_col, html_col),
                                                      schema)
    return raw.select("page_url", "item", tx.absolute_url(F.col("href"), base).alias("url"))


__all__ = [
    "DETAIL_LABELS", "ListingProfile", "PageProfile", "SHOP_PROFILE", "extract_fields",
    "extract_links", "first_arrived_pages", "latest_pages", "normalize_records", "pages_at",
    "parse_pages",
    "widen_attributes",
]
