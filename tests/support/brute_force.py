"""Brute-force reference implementations of the page jobs, using stdlib HTML and URL parsing."""

import json
import re
from collections import Counter
from contextlib import suppress
from datetime import date, datetime
from html.parser import HTMLParser
from urllib.parse import urljoin
from xml.etree.ElementTree import Element, SubElement

from tests.support.rows import read_rows

_VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}
_STARS = ["Zero", "One", "Two", "Three", "Four", "Five"]


class Document(HTMLParser):
    """An HTML element tree that stores each text node as a separate element."""

    def __init__(self, html):
        super().__init__()
        self.open_elements = [Element("document")]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.open_elements[-1], tag, {k: v or "" for k, v in reversed(attrs)}
        )
        if tag not in _VOID_TAGS:
            self.open_elements.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open_elements):
            while self.open_elements.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.open_elements[-1].tag not in ("script", "style"):
            SubElement(self.open_elements[-1], "#text").text = data

    def select(self, selector):
        root = self.open_elements[0]
        matches = {root}
        for tag, *classes in (step.split(".") for step in selector.split()):
            descendants = {
                node for ancestor in matches for node in ancestor.findall(f".//{tag}")
            }
            matches = {
                e
                for e in descendants
                if set(classes) <= set(e.get("class", "").split())
            }
        return [element for element in root.iter() if element in matches]

    def labels(self):
        rows = self.select("table.table.table-striped tr")
        cells = [(row.find(".//th"), row.find(".//td")) for row in rows]
        return {
            text(th): text(td) for th, td in cells if th is not None and td is not None
        }

    def product_hrefs(self):
        anchors = self.select("article.product_pod h3 a")
        return [anchor.get("href") for anchor in anchors if "href" in anchor.attrib]

    def next_hrefs(self):
        return [a.get("href") for a in self.select("li.next a")[:1] if a.get("href")]


def text(element):
    return "".join(node.text.strip() for node in element.iter("#text"))


def parse_product(html):
    """Parse a product page, returning ``(record, None)`` or, on failure, ``(None, reason)``."""
    document = Document(html)
    labels = document.labels()
    titles = document.select("div.product_main h1")
    rating_elements = document.select("p.star-rating")
    amounts = [
        re.findall(r"[0-9]+\.?[0-9]*", labels.get(label, ""))
        for label in ("Price (excl. tax)", "Price (incl. tax)", "Tax")
    ]
    reviews = labels.get("Number of reviews", "0")
    availability = labels.get("Availability", "")
    checks = {
        "no_title": titles,
        "no_rating": rating_elements,
        "no_sku": "UPC" in labels,
        "bad_price": all(amounts),
        "bad_reviews": re.fullmatch("[+-]?[0-9]+", reviews),
    }
    if failures := [reason for reason, passed in checks.items() if not passed]:
        return None, failures[0]
    rating_class = [
        *(
            name
            for name in rating_elements[0].get("class").split()
            if name != "star-rating"
        ),
        "",
    ][0]
    stock_counts = re.findall(r"\(([0-9]+)\s+available\)", availability)
    return {
        "sku": labels["UPC"],
        "title": text(titles[0]),
        "category": ["Unknown", *map(text, document.select("ul.breadcrumb li a"))][-1],
        "price_excl_tax": float(amounts[0][0]),
        "price_incl_tax": float(amounts[1][0]),
        "tax": float(amounts[2][0]),
        "availability_text": availability,
        "available_count": next(map(int, stock_counts), None),
        "rating": _STARS.index(rating_class) if rating_class in _STARS else 0,
        "num_reviews": int(reviews),
    }, None


def select_columns(row, *columns):
    return {column: row[column] for column in columns}


class Archive:
    """Expected page query results for an input folder, with a method named after each query."""

    def __init__(self, folder):
        self.folder = folder
        self.starts = sorted(
            read_rows(folder, "crawl_starts"), key=lambda row: row["start_id"]
        )
        self.pages = sorted(
            read_rows(folder, "page_archive"), key=lambda row: row["page_seq"]
        )
        for page in self.pages:
            document = Document(page["html"])
            page["hrefs"] = {
                "product": document.product_hrefs(),
                "next": document.next_hrefs(),
            }
            page["labels"] = document.labels()
            page["record"], page["reason"] = parse_product(page["html"])
        self.latest = {
            (page["collection_date"], page["url"]): page for page in self.pages
        }
        feed = sorted(read_rows(folder, "price_feed"), key=lambda row: row["feed_seq"])
        self.prices = {
            (row["sku"], row["collection_date"]): select_columns(
                row, "current_price", "feed_seq"
            )
            for row in feed
            if row["current_price"] is not None
        }

    def walks(self):
        """Follow pagination for each collection date and crawl start.

        Yield the crawl key, the product URLs of each visited page and the URL that stopped the
        crawl (None if it completed).
        """
        for crawl_date in sorted({page["collection_date"] for page in self.pages}):
            for start in self.starts:
                visited = {}
                url = f"{start['base_url']}/catalogue/category/books/{start['slug']}/index.html"
                while url not in visited and (
                    page := self.latest.get((crawl_date, url))
                ):
                    visited[url] = [
                        urljoin(url, href) for href in page["hrefs"]["product"]
                    ]
                    url = next(
                        (urljoin(url, href) for href in page["hrefs"]["next"]), None
                    )
                crawl_key = {
                    "collection_date": crawl_date,
                    "start_id": start["start_id"],
                }
                yield crawl_key, list(visited.values()), url

    def listing_links(self):
        return [
            {"page_seq": page["page_seq"], "kind": kind, "link_no": link_no}
            | {"href": href, "link_url": urljoin(page["url"], href)}
            for page in self.pages
            for kind, hrefs in page["hrefs"].items()
            for link_no, href in enumerate(hrefs, 1)
        ]

    def page_attributes(self):
        return [
            {"page_seq": page["page_seq"], "label": label, "value": value}
            for page in self.pages
            for label, value in page["labels"].items()
        ]

    def product_records(self):
        return [
            select_columns(page, "page_seq")
            | page["record"]
            | {"source_url": page["url"]}
            for page in self.pages
            if page["record"]
        ]

    def rejected_pages(self):
        return [
            select_columns(page, "page_seq", "collection_date", "url", "reason")
            for page in self.pages
            if page["reason"] and "/catalogue/category/" not in page["url"]
        ]

    def discover_products(self):
        return [
            crawl_key | {"page_no": page_no, "link_no": link_no, "product_url": url}
            for crawl_key, pages, _ in self.walks()
            for page_no, links in enumerate(pages, 1)
            for link_no, url in enumerate(links, 1)
        ]

    def pagination_audit(self):
        audit_rows = []
        for crawl_key, pages, stop_url in self.walks():
            crawl_date, link_counts = crawl_key["collection_date"], Counter(
                url for page in pages for url in page
            )
            outcome = (
                "loop"
                if (crawl_date, stop_url) in self.latest
                else "broken" if stop_url else "complete"
            )
            summary = {
                "outcome": outcome if pages else "not_started",
                "stop_url": stop_url,
                "listing_pages": len(pages),
                "product_links": link_counts.total(),
                "distinct_products": len(link_counts),
                "archived_products": sum(
                    (crawl_date, url) in self.latest for url in link_counts
                ),
            }
            audit_rows.append(crawl_key | summary)
        return audit_rows

    def resume_collection(self):
        pending = {}
        for crawl_key, pages, stop_url in self.walks():
            for url, kind in [
                (stop_url, "listing"),
                *((u, "product") for page in pages for u in page),
            ]:
                key = (crawl_key["collection_date"], url)
                if url and key not in self.latest:
                    pending.setdefault(key, []).append((kind, crawl_key["start_id"]))
        return [
            {
                "collection_date": crawl_date,
                "url": url,
                "kind": min(sources)[0],
                "first_start_id": sources[0][1],
            }
            for (crawl_date, url), sources in pending.items()
        ]

    def item(self, link):
        crawl_date = link["collection_date"]
        url = link["product_url"]
        if not (record := self.latest.get((crawl_date, url), {}).get("record")):
            return None
        list_price = record["price_incl_tax"]
        current_price = self.prices.get((record["sku"], crawl_date), {}).get(
            "current_price", list_price
        )
        return (
            select_columns(link, "collection_date", "start_id", "page_no", "link_no")
            | {"source_url": url}
            | select_columns(
                record, "sku", "title", "category", "rating", "available_count"
            )
            | {
                "list_price": list_price,
                "current_price": current_price,
                "currency": "GBP",
            }
        )

    def collect_from_archive(self):
        return list(filter(None, map(self.item, self.discover_products())))

    def as_observations(self):
        """Return one observation per link in crawl order.

        Links that yield no item produce observations without product fields.
        """
        return [
            {"ingest_seq": seq} | (self.item(link) or link)
            for seq, link in enumerate(self.discover_products())
        ]

    def replay_corrections(self):
        fact_rows = read_rows(self.folder, "fact_price_daily")
        facts = {(f["sku"], f["collection_date"]): f for f in fact_rows}
        items = {
            (i["sku"], i["collection_date"]): i for i in self.collect_from_archive()
        }
        loaded_dates = {crawl_date for _, crawl_date in facts}
        measures = ("list_price", "current_price", "available_count")
        return [
            select_columns(item, "sku", "collection_date")
            | {"action": "update" if key in facts else "insert"}
            | select_columns(item, *measures)
            | {f"old_{column}": facts.get(key, {}).get(column) for column in measures}
            for key, item in items.items()
            if key[1] in loaded_dates
            and (
                key not in facts
                or select_columns(item, *measures)
                != select_columns(facts[key], *measures)
            )
        ]

    def stream_page_extraction(self):
        return [
            select_columns(page, "collection_date", "url", "page_seq")
            | {"parsed": bool(record)}
            | {
                c: record.get(c)
                for c in ("sku", "title", "category", "rating", "available_count")
            }
            | {"list_price": record.get("price_incl_tax")}
            for page in self.latest.values()
            if "/catalogue/category/" not in page["url"]
            for record in [page["record"] or {}]
        ]

    def stream_price_feed_join(self):
        records = {
            (page["record"]["sku"], page["collection_date"]): page["record"]
            for page in self.pages
            if page["record"]
        }
        return [
            {"sku": sku, "collection_date": crawl_date, "title": record["title"]}
            | dict.fromkeys(("list_price", "current_price"), record["price_incl_tax"])
            | self.prices.get((sku, crawl_date), {"feed_seq": None})
            for (sku, crawl_date), record in records.items()
        ]

    def rebuild_from_raw_archive(self):
        deduplicated_items = {
            (i["sku"], i["collection_date"]): i for i in self.collect_from_archive()
        }
        facts, tracked_values, version = [], (None,), {}
        for (sku, crawl_date), item in sorted(deduplicated_items.items()):
            if tracked_values != (sku, item["title"], item["category"]):
                if tracked_values[0] == sku:
                    version["valid_to"] = crawl_date
                tracked_values = (sku, item["title"], item["category"])
                version = {"title": item["title"], "category_name": item["category"]}
                version |= {"valid_from": crawl_date, "valid_to": None}
                version |= select_columns(item, "rating", "source_url")
            facts.append((item, version))
        measures = ("list_price", "current_price", "currency", "available_count")
        return [
            select_columns(i, "sku", "collection_date")
            | v
            | select_columns(i, *measures)
            for i, v in facts
        ]

    def stream_collection_progress(self):
        pages = []
        for row in sorted(
            read_rows(self.folder, "archive_lines"), key=lambda row: row["line_seq"]
        ):
            with suppress(ValueError, KeyError, TypeError):
                page = json.loads(row["line"])
                types = [type(page[field]) for field in ("url", "status_code", "html")]
                if (
                    types == [str, int, str]
                    and datetime.fromisoformat(page["fetched_at"]).tzinfo
                ):
                    pages.append(
                        page
                        | {"collection_date": date.fromisoformat(row["file_name"][:10])}
                    )
        return self.progress(pages)

    @staticmethod
    def progress(pages):
        latest_html = {
            (page["collection_date"], page["url"]): page["html"] for page in pages
        }
        fetch_counts = Counter((page["collection_date"], page["url"]) for page in pages)
        listing_keys = {key for key in latest_html if "/catalogue/category/" in key[1]}
        linked_keys = {
            (crawl_date, urljoin(url, href))
            for crawl_date, url in listing_keys
            for href in Document(latest_html[crawl_date, url]).product_hrefs()
        }
        return [
            {"collection_date": key[0], "url": key[1]}
            | {"linked": key in linked_keys, "copies": fetch_counts[key]}
            | {
                "state": (
                    "parsed"
                    if record
                    else "rejected" if key in latest_html else "pending"
                )
            }
            | {"sku": record.get("sku"), "title": record.get("title")}
            | {"list_price": record.get("price_incl_tax")}
            | {"available_count": record.get("available_count")}
            for key in linked_keys | (latest_html.keys() - listing_keys)
            for record in [parse_product(latest_html.get(key, ""))[0] or {}]
        ]
