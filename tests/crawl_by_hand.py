"""Pure-Python reference implementation of page extraction and ingestion, using `html.parser`."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from html.parser import HTMLParser

from deckmill.sources.pages import BASE_URL
from deckmill.sources.schemas import (
    CARD_LINES,
    DECKS,
    MATCHES,
    RAW_TABLES,
    STANDINGS,
    TOURNAMENTS,
)
from tests.support import read_table


class Node:
    def __init__(self, tag, attributes=(), parent=None):
        self.tag = tag
        self.parent = parent
        self.content = []
        self.attributes = {name: value or "" for name, value in attributes}
        self.classes = set(self.attributes.get("class", "").split())

    def all(self, tag=None):
        for child in self.content:
            if isinstance(child, Node):
                if tag in (None, child.tag):
                    yield child
                yield from child.all(tag)

    def texts(self):
        for child in self.content:
            yield from child.texts() if isinstance(child, Node) else [child]

    def is_at(self, selector):
        *ancestors, (tag, *classes) = [step.split(".") for step in selector.split(">")]
        is_match = self.tag == tag and set(classes) <= self.classes
        return is_match and (
            not ancestors or self.parent.is_at(selector.rpartition(">")[0])
        )

    def value(self):
        tooltips = [
            node.attributes["data-tooltip"]
            for node in self.all()
            if "data-tooltip" in node.attributes
        ]
        return "".join(text.strip() for text in self.texts()) or (tooltips + [""])[0]

    def link(self, attribute="href"):
        return (
            next((link.attributes.get(attribute) for link in self.all("a")), None)
            or None
        )


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.open = Node("root")
        self.feed(html)

    def handle_starttag(self, tag, attributes):
        self.open.content.append(Node(tag, attributes, self.open))
        if tag not in ("img", "meta", "br"):
            self.open = self.open.content[-1]

    def handle_endtag(self, tag):
        self.open = self.open.parent

    def handle_data(self, data):
        self.open.content.append(data)


class PageRejectedError(Exception):
    pass


def _table_rows(root, selector):
    for table in root.all("table"):
        if table.is_at(selector):
            return list(table.all("tr"))
    raise PageRejectedError("no_table")


def _parse_listing(root):
    attribute_names = ("name", "organizer", "format", "players", "winner")
    for row in _table_rows(root, "body>div.main>div>table")[1:]:
        yield {
            "tournament_page": row.link() and BASE_URL + row.link(),
            "data_date": row.attributes.get("data-date"),
            "data_time": row.link("data-time") or row.attributes.get("data-time"),
            **{
                f"data_{name}": row.attributes.get(f"data-{name}")
                for name in attribute_names
            },
        }


def _parse_standings(root):
    rows = _table_rows(root, "body>div.main>div>div.standings.completed>table")
    for row in rows[1:]:
        cells = dict(
            zip(["".join(cell.texts()) for cell in rows[0].all("th")], row.all("td"))
        )
        if not {"Place", "Name", "Record"} <= cells.keys():
            raise PageRejectedError("missing_column")
        decklist_url = (
            BASE_URL + cells["List"].link()
            if "List" in cells and cells["List"].link()
            else None
        )
        yield {
            **{
                name.lower(): cells[name].value() if name in cells else None
                for name in ("Place", "Name", "Record", "Deck", "Points")
            },
            "decklist_link": decklist_url,
            "matches": decklist_url and decklist_url.replace("/decklist", ""),
        }


def _parse_history(root):
    history_divs = [div for div in root.all("div") if "history" in div.classes]
    for table in [table for div in history_divs for table in div.all("table")][:1]:
        for row in list(table.all("tr"))[1:]:
            if len(values := [cell.value() for cell in row.all("td")]) >= 5:
                yield dict(zip(("round", "result", "p2"), values))


def _parse_decklist(root):
    for section in (node for node in root.all() if "cards" in node.classes):
        headings = [
            "".join(node.texts()) for node in section.all() if "heading" in node.classes
        ]
        heading = "".join(headings[:1]).lower().replace("créature", "creature")
        kinds = [kind for kind in ("energy", "trainer", "creature") if kind in heading]
        if not kinds:
            raise PageRejectedError("bad_heading")
        for line in section.all("p"):
            match = re.match(
                r"([0-9]{1,9})\s+([-\w\s'’]+)(\([-\w]+\))?", "".join(line.texts())
            )
            if not match:
                raise PageRejectedError("bad_card_line")
            *_, resource, set_code, card_number = ["", "", ""] + (
                line.link() or ""
            ).split("/")[1:]
            code_from_url = (
                f"{set_code}-{card_number}"
                if resource == "cards" and set_code and card_number
                else None
            )
            code = match[3][1:-1] if match[3] else code_from_url
            yield dict(
                quantity=int(match[1]), name=match[2].strip(), code=code, kind=kinds[0]
            )


READERS = {
    "listing": _parse_listing,
    "standings": _parse_standings,
    "history": _parse_history,
    "decklist": _parse_decklist,
}


def tournament_date(text):
    date_part = (text or "").split("T")[0]
    try:
        return (
            dt.date.fromisoformat(date_part)
            if re.fullmatch("[0-9]{4}-..-..", date_part)
            else None
        )
    except ValueError:
        return None


class ReferenceCrawl:
    """Reference crawl results. `rows[kind][url]` holds each accepted page's records, with pages in fetch order."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.rows = {kind: {} for kind in READERS}
        self.failures = []
        attempts, fetched_pages = defaultdict(list), {}
        fetches = read_table(data_dir, "site_pages")
        for fetch in sorted(
            fetches, key=lambda row: (row["fetched_at"], row["fetch_id"])
        ):
            attempts[fetch["url"]].append(fetch["page_kind"])
            if fetch["status"] == 200 and fetch["html"] is not None:
                fetched_pages.pop(fetch["url"], None)
                fetched_pages[fetch["url"]] = (fetch["page_kind"], fetch["html"])
        for url, kinds in attempts.items():
            if url not in fetched_pages:
                self.failures.append((url, kinds[-1], "unavailable", len(kinds)))
        for url, (kind, html) in fetched_pages.items():
            try:
                if kind in READERS:
                    self.rows[kind][url] = list(READERS[kind](TreeBuilder(html).root))
            except PageRejectedError as error:
                self.failures.append((url, kind, str(error), len(attempts[url])))

    def numbered(self, kind, start=1):
        return [
            (url, row_number, *row.values())
            for url, rows in self.rows[kind].items()
            for row_number, row in enumerate(rows, start)
        ]

    def incoming(self, month):
        """Return the latest incoming record per key for each raw table. `month=None` selects all months."""
        records = {table: {} for table in RAW_TABLES}
        for row in (row for rows in self.rows["listing"].values() for row in rows):
            in_month = month is None or str(
                tournament_date(row["data_date"])
            ).startswith(month)
            if row["tournament_page"] and in_month:
                records[TOURNAMENTS][row["tournament_page"],] = row
        players_by_history_url = defaultdict(list)
        for (url,) in records[TOURNAMENTS]:
            for row in self.rows["standings"].get(url, []):
                records[STANDINGS][url, row["name"]] = row
                players_by_history_url[row["matches"]].append((url, row["name"]))
                if (
                    cards := self.rows["decklist"].get(row["decklist_link"])
                ) is not None:
                    records[DECKS][url, row["name"]] = row | {"cards": cards}
        for history_url, games in self.rows["history"].items():
            for url, player in players_by_history_url[history_url]:
                records[MATCHES] |= {
                    (url, game["round"], player): game for game in games
                }
        return records

    def stored(self):
        """Return the latest stored record per key for each raw table."""
        lines_by_parent = defaultdict(list)
        for line in read_table(self.data_dir, CARD_LINES):
            lines_by_parent[line["parent_id"]].append(line)
        records = {table: {} for table in RAW_TABLES}
        for table in RAW_TABLES:
            rows = read_table(self.data_dir, table.name)
            for row in sorted(rows, key=lambda row: (row["load_id"], row["row_id"])):
                cards = sorted(
                    lines_by_parent[row["row_id"]], key=lambda line: line["list_idx"]
                )
                records[table][tuple(row[key] for key in table.keys)] = row | {
                    "cards": cards
                }
        return records

    def merged(self, month):
        """Upsert incoming records into the stored ones and return each raw table's rows as tuples."""
        stored = self.stored()
        incoming = self.incoming(month)
        tables = {table.name: [] for table in RAW_TABLES} | {CARD_LINES: []}
        for table in RAW_TABLES:
            for row_id, (key, row) in enumerate(
                (stored[table] | incoming[table]).items()
            ):
                fields = [
                    (row | dict(zip(table.keys, key)))[field] for field in table.fields
                ]
                tables[table.name].append((row_id, 1, dt.datetime(2026, 4, 1), *fields))
                for position, card in enumerate(row["cards"] if table == DECKS else []):
                    card_fields = [
                        card[name] for name in ("name", "code", "quantity", "kind")
                    ]
                    tables[CARD_LINES].append(
                        (len(tables[CARD_LINES]), row_id, position, *card_fields)
                    )
        return tables
