"""Small input tables full of unusual rows.

All names, pages and load lines here are made up for the tests, and many are broken on purpose.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from html import escape
from itertools import count, cycle

from deckmill.sources.pages import BASE_URL

# "ann-x" in "y" and "ann" in "x-y" get the same id. U+FF21 sorts before the emoji by code
# point, but after it in UTF-16.
PLAYERS = ["ann", "Ann", "ann-x", "", " ", "Ñu", "Ñu", "Ａ", "😀", "o'b", 'q"t', "a&b"]
PAGES = [f"{BASE_URL}/tournament/t{number}/standings" for number in range(14)]
TOURNAMENTS = [*PAGES, "y", "x-y", ""]
CARDS = [
    "Pimblet",
    "pimblet",
    "Key A",
    "Key B",
    "Key C",
    "Key D",
    "Fire Energy",
    "",
    "Ａ",
    "😀",
]
CARDS += [f"Tech {number}" for number in range(8)]
RESULTS = ["WIN"] * 5 + ["LOSS"] * 6 + ["TIE", "TIE", "win", "BYE", "", "other"]
VALID_DATES = [
    "2024-12-31T23:59:59-11:00",
    "2025-01-01",
    "2025-03-09T",
    "2025-03-09",
    "2025-10-31",
    "2025-11-01",
    "2026-01-01",
    "2026-01-31T23:00:00Z",
    "2026-02-01",
]
INVALID_DATES = [
    None,
    "",
    "2025-02-29",
    "2026-1-5",
    " 2026-01-05",
    "2026-01-05\n",
    "0000-01-01",
    "TBA",
]
COUNTS = [None, "", "8", "007", "1,024", "-3", "1234567890", "٣", "8\n"]
ROUNDS = ["1", "2", "3", "03", "4", "Top 4", ""]

_START = dt.datetime(2025, 3, 9, 1, 30)
_WEEK = dt.timedelta(days=7)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    chance = random.Random(seed)
    pick = chance.choice
    ids = iter(chance.sample(range(-50_000, 50_000), 20_000))

    def load() -> tuple:
        number = chance.randrange(5)
        return number + 8, _START + number * _WEEK + dt.timedelta(
            microseconds=pick([0, 0, 1])
        )

    def stored(*fields) -> tuple:
        return next(ids), *load(), *fields

    def versions() -> range:
        return range(pick([0, 1, 1, 1, 1, 2, 3]))

    def date() -> str | None:
        return pick(VALID_DATES * 4 + INVALID_DATES)

    def cards() -> list[tuple]:
        if chance.random() < 0.2:
            return [
                ("Key A", None, 2, "trainer"),
                ("Tech 0", pick(["A-1", "B-2"]), 1, "creature"),
            ]
        kinds = ["creature", "creature", "trainer", "energy", "Trainer"]
        return [
            (
                pick(CARDS),
                pick([None, "", "A-1", "B-2"]),
                pick([-3, 0, 1, 2, 4, 44]),
                pick(kinds),
            )
            for _ in range(pick([0, 1, 2, 4, 6, 9, 9]))
        ]

    entries = [
        (tournament, player) for tournament in TOURNAMENTS[2:] for player in PLAYERS
    ]
    records = [
        "",
        "1 - 2 - 0",
        "2 - 2 - 1drop",
        "1-2-0",
        "1 - 2 - 1234567890",
        "02 - 3 - 0",
    ]
    decks = [
        stored(*entry, pick([None, "link"])) for entry in entries for _ in versions()
    ]
    matches = [
        stored(
            tournament, stage, player, pick([opponent] * 6 + PLAYERS[:4]), pick(RESULTS)
        )
        for tournament in TOURNAMENTS[1:]
        for stage in ROUNDS
        for seats in [chance.sample(PLAYERS, len(PLAYERS))]
        for player, opponent in zip(seats, reversed(seats))
        for _ in versions()
    ]
    return {
        "tournaments": [
            stored(
                page,
                date(),
                None,
                "Cup",
                "",
                pick([None, "A", "a"]),
                pick(COUNTS),
                None,
            )
            for page in [None, None, *TOURNAMENTS[:-2]]
            for _ in range(pick([1, 1, 2]))
        ],
        "tournament_participants": [
            stored(
                *entry,
                place,
                pick(records),
                pick([None, "", "X", "Y"]),
                None,
                None,
                None,
            )
            for entry, place in zip(
                entries, cycle(["DQ", "", "08", *map(str, range(14))])
            )
            for _ in versions()
        ],
        "participant_deck": decks,
        "participant_deck_cards": [
            (next(ids), parent, position, *card)
            for parent in [deck[0] for deck in decks]
            + list(range(50_000, 120_000, 1_000))
            for position, card in enumerate(cards())
        ],
        "participant_matches": matches,
        "site_pages": _generate_fetches(chance, date),
        "load_lines": _generate_load_lines(chance, load, date, cards),
        "card_sets": [
            ("A", "😀", dt.date(2025, 1, 1), None),
            ("B", "Ａ", dt.date(2025, 1, 1), "x"),
            ("C", "Late", dt.date(2026, 1, 31), "x"),
            ("D", "Late", dt.date(2026, 1, 31), "y"),
            ("E", "Unplayed", dt.date(2030, 1, 1), None),
        ],
        "archetype_rules": [
            (-1, "Key D", None, "Unknown", "Unknown"),
            (2, "Key A", None, "Vorlith", "plain"),
            (3, "Key A", None, "Vorlith", "plain"),
            (4, "Key B", None, "Brazzock", ""),
            (5, "Key C", "Key C", "Quenmoth", "twice"),
            (6, "Key B", "Key A", "Neo VORLITH", "pair"),
            (7, "Key A", "Key B", "Vorlith Box", "pair"),
            (8, "Key A", "", "Vorlith", "nameless"),
            (9, "Never played", None, "Dead", "dead"),
        ],
        "lookup_lines": _generate_lookup_lines(),
    }


def _generate_lookup_lines() -> list[tuple]:
    files = {
        "sets.csv": [
            "Header,HDR,2025-01-01,A",
            '"Salt, ""Soot""",QSC,2024-10-18,\r',
            " Spaced ,S ,2024-10-18, ",
            "Short,S,2024-10-18",
            "Long,L,2024-10-18,A,",
            '"",E,2024-10-18,A',
            "Impossible,I,2025-02-29,A",
            "Loose,L,2025-2-9,A",
            "",
            "\r",
            "#Hash,H,2025-02-09,\\",
        ],
        "rules.csv": [
            "card_name_1,card_name_2,archetype,sub_archetype\r",
            "Key B,,Brazzock,new\r",
            "Key B,,Brazzock,new\r",
            "",
            'Key A,"",Vorlith,plain',
            'Key A,Tech 0,Vorlith,"Vorlith, ""Toolbox"""',
            "Key C,Quenmoth",
            "Key C,,Quenmoth,",
            "Key D,,Too,many,fields",
        ],
        "notes.csv": ["a,b,c,d", "a,b,2025-01-01,d"],
    }
    ids = count()
    return [
        (next(ids), name, number, line)
        for name, lines in files.items()
        for number, line in enumerate(lines, 1)
    ]


def _generate_load_lines(chance: random.Random, load, date, cards) -> list[tuple]:
    pick = chance.choice

    def record(target: str) -> dict:
        tournament = pick(TOURNAMENTS[:6])
        player = pick(PLAYERS)
        if target == "tournaments":
            return {"tournament_page": pick([tournament, "new"]), "data_date": date()}
        if target == "tournament_participants":
            return {
                "tournament_link": tournament,
                "name": player,
                "place": 1,
                "record": "",
            }
        if target == "participant_deck":
            listed = [
                dict(zip(["name", "code", "quantity", "kind"], card))
                for card in cards()
            ]
            return {"player": player, "tournament": tournament, "decklist": listed}
        game = {
            "Round": pick([3, *ROUNDS]),
            "P2": pick(PLAYERS),
            "Result": pick([True, *RESULTS]),
        }
        return {
            "tournament": tournament,
            "P1": player,
            **game,
            "crawler": {"P1": [None]},
        }

    def broken(fields: dict) -> str | None:
        text = json.dumps(fields)
        field = pick(list(fields))
        card = {"name": "Key A", "kind": "trainer"}
        quantity = pick(["4", 4.0, 2**31, -(2**31), None, True, [4], {"quantity": 4}])
        bad_list = pick(["[]", {}, 5, [None], [[]], ["x"], [{"quantity": 1}]])
        return pick(
            [
                *[
                    None,
                    "",
                    "null",
                    "[]",
                    f"[{text}]",
                    text[:-1],
                    text + "x",
                    f"{text},{text}",
                ],
                f" {text}\n",
                text.replace('"', "'"),
                json.dumps(fields | {field: None}),
                json.dumps({name.swapcase(): value for name, value in fields.items()}),
                *[json.dumps(fields | {"decklist": [card | {"quantity": quantity}]})]
                * 4,
                *[json.dumps(fields | {"decklist": bad_list})] * 4,
            ]
        )

    targets = ["tournament_participants", "side_events"] + ["participant_deck"] * 5
    targets = (targets + ["participant_matches"] * 4) * 40 + ["tournaments"] * 8
    lines = []
    for line_id, target in enumerate(targets):
        fields = record(target)
        text = json.dumps(fields, ensure_ascii=pick([True, False]))
        lines.append(
            (
                line_id,
                *load(),
                target,
                broken(fields) if chance.random() < 0.4 else text,
            )
        )
    return lines + chance.sample(lines, 40)


def render_page(content: str) -> str:
    """A page around some content, with look-alike markup in its menu, script and comment."""
    decoy = '<div class="main"><div><table><tr></tr><tr data-name="decoy"></tr></table></div></div>'
    return (
        f"<!DOCTYPE html><html><head><script>if (1 < 2) x = '{decoy}';</script></head><BODY>"
        f"<!-- {decoy} --><nav>{decoy}</nav><div class='wide main'><div>{content}</div></div>"
        "<footer><p>3 house rules</p></footer></BODY></html>"
    )


def _generate_fetches(chance: random.Random, date) -> list[tuple]:
    pick = chance.choice

    def table(header: str, rows: list[str]) -> str:
        shape = pick(
            ["{}{}", "<tbody>{}{}</tbody>", "<thead>{}</thead>\n<tbody>{}</tbody>"]
        )
        return f"<table>{shape.format(f'<tr>{header}</tr>', ''.join(rows))}</table>"

    def cell(value: str) -> str:
        text = escape(value)
        icon = f'<span data-tooltip="{text}"><img src=i.png></span>'
        return f"<td>{pick([text, f' <b>{text}</b>&nbsp;<!-- x -->', icon])}</td>"

    def listing() -> str:
        rows = []
        for address in chance.sample(PAGES, 6) + [BASE_URL]:
            day = pick([date(), "2026-01-15"])
            dated = "" if day is None else f'data-date="{day}"'
            link = f"<a href='{address.removeprefix(BASE_URL)}' data-time='{pick(['', '5'])}'>x</a>"
            rows.append(
                f'<tr {dated} DATA-NAME="a &amp; b > c" data-time=9 data-winner>'
                f"<td>{pick([link] * 8 + ['', '<a>x</a>' + link])}</td></tr>"
            )
        return table("<th>Name</th>", rows)

    def standings() -> str:
        optional = chance.sample(["Deck", "Points", "Name "], 2)
        headers = chance.sample(
            ["Place", "Name", "Record", "List", *optional], pick([6] * 4 + [4])
        )
        rows = []
        for player in chance.choices(PLAYERS, k=pick([0, 7, 7, 7, 9])):
            link = f"<td><a href='/p/{chance.randrange(24)}/decklist'><i></i></a></td>"
            cells = {
                "Name": cell(player),
                "List": pick([link] * 6 + ["<td><a href=''></a></td>"]),
            }
            shown = headers[: pick([6] * 30 + [5])]
            rows.append(
                f"<tr>{''.join(cells.get(name, cell(name)) for name in shown)}</tr>"
            )
        state = pick(["completed"] * 9 + ["running"])
        header = "".join(f"<th>{name}</th>" for name in headers)
        return f'<div class="{state} standings">{table(header, rows)}</div>'

    def history() -> str:
        games = [
            [pick(ROUNDS), pick(RESULTS), pick(PLAYERS), "", "1 - 0"] for _ in range(4)
        ]
        rows = [
            f"<tr>{''.join(map(cell, game[: pick([5, 5, 5, 4])]))}</tr>"
            for game in games
        ]
        box = pick(["history"] * 8 + ["history-note"])
        return f'<div class="{box}"><div>{table("<td></td>" * 5, rows)}</div></div>'

    def decklist() -> str:
        lines = [
            "4 Key A (A-1)",
            "<b>2</b>&nbsp;<a href='/cards/B/2'>Key B</a>&nbsp;",
            "<a href='/cards/B/2/'>1 St. Olp (A-1)</a>",
            "<a href='/cards/C/3'>3  Ñu’s_-&#39;²(A 1)</a>",
            "000000001\nÑu",
        ] * 9 + [" 1 Late", "1234567890 Many", "x", "", "3", "3 (A-1)"]
        headings = ["CRÉATURES (3)", "Creature", "Trainer", "trainer energy"] * 3 + [
            "Sideboard"
        ]
        return "".join(
            f"<div class='cards column'><h3 class=heading>{pick(headings)}</h3>"
            + "".join(
                f"<p>{line}</p>" for line in chance.choices(lines, k=pick([0, 2, 3]))
            )
            + "<!-- <p>no card</p> --></div><div class='cards-note'><p>note</p></div>"
            for _ in range(pick([0, 1, 2, 2]))
        )

    addresses = [(f"{BASE_URL}/list/{number}", listing) for number in range(6)]
    addresses += [(address, standings) for address in PAGES[:-1]]
    addresses += [(f"{BASE_URL}/p/{number}", history) for number in range(22)]
    addresses += [(f"{BASE_URL}/p/{number}/decklist", decklist) for number in range(22)]
    ids = iter(chance.sample(range(10_000), 1_000))
    fetches = []
    for url, usual in addresses:
        for _ in range(pick([1, 2, 3])):
            make = pick([usual] * 20 + [history, listing])
            html = pick(
                [render_page(make())] * 12 + [None, "", render_page("<p>Closed</p>")]
            )
            at = _START + dt.timedelta(minutes=30 * chance.randrange(5))
            status = pick([200] * 12 + [404, 429, 501, 503])
            kind = pick([make.__name__] * 30 + ["help"])
            fetches.append((next(ids), url, kind, at, status, html))
    return fetches
