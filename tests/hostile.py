"""Generate a small random archive full of edge cases: nulls, ties, duplicates, boundary values and malformed text.

All names and corrupted text are synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from scoreline.sources.default_rules import STAGE_RULES
from scoreline.sources.schemas import ARCHIVE, MATCH_COLUMNS, RAW_LAYER, TEXT, TIME

INT_MAX = 2**31 - 1

TEAMS = {
    "ALB": ["Alba", "Alba", "Alba ", "ALBA"],
    "ALN": ["Alba North", "Alba win"],
    "BOR": ["Boria", 'td">Boria'],
    "BFR": ["Boria FR"],
    "ÇEL": ["Çelia", "�elia"],
    "alb": ["Alba"],
    "\U0001d538": ["\U0001d538stra"],
    "ﬁ": ["ﬁnia", ""],
    "": ['Dorn, "East"\r\nand\\ West'],
}
PLAYERS = [
    "KOVAR",
    "J. KOVAR",
    "J.KOVAR",
    "Jan KOVAR",
    "KOVARS",
    "KOVAR ",
    "MÖRIĆ",
    "MÜRIĆ",
    "M�RI?",
    "MÖRI?",
    "MORIC",
    "M\U0001d538RIĆ",
    "A_%B",
    "LINE\nBREAK",
    "#1",
    "",
    ".",
    " .",
    "?",
    "É",
]
STAGES = [
    "Group A",
    "Group B",
    "group A",
    "Preliminary 1",
    "First round",
    "Round of 16",
    "Quarter-finals",
]
STAGES += ["Semi-finals", "Third place", "Final", "Final", "Final ", "Replay", ""]
EDGE_CASE_TOKENS = [
    "G90+2'",
    "g7'",
    "G'",
    "G",
    "P",
    "G1234'",
    "G007'",
    "G7'",
    "G0'",
    "MP5'",
    "",
    "G5'\n",
    "O'",
    "G9\t'",
]
EDGE_CASE_TOKENS += ["G120'", "G121'", "G45+100'", "Goal", "OG", "RSY3'", "G٣'"]
EDGE_CASE_TIMES = [
    datetime(1899, 12, 31, 23, 59, 59, 999999),
    datetime(1969, 12, 29),
    datetime(2020, 1, 1),
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 11, 7, 1, 30, 0, 500),
    datetime(9999, 12, 20),
]
ATTENDANCE_VALUES = [
    "81.300",
    " 1.204.377 ",
    "5",
    "n/a",
    "ca. 81.300",
    "1.23",
    "",
    "9" * 15,
    "9" * 16,
    "12\n",
    "1234.567",
    "007",
]
YEARS = [1990, 1994, 1998, 2018, 2022]


class _RandomGenerator(random.Random):
    def chance(self, share: float) -> bool:
        return self.random() < share

    def with_holes(self, row: dict, keep=(), share: float = 0.04) -> dict:
        return {
            name: None if name not in keep and self.chance(share) else value
            for name, value in row.items()
        }

    def name_of(self, initials: str | None = None) -> str:
        return self.choice(
            TEAMS[self.choice(list(TEAMS)) if initials is None else initials]
        )

    def near(self, base_time: datetime) -> datetime:
        if self.chance(0.05):
            return self.choice(EDGE_CASE_TIMES)
        hours = self.choice([0, 0, 2, 24, 48, 50, 96, -48, 4000])
        return base_time + timedelta(
            hours=hours, microseconds=self.choice([0, 0, 0, 1, -1])
        )


def _editions(rng: _RandomGenerator) -> list[dict]:
    rows = [
        {
            "competition_id": competition_id,
            "edition_year": year,
            "country": rng.choice(
                [rng.name_of(), rng.name_of(), "Alba/Boria", "Alba//Alba/ Boria", ""]
            ),
            **{
                placing: rng.name_of()
                for placing in ("winner", "runners_up", "third", "fourth")
            },
            "goals_scored": rng.choice([0, 12, INT_MAX]),
            "qualified_teams": rng.choice([0, 8, 9]),
            "matches_played": rng.choice([0, -1, 7, 20]),
            "attendance": rng.choice(ATTENDANCE_VALUES),
        }
        for competition_id in range(1, 7)
        for year in YEARS
        if rng.chance(0.85)
    ]
    return [
        rng.with_holes(row, keep=("competition_id", "edition_year"), share=0.12)
        for row in rows
    ]


def _generate_report(rng: _RandomGenerator, match_id: int) -> dict:
    home, away = rng.choices(["ALB", "ALB", "BOR", *TEAMS], k=2)
    team_names = [rng.name_of(home), rng.name_of(away)]
    win_suffixes = [
        " win after extra time ",
        " win on penalties (4 - 3) ",
        " win on penalties (9 - 10)x",
        "",
    ]
    win_suffixes += [" win on penalties (100 - 3)", " winners"]
    year = rng.choice(YEARS)
    kickoff = datetime(year, 6, rng.randint(1, 12))
    goals = [0, 0, 1, 1, 1, 2, 2, 2, 3, 3] * 8 + [-1, INT_MAX, -INT_MAX - 1]
    return {
        "match_id": match_id,
        "competition_id": rng.choice([1, 1, 1, 2, 3, 9]),
        "edition_year": year,
        "round_id": 1,
        "stage": rng.choice(STAGES),
        "home_team_name": team_names[0],
        "home_team_initials": home,
        "home_team_goals": rng.choice(goals),
        "away_team_name": team_names[1],
        "away_team_initials": away,
        "away_team_goals": rng.choice(goals),
        "win_conditions": rng.choice([" ", " ", "", *team_names, *team_names])
        + rng.choice(win_suffixes + [""] * 3),
        "kickoff": rng.choice(EDGE_CASE_TIMES) if rng.chance(0.04) else kickoff,
        "stadium": rng.choice(
            ["Oval, North End", ' "The" Bowl ', "Two\rLines\n", "null", "\\N"]
        ),
        "attendance": rng.choice([0, -5, 900, 1200, 50000, INT_MAX]),
        "received_at": rng.near(kickoff),
    }


def _generate_player_lines(rng: _RandomGenerator, match: dict, side: str) -> list[dict]:
    """Generate player lines whose goals often sum to the side's score, mixed with other events and noise."""
    own_team = match[f"{side}_team_initials"]
    opponent = match[f"{'away' if side == 'home' else 'home'}_team_initials"]
    tokens_by_player = {
        (own_team, player): []
        for player in rng.sample(PLAYERS, rng.choice([0, 2, 5, 15]))
    }
    for _ in range(min(match[f"{side}_team_goals"], 3)):
        event_type = rng.choice(["G", "G", "G", "P", "OG"])
        scorer = (opponent if event_type == "OG" else own_team, rng.choice(PLAYERS))
        tokens_by_player.setdefault(scorer, []).append(
            f"{event_type}{rng.choice([1, 15, 16, 45, 46, 60, 77, 90, 91])}'"
        )
    lines = []
    for (team, player), tokens in tokens_by_player.items():
        tokens += [
            f"{event_type}{rng.choice([0, 15, 46, 60, 90, 95])}'"
            for event_type in "YRIO"
            if rng.chance(0.15)
        ]
        tokens += rng.choices(
            EDGE_CASE_TOKENS + tokens, k=rng.choice([0] * 14 + [1, 3])
        )
        line = {
            "match_id": match["match_id"] + (10_000 if rng.chance(0.02) else 0),
            "team_initials": team,
            "player_name": player,
            "event_codes": " ".join(rng.sample(tokens, len(tokens))),
            "line_up": rng.choice("SSSNNs"),
            "shirt_number": rng.randint(-1, 40),
            "player_position": rng.choice(["GK", "DF", "MF", "FW", "C", None]),
            "coach_name": rng.choice(["ÁBEL", "ZORN", "Zorn", ""]),
            "received_at": rng.near(min(match["received_at"], datetime(9000, 1, 1))),
        }
        lines.append(rng.with_holes(line, share=0.015))
        if rng.chance(0.15):
            resend_overrides = {
                "received_at": rng.near(datetime(2020, 1, 1)),
                "event_codes": line["event_codes"] + " Y88'",
            }
            lines.append(
                {
                    **line,
                    **dict(
                        rng.sample(sorted(resend_overrides.items()), rng.randint(0, 2))
                    ),
                }
            )
    return lines


def _generate_report_versions(rng: _RandomGenerator, match: dict) -> list[dict]:
    versions = [rng.with_holes(match, share=0.03)]
    while rng.chance(0.3):
        conflicting_report = rng.with_holes(
            _generate_report(rng, match["match_id"]), share=0.2
        )
        changed_cols = rng.sample(
            sorted(conflicting_report), rng.choice([0, 1, 1, 4])
        ) + ["received_at"] * rng.randint(0, 1)
        versions.append(
            {
                **versions[-1],
                **{name: conflicting_report[name] for name in changed_cols},
            }
        )
    return versions


def _generate_corrections(rng: _RandomGenerator, n_matches: int) -> list[dict]:
    changes = []
    for change_id in rng.sample(range(1000), 150):
        match = _generate_report(
            rng, 7 if rng.chance(0.35) else rng.randint(n_matches - 25, n_matches + 5)
        )
        match.update(
            competition_id=rng.choice([2, 8]),
            home_team_goals=rng.choice([1, 1, 1, 2]),
            away_team_goals=0,
        )
        changes.append(
            {
                "change_id": change_id,
                "change_kind": rng.choice(
                    ["upsert"] * 5 + ["delete", "delete", "Delete"]
                ),
                "changed_at": datetime(2023, 1, rng.randint(1, 9)),
                **rng.with_holes(
                    {name: match[name] for name in MATCH_COLUMNS},
                    keep=["match_id"],
                    share=0.1,
                ),
            }
        )
    return changes + rng.sample(changes, 20)


def _generate_csv_field(rng: _RandomGenerator, data_type) -> str:
    if rng.chance(0.02):
        numbers = [
            "n/a",
            "2.0",
            " 1",
            "+1",
            "-",
            "1.",
            "2147483648",
            "-9223372036854775808",
            "9223372036854775808",
        ]
        timestamps = [
            "2021-02-29 10:00:00",
            "2020-01-01 24:00:00",
            "2020-01-01T10:00:00",
            "2020-1-01 10:00:00",
        ]
        return rng.choice(
            [
                *numbers,
                *timestamps,
                "2020-01-01 10:00:60",
                "1\r",
                'a"b',
                '"open',
                '"a"b',
                '"""',
                "a,b",
            ]
        )
    if data_type == TEXT:
        return rng.choice(
            [
                "Alba",
                " ",
                "",
                '""',
                '"a,b"',
                '"say ""hi"""',
                '""""',
                '","',
                "81.300",
                "É\\",
            ]
        )
    if data_type == TIME:
        return rng.choice(
            ["2020-02-29 23:59:59", '"1582-10-10 00:00:00"', "2021-03-14 02:30:00", ""]
        )
    return rng.choice(["1", "-0", "0" * 25 + "7", '"12"', "-2147483648", "", '""'])


def _generate_csv_file(rng: _RandomGenerator, dataset: str) -> str:
    columns = [
        (field.name, field.dataType)
        for field in RAW_LAYER.get(dataset, RAW_LAYER["editions"])
    ]
    columns = [
        column for column in columns if column[0] != "received_at" and rng.chance(0.97)
    ]
    columns += rng.choices(
        [("Notes", TEXT), ("", TEXT), ("received_at", TIME), *columns],
        k=rng.choice([0, 0, 2]),
    )
    if rng.chance(0.3):
        rng.shuffle(columns)
    header_styles = [
        str.upper,
        str.title,
        lambda name: name.replace("_", "-") + " 2",
        lambda name: f'"{name}É"',
    ]
    header = rng.choice(["", "\N{BYTE ORDER MARK}"]) + ",".join(
        rng.choice(header_styles)(name) for name, _ in columns
    )
    lines = [
        ",".join(_generate_csv_field(rng, data_type) for _, data_type in columns)
        for _ in range(rng.randint(0, 9))
    ]
    lines += rng.choices(
        ["", " ", header, "," * (len(columns) - 1)], k=rng.randint(0, 2)
    )
    rng.shuffle(lines)
    text = "".join(
        row + rng.choice(["\n", "\r\n"])
        for row in ["" if rng.chance(0.06) else header, *lines]
    )
    return text[: rng.choice([None, None, None, -1])]


def _assign_row_ids(table: str, rows: list[tuple]) -> list[dict]:
    return [
        dict(zip(ARCHIVE[table].names, (row_id, *row)))
        for row_id, row in enumerate(rows)
    ][::-1]


def generate_tables(seed: int, n_matches: int = 400) -> dict[str, list[dict]]:
    """Generate rows for every archive table, keyed by table name."""
    rng = _RandomGenerator(seed)
    matches = [_generate_report(rng, match_id) for match_id in range(n_matches)]
    reports = [
        version
        for match in matches
        for version in _generate_report_versions(rng, match)
    ] + [{}, {}]
    lines = [
        line
        for match in matches
        for side in ("home", "away")
        for line in _generate_player_lines(rng, match, side)
    ] + [{}]
    datasets = rng.choices([*RAW_LAYER, "match_results", "venues"], k=120)
    files = [(dataset, _generate_csv_file(rng, dataset)) for dataset in datasets] + [
        ("editions", "")
    ]
    name_rules = [
        ("team", "exact", "�elia", None, "Çelia"),
        ("team", "contains", ">Boria", None, "Boria FR"),
        ("team", "prefix", "Alba", "alb", "Lesser Alba"),
        ("team", "regex", "Alba", None, "never"),
        ("placing", "exact", "Alba", "ALB", "never"),
        ("placing", "contains", "Boria", None, "Boria"),
        ("successor", "prefix", "Boria", None, "Boria"),
        ("successor", "prefix", "", "ALN", "Alba"),
        ("player", "exact", "J. KOVAR", None, "KOVAR"),
        ("player", "contains", "KOVAR", "BOR", "Jan KOVAR?"),
        ("player", "exact", "J. KOVAR", None, "hidden"),
        ("player", "prefix", "M�", None, "MORIC"),
        ("player", "contains", "_%", None, "UNNAMED"),
        ("player", "contains", "K.V", None, "never"),
        ("player", "Exact", "KOVAR", None, "never"),
    ]
    return {
        "editions": _editions(rng),
        "match_results": rng.sample(reports, len(reports)),
        "player_lines": rng.sample(lines, len(lines)),
        "match_corrections": _generate_corrections(rng, n_matches),
        "csv_files": _assign_row_ids("csv_files", files),
        "stage_rules": _assign_row_ids(
            "stage_rules", [("suffix", "A", 8), *STAGE_RULES, ("contains", "pla", 11)]
        ),
        "name_rules": _assign_row_ids("name_rules", name_rules),
    }
