"""End-to-end CLI tests on CSV files for one competition, checked against hand-calculated results.

The files use short header names and the built-in rules. Scores, events and corrupted names are synthetic test data.
"""

from __future__ import annotations

import pytest

from scoreline import cli
from scoreline.plans import dashboard
from scoreline.sources.layers import Lake
from tests.support import assert_rows

EDITIONS_CSV = """\
Year,Country,Winner,Runners-Up,Third,Fourth,GoalsScored,QualifiedTeams,MatchesPlayed,Attendance
1950,Brazil,Uruguay,Brazil,,,3,2,1,81.300
1990,Italy,Germany FR,Argentina,Italy,England,7,5,4,1.204.377
1994,USA,Brazil,Italy,,Bulgaria,4,5,3,
2002,Korea/Japan,Japan,,,,,,,
2006,Germany,Germany DR,,,,,,,
2010,South Africa,Spain,Netherlands,Germany,Uruguay,7,7,4,
2014,Brazil,Germany,Argentina,Netherlands,Brazil,11,9,6,
"""

MATCHES_CSV = """\
MatchID,Year,Stage,Home Team Name,Home Team Initials,Home Team Goals,\
Away Team Goals,Away Team Name,Away Team Initials,Win conditions,City
101,1990,Group A,Italy,ITA,1,0,USA,USA, ,
102,1990,Semi-finals,Germany FR,FRG,1,1,England,ENG,Germany FR win on penalties (4 - 3) ,
103,1990,Final,Germany FR,FRG,1,0,Argentina,ARG, ,
104,1990,Match for third place,Italy,ITA,2,1,England,ENG, ,
201,1994,Group C,Germany,GER,1,0,Bolivia,BOL, ,
202,1994,Quarter-finals,Bulgaria,BUL,2,1,Germany,GER, ,
203,1994,Final,Brazil,BRA,0,0,Italy,ITA,Brazil win on penalties (3 - 2) ,
301,2010,Group H,Spain,ESP,0,1,Switzerland,SUI, ,
302,2010,Round of 16,Paraguay,PAR,0,0,Japan,JPN,Paraguay win on penalties (5 - 3) ,
303,2010,Final,Netherlands,NED,0,1,Spain,ESP,Spain win after extra time ,
304,2010,Play-off for third place,Uruguay,URU,2,3,Germany,GER,,
401,2014,Preliminary round,C�te d'Ivoire,CIV,2,1,Japan,JPN, ,
402,2014,Group F,Argentina,ARG,2,1,"rn"">Bosnia and Herzegovina",BIH, ,
403,2014,Final,Germany,GER,1,0,Argentina,ARG, ,
403,2014,Final,Germany,GER,1,0,Argentina,ARG, ,
404,2014,Third place,Brazil,BRA,0,3,Netherlands,NED, ,
405,2014,Semi-finals,Ghana,GHA,0,0,Spain,ESP, ,
406,2014,Unlisted stage,Chile,CHI,1,0,Ghana,GHA, ,
407,2014,First round,Portugal,POR,2,1,Ghana,GHA,,
501,1950,Group 6,Uruguay,URU,2,1,Brazil,BRA, ,
,,,,,,,,,,
"""

PLAYERS_CSV = """\
MatchID,Team Initials,Player Name,Event
103,FRG,BREHME,P85'
103,FRG,KLINSMANN,Y10' G20'
202,GER,Juergen KLINSMANN,G18'
201,GER,Juergen KLINSMANN,G61' G61'
303,ESP,INIESTA,G116'
304,GER,M�LLER,G19'
304,URU,D. FORLAN,G51'
304,URU,SUAREZ,MP90'
403,GER,G�TZE,G113'
403,GER,NEUER,
401,CIV,GERVINHO,G66'
402,BIH,IBI�EVI?,G85'
402,ARG,MESSI,G65' OG70'
402,ARG,MESSI,G65' OG70'
405,GHA,XYZ?A?,G1'
407,POR,C. RONALDO,G80'
203,BRA,RONALDO,G1' g2'
999,ZZZ,UNMATCHED,G5'
,GER,NOID,G5'
"""


@pytest.fixture(
    scope="module", params=["as one run", "stage by stage with inferred types"]
)
def lake(request, spark, tmp_path_factory) -> Lake:
    folder = tmp_path_factory.mktemp("example")
    for name, text in {
        "editions": EDITIONS_CSV,
        "match_results": MATCHES_CSV,
        "sheets": PLAYERS_CSV,
    }.items():
        (folder / f"{name}.csv").write_text(text, encoding="utf-8")
    lake = Lake.at(spark, str(folder / "lake"), str(folder / "dashboard"))
    source_args = [
        str(folder),
        "--competition-id",
        "1",
        "--file",
        "player_lines=sheets.csv",
    ]
    if request.param == "as one run":
        cli.main(["run", *source_args, lake.root, "--outputs", lake.outputs.root])
    else:
        cli.main(["extract", *source_args, lake.raw.root, "--infer-types"])
        cli.main(
            [
                "transform",
                lake.raw.root,
                lake.transformed.root,
                f"--path=editions={lake.raw.root}/edit*/*",
            ]
        )
        cli.main(["load", lake.transformed.root, lake.outputs.root])
    return lake


def test_teams(lake):
    expected = {
        "Brazil 1950": [
            ("Brazil", 0, 0, 1, 0, 0, 1, "Group Stage"),
            ("Uruguay", 1, 0, 0, 0, 0, 2, "Group Stage"),
        ],
        "Italy 1990": [
            ("Argentina", 0, 0, 1, 0, 0, 0, "Runner Up"),
            ("England", 0, 0, 2, 0, 1, 2, "Fourth Place"),
            ("Germany FR", 1, 0, 1, 0, 1, 2, "Champion"),
            ("Italy", 2, 0, 0, 0, 0, 3, "Third Place"),
            ("USA", 0, 0, 1, 0, 0, 0, "Group Stage"),
        ],
        "USA 1994": [
            ("Bolivia", 0, 0, 1, 0, 0, 0, "Group Stage"),
            ("Brazil", 1, 0, 0, 1, 0, 0, "Champion"),
            ("Bulgaria", 1, 0, 0, 0, 0, 2, "Quarter Finals"),
            ("Germany", 1, 0, 1, 0, 0, 2, "Quarter Finals"),
            ("Italy", 0, 0, 1, 0, 1, 0, "Runner Up"),
        ],
        "South Africa 2010": [
            ("Germany", 0, 0, 1, 0, 0, 3, "Third Place"),
            ("Japan", 0, 0, 1, 0, 1, 0, "Round of 16"),
            ("Netherlands", 0, 0, 1, 0, 1, 0, "Runner Up"),
            ("Paraguay", 1, 0, 0, 1, 0, 0, "Round of 16"),
            ("Spain", 1, 0, 1, 1, 0, 1, "Champion"),
            ("Switzerland", 1, 0, 0, 0, 0, 1, "Group Stage"),
            ("Uruguay", 0, 0, 1, 0, 0, 2, "Fourth Place"),
        ],
        "Brazil 2014": [
            ("Argentina", 1, 0, 1, 0, 0, 2, "Runner Up"),
            ("Bosnia and Herzegovina", 0, 0, 1, 0, 0, 1, "Group Stage"),
            ("Brazil", 0, 0, 1, 0, 0, 0, "Fourth Place"),
            ("Chile", 1, 0, 0, 0, 0, 1, None),
            ("Cote d'Ivoire", 1, 0, 0, 0, 0, 2, "Group Stage"),
            ("Germany", 1, 0, 0, 0, 0, 1, "Champion"),
            ("Ghana", 0, 1, 2, 0, 0, 1, None),
            ("Japan", 0, 0, 1, 0, 0, 1, "Group Stage"),
            ("Netherlands", 1, 0, 0, 0, 0, 3, "Third Place"),
            ("Portugal", 1, 0, 0, 0, 0, 2, "Group Stage"),
            ("Spain", 0, 1, 0, 0, 0, 0, None),
        ],
    }
    teams_df = lake.transformed.read("teams").drop(
        "competition_id", "wc_year", "wc_country", "team_initials"
    )
    assert_rows(
        teams_df,
        [(edition, *team) for edition, rows in expected.items() for team in rows],
    )


def test_scorers(lake):
    expected = [
        ("Italy 1990", "Germany FR", "BREHME", 1, 1, 1),
        ("Italy 1990", "Germany FR", "Juergen KLINSMANN", 1, 0, 1),
        ("USA 1994", "Germany", "Juergen KLINSMANN", 2, 0, 1),
        ("USA 1994", "Brazil", "RONALDO", 1, 0, 2),
        ("South Africa 2010", "Spain", "INIESTA", 1, 0, 1),
        ("South Africa 2010", "Germany", "MULLER", 1, 0, 2),
        ("South Africa 2010", "Uruguay", "FORLAN", 1, 0, 3),
        ("Brazil 2014", "Argentina", "MESSI", 1, 0, 1),
        ("Brazil 2014", "Bosnia and Herzegovina", "IBISEVIC", 1, 0, 2),
        ("Brazil 2014", "Cote d'Ivoire", "GERVINHO", 1, 0, 3),
        ("Brazil 2014", "Germany", "GOTZE", 1, 0, 4),
        ("Brazil 2014", "Ghana", "XYZCAC", 1, 0, 5),
        ("Brazil 2014", "Portugal", "Cristiano RONALDO", 1, 0, 6),
        (None, None, "UNMATCHED", 1, 0, 1),
    ]
    assert_rows(
        lake.transformed.read("scorers").drop("competition_id", "team_initials"),
        expected,
    )

    rank_by_goals = {2: 1, 1: 2}
    expected_alltime = [
        (name, team, goals, penalties, rank_by_goals[goals])
        for _, team, name, goals, penalties, _ in expected
    ]
    assert_rows(lake.outputs.read("scorers"), expected_alltime)


def test_champions(lake):
    expected = [
        (1, "Germany", 0, 2, "Italy 1990", 1990, "Champion", "Quarter Finals"),
        (1, "Brazil", 1, 0, "USA 1994", 1994, "Champion", "Not Qualified"),
        (1, "Spain", 1, 1, "South Africa 2010", 2010, "Champion", None),
        (1, "Germany", 0, 1, "Brazil 2014", 2014, "Champion", "No WC Available"),
    ]
    assert_rows(lake.outputs.read("champions"), expected)


def test_editions_and_titles(lake):
    expected = [
        (1, "Brazil 1950", "Uruguay", 0, "81.300"),
        (2, "Italy 1990", "Germany", 0, "1.204.377"),
        (3, "USA 1994", "Brazil", 0, None),
        (4, "Korea/Japan 2002", "Japan", 0, None),
        (5, "Germany 2006", "Germany", 1, None),
        (6, "South Africa 2010", "Spain", 0, None),
        (7, "Brazil 2014", "Germany", 0, None),
    ]
    general_df = lake.outputs.read("general")
    assert_rows(
        general_df.select(
            "ranking_wc", "wc_name", "winner", "champion_same_country", "attendance"
        ),
        expected,
    )
    expected_titles = [
        ("Germany", 3),
        ("Uruguay", 1),
        ("Brazil", 1),
        ("Japan", 1),
        ("Spain", 1),
    ]
    assert_rows(dashboard.count_titles_per_country(general_df), expected_titles)
