"""A small dataset of edge cases that the jobs must handle. All data is synthetic, and the malformed values, files
and responses are intentional."""

import random
from datetime import datetime, timedelta

from tests.support import make_response_body, write_table

OLD = datetime(2024, 1, 1)
NEW = datetime(2025, 9, 1)
STATES = ["ALDER", "BÖRDE", "D'ORME, EAST", "ELM", "FIR", "GORSE", "HAZEL", "NA"]

# Tree 0 splits on state and then rainfall, tree 1 on year and then temperature, and tree 2 is a single leaf.
FOREST_NODES = [
    (70, 0, 0, "state=ALDER", 0.5, 11, 12, 100, 900.0, 150.0),
    (11, 0, 1, "total_rain_growing", 500.013, 13, 14, 80, 400.0, 140.0),
    (12, 0, 1, "leaf", 0.0, 12, 12, 20, 100.0, 190.0),
    (13, 0, 2, "leaf", 0.0, 13, 13, 40, 100.0, 125.5),
    (14, 0, 2, "leaf", 0.0, 14, 14, 40, 150.0, 154.5),
    (-5, 1, 0, "year", 2021.0, 21, 22, 100, 800.0, 152.0),
    (21, 1, 1, "leaf", 0.0, 21, 21, 50, 700.0, 141.0),
    (22, 1, 1, "avg_temp_growing", 20.013, 23, 24, 50, 600.0, 163.0),
    (23, 1, 2, "leaf", 0.0, 23, 23, 25, 300.0, 171.0),
    (24, 1, 2, "leaf", 0.0, 24, 24, 25, 200.0, 155.0),
    (2**40, 2, 0, "leaf", 0.0, 2**40, 2**40, 100, 850.0, 149.25),
]

LOCATIONS = [
    ("ALDER", 40.0, 179.9),
    ("BÖRDE", 40.0, -179.9),
    ("D'ORME, EAST", 40.0, 179.9),
    ("ELM", 90.0, 12.0),
    ("FIR", -33.5, 18.25),
    ("GORSE", 41.0, -180.0),
    ("HAZEL", 95.0, 10.0),
    ("NA", 39.0, 178.0),
    ("LATE", 42.0, 170.0),
    ("ELK", 0.0, 0.0),
    ("alder", float("nan"), 3.0),
]

YIELD_FILES = [
    (
        9,
        "first.csv",
        OLD,
        "Year,State,Value\n2020,alder,(W)\n2020,Alder,170\n2020,ALDER,1\n2031,NEWLAND,90\n",
    ),
    (
        2,
        "same.csv",
        NEW,
        '\ufeff"State",Note,Value,Year\r\n\r\nALDER,"two\r\nlines, ""quoted""",170.0,2020\r\n',
    ),
    (
        3,
        "tie.csv",
        NEW,
        'Year,Value,State,Value\n2020,"1,750",ALDER,2\n2021,88\n2021,99,"D\'ORME, EAST",1,surplus',
    ),
    (
        4,
        "back.csv",
        NEW,
        'Year,State,Value\n2020,ALDER,170\nn/a,ELM,5\n2020,"NA",5\n2020,ELM,""\n , , \n',
    ),
    (5, "case.csv", NEW, "year, State,Value\n2020,ALDER,3\n"),
    (6, "header.csv", NEW, "\n\nYear,State,Value"),
    (7, "empty.csv", NEW, ""),
    (8, "null.csv", NEW, None),
]

SCENARIOS = [
    (1, " alder\xa0", None, None, None, NEW),
    (1, " alder\xa0", None, None, None, NEW),
    (2, "börde", 2021, float("nan"), 480.0, NEW),
    (2, "börde", 2021, float("nan"), 480.0, NEW),
    (3, "NOWHERE", 2022, 19.0, 510.0, NEW),
    (4, "NOWHERE", 2022, None, 510.0, NEW),
    (5, None, 2010, 19.0, 510.0, NEW),
    (6, "\t", None, 19.0, None, NEW),
    (7, "ELM", 2100, 77.0, -5.0, NEW),
    (8, "FIR", 24, 20.0, float("inf"), NEW),
    (9, "LATE", 2023, 20.0, 500.0, NEW),
]


def yield_raw():
    """Generate yield rows for eight regular states (one in tons, one ending early), followed by edge cases."""
    rng = random.Random(1)
    records = []
    for state_index, state in enumerate(STATES):
        for year in range(1999, 2016 if state == "FIR" else 2027):
            if (year + state_index) % 11:
                value = (
                    120 + 9 * state_index + 1.5 * (year - 2000) + rng.gauss(0, 8)
                ) / (9 if state == "GORSE" else 1)
                records.append(
                    (str(year), state, f"{value:.1f}", NEW if year >= 2025 else OLD)
                )
    records += [
        ("2020.0", "\t alder\xa0", "177,", OLD),
        ("2021.5", "börde\u3000", "+1.5e2", NEW),
        ("2005", "FLAT", "0.1", OLD),
        ("2007", "FLAT", ".1", OLD),
        ("2012", "FLAT", "1e-1", OLD),
        ("2023", "LATE", "-4", OLD),
        ("2020", "ELN", "0", OLD),
        ("2020", "BORDEN", "5.", OLD),
        ("2020", "straße", "7", OLD),
        *((year, "ELM", "1", OLD) for year in (None, "", "2019/20", "2,020", "3e9")),
        *(("2020", state, "1", OLD) for state in (None, "", "\xa0")),
        *(
            ("2020", "VOID", value, OLD)
            for value in (None, "(W)", "NaN", "12d", "0x1p3", "1e999", "Infinity")
        ),
    ]
    rows = [(10 * line_no, *record) for line_no, record in enumerate(records, 1)]
    return [*rows, (1, "2010", "elm", "(W)", OLD), (2, "2010", "Elm", " 1,204.5 ", NEW)]


def weather_monthly():
    """Generate seasonal weather rows with dry years shared across states and a few outages, followed by edge cases."""
    rng = random.Random(2)
    rows = []
    for state_index, state in enumerate([*STATES, "ELK"]):
        for year in range(1999, 2027):
            for month in range(1, 13):
                in_outage = state == "ELM" and (2003, 11) <= (year, month) <= (2005, 2)
                if not in_outage and rng.random() > 0.01:
                    temperature = (
                        22 + state_index / 2 - 2.5 * abs(month - 7) + rng.gauss(0, 1)
                    )
                    rain_rate = max(
                        0.0, (1.7 if year % 5 == 2 else 3) + rng.gauss(0, 0.8)
                    )
                    fields = (
                        state,
                        str(year),
                        str(month),
                        f"{temperature:.2f}",
                        f"{rain_rate:.2f}",
                    )
                    rows.append((*fields, datetime(year, month, 28)))
    return rows + [
        (" alder ", "2020.0", "04", " 1.1E+01 ", "+2", NEW),
        *[("BÖRDE", "2021", "5.9", "15", "3", OLD)] * 3,
        ("FIR", "2010", "6", "-999", "2", OLD),
        ("FIR", "2011", "6", "20", "-999.00", OLD),
        ("LATE", "2023", "7", "25", "1", NEW),
        ("LATE", "2024", "7", "25", None, OLD),
        ("LATE", "2024", "8", None, "2", OLD),
        ("FAR", "1900", "2", "1", "1", OLD),
        ("FAR", "2147483647", "12", "1", "1", OLD),
        ("FAR", "-400", "2", "1", "1", OLD),
        *(("ELM", "2020", month, "9", "9", OLD) for month in ("0", "13", "Jul", None)),
        *(
            ("ELM", "2020", "6", value, "9", OLD)
            for value in ("3,41", "NaN", "12d", "")
        ),
        *((state, "2020", "6", "9", "9", OLD) for state in (None, " ")),
        ("ELM", None, "6", "9", "9", OLD),
    ]


def weather_payloads():
    """Generate responses on both sides of November 5, covering every ordering of valid and invalid responses."""
    periods = [
        f"{year}{month:02d}" for year in range(2018, 2027) for month in range(1, 14)
    ]
    complete_body = make_response_body(
        {period: int(period) % 23 for period in periods}, dict.fromkeys(periods, 2.5)
    )
    partial_body = make_response_body(
        {
            "202004": " 10.5 ",
            "202005": "x",
            "202006": -999,
            "202007": None,
            "202008": [1],
            "200403": 2e1,
        },
        {"202004": 2, "202005": "3,4", "202006": 1, "202009": True, "200403": "1"},
    )
    early_ts = datetime(2026, 11, 1, 1, 30)
    late_ts = datetime(2026, 11, 5)
    responses = [
        ("ALDER", complete_body, None, early_ts),
        ("ALDER", partial_body, None, late_ts),
        ("BÖRDE", complete_body, None, early_ts),
        ("BÖRDE", complete_body, "timed out", late_ts),
        ("D'ORME, EAST", complete_body[:-1], None, early_ts),
        ("D'ORME, EAST", complete_body, None, late_ts),
        ("ELM", partial_body, None, late_ts - timedelta(microseconds=1)),
        ("FIR", make_response_body({}, {}), None, early_ts),
        ("GORSE", make_response_body(None, {}), None, early_ts),
        ("HAZEL", f"{complete_body} {complete_body}", None, early_ts),
        ("NA", None, None, late_ts),
        ("ELK", complete_body, None, datetime(2026, 3, 8, 2, 30)),
        ("alder", "<html>down</html>", None, late_ts),
    ]
    return [
        (response_id, *response) for response_id, response in enumerate(responses, 1)
    ]


def make_input_tables():
    """Return the rows of each input table, keyed by table name."""
    return {
        "yield_raw": yield_raw(),
        "yield_files": YIELD_FILES,
        "locations": LOCATIONS,
        "weather_payloads": weather_payloads(),
        "weather_monthly": weather_monthly(),
        "scenarios": SCENARIOS,
        "forest_nodes": FOREST_NODES,
    }


def write(spark, data_dir):
    """Write each input table to ``data_dir`` as two part files, with rows in random order."""
    for table_name, rows in make_input_tables().items():
        shuffled_rows = random.Random(3).sample(rows, len(rows))
        for part_index in range(2):
            write_table(
                spark, data_dir, table_name, shuffled_rows[part_index::2], part_index
            )
