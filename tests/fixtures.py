"""Small hand-made inputs with known answers, covering the awkward cases.

Every row here is made up for the tests: names, addresses and incidents are invented.

Retail rows cover every status, a lower-case status, an order without items, an item
without an order, an unknown product, two products with one name, two customers with one
name and binary sort order. Incident rows cover a year boundary, a tie at rank 3, a
location that only starts with RESIDENCE and a quoted comma. Text lines cover doubled,
leading and trailing spaces, an empty line, an all-space line, case, punctuation and a tab.
"""

from __future__ import annotations

from quarry.schemas import CRIME_HEADER

ORDERS = [
    "1,2013-07-25,1,COMPLETE",
    "2,2013-07-25,2,CLOSED",
    "3,2013-07-25,1,PENDING",
    "4,2013-07-26,2,COMPLETE",
    "5,2013-07-27,3,COMPLETE",
    "6,2013-07-26,99,complete",
]

ORDER_ITEMS = [
    "1,1,10,1,299.98,299.98",
    "2,1,11,1,199.99,199.99",
    "3,2,12,2,100.00,50.00",
    "4,3,10,1,299.98,299.98",
    "5,4,11,1,199.99,199.99",
    "6,4,77,1,5.00,5.00",
    "7,6,10,1,299.98,299.98",
    "8,88,10,1,299.98,299.98",
]

PRODUCTS = [(10, "Tent"), (11, "Boots"), (12, "Boots")]

CUSTOMERS = [
    "1,Ann,Lee,x,y",
    "2,Bo,Kim,x,y",
    "3,Cy,Ng,x,y",
    "4,Mary,Smith,x,y",
    "5,Mary,Smith,x,y",
    "6,Al,Smith,x,y",
    "7,Zoe,Adams,x,y",
    "8,Eli,de Vries,x,y",
]

# (Date, Primary Type, Location Description, copies)
CRIMES = [
    ("01/05/2015 07:44:00 PM", "THEFT", "RESIDENCE", 3),
    ("12/31/2014 11:59:00 PM", "THEFT", "RESIDENCE", 1),
    ("01/09/2015 01:00:00 AM", "BATTERY", "RESIDENCE", 3),
    ("12/01/2014 09:30:00 AM", "ASSAULT", "RESIDENCE", 2),
    ("02/02/2015 02:00:00 PM", "BURGLARY", "RESIDENCE", 2),
    ("02/03/2015 03:00:00 PM", "ARSON", "RESIDENCE", 1),
    ("02/04/2015 04:00:00 PM", "ARSON", "RESIDENCE-GARAGE", 5),
    ("01/20/2015 08:00:00 AM", "THEFT", "SCHOOL, PUBLIC, BUILDING", 1),
]

TEXT_LINES = ["a b a", "a  b", " a", "b  ", "", "   ", "A a,", "a\tb"]


def _csv(value: str) -> str:
    if "," in value or '"' in value:
        return '"' + value.replace('"', '""') + '"'
    return value


def crime_line(n: int, date: str, crime_type: str, location: str, updated: str = "02/10/2016 03:50:01 PM") -> str:
    """A 22-field incident record line with the given Date, Primary Type and location."""
    fields = [
        str(n), f"AA{n}", date, "001XX N ELM ST", "0820", crime_type, 'BIKE "BMX", RED', location,
        "false", "false", "0111", "001", "1", "1", "06", "", "", "2015", updated, "41.8", "-87.6", "(41.8, -87.6)",
    ]
    return ",".join(_csv(f) for f in fields)


def crime_file_lines() -> list[str]:
    """The incident fixture as the lines of one export file, header first."""
    lines = [CRIME_HEADER]
    n = 0
    for date, crime_type, location, copies in CRIMES:
        for _ in range(copies):
            n += 1
            lines.append(crime_line(n, date, crime_type, location))
    return lines


EXPECTED = {
    "daily_revenue_complete": [("2013-07-25", 499.97), ("2013-07-26", 204.99)],
    "daily_revenue_all": [("2013-07-25", 899.95), ("2013-07-26", 504.97)],
    "daily_product_revenue": [
        ("2013-07-25", "Boots", 299.99),
        ("2013-07-25", "Tent", 299.98),
        ("2013-07-26", "Boots", 199.99),
    ],
    "inactive_customers": [("Adams", "Zoe"), ("Smith", "Al"), ("Smith", "Mary"), ("Smith", "Mary"), ("de Vries", "Eli")],
    "monthly_crime_counts": [
        ("201412", 2, "ASSAULT"),
        ("201412", 1, "THEFT"),
        ("201501", 4, "THEFT"),
        ("201501", 3, "BATTERY"),
        ("201502", 6, "ARSON"),
        ("201502", 2, "BURGLARY"),
    ],
    "top_crime_types_ranked": [("THEFT", 4), ("BATTERY", 3), ("ASSAULT", 2), ("BURGLARY", 2)],
    "top_crime_types_limit": [("THEFT", 4), ("BATTERY", 3), ("ASSAULT", 2)],
    "word_count": [("", 3), ("A", 1), ("a", 4), ("a\tb", 1), ("a,", 1), ("b", 3)],
}


def write_lines(folder: str, name: str, lines: list[str]) -> str:
    """Writes ``lines`` as ``<folder>/<name>/part-00000`` and returns the directory."""
    import os

    d = os.path.join(folder, name)
    os.makedirs(d, exist_ok=True)
    with open(os.path.join(d, "part-00000"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return d
