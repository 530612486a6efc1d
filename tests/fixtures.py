"""Small hand-written ticket-sales tables (made up for the tests) as pipe-separated text."""

# A hand-computed case for the marts: one ordinary sale, a rounding tie, orphans,
# a repeated listing, an event with two categories, a NULL key and quantity, and a
# price a FLOAT cannot hold to the cent.
GOLDEN = {
    "category": """1|Shows|Plays|Stage plays
2|Concerts|Jazz|Live jazz""",
    "tbldate": """100|2008-01-01|TU|1|JAN|1|2008|TRUE
101|2008-02-29|FR|9|FEB|1|2008|FALSE""",
    "event": """10|1|1|100|Harbor Lights|2008-01-01 19:30:00
11|1|99|101|Night Set|2008-02-29 21:00:00
12|2|1|100|Double Bill|2008-01-01 15:00:00
12|2|2|100|Double Bill|2008-01-01 15:00:00""",
    "listing": """500|1|10|100|4|182.00|728.00|2008-01-01 08:00:00
501|1|10|100|1|50.00|50.00|2008-01-01 09:00:00
501|1|10|100|1|50.00|50.00|2008-01-01 09:00:00""",
    "sales": """1|500|1|2|10|100|4|728.00|109.20|2008-01-01 10:00:00
2|500|2|3|11|101|1|40.00|0.09|2008-02-29 10:00:00
3|999|9|9|99|999|2|10.00|3.00|2008-03-01 10:00:00
4|501|1|2|10|100|1|50.00|7.50|2008-01-01 11:00:00
5|500|1|2|12|100|3|19.99|9.00|2008-01-01 12:00:00
6|500||2|10|100||25.00|3.75|2008-01-01 13:00:00
7|500|1|1|10|100|1|131072.01|0|2008-01-01 14:00:00""",
    "user": """1|amoss|Ada|Moss|Kent|WA|ada@example.com|555-0101|TRUE||FALSE|||||||
2|bito|Ben|Ito|Reno|NV|ben@example.com|555-0102||TRUE||||||||TRUE
3|cy|Cy||Waco|TX|not-an-address|555-0103||||||||||""",
    "venue": """1|North Hall|Kent|WA|1200
2|Dock Stage|Reno|NV|""",
}

# The expected date mart of GOLDEN (the category mart is the same without year, month).
GOLDEN_DATE_MART = """2008-01-01|728.0|4|2912.00|109.20|3.75|Harbor Lights|Ada Moss|Ben Ito|Shows|Plays|2008|JAN
2008-02-29|40.0|1|40.00|0.09|0.23|Night Set|Ben Ito|NULL|NULL|NULL|2008|FEB
NULL|10.0|2|20.00|3.00|15.00|NULL|NULL|NULL|NULL|NULL|NULL|NULL
2008-01-01|50.0|1|50.00|7.50|15.00|Harbor Lights|Ada Moss|Ben Ito|Shows|Plays|2008|JAN
2008-01-01|50.0|1|50.00|7.50|15.00|Harbor Lights|Ada Moss|Ben Ito|Shows|Plays|2008|JAN
2008-01-01|19.99|3|59.97|9.00|15.01|Double Bill|Ada Moss|Ben Ito|Shows|Plays|2008|JAN
2008-01-01|19.99|3|59.97|9.00|15.01|Double Bill|Ada Moss|Ben Ito|Shows|Plays|2008|JAN
2008-01-01|19.99|3|59.97|9.00|15.01|Double Bill|Ada Moss|Ben Ito|Concerts|Jazz|2008|JAN
2008-01-01|19.99|3|59.97|9.00|15.01|Double Bill|Ada Moss|Ben Ito|Concerts|Jazz|2008|JAN
2008-01-01|25.0|NULL|NULL|3.75|NULL|Harbor Lights|NULL|Ben Ito|Shows|Plays|2008|JAN
2008-01-01|131072.02|1|131072.02|0.00|0.00|Harbor Lights|Ada Moss|Ada Moss|Shows|Plays|2008|JAN"""

HEADERS = {
    "category": "catid|catgroup|catname|catdesc",
    "tbldate": "dateid|caldate|day|week|month|qtr|year|holiday",
    "event": "eventid|venueid|catid|dateid|eventname|starttime",
    "listing": "listid|sellerid|eventid|dateid|numtickets|priceperticket|totalprice|listtime",
    "sales": "salesid|listid|sellerid|buyerid|eventid|dateid|qtysold|pricepaid|commission|saletime",
    "user": "userid|username|firstname|lastname|city|state|email|phone|likesports|liketheatre|"
            "likeconcerts|likejazz|likeclassical|likeopera|likerock|likevegas|likebroadway|likemusicals",
    "venue": "venueid|venuename|venuecity|venuestate|venueseats",
}


def write_raw_zone(root: str, tables: dict[str, str] = GOLDEN) -> str:
    """Write each table as ``<root>/raw/<table>/part-0.txt`` with a header line; sales use tabs."""
    import os
    raw = os.path.join(root, "raw")
    for name, body in tables.items():
        folder = os.path.join(raw, name)
        os.makedirs(folder, exist_ok=True)
        text = HEADERS[name] + "\n" + body + "\n"
        if name == "sales":
            text = text.replace("|", "\t")
        with open(os.path.join(folder, "part-0.txt"), "w", encoding="utf-8") as f:
            f.write(text)
    return raw
