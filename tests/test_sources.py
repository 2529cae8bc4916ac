"""File readers: the title file in its own encoding, archive folders with and without headers."""

import os
import tempfile

from screenscore.sources import titles


def test_title_file_keeps_commas_quotes_and_accents(spark):
    folder = tempfile.mkdtemp(prefix="titles-")
    path = os.path.join(folder, "titles.csv")
    # Made-up title lines, written in ISO-8859-1 as the title file is.
    lines = ["ID,Year,Title", "1,2003,Amber Harbor", "2,NULL,Salt, Smoke and Rain", '3,1999,"North, Then West"',
             "4,2001,", "5,1998,Café Lumen", "006,1990,Leading Zeros\r", "6,1991,Another", "7", "",
             '8,2000,"Say ""Hi"""', "9,2000," + "x" * 129]
    with open(path, "wb") as f:
        f.write("\n".join(lines).encode("latin-1") + b"\n")
    got = {r.film_id: (r.release_year, r.title) for r in titles.load_title_file(spark, path).collect()}
    assert got == {1: (2003, "Amber Harbor"), 2: (None, "Salt, Smoke and Rain"), 3: (1999, "North, Then West"),
                   4: (2001, None), 5: (1998, "Café Lumen"), 6: (1991, "Another"), 7: (None, None),
                   8: (2000, 'Say "Hi"'),
                   9: (2000, "x" * 129)}
