"""Title spells against a plain walk through the runs."""

from collections import Counter, defaultdict

from screenscore.operators import title_history
from screenscore.plans import jobs

from . import model


def _plain(runs, stored):
    """Spells of each film from {run: {film: title}}."""
    order = sorted(runs)
    counts = Counter(stored)
    rows = []
    for film in {f for titles in runs.values() for f in titles}:
        spells = []
        for at, run in enumerate(order):
            if film not in runs[run]:
                continue
            title = runs[run][film]
            if spells and spells[-1][1] == at - 1 and spells[-1][3] == title:
                spells[-1][1], spells[-1][2] = at, run
            else:
                spells.append([run, at, run, title])
        newest = runs[order[-1]].get(film, 0)
        for first, _, last, title in spells:
            n = counts[film, title] if title is not None else 0
            rows.append((film, first, last, title, last == order[-1], n, 0 if newest == title else n))
    return sorted(rows, key=lambda r: r[:2])


def test_gaps_and_titles_that_change_back(spark):
    # Made-up runs 2, 5, 9: film 1 changes back, film 2 is missing once, film 3 loses its title, film 4 ends.
    runs = {2: {1: "A", 2: "B", 3: "C", 4: "D"}, 5: {1: "a", 3: None, 4: "D"}, 9: {1: "A", 2: "B", 3: None}}
    titles = spark.createDataFrame([(r, f, t) for r, films in runs.items() for f, t in films.items()], "run_id long, film_id int, title string")
    stored = [(1, "A"), (1, "a"), (1, "a"), (2, "B"), (3, "C"), (4, "D")]
    table = spark.createDataFrame([(f"0{f}", t) for f, t in stored], "film_id string, title string")
    spells = title_history.spells(titles)
    found = title_history.with_stored_rows(spells, table)
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[:2]) == _plain(runs, stored)
    outdated = title_history.outdated_rows(spells, table).select("film_id", "title", "newest_title").collect()
    assert sorted(map(tuple, outdated)) == [(1, "a", "A"), (1, "a", "A"), (3, "C", None)]


def test_job_equals_plain_walk(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        lines = defaultdict(list)
        for row in model.table(folder, "title_file_runs"):
            lines[row["run_id"]].append(row)
        runs = {run: {f: t for f, (_, t) in model.titles(rows).items()} for run, rows in lines.items()}
        stored = [(int(r["film_id"]), r["title"]) for r in model.table(folder, "stored_scores")]
        got = sorted((tuple(r) for r in jobs.film_title_history(spark, folder).collect()), key=lambda r: r[:2])
        assert got == _plain(runs, stored)
