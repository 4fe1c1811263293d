"""Model promotion scores both models on the same pairs; raw text files are read line by line."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelrank.plans import ingest, training
from reelrank.plans.common import CLEAN_RATINGS_SQL, lake, output
from reelrank.sources import releases
from reelrank.sources.lake import Lake
from tests.compare import duck

# The stored model's error on the newest week, over pairs whose member and movie also have earlier ratings.
STORED_RMSE_SQL = f"""
WITH clean AS MATERIALIZED ({CLEAN_RATINGS_SQL}),
marked AS (SELECT *, coalesce(rated_epoch > (SELECT max(rated_epoch) FROM clean) - 604800, false) AS newest FROM clean)
SELECT sqrt(avg(power(rating - list_inner_product(list_transform(u.features, lambda x: CAST(x AS DOUBLE)),
                                                  list_transform(m.features, lambda x: CAST(x AS DOUBLE))), 2))), count(*)
FROM marked t JOIN member_vectors u ON u.user_id = t.user_id JOIN movie_vectors m ON m.movie_id = t.movie_id
WHERE newest AND t.user_id IN (SELECT user_id FROM marked WHERE NOT newest)
  AND t.movie_id IN (SELECT movie_id FROM marked WHERE NOT newest)
"""


def test_promotes_the_model_with_the_lower_error(spark, sf001):
    rows = {r.model: r for r in training.retrain_and_promote(spark, sf001).collect()}
    rmse, n = duck(sf001).sql(STORED_RMSE_SQL).fetchall()[0]
    assert rows["stored"].rmse == pytest.approx(rmse)
    assert n > 0 and rows["stored"].scored_rows == rows["retrained"].scored_rows == n
    better = rows["retrained"].rmse < rows["stored"].rmse
    assert rows["retrained"].promoted == better and rows["stored"].promoted == (not better)
    name = output("promoted_model", sf001)
    published = lake(spark).read(releases.table_name(name, releases.current(lake(spark), name), "movie_vectors"))
    assert published.columns == ["movie_id", "model_version", "features"] and not published.isEmpty()
    assert published.where(F.col("model_version").startswith("retrained")).isEmpty() == (not better)


def test_wide_ratings_from_raw_files(spark, tmp_path):
    # Made-up lines, some deliberately broken.
    files = {
        "ratings.dat": ["1::10::4::100", "1::10::5::200", "2::11::3::", "x::11::3::5", "2::11::3", "3::12::bad::7", "4::13::2::9"],
        "movies.dat": ['10::"Quoted, (1999)::Drama|Comedy', "11::Two::parts::Drama", "13:::Colon::"],
        "users.dat": ["1::F::25::3::12345-6789", "2::::::4:: 1 ", "4::M::old::1::2"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    got = sorted(tuple(r) for r in ingest.wide_ratings_from_files(spark, str(tmp_path)).collect())
    assert got == [
        (1, 10, 5.0, 200, '"Quoted, (1999)', "Drama|Comedy", "F", 25, 3, "12345-6789"),
        (2, 11, 3.0, None, None, None, None, None, 4, " 1 "),
        (4, 13, 2.0, 9, ":Colon", None, None, None, None, None),
    ]
    aside = lake(spark).read(output("quarantine/raw_lines", str(tmp_path))).collect()
    assert {(r.file, r.line) for r in aside} == {
        ("ratings.dat", "x::11::3::5"), ("ratings.dat", "2::11::3"), ("movies.dat", "11::Two::parts::Drama"), ("users.dat", "4::M::old::1::2"),
    }


def test_both_tables_come_from_one_reading_of_the_raw_files(spark, tmp_path, monkeypatch):
    # Made-up lines: empty ones, empty fields, a repeated movie and a repeated line, some deliberately broken.
    files = {
        "ratings.dat": ["1::10::4::100", "1::10::4::100", "", "::::::", "::10::4::5", "2::11::::6", "2::12::5::7", "2::12"],
        "movies.dat": ["10::One::Drama", "10::One again::", "::Nameless::Drama", ""],
        "users.dat": ["1::F::25::3::1", "::F::25::3::1", "2::M::x::3::1"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    write = Lake.write

    def write_then_empty_the_files(store, df, name, *args, **options):
        written = write(store, df, name, *args, **options)
        for file in files:
            (tmp_path / file).write_text("")
        return written

    monkeypatch.setattr(Lake, "write", write_then_empty_the_files)
    got = sorted(ingest.wide_ratings_from_files(spark, str(tmp_path)).collect(), key=str)
    assert [tuple(r) for r in got] == [
        (1, 10, 4.0, 100, "One again", None, "F", 25, 3, "1"),
        (1, 10, 4.0, 100, "One", "Drama", "F", 25, 3, "1"),
        (2, 12, 5.0, 7, None, None, None, None, None, None),
    ]
    aside = lake(spark).read(output("quarantine/raw_lines", str(tmp_path))).collect()
    assert sorted((r.file, r.line) for r in aside) == [("movies.dat", ""), ("ratings.dat", ""), ("ratings.dat", "2::12"), ("users.dat", "2::M::x::3::1")]


def test_a_missing_raw_file_fails_before_anything_is_written(spark, tmp_path):
    (tmp_path / "ratings.dat").write_text("1::10::4::100\n")
    with pytest.raises(FileNotFoundError, match="movies.dat, users.dat"):
        ingest.wide_ratings_from_files(spark, str(tmp_path))
    assert not os.path.exists(lake(spark).path(output("quarantine/raw_lines", str(tmp_path))))
