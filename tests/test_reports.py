import csv
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from macropanel.plans import report_steps, reporting
from macropanel.reports import ledger, matrix, yoy
from macropanel.sources import csv_extract
from macropanel.sources.schemas import DIM_COUNTRIES, DIM_TIME, FACTS, REPORT
from macropanel.warehouse.star import Star
from tests.support import make_df, tuples


def build_star_schema(spark, *series: tuple[str, dict[int, float | None]]) -> Star:
    """Build a star schema with one country key per (country name, rates by year) pair."""
    facts = [
        (key, -year, rate, None, None)
        for key, (_, rates) in enumerate(series)
        for year, rate in rates.items()
    ]
    return Star(
        make_df(spark, FACTS, facts),
        make_df(
            spark,
            DIM_COUNTRIES,
            [(key, name, "X", None) for key, (name, _) in enumerate(series)],
        ),
        make_df(spark, DIM_TIME, [(-year, year) for year in range(2020, 2027)]),
    )


@pytest.mark.parametrize(
    ("rates", "changes"),
    [
        ({2020: 100, 2022: 150}, [(2022, 50, 50), (2020, None, None)]),
        ({2020: 0, 2021: 5}, [(2021, 5, None), (2020, None, None)]),
        (
            {2020: 1, 2021: None, 2022: 2},
            [(year, None, None) for year in (2022, 2021, 2020)],
        ),
    ],
    ids=["across a missing year", "from zero", "around a null"],
)
def test_yoy_changes_use_previous_row(spark, rates, changes):
    report_df = yoy.sorted_report(
        yoy.build_report_rows(build_star_schema(spark, ("A", rates)))
    )
    assert [(row[1], row[3], row[4]) for row in report_df.collect()] == changes


def test_report_sorts_by_country_code_points_then_year_desc(
    spark, as_at_scale, odd_dir
):
    sort_keys = [
        (row["country"], -row["year"])
        for row in reporting.yoy_report(spark, odd_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_ledger_filters_by_exact_country_name_and_labels_columns(spark):
    star = build_star_schema(spark, ("A", {2020: 2, 2021: 3}), ("a", {2020: 9}))
    ledger_df = ledger.country_ledger(star, "A")
    assert ledger_df.columns == list(ledger.LEDGER_LABELS.values())
    assert [row[:4] for row in ledger_df.collect()] == [
        (2021, 3, 1, 50),
        (2020, 2, None, None),
    ]


def test_pivot_handles_arbitrary_country_names_and_drops_empty_years(spark):
    star = build_star_schema(
        spark,
        ("St. `A`", {2020: 1, 2021: 2, 2022: None}),
        ("st. `a`", {2020: 1, 2021: None, 2022: 1, 2023: 3}),
        ("Other", {2020: 1, 2022: 5}),
    )
    wide_df = matrix.pivot_by_country(
        yoy.build_report_rows(star), ["st. `a`", "St. `A`", "Absent"]
    )
    assert wide_df.columns == ["year", "Absent", "St. `A`", "st. `a`"]
    assert list(map(tuple, wide_df.collect())) == [
        (2021, None, 100, None),
        (2023, None, None, 200),
    ]


def test_matrix_pages_cover_all_countries_and_cells(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    cells = [
        (row["year"], name, percent)
        for row in report_steps.matrix_pages(spark, data_dir, width=7).collect()
        for name, percent in zip(row[2::2], row[3::2])
        if name is not None
    ]
    country_rows = reporting.distinct_countries(spark, data_dir).collect()
    assert {cell[1] for cell in cells} == {row["country"] for row in country_rows}
    assert sorted(cells) == tuples(
        reporting.yoy_trend_matrix(spark, data_dir).drop("column_no")
    )


# Synthetic names that commonly break CSV parsing.
EDGE_CASE_NAMES = [
    *(
        "",
        " ",
        " padded\t",
        "a,b",
        '"',
        '""',
        'say "hi"',
        '"quoted"',
        "back\\",
        '\\"',
        "#hash",
    ),
    *(
        "one\ntwo",
        "one\r\ntwo",
        "one\rtwo",
        "end\n",
        "\r",
        "country",
        "null",
        "\ufeffmark",
        "a\x00b",
    ),
]


def test_extract_round_trip_is_lossless(spark, tmp_path):
    rows = [
        (name, 2020, 0.1 + 0.2, None, 1e-300, -0.0, 1.7976931348623157e308)
        for name in EDGE_CASE_NAMES
    ]
    report_df = make_df(spark, REPORT, rows + rows[:1])
    csv_extract.write_extract(report_df, str(tmp_path))
    assert tuples(csv_extract.read_extract(spark, str(tmp_path))) == tuples(report_df)


def test_write_extract_overwrites_previous_extract_with_standard_sorted_csv(
    spark, as_at_scale, odd_dir, tmp_path
):
    (tmp_path / "_notes.txt").write_text("kept")
    csv_extract.write_extract(
        make_df(spark, REPORT, [("Old", 2020, *[None] * 5)]), str(tmp_path)
    )
    report_df = reporting.yoy_report(spark, odd_dir)
    extract_dir = Path(csv_extract.write_extract(report_df, str(tmp_path)))
    failing_df = report_df.withColumn("year", raise_error("made-up failure"))
    with pytest.raises(PySparkException, match="made-up failure"):
        csv_extract.write_extract(failing_df, str(tmp_path))

    assert extract_dir == tmp_path / csv_extract.EXTRACT_NAME
    assert (tmp_path / "_notes.txt").read_text() == "kept"
    reader = spark.read.options(
        **csv_extract.CSV_DIALECT, multiLine=True, recursiveFileLookup=True
    )
    assert reader.csv(str(tmp_path)).count() == report_df.count()

    part_files = sorted(extract_dir.glob("*.csv"))
    parsed_rows = []
    for part_file in part_files:
        with part_file.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
        assert header == list(REPORT.columns)
        parsed_rows += [
            (name, *(float(cell) if cell else None for cell in cells))
            for name, *cells in records
        ]
    assert len(part_files) > 1
    assert parsed_rows == list(map(tuple, report_df.collect()))
